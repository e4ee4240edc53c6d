"""Text cleaning expressions: trimming, contacts, identifiers and name signatures.

All helpers take and return ``Column`` objects built from Spark built-ins, so they run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode White_Space: tab through carriage return, next line, and every space,
#: line and paragraph separator (this includes the no-break space).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

#: The same 25 White_Space characters spelled out, for character-set trimming:
#: U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
#: U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

#: A whole value that is one email address: no '@' or blank around a single '@', and a
#: dot in the host part. Blank here means space, tab, newline, form feed or return.
EMAIL_PATTERN = r"^[^@ \t\n\f\r]+@[^@ \t\n\f\r]+\.[^@ \t\n\f\r]+\z"

_LAST_WORD_PATTERN = rf"[^\t\n\x0B\f\r\x{{85}}\p{{Z}}]+\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is kept."""
    return F.trim(col(c), F.lit(WHITESPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """NULL for ``''``, the value otherwise."""
    return F.nullif(col(c), F.lit(""))


def normalize_email(c: Column | str) -> Column:
    """Trimmed, lower-cased email with ``''`` as NULL."""
    return blank_to_null(F.lower(strip(c)))


def digits_only(c: Column | str) -> Column:
    """Every character except ASCII digits removed (``'n/a'`` gives ``''``)."""
    return F.regexp_replace(col(c), F.lit("[^0-9]"), F.lit(""))


def normalize_phone(c: Column | str) -> Column:
    """Digits of a phone value, ``''`` as NULL."""
    return blank_to_null(digits_only(c))


def is_email(c: Column | str) -> Column:
    """True when the trimmed value is a single email address."""
    return strip(c).rlike(EMAIL_PATTERN)


def contact_email(c: Column | str) -> Column:
    """The lower-cased trimmed contact when it is an email, else NULL."""
    return F.when(is_email(c), F.lower(strip(c)))


def contact_phone(c: Column | str) -> Column:
    """The digits of the contact when it is not an email (possibly ``''``), else NULL."""
    return F.when(~is_email(c), digits_only(c))


def normalize_identifier(c: Column | str) -> Column:
    """Keep ASCII letters and digits only, then upper-case (``'us-ab 12'`` -> ``'USAB12'``)."""
    return F.upper(F.regexp_replace(col(c), F.lit("[^a-zA-Z0-9]"), F.lit("")))


def name_key(c: Column | str) -> Column:
    """Last-word-plus-initial signature: ``'John Doe'`` and ``'J. Doe'`` give ``'doe_j'``.

    The name is trimmed first; NULL or ``''`` names give NULL.
    """
    name = blank_to_null(strip(c))
    last_word = F.regexp_substr(name, F.lit(_LAST_WORD_PATTERN))
    return F.concat(F.lower(last_word), F.lit("_"), F.lower(F.left(name, F.lit(1))))


def squash(c: Column | str) -> Column:
    """Lower-cased with every whitespace character removed (``'Sea Breeze'`` -> ``'seabreeze'``)."""
    return F.lower(F.regexp_replace(col(c), F.lit(WHITESPACE_CLASS), F.lit("")))
