"""Typed parsing of text columns: money, lenient numbers and instants.

Strict parsers fail the running job on a value they cannot read, so nothing gets
written; lenient parsers turn such values into NULL. Each parser checks the text against
an explicit pattern first, because Spark's own casts accept more forms (exponents,
bare dates, times of day) than the source formats allow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slipway.functions.text import col, strip

#: Decimal text for money: optional sign, digits with an optional fraction, or a fraction.
MONEY_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
#: A plain decimal number: optional sign, digits with optional point and digits, or
#: point and digits.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"
#: Date and time with a space or 'T', then optionally 'Z' or a +HH:MM / -HH:MM offset.
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("NULL"))))


def parse_money(c: Column | str, what: str = "money") -> Column:
    """Exact money value as ``decimal(32,2)``.

    ``'$'`` and ``','`` are removed, the rest is read at up to nine fraction digits and
    then rounded half away from zero to two (``'1.0049999999'`` gives 1.01). Any other
    text fails the job. NULL stays NULL.
    """
    c = col(c)
    text = F.regexp_replace(c, F.lit(r"[$,]"), F.lit(""))
    value = F.round(text.cast("decimal(38,9)"), 2).cast("decimal(32,2)")
    return (
        F.when(c.isNull(), F.lit(None).cast("decimal(32,2)"))
        .when(text.rlike(MONEY_PATTERN), value)
        .otherwise(_fail(f"{what} is not a number: ", c))
    )


def coerce_number(c: Column | str) -> Column:
    """Lenient double: trimmed plain decimal text becomes a number, anything else NULL."""
    text = strip(col(c).cast("string"))
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def parse_instant(c: Column | str) -> Column:
    """Lenient UTC instant: trimmed date-time text (no offset means UTC), else NULL.

    Relies on the session time zone being UTC (see ``slipway.session.configure``).
    """
    return _instant(strip(col(c)))


def _instant(text: Column) -> Column:
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_instant_strict(c: Column | str, what: str = "timestamp") -> Column:
    """A UTC instant written without padding; any other non-NULL value fails the job."""
    c = col(c)
    parsed = _instant(c)
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        _fail(f"{what} is not a readable instant: ", c)
    )


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (may be negative)."""
    return F.timestamp_diff("MINUTE", col(start), col(end))


def midnight_after(ts: Column | str) -> Column:
    """The first UTC midnight strictly after an instant."""
    return F.date_trunc("DAY", col(ts)) + F.expr("INTERVAL 1 DAY")


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero (exact on decimals)."""
    return F.round(col(c), places)
