"""Deterministic surrogate keys built from MD5 digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slipway.functions.text import col


def surrogate_key(*parts: Column | str, sep: str = "|", null_as: str = "") -> Column:
    """Lowercase hex MD5 of the parts joined by ``sep``, with NULL parts read as ``null_as``.

    String literals are passed with ``F.lit``; bare strings name columns.
    """
    pieces = [F.coalesce(col(p).cast("string"), F.lit(null_as)) for p in parts]
    return F.md5(F.concat_ws(sep, *pieces))


def text_key(c: Column | str) -> Column:
    """Lowercase hex MD5 of one text value (NULL stays NULL)."""
    return F.md5(col(c))
