"""Column-level building blocks: cleaning, parsing and keys."""

from slipway.functions.keys import surrogate_key, text_key
from slipway.functions.parse import (
    coerce_number,
    midnight_after,
    parse_instant,
    parse_instant_strict,
    parse_money,
    whole_minutes_between,
)
from slipway.functions.text import (
    blank_to_null,
    contact_email,
    contact_phone,
    digits_only,
    is_email,
    name_key,
    normalize_email,
    normalize_identifier,
    normalize_phone,
    squash,
    strip,
)

__all__ = [
    "blank_to_null",
    "coerce_number",
    "contact_email",
    "contact_phone",
    "digits_only",
    "is_email",
    "midnight_after",
    "name_key",
    "normalize_email",
    "normalize_identifier",
    "normalize_phone",
    "parse_instant",
    "parse_instant_strict",
    "parse_money",
    "squash",
    "strip",
    "surrogate_key",
    "text_key",
    "whole_minutes_between",
]
