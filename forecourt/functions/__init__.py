"""Column expressions: number and date text parsing, money display text."""

from forecourt.functions.dates import parse_listing_date
from forecourt.functions.numbers import (
    empty_as_null,
    finite_decimal,
    is_number_text,
    parse_decimal,
    strip_space,
    whole_number,
)

__all__ = [
    "empty_as_null",
    "finite_decimal",
    "is_number_text",
    "parse_decimal",
    "parse_listing_date",
    "strip_space",
    "whole_number",
]
