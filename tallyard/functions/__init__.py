"""Column-level helpers: parsing feed text, cutting text, JSON fragments."""

from tallyard.functions.parse import (
    cut,
    is_decimal_text,
    is_digits,
    is_int_text,
    mdy_date,
    to_decimal,
    to_double,
    to_int,
)

__all__ = [
    "cut", "is_decimal_text", "is_digits", "is_int_text", "mdy_date",
    "to_decimal", "to_double", "to_int",
]
