"""Parsing of the text feed into typed values, as built-in expressions.

Everything here returns a ``Column`` built from JVM-side functions, so the
conversions run inside whole-stage code generation.  Under ANSI mode a bad
value must never raise inside a report, so every conversion is guarded by a
pattern test and uses the ``try_`` form of the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (end of input): Java's $ would also accept a trailing line break.
# A month/day/year date with one or two digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# An optional sign followed by digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Digits only.
DIGITS_PATTERN = r"^[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A decimal number with at most two places after the point.
MONEY_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mdy_date(c: Column | str) -> Column:
    """Month/day/year text (padded or not) as a date; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def is_int_text(c: Column | str) -> Column:
    """True when the text, spaces trimmed, is an optional sign and digits."""
    return F.trim(_col(c)).rlike(INT_PATTERN)


def is_digits(c: Column | str) -> Column:
    """True when the text, spaces trimmed, is digits only."""
    return F.trim(_col(c)).rlike(DIGITS_PATTERN)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, spaces trimmed, is a plain decimal number."""
    return F.trim(_col(c)).rlike(DECIMAL_PATTERN)


def to_int(c: Column | str) -> Column:
    """Integer from signed digit text (spaces trimmed); otherwise null, also on overflow."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def to_id(c: Column | str) -> Column:
    """Integer from digits without a sign (spaces trimmed); otherwise null, also on overflow."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("int"))


def to_long(c: Column | str) -> Column:
    """64-bit integer from signed digit text (spaces trimmed); otherwise null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """Double from plain decimal text (spaces trimmed); otherwise null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal rounded half up to ``scale``; null when not a number or too wide."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def cut(c: Column | str, length: int) -> Column:
    """Keep the first ``length`` characters, as a bounded text type does."""
    return F.substring(_col(c), 1, length)
