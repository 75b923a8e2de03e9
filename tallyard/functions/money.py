"""Money arithmetic: amounts are summed exactly in whole cents and shown as doubles.

Amounts carry two decimal places.  Summing them as doubles gives results
that depend on the order rows are added in, which changes with
partitioning.  Summing whole cents as 64-bit integers is exact, stays on
Spark's fast code-generated path, raises on overflow under ANSI mode, and
one division at the end gives the same correctly rounded total on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column | str) -> Column:
    """The amount in whole cents; an amount that is no finite number fails the job."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * F.lit(100)).cast("long")


def exact_sum(c: Column | str) -> Column:
    """Exact sum of amounts, in cents; null when every amount is null."""
    return F.sum(cents(c))


def amount(total_cents: Column) -> Column:
    """A total in cents shown as an amount (double)."""
    return total_cents / F.lit(100.0)


def mean(total_cents: Column, count: Column) -> Column:
    """Exact total divided by a count, as a double; null when the count is zero."""
    return F.try_divide(amount(total_cents), count)
