"""Which lines differ between a source and the table loaded from it.

Both tables are summed up by ranges of the lines' hashed keys, first by wide ranges and then by
narrow ones within those that differ.  The sums don't depend on the order of rows and hold a row
for each range only.  Whole lines are compared in the narrow ranges that differ, so tables that
are nearly equal are hardly shuffled at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import sent_if_few

#: First bits of the hashed key that make up a range, level by level.
LEVELS = (12, 26)


def _hashed(lines: DataFrame, key: Sequence[str], columns: Sequence[str], source: bool) -> DataFrame:
    # Hashing passes over nulls, so they are hashed by their places.
    missing = F.array(*[F.col(c).isNull() for c in columns])
    return lines.select(*columns, F.xxhash64(*key).alias("_place"), F.xxhash64(*columns, missing).alias("_sum"),
                        F.lit(int(source)).alias("_source"))


def _differing(rows: DataFrame, bits: int) -> DataFrame:
    """Ranges in which the two sides hold other rows, or equal ones in other numbers."""
    sign = 2 * F.col("_source") - 1
    parts = [sign * F.shiftrightunsigned("_sum", 32), sign * F.col("_sum").bitwiseAND((1 << 32) - 1)]
    return (rows.groupBy(F.shiftrightunsigned("_place", 64 - bits).alias("_range"))
            .agg(F.sum(sign).alias("rows"), *[F.sum(p).alias(f"sum{i}") for i, p in enumerate(parts)])
            .where("rows <> 0 OR sum0 <> 0 OR sum1 <> 0").select("_range"))


def load_differences(source: DataFrame, target: DataFrame, key: Sequence[str] = ("src_file", "id")) -> DataFrame:
    """One row per key whose lines differ: the key, source_rows, target_rows and changed_columns.

    The order of rows makes no difference, values are compared exactly, and null differs from empty
    text.  changed_columns names the columns that differ, in the source's order, and is null if a
    side has no line or only the numbers differ.  Where one side has several versions of a line,
    its first in order is compared.  Both tables have the same columns.
    """
    columns = source.columns
    rows = _hashed(source, key, columns, True).unionByName(_hashed(target, key, columns, False))
    for bits in LEVELS:
        ranges = _differing(rows, bits).checkpoint()
        rows = rows.join(sent_if_few(ranges.withColumnRenamed("_range", f"_range{bits}")),
                         F.shiftrightunsigned("_place", 64 - bits) == F.col(f"_range{bits}"), "left_semi")
    values = [c for c in columns if c not in key]
    version = F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(values)])
    per_version = rows.groupBy(*columns).agg(F.sum("_source").alias("source"), F.count(F.lit(1)).alias("all"))
    here, there = F.col("source"), F.col("all") - F.col("source")
    per_key = (per_version.groupBy(*key)
               .agg(F.sum(here).alias("source_rows"), F.sum(there).alias("target_rows"),
                    F.min(F.when(here > 0, version)).alias("old"), F.min(F.when(there > 0, version)).alias("new"),
                    F.max(here != there).alias("differs")).where("differs"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.v{i}").eqNullSafe(F.col(f"new.v{i}")), F.lit(c))
                                        for i, c in enumerate(values)]))
    both = F.col("old").isNotNull() & F.col("new").isNotNull() & (F.size(changed) > 0)
    return per_key.select(*key, "source_rows", "target_rows",
                          F.when(both, F.array_join(changed, ",")).alias("changed_columns"))
