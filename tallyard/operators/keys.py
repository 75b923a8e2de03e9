"""Key handling: one row per key, dense surrogate numbers, insert-if-absent.

``first_per_key`` is an aggregation (minimum of an ordered struct), so Spark
combines rows map-side before the shuffle and a key that holds a third of
all rows costs one row per input partition, not one giant sort.

``dense_number`` gives rows the numbers 1..n in a total order without a
single-partition window: rows are range-partitioned on the order, sorted
inside each partition and checkpointed (range bounds are sampled, so the
partitioning must be pinned before it is counted).  Each row's number is its
position inside its partition plus the row count of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.session import checkpoint_dir

_POS_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the in-partition index in 33 bits


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  values: Sequence[str]) -> DataFrame:
    """Keep, for every key, the values of the row that comes first in ``order``.

    ``order`` holds sort expressions compared ascending with nulls first; rows
    tied on the whole order are broken by the values themselves, so the
    choice is deterministic.  Rows whose key is null form their own group;
    filter them first when they are not wanted.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(v).alias(v) for v in values]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def dense_number(df: DataFrame, order: Sequence[Column | str], name: str = "seq",
                 num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n without gaps in ascending ``order`` (nulls first).

    Rows equal in the whole order take consecutive numbers in an arbitrary
    but fixed order.  The numbered rows are materialized in the session's
    checkpoint folder, so they do not change when the result is reused.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tie = "_tie"
    sort_cols = [_as_col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    sort_cols.append(F.col(tie).asc())
    tagged = df.withColumn(tie, F.monotonically_increasing_id())
    # Without a fixed count, adaptive execution may merge neighbouring ranges of small
    # data; merged ranges stay in order, which is all the numbering needs.
    ranged = (tagged.repartitionByRange(num_partitions, *sort_cols) if num_partitions
              else tagged.repartitionByRange(*sort_cols))
    ranged = (ranged
              .sortWithinPartitions(*sort_cols)
              .checkpoint(eager=True))
    placed = (ranged.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK))))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                           .alias("_offset"))
    # One row per partition: the broadcast side is bounded by the partition count.
    # Partitions and places are those of the checkpointed rows, so every later use of the
    # result sees the same numbers.
    numbered = placed.join(F.broadcast(offsets.checkpoint(eager=True)), "_part")
    return numbered.select((F.col("_offset") + F.col("_pos") + F.lit(1)).alias(name), *df.columns)


def insert_ignore(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """Add rows whose key the target lacks; known keys are never updated.

    Several incoming rows with one new key give one row: the first in
    ``order``.  Incoming rows with a null key are ignored.
    """
    values = [c for c in target.columns if c not in keys]
    fresh = incoming
    for k in keys:
        fresh = fresh.where(F.col(k).isNotNull())
    firsts = first_per_key(fresh, keys, order, values)
    new_rows = firsts.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``: a partial top-k per partition, then a merge."""
    return df.orderBy(*order).limit(n)
