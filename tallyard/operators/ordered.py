"""Running aggregates over a total order without a single-partition window.

Rows are range-partitioned on the order and pinned with a checkpoint.  The
maximum of every earlier partition comes from a table with one row per
partition; the maximum of earlier rows inside a partition comes from a
window partitioned by that partition.  Together they give, for every row,
the maximum over all rows before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.session import checkpoint_dir


def max_before(df: DataFrame, order: str, value: str | Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows strictly before each row.

    ``order`` must be unique per row (a file name, a sequence number).  Null
    when no earlier row has a value.
    """
    checkpoint_dir(df.sparkSession)
    v = F.col(value) if isinstance(value, str) else value
    ranged = (df.withColumn("_v", v).repartitionByRange(F.col(order).asc_nulls_first())
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    blocks = ranged.groupBy("_part").agg(F.max("_v").alias("_block_max"))
    earlier_blocks = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the broadcast side is bounded by the partition count.
    carried = blocks.select("_part", F.max("_block_max").over(earlier_blocks).alias("_carry"))
    inside = Window.partitionBy("_part").orderBy(F.col(order).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_inside", F.max("_v").over(inside))
            .join(F.broadcast(carried), "_part")
            .withColumn(name, F.greatest("_carry", "_inside"))
            .drop("_v", "_part", "_inside", "_carry"))
