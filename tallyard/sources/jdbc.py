"""Relational tables over JDBC: partitioned reads and replacing writes.

A whole-table read through one connection is one task; giving a numeric
``column`` with its bounds splits the read into ``num_partitions`` range
queries that run on the executors in parallel.  The JDBC driver jar must be
on the cluster's class path; none is bundled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a relational table, split into ranges of ``column`` when one is given."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if lower is None or upper is None or not num_partitions:
        raise ValueError("a partitioned read needs lower, upper and num_partitions")
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str],
                   create_table_options: str | None = None) -> None:
    """Replace a relational table with ``df``, written by the executors in parallel."""
    writer = df.write.mode("overwrite")
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.jdbc(url, table, properties=properties)
