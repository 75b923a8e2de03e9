"""Profiling of stored tables: value lengths, key cardinality, row counts, samples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def length_histogram(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """How many values have each character length: the ``n`` greatest lengths.

    Nulls form their own group (``len`` null, counted as 0 values) and sort first.
    """
    g = (df.groupBy(F.length(column).alias("len"))
         .agg(F.count(column).alias("count_of_words")))
    return g.orderBy(F.col("len").desc_nulls_first()).limit(n) \
        .select("count_of_words", "len")


def longest_values(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` longest distinct values, null first; ties broken by the text."""
    v = df.select(F.col(column).alias("value")).distinct() \
        .withColumn("len", F.length("value"))
    return v.orderBy(F.col("len").desc_nulls_first(), F.col("value").asc()).limit(n)


def shortest_values(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` shortest distinct values, null last; ties broken by the text."""
    v = df.select(F.col(column).alias("value")).distinct() \
        .withColumn("len", F.length("value"))
    return v.orderBy(F.col("len").asc_nulls_last(), F.col("value").asc()).limit(n)


def distinct_key_count(df: DataFrame, columns: list[str]) -> DataFrame:
    """Number of distinct combinations of ``columns`` where none is null."""
    return df.agg(F.count_distinct(*columns).alias("n"))


def attribute_variants(df: DataFrame, key: str, attributes: Mapping[str, str]) -> DataFrame:
    """Keys that appear with more than one distinct non-null value of an attribute.

    ``attributes`` maps each attribute column to its output column name.
    ``total_rows`` counts every row of the key; output is ordered by it.
    Rows are counted per combination first, since distinct counts repeat
    their input for each attribute.
    """
    counts = [F.count_distinct(c).alias(out) for c, out in attributes.items()]
    combinations = (df.where(F.col(key).isNotNull()).groupBy(key, *attributes)
                    .agg(F.count(F.lit(1)).alias("_rows")))
    g = combinations.groupBy(key).agg(*counts, F.sum("_rows").alias("total_rows"))
    varied = None
    for out in attributes.values():
        cond = F.col(out) > 1
        varied = cond if varied is None else varied | cond
    return g.where(varied).orderBy(F.col("total_rows").desc(), F.col(key).asc())


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of a table, as stored."""
    return df.limit(n)
