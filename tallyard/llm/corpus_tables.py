"""Reading the text tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.session import checkpoint_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One stored table.  Also makes sure that lineage can be cut in the shared checkpoint folder."""
    checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
