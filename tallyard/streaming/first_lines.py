"""The first delivered line of every customer, seller and product, kept while files arrive.

First is what stands first in the order of files and lines, whatever arrived first.  A minimum
takes arrivals in any order, and taking a file again changes nothing, so late files, restarts and
repeated batches need no care.  Each change becomes current at once (see ``tallyard.sinks.releases``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.parse import is_digits, to_long
from tallyard.sinks.releases import Releases
from tallyard.streaming.jobs import run_stream

ENTITIES = ("customer", "seller", "product")
_KEY, _FIRST = ["entity", "entity_id"], ["first_file", "first_line"]


def _entity_lines(lines: DataFrame) -> DataFrame:
    """entity, entity_id, first_file and first_line of every feed line; ids that are no digits are skipped."""
    ids = [F.struct(F.lit(e).alias("entity"),
                    F.when(is_digits(f"sale_{e}_id"), to_long(f"sale_{e}_id")).alias("entity_id")) for e in ENTITIES]
    return lines.select(F.inline(F.array(*ids)), F.col("src_file").alias("first_file"),
                        to_long("id").alias("first_line")).where("entity_id IS NOT NULL")


def _earliest(rows: DataFrame) -> DataFrame:
    """The first of the rows of every entity, and whether it differs from the one that is `known`."""
    first, known = F.min(F.struct(*_FIRST)), F.min("known")
    return (rows.groupBy(*_KEY).agg(first.alias("first"), (known.isNull() | (first < known)).alias("changed"))
            .select(*_KEY, "first.*", "changed"))


def keep_first_lines(stream: DataFrame, kept: Releases, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table `first_lines` in a place of releases right for the files that have arrived."""
    def take(batch: DataFrame, _: int) -> None:
        rows = _entity_lines(batch).withColumn("known", F.lit(None).cast("struct<first_file:string,first_line:bigint>"))
        if kept.finished():
            rows = rows.unionByName(kept.read("first_lines").withColumn("known", F.struct(*_FIRST)))
        found = _earliest(rows).persist()
        if not kept.finished() or not found.where("changed").isEmpty():
            kept.publish({"first_lines": lambda: found.drop("changed")})
        found.unpersist()

    # A batch hands over every column of its stream, so those that aren't needed are left out before.
    needed = stream.select("src_file", "id", *[f"sale_{e}_id" for e in ENTITIES])
    writer = needed.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return run_stream(stream.sparkSession, writer, trigger)
