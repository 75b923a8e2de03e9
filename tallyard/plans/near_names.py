"""Matching mistyped names to known ones by few edits, without comparing all pairs.

A known name is cut into one segment more than there may be edits.  An edit touches one segment at
most, so a mistyped name still holds one of them unchanged, moved by no more places than there are
edits.  Only names that share such a segment are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(c: Column | str) -> Column:
    """A name without surrounding spaces, in lower case."""
    return F.lower(F.trim(c))


def _start(length: Column, part: Column, parts: int) -> Column:
    """Where a part of a name begins, from 0; the last part ends where the next would begin."""
    return F.floor(length * part / parts).cast("int")


def near_names(delivered: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """All pairs of a delivered and a known name of one kind that are at most so many edits apart.

    Both frames have kind and name.  Repeated names count once, null ones match nothing, and case
    and surrounding spaces make a difference here.  An edit inserts, deletes or replaces one
    character.  Returns kind, delivered_name, known_name and edits.
    """
    parts = most + 1
    segment = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("part")
    size = F.length("name")
    known = (known.where("name IS NOT NULL").select("kind", "name").distinct()
             .select("kind", F.col("name").alias("known_name"), "name", size.alias("size"), segment)
             .withColumn("from", _start(F.col("size"), F.col("part"), parts))
             .withColumn("to", _start(F.col("size"), F.col("part") + 1, parts))
             .select("kind", "known_name", "size", "part",
                     F.substring("name", F.col("from") + 1, F.col("to") - F.col("from")).alias("segment")))
    sizes = F.explode(F.sequence(F.greatest(size - most, F.lit(0)), size + most)).alias("size")
    asked = (delivered.where("name IS NOT NULL").select("kind", "name").distinct()
             .select("kind", "name", sizes).select("*", segment)
             .withColumn("from", _start(F.col("size"), F.col("part"), parts))
             .withColumn("long", _start(F.col("size"), F.col("part") + 1, parts) - F.col("from"))
             .select("kind", F.col("name").alias("delivered_name"), "size", "part", "long",
                     F.explode(F.sequence(F.greatest(F.col("from") - most, F.lit(0)), F.col("from") + most)).alias("at"))
             .select("kind", "delivered_name", "size", "part",
                     F.substring("delivered_name", F.col("at") + 1, F.col("long")).alias("segment")).distinct())
    edits = F.levenshtein("delivered_name", "known_name", most)
    return (asked.join(known, ["kind", "size", "part", "segment"])
            .select("kind", "delivered_name", "known_name", edits.alias("edits")).where("edits >= 0").distinct())
