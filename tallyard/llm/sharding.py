"""Balanced shards by range partitioning on sampled splitters.

Records are ordered by the checksum of their text, then by a hash of their id, so equal texts
lie side by side.  A sample that favours large records gives the splitters between key ranges;
ranges that still hold too much are cut again.  Exact sizes of the ranges then place every
record on one line of bytes, which is cut into shards of near equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sampled keys drawn for each range; more of them make the ranges more even.
SAMPLES_PER_RANGE = 8
_TAIL_BITS = 31


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below the key, by binary search."""
    if not splitters:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    bounds = F.expr(f"array({','.join(f'{s}L' for s in splitters)})")
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda low, step: F.when(
            (low + step <= len(splitters)) & (F.get(bounds, low + step - 1) <= key),
            low + step).otherwise(low))


def sample_splitters(sized: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantile boundaries of the keys by bytes, from a sample weighted by size.

    A record enters the sample with a probability in proportion to its size, so at most about
    SAMPLES_PER_RANGE * ranges keys are sorted together.  Splitters inside one checksum stay only
    if the checksum fills a whole range; others move to where its records begin.
    """
    weight = max(1.0, total / (ranges * SAMPLES_PER_RANGE))
    chance = F.pmod(F.xxhash64("key", F.lit("splitters")), F.lit(1 << 30)) / (1 << 30)
    sampled = (sized.where(chance < F.col("size") / weight)
               .select("key", F.greatest(F.col("size").cast("double"), F.lit(weight)).alias("w")))
    running = F.sum("w").over(Window.orderBy("key", "w").rowsBetween(Window.unboundedPreceding, 0))
    step = total / ranges
    found = [r["key"] for r in (
        sampled.withColumn("upto", running)
        .where(F.floor(F.col("upto") / step) > F.floor((F.col("upto") - F.col("w")) / step))
        .select("key").distinct().orderBy("key").limit(2 * ranges).collect())]
    checksums = [k >> _TAIL_BITS for k in found]
    heavy = {a for a, b in zip(checksums, checksums[1:]) if a == b}
    return sorted({k if c in heavy else c << _TAIL_BITS for k, c in zip(found, checksums)})


def shard_by_bytes(docs: DataFrame, shards: int = 16, ranges_per_shard: int = 64,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every record with its shard and its place there, shards being near equal in bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, law ("bytes"), shard
    (from 0), slot (from 0, without gaps in a shard) and grown_shard (null: this law moves
    records when the number of shards changes).  Equal texts share a shard unless they fill more
    than a 64th of one.  A null text counts as an empty one; null and repeated ids are kept, one
    row each; other columns are ignored.  An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"))
    tail = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _TAIL_BITS))
    sized = sized.withColumn(
        "key", F.shiftleft("text_crc32", _TAIL_BITS) + tail).checkpoint()
    total = sized.agg(F.sum("size")).first()[0] or 1
    ranges = shards * ranges_per_shard
    splitters = sample_splitters(sized, total, ranges)
    ranged = sized.withColumn("range", _range_of(F.col("key"), splitters))

    # Each table below has a row for each range or part of one: at most a few thousand.
    share = total / ranges
    full = (ranged.groupBy("range")
            .agg(F.sum("size").alias("held"), F.min("key").alias("low"), F.max("key").alias("high"))
            .select("range", "low", "high", F.when(F.col("held") > 3 * share,
                                                   F.ceil(F.col("held") / share))
                    .otherwise(1).alias("parts")))
    cut = (F.col("key") - F.col("low")) / (F.col("high") - F.col("low") + F.lit(1.0))
    parted = (ranged.join(F.broadcast(full), "range")
              .withColumn("part", F.least(F.floor(cut * F.col("parts")), F.col("parts") - 1))
              .drop("low", "high", "parts"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parted.groupBy("range", "part")
               .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("range", "part",
                       F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")))

    inside = Window.partitionBy("range", "part").orderBy("text_crc32", "key", "doc_id")
    copies = Window.partitionBy("range", "part", "text_crc32")
    placed = (parted.join(F.broadcast(offsets), ["range", "part"])
              .withColumn("row", F.col("rows_before") + F.row_number().over(inside) - 1)
              .withColumn("start", F.col("bytes_before") - F.col("size") + F.sum("size").over(
                  inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("group_bytes", F.sum("size").over(copies))
              .withColumn("group_start", F.min("start").over(copies)))
    middle = F.when(F.col("group_bytes") <= total / (shards * 64),
                    F.col("group_start") + F.col("group_bytes") / 2
                    ).otherwise(F.col("start") + F.col("size") / 2)
    placed = placed.withColumn(
        "shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row") - F.col("first_row")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
