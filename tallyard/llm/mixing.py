"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target of words.  A document's expected number of copies is its source's
target over its source's size; the whole part of it is taken for certain.  What is left of the
target goes to documents in the order of their random odds divided by their inclusion odds.
One that is longer than the words still missing is passed over and the order goes on, until none
fits, so each source's total is fixed and not only expected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: The sampling order is summed in slices, so many for each doubling of the rank, before any is sorted.
SLICES = 1024
#: Preferences are rounded to so many steps for each doubling.
STEPS = 4
#: The sampling order within a source; ties go by text, then id, and rows equal in both are alike.
ORDER = ("rank", "tie", "row")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, wanted) to the same and target.

    Weights are dealt to the sources in code point order, null last, over and over.  A target
    stops at max_repeats times its source's size; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    listed = (sizes.withColumn("weight", F.get(dealt, (F.row_number().over(order) - 1) % len(weights)))
              .withColumn("most", F.col("source_size") * max_repeats))
    # In the order in which sources reach their limit, the level of words per unit of weight is
    # highest just where the limits stop to bind.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (listed.withColumn("level", level)
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "most", "level"))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def _same_source() -> Column:
    return F.col("source").eqNullSafe(F.col("of_source"))


def _copies_per_liking(classes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Expected copies for each unit of preference: (of_source, liked, size) to (of_source, per_liking).

    Documents stop at max_repeats copies.  The most preferred reach that first, and the rest of
    the target goes to the others, so the expected words of a source are its target.
    """
    falling = Window.partitionBy("of_source").orderBy(F.col("liked").desc())
    earlier = falling.rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("target") - max_repeats * F.coalesce(F.sum("size").over(earlier), F.lit(0))
    shared = F.sum(F.col("size") * F.col("liked")).over(falling.rowsBetween(0, Window.unboundedFollowing))
    return (classes.join(targets.select("source", "target"), _same_source())
            .withColumn("level", F.try_divide(missing, shared))
            .groupBy("of_source").agg(F.coalesce(F.max("level"), F.lit(0.0)).alias("per_liking")))


def _narrowed(gaps: DataFrame, drawn: DataFrame) -> DataFrame:
    """What each source still misses after a draw."""
    used = drawn.groupBy("source").agg(F.sum("size").alias("used"))
    return (gaps.join(used, _same_source(), "left")
            .select("of_source", (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap")).checkpoint())


def _first_draw(open_rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """The documents of each source in order, up to the first that its gap has no room for."""
    fitting = (open_rows.join(gaps, _same_source()).drop("of_source").where(F.col("size") <= F.col("gap")))
    earlier = Window.partitionBy("of_source").orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (fitting.groupBy(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"))
              .agg(F.sum("size").alias("room"))
              .withColumn("before", F.coalesce(F.sum("room").over(earlier), F.lit(0))).drop("room"))
    inside = Window.partitionBy("source", "slice").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    return (fitting.join(slices, _same_source() & (F.col("slice") == F.col("of_slice")))
            .where(F.col("before") < F.col("gap"))
            .withColumn("upto", F.col("before") + F.sum("size").over(inside))
            .where(F.col("upto") <= F.col("gap")).select("source", "row", "size"))


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through each source's rows in order and take those that the gap still has room for."""
    source, left = object(), 0
    for batch in batches:
        fits = []
        for of, gap, size in zip(*[batch.column(c).to_pylist() for c in ("source", "gap", "size")]):
            if of != source:
                source, left = of, gap
            fits.append(size <= left)
            left -= size if fits[-1] else 0
        yield batch.select(["source", "row", "size"]).filter(pa.array(fits, pa.bool_()))


def _second_draw(waiting: DataFrame, gaps: DataFrame) -> DataFrame:
    """The later documents that still fit, in order, once the first draw has met one that does not.

    The gap of a source is then smaller than one document.  Of its documents with s words at most
    gap / s can fit, and they are the first of that size, so only the slices that hold them are
    gone through, as a sorted stream.
    """
    fitting = waiting.join(gaps, _same_source()).drop("of_source").where(F.col("size") <= F.col("gap"))
    earlier = (Window.partitionBy("of_source", "of_size").orderBy("of_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    slices = (fitting.groupBy(F.col("source").alias("of_source"), F.col("size").alias("of_size"),
                              F.col("slice").alias("of_slice")).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows"))
    return (fitting.join(slices, _same_source() & (F.col("size") == F.col("of_size"))
                         & (F.col("slice") == F.col("of_slice")))
            .where((F.col("before") + 1) * F.col("size") <= F.col("gap"))
            .select("source", *ORDER, "size", "gap")
            .repartition("source").sortWithinPartitions("source", *ORDER)
            .mapInArrow(_fill, "source string, row long, size long"))


def plain_text_share(text: Column) -> Column:
    """Words over words and digits or symbols: near 1 for prose, low for tables, code and junk."""
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))
    marks = F.coalesce(F.regexp_count(text, F.lit(r"[0-9#*$%&|<>{}=_@/\\]")), F.lit(0))
    return (words + 1) / (words + marks + 1)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
                preference: Column | None = None, seed: str = "mix", id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, sources coming near their targets in words.

    Returns doc_id, size (words), source_size, target (of the source), copies and taken (words,
    repeats counted), one row for each input row.  preference, a positive number, makes
    documents of a source more or less likely in proportion; by default it is the share of plain
    words in the text.  It is rounded to quarter powers of two.  The last place of a
    source goes to the document that fits best into the words still missing.  Null texts have no
    words and a null source is a source of its own.  Repeated rows count each.  The same rows
    give the same mix on every run and in any order, whatever their ids.  An empty table gives an
    empty result.
    """
    liked = plain_text_share(F.col(text_col)) if preference is None else preference.cast("double")
    liked = F.coalesce(F.pow(F.lit(2.0), F.round(STEPS * F.log2(F.greatest(liked, F.lit(1e-9)))) / STEPS),
                       F.lit(1.0))
    u = (F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        liked.alias("liked"), u.alias("u"), F.xxhash64(F.col(text_col), F.col(id_col)).alias("tie")
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    classes = (sized.groupBy(F.col("source").alias("of_source"), "liked").agg(F.sum("size").alias("size"))
               .checkpoint())
    targets = source_targets(classes.groupBy(F.col("of_source").alias("source"))
                             .agg(F.sum("size").alias("source_size")), weights, max_repeats).checkpoint()
    levels = (_copies_per_liking(classes, targets, max_repeats)
              .join(targets, _same_source()).drop("source").checkpoint())
    rank = _odds(F.col("u")) / _odds(F.col("chance"))
    ranked = (sized.join(levels, _same_source()).drop("of_source")
              .withColumn("expected", F.least(F.col("per_liking") * F.col("liked"), F.lit(float(max_repeats))))
              .withColumn("whole", F.floor("expected"))
              .withColumn("chance", F.greatest(F.col("expected") - F.col("whole"), F.lit(1e-12)))
              .withColumn("rank", rank)
              .withColumn("slice", F.floor(SLICES * F.log2("rank")))
              .withColumn("open", (F.col("whole") < max_repeats) & (F.col("size") > 0))
              .select("doc_id", "source", "row", "tie", "size", "source_size", "target", "whole", "open",
                      "rank", "slice")).checkpoint()
    gaps = (ranked.groupBy(F.col("source").alias("of_source"))
            .agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("gap")).checkpoint())

    waiting = ranked.where("open").select("source", *ORDER, "slice", "size")
    first = _first_draw(waiting, gaps).checkpoint()
    gaps = _narrowed(gaps, first)
    second = _second_draw(waiting.join(first.select("row"), "row", "left_anti"), gaps).checkpoint()
    gaps = _narrowed(gaps, second)
    drawn = first.unionByName(second).select("row", F.lit(1).alias("drawn"))
    chosen = ranked.join(drawn, "row", "left").checkpoint()

    misfit = F.abs(F.col("gap") - F.col("size"))
    last = (chosen.where(F.col("open") & F.col("drawn").isNull())
            .join(gaps, _same_source()).where(misfit < F.col("gap"))
            .groupBy("source").agg(F.min(F.struct(misfit, *ORDER)).alias("best"))
            .select(F.col("best.row").alias("row"), F.lit(1).alias("fits")))
    copies = F.col("whole") + F.coalesce("drawn", "fits", F.lit(0))
    return (chosen.join(last, "row", "left")
            .select("doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"),
                    (copies * F.col("size")).cast("long").alias("taken")))
