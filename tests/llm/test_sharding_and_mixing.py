"""Shards and source mixes: totals, order, determinism and odd rows."""

import math
import random
import zlib
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from tallyard.llm.mixing import mix_sources
from tallyard.llm.sharding import shard_by_bytes


def test_shards_are_near_equal_and_gapless_with_a_hot_text(spark):
    # A third of the rows are copies of one text.
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 3 == 0, F.lit("hot text " * 9)).otherwise(
        F.repeat(F.concat(F.lit("w"), F.col("id").cast("string")), (F.col("id") % 40).cast("int"))).alias("text"))
    rows = shard_by_bytes(docs, shards=7).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    sizes, slots, shards_of = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law) == (len(text) + 1, zlib.crc32(text), "bytes")
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shards_of[text].add(r.shard)
    assert sorted(sizes) == list(range(7))
    mean = sum(sizes.values()) / 7
    assert all(abs(s - mean) < 0.03 * mean for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    hot = shards_of.pop(b"hot text " * 9)
    assert len(hot) < 7 and all(len(s) == 1 for s in shards_of.values())


def test_shards_keep_odd_rows(odd_docs, no_docs):
    rows = shard_by_bytes(odd_docs, shards=4).collect()
    assert len(rows) == odd_docs.count()
    assert {r["size"] for r in rows if r.doc_id in (100, 101)} == {1}
    assert shard_by_bytes(no_docs).count() == 0


def test_mix_meets_targets(spark):
    # Made-up sources of 100, 1000 and 4000 words; a small one stops at three times its size.
    docs = spark.range(510).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 10).alias("text"),
        F.when(F.col("id") < 10, "c").when(F.col("id") < 110, "b").otherwise("a").alias("source"))
    rows = mix_sources(docs).collect()
    by_size = defaultdict(list)
    for r in rows:
        by_size[r.source_size].append(r)
        assert r["size"] == 10 and r.taken == r.copies * 10 <= 30
    assert {s: round(r[0].target, 6) for s, r in by_size.items()} == {100: 300, 1000: 3000, 4000: 1800}
    assert all(abs(sum(x.taken for x in r) - r[0].target) <= 10 for r in by_size.values())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))


def test_a_long_document_does_not_end_the_mix(spark):
    # In each made-up source one document holds a third of the words; the others have ten each.
    docs = spark.range(1200).select(
        F.col("id").alias("doc_id"), (F.col("id") % 12).cast("string").alias("source"),
        F.repeat(F.lit("w "), F.when(F.col("id") < 12, 500).otherwise(10)).alias("text"))
    taken = defaultdict(int)
    for r in mix_sources(docs.withColumn("source", F.concat(F.lit("s"), "source")), weights=(1, 2, 3)).select(
            (F.col("doc_id") % 12).alias("source"), "taken", "target").collect():
        taken[r.source, r.target] += r.taken
    assert len(taken) == 12 and all(abs(n - target) <= 10 for (_, target), n in taken.items())


def _spark_hash(*values):
    """Spark's xxhash64 of integers and texts."""
    seed = 42
    for v in values:
        if v is not None:
            seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else v.to_bytes(8, "little"), seed)
    return seed


def _plain_mix(docs, likings, target):
    """Copies of each document (id, text) of one source: whole copies, then one pass in Pareto order."""
    size = [len(text.split()) for _, text in docs]
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        if sum(s * min(3, level * l) for s, l in zip(size, likings)) < target:
            low = level
        else:
            high = level
    expected = [min(3, high * l) for l in likings]
    copies = [math.floor(e) for e in expected]
    left = target - sum(c * s for c, s in zip(copies, size))

    def rank(i):
        u = (_spark_hash(*docs[i], "mix") % 2**40 + 0.5) / 2**40
        chance = expected[i] - copies[i]
        return u / (1 - u) / (chance / (1 - chance))
    skipped = []
    for i in sorted((i for i in range(len(docs)) if copies[i] < 3), key=rank):
        if size[i] <= left:
            copies[i] += 1
            left -= size[i]
        else:
            skipped.append((abs(left - size[i]), rank(i), i))
    if skipped and min(skipped)[0] < left:
        copies[min(skipped)[2]] += 1
    return copies


def test_mix_equals_a_plain_pass_in_order(spark):
    # Two made-up sources of texts with 1 to 90 words, sampled with unequal odds.
    rng = random.Random(5)
    rows = [(i, f"t{i} " + "w " * rng.choice([0, 1, 2, 5, 9, 40, 89]), "ab"[i % 3 == 0], 2.0 ** rng.randint(-2, 1))
            for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liking double")
    mixed = {r.doc_id: r for r in mix_sources(docs, (1, 3), preference=F.col("liking")).collect()}
    seen = set()
    for source in "ab":
        own = [r for r in rows if r[2] == source]
        copies = _plain_mix([r[:2] for r in own], [r[3] for r in own], mixed[own[0][0]].target)
        assert [mixed[r[0]].copies for r in own] == copies
        seen |= set(copies)
    assert seen == {0, 1, 2, 3}


def test_rows_without_ids_mix_alike_in_any_order(spark):
    docs = spark.range(600).select(
        F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("t"), F.col("id") % 200, F.repeat(
            F.lit(" w"), (F.col("id") % 200 % 7).cast("int"))).alias("text"),
        F.when(F.col("id") % 200 % 4 == 0, "a").otherwise("b").alias("source"))
    first, again = (Counter(map(tuple, mix_sources(d).collect()))
                    for d in (docs, docs.orderBy(F.xxhash64("text")).repartition(3)))
    assert first == again


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"),
                                    F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"))
    liked = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    taken = {r.even: r.n for r in mix_sources(docs, weights=(1, 3), preference=liked)
             .groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.sum("copies").alias("n")).collect()}
    assert 2.2 * taken[False] < taken[True]


def test_mix_keeps_odd_rows(odd_docs, no_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r["size"] for r in rows if r.doc_id in (100, 101, 102)} == {0}
    assert mix_sources(no_docs).count() == 0
