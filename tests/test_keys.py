"""Dense numbering, first row per key and insert-if-absent on small hand-made rows."""

from pyspark.sql import functions as F

from tallyard.operators.keys import dense_number, first_per_key, insert_ignore

# Rows are made up for the test: repeated keys, nulls and exact copies.
ROWS = [(3, "b"), (1, None), (2, "a"), (1, "z"), (None, "q"), (2, "a"), (2, "a"), (5, None)]


def test_dense_number_orders_nulls_first_without_gaps(spark):
    df = spark.createDataFrame(ROWS, "k int, v string")
    out = sorted((r.seq, r.k, r.v) for r in dense_number(df, ["k", "v"], "seq").collect())
    assert [s for s, _, _ in out] == list(range(1, len(ROWS) + 1))
    expected = sorted(ROWS, key=lambda r: ((r[0] is not None, r[0] or 0),
                                           (r[1] is not None, r[1] or "")))
    assert [(k, v) for _, k, v in out] == expected


def test_dense_number_same_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"))
    one = {(r.a, r.b, r.seq) for r in dense_number(df, ["a", "b"], "seq", 3).collect()}
    two = {(r.a, r.b, r.seq) for r in dense_number(df.repartition(7), ["a", "b"], "seq", 13)
           .collect()}
    # Equal (a, b) rows may swap numbers, so compare the number ranges per value.
    def spans(rows):
        out = {}
        for a, b, s in rows:
            lo, hi = out.get((a, b), (s, s))
            out[(a, b)] = (min(lo, s), max(hi, s))
        return out
    assert spans(one) == spans(two)


def test_dense_number_splits_a_hot_key_across_partitions(spark):
    # A third of the rows share one key; the unique tie-break lets ranges split that run.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"))
    numbered = dense_number(df, ["k"], "seq", num_partitions=6)
    sizes = [r["count"] for r in
             numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(sizes) == 6000
    assert max(sizes) < 2 * 6000 / 6
    seqs = sorted(r.seq for r in numbered.select("seq").collect())
    assert seqs == list(range(1, 6001))


def test_first_per_key_takes_earliest_line(spark):
    # Made-up delivery lines: file, line number, key, value.
    lines = spark.createDataFrame(
        [("f2", "1", "k1", "late"), ("f1", "10", "k1", "second"), ("f1", "9", "k1", "first"),
         ("f1", "2", "k2", None), ("f1", "2", "k2", None), ("f3", "1", None, "nokey")],
        "src_file string, id string, key string, value string")
    got = {r.key: r.value for r in first_per_key(
        lines, ["key"], [F.col("src_file"), F.col("id").cast("long")], ["value"]).collect()}
    assert got == {"k1": "first", "k2": None, None: "nokey"}


def test_insert_ignore_keeps_known_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old")], "id int, name string")
    incoming = spark.createDataFrame([(1, "new", 1), (2, "b2", 2), (2, "b1", 1), (None, "x", 0)],
                                     "id int, name string, pos int")
    once = insert_ignore(target, incoming, ["id"], [F.col("pos")])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "old"), (2, "b1")]
    twice = insert_ignore(once, incoming, ["id"], [F.col("pos")])
    assert sorted(tuple(r) for r in twice.collect()) == [(1, "old"), (2, "b1")]
