"""File-by-file loads that stop and resume, and merging a delivery into the star."""

import tempfile

from pyspark.sql import functions as F

from tallyard.plans import incremental
from tallyard.plans import warehouse as wh
from tallyard.sources.tables import read_feed


def _customers(spark, state):
    return sorted(tuple(r) for r in spark.read.parquet(f"{state}/customer").collect())


def test_stops_and_repeats_do_not_change_the_result(spark, sf0001):
    # Made-up second file: one known customer with changed attributes and one new id.
    feed = read_feed(spark, sf0001)
    extra = (feed.where(F.col("sale_customer_id").isin("1", "2")).limit(2)
             .withColumn("src_file", F.lit("pet_sales_999_9999.csv"))
             .withColumn("customer_country", F.lit("Nowhere"))
             .withColumn("sale_customer_id",
                         F.when(F.col("sale_customer_id") == "2", "999999")
                         .otherwise(F.col("sale_customer_id"))))
    both = feed.unionByName(extra)
    one_go = tempfile.mkdtemp(prefix="inc-")
    incremental.load_files_incrementally(both, one_go)
    stepwise = tempfile.mkdtemp(prefix="inc-")
    while incremental.load_files_incrementally(both, stepwise, max_files=1):
        pass
    # Offering everything again applies nothing and changes nothing.
    assert incremental.load_files_incrementally(both, stepwise) == []
    assert _customers(spark, one_go) == _customers(spark, stepwise)
    batched = tempfile.mkdtemp(prefix="inc-")
    incremental.load_files_incrementally(both, batched, files_per_batch=2)
    assert _customers(spark, batched) == _customers(spark, stepwise)
    rows = {r.customer_id: r for r in spark.read.parquet(f"{stepwise}/customer").collect()}
    assert rows[1].customer_country != "Nowhere"
    assert rows[999999].first_file == "pet_sales_999_9999.csv"
    expected = {r.customer_id for r in wh.wh_customer(both).collect()}
    assert set(rows) == expected


def test_many_waiting_files_are_dealt_into_few_batches(spark, sf0001):
    # Made-up deliveries: the same lines split into twenty files.
    feed = read_feed(spark, sf0001).withColumn("src_file", F.format_string("part_%02d.csv", F.col("id").cast("int") % 20))
    state, single = tempfile.mkdtemp(prefix="inc-"), tempfile.mkdtemp(prefix="inc-")
    assert len(incremental.load_files_incrementally(feed, state)) == 20
    # The list of applied files is added to once per batch.
    written = spark.read.parquet(f"{state}/_applied").select("src_file", F.input_file_name().alias("f")).collect()
    batches = {r.f.rsplit("/", 1)[1].split("-", 2)[2].rsplit("-c", 1)[0] for r in written}
    assert len(written) == 20 and len(batches) <= incremental.MAX_BATCHES
    incremental.load_files_incrementally(feed, single, files_per_batch=20)
    assert _customers(spark, state) == _customers(spark, single)
