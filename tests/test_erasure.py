"""Erasure of hand-made customers from the feed and the star."""

from pyspark.sql import functions as F

from tallyard.plans import erasure


def test_few_requests_leave_the_lines_where_they_are(spark, capsys):
    requests = spark.range(3).select(F.col("id").alias("customer_id")).checkpoint()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the requests came from large tables
    try:
        erasure._requested(spark.range(10), requests, F.col("id"), "asked").explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
