"""Customer segments by recency, frequency and money spent (RFM), clustered with k-means.

Per-customer measures come from one aggregation of the fact.  The
features -- days since the last purchase, log of the number of sales and
log of the money spent -- are standardized and clustered by Spark ML's
k-means, which trains by distributed passes over the customers.
Segments are numbered by their mean spending, highest first, so segment 1
is always the most valuable group whatever order k-means found them in.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.money import amount, exact_sum
from tallyard.session import checkpoint_dir
from tallyard.sources.tables import Star


def rfm(star: Star) -> DataFrame:
    """Per customer: days since last purchase, number of sales and money spent.

    Sales without a readable date count in number and money.  A customer who has no other sales
    gets the greatest recency of all customers.
    """
    checkpoint_dir(star.fact.sparkSession)
    per_day = star.fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "date_id").agg(
        F.count(F.lit(1)).alias("_sales"), exact_sum("revenue").alias("_cents"))
    days = star.date.groupBy("date_id").agg(F.max("full_date").alias("full_date"))
    per = per_day.join(days, "date_id", "left").groupBy("customer_id").agg(
        F.max("full_date").alias("_last"), F.sum("_sales").alias("frequency"),
        F.coalesce(amount(F.sum("_cents")), F.lit(0.0)).alias("monetary")).checkpoint()
    latest = per.agg(F.max("_last")).scalar()
    earliest = per.agg(F.min("_last")).scalar()
    recency = F.datediff(latest, F.coalesce(F.col("_last"), earliest))
    return per.select("customer_id", F.coalesce(recency, F.lit(0)).alias("recency_days"),
                      "frequency", "monetary")


def customer_segments(star: Star, k: int = 4, seed: int = 7) -> DataFrame:
    """Every customer with a sale: RFM measures and a segment number 1..k."""
    measures = rfm(star).withColumns({
        "_lf": F.log1p(F.col("frequency").cast("double")),
        "_lm": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
        "_r": F.col("recency_days").cast("double")})
    assembled = VectorAssembler(inputCols=["_r", "_lf", "_lm"], outputCol="_raw") \
        .transform(measures)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster",
                   maxIter=40).fit(scaled)
    clustered = model.transform(scaled)
    # One row per cluster (at most k): rank clusters by mean spending.
    rank = (clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
            .withColumn("segment", F.row_number().over(
                Window.orderBy(F.col("_spend").desc(), F.col("_cluster")))))
    return (clustered.join(F.broadcast(rank), "_cluster")
            .select("customer_id", "recency_days", "frequency", "monetary",
                    F.col("segment").cast("int").alias("segment")))
