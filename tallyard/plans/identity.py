"""Grouping records that belong together: stores and customers linked through shared values.

Records are nodes; every shared value (a phone, an email, an address)
links all the records holding it.  Links are expressed as a star from each
record to the smallest record holding the same value, so a value shared by
a million records costs a million edges, and groups are the connected
components of those links (``tallyard.operators.graph``), of any chain
length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.parse import DIGITS_PATTERN
from tallyard.operators.graph import connected_components, star_edges
from tallyard.operators.keys import dense_number

STORE_COLUMNS = ["store_name", "store_location", "store_city", "store_state", "store_country",
                 "store_phone", "store_email"]


def store_phone_groups(feed: DataFrame) -> DataFrame:
    """Store records grouped by shared phone, email or (name, location, city).

    One row per distinct store record: its attributes, ``group_key`` (the
    smallest phone in its group, null when none) and ``group_size``.
    """
    records = feed.select(*STORE_COLUMNS).distinct()
    nodes = dense_number(records, STORE_COLUMNS, "node")
    address = F.when(F.col("store_name").isNotNull() & F.col("store_location").isNotNull()
                     & F.col("store_city").isNotNull(),
                     F.to_json(F.array("store_name", "store_location", "store_city")))
    links = nodes.select("node", F.explode(F.array(
        F.concat(F.lit("phone:"), F.col("store_phone")),
        F.concat(F.lit("email:"), F.col("store_email")),
        F.concat(F.lit("address:"), address))).alias("link"))
    components = connected_components(nodes.select("node"), star_edges(links, "node", "link"))
    grouped = nodes.join(components, "node")
    summary = grouped.groupBy("component").agg(F.min("store_phone").alias("group_key"),
                                               F.count(F.lit(1)).alias("group_size"))
    return grouped.join(summary, "component").select(*STORE_COLUMNS, "group_key", "group_size")


def customer_identity_groups(feed: DataFrame) -> DataFrame:
    """Customer ids grouped through shared email addresses (case and spaces ignored).

    One row per id seen with an email: ``group_id`` (the smallest id of its
    group), ``group_size`` (ids in the group) and ``emails`` (distinct
    emails in the group).
    """
    ids = F.trim(F.col("sale_customer_id"))
    pairs = (feed.where(F.col("customer_email").isNotNull() & ids.rlike(DIGITS_PATTERN))
             .select(ids.try_cast("int").alias("customer_id"),
                     F.lower(F.trim(F.col("customer_email"))).alias("email"))
             .where(F.col("customer_id").isNotNull())
             .distinct())
    nodes = pairs.select(F.col("customer_id").cast("bigint").alias("node")).distinct()
    edges = star_edges(pairs.select(F.col("customer_id").cast("bigint").alias("node"),
                                    "email"), "node", "email")
    components = connected_components(nodes, edges)
    members = pairs.join(components.withColumnRenamed("node", "customer_id"), "customer_id")
    summary = members.groupBy("component").agg(
        F.count_distinct("customer_id").alias("group_size"),
        F.count_distinct("email").alias("emails"))
    per_id = members.select("customer_id", "component").distinct()
    return per_id.join(summary, "component").select(
        "customer_id", F.col("component").cast("int").alias("group_id"), "group_size", "emails")
