"""Erasing the personal data of customers who ask for it, while all their sales stay.

The erased feed and star tables are released together (see ``tallyard.sinks.releases``), so
readers never find a customer erased from one table and present in another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyard.functions.parse import is_digits, to_long
from tallyard.operators.joins import sent_if_few
from tallyard.sinks.releases import Releases
from tallyard.sources.tables import FEED_COLUMNS

PERSONAL = ["sale_customer_id", *[c for c in FEED_COLUMNS if c.startswith("customer_")]]


def _email() -> Column:
    """An address to compare by; blank ones are null and so equal nothing."""
    plain = F.lower(F.trim("customer_email"))
    return F.when(plain != "", plain)


def _line_customer() -> Column:
    return F.when(is_digits("sale_customer_id"), to_long("sale_customer_id"))


def _requested(rows: DataFrame, requests: DataFrame, key: Column, name: str) -> DataFrame:
    """The rows with a column that tells whether their key is among the requests, which are distinct."""
    asked = sent_if_few(requests.select(requests[0].alias(f"_{name}"), F.lit(True).alias(name)))
    return (rows.withColumn("_key", key).join(asked, F.col("_key") == F.col(f"_{name}"), "left")
            .drop("_key", f"_{name}").withColumn(name, F.coalesce(name, F.lit(False))))


def _emails(feeds: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """The addresses on all lines of the requested customers."""
    found = [_requested(feed.select("sale_customer_id", "customer_email"), requests, _line_customer(), "asked")
             .where("asked").select(_email().alias("email")).where("email IS NOT NULL") for feed in feeds.values()]
    emails = found[0]
    for other in found[1:]:
        emails = emails.unionByName(other)
    return emails.distinct()


def erase_customers(kept: Releases, feeds: Mapping[str, DataFrame], customers: DataFrame, fact: DataFrame,
                    requests: DataFrame) -> dict[str, int]:
    """Release the feed tables, dim_customer and fact_sales without the requested customers' data.

    `requests` has customer_id.  A feed line belongs to a request by its customer id, or by an
    e-mail address that stands on a line with such an id; case and spaces around it make no
    difference.  Such lines lose the customer's id and details and keep all else.  dim_customer
    loses the rows of the requested ids, and their sales keep everything but the id.  Running it
    again on the result changes nothing.  Returns the number of rows changed in each table.
    """
    requests = requests.select("customer_id").distinct().checkpoint()
    emails = _emails(feeds, requests).checkpoint()
    seen = {name: Observation() for name in (*feeds, "dim_customer", "fact_sales")}

    def counted(rows: DataFrame, name: str, changed: Column) -> DataFrame:
        return rows.observe(seen[name], F.count_if(changed).alias("rows"))

    def erased_feed(name: str) -> DataFrame:
        lines = _requested(_requested(feeds[name], requests, _line_customer(), "by_id"), emails, _email(), "by_email")
        asked = F.col("by_id") | F.col("by_email")
        return counted(lines, name, asked).select(
            *[F.when(~asked, F.col(c)).alias(c) if c in PERSONAL else c for c in feeds[name].columns])

    def erased_customers() -> DataFrame:
        rows = _requested(customers, requests, F.col("customer_id"), "by_id")
        return counted(rows, "dim_customer", F.col("by_id")).where("NOT by_id").drop("by_id")

    def erased_fact() -> DataFrame:
        rows = _requested(fact, requests, F.col("customer_id"), "by_id")
        return counted(rows, "fact_sales", F.col("by_id")).withColumn(
            "customer_id", F.when(~F.col("by_id"), F.col("customer_id"))).select(*fact.columns)

    kept.publish({**{name: lambda n=name: erased_feed(n) for name in feeds},
                  "dim_customer": erased_customers, "fact_sales": erased_fact})
    return {name: observation.get["rows"] for name, observation in seen.items()}
