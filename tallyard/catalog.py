"""Named jobs over a data folder.

Each function takes a session and the folder holding the stored tables
(``<name>.parquet``) and returns the job's result as a DataFrame.  Jobs that
write tables put them in a fresh folder under the session's work area (see
``tallyard.session.work_dir``).
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.parse import cut, to_int
from tallyard.operators.keys import dense_number, first_per_key, insert_ignore
from tallyard.plans import (
    analytics,
    checks,
    delivery_profile,
    dependencies,
    forecast,
    history,
    identity,
    incremental,
    lasting_keys,
    profiling,
    recommend,
    repair,
    reports,
    segments,
    totals,
    validation,
)
from tallyard.plans import star as star_plan
from tallyard.plans import warehouse as wh
from tallyard.sources.feed import type_feed
from tallyard.session import checkpoint_dir, work_dir
from tallyard.sinks import ddl, payloads
from tallyard.sinks.publish import publish_reports as publish_all
from tallyard.sinks.publish import side_table
from tallyard.sinks.releases import Releases
from tallyard.sinks.stores import Store, check_unique_keys, file_stores
from tallyard.sources.tables import STAR_TABLES, read_feed, read_star, read_table, star_sql

log = logging.getLogger(__name__)

#: Sales by year, product category and store country, as an analyst would ask for them.
YEARLY_CATEGORY_SALES = """
SELECT d.year, p.product_category, s.store_country, COUNT(DISTINCT f.customer_id) AS customers,
       SUM(f.quantity) AS units, SUM(f.revenue) AS revenue
FROM fact_sales f
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_store s ON f.store_id = s.store_id
GROUP BY d.year, p.product_category, s.store_country
"""


# --- star reports -------------------------------------------------------------

def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by units sold, with revenue."""
    return reports.top_products(read_star(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and distinct transactions per product category."""
    return reports.revenue_by_category(read_star(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten customers by money spent, with order count and mean order value."""
    return reports.top_customers(read_star(spark, data_dir))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers, revenue and mean sale value per customer country."""
    return reports.customers_by_country(read_star(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count, revenue, mean revenue and units per calendar month."""
    return reports.monthly_trends(read_star(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five stores by revenue."""
    return reports.top_stores(read_star(spark, data_dir))


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty best-selling products by units sold."""
    return reports.popular_products(read_star(spark, data_dir))


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty products with the highest mean review rating on their sales."""
    return reports.product_ratings(read_star(spark, data_dir))


def lowest_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty products with the lowest mean review rating on their sales."""
    return reports.lowest_rated_products(read_star(spark, data_dir))


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count, revenue, mean order value and units per year."""
    return reports.yearly_revenue(read_star(spark, data_dir))


def stores_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with sales, revenue and sales count per store country and city."""
    return reports.stores_by_location(read_star(spark, data_dir))


def top_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most-reviewed products with mean rating and revenue."""
    return reports.top_reviews(read_star(spark, data_dir))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five suppliers by revenue, with distinct transactions and mean unit price."""
    return reports.top_suppliers(read_star(spark, data_dir))


def suppliers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers with sales, revenue and mean unit price per supplier country."""
    return reports.suppliers_by_country(read_star(spark, data_dir))


def rating_sales_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue and units per review rating rounded to one decimal."""
    return reports.rating_sales_buckets(read_star(spark, data_dir))


# --- analytics ----------------------------------------------------------------

def rating_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of review rating and revenue, overall and per category."""
    return analytics.rating_revenue_correlation(read_star(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, year and grand totals of sales in one result."""
    return analytics.revenue_rollup(read_star(spark, data_dir))


def approx_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per customer country (HyperLogLog++)."""
    return analytics.approx_customers_by_country(read_star(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th revenue percentile per category."""
    return analytics.approx_revenue_quantiles(read_star(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least one percent of all sales rows."""
    return analytics.approx_top_products(read_star(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's unit sales for three months to come, tested on the last three.

    The forecasts and each store's error in the tested months are written to a fresh work folder.
    """
    out, star = work_dir(spark, "forecast"), read_star(spark, data_dir)
    forecast.sales_forecast(star.fact, star.date).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    forecast.store_errors(forecasts).write.parquet(f"{out}/tested_errors")
    return forecasts


# --- profiling ----------------------------------------------------------------

def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lengths of product descriptions: the ten greatest and how many values have each."""
    return profiling.length_histogram(read_feed(spark, data_dir), "product_description")


def longest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest distinct product descriptions."""
    return profiling.longest_values(read_feed(spark, data_dir), "product_description")


def shortest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten shortest distinct store states."""
    return profiling.shortest_values(read_feed(spark, data_dir), "store_state")


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (supplier name, store name) pairs, to size the supplier-store bridge."""
    return profiling.distinct_key_count(read_feed(spark, data_dir),
                                        ["supplier_name", "store_name"])


def attribute_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store names seen with more than one value of a store attribute."""
    return profiling.attribute_variants(read_feed(spark, data_dir), "store_name", {
        "store_location": "location_variants", "store_city": "city_variants",
        "store_state": "state_variants", "store_country": "country_variants",
        "store_phone": "phone_variants", "store_email": "email_variants"})


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the landed feed and the six star tables."""
    names = ["pet_feed"] + STAR_TABLES
    return profiling.table_row_counts({n: read_table(spark, data_dir, n) for n in names})


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rows of the sales fact."""
    return profiling.preview(read_table(spark, data_dir, "fact_sales"), 20)


def profile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of every column of the files in both deliveries, the second taken without reading the first."""
    kept = Releases(spark, work_dir(spark, "profiles"))
    for name in ("pet_feed", "pet_feed_next"):
        delivery_profile.profile_delivery(kept, read_table(spark, data_dir, name))
    return delivery_profile.read_profiles(kept)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns determine which others within the feed's customers, sellers, products, stores and suppliers."""
    checkpoint_dir(spark)
    return dependencies.column_dependencies(read_feed(spark, data_dir))


# --- checks -------------------------------------------------------------------

def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated keys in every star dimension."""
    return checks.star_primary_key_violations(read_star(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact ids with no row in their dimension."""
    return checks.foreign_key_violations(read_star(spark, data_dir))


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each dimension lookup of the fact drops or multiplies sales."""
    return checks.fact_fanout_audit(read_star(spark, data_dir))


def fact_repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows repeated with only the supplier or the date changed."""
    return checks.fact_repeated_sales(read_table(spark, data_dir, "fact_sales"))


def supplier_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier names held by two or more suppliers."""
    return checks.supplier_name_collisions(read_table(spark, data_dir, "dim_supplier"))


def feed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines delivered more than once, and whether the copies agree."""
    return checks.feed_duplicate_lines(read_feed(spark, data_dir))


def shared_store_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers used by two or more distinct stores."""
    return checks.shared_store_phones(read_feed(spark, data_dir))


def date_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days spelled in more than one way, and unreadable dates."""
    return checks.date_spelling_conflicts(read_feed(spark, data_dir))


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids whose name or country differs between feed lines."""
    return checks.customer_attribute_conflicts(read_feed(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country spellings that differ only in case or surrounding spaces."""
    return checks.country_name_variants(read_feed(spark, data_dir))


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, watermark, late and undated lines."""
    return checks.late_rows_by_file(read_feed(spark, data_dir))


# --- validation ---------------------------------------------------------------

def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-column values of the feed that fail their declared types."""
    return validation.type_failures(read_feed(spark, data_dir))


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantined lines; return the broken rules.

    The accepted lines and the quarantine (with reasons) are written to a
    fresh work folder, and the counts per rule are logged; the result lists
    every (line, broken rule) found in the written quarantine.
    """
    checked = validation.validate_feed(read_feed(spark, data_dir), work_dir(spark, "feed-validation"))
    counts = validation.outcome_counts(checked).collect()
    log.info("feed lines by outcome: %s", {r.rule: r.lines for r in counts})
    return validation.rule_breaks(checked.where("outcome = 'quarantined'"))


# --- the star, built from the feed --------------------------------------------

def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{work_dir(spark, name)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def star_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension of the typed feed, written and read back."""
    typed = type_feed(read_feed(spark, data_dir))
    return _written(spark, star_plan.dim_customer(typed), "dim_customer")


def star_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension of the typed feed, written and read back."""
    typed = type_feed(read_feed(spark, data_dir))
    return _written(spark, star_plan.dim_product(typed), "dim_product")


def star_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store dimension with ids in (name, city) order, written and read back."""
    return _written(spark, star_plan.dim_store(read_feed(spark, data_dir)), "dim_store")


def star_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension over the feed's sale-date spellings, written and read back."""
    return _written(spark, star_plan.dim_date(read_feed(spark, data_dir)), "dim_date")


def star_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplier dimension with ids in name order, written and read back."""
    return _written(spark, star_plan.dim_supplier(read_feed(spark, data_dir)), "dim_supplier")


def star_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact, looked up in freshly written store, supplier and date dimensions."""
    out = work_dir(spark, "star")
    star_plan.build_star(type_feed(read_feed(spark, data_dir)), out).collect()
    return spark.read.parquet(f"{out}/fact_sales")


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole star from the typed feed; row counts of the written tables."""
    out = work_dir(spark, "star")
    return star_plan.build_star(type_feed(read_feed(spark, data_dir)), out)


def build_star_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star with one row per id and day and null-safe lookups; row counts."""
    out = work_dir(spark, "star-strict")
    return star_plan.build_star(type_feed(read_feed(spark, data_dir)), out, keys="strict")


def star_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery that follows the feed into the stored star; rows before and after."""
    out = work_dir(spark, "star-merge")
    typed = type_feed(read_table(spark, data_dir, "pet_feed_next"))
    return incremental.merge_delivery(read_star(spark, data_dir), typed, out)


def repair_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored star so that every sale, id and day has one row; the repaired sales."""
    return repair.repair_star(read_star(spark, data_dir), work_dir(spark, "repaired-star"))


def yearly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a SQL statement over the star: sales by year, product category and store country."""
    return star_sql(read_star(spark, data_dir), YEARLY_CATEGORY_SALES)


# --- the normalized warehouse -------------------------------------------------

def _quarantine(feed: DataFrame, table: str) -> None:
    """Write the feed values that do not convert to the table's columns to the work area."""
    path = work_dir(feed.sparkSession, f"{table}-quarantine")
    wh.conversion_failures(feed, only=table).write.parquet(path)
    log.info("values that do not convert for %s: %s", table, path)


def wh_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse customers: one typed row per numeric id, from its first line."""
    feed = read_feed(spark, data_dir)
    _quarantine(feed, "customer")
    return wh.wh_customer(feed)


def wh_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse sellers: one typed row per numeric id, from its first line."""
    return wh.wh_seller(read_feed(spark, data_dir))


def wh_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse products: one typed row per numeric id, from its first line."""
    feed = read_feed(spark, data_dir)
    _quarantine(feed, "product")
    return wh.wh_product(feed)


def wh_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse sales: every feed line, numbered in delivery order."""
    feed = read_feed(spark, data_dir)
    _quarantine(feed, "sale")
    return wh.wh_sale(feed)


def wh_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse stores: distinct cut descriptions with generated ids."""
    return wh.wh_store(read_feed(spark, data_dir))


def wh_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse suppliers: distinct cut descriptions with generated ids."""
    return wh.wh_supplier(read_feed(spark, data_dir))


def wh_seller_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller-store links found through store phone numbers."""
    feed = read_feed(spark, data_dir)
    return wh.wh_seller_store(feed, wh.wh_store(feed))


def wh_supplier_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier-store links from phone pairs seen on one feed line."""
    feed = read_feed(spark, data_dir)
    return wh.wh_supplier_store(feed, wh.wh_supplier(feed), wh.wh_store(feed))


def wh_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lowest-numbered sales with customer first name and product name."""
    feed = read_feed(spark, data_dir)
    return wh.wh_sales_detail(feed, wh.wh_customer(feed), wh.wh_product(feed))


def wh_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact warehouse sales revenue per product category."""
    feed = read_feed(spark, data_dir)
    return wh.wh_category_revenue(wh.sale_lines(feed), wh.wh_product(feed))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the eight warehouse tables; row counts of the published tables."""
    return wh.build_warehouse(read_feed(spark, data_dir), work_dir(spark, "warehouse"))


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every feed file in name order to fresh entity tables; the customer table."""
    state = work_dir(spark, "incremental")
    incremental.load_files_incrementally(read_feed(spark, data_dir), state)
    return spark.read.parquet(f"{state}/customer").select(
        "customer_id", "first_file", "customer_first_name", "customer_last_name",
        "customer_age", "customer_email", "customer_country", "customer_postal_code",
        "customer_pet_type", "customer_pet_name", "customer_pet_breed", "pet_category")


# --- keys ---------------------------------------------------------------------

def one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivered feed line of every customer id text."""
    feed = read_feed(spark, data_dir).where(F.col("sale_customer_id").isNotNull())
    return first_per_key(feed, ["sale_customer_id"], wh.delivery_order(),
                         ["src_file", "id", "customer_country"])


def insert_ignore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the last feed file added to a table built from the earlier files."""
    feed = read_feed(spark, data_dir)
    last = feed.agg(F.max("src_file")).first()[0]
    cols = ["customer_id", "customer_first_name", "customer_last_name", "customer_country"]
    target = wh.wh_customer(feed.where(F.col("src_file") != F.lit(last))).select(*cols)
    incoming = feed.where(F.col("src_file") == F.lit(last)).select(
        to_int("sale_customer_id").alias("customer_id"),
        cut("customer_first_name", 50).alias("customer_first_name"),
        cut("customer_last_name", 50).alias("customer_last_name"),
        cut("customer_country", 100).alias("customer_country"),
        "src_file", "id")
    return insert_ignore(target, incoming, ["customer_id"], wh.delivery_order())


def surrogate_key_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row numbered 1..n in a total order, at any size."""
    fact = read_table(spark, data_dir, "fact_sales")
    order = ["date_id", "transaction_id", "customer_id", "product_id", "store_id",
             "supplier_id", "revenue", "quantity", "review_rating"]
    return dense_number(fact.select(*order), order, "seq")


# --- publishing ---------------------------------------------------------------

def _stores(spark: SparkSession) -> dict[str, Store]:
    return file_stores(work_dir(spark, "stores"))


def columnar_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every report to the columnar store; read back report_top_products."""
    store = _stores(spark)["columnar"]
    specs = list(reports.REPORTS.values())
    # The fourteen tables are independent; Spark runs their writes side by side.
    with (reports.shared_sums(read_star(spark, data_dir)) as star,
          ThreadPoolExecutor(max_workers=8) as pool):
        list(pool.map(lambda spec: store.replace(spec.build(star), f"report_{spec.name}"),
                      specs))
    return store.read(spark, "report_top_products")


def wide_column_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trends as a wide-column table keyed by (year, month), written and read back."""
    store = _stores(spark)["wide_column"]
    # The report is small, and kept while its keys are checked and it is written.
    report = reports.monthly_trends(read_star(spark, data_dir)).persist()
    # Nulls and repeats are checked before the table is truncated.
    check_unique_keys(report, ["year", "month"], "report_monthly_trends")
    rows = payloads.wide_column_rows(report, ["year", "month"])
    store.replace(rows, "report_monthly_trends", ["year", "month"])
    report.unpersist()
    return store.read(spark, "report_monthly_trends")


def document_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top customers as documents with deterministic ids, written and read back."""
    store = _stores(spark)["document"]
    docs = payloads.documents(reports.top_customers(read_star(spark, data_dir)),
                              reports.REPORTS["top_customers"].group).persist()
    store.replace(docs, "report_top_customers", ["doc_id"])
    docs.unpersist()
    return store.read(spark, "report_top_customers")


def graph_node_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores by location as StoreLocation nodes merged on country, written and read back.

    Rows without a country cannot be merged on it and go to a side table.
    """
    store = _stores(spark)["graph"]
    spec = reports.REPORTS["stores_by_location"]
    # The report is read by both writes; it is small and kept while they run.
    report = reports.stores_by_location(read_star(spark, data_dir)).persist()
    store.replace(payloads.null_key_rows(report, ["store_country"]), side_table(spec.label))
    nodes = payloads.graph_nodes(payloads.drop_null_keys(report, ["store_country"]), spec.label,
                                 spec.merge_key, spec.renames)
    store.replace(nodes, spec.label, ["key"])
    report.unpersist()
    return store.read(spark, spec.label)


def key_value_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue as one JSON array under report:yearly_revenue, written and read back."""
    store = _stores(spark)["key_value"]
    entry = payloads.key_value_entry(reports.yearly_revenue(read_star(spark, data_dir)),
                                     "report:yearly_revenue").persist()
    store.replace(entry, "report:yearly_revenue", ["key"])
    entry.unpersist()
    return store.read(spark, "report:yearly_revenue")


def sink_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating bucket report with the narrow types of documents, nodes and values."""
    report = reports.rating_sales_buckets(read_star(spark, data_dir))
    return payloads.sink_type_profile(report, "narrow").orderBy("rating_group")


def _publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_all(read_star(spark, data_dir), _stores(spark), null_keys="aside")


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fourteen reports to five stores; what each target holds afterwards."""
    return _publish(spark, data_dir).select("report", "sink", "target", "rows")


def publish_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published target with the rows sent and whether the read-back count is right."""
    m = _publish(spark, data_dir)
    return m.select("report", "sink", "target", "rows_sent",
                    (F.col("rows") == F.col("expected")).alias("ok"))


def update_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per product, customer, store, supplier and month after two deliveries, one offered twice."""
    kept = Releases(spark, work_dir(spark, "totals"))
    for name in ("pet_feed", "pet_feed_next", "pet_feed"):
        if not totals.take_delivery(kept, read_table(spark, data_dir, name)):
            log.info("%s is counted already", name)
    return totals.read_totals(kept)


def rebuilt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the stored stores and suppliers and of those that two rebuilds from the feed add."""
    kept = Releases(spark, work_dir(spark, "keys"))
    feed, later = read_feed(spark, data_dir), read_table(spark, data_dir, "pet_feed_next")
    lasting_keys.start_keys(kept, read_table(spark, data_dir, "dim_store"), read_table(spark, data_dir, "dim_supplier"))
    lasting_keys.rebuild_keys(kept, feed, "pet_feed")
    lasting_keys.rebuild_keys(kept, feed.unionByName(later), "pet_feed_next")
    return lasting_keys.read_keys(kept)


# --- grouping and segments ----------------------------------------------------

def store_phone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store records grouped by shared phone, email or address."""
    return identity.store_phone_groups(read_feed(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids grouped by shared email address."""
    return identity.customer_identity_groups(read_feed(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each customer's name and country over both deliveries."""
    later = read_table(spark, data_dir, "pet_feed_next")
    return history.customer_history(read_feed(spark, data_dir).unionByName(later))


def customer_details_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored sale with its customer's name and country as they were on that day."""
    star, later = read_star(spark, data_dir), read_table(spark, data_dir, "pet_feed_next")
    return history.details_at_sale(star.fact, star.date, read_feed(spark, data_dir).unionByName(later))


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the five others whose buyers overlap most with its own."""
    return recommend.also_bought(read_table(spark, data_dir, "fact_sales"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers and their spending per starting month and months since."""
    return analytics.customer_retention(read_star(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and spending."""
    return segments.customer_segments(read_star(spark, data_dir))


def typed_target_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate every store's report tables and the warehouse tables with declared types."""
    base = work_dir(spark, "stores")
    stores = file_stores(base)
    stores["relational"] = Store(kind="relational", base=f"{base}/relational")
    schemas = wh.warehouse_schemas(read_feed(spark, data_dir))
    declared = {name: (schemas[name], wh.PRIMARY_KEYS[name]) for name in wh.LOAD_ORDER}
    return ddl.recreate_targets(read_star(spark, data_dir), stores, declared)
