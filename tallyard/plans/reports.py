"""The fourteen star reports, plus the lowest-rated list.

Every report joins the sales fact to one dimension and aggregates.  The
fact is aggregated by the dimension key *before* the join: the partial
aggregate is combined map-side, so the shuffle carries one row per key per
partition, a hot key (one product holds a tenth of all sales) costs nothing
extra, and the join sees one row per key instead of every sale.  Joining the
per-key sums to every dimension row with that key and summing again gives
exactly what joining every sale would, including the fan-out of repeated
dimension ids; means are carried as (sum, count) so they stay exact too.

Top-k reports sort on the measure and then on the group key, so ties across
the cut resolve the same way on any partitioning.  Money is summed exactly
(``tallyard.functions.money``) and shown as double, so totals and means do
not change with partitioning either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.money import amount, exact_sum, mean
from tallyard.operators.keys import top_n
from tallyard.sources.tables import Star


def _mean(total: Column, count: Column) -> Column:
    """Mean from a sum and a count; null when the count is zero."""
    return F.try_divide(total, count)


def _unit_price() -> Column:
    """revenue / quantity for one sale; null when either is null or quantity is 0."""
    return F.when(F.col("quantity") != 0, F.try_divide(F.col("revenue"), F.col("quantity")))


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


# --- sums per key -------------------------------------------------------------

def _sums(star: Star, key: str) -> DataFrame:
    """The fact summed per dimension key; a report's plan keeps only the sums that it uses."""
    if key in star.sums:
        return star.sums[key]
    measures = [exact_sum("revenue").alias("_rev"), F.count("revenue").alias("_rn"),
                F.sum("quantity").alias("_qty"), F.count("transaction_id").alias("_tx")]
    if key == "product_id":
        measures += [F.sum("review_rating").alias("_rsum"), F.count("review_rating").alias("_rated")]
    if key == "supplier_id":
        measures += [F.count_distinct("transaction_id").alias("_distinct_tx"),
                     F.sum(_unit_price()).alias("_psum"), F.count(_unit_price()).alias("_pn")]
    return star.fact.where(F.col(key).isNotNull()).groupBy(key).agg(*measures)


@contextmanager
def shared_sums(star: Star) -> Iterator[Star]:
    """The star with its sums per key kept, so that several reports scan the fact once per key.

    A kept block that is lost with its executor is computed again from the fact.
    """
    keys = ["product_id", "customer_id", "date_id", "store_id", "supplier_id"]
    kept = {key: _sums(star, key).persist(StorageLevel.MEMORY_AND_DISK) for key in keys}
    try:
        yield replace(star, sums=kept)
    finally:
        for sums in kept.values():
            sums.unpersist()


# --- products -----------------------------------------------------------------

def _product_units(star: Star) -> DataFrame:
    per = _sums(star, "product_id")
    dim = star.product.select("product_id", "product_name", "product_category")
    return (per.join(dim, "product_id")
            .groupBy("product_id", "product_name", "product_category")
            .agg(F.sum("_qty").alias("units"), amount(F.sum("_rev")).alias("total_revenue")))


def top_products(star: Star, n: int = 10) -> DataFrame:
    """Products with the most units sold, with their revenue."""
    g = _product_units(star).withColumnRenamed("units", "total_quantity")
    order = [F.col("total_quantity").desc_nulls_last()] + _asc(
        "product_id", "product_name", "product_category")
    return top_n(g, order, n).select("product_id", "product_name", "product_category",
                                     "total_quantity", "total_revenue")


def popular_products(star: Star, n: int = 20) -> DataFrame:
    """The best-selling products by units, as a longer list."""
    g = _product_units(star).withColumnRenamed("units", "total_sold")
    order = [F.col("total_sold").desc_nulls_last()] + _asc(
        "product_id", "product_name", "product_category")
    return top_n(g, order, n).select("product_id", "product_name", "product_category",
                                     "total_sold", "total_revenue")


def revenue_by_category(star: Star) -> DataFrame:
    """Revenue, units and distinct transactions per product category.

    Sums come from per-product totals (one row per product reaches the
    join).  The distinct transaction count needs each sale's category, so
    the distinct (product, transaction) pairs meet the dimension and are counted per
    (category, transaction), combined map-side before the shuffle.  The two
    small per-category results are then joined.
    """
    dim = star.product.select("product_id", "product_category")
    sums = (_sums(star, "product_id").join(dim, "product_id").groupBy("product_category")
            .agg(amount(F.sum("_rev")).alias("total_revenue"), F.sum("_qty").alias("total_quantity")))
    sales = (star.fact.select("product_id", "transaction_id").distinct().join(dim, "product_id")
             .groupBy("product_category")
             .agg(F.count_distinct("transaction_id").alias("sales_count")))
    g = sums.join(sales, sums["product_category"].eqNullSafe(sales["product_category"])) \
        .select(sums["product_category"], "total_revenue", "total_quantity", "sales_count")
    return g.orderBy(F.col("total_revenue").desc_nulls_last(), *_asc("product_category"))


def _product_rating_list(star: Star, n: int, ascending: bool) -> DataFrame:
    per = (star.fact.where(F.col("review_rating").isNotNull()).groupBy("product_id")
           .agg(F.sum("review_rating").alias("_rsum"), F.count("review_rating").alias("_rn")))
    dim = star.product.select("product_id", "product_name", "product_category",
                              "product_reviews")
    g = (per.join(dim, "product_id")
         .groupBy("product_id", "product_name", "product_category")
         .agg(F.round(_mean(F.sum("_rsum"), F.sum("_rn")), 2).alias("avg_rating"),
              F.max("product_reviews").alias("max_reviews")))
    rating = F.col("avg_rating").asc_nulls_last() if ascending \
        else F.col("avg_rating").desc_nulls_last()
    order = [rating] + _asc("product_id", "product_name", "product_category")
    return top_n(g, order, n)


def product_ratings(star: Star, n: int = 20) -> DataFrame:
    """Products with the highest mean review rating over their sales."""
    return _product_rating_list(star, n, ascending=False)


def lowest_rated_products(star: Star, n: int = 20) -> DataFrame:
    """Products with the lowest mean review rating over their sales."""
    return _product_rating_list(star, n, ascending=True)


def top_reviews(star: Star, n: int = 20) -> DataFrame:
    """The most-reviewed products, with mean rating and revenue."""
    dim = (star.product.where(F.col("product_reviews").isNotNull())
           .select("product_id", "product_name", "product_category", "product_reviews"))
    g = (_sums(star, "product_id").join(dim, "product_id")
         .groupBy("product_id", "product_name", "product_category")
         .agg(F.max("product_reviews").alias("reviews_count"),
              F.round(_mean(F.sum("_rsum"), F.sum("_rated")), 2).alias("avg_rating"),
              amount(F.sum("_rev")).alias("total_revenue")))
    order = [F.col("reviews_count").desc_nulls_last()] + _asc(
        "product_id", "product_name", "product_category")
    return top_n(g, order, n)


# --- customers ----------------------------------------------------------------

def top_customers(star: Star, n: int = 10) -> DataFrame:
    """Customers who spent the most, with order count and mean order value."""
    dim = star.customer.select("customer_id", "customer_first_name", "customer_last_name",
                               "customer_country")
    g = (_sums(star, "customer_id").join(dim, "customer_id")
         .groupBy("customer_id", "customer_first_name", "customer_last_name",
                  "customer_country")
         .agg(amount(F.sum("_rev")).alias("total_spent"), F.sum("_tx").alias("orders_count"),
              mean(F.sum("_rev"), F.sum("_rn")).alias("avg_order_value")))
    order = [F.col("total_spent").desc_nulls_last()] + _asc(
        "customer_id", "customer_first_name", "customer_last_name", "customer_country")
    return top_n(g, order, n).select(
        "customer_id",
        F.concat(F.col("customer_first_name"), F.lit(" "), F.col("customer_last_name"))
        .alias("customer_name"),
        "customer_country", "total_spent", "orders_count", "avg_order_value")


def customers_by_country(star: Star) -> DataFrame:
    """Distinct customers, revenue and mean sale value per customer country."""
    dim = star.customer.select("customer_id", "customer_country")
    g = (_sums(star, "customer_id").join(dim, "customer_id").groupBy("customer_country")
         .agg(F.count_distinct("customer_id").alias("customers_count"),
              amount(F.sum("_rev")).alias("total_revenue"),
              mean(F.sum("_rev"), F.sum("_rn")).alias("avg_revenue_per_customer")))
    return g.orderBy(F.col("customers_count").desc_nulls_last(), *_asc("customer_country"))


# --- calendar -----------------------------------------------------------------

def _dated_sums(star: Star) -> DataFrame:
    dim = star.date.where(F.col("year").isNotNull()).select("date_id", "year", "month")
    return _sums(star, "date_id").join(dim, "date_id")


def monthly_trends(star: Star) -> DataFrame:
    """Sales count, revenue, mean revenue and units per calendar month."""
    g = _dated_sums(star).groupBy("year", "month").agg(
        F.sum("_tx").alias("sales_count"), amount(F.sum("_rev")).alias("total_revenue"),
        mean(F.sum("_rev"), F.sum("_rn")).alias("avg_revenue"),
        F.sum("_qty").alias("total_quantity"))
    return g.orderBy(*_asc("year", "month"))


def yearly_revenue(star: Star) -> DataFrame:
    """Sales count, revenue, mean order value and units per year."""
    g = _dated_sums(star).groupBy("year").agg(
        F.sum("_tx").alias("total_sales"), amount(F.sum("_rev")).alias("total_revenue"),
        mean(F.sum("_rev"), F.sum("_rn")).alias("avg_order_value"),
        F.sum("_qty").alias("total_quantity"))
    return g.orderBy(*_asc("year"))


# --- stores -------------------------------------------------------------------

def top_stores(star: Star, n: int = 5) -> DataFrame:
    """Stores with the most revenue."""
    dim = star.store.select("store_id", "store_name", "store_city", "store_country")
    g = (_sums(star, "store_id").join(dim, "store_id")
         .groupBy("store_id", "store_name", "store_city", "store_country")
         .agg(amount(F.sum("_rev")).alias("total_revenue"), F.sum("_tx").alias("sales_count"),
              mean(F.sum("_rev"), F.sum("_rn")).alias("avg_revenue")))
    order = [F.col("total_revenue").desc_nulls_last()] + _asc(
        "store_id", "store_name", "store_city", "store_country")
    return top_n(g, order, n)


def stores_by_location(star: Star) -> DataFrame:
    """Stores with sales, revenue and sales count per store country and city."""
    dim = star.store.select("store_id", "store_city", "store_country")
    g = (_sums(star, "store_id").join(dim, "store_id").groupBy("store_country", "store_city")
         .agg(F.count_distinct("store_id").alias("store_count"),
              amount(F.sum("_rev")).alias("total_revenue"), F.sum("_tx").alias("total_sales")))
    return g.orderBy(F.col("total_revenue").desc_nulls_last(),
                     *_asc("store_country", "store_city"))


# --- suppliers ----------------------------------------------------------------

def top_suppliers(star: Star, n: int = 5) -> DataFrame:
    """Suppliers with the most revenue, distinct transactions and mean unit price.

    A group holds one supplier id, so the distinct transaction count of that
    id is the group's, however many dimension rows share the id.
    """
    dim = star.supplier.select("supplier_id", "supplier_name", "supplier_country",
                               "supplier_city")
    g = (_sums(star, "supplier_id").join(dim, "supplier_id")
         .groupBy("supplier_id", "supplier_name", "supplier_country", "supplier_city")
         .agg(amount(F.sum("_rev")).alias("total_revenue"), F.max("_distinct_tx").alias("total_sales"),
              _mean(F.sum("_psum"), F.sum("_pn")).alias("avg_product_price")))
    order = [F.col("total_revenue").desc_nulls_last()] + _asc(
        "supplier_id", "supplier_name", "supplier_country", "supplier_city")
    return top_n(g, order, n)


def suppliers_by_country(star: Star) -> DataFrame:
    """Suppliers with sales, revenue and mean unit price per supplier country."""
    dim = star.supplier.select("supplier_id", "supplier_country")
    g = (_sums(star, "supplier_id").join(dim, "supplier_id").groupBy("supplier_country")
         .agg(F.count_distinct("supplier_id").alias("supplier_count"),
              amount(F.sum("_rev")).alias("total_revenue"),
              _mean(F.sum("_psum"), F.sum("_pn")).alias("avg_price")))
    return g.orderBy(F.col("total_revenue").desc_nulls_last(), *_asc("supplier_country"))


# --- ratings ------------------------------------------------------------------

def rating_sales_buckets(star: Star) -> DataFrame:
    """Sales, revenue and units per review rating rounded to one decimal."""
    g = (star.fact.where(F.col("review_rating").isNotNull())
         .groupBy(F.round("review_rating", 1).alias("rating_group"))
         .agg(F.count("transaction_id").alias("sales_count"),
              amount(exact_sum("revenue")).alias("total_revenue"),
              mean(exact_sum("revenue"), F.count("revenue")).alias("avg_revenue"),
              F.sum("quantity").alias("total_quantity")))
    return g.orderBy(*_asc("rating_group"))


# --- registry -----------------------------------------------------------------

@dataclass(frozen=True)
class ReportSpec:
    """How a report is computed and addressed in each kind of store.

    ``key`` is the primary key of its wide-column table; ``label`` and
    ``merge_key`` name its graph nodes, with ``renames`` applied first.
    ``whole_key`` tells its rows apart where an id has several dimension rows.
    """

    name: str
    build: Callable[[Star], DataFrame]
    key: tuple[str, ...]
    label: str
    merge_key: str
    renames: tuple[tuple[str, str], ...] = ()
    whole_key: tuple[str, ...] = ()

    @property
    def group(self) -> tuple[str, ...]:
        return self.whole_key or self.key


_PRODUCT = ("product_id", "product_name", "product_category")

# The published reports, in publishing order, with their store keys and node labels.
REPORTS: dict[str, ReportSpec] = {s.name: s for s in [
    ReportSpec("top_products", top_products, ("product_id",), "TopProduct", "product_id",
               whole_key=_PRODUCT),
    ReportSpec("revenue_by_category", revenue_by_category, ("product_category",),
               "Category", "category", (("product_category", "category"),)),
    ReportSpec("top_customers", top_customers, ("customer_id",), "TopCustomer", "customer_id",
               whole_key=("customer_id", "customer_name", "customer_country")),
    ReportSpec("customers_by_country", customers_by_country, ("customer_country",),
               "Country", "country", (("customer_country", "country"),)),
    ReportSpec("monthly_trends", monthly_trends, ("year", "month"), "MonthTrend", "year"),
    ReportSpec("top_stores", top_stores, ("store_id",), "TopStore", "store_id",
               whole_key=("store_id", "store_name", "store_city", "store_country")),
    ReportSpec("popular_products", popular_products, ("product_id",), "PopularProduct",
               "product_id", whole_key=_PRODUCT),
    ReportSpec("product_ratings", product_ratings, ("product_id",), "ProductRating",
               "product_id", whole_key=_PRODUCT),
    ReportSpec("yearly_revenue", yearly_revenue, ("year",), "YearlyRevenue", "year"),
    ReportSpec("stores_by_location", stores_by_location, ("store_country", "store_city"),
               "StoreLocation", "country",
               (("store_country", "country"), ("store_city", "city"))),
    ReportSpec("top_reviews", top_reviews, ("product_id",), "TopReview", "product_id",
               whole_key=_PRODUCT),
    ReportSpec("top_suppliers", top_suppliers, ("supplier_id",), "TopSupplier", "supplier_id",
               whole_key=("supplier_id", "supplier_name", "supplier_country", "supplier_city")),
    ReportSpec("suppliers_by_country", suppliers_by_country, ("supplier_country",),
               "SupplierCountry", "country", (("supplier_country", "country"),)),
    ReportSpec("rating_sales_corr", rating_sales_buckets, ("rating_group",), "RatingSales",
               "rating_group"),
]}


def report_tables(star: Star) -> dict[str, Callable[[], DataFrame]]:
    """The published reports by name, each computed when it is called for."""
    return {name: partial(spec.build, star) for name, spec in REPORTS.items()}
