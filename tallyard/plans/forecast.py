"""Forecasts of each store's unit sales, by the average that has foretold them best so far."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months that are forecast, and as many past ones on which forecasts are tested.
AHEAD = 3
#: The averages to choose from: of the last months, and of the same month in the last years.
METHODS = [("months", 3), ("months", 6), ("months", 12), ("months", 24), ("months", 48),
           ("years", 1), ("years", 2), ("years", 3), ("years", 4)]
#: Past quarters on which the averages are compared.
COMPARED = 4
#: Months of history that the longest average needs, for the earliest compared quarter of the tested forecast.
HISTORY = 48 + AHEAD * (COMPARED + 1)


def monthly_units(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """store_id, month (counted from year 0) and units; sales without a store or day are left out."""
    daily = (fact.where("store_id IS NOT NULL").groupBy("store_id", "date_id")
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    month = (F.year("full_date") * 12 + F.month("full_date") - 1).alias("month")
    return (daily.join(dates.where("full_date IS NOT NULL").select("date_id", month), "date_id")
            .groupBy("store_id", "month").agg(F.sum("units").alias("units")))


def _series(monthly: DataFrame, last: int) -> DataFrame:
    """Each store's `units` of the last months in order, and in `before` what was sold before each of them.

    Months without sales hold 0.
    """
    recent = F.when(F.col("month") > last - HISTORY, F.struct("month", "units"))
    sold = F.map_from_entries(F.collect_list(recent))
    months = F.sequence(F.lit(last - HISTORY + 1), F.lit(last))
    units = F.transform(months, lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0)))
    before = F.transform(F.sequence(F.lit(0), F.lit(HISTORY)), lambda n: F.aggregate(
        F.slice("units", F.lit(1), n), F.lit(0).cast("bigint"), lambda a, b: a + b))
    return (monthly.groupBy("store_id").agg(sold.alias("sold"))
            .select("store_id", units.alias("units")).select("*", before.alias("before")))


def _asked(series: DataFrame, known: Column) -> DataFrame:
    """One row per store, number of `known` months and month `ahead`, with the `sold` units where they are there."""
    return (series.select("*", known.alias("known")).select("*", F.explode(F.sequence(F.lit(1), F.lit(AHEAD))).alias("ahead"))
            .withColumn("sold", F.get("units", F.col("known") + F.col("ahead") - 1)))


def _expected(method: tuple[str, int]) -> Column:
    """Units in the month `ahead`, from the first `known` months of the series; never negative."""
    kind, span = method
    known, ahead = F.col("known"), F.col("ahead")
    if kind == "months":
        total = F.get("before", known) - F.get("before", known - span)
    else:
        total = sum((F.get("units", known + ahead - 1 - 12 * year) for year in range(1, span + 1)), F.lit(0))
    return F.greatest(total / span, F.lit(0.0))


def _best_method(series: DataFrame, known: int) -> tuple[str, int]:
    """The average with the least squared error over all stores in the last quarters of the known months."""
    quarters = F.explode(F.sequence(F.lit(known - AHEAD * COMPARED), F.lit(known - AHEAD), F.lit(AHEAD)))
    errors = _asked(series, quarters).agg(*[F.sum(F.pow(F.col("sold") - _expected(m), 2)) for m in METHODS]).first()
    return min(zip(errors, METHODS))[1]


def sales_forecast(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """store_id, month, units and forecast for the last three months with sales and the next three.

    Forecasts of past months know only what was sold before all three of them.  Units are null for
    months to come.  Without any dated sale of a store there are no rows.
    """
    monthly = monthly_units(fact, dates).checkpoint()
    last = monthly.agg(F.max("month")).first()[0]
    if last is None:
        return fact.sparkSession.createDataFrame([], "store_id bigint, month date, units bigint, forecast double")
    series = _series(monthly, last).checkpoint()
    start = F.lit(date(last // 12, last % 12 + 1, 1))
    tested, coming = (
        _asked(series, F.lit(known)).select(
            "store_id", F.add_months(start, F.col("known") + F.col("ahead") - HISTORY).alias("month"),
            F.col("sold").alias("units"), _expected(_best_method(series, known)).alias("forecast"))
        for known in (HISTORY - AHEAD, HISTORY))
    return tested.unionByName(coming)


def store_errors(forecasts: DataFrame) -> DataFrame:
    """store_id, the tested months, and the mean absolute and the mean squared error in them."""
    missed = F.col("forecast") - F.col("units")
    return (forecasts.where("units IS NOT NULL").groupBy("store_id")
            .agg(F.count("*").alias("months"), F.avg(F.abs(missed)).alias("absolute_error"),
                 F.avg(missed * missed).alias("squared_error")))
