"""Forecasts of unit sales per store."""

from datetime import date

import pytest

from tallyard import catalog
from tallyard.plans.forecast import sales_forecast, store_errors
from tests.compare import duck_rows

MONTHLY = """SELECT store_id, date_trunc('month', full_date)::DATE, coalesce(sum(quantity), 0)::BIGINT
FROM fact_sales JOIN dim_date USING (date_id) WHERE store_id IS NOT NULL AND full_date IS NOT NULL GROUP BY ALL"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_beats_the_same_month_of_last_year(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sold = {(store, month): units for store, month, units in duck_rows(data_dir, MONTHLY)[1]}
    rows = catalog.sales_forecast(spark, data_dir).collect()
    assert len(rows) == len({(r.store_id, r.month) for r in rows}) == 6 * len({store for store, _ in sold})
    assert all(r.forecast >= 0 for r in rows)
    last = max(month for _, month in sold)
    tested = [r for r in rows if r.month <= last]
    assert len(tested) * 2 == len(rows) and all(r.units is None for r in rows if r.month > last)
    assert all(r.units == sold.get((r.store_id, r.month), 0) for r in tested)
    yearly = [sold.get((r.store_id, r.month.replace(year=r.month.year - 1)), 0) for r in tested]
    assert sum((r.forecast - r.units) ** 2 for r in tested) <= sum((y - r.units) ** 2 for y, r in zip(yearly, tested))


def _sales(spark, units):
    """A sale on the first of every month from January 2015 on, for each store's list of units."""
    months = max(map(len, units.values()))
    dates = [(n, date(2015 + n // 12, n % 12 + 1, 1)) for n in range(months)] + [(months, None)]
    sales = [(store, n, u) for store, series in units.items() for n, u in enumerate(series)]
    sales += [(None, 0, 5), (1, months, 5), (1, None, 5), (1, 0, None)]
    return (spark.createDataFrame(sales, "store_id bigint, date_id bigint, quantity int"),
            spark.createDataFrame(dates, "date_id bigint, full_date date"))


def test_finds_seasons_and_levels(spark):
    season = [10 * (n % 12) for n in range(84)]
    forecasts = sales_forecast(*_sales(spark, {1: season, 2: [7] * 84, 3: [4]}))
    found = {(r.store_id, r.month): (r.units, r.forecast) for r in forecasts.collect()}
    assert found[1, date(2021, 12, 1)] == (110, 110.0) and found[1, date(2022, 3, 1)] == (None, 20.0)
    assert found[2, date(2021, 10, 1)] == (7, 7.0) and found[3, date(2022, 1, 1)] == (None, 0.0)
    assert len(found) == 18
    assert {tuple(r) for r in store_errors(forecasts).collect()} == {(n, 3, 0.0, 0.0) for n in (1, 2, 3)}


def test_later_sales_do_not_reach_tested_forecasts(spark):
    past = [(5 * n) % 13 for n in range(80)]
    first, second = (sales_forecast(*_sales(spark, {1: past + end})).where("units IS NOT NULL").collect()
                     for end in ([0, 0, 1], [900, 800, 700]))
    assert [r.forecast for r in first] == [r.forecast for r in second]


def test_returns_and_no_sales(spark):
    fact, dates = _sales(spark, {1: [-5] * 30})
    assert {r.forecast for r in sales_forecast(fact, dates).collect()} == {0.0}
    assert sales_forecast(fact.limit(0), dates).collect() == []
