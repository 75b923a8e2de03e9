"""Type failures and loading rules on hand-made feed lines."""

from pyspark.sql import DataFrameWriter

from tallyard.plans import validation
from tallyard.sources.tables import LANDED_COLUMNS


def _feed(spark, rows):
    out = []
    for r in rows:
        row = {c: None for c in LANDED_COLUMNS}
        row.update(r)
        out.append(tuple(row[c] for c in LANDED_COLUMNS))
    return spark.createDataFrame(out, ",".join(f"{c} string" for c in LANDED_COLUMNS))


GOOD = dict(src_file="f", sale_date="1/5/2021", sale_quantity="2", sale_total_price="10.00",
            sale_customer_id="7", sale_product_id="9", product_price="1.005",
            store_state="CA")


def test_rule_breaks(spark):
    # Made-up lines, each breaking the rules named in its id.
    feed = _feed(spark, [
        dict(GOOD, id="ok"),
        dict(GOOD, id="bad_date", sale_date="2/30/2022"),
        dict(GOOD, id="missing_date", sale_date=None),
        dict(GOOD, id="bad_quantity", sale_quantity="n/a"),
        dict(GOOD, id="bad_total", sale_total_price="12.345"),
        dict(GOOD, id="bad_total_empty", sale_total_price=""),
        dict(GOOD, id="missing_ids", sale_customer_id="x1", sale_product_id=None),
        dict(GOOD, id="null_quantity", sale_quantity=None),
    ])
    found = sorted((r.id, r.rule, r.value) for r in validation.rule_breaks(feed).collect())
    assert found == [
        ("bad_date", "bad_date", "2/30/2022"),
        ("bad_quantity", "bad_quantity", "n/a"),
        ("bad_total", "bad_total", "12.345"),
        ("bad_total_empty", "bad_total", ""),
        ("missing_date", "missing_date", None),
        ("missing_ids", "missing_customer", "x1"),
        ("missing_ids", "missing_product", None),
    ]
    accepted, quarantined = validation.split_feed(feed)
    assert sorted(r.id for r in accepted.collect()) == ["null_quantity", "ok"]
    assert quarantined.count() == 6


def test_type_failures(spark):
    # Made-up values: a padded date passes, a long state is cut and reported.
    feed = _feed(spark, [
        dict(GOOD, id="1", sale_date="01/05/2021", store_state="Northern Highlands"),
        dict(GOOD, id="2", sale_date="13/45/2021", sale_quantity=" 3 ",
             sale_total_price="123456789.00", product_price="abc"),
    ])
    found = sorted((r.id, r.column_name, r.problem) for r in
                   validation.type_failures(feed).collect())
    assert found == [("1", "store_state", "too_long"), ("2", "product_price", "bad_value"),
                     ("2", "sale_date", "bad_value"), ("2", "sale_total_price", "bad_value")]


def test_written_outcomes_hold_every_line(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/pet_feed.parquet")
    checked = validation.validate_feed(feed, str(tmp_path / "checked"))
    accepted, quarantined = validation.split_feed(feed)
    counts = {r.rule: r.lines for r in validation.outcome_counts(checked).collect()}
    assert counts.pop("accepted") == accepted.count() == checked.where("outcome = 'accepted'").count()
    assert sum(counts.values()) == validation.rule_breaks(feed).count()
    assert checked.where("outcome = 'quarantined'").count() == quarantined.count()
    nothing = validation.validate_feed(feed.limit(0), str(tmp_path / "nothing"))
    assert nothing.columns == checked.columns and nothing.isEmpty()


def test_lines_are_written_without_sorting_them(spark, odd, tmp_path, monkeypatch):
    # Both folders are written at once, so no task holds all its lines to sort them by outcome.
    writers, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(writers)
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: seen.append(spark.conf.get(writers)) or write(*a, **k))
    feed = spark.read.parquet(f"{odd}/pet_feed.parquet")
    assert validation.validate_feed(feed, str(tmp_path / "checked")).count() == feed.count()
    assert seen == ["2"] and spark.conf.get(writers) == before
