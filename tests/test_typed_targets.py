"""Target tables are declared as what publishing writes into them."""

from tallyard import catalog
from tallyard.plans import warehouse as wh
from tallyard.sinks.ddl import recreate_targets
from tallyard.plans.reports import REPORTS


def test_keys_are_never_null(spark, sf0001):
    rows = catalog.typed_target_tables(spark, sf0001).collect()
    assert all(r.nullable == (r.key_position is None) for r in rows)
    keys = {}
    for r in sorted((r for r in rows if r.key_position), key=lambda r: r.key_position):
        keys.setdefault((r.store, r.table_name), []).append(r.column_name)
    assert {t: k for (s, t), k in keys.items() if s == "relational"} == wh.PRIMARY_KEYS
    assert keys["wide_column", "report_monthly_trends"] == ["year", "month"]
    assert keys["document", "report_top_customers"] == ["doc_id"]
    assert keys["key_value", "report:yearly_revenue"] == ["key"]
    assert not any(store == "columnar" for store, _ in keys)
