"""Users' own statements over the star."""

import pytest
from pyspark.errors import ParseException

from tallyard.sources.tables import read_star, star_sql


def test_queries_of_every_form_run(spark, sf0001):
    star = read_star(spark, sf0001)
    stores = star.store.count()
    for statement in ("SELECT count(*) FROM dim_store;", "WITH s AS (SELECT * FROM dim_store) SELECT count(*) FROM s -- all"):
        assert star_sql(star, statement).first()[0] == stores
    ids = [r.store_id for r in star_sql(star, "SELECT store_id FROM dim_store ORDER BY store_id DESC").collect()]
    assert ids == sorted(ids, reverse=True)


@pytest.mark.parametrize("statement", ["DROP VIEW dim_store", "CREATE TABLE t AS SELECT 1", "SET a=b",
                                       "SELECT 1); DROP VIEW dim_store; SELECT (1"])
def test_other_statements_are_refused(spark, sf0001, statement):
    star = read_star(spark, sf0001)
    with pytest.raises(ParseException):
        star_sql(star, statement)
    assert not star_sql(star, "SELECT * FROM dim_store").isEmpty()
