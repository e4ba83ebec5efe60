from barsmith.plans import adhoc as P
from barsmith.plans import reference_sql
from tests.oracle import assert_same


def test_example_matches_sql(spark, sf_dir):
    assert_same(P.adhoc_sql(spark, sf_dir), reference_sql("adhoc_sql"), sf_dir)


def test_parameters_are_bound(spark, sf_dir):
    # a value that would break the statement if it were spliced into the text
    got = P.adhoc_sql(spark, sf_dir, "SELECT count(*) AS n FROM raw_bars WHERE symbol = :s", {"s": "x' OR '1'='1"})
    assert got.first()["n"] == 0
