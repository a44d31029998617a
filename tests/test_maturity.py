"""Credit maturity against SQL, and its laws."""

from conftest import assert_matches_sql, sf_dir
from touchline.operators import maturity
from touchline.plans import core


def test_credit_maturity(spark, duck):
    found = core.credit_maturity(spark, sf_dir("0.01"))
    assert_matches_sql(found, duck, maturity.CREDIT_MATURITY_SQL)
    curves = {}
    for row in found.orderBy("days").collect():
        curves.setdefault(row.channel_name, []).append(row.maturity)
    assert all(len(c) == 91 and c == sorted(c) and c[-1] == 1 for c in curves.values())


def test_without_conversions_there_is_no_curve(spark, make_df):
    from touchline.operators.conform import conform_conversions, conform_sessions

    empty = maturity.credit_maturity(conform_sessions(make_df("session_sources", [])).rows,
                                     conform_conversions(make_df("conversions", [])).rows)
    assert empty.collect() == []
