"""Each job with a reference SQL file returns what that SQL returns (at sf0.01)."""

import pytest

from loupe.plans import audience, delivery, realty, shop_test, startups
from loupe.plans.sql import oracle_queries
from tests.compare import assert_same, duckdb_result

MODULES = (audience, delivery, realty, startups, shop_test)
SQL = oracle_queries()


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(_job(name)(spark, sf001), duckdb_result(sf001, SQL[name]))
