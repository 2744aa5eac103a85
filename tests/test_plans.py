"""Plan checks: no Python evaluation, no cartesian or nested-loop joins."""

import pytest

from lodgemart.plans import (buyers, costing, demand, feed, functions_in_sql, guests, hotel, maintenance, quality,
                             rooms, shop, sweep, trends)
from tests.conftest import data_dir

QUERIES = [getattr(m, n) for m in (hotel, shop, sweep, quality, feed, maintenance, trends, costing, rooms,
                                   functions_in_sql, buyers, guests, demand)
           for n in sorted(dir(m)) if n.endswith("_query")]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_is_native(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{query.__name__}: {word}"
