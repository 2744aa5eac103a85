"""Estimated buyers against exact counts."""

import pytest

from lodgemart.plans import buyers
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_within_five_percent(spark, folder):
    base = data_dir(folder)
    want = {row[:2]: row[2] for row in duck(base).execute(buyers.BUYERS_BY_PERIOD_SQL).fetchall()}
    found = {(row.day, row.days): row.buyers for row in buyers.buyers_by_period_query(spark, base).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[key] - number) <= 0.05 * number for key, number in want.items())


def test_summaries_serve_other_periods_and_empty_tables(spark, scratch_dir):
    orders = spark.sql("SELECT id % 5 AS customer_id, timestamp_ntz '2025-01-01' + make_dt_interval(int(id)) AS order_date FROM range(20)")
    summaries = buyers.buyer_summaries(orders, 10, f"{scratch_dir}/some")
    for length in range(1, 11):
        assert [r.buyers for r in buyers.buyers_by_period(summaries, [length]).orderBy("day").collect()] == pytest.approx(
            [min(day, length, 5) for day in range(1, 21)], rel=0.01)
    empty = buyers.buyer_summaries(orders.limit(0), 10, f"{scratch_dir}/none")
    assert buyers.buyers_by_period(empty).collect() == []
