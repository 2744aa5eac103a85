"""Results do not depend on the session time zone: every timestamp is
zone-free and every clock is an explicit literal."""

import pytest

from lodgemart.plans import feed, hotel, shop, sweep
from tests.compare import assert_same
from tests.conftest import data_dir, duck

CASES = [
    (hotel.booking_report_query, hotel.BOOKING_REPORT_SQL),
    (shop.order_report_query, shop.ORDER_REPORT_SQL),
    (sweep.sweep_backfill_query, sweep.SWEEP_BACKFILL_SQL),
    (feed.ingest_order_feed_query, feed.INGEST_ORDER_FEED_SQL),
    (hotel.room_nights_by_day_query, hotel.ROOM_NIGHTS_BY_DAY_SQL),
]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_ignore_session_time_zone(spark, zone):
    base = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for query, sql in CASES:
            assert_same(query(spark, base), duck(base), sql, f"{query.__name__}@{zone}")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
