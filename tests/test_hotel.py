import pytest

from lodgemart.plans import hotel
from tests.compare import assert_same
from tests.conftest import data_dir, duck

CASES = [
    ("room_day_price", hotel.room_day_price_query, hotel.ROOM_DAY_PRICE_SQL),
    ("room_availability", hotel.room_availability_query, hotel.ROOM_AVAILABILITY_SQL),
    ("room_occupancy", hotel.room_occupancy_query, hotel.ROOM_OCCUPANCY_SQL),
    ("booking_report", hotel.booking_report_query, hotel.BOOKING_REPORT_SQL),
    ("booking_status_counts", hotel.booking_status_counts_query, hotel.BOOKING_STATUS_COUNTS_SQL),
    ("payment_deficits", hotel.payment_deficits_query, hotel.PAYMENT_DEFICITS_SQL),
    ("booking_balances", hotel.booking_balances_query, hotel.BOOKING_BALANCES_SQL),
    ("payments_after_entry", hotel.payments_after_entry_query, hotel.PAYMENTS_AFTER_ENTRY_SQL),
    ("guest_history", hotel.guest_history_query, hotel.GUEST_HISTORY_SQL),
    ("monthly_room_revenue", hotel.monthly_room_revenue_query, hotel.MONTHLY_ROOM_REVENUE_SQL),
    ("monthly_occupancy_rate", hotel.monthly_occupancy_rate_query, hotel.MONTHLY_OCCUPANCY_RATE_SQL),
    ("room_nights_by_day", hotel.room_nights_by_day_query, hotel.ROOM_NIGHTS_BY_DAY_SQL),
    ("overlapping_bookings", hotel.overlapping_bookings_query, hotel.OVERLAPPING_BOOKINGS_SQL),
    ("cancellation_summary", hotel.cancellation_summary_query, hotel.CANCELLATION_SUMMARY_SQL),
    ("cancellation_log_gaps", hotel.cancellation_log_gaps_query, hotel.CANCELLATION_LOG_GAPS_SQL),
    ("payment_ledger", hotel.payment_ledger_query, hotel.PAYMENT_LEDGER_SQL),
    ("booking_lead_times", hotel.booking_lead_times_query, hotel.BOOKING_LEAD_TIMES_SQL),
    ("restate_booking_costs", hotel.restate_booking_costs_query, hotel.RESTATE_BOOKING_COSTS_SQL),
    ("guest_stay_overlaps", hotel.guest_stay_overlaps_query, hotel.GUEST_STAY_OVERLAPS_SQL),
    ("room_turnaround", hotel.room_turnaround_query, hotel.ROOM_TURNAROUND_SQL),
    ("repeat_guest_rate", hotel.repeat_guest_rate_query, hotel.REPEAT_GUEST_RATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql, f"{name}@{folder}")
