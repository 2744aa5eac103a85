import pytest

from lodgemart.plans import shop, sweep
from tests.compare import assert_same
from tests.conftest import data_dir, duck

CASES = [
    ("order_report", shop.order_report_query, shop.ORDER_REPORT_SQL),
    ("order_status_counts", shop.order_status_counts_query, shop.ORDER_STATUS_COUNTS_SQL),
    ("snapshot_orders", shop.snapshot_orders_query, shop.SNAPSHOT_ORDERS_SQL),
    ("reprice_orders", shop.reprice_orders_query, shop.REPRICE_ORDERS_SQL),
    ("purchase_costs", shop.purchase_costs_query, shop.PURCHASE_COSTS_SQL),
    ("customer_age", shop.customer_age_query, shop.CUSTOMER_AGE_SQL),
    ("restock_products", shop.restock_products_query, shop.RESTOCK_PRODUCTS_SQL),
    ("deduct_ordered_stock", shop.deduct_ordered_stock_query, shop.DEDUCT_ORDERED_STOCK_SQL),
    ("stock_on_hand", shop.stock_on_hand_query, shop.STOCK_ON_HAND_SQL),
    ("negative_stock_products", shop.negative_stock_products_query, shop.NEGATIVE_STOCK_PRODUCTS_SQL),
    ("product_sales_monthly", shop.product_sales_monthly_query, shop.PRODUCT_SALES_MONTHLY_SQL),
    ("customer_order_summary", shop.customer_order_summary_query, shop.CUSTOMER_ORDER_SUMMARY_SQL),
    ("top_products", shop.top_products_query, shop.TOP_PRODUCTS_SQL),
    ("due_unpaid_bookings", sweep.due_unpaid_bookings_query, sweep.DUE_UNPAID_BOOKINGS_SQL),
    ("cancel_unpaid_bookings", sweep.cancel_unpaid_bookings_query, sweep.CANCEL_UNPAID_BOOKINGS_SQL),
    ("daily_unpaid_sweep", sweep.daily_unpaid_sweep_query, sweep.DAILY_UNPAID_SWEEP_SQL),
    ("sweep_backfill", sweep.sweep_backfill_query, sweep.SWEEP_BACKFILL_SQL),
    ("payment_means_mix", shop.payment_means_mix_query, shop.PAYMENT_MEANS_MIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql, f"{name}@{folder}")
