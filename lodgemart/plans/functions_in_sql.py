"""The databases' six lookup functions, callable in any SQL query of a session.

Each reads one of the views below by key.  Spark turns a call into a join, so
a query may call them on any column of any table without a Python step.  The
views follow the tables given and the clock ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.plans import hotel
from lodgemart.sources.tables import read_table

# Name, argument, type of the result, and the view and its column that hold the result by id.
LOOKUPS = (
    ("getDayPrice", "room BIGINT", "DECIMAL(19,4)", "lodgemart_room_prices", "day_price"),
    ("ChkIfBooked", "room BIGINT", "STRING", "lodgemart_room_status", "availability_status"),
    ("getBookingStatus", "booking BIGINT", "STRING", "lodgemart_booking_report", "booking_status"),
    ("GetBookingCost", "booking BIGINT", "DECIMAL(19,4)", "lodgemart_booking_report", "booking_total_cost"),
    ("GetUnitPrice", "product BIGINT", "DECIMAL(19,4)", "lodgemart_unit_prices", "unit_price"),
)


def register_price_functions(spark: SparkSession, rooms: DataFrame, structures: DataFrame, bookings: DataFrame,
                             products: DataFrame, as_of=DEFAULT_AS_OF) -> None:
    """Make the functions callable in SQL; calling this again replaces them."""
    views = {
        "lodgemart_room_prices": hotel.room_prices(rooms, structures).withColumnRenamed("room_id", "id"),
        "lodgemart_room_status": hotel.room_availability(rooms, bookings, as_of),
        "lodgemart_booking_report": hotel.booking_report(bookings, rooms, structures, as_of),
        "lodgemart_unit_prices": products.withColumnRenamed("product_id", "id"),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for name, argument, kind, view, column in LOOKUPS:
        # The aggregate tells Spark that there is one row at most; ids are unique.
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({argument}) RETURNS {kind} "
                  f"RETURN (SELECT max(v.{column}) FROM {view} v WHERE v.id = {argument.split()[0]})")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION Chk_Order_Status(delivery TIMESTAMP_NTZ) RETURNS STRING
        RETURN CASE WHEN TIMESTAMP_NTZ '{as_of}' < delivery THEN 'Pending'
                    WHEN to_date(delivery) = to_date(TIMESTAMP_NTZ '{as_of}') THEN 'In-Transit' ELSE 'Delivered' END""")


def price_functions_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each function's result for every room, booking, product or order."""
    rooms, bookings, products = (read_table(spark, base, name) for name in ("rooms", "bookings", "products"))
    register_price_functions(spark, rooms, read_table(spark, base, "room_structures"), bookings, products, as_of)
    orders = read_table(spark, base, "shop_orders").select("order_id", "delivery_date").distinct()
    calls = ((rooms, "id", "getDayPrice", "id"), (rooms, "id", "ChkIfBooked", "id"), (bookings, "id", "getBookingStatus", "id"),
             (bookings, "id", "GetBookingCost", "id"), (products, "product_id", "GetUnitPrice", "product_id"),
             (orders, "order_id", "Chk_Order_Status", "delivery_date"))
    results = None
    for rows, key, name, argument in calls:
        result = rows.select(F.lit(name).alias("function_name"), F.col(key).alias("row_key"), F.expr(f"{name}({argument})").alias("result"))
        money = dict(result.dtypes)["result"] != "string"
        none = F.lit(None)
        result = result.select("function_name", "row_key", (F.col("result") if money else none).cast("decimal(19,4)").alias("amount"),
                               (none if money else F.col("result")).cast("string").alias("status"))
        results = result if results is None else results.unionByName(result)
    return results


PRICE_FUNCTIONS_SQL = (
    "WITH report AS (" + hotel.BOOKING_REPORT_SQL + "), available AS (" + hotel.ROOM_AVAILABILITY_SQL + ")"
    """
SELECT 'getDayPrice' AS function_name, r.id AS row_key, CAST(day_price AS DECIMAL(19,4)) AS amount, CAST(NULL AS VARCHAR) AS status
FROM rooms r LEFT JOIN room_structures USING (structure_id)
UNION ALL SELECT 'ChkIfBooked', id, NULL, availability_status FROM available
UNION ALL SELECT 'getBookingStatus', id, NULL, booking_status FROM report
UNION ALL SELECT 'GetBookingCost', id, booking_total_cost, NULL FROM report
UNION ALL SELECT 'GetUnitPrice', product_id, unit_price, NULL FROM products
UNION ALL SELECT 'Chk_Order_Status', order_id, NULL,
  CASE WHEN TIMESTAMP '2025-11-20 10:30:00' < delivery_date THEN 'Pending'
       WHEN CAST(delivery_date AS DATE) = DATE '2025-11-20' THEN 'In-Transit' ELSE 'Delivered' END
FROM (SELECT DISTINCT order_id, delivery_date FROM shop_orders)
""")
