"""Continuous ingest of the raw order feed.

Feed ids are deduplicated in the state store, so a repeated submission is
judged once.  Each micro-batch is judged exactly as the batch load does,
its accepted rows are numbered after the last order id issued by earlier
batches (kept in the job's identity table, apart from the data), and the
batch writes its orders, its quarantine, its stock deltas and its last
issued id to its own folders.  A replayed batch reads the identity of the
batches before it only, so it reissues the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.plans.feed import (
    INGEST_ORDER_FEED_SQL, OUTPUT_COLUMNS, judge_feed, last_order_id, number_accepted,
)
from lodgemart.operators.relational import apply_deltas
from lodgemart.schema import ORDER_FEED
from lodgemart.session import scratch_folder
from lodgemart.sources.tables import read_table, table_path
from lodgemart.streaming.common import read_batches, read_stream, run_until_caught_up, write_batch

ORDER_SCHEMA = ("feed_id long, order_id long, customer_id long, product_id long, "
                "product_quantity int, payment_means string, order_date timestamp_ntz, "
                "delivery_date timestamp_ntz")
QUARANTINE_SCHEMA = "feed_id long, received_at timestamp_ntz, payload string, reasons array<string>"


def stream_order_feed(spark: SparkSession, feed_path: str, orders: DataFrame, customers: DataFrame,
                      products: DataFrame, work_dir: str,
                      max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run to the end of what is available; return (accepted orders,
    quarantine) over every batch so far."""
    work = work_dir.rstrip("/")
    start_after = last_order_id(orders)
    feed = read_stream(spark, feed_path, ORDER_FEED, max_files_per_trigger).dropDuplicates(["feed_id"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        issued = read_batches(spark, f"{work}/identity", "last_id long")
        prior = issued.where(F.col("batch") < batch_id).agg(F.max("last_id")).first()[0]
        last = int(prior) if prior is not None else start_after
        judged = judge_feed(batch, customers, products).checkpoint(eager=True)
        accepted = number_accepted(judged, last).checkpoint(eager=True)
        write_batch(judged.where(F.size("reasons") > 0)
                    .select("feed_id", "received_at", "payload", "reasons"), f"{work}/quarantine", batch_id)
        write_batch(accepted, f"{work}/orders", batch_id)
        write_batch(accepted.groupBy("product_id").agg(
            (-F.sum("product_quantity").cast("bigint")).alias("delta")), f"{work}/stock_deltas", batch_id)
        new_last = accepted.agg(F.max("order_id")).first()[0]
        write_batch(spark.createDataFrame([(int(new_last) if new_last is not None else last,)],
                                          "last_id long"), f"{work}/identity", batch_id)

    run_until_caught_up(feed, work, "order_feed", "append", each_batch)
    accepted = read_batches(spark, f"{work}/orders", ORDER_SCHEMA).select(*OUTPUT_COLUMNS)
    quarantine = read_batches(spark, f"{work}/quarantine", QUARANTINE_SCHEMA).drop("batch")
    return accepted, quarantine


def stock_after_feed(spark: SparkSession, products: DataFrame, work_dir: str) -> DataFrame:
    """Products with every committed feed batch's ordered quantities
    deducted (no floor at zero)."""
    deltas = read_batches(spark, f"{work_dir.rstrip('/')}/stock_deltas", "product_id long, delta long")
    return apply_deltas(products.select("product_id", "quantity"), "product_id", "quantity",
                        deltas.select("product_id", "delta"))


def stream_order_feed_query(spark: SparkSession, base: str) -> DataFrame:
    accepted, _ = stream_order_feed(
        spark, table_path(base, "order_feed"), read_table(spark, base, "shop_orders", ["order_id"]),
        read_table(spark, base, "customers", ["customer_id"]),
        read_table(spark, base, "products", ["product_id"]), scratch_folder(spark, "stream-order-feed"))
    return accepted



# When the whole feed arrives in one micro-batch the ids equal the batch
# load's, so the batch load's SQL states the result.
STREAM_ORDER_FEED_SQL = INGEST_ORDER_FEED_SQL
