"""Shared fixtures: one local Spark session and DuckDB views over the test
tables.  The folder holding sf0.001, sf0.01 and sf0.1 comes from
TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from lodgemart.session import build_session

TABLES = ("room_structures", "rooms", "guests", "bookings", "booking_payments",
          "cancelled_bookings", "customers", "customer_addresses", "products",
          "shop_orders", "purchases", "purchase_dates", "order_feed", "customer", "part", "lineitem",
          "nation", "region", "documents", "pages")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lodgemart-test-")
    session = build_session(
        master="local[4]", app_name="lodgemart-tests",
        conf={"spark.sql.shuffle.partitions": "4",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="lodgemart-run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
