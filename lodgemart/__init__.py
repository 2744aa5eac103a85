"""Reservation and retail analytics on Spark.

Two application databases live here as Parquet tables: a hotel (room
structures, rooms, guests, bookings, payments and a cancellation log) and an
online shop (customers, addresses, products, orders, restock purchases and a
raw order feed).  The package derives what those databases compute on read --
booking costs, payment deficits, room availability, order status, stock on
hand -- as of any moment, runs their change-driven maintenance (stock upkeep,
the daily unpaid-booking sweep, the cancellation log) in batch or with
Structured Streaming, enforces their keys, checks, defaults and referential
actions as data-quality jobs, and seeds the shop with staged, deterministic
ETL.  Everything runs as DataFrame plans that Catalyst optimises.
"""

DEFAULT_AS_OF = "2025-11-20 10:30:00"

__all__ = ["DEFAULT_AS_OF"]
