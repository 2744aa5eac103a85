"""Status ladders of the hotel and shop views.

Each ladder is a searched CASE: the first true branch wins and a row that
matches no branch gets NULL, exactly as the views define it.  Comparisons with
a NULL date are unknown, so such rows fall through to the next branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def booking_status(entry: Column, exit_: Column, as_of: Column) -> Column:
    """Cancelled / Pending / In-course / Done; NULL when the stay has begun
    and its exit date is missing."""
    return (F.when(entry.isNull(), F.lit("Cancelled"))
            .when(as_of < entry, F.lit("Pending"))
            .when((entry <= as_of) & (as_of <= exit_), F.lit("In-course"))
            .when(as_of > exit_, F.lit("Done")))


def availability_status(latest_entry: Column, latest_exit: Column, as_of: Column) -> Column:
    """Room status judged on the room's latest booking.

    Available when there is no booking or it is cancelled, when the stay is
    over, or when it has not begun; Booked while it runs; NULL exactly at the
    exit moment or when the exit date is missing.
    """
    return (F.when(latest_entry.isNull(), F.lit("Available"))
            .when(as_of > latest_exit, F.lit("Available"))
            .when((as_of < latest_exit) & (as_of < latest_entry), F.lit("Available"))
            .when(as_of < latest_exit, F.lit("Booked")))


def order_status(delivery: Column, as_of: Column) -> Column:
    """Pending before delivery, In-Transit on the delivery day, else
    Delivered -- a missing delivery date included."""
    return (F.when(as_of < delivery, F.lit("Pending"))
            .when(F.to_date(delivery) == F.to_date(as_of), F.lit("In-Transit"))
            .otherwise(F.lit("Delivered")))
