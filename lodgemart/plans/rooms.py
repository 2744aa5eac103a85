"""Free rooms, and new rooms for guests whose booking clashes with another."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.functions.columns import as_of_literal
from lodgemart.operators.relational import distinct_rows, lookup
from lodgemart.operators.running import running_greatest
from lodgemart.session import checkpoint_root
from lodgemart.sources.sinks import write_snapshot
from lodgemart.sources.tables import read_table

BLOCK_ROOMS = 256


def free_room_periods(rooms: DataFrame, bookings: DataFrame, range_start="2025-01-01 00:00:00",
                      range_end="2026-01-01 00:00:00") -> DataFrame:
    """The unbroken periods within a range in which no booking takes a room.

    A room is free before a stay if every earlier stay has ended by then, so
    each stay is only compared with the latest exit before it.  A booking
    without an exit date takes its room for good.
    """
    start, end = as_of_literal(range_start), as_of_literal(range_end)
    leaves = F.coalesce("exit_date", end)
    stays = (bookings.where((F.col("entry_date") < end) & (leaves > start)
                            & (F.col("exit_date").isNull() | (F.col("entry_date") < F.col("exit_date"))))
             .select("room_id", "entry_date", F.least(leaves, end).alias("exit_date")))
    before = running_greatest(stays, "room_id", [F.col("entry_date").asc()], {"taken_until": F.col("exit_date")}, including=False)
    rooms = distinct_rows(rooms.select(F.col("id").alias("room_id"), "structure_id"))
    between = before.select("room_id", F.greatest("taken_until", start).alias("free_from"), F.col("entry_date").alias("free_until"))
    last = stays.groupBy("room_id").agg(F.max("exit_date").alias("taken_until"))
    after = (rooms.select("room_id").join(last, "room_id", "left")
             .select("room_id", F.greatest("taken_until", start).alias("free_from"), end.alias("free_until")))
    free = between.unionByName(after).where("free_from < free_until")
    return rooms.join(free, "room_id").select("room_id", "structure_id", "free_from", "free_until")


def free_room_periods_query(spark: SparkSession, base: str, range_start="2025-01-01 00:00:00",
                            range_end="2026-01-01 00:00:00") -> DataFrame:
    return free_room_periods(read_table(spark, base, "rooms", ["id", "structure_id"]),
                             read_table(spark, base, "bookings", ["room_id", "entry_date", "exit_date"]), range_start, range_end)


# Every moment at which a room's state can change, with the moments taken removed and neighbours merged.
FREE_ROOM_PERIODS_SQL = """
WITH span AS (SELECT TIMESTAMP '2025-01-01' AS lo, TIMESTAMP '2026-01-01' AS hi),
stays AS (SELECT room_id, entry_date AS a, coalesce(exit_date, TIMESTAMP '9999-01-01') AS z FROM bookings
          WHERE entry_date < coalesce(exit_date, TIMESTAMP '9999-01-01')),
points AS (
  SELECT id, structure_id, lo AS t FROM (SELECT DISTINCT id, structure_id FROM rooms), span
  UNION SELECT r.id, structure_id, t FROM rooms r JOIN (SELECT room_id, a AS t FROM stays UNION SELECT room_id, z FROM stays) s
        ON s.room_id = r.id, span WHERE t > lo AND t < hi),
pieces AS (
  SELECT *, coalesce(lead(t) OVER (PARTITION BY id ORDER BY t), (SELECT hi FROM span)) AS next,
         EXISTS (SELECT 1 FROM stays s WHERE s.room_id = id AND s.a <= t AND t < s.z) AS taken
  FROM points),
runs AS (SELECT *, sum(CASE WHEN taken THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY t) AS run FROM pieces)
SELECT id AS room_id, structure_id, min(t) AS free_from, max(next) AS free_until
FROM runs WHERE NOT taken GROUP BY id, structure_id, run
"""


def wall_clock_micros(moment: str) -> Column:
    """Microseconds since 1970 as a clock on the wall counts them, whatever the session's time zone."""
    seconds = F.hour(moment) * 3600 + F.minute(moment) * 60
    return (F.unix_date(F.to_date(moment)).cast("long") * 86_400_000_000 + seconds.cast("long") * 1_000_000
            + (F.extract(F.lit("SECOND"), moment) * 1_000_000).cast("long"))


def settle(stays: list[tuple[int, int, int]]) -> list[int]:
    """Ids of the ``(id, start, end)`` stays that lose their room when each, by id, keeps it unless it
    overlaps one that keeps it."""
    starts, ends, lost = [], [], []
    for number, start, end in sorted(stays):
        at = bisect.bisect_left(starts, end)
        if at and ends[at - 1] > start:
            lost.append(number)
        else:
            starts.insert(at, start)
            ends.insert(at, end)
    return lost


def _settle_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lost = [settle([(s["id"], s["start"], s["end"]) for s in stays]) for stays in batch["stays"]]
        yield pd.DataFrame({"id": np.array([number for run in lost for number in run], np.int64)})


def displaced_stays(stays: DataFrame, as_of) -> DataFrame:
    """Ids of the coming ``stays`` (id, room_id, entry_date, start, end) that lose their room.

    Guests who have come by ``as_of`` keep theirs, so a coming stay that begins
    before the last of them leaves is lost.  The others are settled by id
    within each run of overlapping stays of a room; runs don't affect each other.
    """
    now = as_of_literal(as_of)
    present = stays.where(F.col("entry_date") <= now).groupBy("room_id").agg(F.max("end").alias("kept_until"))
    coming = stays.where(F.col("entry_date") > now).join(present, "room_id", "left").select("id", "room_id", "start", "end", "kept_until")
    blocked = F.col("start") < F.coalesce("kept_until", F.col("start"))
    order = [F.col("start").asc(), F.col("id").asc()]
    open_ = running_greatest(coming.where(~blocked).select("id", "room_id", "start", "end"), "room_id", order,
                             {"taken_until": F.col("end")}, including=False)
    fresh = F.col("taken_until").isNull() | (F.col("taken_until") <= F.col("start"))
    runs = running_greatest(open_, "room_id", order, {"run": F.when(fresh, F.struct("start", "id"))})
    crowded = (runs.groupBy("room_id", "run").agg(F.collect_list(F.struct("id", "start", "end")).alias("stays"))
               .where(F.size("stays") > 1).select("stays").mapInPandas(_settle_runs, "id long"))
    return coming.where(blocked).select("id").unionByName(crowded)


class Block:
    """The rooms of one block with the stays that take them."""

    def __init__(self, taken: pd.DataFrame, more: int):
        self.rooms, at = np.unique(taken["room_id"].to_numpy(np.int64), return_inverse=True)
        held = taken["start"].notna().to_numpy()
        self.size = int(held.sum())
        self.room = np.concatenate([at[held], np.zeros(more, np.int64)])
        self.start = np.concatenate([taken["start"][held].to_numpy(np.int64), np.zeros(more, np.int64)])
        self.end = np.concatenate([taken["end"][held].to_numpy(np.int64), np.zeros(more, np.int64)])

    def free(self, start: int, end: int) -> int | None:
        """The place of a room that no stay takes between two moments."""
        clash = (self.start[:self.size] < end) & (self.end[:self.size] > start)
        open_ = np.ones(len(self.rooms), bool)
        open_[self.room[:self.size][clash]] = False
        return int(open_.argmax()) if open_.any() else None

    def take(self, room: int, start: int, end: int) -> None:
        self.room[self.size], self.start[self.size], self.end[self.size] = room, start, end
        self.size += 1


def _offers(key, taken: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
    """The stays for which a block has a free room."""
    if taken.empty or asking.empty:
        return pd.DataFrame({"id": np.zeros(0, np.int64), "block": np.zeros(0, np.int64)})
    block = Block(taken, 0)
    found = [number for number, start, end in zip(asking["id"], asking["since"], asking["until"]) if block.free(start, end) is not None]
    return pd.DataFrame({"id": np.array(found, np.int64), "block": np.full(len(found), key[1], np.int64)})


def _acceptances(key, taken: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
    """Give the stays that chose a block its rooms, by id, as long as one is free."""
    given = []
    if not taken.empty and not asking.empty:
        block = Block(taken, len(asking))
        for number, start, end in asking[["id", "since", "until"]].sort_values("id").itertuples(index=False):
            room = block.free(start, end)
            if room is not None:
                block.take(room, start, end)
                given.append((number, int(block.rooms[room]), start, end))
    return pd.DataFrame(np.array(given, np.int64).reshape(-1, 4), columns=["id", "room_id", "start", "end"])


def find_rooms(waiting: DataFrame, taken: DataFrame, rooms: DataFrame, block_rooms: int = BLOCK_ROOMS) -> DataFrame:
    """``(id, room_id)`` for the ``waiting`` stays (id, structure_id, since, until) that find a room of their structure.

    The rooms of a structure are dealt out to blocks, each the work of one
    task.  In every round all blocks say which stays they have room for, each
    stay picks one of these blocks, and each block takes in those that still
    fit.  Rooms only fill up, so a stay that no block has room for is out for
    good, and the rounds end when none is left.
    """
    spark = waiting.sparkSession
    checkpoint_root(spark)
    sizes = rooms.groupBy("structure_id").agg(F.ceil(F.count("*") / F.lit(block_rooms)).alias("blocks"))
    placed_rooms = (rooms.join(sizes, "structure_id")
                    .select("room_id", "structure_id", F.pmod(F.xxhash64("room_id"), "blocks").alias("block")))
    taken = placed_rooms.join(taken, "room_id", "left").checkpoint()
    waiting = waiting.checkpoint()
    found = None
    while not waiting.isEmpty():
        asking = (waiting.join(sizes, "structure_id")
                  .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
        by_block = taken.groupBy("structure_id", "block")
        offers = by_block.cogroup(asking.groupBy("structure_id", "block")).applyInPandas(_offers, "id long, block long")
        choice = offers.groupBy("id").agg(F.min_by("block", F.xxhash64("id", "block")).alias("block"))
        choosing = waiting.join(choice, "id").checkpoint()
        given = (by_block.cogroup(choosing.groupBy("structure_id", "block"))
                 .applyInPandas(_acceptances, "id long, room_id long, start long, end long").checkpoint())
        found = given if found is None else found.unionByName(given)
        taken = taken.unionByName(given.drop("id").join(placed_rooms, "room_id").select(*taken.columns)).checkpoint()
        waiting = choosing.drop("block").join(given.select("id"), "id", "left_anti").checkpoint()
    return found.select("id", "room_id") if found is not None else spark.createDataFrame([], "id long, room_id long")


def rebook_overlaps(bookings: DataFrame, rooms: DataFrame, as_of=DEFAULT_AS_OF, block_rooms: int = BLOCK_ROOMS) -> DataFrame:
    """The coming stays that lose their room to another booking, each with a free room of the same structure.

    ``new_room_id`` is NULL if every such room is taken in the final plan, or the lost room is unknown.
    """
    stays = (distinct_rows(bookings.select("id", "room_id", "entry_date", "exit_date")).where("entry_date < exit_date")
             .withColumns({"start": wall_clock_micros("entry_date"), "end": wall_clock_micros("exit_date")}))
    checkpoint_root(bookings.sparkSession)
    lost = displaced_stays(stays, as_of).checkpoint()
    rooms = distinct_rows(rooms.select(F.col("id").alias("room_id"), "structure_id"))
    displaced = lookup(stays.join(lost, "id"), rooms, "room_id", "room_id", ["structure_id"])
    staying = (stays.where(F.col("exit_date") > as_of_literal(as_of)).join(lost, "id", "left_anti").select("room_id", "start", "end"))
    found = find_rooms(displaced.where("structure_id IS NOT NULL")
                       .select("id", "structure_id", F.col("start").alias("since"), F.col("end").alias("until")),
                       staying, rooms, block_rooms)
    return (displaced.select("id", "room_id", "entry_date", "exit_date")
            .join(found.select("id", F.col("room_id").alias("new_room_id")), "id", "left"))


def rebook_overlaps_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rebook_overlaps(read_table(spark, base, "bookings"), read_table(spark, base, "rooms", ["id", "structure_id"]), as_of)


def run_rebook_overlaps(bookings: DataFrame, rooms: DataFrame, bookings_out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the bookings with their new rooms to ``bookings_out``, a new location, and return the moves.

    Stays without a new room keep their old one.
    """
    moves = rebook_overlaps(bookings, rooms, as_of).checkpoint()
    moved = lookup(bookings, moves, "id", "id", ["new_room_id"])
    write_snapshot(moved.withColumn("room_id", F.coalesce("new_room_id", "room_id")).drop("new_room_id"), bookings_out)
    return moves
