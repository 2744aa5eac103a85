"""Free rooms and rebooked stays against plain Python."""

import random
from datetime import datetime, timedelta

import pytest

from lodgemart.plans import rooms
from lodgemart.schema import BOOKINGS
from tests.compare import assert_same
from tests.conftest import data_dir, duck

AS_OF = datetime(2025, 11, 20, 10, 30)


def clash(a, b):
    return a.entry_date < b.exit_date and b.entry_date < a.exit_date


def check_plan(stays, structures, moves):
    """Only stays that lose their room move, each to a room where it fits, if there is one."""
    kept, lost = {}, set()
    for stay in sorted(stays, key=lambda s: (s.entry_date > AS_OF, s.id)):
        others = kept.setdefault(stay.room_id, [])
        if stay.entry_date > AS_OF and any(clash(stay, other) for other in others):
            lost.add(stay.id)
        else:
            others.append(stay)
    assert lost == {move.id for move in moves} and len(moves) == len(lost)
    for move in moves:
        if move.new_room_id is not None:
            assert structures[move.new_room_id] == structures[move.room_id]
            assert not any(clash(move, other) for other in kept.setdefault(move.new_room_id, []))
            kept[move.new_room_id].append(move)
    for move in moves:
        if move.new_room_id is None and move.room_id in structures:
            assert all(any(clash(move, other) for other in kept.get(room, []))
                       for room, structure in structures.items() if structure == structures[move.room_id])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_free_periods_match_sql(spark, folder):
    base = data_dir(folder)
    assert_same(rooms.free_room_periods_query(spark, base), duck(base), rooms.FREE_ROOM_PERIODS_SQL, folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebooked_tables(spark, folder):
    base = data_dir(folder)
    stays = spark.read.parquet(f"{base}/bookings.parquet").where("entry_date < exit_date").distinct().collect()
    structures = {r.id: r.structure_id for r in spark.read.parquet(f"{base}/rooms.parquet").collect()}
    check_plan(stays, structures, rooms.rebook_overlaps_query(spark, base).collect())


def test_rebooking_a_crowded_hotel(spark, scratch_dir):
    draw = random.Random(11)
    structures = {room: room % 3 for room in range(1, 19)}
    rows = []
    for number in range(500):
        entry = AS_OF + timedelta(hours=draw.randint(-100, 900))
        room = 1 if draw.random() < 0.3 else draw.randint(1, 19)  # a hot room, and one that doesn't exist
        rows.append((number, room, 1, None, entry, entry + timedelta(hours=draw.randint(0, 60))))
    bookings = spark.createDataFrame(rows, BOOKINGS.schema)
    known = spark.createDataFrame(list(structures.items()), "id long, structure_id long")
    moves = rooms.rebook_overlaps(bookings, known, AS_OF, block_rooms=2).collect()
    assert any(move.new_room_id is None for move in moves) and any(move.new_room_id for move in moves)
    check_plan(bookings.where("entry_date < exit_date").collect(), structures, moves)
    again = rooms.run_rebook_overlaps(bookings, known, f"{scratch_dir}/moved", AS_OF).collect()
    new = {move.id: move.new_room_id for move in again if move.new_room_id}
    assert {r.id: r.room_id for r in spark.read.parquet(f"{scratch_dir}/moved").collect()} == {
        row[0]: new.get(row[0], row[1]) for row in rows}


def test_nothing_to_rebook(spark):
    known = spark.createDataFrame([(1, 1)], "id long, structure_id long")
    assert rooms.rebook_overlaps(spark.createDataFrame([], BOOKINGS.schema), known).collect() == []
