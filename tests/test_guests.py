"""Guests who belong together, and expected room demand."""

import random

import pytest

from lodgemart.operators.components import connected_components
from lodgemart.plans import demand, guests
from tests.compare import assert_same
from tests.conftest import data_dir, duck


def edits(a, b):
    """The least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [(guests.guest_paying_groups_query, guests.GUEST_PAYING_GROUPS_SQL),
                                       (demand.room_demand_forecast_query, demand.ROOM_DEMAND_FORECAST_SQL)])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql, folder)


def test_every_similar_guest_is_found(spark):
    # Names and phone numbers are made up for the test; a third share one number.
    draw = random.Random(5)
    text = lambda letters, least, most: "".join(draw.choices(letters, k=draw.randint(least, most)))
    people = lambda: [(i, text("abö", 0, 6), "0000" if i % 3 == 0 else text("0123", 0, 5)) for i in range(120)]
    ours, theirs = people() + [(-1, "ab", "00"), (500, None, "00"), (501, "ab", None)], people()
    shown = lambda rows: [(i, n and f" {n.upper()} ", p and "-".join(p)) for i, n, p in rows]
    found = guests.similar_guests(spark.createDataFrame(shown(ours), "id long, last_name string, phone_number string"),
                                  spark.createDataFrame(shown(theirs), "entry_id long, last_name string, phone_number string"))
    want = {(i, j, edits(n, m), edits(p, q)) for i, n, p in ours if i != -1 and None not in (n, p)
            for j, m, q in theirs if edits(n, m) <= 2 and edits(p, q) <= 2}
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(want) > 1000 and set(rows) == want


def test_components_are_named_by_their_smallest_node(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (7, 6), (6, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 160)}, 6: 6, 7: 6}


def test_shortened_texts_are_never_broadcast(spark):
    # Names and phone numbers are made up for the test.
    people = spark.sql("SELECT id, concat('Abel', id) AS last_name, concat('0123', id) AS phone_number FROM range(9)")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan(guests.close_texts(people, people, "last_name"))
    assert "SortMergeJoin [right_text" in plan(guests.similar_guests(people, people.withColumnRenamed("id", "entry_id")))
