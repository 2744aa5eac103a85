"""Changes between snapshots against a comparison of dictionaries."""

import random

from lodgemart.plans import changes

SCHEMA = "name string, key string, amount int, tags array<int>"


def snapshot(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def found(before, after):
    return {row.key: (row.change, row.changed_columns) for row in changes.table_changes(before, after, "key").collect()}


def test_every_kind_of_change(spark, scratch_dir):
    draw = random.Random(2)
    row = lambda key: (draw.choice([None, "a", "A", "a "]), f"k{key}", draw.choice([None, 0, 1]), draw.choice([None, [], [1]]))
    old, new = [row(key) for key in range(300)], [row(key) for key in range(40, 330)]
    new += old[100:200] and [r for r in new if r[1] < "k2"]  # exact repeats
    a, b = {r[1]: r for r in old}, {r[1]: r for r in new}
    want = {key: ("insert", []) for key in b.keys() - a} | {key: ("delete", []) for key in a.keys() - b}
    for key in a.keys() & b.keys():
        names = [name for name, i in (("amount", 2), ("name", 0), ("tags", 3)) if a[key][i] != b[key][i]]
        if names:
            want[key] = "update", names
    before, after = snapshot(spark, old), snapshot(spark, new)
    assert found(before, after) == want
    other = {"insert": "delete", "delete": "insert", "update": "update"}
    assert found(after, before) == {key: (other[change], names) for key, (change, names) in want.items()}
    assert found(before, before) == {}
    written = changes.run_table_changes(before, after, "key", f"{scratch_dir}/changes")
    assert {(r.name, r.key, r.amount, None if r.tags is None else tuple(r.tags)) for r in written.collect()} == {
        (r[0], r[1], r[2], None if r[3] is None else tuple(r[3])) for r in ((b.get(key) or a[key]) for key in want)}


def test_only_rows_near_a_change_are_joined(spark):
    before = spark.range(200_000).selectExpr("id", "id % 7 AS amount")
    after = before.selectExpr("id", "CASE WHEN id IN (5, 150000) THEN 9 ELSE amount END AS amount")
    old, new = changes.differing_rows(before, after, "id", few_rows=10)
    assert old.count() == new.count() <= 10
    assert {r.id for r in changes.table_changes(before, after, "id").collect()} == {5, 150000}
