"""Overlaps of long and short intervals equal a comparison of all pairs."""

import datetime as dt
import random

from lodgemart.operators.intervals import interval_overlaps


def test_matches_all_pairs(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        begin = start + dt.timedelta(hours=draw.randrange(24 * 900))
        length = draw.choice([1, 30, 126 * 24, 127 * 24, 128 * 24, 400 * 24, 20000 * 24])
        rows.append((i, i % 3, begin, begin + dt.timedelta(hours=length)))
    rows.append((300, 0, dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31)))
    df = spark.createDataFrame(rows, "id long, room long, a timestamp_ntz, b timestamp_ntz")
    got = [(r.first_id, r.second_id) for r in interval_overlaps(df, "room", "id", "a", "b").collect()]
    want = {(x[0], y[0]) for x in rows for y in rows if x[0] < y[0] and x[1] == y[1] and x[2] < y[3] and y[2] < x[3]}
    assert len(got) == len(set(got)) and set(got) == want
