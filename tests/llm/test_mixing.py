"""The mix against word counts, targets and draws worked out in plain Python."""

import re

import pytest

from lodgemart.llm import mixing

SCHEMA = "doc_id long, source string, text string"


def expected_targets(sizes: dict, weights, share=1.5, most=2) -> dict:
    """Share out the words, cap, and share the excess again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    full, left = set(), share * sum(sizes.values())
    while True:
        open_weight = sum(weight[s] for s in order if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = [s for s in order if s not in full and targets[s] > most * sizes[s]]
        if not above:
            return targets
        for source in above:
            full.add(source)
            left -= most * sizes[source]


def planned(spark, rows, weights=(3, 1, 2), **options):
    docs = spark.createDataFrame(rows, SCHEMA)
    return mixing.planned(docs, "plan", weights, **options).select("doc_id", "source", "plan.*").collect()


def test_targets_and_copies(spark):
    rows = [(i, f"s{i % 7}" if i % 7 else None, "wort " * (i % 40) + " x\tund\x0bé\n") for i in range(2000)]
    rows += [(5000 + i, "large", "a b c d") for i in range(1000)]
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall("[^ \t-\r]+", text))
    want = expected_targets(sizes, (3, 1, 2))
    found = planned(spark, rows)
    assert len(found) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(want[row.source])
        rate = row.target / row.source_size
        assert int(rate) <= row.copies <= -(-rate // 1) and row.copies <= 2
        taken[row.source] += row.copies * row.size
    assert all(taken[source] == pytest.approx(want[source], rel=0.12) for source in sizes)
    assert found == planned(spark, rows) or sorted(found) == sorted(planned(spark, rows))


def test_missing_empty_and_repeated_rows(spark):
    rows = [(None, None, None), (1, "a", ""), (2, "a", " \t"), (3, "b", "one two"), (3, "b", "one two"), (None, "b", "x" * 50000)]
    found = sorted(((r.doc_id, r.source, r.size, r.target) for r in planned(spark, rows)), key=repr)
    assert found == sorted([(None, None, 0, 0.0), (1, "a", 0, 0.0), (2, "a", 0, 0.0), (3, "b", 2, 7.5), (3, "b", 2, 7.5),
                            (None, "b", 1, 7.5)], key=repr)
    assert planned(spark, []) == []


def test_mix_repeats_rows_and_keeps_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x y", "k"), (2, "b", "z", "l")],
                                 "doc_id long, source string, text string, mix_plan string")
    mixed = mixing.mix(docs, (1,), share=2)
    assert mixed.columns == docs.columns
    assert sorted(r.mix_plan for r in mixed.collect()) == ["k", "k", "l", "l"]
