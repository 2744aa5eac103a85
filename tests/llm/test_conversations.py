"""Conversation repair against a search over all edits.  The conversations are made up for the test."""

import random
from itertools import product

import pytest

from lodgemart.llm import conversations as talks

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """(cost, letters, lines) of the best repair of (turn, role, text) rows, by trying every edit of every row."""
    seen, best = set(), {"": (0, "", ())}

    def with_inserts(states):
        for _ in range(3):
            for state, (cost, letters, lines) in list(states.items()):
                role = "assistant" if state == "u" else "user"
                item = cost + 5, letters + "I", (*lines, (role, ""))
                states[role[0]] = min(states.get(role[0], item), item)
        return states

    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        gone, extra = not body or (role, text) in seen, 0 if body[-1:] in tuple(".!?") else 5
        seen.add((role, text))
        after = {}
        for state, (cost, letters, lines) in with_inserts(best).items():
            due = "assistant" if state == "u" else "user"
            options = [(state, (cost + 2, letters + "D", lines))]
            if not gone:
                options.append((due[0], (cost + 1 + extra, letters + "R", (*lines, (due, text)))))
                if role and role[0] in NEXT[state]:
                    options.append((role[0], (cost + extra, letters + "K", (*lines, (role, text)))))
            for reached, item in options:
                after[reached] = min(after.get(reached, item), item)
        best = after
    return min(item for state, item in with_inserts(best).items() if state in ("", "a"))


def repaired(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    numbered = talks.number_rows(table)
    repairs = talks.find_repairs(numbered)
    lines = {}
    for row in sorted(talks.repair(numbered, repairs).collect(), key=lambda r: r.place):
        lines.setdefault(row.conv_id, []).append((row.role, row.text))
    return {r.conv_id: (r.cost, r.audit, tuple(lines.get(r.conv_id, ()))) for r in repairs.collect()}


def by_conversation(rows):
    groups = {}
    for conv_id, turn, role, text in rows:
        groups.setdefault(conv_id, []).append((turn, *(" " if value is None else value for value in (role, text))))
    for group in groups.values():
        group.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    return groups


@pytest.mark.parametrize("segment", [talks.SEGMENT, 3])
def test_every_repair_is_the_cheapest(spark, monkeypatch, segment):
    monkeypatch.setattr(talks, "SEGMENT", segment)
    draw = random.Random(3)
    roles = ["system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "Well", " ", None, "Ok. \n", "x" * 5000 + "."]
    rows = [(draw.choice([*range(60), None, 2 ** 62 + 1]), draw.choice([*range(9), None]), draw.choice(roles), draw.choice(texts))
            for _ in range(600)]
    found = repaired(spark, rows)
    assert found == {conv_id: cheapest(group) for conv_id, group in by_conversation(rows).items()}


def test_one_very_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(talks, "SEGMENT", 500)
    rows = [(1, turn, ("user", "assistant")[turn % 2], f"{turn}.") for turn in range(4000) if turn % 997]
    cost, letters, lines = repaired(spark, rows)[1]
    assert (cost, letters, lines) == cheapest(by_conversation(rows)[1])


def test_short_sequences_exhaustively(spark):
    patterns = [roles for size in range(1, 4) for roles in product(("system", "user", "assistant"), repeat=size)]
    rows = [(number, turn, role, f"{turn}.") for number, roles in enumerate(patterns) for turn, role in enumerate(roles)]
    assert repaired(spark, rows) == {c: cheapest(group) for c, group in by_conversation(rows).items()}


def test_empty_table(spark):
    assert repaired(spark, []) == {}
