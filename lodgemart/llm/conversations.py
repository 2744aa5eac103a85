"""Repair the structure of conversations at the least cost.

A conversation is sound when an optional system turn is followed by user and
assistant turns in alternation, beginning with a user's and ending with an
assistant's.  The repair of a broken one is the cheapest list of edits, each
written as one letter:

====  ======================================================  ====
K     keep a row (its role's first letter must fit)           0
R     give a row the role user or assistant                   1
D     delete a row; blank and repeated rows always go         2
I     insert a user's or assistant's turn without text        5
====  ======================================================  ====

A row that stays although its text breaks off costs 5 more.  Of equally cheap
repairs the one whose letters come first in ASCII order counts.

The search is Knuth's generalisation of shortest paths to hypergraphs.  An
item says that some rows can be repaired so that they lead from one state of
the pattern to another; a deduction joins an item with a step that begins
where it ends, and adds up costs and letters.  Neither sum is ever less than
its parts, so the agenda may finalise items in the order of (cost, letters).

All rows get one running number in order of conversation and turn, and are
searched in segments of at most ``SEGMENT`` rows, so a conversation that holds
a third of all rows is spread over many tasks.  The segments' items are the
steps of a second, much shorter search for each conversation.

A missing role or text counts as one space, and a missing turn comes first.
Rows with one turn are taken in order of role and text.  Columns other than
conv_id, turn, role and text are not read.  An empty table gives empty results.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.rows import saved
from lodgemart.operators.identity import assign_identity

SEGMENT = 2048
SEGMENTS_PER_TASK = 5000
SPACES = " \t\n\x0b\f\r"
SOUND, BLANK, REPEATED, CUT_OFF = range(4)

# States of the pattern: nothing yet, after a system, a user's and an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
DUE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
RETYPE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5

Step = tuple[int, int, int, str]  # rows taken (0 or 1), state reached, cost, letters


def row_steps(state: int, initial: str, fault: int) -> Iterator[Step]:
    """The edits that a row allows in a state."""
    yield 1, state, DELETE, "D"
    if fault not in (BLANK, REPEATED):
        extra = BROKEN_OFF if fault == CUT_OFF else 0
        if initial in FOLLOWS[state]:
            yield 1, FOLLOWS[state][initial], extra, "K"
        yield 1, FOLLOWS[state][DUE[state][0]], RETYPE + extra, "R"


def inserted(state: int) -> Step:
    return 0, FOLLOWS[state][DUE[state][0]], INSERT, "I"


def lightest(length: int, start: int, steps) -> Iterator[tuple[int, int, str]]:
    """The states in which ``length`` places can end, begun in ``start``, each with the cost and
    letters of its lightest derivation; lightest states first.

    ``steps(place, state)`` lists the steps that begin there.  An item is a
    place and a state; once popped, no lighter derivation of it can follow.
    Of items of equal cost those with fewer places come first, as a free step adds letters only.
    """
    agenda, final = [(0, 0, "", start)], set()
    while agenda:
        cost, place, letters, state = heapq.heappop(agenda)
        if (place, state) in final:
            continue
        final.add((place, state))
        if place == length:
            yield state, cost, letters
        for taken, reached, more, added in steps(place, state):
            if (place + taken, reached) not in final:
                heapq.heappush(agenda, (cost + more, place + taken, letters + added, reached))


@lru_cache(maxsize=4096)
def segment_items(initials: str, faults: bytes, starts: tuple[int, ...]) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, letters) of the lightest repair of some rows between each two states.

    Short conversations look alike, so the last results are kept.
    """
    def steps(place: int, state: int) -> Iterator[Step]:
        yield inserted(state)
        if place < len(faults):
            yield from row_steps(state, initials[place], faults[place])

    return [(start, *item) for start in starts for item in lightest(len(faults), start, steps)]


def whole_repair(segments: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """The lightest repair of a conversation from the items of its segments in order."""
    def steps(place: int, state: int) -> Iterator[Step]:
        if place < len(segments):
            for start, end, cost, letters in segments[place]:
                if start == state:
                    yield 1, end, cost, letters

    return next((cost, letters) for state, cost, letters in lightest(len(segments), START, steps) if state in COMPLETE)


def _search_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [segment_items(initials, bytes(faults.tolist()), (START,) if first else tuple(FOLLOWS))
                 for initials, faults, first in zip(batch["initials"], batch["faults"], batch["first"])]
        columns = [[[item[i] for item in items] for items in found] for i in range(4)]
        yield batch[["conv_id", "segment"]].assign(**dict(zip(("starts", "ends", "costs", "letters"), columns)))


def _search_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [whole_repair([list(zip(s["starts"], s["ends"], s["costs"], s["letters"])) for s in segments])
                 for segments in batch["segments"]]
        yield batch[["conv_id"]].assign(cost=[cost for cost, _ in found], audit=[letters for _, letters in found])


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each letter: the number of its row, its place among the edits, and the role due there."""
    for batch in batches:
        for conv_id, first, initials, audit in zip(batch["conv_id"], batch["first_row"], batch["initials"], batch["audit"]):
            state, row, rows = START, 0, []
            for place, letter in enumerate(audit):
                role = DUE[state] if letter in "RI" else None
                rows.append((None if letter == "I" else first + row, place, letter, role))
                if letter != "D":
                    state = FOLLOWS[state][role[0] if role else initials[row]]
                row += letter != "I"
            numbers, places, letters, roles = zip(*rows) if rows else ([],) * 4
            yield pd.DataFrame({"conv_id": [conv_id] * len(rows), "row": pd.array(numbers, dtype="Int64"),
                                "place": places, "edit": letters, "new_role": roles})


def number_rows(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, ``row`` (a running number over all conversations) and ``fault``."""
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"))
    order = [F.col(name).asc_nulls_first() for name in ("conv_id", "turn", "role", "text")]
    rows = assign_identity(rows, order, "row", seed=0)
    seen_first = rows.groupBy("conv_id", "role", "text").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(last == "", BLANK).when(F.col("new").isNull(), REPEATED)
             .when(~last.isin(".", "!", "?"), CUT_OFF).otherwise(SOUND))
    return saved(rows.join(seen_first, "row", "left")
                 .select("conv_id", "turn", "role", "text", "row", fault.alias("fault")), "conversation-rows")


def find_repairs(rows: DataFrame) -> DataFrame:
    """For each conversation of ``rows`` (as numbered): first_row, initials, cost and audit (the letters)."""
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    entries = F.sort_array(F.collect_list(F.struct("row", initial.alias("initial"), "fault")))
    segments = (rows.groupBy("conv_id", F.floor(F.col("row") / SEGMENT).alias("segment")).agg(entries.alias("entries"))
                .select("conv_id", "segment", F.col("entries.row")[0].alias("first_row"),
                        F.array_join("entries.initial", "").alias("initials"), F.col("entries.fault").alias("faults")))
    segments = saved(segments, "conversation-segments")
    pieces = F.sort_array(F.collect_list(F.struct("segment", "initials")))
    talks = segments.groupBy("conv_id").agg(F.min("first_row").alias("first_row"),
                                            F.array_join(pieces["initials"], "").alias("initials"))
    begins = talks.select("first_row", F.lit(True).alias("begins"))
    # Python gets the ids as text, which keeps missing and very large ones.
    tasks = math.ceil(max(1, segments.count()) / SEGMENTS_PER_TASK)
    items = (segments.join(begins, "first_row", "left").repartition(tasks, "first_row")
             .select(F.col("conv_id").cast("string").alias("conv_id"), "segment", "initials", "faults",
                     F.col("begins").isNotNull().alias("first"))
             .mapInPandas(_search_segments, "conv_id string, segment long, starts array<int>, ends array<int>, "
                                            "costs array<long>, letters array<string>"))
    repairs = (items.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "segment", "starts", "ends", "costs", "letters"))).alias("segments"))
        .mapInPandas(_search_conversations, "conv_id string, cost long, audit string")
        .withColumn("of", F.col("conv_id").cast(rows.schema["conv_id"].dataType)).drop("conv_id"))
    return (repairs.join(talks, F.col("of").eqNullSafe(F.col("conv_id")))
            .select("conv_id", "first_row", "initials", "cost", "audit"))


def repair(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (their order), turn, role, text and edit.

    Inserted turns have no number and an empty text.
    """
    kind = rows.schema["conv_id"].dataType
    edits = (repairs.select(F.col("conv_id").cast("string").alias("conv_id"), "first_row", "initials", "audit")
             .mapInPandas(_edits, "conv_id string, row long, place long, edit string, new_role string")
             .withColumn("conv_id", F.col("conv_id").cast(kind)))
    texts = rows.select("row", "turn", "role", "text")
    return (edits.where("edit <> 'D'").join(texts, "row", "left")
            .select("conv_id", "place", "turn", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"), "edit"))


def fault_counts(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """Per conversation: gaps between its turns, rows with each fault, and neighbours in an illegal order."""
    counted = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(name)
          for fault, name in ((BLANK, "blank"), (REPEATED, "duplicate"), (CUT_OFF, "truncated"))])
    pairs = reduce(lambda a, b: a + b, [F.regexp_count("initials", F.lit(f"{pair[0]}(?={pair[1]})"))
                                        for pair in ("su", "ua", "au")])
    illegal = repairs.select(F.col("conv_id").alias("of"), (F.length("initials") - 1 - pairs).cast("long").alias("illegal"),
                             "cost", "audit")
    return counted.join(illegal, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
