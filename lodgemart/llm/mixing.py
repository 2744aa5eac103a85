"""Mix documents of several sources in given proportions.

Every source gets a share of the words of the mix by its weight, up to
``most_repeats`` times its own words; what a source can't take goes to the
others, again by weight, until no source is above its limit.  A source's
target over its own words is its repetition rate: each of its documents enters
the mix floor(rate) times, and once more with the probability of the fraction.
That draw hangs on a hash of the document and a seed, so reruns agree and no
document waits for another.

* Only one row per source is ever counted or compared; documents don't move
  between machines unless there are too many sources to send to all of them.
* A source that holds most of the documents needs no special care: its words
  are summed within each task first.
* Weights and word counts are whole numbers, so targets don't depend on the
  order in which Spark adds them up.

A NULL text has no words and a NULL source is a source of its own.  Rows that
repeat with the same id and text share one draw.  A source whose documents
hold no words has target 0.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.rows import fresh_name, read_table, saved
from lodgemart.operators.identity import assign_identity

SPACES = " \t\n\x0b\f\r"
SHARE = Fraction(3, 2)
MOST_REPEATS = 2


def word_count(text: str | Column = "text") -> Column:
    """How many runs of characters other than spaces, tabs and line ends a text holds.

    Each run becomes one character, so a long text is never held as a list of its words.
    """
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.translate(marks, SPACES, "")).cast("long")


def cycling_weights(sources: DataFrame, weights: Sequence[int]) -> DataFrame:
    """``sources`` (source, ...) with ``weight``: the given weights in turn, by the source's
    code points, NULL last."""
    numbered = assign_identity(sources, [F.col("source").asc_nulls_last()], "number", seed=0)
    return numbered.withColumn("weight", F.element_at(
        F.array(*[F.lit(weight).cast("long") for weight in weights]),
        (F.col("number") % len(weights) + 1).cast("int"))).drop("number")


def source_targets(sources: DataFrame, share: Fraction = SHARE, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words that each gives to the mix.

    The targets add up to ``share`` of all words, unless every source is at its limit.  Each round fills
    the sources that would pass their limit and shares what is left among the others.
    """
    sources = saved(sources, "mix-sources")
    limit = F.col("source_size") * most_repeats
    level = 0.0
    full = F.lit(False)
    while True:
        words, held, weights = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))).first()
        left = share * int(words) - int(held)
        if not weights or left <= 0:
            break
        raised = float(left / int(weights))
        if raised <= level:
            break
        level = raised
        full = F.col("weight") * F.lit(level) >= limit
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit.cast("double")))


def planned(docs: DataFrame, plan: str, weights: Sequence[int], share: Fraction = SHARE,
            most_repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` with a column named ``plan``: size, source_size, target and ``copies``, how often
    the mix takes the document."""
    size, draw, of = (fresh_name(docs, stem) for stem in ("mix_size", "mix_draw", "mix_source"))
    sized = docs.withColumns({
        size: word_count(docs["text"]),
        draw: F.xxhash64(F.lit(seed), docs["doc_id"], F.coalesce(docs["text"], F.lit("")))})
    sources = sized.groupBy(docs["source"].alias("source")).agg(F.sum(size).alias("source_size"))
    targets = (source_targets(cycling_weights(sources, weights), share, most_repeats)
               .select(F.col("source").alias(of), F.struct("source_size", "target").alias(plan)))
    total, target = F.col(f"{plan}.source_size"), F.col(f"{plan}.target")
    rate = F.when(total > 0, target / total).otherwise(0.0)
    chance = F.shiftrightunsigned(draw, 11) / F.lit(float(2 ** 53))
    copies = F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)
    return (sized.join(targets, F.col("source").eqNullSafe(F.col(of)))
            .withColumn(plan, F.struct(F.col(size).alias("size"), total.alias("source_size"),
                                       target.alias("target"), copies.cast("long").alias("copies")))
            .drop(size, draw, of))


def mix(docs: DataFrame, weights: Sequence[int], share: Fraction = SHARE,
        most_repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as planned, all its columns kept."""
    plan = fresh_name(docs, "mix_plan")
    rows = planned(docs, plan, weights, share, most_repeats, seed)
    copies = F.explode(F.array_repeat(F.lit(1), F.col(f"{plan}.copies").cast("int")))
    return rows.withColumn(plan, copies).drop(plan)


def mixing_query(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of every document, at weights 3, 1 and 2 in turn."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return planned(docs, "plan", (3, 1, 2)).select(
        "doc_id", "plan.size", "plan.source_size", "plan.target",
        (F.col("plan.copies") * F.col("plan.size")).alias("taken"))
