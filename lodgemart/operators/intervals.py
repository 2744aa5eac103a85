"""Overlapping time intervals within a group, without comparing all pairs.

The earlier interval ``a`` of a pair (by start, then id) is expanded over
the buckets of days it touches; the later interval ``b`` is placed in the
bucket it starts in; the two are equi-joined on (group, bucket).  The pair
overlaps exactly when ``a`` covers ``b``'s start, so each overlapping pair is
found once.  Buckets are single days for short intervals and wider for long
ones, so an interval of thousands of years still takes a few hundred rows,
and most of what meets in a wide bucket does overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bucket widths in days; an interval of at least the next width's days takes that one.
WIDTHS = (1, 128, 16384)


def _bucket(moment: str, width: Column) -> Column:
    return F.floor(F.unix_date(F.to_date(moment)) / width)


def interval_overlaps(df: DataFrame, group: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs ``(group, first_id, second_id, overlap_start, overlap_end,
    first_<col>/second_<col>...)`` of intervals of one group that overlap
    (``a.start < b.end`` and ``b.start < a.end``; touching ends do not).

    Only intervals with both ends and ``start < end`` take part.
    """
    valid = df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) < F.col(end))
                     & F.col(group).isNotNull())
    days = F.date_diff(F.to_date(end), F.to_date(start))
    width = F.greatest(*[F.when(days >= least, least).otherwise(1) for least in WIDTHS])
    covering = valid.select(
        F.col(group).alias("__g"), F.col(id_col).alias("__a_id"),
        F.col(start).alias("__a_start"), F.col(end).alias("__a_end"), width.alias("__a_width"),
        F.explode(F.sequence(_bucket(start, width), _bucket(end, width))).alias("__a_bucket"))
    places = F.explode(F.array(*[F.struct(F.lit(w).alias("width"), _bucket(start, F.lit(w)).alias("bucket"))
                                 for w in WIDTHS]))
    starting = valid.select(
        F.col(group).alias("__bg"), F.col(id_col).alias("__b_id"),
        F.col(start).alias("__b_start"), F.col(end).alias("__b_end"),
        places.alias("__b"))
    earlier = ((F.col("__a_start") < F.col("__b_start"))
               | ((F.col("__a_start") == F.col("__b_start")) & (F.col("__a_id") < F.col("__b_id"))))
    pairs = covering.join(
        starting,
        (F.col("__g") == F.col("__bg")) & (F.col("__a_width") == F.col("__b.width"))
        & (F.col("__a_bucket") == F.col("__b.bucket"))
        & earlier & (F.col("__b_start") < F.col("__a_end")),
        "inner")
    return pairs.select(
        F.col("__g").alias(group),
        F.least("__a_id", "__b_id").alias("first_id"),
        F.greatest("__a_id", "__b_id").alias("second_id"),
        F.col("__b_start").alias("overlap_start"),
        F.least("__a_end", "__b_end").alias("overlap_end"))
