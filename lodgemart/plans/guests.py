"""Guests who belong together: records of one person in two registers, and groups who pay for each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.columns import norm_label
from lodgemart.operators.components import connected_components
from lodgemart.schema import DELETED_GUEST_ID
from lodgemart.session import scratch_folder
from lodgemart.sources.sinks import write_snapshot
from lodgemart.sources.tables import read_table

MOST_EDITS = 2


def one_deleted(text: Column) -> Column:
    """All texts that ``text`` becomes when one character is left out."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def shortened(text: Column) -> Column:
    """Hashes of ``text`` and of all that is left of it without one or two characters.

    Two texts at most two edits apart have one of these in common, since an
    edit is undone by leaving out one character on either side or on both.
    """
    once = F.array_distinct(one_deleted(text))
    twice = F.flatten(F.transform(once, one_deleted))
    return F.array_distinct(F.transform(F.concat(F.array(text), once, twice), lambda part: F.xxhash64(part)))


def close_texts(left: DataFrame, right: DataFrame, text: str) -> DataFrame:
    """``(left_text, right_text, distance)`` of the different texts of both tables at most two edits apart.

    A text has dozens of shortened forms, which size estimates don't count, so the join is told to sort and merge.
    """
    sides = [side.select(F.col(text).alias(name)).distinct().select(name, F.explode(shortened(F.col(name))).alias("part"))
             for side, name in ((left, "left_text"), (right, "right_text"))]
    distance = F.levenshtein("left_text", "right_text", MOST_EDITS)
    return (sides[0].join(sides[1].hint("merge"), "part").select("left_text", "right_text", distance.alias("distance"))
            .where("distance >= 0").distinct())


def similar_guests(guests: DataFrame, register: DataFrame) -> DataFrame:
    """Guests found in another register (entry_id, last_name, phone_number) despite typing errors.

    A guest and an entry match when both their last names (case and
    surrounding blanks ignored) and the digits of their phone numbers are at
    most two edits apart.  Phone numbers are matched first.  Where many
    people share a number, only those with a shortened name in common are
    compared, so the work grows with the registers and the matches, not with
    all pairs behind a number.  No match is missed; the placeholder guest
    and rows without a name or number match nobody.
    """
    guests, register = (
        side.select(F.col(key).alias(name), norm_label(F.col("last_name")).alias("name"),
                    F.regexp_replace("phone_number", "[^0-9]", "").alias("phone"))
        .where((F.col(name) != DELETED_GUEST_ID) & F.col("name").isNotNull() & F.col("phone").isNotNull())
        for side, key, name in ((guests, "id", "guest_id"), (register, "entry_id", "entry_id")))
    phones = write_snapshot(close_texts(guests, register, "phone"),
                            f"{scratch_folder(guests.sparkSession, 'close-phones')}/rows")
    people = (guests.join(phones, F.col("phone") == F.col("left_text"))
              .select("guest_id", "name", "right_text", "distance", F.explode(shortened(F.col("name"))).alias("part")))
    entries = register.select("entry_id", F.col("name").alias("entry_name"), F.col("phone").alias("right_text"),
                              F.explode(shortened(F.col("name"))).alias("part"))
    return (people.join(entries.hint("merge"), ["right_text", "part"])
            .select("guest_id", "entry_id", F.levenshtein("name", "entry_name", MOST_EDITS).alias("name_distance"),
                    F.col("distance").alias("phone_distance"))
            .where("name_distance >= 0").distinct())


def guest_paying_groups(guests: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Guests who pay for each other's bookings, directly or through others.

    One row per guest with at least one such link: the group's smallest guest
    id and its number of guests.  Payments by or for the placeholder guest,
    nobody or an unknown guest link no one.
    """
    known = guests.where(F.col("id") != DELETED_GUEST_ID).select("id").distinct()
    booked = bookings.select(F.col("id").alias("booking_id"), F.col("client_id").alias("b"))
    links = (payments.select("booking_id", F.col("client_id").alias("a")).distinct()
             .join(booked, "booking_id").where("a <> b").select("a", "b").distinct())
    for end in ("a", "b"):
        links = links.join(known.withColumnRenamed("id", end), end, "left_semi")
    members = connected_components(links.select("a", "b"))
    sizes = members.groupBy("root").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "root").select(F.col("node").alias("guest_id"), F.col("root").alias("group_id"), "group_size")


def guest_paying_groups_query(spark: SparkSession, base: str) -> DataFrame:
    return guest_paying_groups(read_table(spark, base, "guests", ["id"]),
                               read_table(spark, base, "bookings", ["id", "client_id"]),
                               read_table(spark, base, "booking_payments", ["booking_id", "client_id"]))


GUEST_PAYING_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT p.client_id AS a, b.client_id AS b
  FROM booking_payments p JOIN bookings b ON b.id = p.booking_id
  WHERE p.client_id <> b.client_id AND p.client_id <> -1 AND b.client_id <> -1
    AND p.client_id IN (SELECT id FROM guests) AND b.client_id IN (SELECT id FROM guests)),
ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (SELECT a AS guest_id, b AS other FROM ways
            UNION SELECT r.guest_id, w.b FROM reached r JOIN ways w ON w.a = r.other)
SELECT guest_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY guest_id
"""
