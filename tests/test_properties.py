"""Property tests on small generated data (made up for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgemart.functions.columns import calendar_days, month_boundaries, year_boundaries
from lodgemart.operators.relational import apply_deltas

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

deltas = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(-50, 50)),
                  min_size=0, max_size=25)


@SETTINGS
@given(rows=deltas, cut=st.integers(0, 25))
def test_batching_does_not_change_stock(spark, rows, cut):
    products = spark.createDataFrame([(1, 10), (2, 0), (3, -5)], "product_id long, quantity int")
    schema = "product_id long, delta long"
    first = spark.createDataFrame(rows[:cut], schema)
    second = spark.createDataFrame(rows[cut:], schema)
    stepwise = apply_deltas(apply_deltas(products, "product_id", "quantity", first),
                            "product_id", "quantity", second)
    at_once = apply_deltas(products, "product_id", "quantity", first.unionByName(second))
    assert sorted(stepwise.collect()) == sorted(at_once.collect())
    want = {1: 10, 2: 0, 3: -5}
    for k, d in rows:
        if k is not None:
            want[k] += d
    assert {r.product_id: r.quantity for r in at_once.collect()} == want


stamps = st.datetimes(min_value=dt.datetime(1999, 1, 1), max_value=dt.datetime(2030, 12, 31))


@SETTINGS
@given(pairs=st.lists(st.tuples(stamps, stamps), min_size=1, max_size=20))
def test_calendar_differences_count_boundaries(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(calendar_days(F.col("a"), F.col("b")).alias("d"),
                    month_boundaries(F.col("a"), F.col("b")).alias("m"),
                    year_boundaries(F.col("a"), F.col("b")).alias("y")).collect()
    for (a, b), r in zip(pairs, got):
        assert r.d == (b.date() - a.date()).days
        assert r.m == (b.year - a.year) * 12 + b.month - a.month
        assert r.y == b.year - a.year


def simulate_backfill(bookings, payments, first, last, run_time=dt.time(10, 30)):
    """Day-by-day sweep: each run sees payments made by its run time
    (undated ones always) and cancels due bookings without any."""
    entry = {b: e for b, e in bookings}
    cancelled = {}
    day = first
    while day <= last:
        run_at = dt.datetime.combine(day, run_time)
        visible = {b for b, when in payments if when is None or when <= run_at}
        for b, e in list(entry.items()):
            if e is not None and b not in cancelled and e.date() <= day and b not in visible:
                cancelled[b] = (e, run_at)
        day += dt.timedelta(days=1)
    return cancelled


entries = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2025, 1, 1),
                                            max_value=dt.datetime(2025, 1, 20)))
paid_at = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2024, 12, 25),
                                            max_value=dt.datetime(2025, 1, 25)))


@SETTINGS
@given(entry_dates=st.lists(entries, min_size=1, max_size=15),
       pays=st.lists(st.tuples(st.integers(0, 14), paid_at), max_size=15))
def test_backfill_equals_day_by_day_runs(spark, entry_dates, pays):
    from lodgemart.plans.sweep import sweep_backfill

    bookings = [(100 + 3 * i, e) for i, e in enumerate(entry_dates)]
    payments = [(100 + 3 * i, when) for i, when in pays if i < len(bookings)]
    b = spark.createDataFrame(bookings, "id long, entry_date timestamp_ntz")
    p = spark.createDataFrame(payments, "booking_id long, date_of_payment timestamp_ntz")
    got = {r.booking_id: (r.entry_date, r.cancel_date)
           for r in sweep_backfill(b, p, "2025-01-05", "2025-01-15").collect()}
    assert got == simulate_backfill(bookings, payments, dt.date(2025, 1, 5), dt.date(2025, 1, 15))


@SETTINGS
@given(keys=st.sets(st.integers(-10**12, 10**12), max_size=60), parts=st.integers(1, 9),
       seed=st.integers(1, 200), step=st.integers(1, 5))
def test_identity_is_gap_free_and_ordered(spark, keys, parts, seed, step):
    from lodgemart.operators.identity import assign_identity

    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    for kw in ({}, {"num_partitions": parts}):
        got = {r.k: r.i for r in assign_identity(df, ["k"], "i", seed=seed, step=step, **kw).collect()}
        assert got == {k: seed + step * n for n, k in enumerate(sorted(keys))}


def python_reasons(payload, received, customers, products):
    """The feed rules evaluated with Python's json module."""
    import json
    import re

    if payload is None:
        return ["malformed"]
    try:
        obj = json.loads(payload)
    except ValueError:
        return ["malformed"]
    if not isinstance(obj, dict):
        return ["malformed"]
    reasons, values = set(), {}
    for key, kind in (("customer_id", "int"), ("product_id", "int"), ("product_quantity", "int"),
                      ("payment_means", "str"), ("order_date", "ts"), ("delivery_date", "ts")):
        if key not in obj:
            values[key] = {"payment_means": "Transfer", "order_date": received}.get(key)
            if key in ("customer_id", "product_id", "product_quantity"):
                reasons.add(f"not_null:{key}")
            continue
        v = obj[key]
        if v is None:
            values[key] = None
            if key in ("customer_id", "product_id", "product_quantity"):
                reasons.add(f"not_null:{key}")
            continue
        ok = ((kind == "int" and isinstance(v, int) and not isinstance(v, bool)
               and -2**31 <= v < 2**31)
              or (kind == "str" and isinstance(v, str))
              or (kind == "ts" and isinstance(v, str)
                  and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v) is not None))
        if kind == "ts" and ok:
            try:
                v = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                ok = False
        if not ok:
            reasons.add(f"type:{key}")
            values[key] = None
        else:
            values[key] = v
    if values["customer_id"] is not None and values["customer_id"] not in customers:
        reasons.add("foreign_key:customer_id")
    if values["product_id"] is not None and values["product_id"] not in products:
        reasons.add("foreign_key:product_id")
    if values["order_date"] is not None and values["delivery_date"] is not None \
            and values["order_date"] >= values["delivery_date"]:
        reasons.add("check:order_before_delivery")
    return sorted(reasons)


key_values = {
    "customer_id": st.one_of(st.integers(1, 6), st.none(), st.just("2"), st.just(1.5), st.just(True)),
    "product_id": st.one_of(st.integers(1, 6), st.none(), st.just("x")),
    "product_quantity": st.one_of(st.integers(-3, 9), st.none(), st.just("one"), st.just(2**40)),
    "payment_means": st.one_of(st.sampled_from(["Card", " Transfer", "card"]), st.none(), st.just(7)),
    "order_date": st.one_of(st.sampled_from(["2024-01-01 10:00:00", "2024-01-02 09:00:00",
                                             "2024-02-30 10:00:00", "yesterday"]), st.none(), st.just(5)),
    "delivery_date": st.one_of(st.sampled_from(["2024-01-01 10:00:00", "2024-01-03 09:00:00"]),
                               st.none()),
}
payloads = st.fixed_dictionaries({}, optional={**key_values, "coupon": st.just("SAVE8")})


@SETTINGS
@given(objs=st.lists(st.tuples(payloads, st.sampled_from(["whole", "truncated", "array", "null"])),
                     min_size=1, max_size=25))
def test_feed_judge_matches_python_rules(spark, objs):
    import json

    from lodgemart.plans.feed import judge_feed

    # Made-up feed submissions.
    received = dt.datetime(2024, 1, 2, 8, 0)
    rows = []
    for i, (obj, shape) in enumerate(objs):
        text = json.dumps(obj)
        text = {"whole": text, "truncated": text[: max(1, len(text) // 2)],
                "array": json.dumps([obj]), "null": None}[shape]
        rows.append((i, received, "web", text))
    feed = spark.createDataFrame(rows, "feed_id long, received_at timestamp_ntz, source string, payload string")
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    products = spark.createDataFrame([(1,), (2,), (4,)], "product_id long")
    got = {r.feed_id: list(r.reasons) for r in judge_feed(feed, customers, products).collect()}
    want = {i: python_reasons(text, received, {1, 2, 3}, {1, 2, 4}) for i, _, _, text in rows}
    assert got == want
