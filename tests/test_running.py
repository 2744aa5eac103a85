"""Running totals split a hot key over many tasks and still add up."""

import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from lodgemart.operators.running import running_totals


def brute_force(rows):
    df = pd.DataFrame(rows, columns=["k", "o", "v"])
    df["vv"] = df["v"].fillna(0)
    df = df.sort_values(["k", "o"], na_position="first")
    df["n"] = df.groupby("k", dropna=False).cumcount() + 1
    df["s"] = df.groupby("k", dropna=False)["vv"].cumsum()
    return {(r.k if pd.notna(r.k) else None, r.o): (r.n, r.s) for r in df.itertuples()}


def test_hot_key_split_over_partitions(spark):
    rng = random.Random(7)
    # Made-up rows: one key holds half of them, a few keys are NULL, some values are NULL.
    rows = [(1, i, rng.choice([None, 1, 2, 5])) for i in range(3000)]
    rows += [(k, i, rng.randint(0, 9)) for k in range(2, 400) for i in range(rng.randint(1, 8))]
    rows += [(None, i, 3) for i in range(40)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    want = brute_force(rows)
    for parts in (1, 7, 32):
        got = running_totals(df, "k", [F.col("o")], "v", "n", "s", num_partitions=parts).collect()
        assert len(got) == len(rows)
        assert {(r.k, r.o): (r.n, r.s) for r in got} == want, parts


def test_decimal_sums(spark):
    df = spark.createDataFrame([(1, 1, Decimal("1.50")), (1, 2, None), (1, 3, Decimal("2.25"))],
                               "k long, o long, v decimal(19,4)")
    got = [(r.n, r.s) for r in running_totals(df, "k", [F.col("o")], "v", "n", "s", 2).orderBy("o").collect()]
    assert got == [(1, Decimal("1.5000")), (2, Decimal("1.5000")), (3, Decimal("3.7500"))]


def test_previous_per_key_matches_lag(spark):
    from lodgemart.operators.running import previous_per_key

    rng = random.Random(11)
    # Made-up rows: one key holds most of them.
    rows = [(1, i, rng.randint(0, 99)) for i in range(2000)]
    rows += [(k, i, rng.randint(0, 99)) for k in range(2, 200) for i in range(rng.randint(1, 5))]
    rows += [(None, i, 1) for i in range(10)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    pdf = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values(["k", "o"], na_position="first")
    pdf["pv"] = pdf.groupby("k", dropna=False)["v"].shift(1)
    want = {(r.k if pd.notna(r.k) else None, r.o): (None if pd.isna(r.pv) else int(r.pv))
            for r in pdf.itertuples()}
    for parts in (1, 6, 40):
        got = previous_per_key(df, "k", [F.col("o")], ["v"], num_partitions=parts).collect()
        assert {(r.k, r.o): r.previous_v for r in got} == want, parts


def test_small_and_split_paths_agree(spark):
    from lodgemart.operators.running import previous_per_key

    rows = [(k % 7, i, i % 5) for k in range(300) for i in range(k % 4 + 1)]
    rows = list({(k, i): (k, i, v) for k, i, v in rows}.values())
    df = spark.createDataFrame(rows, "k long, o long, v long")
    small = {(r.k, r.o): (r.n, r.s) for r in running_totals(df, "k", [F.col("o")], "v", "n", "s").collect()}
    split = {(r.k, r.o): (r.n, r.s) for r in running_totals(df, "k", [F.col("o")], "v", "n", "s", 5).collect()}
    assert small == split
    a = {(r.k, r.o): r.previous_v for r in previous_per_key(df, "k", [F.col("o")], ["v"]).collect()}
    b = {(r.k, r.o): r.previous_v for r in previous_per_key(df, "k", [F.col("o")], ["v"], num_partitions=5).collect()}
    assert a == b
