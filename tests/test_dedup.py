"""Keep-first de-duplication: idempotent and independent of partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kessan.operators.dedup import keep_first, keep_latest


def rows(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot key holds a third of the rows; some keys and values are null.
        code = "9WJ10" if i % 3 == 0 else rnd.choice(["1301", "13010", None, "366A0", ""])
        day = rnd.choice(["2025-08-14", "", None])
        out.append((code, day, rnd.randint(0, 5), f"id{rnd.randint(0, 50):03d}", i, f"v{i}"))
    return out


def brute_first(data):
    best = {}
    for code, day, rank, ident, pos, value in data:
        key = (code, day)
        order = (rank, ident, pos)
        if key not in best or order < best[key][0]:
            best[key] = (order, value)
    return {k: v[1] for k, v in best.items()}


def test_keep_first_matches_brute_force_and_partitioning(spark):
    data = rows()
    df = spark.createDataFrame(data, "Code string, Date string, rank int, id string, pos int, value string")
    order = [F.col("rank"), F.col("id"), F.col("pos")]
    want = brute_first(data)
    for parts in (1, 7):
        got = keep_first(df.repartition(parts), ["Code", "Date"], order)
        assert {(r.Code, r.Date): r.value for r in got.collect()} == want
    once = keep_first(df, ["Code", "Date"], order)
    twice = keep_first(once, ["Code", "Date"], order)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_keep_latest_is_the_mirror(spark):
    data = rows(seed=11)
    df = spark.createDataFrame(data, "Code string, Date string, rank int, id string, pos int, value string")
    got = {(r.Code, r.Date): r.value for r in keep_latest(df, ["Code", "Date"], [F.col("pos")]).collect()}
    want = {}
    for code, day, _, _, pos, value in data:
        want[(code, day)] = value
    assert got == want
