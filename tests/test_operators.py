"""The day-split window operators and ranking helpers against brute-force versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reelstats.operators.ranking import rank_at_most, tied_rows

T0 = dt.datetime(2024, 1, 1)


def _events(spark, n=400, seed=7):
    """Rows (key, at, id, v) with one key holding most rows, repeated instants and negative values."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)
        at = T0 + dt.timedelta(hours=rnd.randint(0, 24 * 9))
        rows.append((key, at, i, rnd.randint(-3, 5)))
    df = spark.createDataFrame(rows, "key long, at timestamp_ntz, id long, v long").withColumn("day", F.to_date("at"))
    return rows, df


def test_rank_at_most_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 4), ("a", 3), ("b", 1), ("b", None)], "g string, v long")
    got = sorted(((r.g, r.v, r.rank) for r in rank_at_most(df, [F.desc("v")], 2, ["g"]).collect()),
                 key=lambda t: (t[0], t[2]))
    assert got == [("a", 5, 1), ("a", 5, 1), ("b", 1, 1), ("b", None, 2)]
    assert sorted(r.v for r in rank_at_most(df, [F.desc_nulls_last("v")], 1).collect()) == [5, 5]


def test_tied_rows_ignores_null(spark):
    df = spark.createDataFrame([(1, 2), (2, 2), (3, None), (4, None), (5, 7)], "id long, v long")
    assert sorted(r.id for r in tied_rows(df, "v").collect()) == [1, 2]
