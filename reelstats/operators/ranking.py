"""Ranking operators: deterministic top-k, tied rows and competition ranks.

All of them stay distributed. ``top_k`` plans as Spark's
``TakeOrderedAndProject`` (each task keeps its own k best rows, the driver
merges at most k rows per task). ``tied_rows`` finds repeated values with a
grouped count, and ``rank_at_most`` ranks with a window whose rank filter
Spark applies as a group limit in every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``; the order should be total."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)


def tied_rows(df: DataFrame, value: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals that of at least one other row.

    NULL values never tie, as in an SQL ``IN`` over grouped counts.
    """
    repeated = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(value)
    )
    return df.join(repeated, value, "left_semi")


def competition_rank(order: Sequence[Column], partition_by: Sequence[str | Column] = ()) -> Column:
    """``rank()``: 1 + number of rows in the partition strictly ahead in ``order``."""
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return F.rank().over(w)


def rank_at_most(
    df: DataFrame, order: Sequence[Column], k: int, partition_by: Sequence[str | Column] = (), name: str = "rank"
) -> DataFrame:
    """Rows whose competition rank within ``partition_by`` is at most ``k``, ties kept.

    Spark plans the filter on the rank as a window group limit: each map
    task first keeps only its rows that can still reach rank ``k`` (its best
    ``k`` plus ties), so the shuffle, and without keys the single ranking
    partition, holds at most ``k`` rows plus ties per task.
    """
    return df.withColumn(name, competition_rank(order, partition_by)).where(F.col(name) <= k)
