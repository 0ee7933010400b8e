"""Looking up columns of another table without losing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which rows with a NULL key are spread.
NULL_GROUPS = 1000


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``table`` (one row per ``key``) has for them; NULL where the key is NULL or unknown.

    A plain left join sends all rows without a key to one task. Here they are
    spread by a second join key that no row of ``table`` has. Frequent keys
    are left to adaptive execution, which splits them.
    """
    group = F.when(F.col(key).isNull(), 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(NULL_GROUPS))).otherwise(F.lit(0))
    return rows.withColumn("_group", group.cast("int")).join(table.withColumn("_group", F.lit(0)), [key, "_group"], "left").drop("_group")
