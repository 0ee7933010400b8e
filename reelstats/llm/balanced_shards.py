"""Shards of near equal size, cut from one running total of bytes.

Rows are put in order and dealt over tasks, each of which holds one stretch of
that order. The bytes and rows of every stretch are summed; running totals
over these few sums tell how much lies before each stretch, and a running
total within a stretch how much lies before each row. Shards are cut at equal
shares of all bytes: a row goes where its middle byte falls. So each shard is
one unbroken stretch of the order, and its bytes differ from an equal share by
no more than one row's (half of one at each end).

Rows of equal order, down to whole rows repeated any number of times, are
spread over tasks and shards like others. NULLs come first. A row larger than
a share leaves the shards it covers empty. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.sources.output import write_once


def text_bytes(text: Column) -> Column:
    """Bytes of a text in UTF-8; 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def assign_shards(rows: DataFrame, size: Column, order: list[Column], shards: int) -> DataFrame:
    """``size``, ``shard`` (from 0) and ``slot`` (the place in it, from 0) of each row.

    Returns ``struct(row)`` with the columns of ``rows``, so that no name of
    theirs clashes with the new ones. Only these columns are moved: pass those
    that are needed.
    """
    own = rows.select(F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row"), size.cast("bigint").alias("size"),
                      *(column.alias(f"order_{k}") for k, column in enumerate(order)), F.monotonically_increasing_id().alias("tie"))
    ranged = own.repartitionByRange(*(f"order_{k}" for k in range(len(order))), "tie").sortWithinPartitions(*(f"order_{k}" for k in range(len(order))), "tie")
    # Written once, so that later steps see the same stretches even if executors are lost.
    placed = write_once(ranged.select("row", "size", F.spark_partition_id().alias("stretch"), F.monotonically_increasing_id().alias("place")), "stretches")
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    totals = placed.groupBy("stretch").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select("stretch", before("bytes").alias("bytes_before"), before("rows").alias("rows_before"), F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = Window.partitionBy("stretch").orderBy("place")
    known = placed.withColumn("end", F.sum("size").over(within)).withColumn("nth", F.row_number().over(within)).join(F.broadcast(starts), "stretch")  # one row for each task
    middle = 2 * (F.col("bytes_before") + F.col("end")) - F.col("size")  # twice the bytes before the row's middle
    shard = F.least(F.floor(middle / (2 * F.greatest("all_bytes", F.lit(1))) * shards), F.lit(shards - 1)).cast("int")
    cut = known.select("row", "size", shard.alias("shard"), (F.col("rows_before") + F.col("nth")).alias("nth"))
    firsts = cut.groupBy("shard").agg(F.min("nth").alias("first"))  # one row for each shard
    return cut.join(F.broadcast(firsts), "shard").select("row", "size", "shard", (F.col("nth") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write documents to ``path/shard=<n>``, near equal in text bytes and in ascending order of their ids, with all their columns."""
    order = [F.col(id_column), F.xxhash64(text_column)]
    cut = assign_shards(docs, text_bytes(F.col(text_column)), order, shards)
    cut.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").select("shard", "slot", "row").write.partitionBy("shard").parquet(path)
