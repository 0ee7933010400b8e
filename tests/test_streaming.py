"""Streaming jobs: files arriving in several batches, out of order, with a stop and resume in between."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from conftest import assert_same_bag, bag, data_dir, duck
from pyspark.sql import functions as F

from reelstats.streaming import changefeed

BUCKETS = 4


def _split_feed(spark, folder: str, src: str, table: str, buckets: list[int]) -> None:
    """Append the rows of the given hash buckets of ``table`` as separate files (an arrival order made up for the test)."""
    rows = spark.read.parquet(os.path.join(data_dir(folder), f"{table}.parquet"))
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(BUCKETS))
    for b in buckets:
        rows.where(bucket == b).coalesce(1).write.mode("append").parquet(f"{src}/{table}.parquet")


def _duck_over(src: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("rental", "payment", "inventory"):
        path = f"{src}/{t}.parquet"
        if os.path.isdir(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(changefeed.QUERIES))
def test_stream_resumes_and_matches_sql(spark, name):
    fn, sql = changefeed.QUERIES[name]
    feed = "payment" if "payment" in name else "rental"
    work = tempfile.mkdtemp(prefix="reelstats-stream-")
    src, out = f"{work}/src", f"{work}/out"
    spark.read.parquet(os.path.join(data_dir("odd"), "inventory.parquet")).write.parquet(f"{src}/inventory.parquet")
    _split_feed(spark, "odd", src, feed, [3, 2])
    fn(spark, src, out, files_per_batch=1)
    _split_feed(spark, "odd", src, feed, [1, 0])
    first = fn(spark, src, out, files_per_batch=1)
    assert_same_bag(first, _duck_over(src), sql)
    again = fn(spark, src, out, files_per_batch=1)
    assert bag(again.collect()) == bag(first.collect())


@pytest.mark.parametrize("folder", ["sf0.001"])
@pytest.mark.parametrize("name", sorted(changefeed.QUERIES))
def test_stream_over_table_file(spark, folder, name):
    fn, sql = changefeed.QUERIES[name]
    out = tempfile.mkdtemp(prefix="reelstats-stream-")
    assert_same_bag(fn(spark, data_dir(folder), out), duck(data_dir(folder)), sql)


@pytest.mark.parametrize("name", ["store_hourly_rentals_stream", "open_rentals_stream"])
def test_copies_that_arrive_after_their_rentals_count(spark, name):
    fn, sql = changefeed.QUERIES[name]
    work = tempfile.mkdtemp(prefix="reelstats-stream-")
    src, out = f"{work}/src", f"{work}/out"
    copies = spark.read.parquet(os.path.join(data_dir("odd"), "inventory.parquet"))
    copies.where("inventory_id % 2 = 0").write.parquet(f"{src}/inventory.parquet")
    _split_feed(spark, "odd", src, "rental", [0, 1])
    fn(spark, src, out)
    copies.where("inventory_id % 2 = 1").write.mode("append").parquet(f"{src}/inventory.parquet")
    assert_same_bag(fn(spark, src, out), _duck_over(src), sql)
