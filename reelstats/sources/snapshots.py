"""Tables that a job replaces as a whole, published one complete version at a time.

A job that merges a batch into a table it also reads (current state,
history) cannot overwrite its own input in place: Spark refuses, and an
overwrite stopped halfway would lose rows. So each run writes the merged
result to a new folder ``<table>/data/version=<n>`` and only then appends
``n`` to the small log ``<table>/versions``. Readers take the newest logged
version. A run stopped before logging leaves an unlogged folder that the next
run (which computes the same ``n``) overwrites, so nothing is applied twice.
Earlier versions stay readable for audit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.output import write_table


def _log(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table}/versions")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, table: str) -> int | None:
    """The newest published version number of ``table``, or None before the first run."""
    log = _log(spark, table)
    if log is None:
        return None
    return log.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The rows of one published version."""
    return spark.read.parquet(f"{table}/data/version={version}")


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of the newest published version, or None before the first run."""
    version = latest_version(spark, table)
    return None if version is None else read_version(spark, table, version)


def _log_version(spark: SparkSession, table: str, version: int) -> None:
    log = spark.createDataFrame([(version,)], "version bigint").withColumn("published_at", F.current_timestamp())
    log.write.mode("append").parquet(f"{table}/versions")


def publish(spark: SparkSession, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the next version of ``table`` and log it; returns the version number."""
    current = latest_version(spark, table)
    version = 0 if current is None else current + 1
    write_table(df, f"{table}/data/version={version}", partition_by)
    _log_version(spark, table, version)
    return version


def read_part(spark: SparkSession, table: str, version: int, part: str) -> DataFrame:
    """One named part of a version published with :func:`publish_parts`."""
    return spark.read.parquet(f"{table}/data/version={version}/{part}")


def read_latest_part(spark: SparkSession, table: str, part: str) -> DataFrame | None:
    """The named part of the newest published version, or None before the first run."""
    version = latest_version(spark, table)
    return None if version is None else read_part(spark, table, version, part)


def publish_parts(spark: SparkSession, table: str, parts: dict[str, DataFrame]) -> int:
    """Write several DataFrames as the parts of one new version, logged once after all are written.

    Readers see either every part of the new version or none of it, which is
    what keeps a state table and the totals derived from it in step.
    """
    current = latest_version(spark, table)
    version = 0 if current is None else current + 1
    for name, df in parts.items():
        write_table(df, f"{table}/data/version={version}/{name}")
    _log_version(spark, table, version)
    return version
