"""Streaming jobs over the rental and payment feeds (Structured Streaming, file source).

Rows arrive in any order, late and repeated, so nothing is dropped by a
watermark. Two patterns are used:

* Payments: native streaming. ``dropDuplicates("payment_id")`` keeps the
  ids seen in the checkpointed state store, the daily totals are a
  streaming aggregation, and each micro-batch's updated days replace their
  rows in the published result table.
* Rentals: a change feed whose later versions replace earlier ones. Each
  micro-batch (``foreachBatch``) keeps the newest version per rental_id in
  the batch, compares it with the stored current state, and only versions
  newer than the stored one win. The totals are then updated by deltas: +1
  for the winners' keys, -1 for the keys of the versions they replace. The
  new state and totals are published together as one version
  (:func:`reelstats.sources.snapshots.publish_parts`), so a batch replayed
  after a stop finds nothing newer and changes nothing.

Progress (which files were read) lives in the stream's checkpoint folder;
a restarted query continues from there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.columns import money
from reelstats.operators.versions import PAYMENT_COLUMNS, RENTAL_COLUMNS, current_rentals
from reelstats.functions.columns import hour_start
from reelstats.plans.facts import CURRENT_RENTAL_SQL, PAYMENT_ONCE_SQL
from reelstats.plans.loads import job_table
from reelstats.sources import snapshots
from reelstats.sources.tables import Catalog

# Declared schemas of the streamed feeds.
RENTAL_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("rental_date", T.TimestampNTZType()),
    T.StructField("inventory_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("return_date", T.TimestampNTZType()),
    T.StructField("staff_id", T.LongType()),
    T.StructField("last_update", T.TimestampNTZType()),
])
PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("staff_id", T.LongType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.DecimalType(5, 2)),
    T.StructField("payment_date", T.TimestampNTZType()),
])

# Totals keyed by some columns of a rental row: (key columns, function from rental rows to key + measure rows).
Measure = tuple[Sequence[str], Callable[[DataFrame], DataFrame]]


def table_glob(folder: str, name: str) -> str:
    """A path that a file stream can watch for table ``name`` stored as a file or a folder."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_feed(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def apply_rental_batch(
    spark: SparkSession, batch: DataFrame, table: str, measure: Measure | None = None
) -> None:
    """Apply one micro-batch of rental rows to the state (and totals) published at ``table``.

    The batch's newest versions are used by several joins, so they are kept
    in memory for the batch; a lost block is recomputed from the batch's files.
    """
    state = snapshots.read_latest_part(spark, table, "state")
    newest = current_rentals(batch.select(*RENTAL_COLUMNS)).persist()
    if state is None:
        winners, replaced, new_state = newest, None, newest
    else:
        stored = state.join(newest.select("rental_id"), "rental_id", "left_semi")
        winners = (
            newest.alias("n")
            .join(stored.select("rental_id", F.col("last_update").alias("_stored")), "rental_id", "left")
            .where(F.col("_stored").isNull() | (F.col("last_update") > F.col("_stored")))
            .select(*RENTAL_COLUMNS)
        )
        replaced = stored.join(winners.select("rental_id"), "rental_id", "left_semi")
        new_state = state.join(winners.select("rental_id"), "rental_id", "left_anti").unionByName(winners)
    parts = {"state": new_state}
    if measure is not None:
        keys, fn = measure
        deltas = fn(winners)
        if replaced is not None:
            minus = fn(replaced)
            deltas = deltas.unionByName(minus.select(*keys, *[(-F.col(c)).alias(c) for c in minus.columns
                                                              if c not in keys]))
        totals = snapshots.read_latest_part(spark, table, "totals")
        if totals is not None:
            deltas = totals.unionByName(deltas)
        measures = [c for c in deltas.columns if c not in keys]
        parts["totals"] = deltas.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
    snapshots.publish_parts(spark, table, parts)
    newest.unpersist()


def run_rental_stream(
    spark: SparkSession, path: str, table: str, measure: Measure | None = None, files_per_batch: int | None = None
) -> None:
    """Process every rental file now available under ``path``, resuming from the checkpoint."""
    query = (
        read_feed(spark, path, RENTAL_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(lambda df, _batch_id: apply_rental_batch(spark, df, table, measure))
        .option("checkpointLocation", f"{table}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _source_folder(source: str | Catalog) -> str:
    return source.root if isinstance(source, Catalog) else source


def rental_stream_current_state(
    spark: SparkSession, source: str | Catalog, out_root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rental files into the current rental table; return the table after all files."""
    table = job_table(spark, "rental_stream_current_state", source, out_root)
    run_rental_stream(spark, table_glob(_source_folder(source), "rental"), table, None, files_per_batch)
    return snapshots.read_latest_part(spark, table, "state")


RENTAL_STREAM_CURRENT_STATE_SQL = CURRENT_RENTAL_SQL


def _store_of(spark: SparkSession, source: str | Catalog) -> DataFrame:
    return spark.read.parquet(f"{_source_folder(source).rstrip('/')}/inventory.parquet").select(
        "inventory_id", "store_id")


def store_hourly_rentals_stream(
    spark: SparkSession, source: str | Catalog, out_root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Current rentals started per store and hour, kept up to date from the rental stream.

    Totals are kept per copy and find their store when they are read, so a
    copy whose inventory row arrives after its rentals is counted too.
    """

    def per_hour(rows: DataFrame) -> DataFrame:
        return (
            rows.where(F.col("inventory_id").isNotNull())
            .groupBy("inventory_id", hour_start("rental_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rentals"))
        )

    table = job_table(spark, "store_hourly_rentals_stream", source, out_root)
    run_rental_stream(spark, table_glob(_source_folder(source), "rental"), table,
                      (["inventory_id", "hour"], per_hour), files_per_batch)
    totals = snapshots.read_latest_part(spark, table, "totals").where(F.col("rentals") > 0)
    return totals.join(_store_of(spark, source), "inventory_id").groupBy("store_id", "hour").agg(
        F.sum("rentals").alias("rentals"))


STORE_HOURLY_RENTALS_STREAM_SQL = f"""
SELECT i.store_id, date_trunc('hour', r.rental_date) AS hour, count(*) AS rentals
FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2
"""


def open_rentals_stream(
    spark: SparkSession, source: str | Catalog, out_root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Open current rentals per store (stores with current rentals, 0 possible) from the rental stream.

    Totals are kept per copy, as in :func:`store_hourly_rentals_stream`.
    """

    def per_copy(rows: DataFrame) -> DataFrame:
        return (
            rows.where(F.col("inventory_id").isNotNull())
            .groupBy("inventory_id")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.count(F.when(F.col("return_date").isNull(), True)).alias("open_rentals"))
        )

    table = job_table(spark, "open_rentals_stream", source, out_root)
    run_rental_stream(spark, table_glob(_source_folder(source), "rental"), table,
                      (["inventory_id"], per_copy), files_per_batch)
    totals = snapshots.read_latest_part(spark, table, "totals").where(F.col("rentals") > 0)
    return totals.join(_store_of(spark, source), "inventory_id").groupBy("store_id").agg(
        F.sum("open_rentals").alias("open_rentals"))


OPEN_RENTALS_STREAM_SQL = f"""
SELECT i.store_id, count(*) FILTER (WHERE r.return_date IS NULL) AS open_rentals
FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1
"""


def _replace_days(spark: SparkSession, updated: DataFrame, table: str) -> None:
    """Replace the rows of the days in ``updated`` in the published daily totals.

    The updated days are used twice, so they are kept: computing them again
    would run the stream's state over again.
    """
    updated = updated.persist()
    totals = snapshots.read_latest(spark, table)
    merged = updated if totals is None else totals.join(
        updated.select("pay_day"), "pay_day", "left_anti").unionByName(updated)
    snapshots.publish(spark, table, merged)
    updated.unpersist()


def payment_stream_daily_revenue(
    spark: SparkSession, source: str | Catalog, out_root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Daily revenue over distinct payment ids, kept up to date from the payment stream."""
    table = job_table(spark, "payment_stream_daily_revenue", source, out_root)
    daily = (
        read_feed(spark, table_glob(_source_folder(source), "payment"), PAYMENT_SCHEMA, files_per_batch)
        .select(*PAYMENT_COLUMNS)
        .dropDuplicates(["payment_id"])
        .groupBy(F.to_date("payment_date").alias("pay_day"))
        .agg(money(F.sum("amount")).alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    query = (
        daily.writeStream.outputMode("update")
        .foreachBatch(lambda df, _batch_id: _replace_days(spark, df, table))
        .option("checkpointLocation", f"{table}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return snapshots.read_latest(spark, table)


PAYMENT_STREAM_DAILY_REVENUE_SQL = f"""
SELECT CAST(payment_date AS DATE) AS pay_day, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS payments
FROM ({PAYMENT_ONCE_SQL}) p GROUP BY 1
"""


QUERIES = {
    "rental_stream_current_state": (rental_stream_current_state, RENTAL_STREAM_CURRENT_STATE_SQL),
    "store_hourly_rentals_stream": (store_hourly_rentals_stream, STORE_HOURLY_RENTALS_STREAM_SQL),
    "open_rentals_stream": (open_rentals_stream, OPEN_RENTALS_STREAM_SQL),
    "payment_stream_daily_revenue": (payment_stream_daily_revenue, PAYMENT_STREAM_DAILY_REVENUE_SQL),
}
