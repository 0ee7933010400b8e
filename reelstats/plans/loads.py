"""Load jobs over the change feeds: current state, history, incremental extract, partitioned loads,
quarantine, integrity and profiling.

Each job has two layers. The merge or check itself is a function of
DataFrames (``merge_current_state``, ``quarantine_rentals`` ...), which the
tests drive with made-up batches. The job around it reads the feed, writes
its tables under an output root and returns what it wrote, read back.

Re-running is always safe:

* merged tables (current state, history) are published as whole new
  versions (:mod:`reelstats.sources.snapshots`); a merge of a batch already
  applied yields the same rows;
* the incremental extract writes each run to its own folder and stores the
  high-water mark only after that folder is complete, and readers only see
  runs whose mark is stored;
* partitioned loads overwrite only the partitions present in the batch,
  after merging them with what those partitions held.

Where a job must write two tables from one computation (valid and
quarantined rows) the tagged rows are checkpointed once to the cluster's
checkpoint folder (or, without one, written once to the job's own staging
folder), so the input is read and checked once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import elapsed_micros
from reelstats.operators.versions import PAYMENT_COLUMNS, RENTAL_COLUMNS, current_rentals, distinct_payments
from reelstats.plans.suite import job_table
from reelstats.sources import snapshots
from reelstats.sources.output import materialize, write_table
from reelstats.sources.tables import Catalog, catalog

RENTAL_TABLES_CHECKED = ["film", "category", "film_category", "actor", "film_actor", "inventory",
                         "rental", "payment", "renter", "store", "address", "city"]

# Foreign keys between the rental tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("film_category", "film_id", "film", "film_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("renter", "store_id", "store", "store_id"),
    ("renter", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
    ("address", "city_id", "city", "city_id"),
]

LATE_AFTER_SECONDS = 86_400


# --- Current state -----------------------------------------------------------------------------

def merge_current_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``current``: per rental_id the row with the greatest last_update.

    Order-independent and idempotent: an older version arriving late never
    replaces a newer one, and merging the same batch again changes nothing.
    """
    rows = batch.select(*RENTAL_COLUMNS)
    if current is not None:
        rows = current.select(*RENTAL_COLUMNS).unionByName(rows)
    return current_rentals(rows)


def rental_current_state(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Merge the rental feed into the current rental table and return the table as published."""
    cat = catalog(spark, source)
    table = job_table(spark, "rental_current_state", source, out_root)
    merged = merge_current_state(snapshots.read_latest(spark, table), cat.table("rental"))
    version = snapshots.publish(spark, table, merged)
    return snapshots.read_version(spark, table, version)


RENTAL_CURRENT_STATE_SQL = """
SELECT * FROM rental r
WHERE r.last_update = (SELECT max(r2.last_update) FROM rental r2 WHERE r2.rental_id = r.rental_id)
QUALIFY row_number() OVER (PARTITION BY r.rental_id) = 1
"""


# --- History -----------------------------------------------------------------------------------

HISTORY_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
                   "valid_from", "valid_to", "is_current"]


def merge_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add the batch's versions to the history and recompute the validity periods they affect.

    Only rentals that appear in the batch are re-ordered; the rest of the
    history passes through unchanged.
    """
    incoming = batch.select(*RENTAL_COLUMNS).withColumnRenamed("last_update", "valid_from")
    keep_cols = [c for c in HISTORY_COLUMNS if c not in ("valid_to", "is_current")]
    if history is None:
        affected, untouched = incoming, None
    else:
        touched = incoming.select("rental_id").distinct()
        affected = history.join(touched, "rental_id", "left_semi").select(*keep_cols).unionByName(
            incoming.select(*keep_cols))
        untouched = history.join(touched, "rental_id", "left_anti").select(*HISTORY_COLUMNS)
    versions = affected.dropDuplicates(["rental_id", "valid_from"])
    order = Window.partitionBy("rental_id").orderBy("valid_from")
    rebuilt = (
        versions.withColumn("valid_to", F.lead("valid_from").over(order))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*HISTORY_COLUMNS)
    )
    return rebuilt if untouched is None else untouched.unionByName(rebuilt)


def rental_state_history(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Merge the rental feed into the rental history table and return the table as published."""
    cat = catalog(spark, source)
    table = job_table(spark, "rental_state_history", source, out_root)
    merged = merge_history(snapshots.read_latest(spark, table), cat.table("rental"))
    version = snapshots.publish(spark, table, merged)
    return snapshots.read_version(spark, table, version)


RENTAL_STATE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (rental_id, last_update) * FROM rental)
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id,
       last_update AS valid_from,
       lead(last_update) OVER (PARTITION BY rental_id ORDER BY last_update) AS valid_to,
       lead(last_update) OVER (PARTITION BY rental_id ORDER BY last_update) IS NULL AS is_current
FROM v
"""


# --- Incremental extract -----------------------------------------------------------------------

def _marks(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table}/marks")
    except AnalysisException:
        return None


def landing_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """Rows of every completed run in the landing area (runs whose mark was stored)."""
    marks = _marks(spark, table)
    if marks is None:
        return None
    landed = spark.read.parquet(f"{table}/landing")
    return landed.join(marks.select("run"), "run", "left_semi").drop("run")


def extract_increment(spark: SparkSession, source_rows: DataFrame, table: str) -> DataFrame | None:
    """One run: copy rows with last_update above the stored mark, then store the new mark.

    The run's rows go to ``landing/run=<n>`` (overwritten if a stopped run
    left it), and the mark is appended only after they are written.
    Returns the whole landing area after the run.
    """
    marks = _marks(spark, table)
    if marks is None:
        run, mark = 0, None
    else:
        last = marks.agg(F.max("run").alias("run"), F.max("high_water").alias("mark")).first()
        run, mark = last["run"] + 1, last["mark"]
    batch = source_rows.select(*RENTAL_COLUMNS)
    if mark is not None:
        batch = batch.where(F.col("last_update") > F.lit(str(mark)).cast("timestamp_ntz"))  # as text: a datetime would take the session's zone
    write_table(batch, f"{table}/landing/run={run}")
    copied = spark.read.parquet(f"{table}/landing/run={run}")
    high = copied.agg(F.max("last_update")).first()[0]
    if high is not None or mark is None:
        record = spark.createDataFrame([(run, high if high is not None else mark)],
                                       "run bigint, high_water timestamp_ntz")
        record.write.mode("append").parquet(f"{table}/marks")
    return landing_rows(spark, table)


def rental_incremental_extract(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Run the incremental extract of the rental feed once and return the landing area."""
    cat = catalog(spark, source)
    table = job_table(spark, "rental_incremental_extract", source, out_root)
    landed = extract_increment(spark, cat.table("rental"), table)
    return landed if landed is not None else cat.table("rental").select(*RENTAL_COLUMNS).limit(0)


RENTAL_INCREMENTAL_EXTRACT_SQL = "SELECT * FROM rental"


# --- Partitioned loads -------------------------------------------------------------------------

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _replace_months(spark: SparkSession, rows: DataFrame, path: str, touched: DataFrame | None = None) -> None:
    """Replace the months (``year``, ``month``) that ``rows`` or ``touched`` names; the table's others stay as they were.

    The new rows are first written in full beside the table and noted in its
    log. If the job stops while they move in, the next load moves them again.
    Touched months without rows are left empty.
    """
    write_table(rows, f"{path}_staging")
    months = spark.read.parquet(f"{path}_staging").select("year", "month")
    empty = months.limit(0) if touched is None else touched.select("year", "month").distinct().join(months.distinct(), ["year", "month"], "left_anti")
    write_table(empty.coalesce(1), f"{path}_emptied")
    _note(spark, path, "staged")
    _move_in(spark, path)


def _note(spark: SparkSession, path: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").coalesce(1).write.mode("append").parquet(f"{path}_log")


def _move_in(spark: SparkSession, path: str) -> None:
    staged = spark.read.parquet(f"{path}_staging")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path)
    for year, month in spark.read.parquet(f"{path}_emptied").collect():  # calendar months that a rental's date was moved out of
        write_table(staged.drop("year", "month").limit(0), f"{path}/year={year}/month={month}")
    _note(spark, path, "moved in")


def _monthly_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as it is, after finishing a load that stopped while its months moved in; None if there is none yet."""
    log = _read_or_none(spark, f"{path}_log")
    if log is not None and log.where("step = 'staged'").count() > log.where("step = 'moved in'").count():
        _move_in(spark, path)
    return _read_or_none(spark, path)


def load_payments(spark: SparkSession, payments: DataFrame, path: str) -> None:
    """Load payments into a table partitioned by year and month of payment_date, one row per payment_id.

    The months the batch touches are merged with what they already hold,
    de-duplicated and replaced; loading the same input again leaves the table
    unchanged, and a load that stopped halfway loses nothing.
    """
    batch = payments.select(*PAYMENT_COLUMNS).withColumn("year", F.year("payment_date")).withColumn(
        "month", F.month("payment_date"))
    existing = _monthly_table(spark, path)
    if existing is not None:
        months = batch.select("year", "month").distinct()
        batch = existing.join(months, ["year", "month"], "left_semi").select(*batch.columns).unionByName(batch)
    _replace_months(spark, distinct_payments(batch), path)


def payment_dedup_load(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Load the payment feed, repeats removed, month-partitioned; return the table's payment rows."""
    cat = catalog(spark, source)
    path = job_table(spark, "payment_dedup_load", source, out_root)
    load_payments(spark, cat.table("payment"), path)
    return spark.read.parquet(path).select(*PAYMENT_COLUMNS)


PAYMENT_DEDUP_LOAD_SQL = "SELECT DISTINCT ON (payment_id) * FROM payment"


def write_monthly_rentals(spark: SparkSession, rentals: DataFrame, path: str) -> None:
    """Merge rentals into a table of current rentals partitioned by year and month of rental_date.

    Only the months that the batch names, or that hold an earlier state of its
    rentals, are written again, each with all its other rentals.
    """
    dated = lambda df: df.withColumn("year", F.year("rental_date")).withColumn("month", F.month("rental_date"))
    batch = dated(current_rentals(rentals.select(*RENTAL_COLUMNS)))
    existing, held = _monthly_table(spark, path), None
    if existing is not None:
        months = batch.select("year", "month").unionByName(
            existing.join(batch.select("rental_id"), "rental_id", "left_semi").select("year", "month")).distinct()
        held = existing.join(months, ["year", "month"], "left_semi")
        batch = dated(current_rentals(held.select(*RENTAL_COLUMNS).unionByName(rentals.select(*RENTAL_COLUMNS))))
    _replace_months(spark, batch, path, held)


def monthly_rentals(spark: SparkSession, path: str) -> DataFrame:
    """The rentals of a table written by ``write_monthly_rentals``, each once."""
    return spark.read.parquet(path).select(*RENTAL_COLUMNS)


def rental_monthly_partitions(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Write current rentals by month and return (year, month, rentals) of the written table."""
    cat = catalog(spark, source)
    path = job_table(spark, "rental_monthly_partitions", source, out_root)
    write_monthly_rentals(spark, cat.table("rental"), path)
    return spark.read.parquet(path).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rentals")).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "rentals")


RENTAL_MONTHLY_PARTITIONS_SQL = f"""
SELECT CAST(year(rental_date) AS INTEGER) AS year, CAST(month(rental_date) AS INTEGER) AS month, count(*) AS rentals
FROM ({RENTAL_CURRENT_STATE_SQL}) r GROUP BY 1, 2
"""


# --- Quarantine --------------------------------------------------------------------------------

def _known(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` with a TRUE ``flag`` column, for a left join."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))


def quarantine_rentals(rental: DataFrame, inventory: DataFrame, renter: DataFrame) -> DataFrame:
    """Every rental row with ``reason``: the first failing check, NULL when the row is valid."""
    tagged = (
        rental.join(_known(inventory, "inventory_id", "_inv"), "inventory_id", "left")
        .join(_known(renter, "customer_id", "_cust"), "customer_id", "left")
    )
    reason = (
        F.when(F.col("inventory_id").isNull(), "null_inventory")
        .when(F.col("_inv").isNull(), "unknown_inventory")
        .when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("_cust").isNull(), "unknown_customer")
        .when(F.col("return_date") < F.col("rental_date"), "return_before_rental")
    )
    return tagged.select(*RENTAL_COLUMNS, reason.alias("reason"))


def quarantine_payments(payment: DataFrame, rental: DataFrame, renter: DataFrame) -> DataFrame:
    """Every payment row with ``reason``: the first failing check, NULL when the row is valid."""
    tagged = (
        payment.join(_known(rental, "rental_id", "_rental"), "rental_id", "left")
        .join(_known(renter, "customer_id", "_cust"), "customer_id", "left")
    )
    reason = (
        F.when(F.col("rental_id").isNull(), "null_rental")
        .when(F.col("_rental").isNull(), "unknown_rental")
        .when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("_cust").isNull(), "unknown_customer")
    )
    return tagged.select(*PAYMENT_COLUMNS, reason.alias("reason"))


def _split_write(spark: SparkSession, tagged: DataFrame, path: str) -> DataFrame:
    """Write valid rows to ``path/clean`` and failing rows to ``path/quarantine``; return the latter."""
    once = materialize(spark, tagged, f"{path}/tagged")
    write_table(once.where(F.col("reason").isNull()).drop("reason"), f"{path}/clean")
    write_table(once.where(F.col("reason").isNotNull()), f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def rental_quarantine(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Split rental rows into the clean table and the quarantine table; return the quarantined keys."""
    cat = catalog(spark, source)
    path = job_table(spark, "rental_quarantine", source, out_root)
    tagged = quarantine_rentals(cat.table("rental"), cat.table("inventory"), cat.table("renter"))
    return _split_write(spark, tagged, path).select("rental_id", "last_update", "reason")


RENTAL_QUARANTINE_SQL = """
SELECT r.rental_id, r.last_update,
  CASE WHEN r.inventory_id IS NULL THEN 'null_inventory'
       WHEN NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id) THEN 'unknown_inventory'
       WHEN r.customer_id IS NULL THEN 'null_customer'
       WHEN NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = r.customer_id) THEN 'unknown_customer'
       WHEN r.return_date < r.rental_date THEN 'return_before_rental' END AS reason
FROM rental r
WHERE r.inventory_id IS NULL OR r.customer_id IS NULL OR r.return_date < r.rental_date
   OR NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
   OR NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = r.customer_id)
"""


def payment_quarantine(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Split payment rows into the clean table and the quarantine table; return the quarantined keys."""
    cat = catalog(spark, source)
    path = job_table(spark, "payment_quarantine", source, out_root)
    tagged = quarantine_payments(cat.table("payment"), cat.table("rental"), cat.table("renter"))
    return _split_write(spark, tagged, path).select("payment_id", "reason")


PAYMENT_QUARANTINE_SQL = """
SELECT p.payment_id,
  CASE WHEN p.rental_id IS NULL THEN 'null_rental'
       WHEN NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id) THEN 'unknown_rental'
       WHEN p.customer_id IS NULL THEN 'null_customer'
       WHEN NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = p.customer_id) THEN 'unknown_customer'
  END AS reason
FROM payment p
WHERE p.rental_id IS NULL OR p.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
   OR NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = p.customer_id)
"""


# --- Integrity and profile ---------------------------------------------------------------------

def referential_integrity_check(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Per foreign key: child rows with a NULL reference and with a value missing from the parent."""
    cat = catalog(spark, source)
    rows = []
    for child, column, parent, key in FOREIGN_KEYS:
        known = _known(cat.table(parent).withColumnRenamed(key, column), column, "_found")
        held = cat.table(child).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))  # one row a key, so a frequent key is no burden
        rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("bigint")
        rows.append(
            held.join(known, column, "left").agg(
                rows_where(F.col(column).isNull()).alias("null_refs"),
                rows_where(F.col(column).isNotNull() & F.col("_found").isNull()).alias("orphan_refs"),
            ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                     F.lit(parent).alias("parent_table"), "null_refs", "orphan_refs")
        )
    return reduce(DataFrame.unionByName, rows)


REFERENTIAL_INTEGRITY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       count(*) FILTER (WHERE c.{column} IS NULL) AS null_refs,
       count(*) FILTER (WHERE c.{column} IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})) AS orphan_refs
FROM {child} c"""
    for child, column, parent, key in FOREIGN_KEYS
)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, rows, nulls, distinct_values) for every column of ``df``, exact.

    Each column is counted on its own, so a task holds the values of one column at a time, not of all.
    """
    def profile(column: str) -> DataFrame:
        held = df.select(F.col(column).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
        return held.agg(total(F.col("n")).alias("rows"), total(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "rows", "nulls", "distinct_values")

    return reduce(DataFrame.unionByName, map(profile, df.columns))


def table_profile(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Profile every column of the twelve tables, write the profile table and return it."""
    cat = catalog(spark, source)
    profile = reduce(DataFrame.unionByName, [profile_table(t, cat.table(t)) for t in RENTAL_TABLES_CHECKED])
    path = write_table(profile, job_table(spark, "table_profile", source, out_root))
    return spark.read.parquet(path)


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, name AS column_name, count(*) AS rows, count(*) - count(value) AS nulls,
       count(DISTINCT value) AS distinct_values
FROM (SELECT COLUMNS(*)::VARCHAR FROM {t}) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
GROUP BY name"""
    for t in RENTAL_TABLES_CHECKED
)


# --- Arrival lateness --------------------------------------------------------------------------

def late_arrival_summary(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Per arrival day (date of last_update): distinct change rows, late ones, and the greatest lag in days.

    A row's event time is its return_date, or its rental_date while open; it
    is late when it arrived more than a day after the event.
    """
    cat = catalog(spark, source)
    day_us = LATE_AFTER_SECONDS * 1_000_000
    lag = elapsed_micros(F.coalesce("return_date", "rental_date"), F.col("last_update"))
    rows = cat.table("rental").select(*RENTAL_COLUMNS).distinct().select(
        F.to_date("last_update").alias("arrival_date"), lag.alias("lag_us"))
    return rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag_us") > day_us, True)).alias("late_rows"),
        F.floor(F.max("lag_us") / F.lit(day_us)).cast("bigint").alias("max_lag_days"),
    )


LATE_ARRIVAL_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM rental),
l AS (SELECT CAST(last_update AS DATE) AS arrival_date,
             date_diff('microsecond', coalesce(return_date, rental_date), last_update) AS lag_us FROM d)
SELECT arrival_date, count(*) AS rows, count(*) FILTER (WHERE lag_us > 86400000000) AS late_rows,
       CAST(floor(max(lag_us) / 86400000000.0) AS BIGINT) AS max_lag_days
FROM l GROUP BY arrival_date
"""


QUERIES = {
    "rental_current_state": (rental_current_state, RENTAL_CURRENT_STATE_SQL),
    "rental_state_history": (rental_state_history, RENTAL_STATE_HISTORY_SQL),
    "rental_incremental_extract": (rental_incremental_extract, RENTAL_INCREMENTAL_EXTRACT_SQL),
    "payment_dedup_load": (payment_dedup_load, PAYMENT_DEDUP_LOAD_SQL),
    "rental_monthly_partitions": (rental_monthly_partitions, RENTAL_MONTHLY_PARTITIONS_SQL),
    "rental_quarantine": (rental_quarantine, RENTAL_QUARANTINE_SQL),
    "payment_quarantine": (payment_quarantine, PAYMENT_QUARANTINE_SQL),
    "referential_integrity_check": (referential_integrity_check, REFERENTIAL_INTEGRITY_CHECK_SQL),
    "table_profile": (table_profile, TABLE_PROFILE_SQL),
    "late_arrival_summary": (late_arrival_summary, LATE_ARRIVAL_SUMMARY_SQL),
}
