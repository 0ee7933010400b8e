"""Running the seven reports as one job, over files or straight from a database.

Every required column is checked from the table schemas before any report
starts, so a broken input fails the run before Spark does any work. The
columns that reports need are then read once and kept in a scratch copy that
all seven share. Each report is published as a new version of its own table,
one table for each source: results of other sources, and results already
read from earlier runs, stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import money
from reelstats.plans import reports
from reelstats.sources import jdbc, snapshots
from reelstats.sources.output import shared_root, write_once
from reelstats.sources.tables import REQUIRED_COLUMNS, Catalog, catalog

# Folder, under the default output root, that holds one folder per report.
OUTPUT_FOLDER = "reelstats_reports"

# The reports in the order they run, each with its default parameters.
REPORT_ORDER = [
    "films_per_category",
    "top_actors_by_rentals",
    "revenue_per_category",
    "films_not_in_inventory",
    "top_category_actors",
    "store_city_activity",
    "category_city_hours",
]

# The computed column of each report; all its other columns are labels.
MEASURES = {"count_df", "rent_quantity", "film_amount", "film_count", "count", "sum_hours"}


def default_output_root(spark: SparkSession) -> str:
    """Where results go when no folder is given: in the folder that driver and executors share."""
    return f"{shared_root(spark)}/{OUTPUT_FOLDER}"


def job_table(spark: SparkSession, job: str, source: str | Catalog, out_root: str | None = None) -> str:
    """The folder of a job's table for one source feed: ``<root>/<job>/<feed tag>``.

    Each source folder gets its own target, and so does each catalog that was
    given its tables directly, so feeds never merge into each other's state.
    """
    root = (out_root or default_output_root(spark)).rstrip("/")
    origin = source.feed if isinstance(source, Catalog) else source
    tag = hashlib.sha1(str(origin).rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{root}/{job}/{tag}"


def read_once(cat: Catalog) -> Catalog:
    """The same tables with only the columns that reports need, read once from their source."""
    frames = {name: write_once(cat.table(name).select(*(column for column, _ in columns)), f"read-{name}") for name, columns in REQUIRED_COLUMNS.items()}
    return Catalog(cat.spark, frames=frames, feed=cat.feed)


def publish_report(spark: SparkSession, name: str, cat: Catalog, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Publish one report as the next version of its table for this source, and return that version."""
    table = job_table(spark, name, source, out_root)
    return snapshots.read_version(spark, table, snapshots.publish(spark, table, reports.REPORTS[name](spark, cat)))


def latest_report(spark: SparkSession, name: str, source: str | Catalog, out_root: str | None = None) -> DataFrame | None:
    """The newest result of a report over this source, or None before its first run."""
    return snapshots.read_latest(spark, job_table(spark, name, source, out_root))


def publish_reports(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> dict[str, DataFrame]:
    """Check all tables, read them once, and publish every report."""
    cat = catalog(spark, source)
    cat.check_all()
    once = read_once(cat)
    return {name: publish_report(spark, name, once, source, out_root) for name in REPORT_ORDER}


def run_reports(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Publish every report and return (report, row_count)."""
    written = publish_reports(spark, source, out_root)
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("report"), "row_count") for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def run_database_reports(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None, out_root: str | None = None) -> DataFrame:
    """Publish every report over the tables of a relational database, and return their rows in one table.

    One row for each report row: ``report``; ``labels``, its text and flag
    columns in order; ``measure``, its number (NULL for the list of titles).
    """
    written = publish_reports(spark, jdbc.database_catalog(spark, url, properties), out_root)
    rows = []
    for name, df in written.items():
        labels = [c for c in df.columns if c not in MEASURES]
        measure = next((F.col(c) for c in df.columns if c in MEASURES), F.lit(None))
        rows.append(df.select(F.lit(name).alias("report"), F.array(*(F.col(c).cast("string") for c in labels)).alias("labels"), money(measure).alias("measure")))
    return reduce(DataFrame.unionByName, rows)


def _job(report: Callable[..., DataFrame], **order: str) -> Callable[..., DataFrame]:
    """A job of its own for one report: publishes its result and returns it as written, in the given order."""

    def run(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
        written = publish_report(spark, report.__name__, catalog(spark, source), source, out_root)
        return written.orderBy(*(getattr(F.col(name), how)() for name, how in order.items())) if order else written

    run.__name__, run.__doc__ = f"write_{report.__name__}", f"Publish the result of this report and return it.\n\n{report.__doc__}"
    return run


write_films_per_category = _job(reports.films_per_category, count_df="desc", name="asc_nulls_first")
write_top_actors_by_rentals = _job(reports.top_actors_by_rentals, rent_quantity="desc", first_name="asc_nulls_first", last_name="asc_nulls_first")
write_revenue_per_category = _job(reports.revenue_per_category, film_amount="desc", name="asc_nulls_first")
write_films_not_in_inventory = _job(reports.films_not_in_inventory, title="asc")
write_top_category_actors = _job(reports.top_category_actors)
write_store_city_activity = _job(reports.store_city_activity, active="asc_nulls_last", country="asc_nulls_last", city="asc_nulls_last")
write_category_city_hours = _job(reports.category_city_hours, sum_hours="desc", name="asc_nulls_first", city="asc_nulls_first")
