"""The whole report run: inputs checked first, each result written, reruns idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from conftest import data_dir

from reelstats.plans import reports, suite
from reelstats.sources.tables import Catalog, SchemaError, schema_report


def test_run_writes_every_report_and_reruns_cleanly(spark):
    out = tempfile.mkdtemp(prefix="suite-")
    cat = Catalog(spark, data_dir("sf0.001"))
    first = {r.report: r.row_count for r in suite.run_reports(spark, cat, out).collect()}
    assert list(first) == suite.REPORT_ORDER
    for name in suite.REPORT_ORDER:
        assert first[name] == reports.REPORTS[name](spark, cat).count()
    again = {r.report: r.row_count for r in suite.run_reports(spark, cat, out).collect()}
    assert again == first
    assert sorted(os.listdir(out)) == sorted(suite.REPORT_ORDER)


@pytest.mark.parametrize("name", suite.REPORT_ORDER)
def test_each_report_writes_its_table_and_returns_it_in_order(spark, name):
    out = tempfile.mkdtemp(prefix="report-")
    got = [tuple(r) for r in getattr(suite, f"write_{name}")(spark, data_dir("odd"), out).collect()]
    wanted = [tuple(r) for r in reports.REPORTS[name](spark, data_dir("odd")).collect()]
    by_text = (lambda rows: sorted(rows, key=str)) if name == "top_category_actors" else list  # the one report without an order
    assert by_text(got) == by_text(wanted)
    assert suite.latest_report(spark, name, data_dir("odd"), out).count() == len(wanted)


def test_results_of_other_sources_and_earlier_runs_stay_readable(spark):
    out, small, odd = tempfile.mkdtemp(prefix="report-"), data_dir("sf0.001"), data_dir("odd")
    runs = [suite.write_films_not_in_inventory(spark, folder, out) for folder in (small, odd, small, odd)]
    wanted = [reports.films_not_in_inventory(spark, folder).collect() for folder in (small, odd)]
    assert [df.collect() for df in runs] == wanted * 2


def test_missing_column_fails_before_any_report(spark):
    src = data_dir("sf0.001")
    frames = {"film": spark.read.parquet(f"{src}/film.parquet").drop("title")}
    out = tempfile.mkdtemp(prefix="suite-")
    cat = Catalog(spark, src, frames=frames)
    with pytest.raises(SchemaError, match="film.title is missing"):
        suite.run_reports(spark, cat, out)
    assert os.listdir(out) == []


def test_schema_report_flags_missing_and_bad_types(spark):
    src = data_dir("sf0.001")
    frames = {
        "film": spark.read.parquet(f"{src}/film.parquet").drop("title"),
        "payment": spark.read.parquet(f"{src}/payment.parquet").withColumn("amount", F.lit("x")),
    }
    got = {(r.table_name, r.column_name): (r.present, r.type_ok)
           for r in schema_report(spark, Catalog(spark, src, frames=frames)).collect()}
    assert got[("film", "title")] == (False, False)
    assert got[("payment", "amount")] == (True, False)
    assert got[("rental", "rental_date")] == (True, True)
    assert all(v == (True, True) for k, v in got.items() if k not in {("film", "title"), ("payment", "amount")})
    assert len(got) == 32


def test_default_output_goes_under_the_checkpoint_folder(spark):
    root = suite.default_output_root(spark)
    assert root.endswith(suite.OUTPUT_FOLDER)
    assert root.startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
