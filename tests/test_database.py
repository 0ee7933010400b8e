"""Reads from a relational database: an embedded one that lives in this process, in a new folder."""

from __future__ import annotations

import tempfile

import pytest
from conftest import data_dir

from reelstats.plans import suite
from reelstats.sources.tables import REQUIRED_COLUMNS, SchemaError

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def stored(tables: dict) -> str:
    """The address of a new database that holds these tables, with upper-case names."""
    url = f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"
    for name, df in tables.items():
        df.toDF(*[c.upper() for c in df.columns]).write.jdbc(url, name.upper(), properties=DRIVER)
    return url


@pytest.fixture(scope="module")
def keyed(spark):
    """Keys with NULLs, repeats, a gap and outliers."""
    keys = [None] * 30 + [5] * 200 + list(range(400)) + list(range(10_000, 10_300)) + [-(10**15), 10**15]
    rows = list(zip(keys, range(len(keys))))
    return rows, stored({"keyed": spark.createDataFrame(rows, "k bigint, v int")})


def test_a_missing_column_fails_before_any_report(spark):
    folder, out = data_dir("odd"), tempfile.mkdtemp(prefix="suite-")
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet").select(*(c for c, _ in columns)).limit(3) for name, columns in REQUIRED_COLUMNS.items()}
    url = stored(tables | {"city": tables["city"].drop("country")})
    with pytest.raises(SchemaError, match="city.country is missing"):
        suite.run_database_reports(spark, url, DRIVER, out)
