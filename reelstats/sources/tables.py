"""Loading the rental tables and checking that they carry the columns the reports need.

A :class:`Catalog` maps table names to DataFrames. It reads each table once,
lazily, from ``<root>/<name>.parquet`` (or takes DataFrames supplied by the
caller, e.g. from a JDBC read) and validates the required columns from the
schema alone, before any job runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

# Column kinds and the Spark types accepted for each.
INTEGER = "integer"
STRING = "string"
TIMESTAMP = "timestamp"
DECIMAL = "decimal"

# The columns every report relies on, per table, with their kind.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "film": [("film_id", INTEGER), ("title", STRING)],
    "category": [("category_id", INTEGER), ("name", STRING)],
    "film_category": [("film_id", INTEGER), ("category_id", INTEGER)],
    "actor": [("actor_id", INTEGER), ("first_name", STRING), ("last_name", STRING)],
    "film_actor": [("actor_id", INTEGER), ("film_id", INTEGER)],
    "inventory": [("inventory_id", INTEGER), ("film_id", INTEGER), ("store_id", INTEGER)],
    "rental": [
        ("rental_id", INTEGER),
        ("inventory_id", INTEGER),
        ("customer_id", INTEGER),
        ("rental_date", TIMESTAMP),
        ("return_date", TIMESTAMP),
    ],
    "payment": [("rental_id", INTEGER), ("amount", DECIMAL)],
    "renter": [("customer_id", INTEGER), ("address_id", INTEGER), ("active", INTEGER)],
    "store": [("store_id", INTEGER), ("address_id", INTEGER)],
    "address": [("address_id", INTEGER), ("city_id", INTEGER)],
    "city": [("city_id", INTEGER), ("city", STRING), ("country_id", INTEGER), ("country", STRING)],
}

RENTAL_TABLES = list(REQUIRED_COLUMNS)

_KIND_TYPES = {
    INTEGER: (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    STRING: (T.StringType, T.VarcharType, T.CharType),
    TIMESTAMP: (T.TimestampType, T.TimestampNTZType),
    DECIMAL: (T.DecimalType,),
}


class SchemaError(ValueError):
    """A table lacks a required column, or holds it with an unusable type."""


def type_ok(data_type: T.DataType, kind: str) -> bool:
    """True when ``data_type`` is usable as a column of the given kind."""
    return isinstance(data_type, _KIND_TYPES[kind])


def check_columns(name: str, df: DataFrame, columns: Iterable[tuple[str, str]]) -> None:
    """Raise :class:`SchemaError` unless ``df`` has every column with a usable type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for column, kind in columns:
        if column not in fields:
            problems.append(f"{name}.{column} is missing")
        elif not type_ok(fields[column], kind):
            problems.append(f"{name}.{column} has type {fields[column].simpleString()}, expected {kind}")
    if problems:
        raise SchemaError("; ".join(problems))


class Catalog:
    """Named tables for one run, each read at most once and checked on first use.

    ``root`` is a folder holding ``<table>.parquet`` files or directories.
    ``frames`` supplies tables directly (they take precedence over ``root``).
    ``feed`` names the source for jobs that keep state between runs; it is the
    root folder by default, and new for each catalog without one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        feed: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.feed = feed or self.root or uuid.uuid4().hex
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied and the catalog has no root folder")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str, *extra: str) -> DataFrame:
        """The table ``name``; ``extra`` lists further columns the caller needs."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        df = self._frames[name]
        if name not in self._checked:
            check_columns(name, df, REQUIRED_COLUMNS.get(name, []))
            self._checked.add(name)
        missing = [c for c in extra if c not in df.columns]
        if missing:
            raise SchemaError(f"{name} lacks column(s) {', '.join(missing)}")
        return df

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A catalog over the same folder whose table ``name`` is ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        other = Catalog(self.spark, self.root, frames)
        other._checked = set(self._checked) - {name}
        return other

    def check_all(self, names: Iterable[str] = RENTAL_TABLES) -> None:
        """Validate every named table up front, so a run fails before any report starts."""
        for name in names:
            self.table(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def catalog(spark: SparkSession | None, source: str | Catalog) -> Catalog:
    """Accept either a folder path or an existing :class:`Catalog`.

    With a path and no session, the active session reads the folder.
    """
    if isinstance(source, Catalog):
        return source
    session = spark or SparkSession.getActiveSession()
    if session is None:
        raise ValueError("reading a folder needs a SparkSession")
    return Catalog(session, source)


def _fields_or_none(cat: Catalog, name: str) -> dict[str, T.DataType]:
    """Column types of table ``name``, or no columns when it cannot be read."""
    try:
        df = cat._frames[name] if name in cat._frames else cat.spark.read.parquet(cat.path(name))
    except (AnalysisException, KeyError):
        return {}
    return {f.name: f.dataType for f in df.schema.fields}


def schema_report(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """One row per required column: (table_name, column_name, present, type_ok).

    Built from the table schemas alone; no data is read. Unlike
    :meth:`Catalog.check_all` it does not raise, so it can be stored as an
    audit of the inputs.
    """
    cat = catalog(spark, source)
    rows = []
    for name, columns in REQUIRED_COLUMNS.items():
        fields = _fields_or_none(cat, name)
        for column, kind in columns:
            present = column in fields
            rows.append((name, column, present, present and type_ok(fields[column], kind)))
    schema = "table_name string, column_name string, present boolean, type_ok boolean"
    return cat.spark.createDataFrame(rows, schema)
