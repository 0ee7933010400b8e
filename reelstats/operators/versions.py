"""Resolving the change feeds into current state.

The ``rental`` table is a change feed: a rental appears once per saved state,
repeats and late arrivals included. ``payment`` carries exact repeated rows.
These helpers turn them into one row per business key without depending on
row or file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RENTAL_COLUMNS = [
    "rental_id",
    "rental_date",
    "inventory_id",
    "customer_id",
    "return_date",
    "staff_id",
    "last_update",
]

PAYMENT_COLUMNS = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"]


def latest_per_key(df: DataFrame, key: str, version: str = "last_update") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``.

    Rows equal in key and version are identical copies, so any one of them may
    stand for the group. Spark plans ``row_number() = 1`` as a window group
    limit, so each map task already keeps one row per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_rentals(rental: DataFrame) -> DataFrame:
    """One row per rental_id: its latest saved state, all columns unchanged."""
    return latest_per_key(rental, "rental_id")


def distinct_payments(payment: DataFrame) -> DataFrame:
    """One row per payment_id (rows sharing a payment_id are identical copies)."""
    return payment.dropDuplicates(["payment_id"])


def rental_versions(rental: DataFrame) -> DataFrame:
    """Distinct saved states: one row per (rental_id, last_update)."""
    return rental.dropDuplicates(["rental_id", "last_update"])
