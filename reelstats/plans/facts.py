"""Resolved fact tables shared by the revenue and activity plans.

The rental feed holds every saved state of a rental, and payments may be
stored more than once. The plans below read facts only through these
helpers: each rental once in its latest state, each payment once, each
payment tied to the store and film of the copy its rental took out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import money
from reelstats.operators.versions import current_rentals, distinct_payments
from reelstats.sources.tables import Catalog


def rentals_now(cat: Catalog, *columns: str) -> DataFrame:
    """Current rentals (latest saved state per rental_id), projected to ``columns``.

    Only the named columns plus the version column are read from storage.
    """
    needed = list(dict.fromkeys(["rental_id", "last_update", *columns]))
    return current_rentals(cat.table("rental", *needed).select(*needed)).select("rental_id", *columns)


def payments_once(cat: Catalog, *columns: str) -> DataFrame:
    """Each payment_id once, projected to ``columns``."""
    needed = list(dict.fromkeys(["payment_id", *columns]))
    return distinct_payments(cat.table("payment", *needed).select(*needed)).select(*columns)


def rental_places(cat: Catalog) -> DataFrame:
    """Current rentals with the store and film of the copy: rental_id, store_id, film_id.

    Rentals with a NULL or unknown inventory_id drop.
    """
    inv = cat.table("inventory").select("inventory_id", "store_id", "film_id")
    return (
        rentals_now(cat, "inventory_id")
        .where(F.col("inventory_id").isNotNull())
        .join(inv, "inventory_id")
        .select("rental_id", "store_id", "film_id")
    )


def matched_payments(cat: Catalog) -> DataFrame:
    """Payments that match a current rental: store_id, film_id, amount, payment_date.

    Payments are reduced to one row per payment_id first, then joined on
    rental_id; unmatched payments drop.
    """
    paid = payments_once(cat, "rental_id", "amount", "payment_date").where(F.col("rental_id").isNotNull())
    return paid.join(rental_places(cat), "rental_id").select(
        "store_id", "film_id", money(F.col("amount")).alias("amount"), "payment_date")


def film_categories(cat: Catalog) -> DataFrame:
    """Distinct (film_id, name) links of stored films to categories with a name."""
    films = cat.table("film").select("film_id")
    names = cat.table("category").select("category_id", "name").where(F.col("name").isNotNull())
    return (
        cat.table("film_category").select("film_id", "category_id").dropDuplicates()
        .join(films, "film_id", "left_semi")
        .join(names, "category_id")
        .select("film_id", "name")
    )


# The same resolution in SQL, for the statements that check the plans.
CURRENT_RENTAL_SQL = """
SELECT * FROM rental r
WHERE r.last_update = (SELECT max(r2.last_update) FROM rental r2 WHERE r2.rental_id = r.rental_id)
QUALIFY row_number() OVER (PARTITION BY r.rental_id) = 1
"""

PAYMENT_ONCE_SQL = """
SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id) = 1
"""

MATCHED_PAYMENT_SQL = f"""
SELECT i.store_id, i.film_id, p.amount, p.payment_date
FROM ({PAYMENT_ONCE_SQL}) p
JOIN ({CURRENT_RENTAL_SQL}) r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
"""

FILM_CATEGORY_SQL = """
SELECT DISTINCT fc.film_id, c.name
FROM film_category fc
JOIN film f ON fc.film_id = f.film_id
JOIN category c ON fc.category_id = c.category_id
WHERE c.name IS NOT NULL
"""
