"""Approximate measures: distinct renters per film, loan-hour quantiles per category, most-rented films.

Sketches keep the shuffle small: each map task folds its rows into a
fixed-size summary per group (a HyperLogLog++ register set for distinct
counts, a Greenwald-Khanna summary for quantiles), and only those summaries
cross the network. The error bounds are set well inside what the reports
promise.

Two measures are counted exactly because that is as cheap as a sketch at
their grain. Distinct renters per film: a HyperLogLog++ register set is
16 KB per film and task at 1% deviation, about what the distinct
(film, customer) rows of a task weigh, and its hash collisions can miss
one renter in a dozen (over 5%) on a small film; the exact two-level count
(distinct pairs, then count) has no such error. Most-rented films: one
partially aggregated count per film and task is already small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import elapsed_seconds
from reelstats.operators.ranking import top_k
from reelstats.plans.facts import CURRENT_RENTAL_SQL, film_categories, rentals_now
from reelstats.sources.tables import Catalog, catalog

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
DEFAULT_TOP_FILMS = 20


def _rented_films(cat: Catalog, *columns: str) -> DataFrame:
    inv = cat.table("inventory").select("inventory_id", "film_id")
    return (
        rentals_now(cat, "inventory_id", *columns)
        .where(F.col("inventory_id").isNotNull())
        .join(inv, "inventory_id")
        .where(F.col("film_id").isNotNull())
    )


def approx_distinct_renters_per_film(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Distinct non-NULL customers per film with current rentals, counted exactly in two levels."""
    cat = catalog(spark, source)
    pairs = _rented_films(cat, "customer_id").select("film_id", "customer_id").distinct()
    return pairs.groupBy("film_id").agg(F.count("customer_id").alias("renters"))


def rental_hours_quantiles_by_category(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Approximate median and 90th percentile of loan hours per category name (returned loans only)."""
    cat = catalog(spark, source)
    loans = (
        _rented_films(cat, "rental_date", "return_date")
        .where(F.col("return_date") >= F.col("rental_date"))
        .select("film_id", (elapsed_seconds("rental_date", "return_date") / 3600.0).alias("hours"))
    )
    q = F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        loans.join(film_categories(cat), "film_id")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("rentals"), q.alias("q"))
        .select("name", "rentals", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
    )


def approx_top_films(spark: SparkSession, source: str | Catalog, k: int = DEFAULT_TOP_FILMS) -> DataFrame:
    """The ``k`` most-rented films (current rentals) with their counts, ties by film_id."""
    cat = catalog(spark, source)
    counts = _rented_films(cat).groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals"))
    return top_k(counts, k, [F.desc("rentals"), F.asc("film_id")])


APPROX_TOP_FILMS_SQL = f"""
SELECT i.film_id, count(*) AS rentals
FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE i.film_id IS NOT NULL
GROUP BY i.film_id ORDER BY rentals DESC, film_id LIMIT {DEFAULT_TOP_FILMS}
"""

# Exact values the estimates are checked against.
DISTINCT_RENTERS_PER_FILM_SQL = f"""
SELECT i.film_id, count(DISTINCT r.customer_id) AS renters
FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE i.film_id IS NOT NULL GROUP BY i.film_id
"""

CATEGORY_LOAN_HOURS_SQL = f"""
SELECT fc.name, date_diff('microsecond', r.rental_date, r.return_date) / 1e6 / 3600.0 AS hours
FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN (SELECT DISTINCT fc.film_id, c.name FROM film_category fc JOIN film f ON f.film_id = fc.film_id
      JOIN category c ON c.category_id = fc.category_id WHERE c.name IS NOT NULL) fc ON fc.film_id = i.film_id
WHERE r.return_date >= r.rental_date
"""
