"""The single steps the reports are built from, each runnable on its own.

A report chains projections, filters, joins, groupings and sorts; these
functions expose one such step over the full tables, so each can be
inspected, timed and checked by itself. Each takes a session and a folder
(or :class:`~reelstats.sources.tables.Catalog`) and returns a lazy DataFrame.
The ``*_SQL`` constants state in plain SQL what each step returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import elapsed_hours, elapsed_micros, elapsed_seconds, matches_any
from reelstats.operators.ranking import tied_rows
from reelstats.plans import reports
from reelstats.sources.tables import Catalog, catalog

# City-name patterns of the hours report, one per filter step.
STARTS_WITH_A = "a%"
HAS_HYPHEN = "%-%"


def stored_film_links(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """film_category links whose film exists, projected to the two keys."""
    cat = catalog(spark, source)
    return cat.table("film_category").join(cat.table("film"), "film_id").select("film_id", "category_id")


STORED_FILM_LINKS_SQL = """
SELECT fc.film_id, fc.category_id
FROM film_category fc JOIN film f ON fc.film_id = f.film_id
"""


def film_category_names(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Each joined film-category link as (film_title, category_name)."""
    cat = catalog(spark, source)
    f = cat.table("film").alias("f")
    c = cat.table("category").alias("c")
    fc = cat.table("film_category").alias("fc")
    return (
        fc.join(f, F.col("fc.film_id") == F.col("f.film_id"))
        .join(c, F.col("fc.category_id") == F.col("c.category_id"))
        .select(F.col("f.title").alias("film_title"), F.col("c.name").alias("category_name"))
    )


FILM_CATEGORY_NAMES_SQL = """
SELECT f.title AS film_title, c.name AS category_name
FROM film_category fc
JOIN film f ON fc.film_id = f.film_id
JOIN category c ON fc.category_id = c.category_id
"""


def category_film_links(spark: SparkSession, source: str | Catalog, category: str = reports.DEFAULT_CATEGORY) -> DataFrame:
    """film_category links into categories whose name equals ``category`` exactly."""
    cat = catalog(spark, source)
    named = cat.table("category").where(F.col("name") == F.lit(category)).select("category_id")
    return cat.table("film_category").join(named, "category_id").select("film_id", "category_id")


CATEGORY_FILM_LINKS_SQL = """
SELECT fc.film_id, fc.category_id
FROM film_category fc JOIN category c ON fc.category_id = c.category_id
WHERE c.name = 'Children'
"""


def _renters_in(cat: Catalog, patterns: tuple[str, ...]) -> DataFrame:
    cities = cat.table("city").select("city_id", "city").where(matches_any("city", patterns))
    return reports.renter_cities(cat).join(cities.select("city_id"), "city_id", "left_semi").select("customer_id", "city")


def renters_in_a_cities(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Renters living in a city whose name starts with lower-case 'a'."""
    return _renters_in(catalog(spark, source), (STARTS_WITH_A,))


def renters_in_hyphen_cities(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Renters living in a city whose name contains '-'."""
    return _renters_in(catalog(spark, source), (HAS_HYPHEN,))


def renters_in_pattern_cities(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Renters whose city matches either pattern; a renter matching both appears once."""
    return _renters_in(catalog(spark, source), (STARTS_WITH_A, HAS_HYPHEN))


_RENTER_CITY_SQL = """
SELECT cu.customer_id, ci.city
FROM renter cu
JOIN address ad ON cu.address_id = ad.address_id
JOIN city ci ON ad.city_id = ci.city_id
WHERE {cond}
"""
RENTERS_IN_A_CITIES_SQL = _RENTER_CITY_SQL.format(cond="ci.city LIKE 'a%'")
RENTERS_IN_HYPHEN_CITIES_SQL = _RENTER_CITY_SQL.format(cond="ci.city LIKE '%-%'")
RENTERS_IN_PATTERN_CITIES_SQL = _RENTER_CITY_SQL.format(cond="ci.city LIKE 'a%' OR ci.city LIKE '%-%'")


def renters_by_city_pattern(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Bag union of the renters of each pattern, tagged with it; both-pattern renters appear twice."""
    cat = catalog(spark, source)
    return (
        _renters_in(cat, (STARTS_WITH_A,)).withColumn("pattern", F.lit(STARTS_WITH_A))
        .unionByName(_renters_in(cat, (HAS_HYPHEN,)).withColumn("pattern", F.lit(HAS_HYPHEN)))
    )


RENTERS_BY_CITY_PATTERN_SQL = (
    "SELECT customer_id, city, 'a%' AS pattern FROM (" + RENTERS_IN_A_CITIES_SQL + ") a\n"
    "UNION ALL\n"
    "SELECT customer_id, city, '%-%' AS pattern FROM (" + RENTERS_IN_HYPHEN_CITIES_SQL + ") h"
)


def category_actor_counts(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Film count per actor name in the default category: the base of the tie report."""
    return reports.category_actor_film_counts(catalog(spark, source))


def rental_copies(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Every rental row joined to its copy: the film and store it came from."""
    cat = catalog(spark, source)
    return (
        cat.table("rental").select("rental_id", "last_update", "inventory_id")
        .join(cat.table("inventory").select("inventory_id", "film_id", "store_id"), "inventory_id")
        .select("rental_id", "last_update", "inventory_id", "film_id", "store_id")
    )


RENTAL_COPIES_SQL = """
SELECT r.rental_id, r.last_update, r.inventory_id, i.film_id, i.store_id
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
"""


def category_links_named(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """The three-way join of stored films, their links and category names."""
    cat = catalog(spark, source)
    return (
        cat.table("film_category").select("film_id", "category_id")
        .join(cat.table("film").select("film_id"), "film_id")
        .join(cat.table("category").select("category_id", "name"), "category_id")
        .select("film_id", "category_id", "name")
    )


CATEGORY_LINKS_NAMED_SQL = """
SELECT fc.film_id, fc.category_id, c.name
FROM film_category fc
JOIN film f ON fc.film_id = f.film_id
JOIN category c ON fc.category_id = c.category_id
"""


def films_without_copies(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Film rows with no inventory copy (anti join; NULL inventory film ids match nothing)."""
    cat = catalog(spark, source)
    return cat.table("film").select("film_id", "title").join(
        cat.table("inventory").select("film_id"), "film_id", "left_anti")


FILMS_WITHOUT_COPIES_SQL = """
SELECT f.film_id, f.title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def tied_category_actors(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Actor names whose film count in the default category another name shares."""
    return tied_rows(reports.category_actor_film_counts(catalog(spark, source)), "film_count")


def rentals_per_copy(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Rental rows per inventory_id, every stored row counted."""
    return reports.rentals_per_copy(catalog(spark, source)).select(
        "inventory_id", F.col("n").cast("bigint").alias("rentals"))


RENTALS_PER_COPY_SQL = """
SELECT inventory_id, count(*) AS rentals FROM rental
WHERE inventory_id IS NOT NULL GROUP BY inventory_id
"""


def rentals_per_customer_store(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Rental rows per (customer_id, store of the rented copy)."""
    return reports._renter_store_rentals(catalog(spark, source)).select(
        "customer_id", "store_id", F.col("n").cast("bigint").alias("rentals"))


RENTALS_PER_CUSTOMER_STORE_SQL = """
SELECT r.customer_id, i.store_id, count(*) AS rentals
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE r.customer_id IS NOT NULL
GROUP BY r.customer_id, i.store_id
"""


def category_name_counts(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Per category name, the count of non-NULL names over joined links (no order)."""
    return reports.films_per_category(spark, catalog(spark, source))


CATEGORY_NAME_COUNTS_SQL = """
SELECT c.name, count(c.name) AS count_df
FROM film_category fc
JOIN film f ON fc.film_id = f.film_id
JOIN category c ON fc.category_id = c.category_id
GROUP BY c.name
"""


def actor_rental_counts(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Joined rental rows per actor name, for every name (before the top-k cut)."""
    return reports.actor_rental_counts(catalog(spark, source))


def payments_per_rental_id(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Sum of every stored payment amount per rental_id."""
    cat = catalog(spark, source)
    return (
        cat.table("payment").where(F.col("rental_id").isNotNull())
        .groupBy("rental_id").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
    )


PAYMENTS_PER_RENTAL_ID_SQL = """
SELECT rental_id, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
FROM payment WHERE rental_id IS NOT NULL GROUP BY rental_id
"""


def hours_per_customer_film(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Sum of per-row rounded rental hours per (customer_id, film_id); NULL if all open."""
    return reports.rental_hours_per_customer_film(catalog(spark, source)).select(
        "customer_id", "film_id", F.col("hours").cast("bigint").alias("hours"))


HOURS_PER_CUSTOMER_FILM_SQL = """
SELECT r.customer_id, i.film_id,
       CAST(sum(round(epoch(r.return_date - r.rental_date) / 3600)) AS BIGINT) AS hours
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE r.customer_id IS NOT NULL
GROUP BY r.customer_id, i.film_id
"""


def category_actor_count_frequencies(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """How many actor names hold each film count in the default category."""
    base = reports.category_actor_film_counts(catalog(spark, source))
    return base.groupBy("film_count").agg(F.count("film_count").alias("names"))


def films_by_rentals(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Rental rows per stored film, most first, then by film_id."""
    per_film = reports.rental_rows_per_film(catalog(spark, source))
    return per_film.select("film_id", F.col("n").cast("bigint").alias("rentals")).orderBy(
        F.desc("rentals"), F.asc("film_id"))


FILMS_BY_RENTALS_SQL = """
SELECT f.film_id, count(*) AS rentals
FROM film f JOIN inventory i ON f.film_id = i.film_id JOIN rental r ON i.inventory_id = r.inventory_id
GROUP BY f.film_id
ORDER BY rentals DESC, f.film_id
"""


def titles_ascending(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Every film title in binary order, then by film_id."""
    return catalog(spark, source).table("film").select("title", "film_id").orderBy("title", "film_id")


TITLES_ASCENDING_SQL = "SELECT title, film_id FROM film ORDER BY title, film_id"


def top_films_by_rentals(spark: SparkSession, source: str | Catalog, k: int = 10) -> DataFrame:
    """The ``k`` stored films with the most rental rows, ties broken by film_id."""
    return films_by_rentals(spark, source).limit(k)


TOP_FILMS_BY_RENTALS_SQL = FILMS_BY_RENTALS_SQL.strip() + "\nLIMIT 10"


def _returned_rows(cat: Catalog) -> DataFrame:
    return cat.table("rental").where(F.col("return_date").isNotNull())


def loan_micros(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Loan length of each returned rental row: return_date minus rental_date, in microseconds."""
    rows = _returned_rows(catalog(spark, source))
    return rows.select("rental_id", "last_update", elapsed_micros("rental_date", "return_date").alias("loan_micros"))


LOAN_MICROS_SQL = """
SELECT rental_id, last_update, CAST(epoch_us(return_date) - epoch_us(rental_date) AS BIGINT) AS loan_micros
FROM rental WHERE return_date IS NOT NULL
"""


def loan_seconds(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Loan length of each returned rental row in seconds, fraction included."""
    rows = _returned_rows(catalog(spark, source))
    return rows.select("rental_id", "last_update", elapsed_seconds("rental_date", "return_date").alias("seconds"))


LOAN_SECONDS_SQL = """
SELECT rental_id, last_update, epoch(return_date - rental_date) AS seconds
FROM rental WHERE return_date IS NOT NULL
"""


def loan_hours(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Loan length of each returned rental row in fractional hours."""
    rows = _returned_rows(catalog(spark, source))
    return rows.select("rental_id", "last_update", elapsed_hours("rental_date", "return_date").alias("hours"))


LOAN_HOURS_SQL = """
SELECT rental_id, last_update, epoch(return_date - rental_date) / 3600 AS hours
FROM rental WHERE return_date IS NOT NULL
"""
