"""The seven rental reports.

Each report takes a session and a :class:`~reelstats.sources.tables.Catalog`
(or a folder path) and returns a lazy DataFrame. Every row of the fact tables
counts as stored: repeated rows and every saved version of a rental take part, as the
reports have always been defined over the raw extracts.

Scale notes. Joins through the bridges ``film_actor`` and ``film_category``
multiply rows, and customer 1 (the walk-in account) holds a large share of
all rentals. So each report first collapses the fact table to counts or sums
per key that does not grow with the number of rentals (per copy, per film,
per customer and store), and only then joins the bridges and dimensions.
Counts and sums regroup exactly, so the result is unchanged. Spark's partial
(map-side) aggregation runs before every shuffle, and adaptive execution
decides broadcast versus sort-merge from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import matches_any, money, whole_hours
from reelstats.operators.ranking import tied_rows, top_k
from reelstats.sources.tables import Catalog, catalog

DEFAULT_CATEGORY = "Children"
DEFAULT_TOP_ACTORS = 10
DEFAULT_TOP_CATEGORY_ACTORS = 3
# City-name patterns (SQL LIKE, case-sensitive) of the hours report.
DEFAULT_CITY_PATTERNS = ("a%", "%-%")


def _films(cat: Catalog) -> DataFrame:
    return cat.table("film").select("film_id")


def rentals_per_copy(cat: Catalog) -> DataFrame:
    """Rental rows per inventory_id, every stored row counted."""
    return (
        cat.table("rental")
        .where(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rental_rows_per_film(cat: Catalog) -> DataFrame:
    """Rental rows per film_id of a stored film, through inventory."""
    inv = cat.table("inventory").select("inventory_id", "film_id")
    return (
        rentals_per_copy(cat)
        .join(inv, "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("n").alias("n"))
        .join(_films(cat), "film_id", "left_semi")
    )


def films_per_category(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Films in each category name, largest count first.

    ``count_df`` counts joined link rows whose category name is not NULL, so a
    NULL name forms a group with 0. Links to unknown films or categories drop.
    """
    cat = catalog(spark, source)
    links = (
        cat.table("film_category")
        .select("film_id", "category_id")
        .join(_films(cat), "film_id", "left_semi")
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        links.join(cat.table("category").select("category_id", "name"), "category_id")
        .groupBy("name")
        .agg(F.sum(F.when(F.col("name").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("count_df"))
        .orderBy(F.desc("count_df"), F.asc_nulls_first("name"))
    )


def actor_rental_counts(cat: Catalog) -> DataFrame:
    """Rental rows per actor name (first_name, last_name as stored)."""
    per_film = rental_rows_per_film(cat)
    per_actor = (
        cat.table("film_actor")
        .select("actor_id", "film_id")
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_actor.join(cat.table("actor").select("actor_id", "first_name", "last_name"), "actor_id")
        .groupBy("first_name", "last_name")
        .agg(F.sum("n").cast("bigint").alias("rent_quantity"))
    )


def top_actors_by_rentals(
    spark: SparkSession, source: str | Catalog, k: int = DEFAULT_TOP_ACTORS
) -> DataFrame:
    """The ``k`` actor names whose films were rented most.

    Namesakes with different ids merge. Ties at the cut are broken by
    first_name, then last_name, ascending with NULL first.
    """
    cat = catalog(spark, source)
    return top_k(
        actor_rental_counts(cat),
        k,
        [F.desc("rent_quantity"), F.asc_nulls_first("first_name"), F.asc_nulls_first("last_name")],
    )


def payments_per_film(cat: Catalog) -> DataFrame:
    """Sum of payment amounts per film over every stored rental row.

    A rental_id stored in several rows adds its payments once per row, as the
    plain join of all rows would.
    """
    paid = (
        cat.table("payment")
        .where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.sum("amount").alias("amount"))
    )
    rows = cat.table("rental").where(F.col("rental_id").isNotNull() & F.col("inventory_id").isNotNull()).select("rental_id", "inventory_id")
    inv = cat.table("inventory").select("inventory_id", "film_id")
    return (
        rows.join(paid, "rental_id")
        .groupBy("inventory_id")
        .agg(F.sum(money(F.col("amount"))).alias("amount"))
        .join(inv, "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("amount").alias("amount"))
        .join(_films(cat), "film_id", "left_semi")
    )


def category_payments(cat: Catalog) -> DataFrame:
    """Payment totals per category name, as revenue_per_category defines them."""
    per_category = (
        cat.table("film_category")
        .select("film_id", "category_id")
        .join(payments_per_film(cat), "film_id")
        .groupBy("category_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_category.join(cat.table("category").select("category_id", "name"), "category_id")
        .groupBy("name")
        .agg(money(F.sum("amount")).alias("film_amount"))
    )


def revenue_per_category(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Payments for each category name's films, largest first.

    A film in two categories gives its full revenue to both; refunds count.
    """
    cat = catalog(spark, source)
    return category_payments(cat).orderBy(F.desc("film_amount"), F.asc_nulls_first("name"))


def films_not_in_inventory(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Titles of films with no copy, in binary (code point) order; duplicates kept."""
    cat = catalog(spark, source)
    inv = cat.table("inventory").select("film_id").where(F.col("film_id").isNotNull())
    return (
        cat.table("film")
        .select("film_id", "title")
        .join(inv, "film_id", "left_anti")
        .select("title")
        .orderBy("title")
    )


def category_actor_film_counts(cat: Catalog, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Joined rows per actor name for films in categories named ``category``."""
    cats = cat.table("category").select("category_id", "name").where(F.col("name") == F.lit(category))
    films = (
        cat.table("film_category")
        .select("film_id", "category_id")
        .join(cats.select("category_id"), "category_id", "left_semi")
        .join(_films(cat), "film_id", "left_semi")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_actor = (
        cat.table("film_actor")
        .select("actor_id", "film_id")
        .join(films, "film_id")
        .groupBy("actor_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_actor.join(cat.table("actor").select("actor_id", "first_name", "last_name"), "actor_id")
        .groupBy("first_name", "last_name")
        .agg(F.sum("n").cast("bigint").alias("film_count"))
    )


def top_category_actors(
    spark: SparkSession,
    source: str | Catalog,
    category: str = DEFAULT_CATEGORY,
    k: int = DEFAULT_TOP_CATEGORY_ACTORS,
) -> DataFrame:
    """Top ``k`` actor names by film count in ``category``, plus tied counts.

    The bag union of the top ``k`` names (ties broken by name) and every name
    whose film count another name shares; a name in both appears twice, and
    a tie anywhere in the ranking qualifies. No order.
    """
    cat = catalog(spark, source)
    base = category_actor_film_counts(cat, category)
    order = [F.desc("film_count"), F.asc_nulls_first("first_name"), F.asc_nulls_first("last_name")]
    return top_k(base, k, order).unionByName(tied_rows(base, "film_count"))


def _renter_store_rentals(cat: Catalog) -> DataFrame:
    """Rental rows per (customer_id, store_id of the rented copy).

    Rentals are joined to their copy first and collapsed per customer and
    store, so the walk-in account contributes at most one row per store to
    the later join with ``renter``.
    """
    inv = cat.table("inventory").select("inventory_id", "store_id")
    return (
        cat.table("rental")
        .select("customer_id", "inventory_id")
        .where(F.col("customer_id").isNotNull() & F.col("inventory_id").isNotNull())
        .join(inv, "inventory_id")
        .groupBy("customer_id", "store_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def store_places(cat: Catalog) -> DataFrame:
    """store_id with the city and country of the store's address."""
    return (
        cat.table("store")
        .select("store_id", "address_id")
        .join(cat.table("address").select("address_id", "city_id"), "address_id")
        .join(cat.table("city").select("city_id", "city", "country"), "city_id")
        .select("store_id", "city", "country")
    )


def store_city_activity(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Rental rows by the renting store's city and the customer's active flag.

    Ordered by active, country, city ascending with NULL last.
    """
    cat = catalog(spark, source)
    per_store = (
        _renter_store_rentals(cat)
        .join(cat.table("renter").select("customer_id", "active"), "customer_id")
        .groupBy("store_id", "active")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_store.join(store_places(cat), "store_id")
        .groupBy("country", "city", "active")
        .agg(F.sum("n").cast("bigint").alias("count"))
        .select("city", "country", "active", "count")
        .orderBy(F.asc_nulls_last("active"), F.asc_nulls_last("country"), F.asc_nulls_last("city"))
    )


def renter_cities(cat: Catalog) -> DataFrame:
    """customer_id with the city_id and city name where the renter lives."""
    return (
        cat.table("renter")
        .select("customer_id", "address_id")
        .join(cat.table("address").select("address_id", "city_id"), "address_id")
        .join(cat.table("city").select("city_id", "city"), "city_id")
        .select("customer_id", "city_id", "city")
    )


def rental_hours_per_customer_film(cat: Catalog, half_even: bool = False) -> DataFrame:
    """Sum of whole rental hours per (customer_id, film_id), every stored row.

    ``hours`` is NULL only when every row of the pair is still open, so later
    sums see exactly the NULLs the row-level sum would.
    """
    inv = cat.table("inventory").select("inventory_id", "film_id")
    return (
        cat.table("rental")
        .where(F.col("customer_id").isNotNull() & F.col("inventory_id").isNotNull())
        .select("customer_id", "inventory_id", whole_hours("rental_date", "return_date", half_even).alias("hours"))
        .join(inv, "inventory_id")
        .groupBy("customer_id", "film_id")
        .agg(F.sum("hours").alias("hours"))
    )


def category_hours_by_city(
    cat: Catalog, cities: DataFrame, extra_keys: tuple[str, ...] = (), half_even: bool = False
) -> DataFrame:
    """Sum of whole hours per (extra keys..., category name, city) for renters in ``cities``.

    ``cities`` holds ``city_id``, ``city`` and any ``extra_keys``; a city_id
    listed under several extra keys counts under each.
    """
    keys = list(extra_keys)
    living = renter_cities(cat).select("customer_id", "city_id").join(cities, "city_id")
    per_city_film = (
        rental_hours_per_customer_film(cat, half_even)
        .join(living, "customer_id")
        .groupBy(*keys, "city", "film_id")
        .agg(F.sum("hours").alias("hours"))
        .join(_films(cat), "film_id", "left_semi")
    )
    per_category = (
        per_city_film.join(cat.table("film_category").select("film_id", "category_id"), "film_id")
        .groupBy(*keys, "city", "category_id")
        .agg(F.sum("hours").alias("hours"))
    )
    return (
        per_category.join(cat.table("category").select("category_id", "name"), "category_id")
        .groupBy(*keys, "name", "city")
        .agg(F.sum("hours").cast("bigint").alias("sum_hours"))
    )


def category_city_hours(
    spark: SparkSession,
    source: str | Catalog,
    patterns: tuple[str, ...] = DEFAULT_CITY_PATTERNS,
    half_even: bool = False,
) -> DataFrame:
    """Whole rental hours per category and customer city, for matching city names.

    Each rental row is rounded to whole hours (half away from zero, or half to
    even with ``half_even``) before summing; open rentals add nothing.
    Same-named cities merge across countries. Groups whose total is not
    positive are dropped. Largest totals first.
    """
    cat = catalog(spark, source)
    cities = cat.table("city").select("city_id", "city").where(matches_any("city", patterns))
    return (
        category_hours_by_city(cat, cities, half_even=half_even)
        .where(F.col("sum_hours") > 0)
        .orderBy(F.desc("sum_hours"), F.asc_nulls_first("name"), F.asc_nulls_first("city"))
    )


REPORTS = {
    "films_per_category": films_per_category,
    "top_actors_by_rentals": top_actors_by_rentals,
    "revenue_per_category": revenue_per_category,
    "films_not_in_inventory": films_not_in_inventory,
    "top_category_actors": top_category_actors,
    "store_city_activity": store_city_activity,
    "category_city_hours": category_city_hours,
}
