"""Per-film measures and the ranked variants of the seven reports.

The seven reports count every stored row of the change feeds. The per-film
measures here count each rental once, in its latest saved state, and each
payment once. The ranked variants answer the questions the reports are
usually read for: the one best category, ranks one to three with every tie,
customers (not rentals) per city, and the best category per city pattern.

No variant ranks on one global partition over data that grows: a maximum is a
global aggregate of one row joined back, and ranks are computed over the
distinct measure values (count of counts), which the rows are joined to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import matches_any, money, whole_hours
from reelstats.operators.versions import current_rentals, distinct_payments
from reelstats.operators.sweep import total_before
from reelstats.plans import reports
from reelstats.sources.tables import Catalog, catalog


def current_rental_copies(cat: Catalog) -> DataFrame:
    """rental_id with inventory_id of each rental's latest saved state."""
    return current_rentals(cat.table("rental").select("rental_id", "last_update", "inventory_id")).select(
        "rental_id", "inventory_id")


def rentals_per_film(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Current rentals per film row; 0 for films never rented."""
    cat = catalog(spark, source)
    per_copy = (
        current_rental_copies(cat).where(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per_film = (
        per_copy.join(cat.table("inventory").select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").agg(F.sum("n").alias("n"))
    )
    return cat.table("film").select("film_id").join(per_film, "film_id", "left").select(
        "film_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rentals"))


RENTALS_PER_FILM_SQL = """
WITH cur AS (
    SELECT * FROM rental r
    WHERE last_update = (SELECT max(last_update) FROM rental r2 WHERE r2.rental_id = r.rental_id)
),
one AS (SELECT DISTINCT rental_id, inventory_id FROM cur)
SELECT f.film_id, count(one.rental_id) AS rentals
FROM film f
LEFT JOIN inventory i ON i.film_id = f.film_id
LEFT JOIN one ON one.inventory_id = i.inventory_id
GROUP BY f.film_id
"""


def revenue_per_film(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Distinct payments summed per film through each rental's current copy."""
    cat = catalog(spark, source)
    paid = (
        distinct_payments(cat.table("payment").select("payment_id", "rental_id", "amount"))
        .where(F.col("rental_id").isNotNull())
        .groupBy("rental_id").agg(F.sum("amount").alias("amount"))
    )
    per_copy = (
        paid.join(current_rental_copies(cat), "rental_id")
        .groupBy("inventory_id").agg(F.sum("amount").alias("amount"))
    )
    return (
        per_copy.join(cat.table("inventory").select("inventory_id", "film_id"), "inventory_id")
        .join(cat.table("film").select("film_id"), "film_id")
        .groupBy("film_id").agg(money(F.sum("amount")).alias("revenue"))
    )


REVENUE_PER_FILM_SQL = """
WITH cur AS (
    SELECT DISTINCT rental_id, inventory_id FROM rental r
    WHERE last_update = (SELECT max(last_update) FROM rental r2 WHERE r2.rental_id = r.rental_id)
),
pay AS (SELECT DISTINCT * FROM payment)
SELECT f.film_id, CAST(sum(p.amount) AS DECIMAL(38, 2)) AS revenue
FROM pay p
JOIN cur ON p.rental_id = cur.rental_id
JOIN inventory i ON cur.inventory_id = i.inventory_id
JOIN film f ON i.film_id = f.film_id
GROUP BY f.film_id
"""


def rental_hours(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Whole hours (half away from zero) of every returned rental row, repeats included."""
    cat = catalog(spark, source)
    return (
        cat.table("rental").where(F.col("return_date").isNotNull())
        .select("rental_id", "last_update", whole_hours("rental_date", "return_date").alias("hours"))
    )


RENTAL_HOURS_SQL = """
SELECT rental_id, last_update, CAST(round(epoch(return_date - rental_date) / 3600) AS BIGINT) AS hours
FROM rental WHERE return_date IS NOT NULL
"""


def tied_film_counts(spark: SparkSession, source: str | Catalog, category: str = reports.DEFAULT_CATEGORY) -> DataFrame:
    """Film counts in ``category`` held by two or more actor names, with how many hold each."""
    base = reports.category_actor_film_counts(catalog(spark, source), category)
    return (
        base.groupBy("film_count").agg(F.count(F.lit(1)).alias("names"))
        .where(F.col("names") > 1)
    )


def top_revenue_category(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Category names whose payment total equals the greatest one (all exact ties)."""
    totals = reports.category_payments(catalog(spark, source))
    best = totals.agg(F.max("film_amount").alias("film_amount"))
    return totals.join(best, "film_amount", "left_semi").select("name", "film_amount")


def rank_by_value(df: DataFrame, value: str, k: int, name: str = "rank") -> DataFrame:
    """Rows of ``df`` whose competition rank by ``value`` (largest first) is at most ``k``.

    rank = 1 + number of rows with a strictly larger value. It is computed on
    the distinct values with their row counts, a table far smaller than
    ``df``; the rows then join to the at most ``k`` qualifying values.
    """
    freq = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    ranks = (
        total_before(freq, value, "_rows", "_ahead", descending=True)
        .withColumn(name, (F.col("_ahead") + 1).cast("int"))
        .where(F.col(name) <= k)
        .select(value, name)
    )
    return df.join(ranks, value)


def top_category_actors_ranked(
    spark: SparkSession,
    source: str | Catalog,
    category: str = reports.DEFAULT_CATEGORY,
    k: int = reports.DEFAULT_TOP_CATEGORY_ACTORS,
) -> DataFrame:
    """Actor names ranked by film count in ``category``; ranks 1..k with all ties, once each."""
    base = reports.category_actor_film_counts(catalog(spark, source), category)
    return (
        rank_by_value(base, "film_count", k)
        .select("first_name", "last_name", "film_count", "rank")
        .orderBy("rank", F.asc_nulls_first("first_name"), F.asc_nulls_first("last_name"))
    )


def city_customer_activity(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Active and inactive renters per city of residence, most inactive first."""
    cat = catalog(spark, source)
    per_city = (
        cat.table("renter").select("address_id", "active")
        .join(cat.table("address").select("address_id", "city_id"), "address_id")
        .groupBy("city_id")
        .agg(
            F.count(F.when(F.col("active") == 1, 1)).alias("active_customers"),
            F.count(F.when(F.col("active") == 0, 1)).alias("inactive_customers"),
        )
    )
    return (
        per_city.join(cat.table("city").select("city_id", "city", "country"), "city_id")
        .select("city_id", "city", "country", "active_customers", "inactive_customers")
        .orderBy(F.desc("inactive_customers"), F.asc("city_id"))
    )


CITY_CUSTOMER_ACTIVITY_SQL = """
SELECT ci.city_id, ci.city, ci.country,
       count(*) FILTER (WHERE cu.active = 1) AS active_customers,
       count(*) FILTER (WHERE cu.active = 0) AS inactive_customers
FROM renter cu
JOIN address ad ON cu.address_id = ad.address_id
JOIN city ci ON ad.city_id = ci.city_id
GROUP BY ci.city_id, ci.city, ci.country
ORDER BY inactive_customers DESC, ci.city_id
"""


def top_category_per_city_pattern(
    spark: SparkSession, source: str | Catalog, patterns: tuple[str, ...] = reports.DEFAULT_CITY_PATTERNS
) -> DataFrame:
    """Per city pattern, the category names with the most rental hours (ties kept)."""
    cat = catalog(spark, source)
    city = cat.table("city").select("city_id", "city")
    tagged = None
    for p in patterns:
        part = city.where(matches_any("city", (p,))).withColumn("pattern", F.lit(p))
        tagged = part if tagged is None else tagged.unionByName(part)
    per_city = reports.category_hours_by_city(cat, tagged, extra_keys=("pattern",))
    per_pattern = (
        per_city.groupBy("pattern", "name").agg(F.sum("sum_hours").cast("bigint").alias("sum_hours"))
        .where(F.col("sum_hours").isNotNull())
    )
    best = per_pattern.groupBy("pattern").agg(F.max("sum_hours").alias("sum_hours"))
    return per_pattern.join(best, ["pattern", "sum_hours"], "left_semi").select("pattern", "name", "sum_hours")
