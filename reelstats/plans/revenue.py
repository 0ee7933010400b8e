"""Revenue reports: where the money came from, by store, time, category, place and actor.

Every report counts each payment once and ties it to a rental in that
rental's latest saved state (see :mod:`reelstats.plans.facts`). Money is
summed as DECIMAL(38,2), refunds (negative amounts) included.

Scale notes. Payments are summed per (film, store, period) before they are
joined to the category and actor bridges, so the bridge joins see one row per
film and period rather than one per payment. Totals and subtotals come from
``rollup`` / ``groupingSets`` over those pre-aggregated rows, in one pass.
Windows (running totals, prior year) run over per-day or per-year rows,
partitioned by store or category, never over payment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import month_start, money, trim_unicode
from reelstats.operators.ranking import top_k
from reelstats.plans.facts import (
    FILM_CATEGORY_SQL,
    MATCHED_PAYMENT_SQL,
    PAYMENT_ONCE_SQL,
    CURRENT_RENTAL_SQL,
    film_categories,
    matched_payments,
    payments_once,
    rental_places,
)
from reelstats.sources.tables import Catalog, catalog

DEFAULT_TOP_CUSTOMERS = 10


def _revenue(c: str = "amount") -> F.Column:
    return money(F.sum(c)).alias("revenue")


def top_customers_by_revenue(spark: SparkSession, source: str | Catalog, k: int = DEFAULT_TOP_CUSTOMERS) -> DataFrame:
    """The ``k`` customer ids with the largest payment totals, ties by customer_id."""
    cat = catalog(spark, source)
    per_customer = (
        payments_once(cat, "customer_id", "amount")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_revenue(), F.count(F.lit(1)).alias("payments"))
    )
    return top_k(per_customer, k, [F.desc("revenue"), F.asc("customer_id")])


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS payments
FROM ({PAYMENT_ONCE_SQL}) p WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY revenue DESC, customer_id LIMIT {DEFAULT_TOP_CUSTOMERS}
"""


def staff_revenue_by_month(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Payments and revenue per staff member and calendar month of payment."""
    cat = catalog(spark, source)
    return (
        payments_once(cat, "staff_id", "amount", "payment_date")
        .groupBy("staff_id", month_start("payment_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), _revenue())
    )


STAFF_REVENUE_BY_MONTH_SQL = f"""
SELECT staff_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM ({PAYMENT_ONCE_SQL}) p GROUP BY 1, 2
"""


def payment_totals_per_rental(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Per rental_id: payments, refunds (negative amounts), net amount and last payment time."""
    cat = catalog(spark, source)
    return (
        payments_once(cat, "rental_id", "amount", "payment_date")
        .where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(F.col("amount") < 0, True)).alias("refunds"),
            money(F.sum("amount")).alias("net_paid"),
            F.max("payment_date").alias("last_payment"),
        )
    )


PAYMENT_TOTALS_PER_RENTAL_SQL = f"""
SELECT rental_id, count(*) AS payments, count(*) FILTER (WHERE amount < 0) AS refunds,
       CAST(sum(amount) AS DECIMAL(38,2)) AS net_paid, max(payment_date) AS last_payment
FROM ({PAYMENT_ONCE_SQL}) p WHERE rental_id IS NOT NULL GROUP BY rental_id
"""


def revenue_per_store_month(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Revenue and payments per store and calendar month of payment."""
    cat = catalog(spark, source)
    return (
        matched_payments(cat)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id", month_start("payment_date").alias("month"))
        .agg(_revenue(), F.count(F.lit(1)).alias("payments"))
    )


REVENUE_PER_STORE_MONTH_SQL = f"""
SELECT store_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS payments
FROM ({MATCHED_PAYMENT_SQL}) m WHERE store_id IS NOT NULL GROUP BY 1, 2
"""


def running_revenue_by_store(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Daily revenue per store with the store's running total up to that day."""
    cat = catalog(spark, source)
    daily = (
        matched_payments(cat)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id", F.to_date("payment_date").alias("pay_day"))
        .agg(_revenue())
    )
    to_date = Window.partitionBy("store_id").orderBy("pay_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", money(F.sum("revenue").over(to_date)))


RUNNING_REVENUE_BY_STORE_SQL = f"""
SELECT store_id, pay_day, revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY pay_day) AS DECIMAL(38,2)) AS running_revenue
FROM (SELECT store_id, CAST(payment_date AS DATE) AS pay_day, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
      FROM ({MATCHED_PAYMENT_SQL}) m WHERE store_id IS NOT NULL GROUP BY 1, 2) d
"""


def _film_period_revenue(cat: Catalog, period: F.Column, *keys: str) -> DataFrame:
    """Revenue per (film_id, keys..., period) of payments matched to a stored copy."""
    return (
        matched_payments(cat)
        .where(F.col("film_id").isNotNull())
        .groupBy("film_id", *keys, period)
        .agg(F.sum("amount").alias("amount"))
    )


def category_revenue_by_store(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Revenue per (category name, store), plus a total row per category with store_id NULL."""
    cat = catalog(spark, source)
    per_film_store = (
        matched_payments(cat)
        .where(F.col("film_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("film_id", "store_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_film_store.join(film_categories(cat), "film_id")
        .rollup("name", "store_id")
        .agg(_revenue(), F.grouping("name").alias("_all"))
        .where(F.col("_all") == 0)
        .drop("_all")
    )


CATEGORY_REVENUE_BY_STORE_SQL = f"""
SELECT fc.name, m.store_id, CAST(sum(m.amount) AS DECIMAL(38,2)) AS revenue
FROM ({MATCHED_PAYMENT_SQL}) m JOIN ({FILM_CATEGORY_SQL}) fc ON m.film_id = fc.film_id
WHERE m.store_id IS NOT NULL
GROUP BY GROUPING SETS ((fc.name, m.store_id), (fc.name))
"""


def monthly_revenue_by_category(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Revenue per category name and calendar month of payment."""
    cat = catalog(spark, source)
    per_film = _film_period_revenue(cat, month_start("payment_date").alias("month"))
    return per_film.join(film_categories(cat), "film_id").groupBy("name", "month").agg(_revenue())


MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT fc.name, CAST(date_trunc('month', m.payment_date) AS DATE) AS month,
       CAST(sum(m.amount) AS DECIMAL(38,2)) AS revenue
FROM ({MATCHED_PAYMENT_SQL}) m JOIN ({FILM_CATEGORY_SQL}) fc ON m.film_id = fc.film_id
GROUP BY 1, 2
"""


def category_revenue_yoy(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Yearly revenue per category with the prior calendar year's revenue and growth.

    The prior year is looked up by year - 1 (not the previous row), so a gap
    year gives NULL. Growth is NULL when the prior revenue is NULL or zero.
    """
    cat = catalog(spark, source)
    per_film = _film_period_revenue(cat, F.year("payment_date").alias("year"))
    yearly = per_film.join(film_categories(cat), "film_id").groupBy("name", "year").agg(_revenue())
    prior = yearly.select("name", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue"))
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return yearly.join(prior, ["name", "year"], "left").select(
        "name", "year", "revenue", "prev_revenue", growth.alias("growth"))


CATEGORY_REVENUE_YOY_SQL = f"""
WITH y AS (
  SELECT fc.name, CAST(year(m.payment_date) AS INTEGER) AS year, CAST(sum(m.amount) AS DECIMAL(38,2)) AS revenue
  FROM ({MATCHED_PAYMENT_SQL}) m JOIN ({FILM_CATEGORY_SQL}) fc ON m.film_id = fc.film_id
  GROUP BY 1, 2)
SELECT y.name, y.year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(y.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM y LEFT JOIN y p ON p.name = y.name AND p.year = y.year - 1
"""


def revenue_rollup_geo(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Revenue per customer city, per country, and overall, in one table with a ``level`` column.

    Payments are summed per customer before the place lookup, so the joins
    see one row per customer.
    """
    cat = catalog(spark, source)
    per_customer = (
        payments_once(cat, "customer_id", "amount")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(money(F.col("amount"))).alias("amount"))
    )
    places = (
        cat.table("renter").select("customer_id", "address_id")
        .join(cat.table("address").select("address_id", "city_id"), "address_id")
        .join(cat.table("city").select("city_id", "city", "country_id", "country"), "city_id")
    )
    grouped = per_customer.join(places, "customer_id").groupingSets(
        [["country_id", "country", "city_id", "city"], ["country_id", "country"], []],
        "country_id", "country", "city_id", "city",
    ).agg(_revenue(), F.grouping("country_id").alias("_all"), F.grouping("city_id").alias("_country"))
    level = F.when(F.col("_all") == 1, "all").when(F.col("_country") == 1, "country").otherwise("city")
    return grouped.select(level.alias("level"), "country_id", "country", "city_id", "city", "revenue")


REVENUE_ROLLUP_GEO_SQL = f"""
SELECT CASE grouping(ci.country_id, ci.city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       ci.country_id, ci.country, ci.city_id, ci.city, CAST(sum(p.amount) AS DECIMAL(38,2)) AS revenue
FROM ({PAYMENT_ONCE_SQL}) p
JOIN renter re ON p.customer_id = re.customer_id
JOIN address a ON re.address_id = a.address_id
JOIN city ci ON a.city_id = ci.city_id
GROUP BY GROUPING SETS ((ci.country_id, ci.country, ci.city_id, ci.city), (ci.country_id, ci.country), ())
"""


def revenue_by_rating(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Current rentals and their payments per film rating (trimmed, upper-cased; NULL is a group)."""
    cat = catalog(spark, source)
    films = cat.table("film").select("film_id", F.upper(trim_unicode("rating")).alias("rating"))
    rented = rental_places(cat).join(films, "film_id").select("rental_id", "rating")
    paid = (
        payments_once(cat, "rental_id", "amount")
        .where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.sum(money(F.col("amount"))).alias("amount"))
    )
    return (
        rented.join(paid, "rental_id", "left")
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("rentals"), money(F.coalesce(F.sum("amount"), F.lit(0))).alias("revenue"))
    )


REVENUE_BY_RATING_SQL = f"""
WITH rented AS (
  SELECT r.rental_id, upper(trim(f.rating)) AS rating
  FROM ({CURRENT_RENTAL_SQL}) r
  JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film f ON i.film_id = f.film_id),
paid AS (SELECT rental_id, sum(amount) AS amount FROM ({PAYMENT_ONCE_SQL}) p GROUP BY rental_id)
SELECT rating, count(*) AS rentals, CAST(coalesce(sum(paid.amount), 0) AS DECIMAL(38,2)) AS revenue
FROM rented LEFT JOIN paid USING (rental_id) GROUP BY rating
"""


def actor_revenue(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Revenue of each actor id's films; every actor of a film gets the film's full revenue."""
    cat = catalog(spark, source)
    films = cat.table("film").select("film_id")
    per_film = (
        matched_payments(cat).where(F.col("film_id").isNotNull())
        .groupBy("film_id").agg(F.sum("amount").alias("amount"))
        .join(films, "film_id", "left_semi")
    )
    per_actor = (
        cat.table("film_actor").select("actor_id", "film_id").dropDuplicates()
        .join(per_film, "film_id")
        .groupBy("actor_id")
        .agg(_revenue())
    )
    return per_actor.join(cat.table("actor").select("actor_id", "first_name", "last_name"), "actor_id").select(
        "actor_id", "first_name", "last_name", "revenue")


ACTOR_REVENUE_SQL = f"""
SELECT a.actor_id, a.first_name, a.last_name, CAST(sum(m.amount) AS DECIMAL(38,2)) AS revenue
FROM ({MATCHED_PAYMENT_SQL}) m
JOIN film f ON m.film_id = f.film_id
JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa ON fa.film_id = m.film_id
JOIN actor a ON a.actor_id = fa.actor_id
GROUP BY a.actor_id, a.first_name, a.last_name
"""


QUERIES = {
    "top_customers_by_revenue": (top_customers_by_revenue, TOP_CUSTOMERS_BY_REVENUE_SQL),
    "staff_revenue_by_month": (staff_revenue_by_month, STAFF_REVENUE_BY_MONTH_SQL),
    "payment_totals_per_rental": (payment_totals_per_rental, PAYMENT_TOTALS_PER_RENTAL_SQL),
    "revenue_per_store_month": (revenue_per_store_month, REVENUE_PER_STORE_MONTH_SQL),
    "running_revenue_by_store": (running_revenue_by_store, RUNNING_REVENUE_BY_STORE_SQL),
    "category_revenue_by_store": (category_revenue_by_store, CATEGORY_REVENUE_BY_STORE_SQL),
    "monthly_revenue_by_category": (monthly_revenue_by_category, MONTHLY_REVENUE_BY_CATEGORY_SQL),
    "category_revenue_yoy": (category_revenue_yoy, CATEGORY_REVENUE_YOY_SQL),
    "revenue_rollup_geo": (revenue_rollup_geo, REVENUE_ROLLUP_GEO_SQL),
    "revenue_by_rating": (revenue_by_rating, REVENUE_BY_RATING_SQL),
    "actor_revenue": (actor_revenue, ACTOR_REVENUE_SQL),
}
