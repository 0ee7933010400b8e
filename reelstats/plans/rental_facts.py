"""The wide rental fact table: every rental's latest state with its film, store, places and money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import elapsed_hours, money
from reelstats.operators.lookups import look_up
from reelstats.plans.facts import CURRENT_RENTAL_SQL, PAYMENT_ONCE_SQL, payments_once, rentals_now
from reelstats.plans.reports import store_places
from reelstats.plans.suite import job_table
from reelstats.sources import snapshots
from reelstats.sources.tables import Catalog, catalog

FACT_COLUMNS = ["rental_id", "rental_date", "return_date", "customer_id", "inventory_id", "film_id", "title", "categories", "store_id", "store_city",
                "customer_city", "customer_country", "loan_hours", "payments", "paid"]


def copy_details(cat: Catalog) -> DataFrame:
    """Each copy's film, title, category names, store and store city."""
    links = cat.table("film_category").select("film_id", "category_id").join(cat.table("category").select("category_id", "name").where("name is not null"), "category_id")
    names = links.groupBy("film_id").agg(F.sort_array(F.collect_set("name")).alias("categories"))
    copies = cat.table("inventory").select("inventory_id", "film_id", "store_id")
    titled = look_up(look_up(copies, cat.table("film").select("film_id", "title"), "film_id"), names, "film_id")
    return look_up(titled, store_places(cat).select("store_id", F.col("city").alias("store_city")), "store_id")


def rental_facts(cat: Catalog) -> DataFrame:
    """One row per current rental. A link that is NULL or leads nowhere gives NULL behind it, never a lost row."""
    loans = rentals_now(cat, "rental_date", "return_date", "customer_id", "inventory_id")
    homes = cat.table("address").select("address_id", "city_id").join(cat.table("city").select("city_id", "city", "country"), "city_id")
    renters = cat.table("renter").select("customer_id", "address_id").join(homes, "address_id").select("customer_id", F.col("city").alias("customer_city"), F.col("country").alias("customer_country"))
    paid = payments_once(cat, "rental_id", "amount").where("rental_id is not null").groupBy("rental_id").agg(F.count("*").alias("payments"), money(F.sum("amount")).alias("paid"))
    known = look_up(look_up(look_up(loans, paid, "rental_id"), copy_details(cat), "inventory_id"), renters, "customer_id")
    filled = {"categories": F.coalesce("categories", F.array().cast("array<string>")), "loan_hours": elapsed_hours("rental_date", "return_date"),
              "payments": F.coalesce("payments", F.lit(0)), "paid": money(F.coalesce("paid", F.lit(0)))}
    return known.withColumns(filled).select(*FACT_COLUMNS)


def rental_fact_build(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Publish the fact table as a new version, partitioned by year and month of the rental, and return it.

    Every version is complete, so no month keeps rentals that have moved, and
    the same input gives the same table.
    """
    table = job_table(spark, "rental_fact_build", source, out_root)
    dated = rental_facts(catalog(spark, source)).withColumns({"year": F.year("rental_date"), "month": F.month("rental_date")})
    version = snapshots.publish(spark, table, dated.repartitionByRange("rental_date", "rental_id"), ["year", "month"])
    return snapshots.read_version(spark, table, version).select(*FACT_COLUMNS)


RENTAL_FACT_BUILD_SQL = f"""
WITH n AS (SELECT fc.film_id, list_sort(list(DISTINCT c.name)) AS categories FROM film_category fc JOIN category c ON c.category_id = fc.category_id
           WHERE c.name IS NOT NULL GROUP BY 1),
a AS (SELECT address_id, city, country FROM address JOIN city ON city.city_id = address.city_id),
p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM ({PAYMENT_ONCE_SQL}) q GROUP BY 1)
SELECT r.rental_id, r.rental_date, r.return_date, r.customer_id, r.inventory_id, i.film_id, f.title, coalesce(n.categories, []) AS categories, i.store_id,
       sa.city AS store_city, ca.city AS customer_city, ca.country AS customer_country, (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3.6e9 AS loan_hours,
       coalesce(p.payments, 0) AS payments, coalesce(p.paid, 0) AS paid
FROM ({CURRENT_RENTAL_SQL}) r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN n ON n.film_id = i.film_id
LEFT JOIN store s ON s.store_id = i.store_id LEFT JOIN a sa ON sa.address_id = s.address_id
LEFT JOIN renter c ON c.customer_id = r.customer_id LEFT JOIN a ca ON ca.address_id = c.address_id LEFT JOIN p ON p.rental_id = r.rental_id
"""
