"""Customer accounts: what they owe, which of them belong together, and payments that name no rental."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import elapsed_micros, money, trim_unicode
from reelstats.operators.components import connected_components
from reelstats.operators.sweep import running_max
from reelstats.plans.facts import CURRENT_RENTAL_SQL, PAYMENT_ONCE_SQL, payments_once, rentals_now
from reelstats.plans.suite import job_table
from reelstats.sources import snapshots
from reelstats.sources.tables import Catalog, catalog

MICROS_PER_DAY = 86_400_000_000
LATE_FEE_PER_DAY = 1
MAX_LATE_FEE = 20


def loose_payment_matching(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """For each payment that names no rental: the unpaid rental of the same customer that ended last before it.

    An open rental ends when it began. Ties go to the smallest rental_id; the
    suggestion is NULL if the customer has no such rental. Rentals and
    payments of a customer are laid in one order of time and looked up by a
    running maximum per day, so an account with most of the rentals is spread
    over many tasks.
    """
    cat = catalog(spark, source)
    paid = payments_once(cat, "payment_id", "customer_id", "amount", "payment_date", "rental_id")
    named = cat.table("payment").select("rental_id").where("rental_id is not null").distinct()
    end = F.greatest("rental_date", "return_date")
    unpaid = (rentals_now(cat, "customer_id", "rental_date", "return_date").where("customer_id is not null").join(named, "rental_id", "left_anti")
              .select("customer_id", end.alias("at"), F.struct(end.alias("end"), (-F.col("rental_id")).alias("id")).alias("ended")).where("at is not null"))
    loose = paid.where("rental_id is null").drop("rental_id")
    known = F.col("customer_id").isNotNull() & F.col("payment_date").isNotNull()
    events = loose.where(known).withColumnRenamed("payment_date", "at").unionByName(unpaid, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    found = running_max(events, ["customer_id"], "day", "at", "ended", "last").where("payment_id is not null")
    columns = ["payment_id", "customer_id", "amount"]
    return found.select(*columns, (-F.col("last.id")).alias("rental_id")).unionByName(loose.where(~known).select(*columns, F.lit(None).cast("bigint").alias("rental_id")))


LOOSE_PAYMENT_MATCHING_SQL = f"""
WITH free AS (
  SELECT rental_id, customer_id, greatest(rental_date, return_date) AS ended FROM ({CURRENT_RENTAL_SQL}) r
  WHERE rental_id NOT IN (SELECT rental_id FROM payment WHERE rental_id IS NOT NULL))
SELECT p.payment_id, p.customer_id, p.amount,
       (SELECT f.rental_id FROM free f WHERE f.customer_id = p.customer_id AND f.ended <= p.payment_date
        ORDER BY f.ended DESC, f.rental_id LIMIT 1) AS rental_id
FROM ({PAYMENT_ONCE_SQL}) p WHERE p.rental_id IS NULL
"""


def late_fee(duration: str = "rental_duration") -> Column:
    """The fee for each full day of a returned loan beyond the days allowed."""
    days = F.floor((elapsed_micros("rental_date", "return_date") - F.col(duration).cast("bigint") * MICROS_PER_DAY) / F.lit(float(MICROS_PER_DAY)))
    return F.least(F.greatest(days, F.lit(0)) * LATE_FEE_PER_DAY, F.lit(MAX_LATE_FEE))


def customer_balances(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """What each account was charged (rates and late fees), what it paid, and the difference.

    Rentals are first counted per customer, film and fee, so the join with
    films and accounts sees few rows of any one customer.
    """
    cat = catalog(spark, source)
    films = cat.table("film", "rental_rate", "rental_duration").select("film_id", "rental_rate", "rental_duration")
    copies = cat.table("inventory").select("inventory_id", "film_id").join(films, "film_id").drop("film_id")
    loans = rentals_now(cat, "customer_id", "inventory_id", "rental_date", "return_date").where("customer_id is not null and inventory_id is not null")
    charge = money("rental_rate") + F.coalesce(money(late_fee()), money(F.lit(0)))
    charged = loans.join(copies, "inventory_id").groupBy("customer_id").agg(money(F.sum(charge)).alias("charged"))
    paid = payments_once(cat, "customer_id", "amount").where("customer_id is not null").groupBy("customer_id").agg(money(F.sum("amount")).alias("paid"))
    known = cat.table("renter").select("customer_id").join(charged, "customer_id", "left").join(paid, "customer_id", "left").fillna(0, ["charged", "paid"])
    return known.select("customer_id", money("charged").alias("charged"), money("paid").alias("paid"), money(F.col("charged") - F.col("paid")).alias("balance"))


CUSTOMER_BALANCES_SQL = f"""
WITH c AS (
  SELECT r.customer_id, sum(f.rental_rate + CASE WHEN r.return_date IS NULL THEN 0 ELSE
    least({MAX_LATE_FEE}, greatest(0, floor((epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * {MICROS_PER_DAY}) / {MICROS_PER_DAY}.0)))::DECIMAL(10,2) END) AS charged
  FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id GROUP BY 1),
p AS (SELECT customer_id, sum(amount) AS paid FROM ({PAYMENT_ONCE_SQL}) q GROUP BY 1)
SELECT n.customer_id, coalesce(charged, 0) AS charged, coalesce(paid, 0) AS paid, coalesce(charged, 0) - coalesce(paid, 0) AS balance
FROM renter n LEFT JOIN c ON c.customer_id = n.customer_id LEFT JOIN p ON p.customer_id = n.customer_id
"""


def household_members(renter: DataFrame) -> DataFrame:
    """``customer_id`` and ``household_id`` of every account: those that share an address or e-mail, over any number of steps.

    Accounts are linked with the smallest account of each shared value, not
    with each other, so a value that very many share adds one link for each.
    """
    email = F.lower(trim_unicode("email"))
    values = renter.select("customer_id", F.explode(F.array(F.concat(F.lit("address "), F.col("address_id").cast("string")), F.concat(F.lit("email "), F.when(email != "", email)))).alias("value"))
    values = values.where("value is not null").distinct()
    first = values.groupBy("value").agg(F.min("customer_id").alias("first"), F.count("*").alias("accounts")).where("accounts > 1").drop("accounts")
    links = values.join(first, "value").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    joined = connected_components(links).select(F.col("node").alias("customer_id"), "component")
    accounts = renter.select("customer_id").distinct()
    return accounts.join(joined, "customer_id", "left").select("customer_id", F.coalesce("component", "customer_id").alias("household_id"))


def customer_households(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """One row per household: its accounts, their rentals and what they paid.

    Publishes the table of accounts with their ``household_id``, too.
    """
    cat = catalog(spark, source)
    table = job_table(spark, "customer_households", source, out_root)
    members = snapshots.read_version(spark, table, snapshots.publish(spark, table, household_members(cat.table("renter", "email").select("customer_id", "address_id", "email"))))
    rentals = rentals_now(cat, "customer_id").groupBy("customer_id").agg(F.count("*").alias("rentals"))
    paid = payments_once(cat, "customer_id", "amount").groupBy("customer_id").agg(money(F.sum("amount")).alias("paid"))
    known = members.join(rentals, "customer_id", "left").join(paid, "customer_id", "left")
    return known.groupBy("household_id").agg(
        F.sort_array(F.collect_list("customer_id")).alias("accounts"), F.coalesce(F.sum("rentals"), F.lit(0)).cast("bigint").alias("rentals"),
        money(F.coalesce(F.sum("paid"), F.lit(0))).alias("paid"))


QUERIES = {
    "loose_payment_matching": (loose_payment_matching, LOOSE_PAYMENT_MATCHING_SQL),
    "customer_balances": (customer_balances, CUSTOMER_BALANCES_SQL),
}
