"""Stock planning: when films were sold out, where copies belong, and when a copy had paid for itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import elapsed_micros, money
from reelstats.operators.sweep import running_sum
from reelstats.operators.versions import current_rentals
from reelstats.plans.facts import CURRENT_RENTAL_SQL, PAYMENT_ONCE_SQL, payments_once, rentals_now
from reelstats.sources.output import write_once
from reelstats.sources.tables import Catalog, catalog


# Rental rows for each task that sorts loans: this bounds its memory at any size of the feed.
RENTALS_PER_TASK = 500_000


def level_changes(events: DataFrame, keys: list[str], level: Column, tasks: int) -> DataFrame:
    """The moments (``at``) at which a running total of ``delta`` per key reaches ``level`` (``change`` 1) or leaves it (-1).

    Steps of one moment count together, so periods that touch are one. Each
    key's steps are spread over ``tasks`` by month.
    """
    dealt = events.withColumn("month", F.trunc("at", "month")).repartition(tasks, *keys, "month")
    steps = dealt.groupBy(*keys, "month", "at").agg(F.sum("delta").alias("delta")).where("delta != 0")
    known = running_sum(steps, keys, "month", [F.col("at")], "delta", "total", tasks)
    reached = lambda total: (total >= level).cast("int")
    return known.withColumn("change", reached(F.col("total")) - reached(F.col("total") - F.col("delta"))).where("change != 0")


def film_stockouts(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """How often, and for how many hours, all copies of a film at a store were on loan at once.

    Loans of a copy are first merged into the times it was away; these are
    then counted per film and store. An open loan lasts until the last moment
    known from any rental. The number of tasks follows from the rental rows.
    """
    cat = catalog(spark, source)
    rental = cat.table("rental", "rental_id", "last_update", "inventory_id", "rental_date", "return_date")
    tasks = rental.count() // RENTALS_PER_TASK + 1
    states = rental.select("rental_id", "last_update", "inventory_id", "rental_date", "return_date").repartition(tasks, "rental_id")
    loans = write_once(current_rentals(states).select("inventory_id", "rental_date", "return_date"), "loans")
    last = loans.agg(F.greatest(F.max("rental_date"), F.max("return_date")).alias("last"))
    known = loans.where("inventory_id is not null").crossJoin(F.broadcast(last)).withColumn("end", F.coalesce("return_date", "last")).where("end > rental_date")  # last: one row
    ends = F.explode(F.array(F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("delta")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("delta"))))
    away = level_changes(known.select("inventory_id", ends.alias("step")).select("inventory_id", "step.*"), ["inventory_id"], F.lit(1), tasks)
    place = ["film_id", "store_id"]
    stock = cat.table("inventory").select("inventory_id", *place).where("film_id is not null and store_id is not null")
    copies = stock.groupBy(*place).agg(F.count("*").alias("copies"))
    out = away.select("inventory_id", "at", F.col("change").alias("delta")).repartition(tasks, "inventory_id").join(stock.join(copies, place), "inventory_id")
    changes = level_changes(out, [*place, "copies"], F.col("copies"), tasks)
    micros = elapsed_micros(F.lit("1970-01-01").cast("timestamp_ntz"), "at").cast("decimal(20,0)")
    told = changes.groupBy(*place, "copies").agg(F.count_if(F.col("change") == 1).alias("stockouts"), F.sum(-F.col("change") * micros).alias("micros"))
    return told.select(*place, "copies", "stockouts", (F.col("micros").cast("double") / 1e6 / 3600).alias("hours"))


FILM_STOCKOUTS_SQL = f"""
WITH r AS ({CURRENT_RENTAL_SQL}),
l AS (SELECT i.film_id, i.store_id, r.inventory_id, r.rental_date AS s,
             coalesce(r.return_date, (SELECT greatest(max(rental_date), max(return_date)) FROM r)) AS e
      FROM r JOIN inventory i ON i.inventory_id = r.inventory_id WHERE i.film_id IS NOT NULL AND i.store_id IS NOT NULL),
v AS (SELECT * FROM l WHERE e > s),
n AS (SELECT film_id, store_id, count(*) AS copies FROM inventory WHERE film_id IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT DISTINCT film_id, store_id, moment FROM (SELECT film_id, store_id, s AS moment FROM v UNION ALL SELECT film_id, store_id, e FROM v)),
g AS (SELECT *, lead(moment) OVER (PARTITION BY film_id, store_id ORDER BY moment) AS until FROM t),
o AS (SELECT g.film_id, g.store_id, g.moment, g.until, count(DISTINCT v.inventory_id) AS away
      FROM g LEFT JOIN v ON v.film_id = g.film_id AND v.store_id = g.store_id AND v.s <= g.moment AND v.e > g.moment GROUP BY ALL),
f AS (SELECT o.*, n.copies, o.away = n.copies AS gone, lag(o.away = n.copies) OVER (PARTITION BY o.film_id, o.store_id ORDER BY o.moment) AS before
      FROM o JOIN n ON n.film_id = o.film_id AND n.store_id = o.store_id)
SELECT film_id, store_id, copies, count(*) FILTER (WHERE before IS NOT TRUE) AS stockouts, sum(epoch_us(until) - epoch_us(moment)) / 3.6e9 AS hours
FROM f WHERE gone GROUP BY ALL
"""


def share_out(places: DataFrame) -> DataFrame:
    """``target_copies`` for rows of (film_id, store_id, copies, demand): a film's copies shared by demand.

    Each store gets its exact share rounded down; what is left goes one each
    to the largest remainders, compared as whole numbers, ties to the smaller
    store. Without any demand, copies stay where they are.
    """
    film = Window.partitionBy("film_id")  # one row for each store
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    known = places.withColumn("all_copies", F.sum("copies").over(film)).withColumn("all_demand", F.sum("demand").over(film))
    product = exact("all_copies") * exact("demand")
    shared = known.where("all_demand > 0").withColumn("rest", (product % exact("all_demand")).cast("bigint")).withColumn("whole", ((product - F.col("rest")) / exact("all_demand")).cast("bigint"))
    shared = shared.withColumn("left", F.col("all_copies") - F.sum("whole").over(film)).withColumn("nth", F.row_number().over(film.orderBy(F.desc("rest"), "store_id")))
    columns = ["film_id", "store_id", "copies"]
    return shared.select(*columns, (F.col("whole") + (F.col("nth") <= F.col("left")).cast("int")).alias("target_copies")).unionByName(
        known.where("all_demand = 0").select(*columns, F.col("copies").alias("target_copies")))


def stock_transfer_plan(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Copies of each film that every store holds, and should hold by where the film's renters are at home."""
    cat = catalog(spark, source)
    stock = cat.table("inventory").select("inventory_id", "film_id", "store_id").where("film_id is not null")
    homes = cat.table("renter", "store_id").select("customer_id", "store_id").where("store_id is not null")
    rented = rentals_now(cat, "inventory_id", "customer_id").where("inventory_id is not null and customer_id is not null")
    per_customer = rented.join(stock.drop("store_id"), "inventory_id").groupBy("film_id", "customer_id").agg(F.count("*").alias("demand"))
    demand = per_customer.join(homes, "customer_id").groupBy("film_id", "store_id").agg(F.sum("demand").alias("demand"))
    held = stock.groupBy("film_id", "store_id").agg(F.count("*").alias("copies"))
    places = held.withColumn("demand", F.lit(0)).unionByName(demand.withColumn("copies", F.lit(0))).groupBy("film_id", "store_id").agg(F.sum("copies").alias("copies"), F.sum("demand").alias("demand"))
    return share_out(places).where("copies > 0 or target_copies > 0")


STOCK_TRANSFER_PLAN_SQL = f"""
WITH d AS (SELECT i.film_id, n.store_id, count(*) AS demand FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON i.inventory_id = r.inventory_id
           JOIN renter n ON n.customer_id = r.customer_id WHERE i.film_id IS NOT NULL AND n.store_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT film_id, store_id, count(*) AS copies FROM inventory WHERE film_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT coalesce(c.film_id, d.film_id) AS film_id, coalesce(c.store_id, d.store_id) AS store_id, coalesce(copies, 0) AS copies, coalesce(demand, 0) AS demand
      FROM c FULL JOIN d ON c.film_id = d.film_id AND c.store_id = d.store_id),
t AS (SELECT *, sum(copies) OVER (PARTITION BY film_id)::BIGINT AS m, sum(demand) OVER (PARTITION BY film_id)::BIGINT AS total FROM b),
q AS (SELECT *, m * demand // total AS low, m * demand % total AS rest FROM t WHERE total > 0),
x AS (SELECT *, m - sum(low) OVER (PARTITION BY film_id) AS over, row_number() OVER (PARTITION BY film_id ORDER BY rest DESC, store_id) AS nth FROM q)
SELECT * FROM (SELECT film_id, store_id, copies, low + (nth <= over)::INT AS target_copies FROM x
               UNION ALL SELECT film_id, store_id, copies, copies FROM t WHERE total = 0) WHERE copies > 0 OR target_copies > 0
"""


def copy_payback(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """For each copy: what it has earned, and when that first covered the film's replacement cost.

    A later refund doesn't undo the moment. Totals run per copy and day, so a
    copy with very many payments is spread over tasks.
    """
    cat = catalog(spark, source)
    costs = cat.table("film", "replacement_cost").select("film_id", "replacement_cost")
    copies = cat.table("inventory").select("inventory_id", "film_id").join(costs, "film_id")
    lent = rentals_now(cat, "inventory_id").where("inventory_id is not null")
    paid = payments_once(cat, "payment_id", "rental_id", "amount", "payment_date").where("rental_id is not null")
    earned = paid.join(lent, "rental_id").join(copies, "inventory_id").withColumn("day", F.coalesce(F.to_date("payment_date"), F.lit("0001-01-01").cast("date")))
    through = running_sum(earned.withColumn("amount", money("amount")), ["inventory_id"], "day", [F.asc_nulls_first("payment_date"), F.col("payment_id")], "amount", "income_so_far")
    covered = F.when(F.col("income_so_far") >= F.col("replacement_cost"), F.struct("payment_date", "payment_id"))
    income = through.groupBy("inventory_id").agg(money(F.sum("amount")).alias("income"), F.min(covered).alias("first"))
    return copies.join(income, "inventory_id", "left").select("inventory_id", "film_id", money(F.coalesce("income", F.lit(0))).alias("income"), F.col("first.payment_date").alias("paid_back_at"))


COPY_PAYBACK_SQL = f"""
WITH p AS (SELECT r.inventory_id, q.payment_id, q.payment_date, q.amount,
                  sum(q.amount) OVER (PARTITION BY r.inventory_id ORDER BY q.payment_date, q.payment_id ROWS UNBOUNDED PRECEDING) AS through
           FROM ({PAYMENT_ONCE_SQL}) q JOIN ({CURRENT_RENTAL_SQL}) r ON r.rental_id = q.rental_id)
SELECT i.inventory_id, i.film_id, coalesce((SELECT sum(amount) FROM p WHERE p.inventory_id = i.inventory_id), 0) AS income,
       (SELECT min(payment_date) FROM p WHERE p.inventory_id = i.inventory_id AND p.through >= f.replacement_cost) AS paid_back_at
FROM inventory i JOIN film f ON f.film_id = i.film_id
"""


QUERIES = {
    "film_stockouts": (film_stockouts, FILM_STOCKOUTS_SQL),
    "stock_transfer_plan": (stock_transfer_plan, STOCK_TRANSFER_PLAN_SQL),
    "copy_payback": (copy_payback, COPY_PAYBACK_SQL),
}
