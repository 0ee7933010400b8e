"""Customer and store activity: lifetime value, gaps between rentals, RFM scores, cohorts, daily volume.

All measures count each rental once in its latest saved state and each
payment once. Customer 1, the shared walk-in account, is an ordinary
customer here, but it is also the hot key: it may hold a large share of all
rentals. So nothing below puts one customer's rentals in one task:

* per-customer sums are plain grouped aggregates (partial aggregation runs
  before the shuffle, so the hot key arrives as one partial row per task);
* the previous rental of each rental is found per (customer, day), with one
  summary row per customer and day carrying the last rental of earlier days
  (:func:`reelstats.operators.sweep.previous_row`);
* RFM scores rank distinct measure values, not customers, with a
  range-partitioned cumulative count, and the ranks are joined back;
* customer segments cluster one pre-aggregated row per customer with
  MLlib's distributed k-means.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import SECONDS_PER_DAY, elapsed_hours, elapsed_micros, elapsed_seconds, floor_div, money, month_start
from reelstats.operators.sweep import previous_row, total_before
from reelstats.plans.facts import CURRENT_RENTAL_SQL, PAYMENT_ONCE_SQL, payments_once, rentals_now
from reelstats.sources.tables import Catalog, catalog

RFM_BANDS = 5


def customer_lifetime_value(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Per renter row: current rentals, total paid (0.00 if nothing), first and last rental date."""
    cat = catalog(spark, source)
    rentals = (
        rentals_now(cat, "customer_id", "rental_date")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
             F.max("rental_date").alias("last_rental"))
    )
    paid = (
        payments_once(cat, "customer_id", "amount")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(money(F.col("amount"))).alias("paid"))
    )
    return (
        cat.table("renter").select("customer_id")
        .join(rentals, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
            money(F.coalesce("paid", F.lit(0))).alias("paid"),
            "first_rental",
            "last_rental",
        )
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH r AS (SELECT customer_id, count(*) AS n, min(rental_date) AS f, max(rental_date) AS l
           FROM ({CURRENT_RENTAL_SQL}) x GROUP BY customer_id),
     p AS (SELECT customer_id, sum(amount) AS paid FROM ({PAYMENT_ONCE_SQL}) y GROUP BY customer_id)
SELECT c.customer_id, CAST(coalesce(r.n, 0) AS BIGINT) AS rentals,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid, r.f AS first_rental, r.l AS last_rental
FROM renter c LEFT JOIN r ON r.customer_id = c.customer_id LEFT JOIN p ON p.customer_id = c.customer_id
"""


def customer_rental_gaps(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Each current rental with the same customer's previous rental and the whole seconds since it.

    Per customer, rentals are ordered by rental_date, then rental_id.
    """
    cat = catalog(spark, source)
    rentals = (
        rentals_now(cat, "customer_id", "rental_date")
        .where(F.col("customer_id").isNotNull())
        .withColumn("day", F.to_date("rental_date"))
    )
    prev = previous_row(rentals, ["customer_id"], "day", ["rental_date", "rental_id"], ["rental_date", "rental_id"])
    gap = F.floor(elapsed_micros(F.col("prev_rental_date"), F.col("rental_date")) / F.lit(1_000_000)).cast("bigint")
    return prev.select("rental_id", "customer_id", "rental_date", "prev_rental_id", gap.alias("gap_seconds"))


CUSTOMER_RENTAL_GAPS_SQL = f"""
WITH r AS (
  SELECT rental_id, customer_id, rental_date,
         lag(rental_id) OVER w AS prev_rental_id, lag(rental_date) OVER w AS prev_date
  FROM ({CURRENT_RENTAL_SQL}) x WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id))
SELECT rental_id, customer_id, rental_date, prev_rental_id,
       CAST(floor(date_diff('microsecond', prev_date, rental_date) / 1000000.0) AS BIGINT) AS gap_seconds
FROM r
"""


def _band_scores(measures: DataFrame, customers: F.Column) -> DataFrame:
    """r_score, f_score and m_score = 1 + floor(bands * c / N), c = customers strictly worse.

    Customers are counted per distinct value of each measure, the three
    measures stacked in one table with recency negated, so that for all
    three a smaller value is worse. One range-partitioned cumulative count
    over that table gives every value its number of customers with a
    strictly smaller one; no task holds all the values.
    """
    worse_first = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    stacked = reduce(DataFrame.unionByName, [
        measures.select(F.lit(score).alias("_score"), value.cast("decimal(38,2)").alias("_value"))
        for score, value in worse_first.items()
    ])
    per_value = stacked.groupBy("_score", "_value").agg(F.count(F.lit(1)).alias("_n"))
    scores = total_before(per_value, "_value", "_n", "_worse", keys=["_score"]).select(
        "_score", "_value", (F.lit(1) + F.floor(F.lit(RFM_BANDS) * F.col("_worse") / customers)).cast("int").alias("_s"))
    out = measures
    for score, value in worse_first.items():
        mine = scores.where(F.col("_score") == score).select(F.col("_value"), F.col("_s").alias(score))
        out = out.join(mine, value.cast("decimal(38,2)") == F.col("_value")).drop("_value")
    return out


def customer_rfm_segments(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Recency, frequency and money scores (1 to 5) for customers with current rentals.

    recency_days = whole days from the customer's last rental to the latest
    rental date overall; frequency = current rentals; monetary = payments
    by the customer. A score is 1 + floor(5c/N), c counting customers with a
    strictly worse measure; equal measures share a score.
    """
    cat = catalog(spark, source)
    # One pass over current rentals; the NULL-customer group only feeds as_of.
    grouped = rentals_now(cat, "customer_id", "rental_date").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.max("rental_date").alias("_last"))
    as_of = grouped.agg(F.max("_last")).scalar()
    per_customer = grouped.where(F.col("customer_id").isNotNull())
    paid = (
        payments_once(cat, "customer_id", "amount")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(money(F.col("amount"))).alias("_paid"))
    )
    measures = per_customer.join(paid, "customer_id", "left").select(
        "customer_id",
        floor_div(elapsed_micros(F.col("_last"), as_of), SECONDS_PER_DAY * 1_000_000).alias("recency_days"),
        "frequency",
        money(F.coalesce("_paid", F.lit(0))).alias("monetary"),
    )
    customers = per_customer.agg(F.count(F.lit(1))).scalar()
    scored = _band_scores(measures, customers)
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH cur AS ({CURRENT_RENTAL_SQL}),
m AS (
  SELECT c.customer_id,
         CAST(floor(date_diff('microsecond', max(c.rental_date), (SELECT max(rental_date) FROM cur)) / 86400000000.0)
              AS BIGINT) AS recency_days,
         count(*) AS frequency,
         CAST(coalesce((SELECT sum(p.amount) FROM ({PAYMENT_ONCE_SQL}) p WHERE p.customer_id = c.customer_id), 0)
              AS DECIMAL(38,2)) AS monetary
  FROM cur c WHERE c.customer_id IS NOT NULL GROUP BY c.customer_id),
n AS (SELECT count(*) AS n FROM m)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5.0 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5.0 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5.0 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM m, n
"""


def cohort_retention(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Customers by month of first rental, and how many of them rent in each later month.

    month_offset counts calendar months from the cohort month (0 is the
    cohort month itself); only months in which some member rented appear.
    """
    cat = catalog(spark, source)
    active = (
        rentals_now(cat, "customer_id", "rental_date")
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("rental_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", offset.cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(sizes, "cohort_month")
    )


COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month
           FROM ({CURRENT_RENTAL_SQL}) x WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
         AS month_offset,
       count(*) AS customers, s.cohort_size
FROM a JOIN c USING (customer_id) JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 4
"""


def customers_per_country(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Per country: renter accounts living there, how many are active, and distinct cities."""
    cat = catalog(spark, source)
    living = (
        cat.table("renter").select("address_id", "active")
        .join(cat.table("address").select("address_id", "city_id"), "address_id")
        .join(cat.table("city").select("city_id", "country_id", "country"), "city_id")
    )
    return living.groupBy("country_id", "country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("active") == 1, True)).alias("active_customers"),
        F.countDistinct("city_id").alias("cities"),
    )


CUSTOMERS_PER_COUNTRY_SQL = """
SELECT ci.country_id, ci.country, count(*) AS customers,
       count(*) FILTER (WHERE r.active = 1) AS active_customers, count(DISTINCT ci.city_id) AS cities
FROM renter r JOIN address a ON r.address_id = a.address_id JOIN city ci ON a.city_id = ci.city_id
GROUP BY ci.country_id, ci.country
"""


def _store_rentals(cat: Catalog) -> DataFrame:
    """Current rentals with a known copy: store_id, customer_id, rental_day."""
    inv = cat.table("inventory").select("inventory_id", "store_id")
    return (
        rentals_now(cat, "inventory_id", "customer_id", "rental_date")
        .where(F.col("inventory_id").isNotNull())
        .join(inv, "inventory_id")
        .select("store_id", "customer_id", F.to_date("rental_date").alias("rental_day"))
    )


def rentals_per_store_day(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Current rentals and distinct renting customers per store and calendar day."""
    cat = catalog(spark, source)
    return _store_rentals(cat).groupBy("store_id", "rental_day").agg(
        F.count(F.lit(1)).alias("rentals"), F.countDistinct("customer_id").alias("customers"))


RENTALS_PER_STORE_DAY_SQL = f"""
SELECT i.store_id, CAST(r.rental_date AS DATE) AS rental_day, count(*) AS rentals,
       count(DISTINCT r.customer_id) AS customers
FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2
"""


def rolling_7day_rentals_by_store(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Per store and day with rentals: rentals that day and over the seven calendar days ending that day."""
    cat = catalog(spark, source)
    daily = _store_rentals(cat).groupBy("store_id", "rental_day").agg(F.count(F.lit(1)).alias("rentals"))
    day_number = F.unix_date("rental_day")
    week = Window.partitionBy("store_id").orderBy(day_number).rangeBetween(-6, 0)
    return daily.withColumn("rentals_7d", F.sum("rentals").over(week).cast("bigint"))


ROLLING_7DAY_RENTALS_BY_STORE_SQL = f"""
WITH d AS (SELECT i.store_id, CAST(r.rental_date AS DATE) AS rental_day, count(*) AS rentals
           FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1, 2)
SELECT store_id, rental_day, rentals,
       CAST(sum(rentals) OVER (PARTITION BY store_id ORDER BY rental_day
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rentals_7d
FROM d
"""


QUERIES = {
    "customer_lifetime_value": (customer_lifetime_value, CUSTOMER_LIFETIME_VALUE_SQL),
    "customer_rental_gaps": (customer_rental_gaps, CUSTOMER_RENTAL_GAPS_SQL),
    "customer_rfm_segments": (customer_rfm_segments, CUSTOMER_RFM_SEGMENTS_SQL),
    "cohort_retention": (cohort_retention, COHORT_RETENTION_SQL),
    "customers_per_country": (customers_per_country, CUSTOMERS_PER_COUNTRY_SQL),
    "rentals_per_store_day": (rentals_per_store_day, RENTALS_PER_STORE_DAY_SQL),
    "rolling_7day_rentals_by_store": (rolling_7day_rentals_by_store, ROLLING_7DAY_RENTALS_BY_STORE_SQL),
}


DEFAULT_FORECAST_DAYS = 28
DEFAULT_HISTORY_WEEKS = 8


def daily_store_rentals(cat: Catalog) -> DataFrame:
    """Current rentals per store and calendar day, with 0 on days without rentals.

    Each store's calendar runs from its first to its last rental day; the
    days are generated per store (one row per store and day), not collected.
    """
    daily = _store_rentals(cat).groupBy("store_id", "rental_day").agg(F.count(F.lit(1)).alias("rentals"))
    calendar = daily.groupBy("store_id").agg(F.min("rental_day").alias("_first"), F.max("rental_day").alias("_last"))
    days = calendar.select("store_id", F.explode(F.sequence("_first", "_last")).alias("rental_day"))
    return days.join(daily, ["store_id", "rental_day"], "left").select(
        "store_id", "rental_day", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"))


def forecast_from_history(
    daily: DataFrame, as_of: F.Column, days: int = DEFAULT_FORECAST_DAYS, weeks: int = DEFAULT_HISTORY_WEEKS
) -> DataFrame:
    """Seasonal-naive forecast: for each store and each of the ``days`` days after ``as_of``,
    the mean rentals on the same weekday over the ``weeks`` weeks ending at ``as_of``.

    ``daily`` holds store_id, rental_day, rentals. Days without rentals count
    as 0, from the store's first day to ``as_of``. A store too new to have seen
    a weekday gets its mean over all its days there, with 0 ``basis_days``.
    """
    opened = daily.groupBy("store_id").agg(F.min("rental_day").alias("_first"))
    window = opened.select("store_id", F.explode(F.sequence(F.greatest("_first", F.date_sub(as_of, 7 * weeks - 1)), as_of)).alias("rental_day"))
    history = window.join(daily, ["store_id", "rental_day"], "left").select(
        "store_id", "rental_day", F.coalesce("rentals", F.lit(0)).alias("rentals"))
    profile = history.groupBy("store_id", F.dayofweek("rental_day").alias("_weekday")).agg(
        F.avg("rentals").alias("_mean"), F.count(F.lit(1)).alias("_days"))
    overall = history.groupBy("store_id").agg(F.avg("rentals").alias("_overall"))
    horizon = overall.withColumn("forecast_day", F.explode(F.sequence(F.date_add(as_of, 1), F.date_add(as_of, days)))).withColumn(
        "_weekday", F.dayofweek("forecast_day"))
    return horizon.join(profile, ["store_id", "_weekday"], "left").select(
        "store_id", "forecast_day", F.coalesce("_mean", "_overall").alias("rentals_forecast"), F.coalesce("_days", F.lit(0)).cast("bigint").alias("basis_days"))


def rental_demand_forecast(
    spark: SparkSession, source: str | Catalog, days: int = DEFAULT_FORECAST_DAYS, weeks: int = DEFAULT_HISTORY_WEEKS
) -> DataFrame:
    """Daily rentals per store for the ``days`` days after the last rental day, from the last ``weeks`` weeks.

    Each future day gets the store's mean rentals on the same weekday over
    the history window (days without rentals count as 0), with the number
    of history days the mean is taken over.
    """
    cat = catalog(spark, source)
    daily = daily_store_rentals(cat)
    as_of = daily.agg(F.max("rental_day")).scalar()
    return forecast_from_history(daily, as_of, days, weeks)


DEFAULT_SEGMENTS = 4
SEGMENT_SEED = 7
SEGMENT_FEATURES = ["rentals", "paid", "avg_loan_hours", "recency_days"]


def customer_behaviour(cat: Catalog) -> DataFrame:
    """Per renter with current rentals: rentals, total paid, mean hours of returned loans, days since last rental."""
    rentals = rentals_now(cat, "customer_id", "rental_date", "return_date")
    as_of = rentals.agg(F.max("rental_date")).scalar()
    hours = F.when(F.col("return_date") >= F.col("rental_date"), elapsed_hours("rental_date", "return_date"))
    per_customer = (
        rentals.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rentals"), F.avg(hours).alias("avg_loan_hours"),
             F.max("rental_date").alias("_last"))
    )
    paid = (
        payments_once(cat, "customer_id", "amount").where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    )
    return (
        per_customer.join(cat.table("renter").select("customer_id"), "customer_id", "left_semi")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            F.col("rentals").cast("double").alias("rentals"),
            F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("paid"),
            F.coalesce("avg_loan_hours", F.lit(0.0)).alias("avg_loan_hours"),
            (elapsed_seconds(F.col("_last"), F.lit(as_of)) / F.lit(float(SECONDS_PER_DAY))).alias("recency_days"),
        )
    )


def customer_segments(spark: SparkSession, source: str | Catalog, k: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Cluster renters with current rentals into ``k`` segments by rentals, money, loan length and recency.

    The four measures are standardised (zero mean, unit deviation) and
    clustered with Spark MLlib's k-means (k-means|| initialisation, fixed
    seed), which runs distributed. Returns each customer's segment, its
    distance to the segment centre in standard units, and the raw measures.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    if k < 2:
        raise ValueError("k must be at least 2")
    cat = catalog(spark, source)
    behaviour = customer_behaviour(cat)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEGMENT_SEED, featuresCol="_features", predictionCol="segment"),
    ])
    model = pipeline.fit(behaviour)
    centres = model.stages[-1].clusterCenters()
    centre_table = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                         "segment int, _centre array<double>")
    scored = model.transform(behaviour).withColumn("_f", vector_to_array("_features"))
    distance = F.sqrt(F.aggregate(
        F.zip_with("_f", "_centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    # k rows of centres: the broadcast is bounded by the number of segments.
    return scored.join(F.broadcast(centre_table), "segment").select(
        "customer_id", F.col("segment").cast("int"), distance.alias("distance"), *SEGMENT_FEATURES)
