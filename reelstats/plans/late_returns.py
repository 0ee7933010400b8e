"""How likely recent rentals are to come back late, learned from earlier ones."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans.facts import rentals_now
from reelstats.plans.suite import job_table
from reelstats.sources import snapshots
from reelstats.sources.output import write_once
from reelstats.sources.tables import Catalog, catalog

FORECAST_DAYS = 90
#: What is known of a rental when it begins, as text.
FEATURES = ["days_allowed", "rating", "store", "weekday"]


def started_loans(cat: Catalog) -> DataFrame:
    """Current rentals of known films: when they began and ended, whether late (NULL if open), and their features."""
    films = cat.table("film", "rental_duration", "rating").select("film_id", "rental_duration", "rating")
    copies = cat.table("inventory").select("inventory_id", "film_id", "store_id").join(films, "film_id")
    loans = rentals_now(cat, "inventory_id", "rental_date", "return_date").where("inventory_id is not null").join(copies, "inventory_id")
    due = F.col("rental_date") + F.make_dt_interval(F.col("rental_duration"))
    features = {"days_allowed": F.col("rental_duration"), "rating": F.upper("rating"), "store": F.col("store_id"), "weekday": F.dayofweek("rental_date")}
    late = F.when(F.col("return_date").isNotNull(), F.coalesce(F.col("return_date") > due, F.lit(False)))
    return loans.select("rental_id", "rental_date", "return_date", late.alias("late"), *(F.coalesce(c.cast("string"), F.lit("none")).alias(name) for name, c in features.items()))


def learn_and_score(learned_from: DataFrame, asked: DataFrame) -> tuple[DataFrame, float]:
    """``asked`` with ``p_late``, and the share of late rentals among those learned from.

    Rentals with equal features are counted together first, so the fit sees
    one weighted row for each combination and outcome, however many there are.
    """
    counts = write_once(learned_from.groupBy(*FEATURES, F.col("late").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight")), "late-counts")
    seen = {r.label: r.weight for r in counts.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
    share = seen.get(1.0, 0.0) / sum(seen.values()) if seen else 0.5
    if len(seen) < 2:
        return asked.withColumn("p_late", F.lit(float(share))), share
    numbered, flags = [f"{name}_nth" for name in FEATURES], [f"{name}_flags" for name in FEATURES]
    steps = [StringIndexer(inputCols=FEATURES, outputCols=numbered, handleInvalid="keep"), OneHotEncoder(inputCols=numbered, outputCols=flags),
             VectorAssembler(inputCols=flags, outputCol="features"), LogisticRegression(weightCol="weight", regParam=1e-4)]
    scored = Pipeline(stages=steps).fit(counts).transform(asked)
    return scored.withColumn("p_late", vector_to_array("probability")[1]).select(*asked.columns, "p_late"), share


def forecast_error(forecast: DataFrame, share: float) -> DataFrame:
    """Over returned rentals: their number, the mean squared error of ``p_late``, and that of always answering ``share``."""
    error = lambda answer: F.avg((answer - F.col("late").cast("int")) ** 2)
    return forecast.where("late is not null").agg(F.count("*").alias("rentals"), error(F.col("p_late")).alias("error"), error(F.lit(share)).alias("constant_error"))


def late_return_forecast(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """For each rental begun in the last 90 days: whether it was late (NULL if open) and how likely that was at its start.

    Only rentals begun and returned before these days are learned from. The
    forecast is published with its error beside that of a constant answer;
    ``latest_error`` reads it.
    """
    loans = write_once(started_loans(catalog(spark, source)), "started-loans")
    cutoff = loans.select((F.max("rental_date") - F.make_dt_interval(F.lit(FORECAST_DAYS))).cast("string")).first()[0]
    before = lambda column: F.col(column) < F.lit(cutoff).cast("timestamp_ntz")
    forecast, share = learn_and_score(loans.where(before("rental_date") & before("return_date")), loans.where(~before("rental_date")))
    forecast = write_once(forecast.select("rental_id", "late", "p_late"), "late-forecast")
    table = job_table(spark, "late_return_forecast", source, out_root)
    version = snapshots.publish_parts(spark, table, {"forecast": forecast, "error": forecast_error(forecast, share)})
    return snapshots.read_part(spark, table, version, "forecast")


def latest_error(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame | None:
    """The error of the newest forecast over this source, or None before the first."""
    return snapshots.read_latest_part(spark, job_table(spark, "late_return_forecast", source, out_root), "error")
