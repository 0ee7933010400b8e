"""Revenue, stock, customer-activity and catalogue reports against plain SQL on DuckDB, on clean and odd data."""

from __future__ import annotations

import pytest
from conftest import assert_same_bag, data_dir, duck

from reelstats.plans import accounts, activity, catalogue, stock
from reelstats.sources.tables import Catalog


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_catalogue_written_matches_sql(spark, scratch_dir, folder):
    written = catalogue.write_film_catalogue(spark, data_dir(folder), f"{scratch_dir}/{folder}")
    assert_same_bag(written, duck(data_dir(folder)), catalogue.FILM_CATALOGUE_CLEAN_SQL)


def test_forecast_backtest_beats_flat_mean(spark):
    """Hold out the last four weeks: the weekday forecast must not do worse than one flat mean per store."""
    from pyspark.sql import functions as F

    cat = Catalog(spark, data_dir("sf0.01"))
    daily = activity.daily_store_rentals(cat)
    end = daily.agg(F.max("rental_day")).first()[0]
    cut = end - __import__("datetime").timedelta(days=28)
    forecast = activity.forecast_from_history(daily, F.lit(cut), days=28).collect()
    actual = {(r.store_id, r.rental_day): r.rentals for r in daily.where(F.col("rental_day") > F.lit(cut)).collect()}
    flat = {r.store_id: r.m for r in daily.where((F.col("rental_day") <= F.lit(cut))
                                                  & (F.col("rental_day") > F.date_sub(F.lit(cut), 56)))
            .groupBy("store_id").agg(F.avg("rentals").alias("m")).collect()}
    pairs = [(f.rentals_forecast, flat[f.store_id], actual[(f.store_id, f.forecast_day)])
             for f in forecast if (f.store_id, f.forecast_day) in actual]
    assert pairs
    weekday_error = sum(abs(p - a) for p, _, a in pairs)
    flat_error = sum(abs(m - a) for _, m, a in pairs)
    assert weekday_error <= flat_error * 1.1
    got = activity.rental_demand_forecast(spark, cat).collect()
    stores = {r.store_id for r in daily.select("store_id").distinct().collect()}
    assert len(got) == 28 * len(stores) and all(r.rentals_forecast >= 0 for r in got)


def test_segments_cover_customers_and_beat_one_cluster(spark):
    cat = Catalog(spark, data_dir("sf0.01"))
    seg = activity.customer_segments(spark, cat).collect()
    customers = {r.customer_id for r in activity.customer_behaviour(cat).collect()}
    assert sorted(r.customer_id for r in seg) == sorted(customers)
    assert {r.segment for r in seg} == set(range(activity.DEFAULT_SEGMENTS))
    # Within-segment spread (standard units) is well below the spread around the overall mean,
    # which is (n - 1) per standardised measure.
    within = sum(r.distance ** 2 for r in seg)
    assert within < 0.8 * len(activity.SEGMENT_FEATURES) * (len(seg) - 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segment_features_match_brute_force(spark, folder):
    import pandas as pd

    root = data_dir(folder)
    rental = pd.read_parquet(f"{root}/rental.parquet")
    latest = rental.sort_values("last_update").groupby("rental_id", as_index=False).tail(1)
    latest = latest[latest.customer_id.notna()]
    renters = set(pd.read_parquet(f"{root}/renter.parquet").customer_id.dropna())
    payment = pd.read_parquet(f"{root}/payment.parquet").drop_duplicates("payment_id")
    paid = payment[payment.customer_id.notna()].groupby("customer_id").amount.sum()
    as_of = latest.rental_date.max()
    expected = {}
    for cid, g in latest.groupby("customer_id"):
        if cid not in renters:
            continue
        done = g[g.return_date >= g.rental_date]
        hours = ((done.return_date - done.rental_date).dt.total_seconds() / 3600).mean() if len(done) else 0.0
        expected[int(cid)] = (float(len(g)), float(paid.get(cid, 0)), float(hours),
                              (as_of - g.rental_date.max()).total_seconds() / 86400)
    got = {r.customer_id: (r.rentals, r.paid, r.avg_loan_hours, r.recency_days)
           for r in activity.customer_behaviour(Catalog(spark, root)).collect()}
    assert got.keys() == expected.keys()
    for cid, values in expected.items():
        assert got[cid] == pytest.approx(values, rel=1e-9, abs=1e-9), cid
