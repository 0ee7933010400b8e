"""The order of the seven reports' rows, and their plans."""

from __future__ import annotations

from conftest import data_dir

from reelstats.plans import reports
from reelstats.sources.tables import Catalog

def _values(df, col):
    return [r[col] for r in df.collect()]


def test_sorted_reports_keep_order(spark):
    cat = Catalog(spark, data_dir("sf0.01"))
    counts = _values(reports.films_per_category(spark, cat), "count_df")
    assert counts == sorted(counts, reverse=True)
    amounts = _values(reports.revenue_per_category(spark, cat), "film_amount")
    assert amounts == sorted(amounts, reverse=True)
    titles = _values(reports.films_not_in_inventory(spark, cat), "title")
    assert titles == sorted(titles)
    hours = _values(reports.category_city_hours(spark, cat), "sum_hours")
    assert hours == sorted(hours, reverse=True) and all(h > 0 for h in hours)
    top = reports.top_actors_by_rentals(spark, cat).collect()
    assert len(top) <= 10
    keys = [(-r.rent_quantity, r.first_name or "", r.last_name or "") for r in top]
    assert keys == sorted(keys)


def test_store_city_activity_order_nulls_last(spark):
    rows = reports.store_city_activity(spark, Catalog(spark, data_dir("odd"))).collect()
    big = "\U0010ffff"
    keys = [
        (r.active is None, r.active or 0, r.country is None, r.country or big, r.city is None, r.city or big)
        for r in rows
    ]
    assert keys == sorted(keys)


def test_top_actor_plan_is_top_k(spark):
    plan = reports.top_actors_by_rentals(spark, Catalog(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
