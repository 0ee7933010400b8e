"""The reports on a tiny hand-built rental world whose answers were worked out by hand.

Every row below is made up for the test. It pins down the rules that are easy
to get wrong: namesakes merge, a NULL category name counts 0, split payments
add, a film in two categories counts in both, duplicate titles stay, ties at
any rank are kept, hours are rounded per rental before summing, and city
patterns are case-sensitive.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelstats.plans import reports, variants
from reelstats.sources.tables import Catalog

START = dt.datetime(2020, 1, 1)
STAMP = dt.datetime(2020, 2, 1)


@pytest.fixture(scope="module")
def world(spark):
    films = [(1, "ALPHA"), (2, "BRAVO"), (3, "CHARLIE"), (4, "DELTA"), (5, "DELTA"), (6, "ECHO")]
    # (rental_id, inventory_id, customer_id, minutes until return or None while open)
    loans = [(1, 1, 1, 150), (2, 3, 1, 90), (3, 2, 2, 600), (4, 4, 3, None), (5, 3, 4, 420), (6, 1, 3, 20)]
    frames = {
        "film": spark.createDataFrame(films, "film_id bigint, title string"),
        "category": spark.createDataFrame(
            [(1, "Children"), (2, "Drama"), (3, "Empty"), (4, None)], "category_id bigint, name string"),
        "film_category": spark.createDataFrame(
            [(1, 1), (2, 1), (3, 1), (4, 1), (1, 2), (5, 2), (6, 4), (99, 2)], "film_id bigint, category_id bigint"),
        "actor": spark.createDataFrame(
            [(1, "ANN", "LEE"), (2, "ANN", "LEE"), (3, "BOB", "RAY"), (4, "CY", "FOX"), (5, "DI", "ORR"),
             (6, "ED", "POE"), (7, "FAY", "KIM")], "actor_id bigint, first_name string, last_name string"),
        "film_actor": spark.createDataFrame(
            [(1, 1), (1, 2), (2, 1), (2, 3), (3, 1), (3, 2), (3, 3), (4, 2), (4, 3), (4, 4), (5, 1), (5, 4),
             (6, 4), (7, 3), (7, 5)], "actor_id bigint, film_id bigint"),
        "inventory": spark.createDataFrame(
            [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 3, 2), (5, None, 1), (6, 6, 1)],
            "inventory_id bigint, film_id bigint, store_id bigint"),
        "rental": spark.createDataFrame(
            [(r, i, c, START, None if m is None else START + dt.timedelta(minutes=m), STAMP) for r, i, c, m in loans],
            "rental_id bigint, inventory_id bigint, customer_id bigint, rental_date timestamp_ntz, "
            "return_date timestamp_ntz, last_update timestamp_ntz"),
        "payment": spark.createDataFrame(
            [(1, 1, Decimal("2.99")), (2, 1, Decimal("1.00")), (3, 2, Decimal("4.99")), (4, 3, Decimal("0.99")),
             (5, 5, Decimal("5.99")), (6, None, Decimal("9.99"))], "payment_id bigint, rental_id bigint, amount decimal(5,2)"),
        "renter": spark.createDataFrame(
            [(1, 1, 1), (2, 2, 1), (3, 3, 0), (4, 4, 1), (5, 1, 0)], "customer_id bigint, address_id bigint, active int"),
        "store": spark.createDataFrame([(1, 2), (2, 3)], "store_id bigint, address_id bigint"),
        "address": spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4)], "address_id bigint, city_id bigint"),
        "city": spark.createDataFrame(
            [(1, "alba", 1, "X"), (2, "Aden", 1, "X"), (3, "Port-Sud", 2, "Y"), (4, "al-Ain", 2, "Y")],
            "city_id bigint, city string, country_id bigint, country string"),
    }
    return Catalog(spark, frames=frames)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_films_per_category(spark, world):
    assert rows(reports.films_per_category(spark, world)) == [("Children", 4), ("Drama", 2), (None, 0)]


def test_top_actors_by_rentals(spark, world):
    assert rows(reports.top_actors_by_rentals(spark, world)) == [
        ("ANN", "LEE", 9), ("BOB", "RAY", 6), ("CY", "FOX", 3), ("DI", "ORR", 3), ("FAY", "KIM", 1)]


def test_revenue_per_category(spark, world):
    assert rows(reports.revenue_per_category(spark, world)) == [
        ("Children", Decimal("15.96")), ("Drama", Decimal("4.98"))]


def test_films_not_in_inventory(spark, world):
    assert rows(reports.films_not_in_inventory(spark, world)) == [("DELTA",), ("DELTA",)]


def test_top_category_actors_keeps_ties_at_any_rank(spark, world):
    got = sorted(rows(reports.top_category_actors(spark, world)))
    assert got == sorted([("ANN", "LEE", 4), ("BOB", "RAY", 3), ("BOB", "RAY", 3), ("CY", "FOX", 3),
                          ("CY", "FOX", 3), ("ED", "POE", 1), ("FAY", "KIM", 1)])


def test_store_city_activity(spark, world):
    assert rows(reports.store_city_activity(spark, world)) == [
        ("Aden", "X", 0, 1), ("Port-Sud", "Y", 0, 1), ("Aden", "X", 1, 3), ("Port-Sud", "Y", 1, 1)]


def test_category_city_hours_rounds_half_away_from_zero(spark, world):
    assert rows(reports.category_city_hours(spark, world)) == [
        ("Children", "al-Ain", 7), ("Children", "alba", 5), ("Drama", "alba", 3)]


def test_category_city_hours_half_even(spark, world):
    assert rows(reports.category_city_hours(spark, world, half_even=True)) == [
        ("Children", "al-Ain", 7), ("Children", "alba", 4), ("Drama", "alba", 2)]


def test_ranked_variants(spark, world):
    assert rows(variants.top_revenue_category(spark, world)) == [("Children", Decimal("15.96"))]
    ranked = rows(variants.top_category_actors_ranked(spark, world))
    assert ranked == [("ANN", "LEE", 4, 1), ("BOB", "RAY", 3, 2), ("CY", "FOX", 3, 2)]
    assert sorted(rows(variants.tied_film_counts(spark, world))) == [(1, 2), (3, 2)]
    best = sorted(rows(variants.top_category_per_city_pattern(spark, world)))
    assert best == [("%-%", "Children", 7), ("a%", "Children", 12)]
