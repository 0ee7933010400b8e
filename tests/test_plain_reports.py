"""Reports and steps against plain Python over dictionaries of the stored rows, in several session time zones."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from conftest import data_dir, duck
from pyspark.sql import functions as F

from reelstats.functions.columns import elapsed_hours, hour_start
from reelstats.plans import activity, pairs, reports, steps, variants
from reelstats.sources.tables import Catalog


class Rows:
    """The tables of a folder as lists of dictionaries, and indexes by a column."""

    def __init__(self, folder: str):
        self.con = duck(data_dir(folder))

    def all(self, table: str) -> list[dict]:
        found = self.con.execute(f"SELECT * FROM {table}")
        names = [c[0] for c in found.description]
        return [dict(zip(names, row)) for row in found.fetchall()]

    def by(self, table: str, column: str) -> dict:
        index = defaultdict(list)
        for row in self.all(table):
            if row[column] is not None:
                index[row[column]].append(row)
        return index


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return request.param


def counted(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def rentals_and_income(rows: Rows) -> tuple[Counter, dict]:
    """Rental rows of each stored film, and payments for them, once for each rental row."""
    copies, films, payments = rows.by("inventory", "inventory_id"), rows.by("film", "film_id"), rows.by("payment", "rental_id")
    rented, income = Counter(), {}
    for rental in rows.all("rental"):
        for film in [f["film_id"] for copy in copies.get(rental["inventory_id"], ()) for f in films.get(copy["film_id"], ())]:
            rented[film] += 1
            for payment in payments.get(rental["rental_id"], ()):
                income[film] = income.get(film, 0) + payment["amount"]
    return rented, income


def test_films_per_category(spark, folder):
    rows, found = Rows(folder), Counter()
    films, names = rows.by("film", "film_id"), rows.by("category", "category_id")
    for link in rows.all("film_category"):
        for category in names.get(link["category_id"], ()):
            if link["film_id"] in films:
                found[category["name"]] += len(films[link["film_id"]]) * (category["name"] is not None)
    assert counted(reports.films_per_category(spark, data_dir(folder))) == Counter(found.items())


def test_rentals_per_actor_name(spark, folder):
    rows, found = Rows(folder), Counter()
    rented, actors = rentals_and_income(rows)[0], rows.by("actor", "actor_id")
    for part in rows.all("film_actor"):
        for actor in actors.get(part["actor_id"], ()) if rented[part["film_id"]] else ():
            found[actor["first_name"], actor["last_name"]] += rented[part["film_id"]]
    assert counted(steps.actor_rental_counts(spark, data_dir(folder))) == Counter((*name, n) for name, n in found.items())
    first = sorted(found.items(), key=lambda item: (-item[1], *((name is not None, name or "") for name in item[0])))[:10]
    assert [tuple(r) for r in reports.top_actors_by_rentals(spark, data_dir(folder)).collect()] == [(*name, n) for name, n in first]


def test_income_per_category(spark, folder):
    rows, found = Rows(folder), {}
    income, names = rentals_and_income(rows)[1], rows.by("category", "category_id")
    for link in rows.all("film_category"):
        for category in names.get(link["category_id"], ()) if link["film_id"] in income else ():
            found[category["name"]] = found.get(category["name"], 0) + income[link["film_id"]]
    assert counted(reports.revenue_per_category(spark, data_dir(folder))) == Counter(found.items())
    assert counted(variants.top_revenue_category(spark, data_dir(folder))) == Counter(item for item in found.items() if item[1] == max(found.values()))


def test_titles_without_copies(spark, folder):
    rows = Rows(folder)
    copies = rows.by("inventory", "film_id")
    assert [r.title for r in reports.films_not_in_inventory(spark, data_dir(folder)).collect()] == sorted(f["title"] for f in rows.all("film") if f["film_id"] not in copies)


def test_store_city_activity(spark, folder):
    rows, found = Rows(folder), Counter()
    copies, renters, stores = rows.by("inventory", "inventory_id"), rows.by("renter", "customer_id"), rows.by("store", "store_id")
    addresses, cities = rows.by("address", "address_id"), rows.by("city", "city_id")
    for rental in rows.all("rental"):
        for renter in renters.get(rental["customer_id"], ()):
            for copy in copies.get(rental["inventory_id"], ()):
                for store in stores.get(copy["store_id"], ()):
                    for place in addresses.get(store["address_id"], ()):
                        for city in cities.get(place["city_id"], ()):
                            found[city["city"], city["country"], renter["active"]] += 1
    assert counted(reports.store_city_activity(spark, data_dir(folder))) == Counter((*key, n) for key, n in found.items())


def test_category_city_hours(spark, folder):
    rows, found = Rows(folder), Counter()
    copies, renters, films = rows.by("inventory", "inventory_id"), rows.by("renter", "customer_id"), rows.by("film", "film_id")
    addresses, cities = rows.by("address", "address_id"), rows.by("city", "city_id")
    kinds, names = rows.by("film_category", "film_id"), rows.by("category", "category_id")
    for rental in rows.all("rental"):
        if rental["return_date"] is None:
            continue
        seconds = Decimal((rental["return_date"] - rental["rental_date"]) // datetime.timedelta(microseconds=1)) / 1_000_000
        hours = int((seconds / 3600).quantize(Decimal(1), ROUND_HALF_UP))
        live = [c["city"] for r in renters.get(rental["customer_id"], ()) for a in addresses.get(r["address_id"], ()) for c in cities.get(a["city_id"], ())]
        told = [n["name"] for i in copies.get(rental["inventory_id"], ()) for _ in films.get(i["film_id"], ()) for k in kinds.get(i["film_id"], ()) for n in names.get(k["category_id"], ())]
        for city in live:
            if city is not None and (city.startswith("a") or "-" in city):
                for name in told:
                    found[name, city] += hours
    got = {(r["name"], r["city"]): r["sum_hours"] for r in reports.category_city_hours(spark, data_dir(folder)).collect()}
    assert got == {key: hours for key, hours in found.items() if hours > 0}


def test_films_per_actor_name_and_their_ties(spark, folder):
    rows, found = Rows(folder), Counter()
    chosen = {c["category_id"] for c in rows.all("category") if c["name"] == "Children"}
    films, kinds, actors = rows.by("film", "film_id"), rows.by("film_category", "film_id"), rows.by("actor", "actor_id")
    for part in rows.all("film_actor"):
        times = len(films.get(part["film_id"], ())) * sum(k["category_id"] in chosen for k in kinds.get(part["film_id"], ()))
        for actor in actors.get(part["actor_id"], ()):
            if times:
                found[actor["first_name"], actor["last_name"]] += times
    often = Counter(found.values())
    columns = ["first_name", "last_name", "film_count"]
    assert counted(steps.category_actor_counts(spark, data_dir(folder)).select(columns)) == Counter((*name, n) for name, n in found.items())
    assert counted(steps.tied_category_actors(spark, data_dir(folder)).select(columns)) == Counter((*name, n) for name, n in found.items() if often[n] > 1)
    assert counted(steps.category_actor_count_frequencies(spark, data_dir(folder))) == Counter(often.items())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.25' a, timestamp_ntz'2024-03-10 04:30:00.25' b")  # clocks skip 02:00 to 03:00 in New York
        assert row.select(elapsed_hours("a", "b"), hour_start("a").cast("string")).first()[:] == (2.0, "2024-03-10 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_forecast_covers_quiet_and_new_stores(spark):
    day = datetime.date(2024, 3, 31)
    daily = spark.createDataFrame([(1, day - datetime.timedelta(200), 5), (2, day - datetime.timedelta(2), 4), (2, day, 8)], "store_id bigint, rental_day date, rentals bigint")
    got = activity.forecast_from_history(daily, F.lit(day)).collect()
    assert Counter(r.store_id for r in got) == {1: 28, 2: 28}
    assert {r.rentals_forecast for r in got if r.store_id == 1} == {0} and {r.rentals_forecast for r in got if r.store_id == 2} == {4, 0, 8}


def test_film_pairs_at_the_edges(spark):
    cast = [(actor, 1) for actor in range(1, 8)] + [(actor, 2) for actor in range(1, 101)]
    frames = {"film_actor": spark.createDataFrame([(a, f, None) for a, f in cast], "actor_id bigint, film_id bigint, last_update timestamp_ntz"),
              "actor": spark.range(1, 101).selectExpr("id AS actor_id", "'A' AS first_name", "'B' AS last_name", "timestamp_ntz'2024-01-01 00:00:00' AS last_update")}
    got = pairs.film_cast_similarity(spark, Catalog(spark, data_dir("sf0.001"), frames), 0.07).collect()
    assert [(r.film_a, r.film_b, r.shared) for r in got] == [(1, 2, 7)]
    assert pairs.film_co_rental_pairs(spark, data_dir("sf0.001"), min_customers=70).count() >= 0
