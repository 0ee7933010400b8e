"""Each report step and variant against plain SQL on DuckDB, on clean and odd data."""

from __future__ import annotations

import pytest
from conftest import assert_same_bag, data_dir, duck

from reelstats.plans import steps, variants
from reelstats.sources.tables import Catalog

CASES = [
    (steps.stored_film_links, steps.STORED_FILM_LINKS_SQL),
    (steps.film_category_names, steps.FILM_CATEGORY_NAMES_SQL),
    (steps.category_film_links, steps.CATEGORY_FILM_LINKS_SQL),
    (steps.renters_in_a_cities, steps.RENTERS_IN_A_CITIES_SQL),
    (steps.renters_in_hyphen_cities, steps.RENTERS_IN_HYPHEN_CITIES_SQL),
    (steps.renters_in_pattern_cities, steps.RENTERS_IN_PATTERN_CITIES_SQL),
    (steps.renters_by_city_pattern, steps.RENTERS_BY_CITY_PATTERN_SQL),
    (steps.rental_copies, steps.RENTAL_COPIES_SQL),
    (steps.category_links_named, steps.CATEGORY_LINKS_NAMED_SQL),
    (steps.films_without_copies, steps.FILMS_WITHOUT_COPIES_SQL),
    (steps.rentals_per_copy, steps.RENTALS_PER_COPY_SQL),
    (steps.rentals_per_customer_store, steps.RENTALS_PER_CUSTOMER_STORE_SQL),
    (steps.category_name_counts, steps.CATEGORY_NAME_COUNTS_SQL),
    (steps.payments_per_rental_id, steps.PAYMENTS_PER_RENTAL_ID_SQL),
    (steps.hours_per_customer_film, steps.HOURS_PER_CUSTOMER_FILM_SQL),
    (steps.films_by_rentals, steps.FILMS_BY_RENTALS_SQL),
    (steps.titles_ascending, steps.TITLES_ASCENDING_SQL),
    (steps.top_films_by_rentals, steps.TOP_FILMS_BY_RENTALS_SQL),
    (steps.loan_micros, steps.LOAN_MICROS_SQL),
    (steps.loan_seconds, steps.LOAN_SECONDS_SQL),
    (steps.loan_hours, steps.LOAN_HOURS_SQL),
    (variants.rental_hours, variants.RENTAL_HOURS_SQL),
    (variants.rentals_per_film, variants.RENTALS_PER_FILM_SQL),
    (variants.revenue_per_film, variants.REVENUE_PER_FILM_SQL),
    (variants.city_customer_activity, variants.CITY_CUSTOMER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_step_matches_sql(spark, folder, fn, sql):
    cat = Catalog(spark, data_dir(folder))
    assert_same_bag(fn(spark, cat), duck(data_dir(folder)), sql)


def test_sorted_steps_keep_order(spark):
    cat = Catalog(spark, data_dir("sf0.01"))
    films = steps.films_by_rentals(spark, cat).collect()
    keys = [(-r.rentals, r.film_id) for r in films]
    assert keys == sorted(keys)
    titles = [(r.title, r.film_id) for r in steps.titles_ascending(spark, cat).collect()]
    assert titles == sorted(titles)
    city = variants.city_customer_activity(spark, cat).collect()
    assert [(-r.inactive_customers, r.city_id) for r in city] == sorted((-r.inactive_customers, r.city_id) for r in city)
