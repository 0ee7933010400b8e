"""Approximate measures checked against exact values within the promised bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import assert_same_bag, data_dir, duck

from reelstats.plans import sketches

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_renters_within_five_percent(spark, folder):
    exact = dict(duck(data_dir(folder)).execute(sketches.DISTINCT_RENTERS_PER_FILM_SQL).fetchall())
    got = {r.film_id: r.renters for r in sketches.approx_distinct_renters_per_film(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for film, n in exact.items():
        assert abs(got[film] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_hour_quantiles_within_rank_bound(spark, folder):
    hours = defaultdict(list)
    for name, h in duck(data_dir(folder)).execute(sketches.CATEGORY_LOAN_HOURS_SQL).fetchall():
        hours[name].append(h)
    rows = sketches.rental_hours_quantiles_by_category(spark, data_dir(folder)).collect()
    assert {r.name for r in rows} == set(hours)
    for r in rows:
        values = sorted(hours[r.name])
        n = len(values)
        assert r.rentals == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_films_exact(spark, folder):
    assert_same_bag(sketches.approx_top_films(spark, data_dir(folder)), duck(data_dir(folder)),
                    sketches.APPROX_TOP_FILMS_SQL)
