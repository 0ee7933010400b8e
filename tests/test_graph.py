"""Pair reports against SQL, and the co-star graph algorithms against plain-Python versions."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest
from conftest import assert_same_bag, data_dir, duck

from reelstats.plans import graph, pairs
from reelstats.sources.tables import Catalog


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(pairs.QUERIES))
def test_pairs_match_sql(spark, folder, name):
    fn, sql = pairs.QUERIES[name]
    assert_same_bag(fn(spark, Catalog(spark, data_dir(folder))), duck(data_dir(folder)), sql)


def _graph(folder):
    con = duck(data_dir(folder))
    actors = sorted({r[0] for r in con.execute("SELECT actor_id FROM actor").fetchall()})
    links = con.execute(pairs.CAST_LINKS_SQL).fetchall()
    by_film = defaultdict(set)
    for actor, film in links:
        by_film[film].add(actor)
    nbrs = {a: set() for a in actors}
    for cast in by_film.values():
        for a in cast:
            nbrs[a] |= cast - {a}
    return actors, nbrs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_search(spark, scratch_dir, folder):
    actors, nbrs = _graph(folder)
    want = {}
    for a in actors:
        if a in want:
            continue
        seen, queue = {a}, deque([a])
        while queue:
            for b in nbrs[queue.popleft()]:
                if b not in seen:
                    seen.add(b)
                    queue.append(b)
        for b in seen:
            want[b] = min(seen)
    got = {r.actor_id: r.component for r in graph.actor_connected_components(spark, data_dir(folder), scratch_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_separation_matches_search(spark, scratch_dir, folder):
    actors, nbrs = _graph(folder)
    start = actors[0]
    want, queue = {start: 0}, deque([start])
    while queue:
        a = queue.popleft()
        for b in nbrs[a]:
            if b not in want:
                want[b] = want[a] + 1
                queue.append(b)
    got = {r.actor_id: r.degree for r in graph.actor_separation_degrees(spark, data_dir(folder), out_root=scratch_dir).collect()}
    assert got == want
    assert graph.actor_separation_degrees(spark, data_dir(folder), actor_id=-5, out_root=scratch_dir).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_matches_linear_solution(spark, scratch_dir, folder):
    actors, nbrs = _graph(folder)
    n = len(actors)
    index = {a: i for i, a in enumerate(actors)}
    d = graph.DAMPING
    # rank = (1-d)/N + d * (M rank + (isolated mass)/N), solved directly.
    m = np.zeros((n, n))
    for a in actors:
        if nbrs[a]:
            for b in nbrs[a]:
                m[index[b], index[a]] = 1.0 / len(nbrs[a])
        else:
            m[:, index[a]] = 1.0 / n
    want = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    got = {r.actor_id: r.rank for r in graph.actor_pagerank(spark, data_dir(folder), scratch_dir).collect()}
    assert set(got) == set(actors)
    for a in actors:
        assert abs(got[a] - want[index[a]]) <= 1e-6 * want[index[a]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


BASKETS_SQL = """
SELECT DISTINCT r.customer_id, i.film_id FROM ({current}) r
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE r.customer_id IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("min_customers", [3, 6, 50])
def test_frequent_sets_match_enumeration(spark, folder, min_customers):
    from itertools import combinations

    from reelstats.plans.facts import CURRENT_RENTAL_SQL

    baskets = defaultdict(set)
    for customer, film in duck(data_dir(folder)).execute(BASKETS_SQL.format(current=CURRENT_RENTAL_SQL)).fetchall():
        baskets[customer].add(film)
    counts = defaultdict(int)
    for films in baskets.values():
        for size in (1, 2, 3):
            for combo in combinations(sorted(films), size):
                counts[combo] += 1
    got = {tuple(r.films): r.customers for r in
           pairs.frequent_film_sets(spark, data_dir(folder), min_customers=min_customers).collect()}
    assert got == {k: v for k, v in counts.items() if v >= min_customers}


def test_frequent_sets_of_any_size(spark):
    """Rentals made up for the test: customer c rented film f unless c + f is a multiple of 4."""
    import datetime as dt
    from itertools import combinations

    from reelstats.sources.tables import Catalog

    films, at = range(1, 7), dt.datetime(2024, 1, 1)
    baskets = {c: [f for f in films if (c + f) % 4] for c in range(1, 11)}
    rentals = [(10 * c + f, at, f, c, at, 1, at) for c, own in baskets.items() for f in own]
    cat = Catalog(spark, frames={
        "film": spark.createDataFrame([(f, f"FILM {f}") for f in films], "film_id bigint, title string"),
        "inventory": spark.createDataFrame([(f, f, 1) for f in films], "inventory_id bigint, film_id bigint, store_id bigint"),
        "rental": spark.createDataFrame(rentals, "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
                                                 "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz"),
    })
    counts = defaultdict(int)
    for own in baskets.values():
        for size in range(1, 5):
            for combo in combinations(own, size):
                counts[combo] += 1
    got = {tuple(r.films): r.customers for r in pairs.frequent_film_sets(spark, cat, min_customers=2, max_size=4).collect()}
    assert got == {k: v for k, v in counts.items() if v >= 2}
    assert max(map(len, got)) > 3


def test_film_pairs_are_counted_in_more_tasks_when_there_are_more_pairs(spark, monkeypatch):
    folder = data_dir("sf0.001")
    want = {tuple(r) for r in pairs.film_co_rental_pairs(spark, folder).collect()}
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 500)
    split = pairs.film_co_rental_pairs(spark, folder)
    assert split.rdd.getNumPartitions() > 8  # the session's shuffle partitions
    assert {tuple(r) for r in split.collect()} == want


def test_film_sets_are_not_moved_between_tasks_to_be_counted(spark):
    lists = spark.createDataFrame([([1], 0, [2, 3], [0, 0]), ([1], 0, [2], [0]), ([2], 0, [3], [0])],
                                  "films array<bigint>, mask bigint, later array<bigint>, later_masks array<bigint>")
    counted = pairs._count_sets(lists, 3, 2)
    assert [(r.films, r.added, r.customers) for r in counted.collect()] == [([1], 2, 2)]
    plan = counted._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and plan.index("Generate") < plan.index("Exchange hashpartitioning")
