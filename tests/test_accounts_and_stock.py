"""Account, stock and forecast jobs against plain Python on made-up rows, with one key that holds most of them."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from conftest import assert_same_bag, data_dir, duck
from pyspark.sql import functions as F

from reelstats.plans import accounts, late_returns, rental_facts, stock
from reelstats.sources.tables import Catalog

T0, HOUR, DAY = dt.datetime(2024, 3, 1), dt.timedelta(hours=1), dt.timedelta(days=1)
RENTAL = "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, return_date timestamp_ntz, staff_id long, last_update timestamp_ntz"
PAYMENT = "payment_id long, customer_id long, staff_id long, rental_id long, amount decimal(5,2), payment_date timestamp_ntz"


def made(spark, seed):
    """Loans on whole hours, so that many touch, overlap or tie; a third of them of customer 1 and copy 1."""
    pick = random.Random(seed)
    rentals = []
    for k in range(400):
        start = T0 + pick.randrange(300) * HOUR
        end = None if pick.random() < 0.02 else start + pick.randrange(-1, 30) * HOUR
        rentals.append((k, start, pick.choice([1, 1, 2, 3, 4, 5, 6, None]), pick.choice([1, 1, 2, 3, None]), end, 1, start))
    payments = [(k, pick.choice([1, 1, 2, 3, None]), 1, pick.choice([None, None, pick.randrange(400)]), Decimal(pick.choice([3, 5, -2])), T0 + pick.randrange(400) * HOUR) for k in range(300)]
    stored = {"rental": spark.createDataFrame(rentals + rentals[:50], RENTAL), "payment": spark.createDataFrame(payments + payments[:50], PAYMENT)}
    return rentals, payments, stored


@pytest.mark.parametrize("seed", [1, 2])
def test_loose_payments_find_the_last_ended_rental(spark, seed):
    rentals, payments, stored = made(spark, seed)
    named = {p[3] for p in payments}
    wanted = {}
    for p in payments:
        if p[3] is None:
            ended = [(max(r[1], r[4] or r[1]), -r[0]) for r in rentals if r[3] is not None and r[3] == p[1] and r[0] not in named]
            last = max((e for e in ended if e[0] <= p[5]), default=None)
            wanted[p[0]] = last and -last[1]
    assert {r.payment_id: r.rental_id for r in accounts.loose_payment_matching(spark, Catalog(spark, frames=stored)).collect()} == wanted


@pytest.mark.parametrize("seed", [3, 4])
def test_stockouts_by_the_hour(spark, seed):
    rentals, _, stored = made(spark, seed)
    film = {1: 1, 2: 1, 3: 2, 4: 2, 5: 2, 6: 3}
    stored["inventory"] = spark.createDataFrame([(copy, f, 1) for copy, f in film.items()] + [(7, None, 1)], "inventory_id long, film_id long, store_id long")
    last = max(max(r[1], r[4] or r[1]) for r in rentals)
    away = {c: set() for c in film}
    for r in rentals:
        at = r[1]
        while r[2] and at < (r[4] or last):
            away[r[2]].add(at)
            at += HOUR
    wanted = {}
    for f in set(film.values()):
        copies = [away[c] for c in film if film[c] == f]
        out = set.intersection(*copies)
        if out:
            wanted[f] = (len(copies), sum(at - HOUR not in out for at in out), len(out))
    assert {r.film_id: (r.copies, r.stockouts, r.hours) for r in stock.film_stockouts(spark, Catalog(spark, frames=stored)).collect()} == wanted


def test_stockouts_take_more_tasks_for_more_rentals(spark, monkeypatch):
    _, _, stored = made(spark, 5)
    stored["inventory"] = spark.createDataFrame([(copy, copy, 1) for copy in range(1, 7)], "inventory_id long, film_id long, store_id long")
    find = lambda: stock.film_stockouts(spark, Catalog(spark, frames=stored))
    in_one = sorted(find().collect())
    monkeypatch.setattr(stock, "RENTALS_PER_TASK", 40)
    spread = find()
    assert sorted(spread.collect()) == in_one and in_one
    assert ", 12), REPARTITION_BY_NUM" in spread._jdf.queryExecution().executedPlan().toString()  # 450 rental rows


def test_copies_are_shared_by_exact_remainders(spark):
    big = 3_000_000_000_001  # remainders that differ by one in a trillion
    rows = [(1, 1, 5, 1), (1, 2, 0, 1), (1, 3, 0, 1), (2, 1, 1, big), (2, 2, 0, big + 1), (3, 1, 4, 0), (4, 9, 0, 7)]
    found = stock.share_out(spark.createDataFrame(rows, "film_id long, store_id long, copies long, demand long")).collect()
    assert {(r.film_id, r.store_id): r.target_copies for r in found} == {(1, 1): 2, (1, 2): 2, (1, 3): 1, (2, 1): 0, (2, 2): 1, (3, 1): 4, (4, 9): 0}


def test_a_refund_does_not_undo_the_payback(spark):
    pay = lambda k, amount, hours: (k, 1, 1, 1, Decimal(amount), T0 + hours * HOUR)
    stored = {"rental": spark.createDataFrame([(1, T0, 1, 1, None, 1, T0)], RENTAL), "inventory": spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "inventory_id long, film_id long, store_id long"),
              "film": spark.createDataFrame([(1, "A", 10)], "film_id long, title string, replacement_cost int"),
              "payment": spark.createDataFrame([pay(1, 6, 1), pay(2, 4, 50), pay(3, 4, 50), pay(4, -9, 51), pay(4, -9, 51)], PAYMENT)}
    found = {r.inventory_id: (r.income, r.paid_back_at) for r in stock.copy_payback(spark, Catalog(spark, frames=stored)).collect()}
    assert found == {1: (5, T0 + 50 * HOUR), 2: (0, None)}


def test_households_chain_and_share_frequent_values(spark):
    chain = [(k, k // 2, f" User{(k + 1) // 2}@x.org\t" if k % 4 else f"user{(k + 1) // 2}@X.org") for k in range(100, 160)]
    crowd = [(k, 7777, None) for k in range(1000, 1400)]
    alone = [(1, None, ""), (2, None, "  "), (3, None, None), (4, 9000, "a@b")]
    renters = spark.createDataFrame(chain + crowd + alone, "customer_id long, address_id long, email string")
    found = {}
    for r in accounts.household_members(renters).collect():
        found.setdefault(r.household_id, set()).add(r.customer_id)
    assert found == {100: set(range(100, 160)), 1000: set(range(1000, 1400)), 1: {1}, 2: {2}, 3: {3}, 4: {4}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_households_add_up(spark, folder):
    out, con = tempfile.mkdtemp(prefix="households-"), duck(data_dir(folder))
    found = accounts.customer_households(spark, data_dir(folder), out).collect()
    ids = sorted(i for r in found for i in r.accounts)
    assert ids == [i for i, in con.execute("SELECT DISTINCT customer_id FROM renter ORDER BY 1").fetchall()]
    assert all(r.household_id == r.accounts[0] and r.accounts == sorted(r.accounts) for r in found)
    rentals, paid = con.execute("""SELECT (SELECT count(DISTINCT rental_id) FROM rental r WHERE last_update = (SELECT max(last_update) FROM rental x WHERE x.rental_id = r.rental_id)
        AND customer_id IN (SELECT customer_id FROM renter)), (SELECT sum(amount) FROM (SELECT DISTINCT * FROM payment) WHERE customer_id IN (SELECT customer_id FROM renter))""").fetchone()
    assert (sum(r.rentals for r in found), sum(r.paid for r in found)) == (rentals, paid)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_table_matches_sql_and_building_again_changes_nothing(spark, folder):
    out = tempfile.mkdtemp(prefix="facts-")
    for _ in range(2):
        assert_same_bag(rental_facts.rental_fact_build(spark, data_dir(folder), out), duck(data_dir(folder)), rental_facts.RENTAL_FACT_BUILD_SQL)


def test_forecast_uses_nothing_learned_later_and_beats_a_constant(spark):
    out, folder = tempfile.mkdtemp(prefix="forecast-"), data_dir("sf0.1")
    cat = Catalog(spark, folder)
    found = late_returns.late_return_forecast(spark, folder, out)
    error = late_returns.latest_error(spark, folder, out).first()
    assert error.rentals >= 5000 and error.error < error.constant_error
    recent = found.select("rental_id").distinct().withColumn("recent", F.lit(True))
    moved = cat.table("rental").join(recent, "rental_id", "left").withColumn("return_date", F.when(F.col("recent"), F.col("rental_date") + F.make_dt_interval(F.lit(40))).otherwise(F.col("return_date")))
    changed = late_returns.late_return_forecast(spark, cat.with_table("rental", moved.drop("recent")), out)
    both = found.join(changed.select("rental_id", F.col("p_late").alias("p")), "rental_id")
    assert both.count() == found.count() and both.where("abs(p_late - p) > 1e-9 or p_late is null or p_late not between 0 and 1").count() == 0


def test_forecast_without_earlier_rentals(spark):
    columns = "rental_id long, rental_date timestamp_ntz, return_date timestamp_ntz, late boolean, days_allowed string, rating string, store string, weekday string"
    rows = spark.createDataFrame([(1, T0, None, None, "3", "G", "1", "2")], columns)
    assert [r.p_late for r in late_returns.learn_and_score(rows.limit(0), rows)[0].collect()] == [0.5]
