"""Load jobs: results against SQL on DuckDB, and re-run, ordering and split-batch behaviour."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import assert_same_bag, bag, data_dir, duck

from reelstats.operators.versions import RENTAL_COLUMNS
from reelstats.plans import loads
from reelstats.sources import snapshots

RENTAL_SCHEMA = ("rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
                 "return_date timestamp_ntz, staff_id long, last_update timestamp_ntz")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(loads.QUERIES))
def test_job_matches_sql(spark, folder, name):
    fn, sql = loads.QUERIES[name]
    out = tempfile.mkdtemp(prefix="reelstats-load-")
    if name in ("referential_integrity_check", "late_arrival_summary"):
        df = fn(spark, data_dir(folder))
    else:
        df = fn(spark, data_dir(folder), out)
    assert_same_bag(df, duck(data_dir(folder)), sql)


def test_jobs_are_safe_to_rerun(spark):
    out = tempfile.mkdtemp(prefix="reelstats-rerun-")
    folder = data_dir("odd")
    for name in ("rental_current_state", "rental_state_history", "rental_incremental_extract",
                 "payment_dedup_load", "rental_monthly_partitions", "rental_quarantine"):
        fn, sql = loads.QUERIES[name]
        first = bag(fn(spark, folder, out).collect())
        second = bag(fn(spark, folder, out).collect())
        assert first == second, name
        assert_same_bag(fn(spark, folder, out), duck(folder), sql)


def _rows(spark, rows):
    return spark.createDataFrame(rows, RENTAL_SCHEMA)


T0 = dt.datetime(2024, 3, 1, 10, 0)
DAY = dt.timedelta(days=1)


def test_current_state_ignores_arrival_order(spark):
    # Made-up versions of two rentals, delivered newest first.
    newer = _rows(spark, [(1, T0, 10, 5, T0 + DAY, 1, T0 + DAY), (2, T0, 11, 6, None, 1, T0)])
    older = _rows(spark, [(1, T0, 10, 5, None, 1, T0)])
    state = loads.merge_current_state(None, newer)
    state = loads.merge_current_state(state, older)
    state = loads.merge_current_state(state, older)
    got = {r.rental_id: r.return_date for r in state.collect()}
    assert got == {1: T0 + DAY, 2: None}


def test_history_closes_prior_versions_in_time_order(spark):
    late = _rows(spark, [(1, T0, 10, 5, None, 1, T0 + DAY)])
    early = _rows(spark, [(1, T0, 10, 5, None, 1, T0), (1, T0, 10, 5, T0 + 3 * DAY, 1, T0 + 3 * DAY)])
    history = loads.merge_history(None, late)
    history = loads.merge_history(history, early)
    history = loads.merge_history(history, early)
    got = sorted((r.valid_from, r.valid_to, r.is_current) for r in history.collect())
    assert got == [(T0, T0 + DAY, False), (T0 + DAY, T0 + 3 * DAY, False), (T0 + 3 * DAY, None, True)]


def test_incremental_extract_copies_each_row_once(spark):
    table = tempfile.mkdtemp(prefix="reelstats-extract-") + "/t"
    first = _rows(spark, [(1, T0, 10, 5, None, 1, T0), (1, T0, 10, 5, None, 1, T0)])
    grown = first.unionByName(_rows(spark, [(2, T0, 11, 6, None, 1, T0 + DAY)]))
    loads.extract_increment(spark, first, table)
    loads.extract_increment(spark, grown, table)
    landed = loads.extract_increment(spark, grown, table)
    assert bag(landed.select(*RENTAL_COLUMNS).collect()) == bag(grown.collect())


def test_incremental_extract_rerun_after_unlogged_run(spark):
    """A run whose rows were written but whose mark was not stored is invisible and redone."""
    table = tempfile.mkdtemp(prefix="reelstats-extract-") + "/t"
    rows = _rows(spark, [(1, T0, 10, 5, None, 1, T0)])
    loads.extract_increment(spark, rows, table)
    more = rows.unionByName(_rows(spark, [(2, T0, 11, 6, None, 1, T0 + DAY)]))
    # Simulate a stopped run: its rows land, its mark is never stored.
    more.where("rental_id = 2").write.mode("overwrite").parquet(f"{table}/landing/run=1")
    assert loads.landing_rows(spark, table).count() == 1
    landed = loads.extract_increment(spark, more, table)
    assert bag(landed.select(*RENTAL_COLUMNS).collect()) == bag(more.collect())


def test_snapshot_versions_are_published_in_order(spark):
    table = tempfile.mkdtemp(prefix="reelstats-snap-") + "/t"
    assert snapshots.read_latest(spark, table) is None
    assert snapshots.publish(spark, table, spark.range(3)) == 0
    assert snapshots.publish(spark, table, spark.range(5)) == 1
    assert snapshots.read_latest(spark, table).count() == 5


def test_monthly_partitions_keep_the_other_rentals_of_a_month(spark):
    path = tempfile.mkdtemp(prefix="reelstats-months-") + "/t"
    march = _rows(spark, [(1, T0, 10, 5, None, 1, T0), (2, T0, 10, 5, None, 1, T0)])
    april = _rows(spark, [(3, T0 + 40 * DAY, 10, 5, None, 1, T0 + 40 * DAY)])
    loads.write_monthly_rentals(spark, march.unionByName(april), path)
    loads.write_monthly_rentals(spark, _rows(spark, [(1, T0, 10, 5, T0 + DAY, 1, T0 + DAY)]), path)
    got = {(r.year, r.month): r.n for r in spark.read.parquet(path).groupBy("year", "month").count()
           .withColumnRenamed("count", "n").collect()}
    assert got == {(2024, 3): 2, (2024, 4): 1}


def test_a_month_whose_last_rental_moved_is_left_empty(spark):
    path = tempfile.mkdtemp(prefix="reelstats-moved-") + "/t"
    loads.write_monthly_rentals(spark, _rows(spark, [(1, T0, 10, 5, None, 1, T0), (2, T0 + 80 * DAY, 10, 5, None, 1, T0)]), path)
    for _ in range(2):
        loads.write_monthly_rentals(spark, _rows(spark, [(1, T0 + 40 * DAY, 10, 5, None, 1, T0 + DAY)]), path)
        held = spark.read.parquet(path).collect()
        assert sorted((r.year, r.month, r.rental_id) for r in held) == [(2024, 4, 1), (2024, 5, 2)]


def test_a_load_stopped_while_months_move_in_loses_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="reelstats-stopped-") + "/t"
    loads.write_monthly_rentals(spark, _rows(spark, [(1, T0, 10, 5, None, 1, T0), (2, T0, 10, 5, None, 1, T0)]), path)

    def stopped(*_):
        spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)  # the old month is gone, the new one isn't there yet
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(loads, "_move_in", stopped)
        with pytest.raises(KeyboardInterrupt):
            loads.write_monthly_rentals(spark, _rows(spark, [(3, T0, 10, 5, None, 1, T0)]), path)
    loads.write_monthly_rentals(spark, _rows(spark, [(4, T0, 10, 5, None, 1, T0)]), path)
    assert sorted(r.rental_id for r in loads.monthly_rentals(spark, path).collect()) == [1, 2, 3, 4]


def test_quarantine_reasons_in_order(spark):
    rental = _rows(spark, [
        (1, T0, None, None, None, 1, T0),  # NULL inventory wins over NULL customer
        (2, T0, 99, 5, None, 1, T0),
        (3, T0, 10, None, None, 1, T0),
        (4, T0, 10, 77, None, 1, T0),
        (5, T0, 10, 5, T0 - DAY, 1, T0),
        (6, T0, 10, 5, T0 + DAY, 1, T0),
    ])
    inventory = spark.createDataFrame([(10,)], "inventory_id long")
    renter = spark.createDataFrame([(5,)], "customer_id long")
    got = {r.rental_id: r.reason for r in loads.quarantine_rentals(rental, inventory, renter).collect()}
    assert got == {1: "null_inventory", 2: "unknown_inventory", 3: "null_customer", 4: "unknown_customer",
                   5: "return_before_rental", 6: None}


def test_profile_holds_one_column_at_a_time(spark):
    rows = spark.createDataFrame([(1, "a", []), (1, None, ["x"]), (2, "A", ["x"]), (None, "a", None)], "id long, name string, tags array<string>")
    found = loads.profile_table("t", rows)
    assert sorted(map(tuple, found.collect())) == [("t", "id", 4, 1, 2), ("t", "name", 4, 1, 2), ("t", "tags", 4, 1, 2)]
    assert sorted(map(tuple, loads.profile_table("t", rows.limit(0)).collect())) == [("t", c, 0, 0, 0) for c in ("id", "name", "tags")]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()  # which repeats each row for every column
