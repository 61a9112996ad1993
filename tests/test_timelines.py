"""Items and the directory over time, on rows made up here and on the small tables."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from worklens.operators import directory_history as DH
from worklens.operators import timelines as TL
from worklens.plans import jobs

from oracle import normalized_rows


def _rows(df):
    return normalized_rows(df.collect())


def test_directory_grows_by_later_snapshots(spark, small_dir, scratch):
    snapshots = jobs.plant_directory_snapshots(spark, small_dir)
    times = sorted(r[0] for r in snapshots.select("taken_at").distinct().collect())
    DH.update_directory_history(snapshots.filter(F.col("taken_at") <= times[9]), scratch)
    grown = DH.update_directory_history(snapshots.filter(F.col("taken_at") > times[9]), scratch)
    whole = _rows(DH.validity_periods(DH.snapshot_entries(snapshots)))
    assert _rows(grown) == whole
    assert _rows(DH.update_directory_history(snapshots.filter(F.col("taken_at") == times[4]), scratch)) == whole


def test_directory_at_any_time_is_the_newest_snapshot(spark, small_dir):
    snapshots = jobs.plant_directory_snapshots(spark, small_dir)
    entries = DH.snapshot_entries(snapshots)
    history = DH.validity_periods(entries).cache()
    times = sorted(r[0] for r in snapshots.select("taken_at").distinct().collect())
    for number in random.Random(2).sample(range(len(times)), 3) + [len(times) - 1]:
        for moment in (times[number], times[number].replace(hour=23, minute=59)):
            copies = F.explode(F.sequence(F.lit(1), F.col("listings").cast("int")))
            newest = entries.filter(F.col("taken_at") == times[number]).withColumn("copy", copies).select(*DH.ENTRY_COLUMNS)
            assert _rows(DH.directory_at(history, moment)) == _rows(newest)


def test_times_meet_the_newest_mark(spark):
    times = spark.createDataFrame([(3,), (5,), (5,), (7,), (1,)], "at int")
    marks = spark.createDataFrame([(2,), (5,), (6,), (9,)], "mark int")
    assert _rows(DH.newest_before(times, marks, "at", "mark")) == normalized_rows([(1, None), (3, 2), (5, 5), (7, 6)])


def test_incidents_that_come_back_equal_all_pairs(spark):
    rng = random.Random(5)
    items = []
    for k in range(900):
        start = rng.choice([None, *[100 + rng.randrange(240) / 2] * 9])
        end = rng.choice([None, *[(start or 100) + rng.randrange(-20, 120) / 2] * 4])
        items.append((f"i{k}", rng.choice(["c1", "c1", "c2", None]), rng.choice(["1042", "1042.0", "7", "x"]), rng.choice(["Pricing", "Other"]),
                      rng.choice(["COMPLETED", "COMPLETED", "Completed", None]), start, end))
    found = TL.recurring_incidents(spark.createDataFrame(
        items, "id string, sold_to_party string, plant string, category string, object_type string, start_serial double, end_serial double"))
    expected = defaultdict(list)
    number = {"1042": 1042, "1042.0": 1042, "7": 7}
    for a in items:
        if a[1] and a[2] in number and a[4] == "COMPLETED" and a[6] is not None:
            days = [b[5] - a[6] for b in items if b[0] != a[0] and b[1] == a[1] and number.get(b[2]) == number[a[2]] and b[3] == a[3]
                    and b[5] is not None and 0 < b[5] - a[6] <= 30]
            expected[number[a[2]], a[3]].append(min(days, default=None))
    rows = []
    for (plant, category), days in expected.items():
        back = [d for d in days if d is not None]
        rows.append((plant, category, len(days), len(back), len(back) / len(days) * 100, sum(back) / len(back) if back else None))
    assert _rows(found) == normalized_rows(rows)
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()


def test_active_items_stay_near_the_exact_count(spark, small_dir, scratch):
    items = jobs.work_items(spark, small_dir)
    files = sorted(r[0] for r in items.select("source_file").distinct().collect())
    TL.store_summaries(items.filter(F.col("source_file") <= files[5]), scratch)
    # A later extract is added; one that is loaded again changes nothing.
    TL.store_summaries(items.filter((F.col("source_file") > files[5]) | (F.col("source_file") == files[2])), scratch)
    found = {(r.agent, r.day.toordinal()): r.active_items for r in TL.rolling_active_items(
        TL.stored_summaries(spark, scratch), "2024-02-01", "2025-03-31", 90).collect()}
    day_zero, active = 693594, defaultdict(set)
    for r in items.select("id", "agent", "start_serial", "end_serial").collect():
        for serial in (r.start_serial, r.end_serial):
            if r.id is not None and serial is not None and 1 <= serial <= 2958465:
                active[r.agent, int(serial) + day_zero].add(r.id)
    assert {agent for agent, _ in found} == {agent for agent, _ in active} and len(found) == 425 * len({agent for agent, _ in active})
    for (agent, day), estimate in found.items():
        exact = len(set().union(*(active.get((agent, d), ()) for d in range(day - 89, day + 1))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_empty_tables_give_no_rows(spark, small_dir):
    items = jobs.work_items(spark, small_dir).limit(0)
    snapshots, tasks = jobs.plant_directory_snapshots(spark, small_dir), jobs.task_categories(spark, small_dir)
    assert TL.monthly_development(items).isEmpty() and TL.state_transitions(items).isEmpty()
    assert TL.daily_backlog(items, "2024-01-01", "2024-01-31").isEmpty()
    assert DH.coordinator_restatement(items, snapshots, tasks).isEmpty()
    assert DH.validity_periods(DH.snapshot_entries(snapshots.limit(0))).isEmpty()
