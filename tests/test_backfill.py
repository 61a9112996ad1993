"""Reports of many inputs at once, and the comparison of two periods."""

from pyspark.sql import functions as F

from worklens.operators import prepare as P
from worklens.operators import reports as R
from worklens.operators.report_changes import report_changes
from worklens.plans import jobs
from worklens.plans.backfill import read_report, scorecards, write_reports
from worklens.plans.monthly import REPORT_TABLES

from oracle import normalized_rows


def _rows(df):
    return normalized_rows(df.collect())


def _inputs(spark, names):
    return spark.createDataFrame([(name,) for name in names], "source_file string")


def test_all_at_once_equals_one_by_one(spark, small_dir, scratch):
    rows = jobs.classified_work_items(spark, small_dir)
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())[:3]
    rows = rows.filter(F.col("source_file").isin(files)).cache()
    everything = [*files, "without rows"]
    write_reports(rows, _inputs(spark, everything), f"{scratch}/a")
    for name in reversed(everything):
        write_reports(rows.filter(F.col("source_file") == name), _inputs(spark, [name]), f"{scratch}/b")
    for name in REPORT_TABLES:
        at_once, singly = (read_report(spark, f"{scratch}/{root}", name) for root in "ab")
        assert _rows(at_once) == _rows(singly) and at_once.count() > 0
    expected = normalized_rows([(name, *row) for name in files for row in R.scorecard(rows.filter(F.col("source_file") == name)).collect()])
    assert _rows(scorecards(spark, f"{scratch}/a")) == expected
    counts = {(r.source_file, r.table_name): r.row_count for r in read_report(spark, f"{scratch}/a", "manifest").collect()}
    assert len(counts) == 4 * 7 and counts["without rows", "detail"] == 0
    assert counts[files[0], "detail"] == rows.filter(F.col("source_file") == files[0]).count()

    # An input that is run again without rows loses its reports; the others keep theirs.
    write_reports(rows.limit(0), _inputs(spark, files[:1]), f"{scratch}/a")
    assert _rows(scorecards(spark, f"{scratch}/a")) == [row for row in expected if row[0] != files[0]]


def test_changes_between_periods(spark, small_dir):
    rows = jobs.classified_work_items(spark, small_dir)
    period = F.when(F.col("source_file").contains("2025_10"), "a").when(F.col("source_file").contains("2025_11"), "b")
    rows = rows.withColumn("period", period).cache()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in report_changes(rows, "a", "b").collect()}
    reports = {"agent_performance": (R.scorecard, ["agent"]), "category_mix": (R.category_mix, ["agent"]),
               "top_plants": (R.top_plants, ["agent", "plant", "category"]), "inventory": (R.inventory, ["region", "plant", "agent"])}
    expected = {}
    for name, (report, keys) in reports.items():
        old, new = ({tuple(r[k] for k in keys): r for r in report(rows.filter(F.col("period") == p)).collect()} for p in "ab")
        for key in old.keys() | new.keys():
            state = "added" if key not in old else "removed" if key not in new else "kept"
            place = dict(zip(keys, key))
            for field in set((old.get(key) or new[key]).asDict()) - set(keys):
                values = [side[key][field] if key in side else None for side in (old, new)]
                if field in ("main_category", "issue"):
                    cells = (None, None, None, *values)
                else:
                    values = [float(v.rstrip("%")) if isinstance(v, str) else v for v in values]
                    cells = (*values, None if None in values else values[1] - values[0], None, None)
                expected[name, *(place.get(k) for k in ("region", "plant", "agent", "category")), field] = (state, *cells)
    assert found == expected and {v[0] for v in found.values()} == {"added", "removed", "kept"}


def test_no_rows_no_changes(spark, small_dir):
    rows = P.classify_work_items(jobs.work_items(spark, small_dir).limit(0), jobs.plant_directory(spark, small_dir), jobs.task_categories(spark, small_dir))
    assert report_changes(rows.withColumn("period", F.lit("a")), "a", "b").isEmpty()
