"""History merges: order independence, replay and resumption after a stop."""

import random

from pyspark.sql import functions as F

from worklens.operators.history import latest_per_id, snapshot_as_of
from worklens.plans import jobs
from worklens.plans.history_merge import add_extracts, merge_extract_history

from oracle import normalized_rows


def _sorted(df):
    return normalized_rows(df.collect())


def test_merge_in_any_order_equals_all_at_once(spark, small_dir, scratch):
    wi = jobs.work_items(spark, small_dir)
    want = _sorted(latest_per_id(wi))
    assert _sorted(merge_extract_history(spark, wi, f"{scratch}/a")) == want
    files = [r[0] for r in wi.select("source_file").distinct().collect()]
    random.Random(3).shuffle(files)
    for chunk in (files[:5], files[5:12], files[12:]):
        merged = merge_extract_history(spark, wi.filter(F.col("source_file").isin(chunk)), f"{scratch}/b")
    assert _sorted(merged) == want
    # Replaying merged extracts changes nothing.
    assert _sorted(merge_extract_history(spark, wi.filter(F.col("source_file").isin(files[3:6])), f"{scratch}/b")) == want
    side = spark.read.parquet(f"{scratch}/b/without_id")
    assert side.count() == wi.filter(F.col("id").isNull()).dropDuplicates(["source_file", "source_row"]).count()


def test_resume_after_a_stop(spark, small_dir, scratch):
    wi = jobs.work_items(spark, small_dir)
    files = sorted(r[0] for r in wi.select("source_file").distinct().collect())
    merge_extract_history(spark, wi.filter(F.col("source_file").isin(files[:10])), scratch)
    # A stopped run: some extracts were stored, the tables were not yet written.
    add_extracts(wi.filter(F.col("source_file").isin(files[10:14])), f"{scratch}/extracts")
    assert _sorted(merge_extract_history(spark, wi.filter(F.col("source_file").isin(files[10:])), scratch)) == _sorted(latest_per_id(wi))


def test_snapshot_after_last_extract_equals_history(spark, small_dir):
    wi = jobs.work_items(spark, small_dir)
    assert _sorted(snapshot_as_of(wi, "2100-01-01 00:00:00")) == _sorted(latest_per_id(wi))


def test_repeated_ids_count_copies_once_and_multiply_no_row(spark):
    from datetime import datetime

    from worklens.operators.history import repeated_ids
    one, two = datetime(2025, 1, 1), datetime(2025, 2, 1)
    rows = [("a", "f", 2, one, "NEW"), ("a", "f", 2, one, "NEW"), ("a", "g", 2, two, None), ("a", "g", 3, two, "DONE"),
            ("b", "f", 4, one, "NEW"), ("b", "f", 4, one, "NEW"), (None, "f", 5, one, "NEW"), (None, "g", 5, two, "NEW")]
    found = repeated_ids(spark.createDataFrame(rows, "id string, source_file string, source_row long, extracted_at timestamp, object_type string"))
    assert [tuple(r) for r in found.collect()] == [("a", 3, 2, one, two, 2)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
