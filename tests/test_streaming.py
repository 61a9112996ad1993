"""Streaming jobs stopped and restarted from their checkpoints must end with
the batch result over the whole input.  The landing folder is arranged by the
test: one Parquet file per extract, arriving in two waves."""

from pyspark.sql import functions as F

from worklens.operators import history as H
from worklens.operators import prepare as P
from worklens.operators import quality as Q
from worklens.plans import jobs
from worklens.streaming import (
    category_counts_table,
    classified_append,
    hourly_extract_counts,
    deduplicated_append,
    open_backlog_state,
    phrase_filter_append,
    read_extract_stream,
    run_until_caught_up,
)
from worklens.streaming.queries import hourly_counts_result, open_backlog_result

from oracle import normalized_rows


def _land(wi, folder, files):
    for i, f in enumerate(files):
        wi.filter(F.col("source_file") == f).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/extract_{i:03d}")


def _waves(spark, small_dir, scratch, run_wave):
    wi = jobs.work_items(spark, small_dir)
    files = sorted(r[0] for r in wi.select("source_file").distinct().collect())
    landing = f"{scratch}/landing"
    _land(wi, landing, files[:10])
    run_wave(landing)
    # The second wave lands next to the first one.
    for i, f in enumerate(files[10:]):
        wi.filter(F.col("source_file") == f).coalesce(1).write.mode("overwrite").parquet(
            f"{landing}/extract_{10 + i:03d}")
    run_wave(landing)
    return wi


def _stream(spark, landing):
    return read_extract_stream(spark, landing, "*.parquet", max_files_per_trigger=3)


def _sorted(df):
    return normalized_rows(df.collect())


def test_classified_append_restarts_exactly_once(spark, small_dir, scratch):
    d, t = jobs.plant_directory(spark, small_dir), jobs.task_categories(spark, small_dir)
    sink = f"{scratch}/sink"

    def wave(landing):
        run_until_caught_up(classified_append(_stream(spark, landing), d, t, sink, f"{scratch}/ckpt"))

    wi = _waves(spark, small_dir, scratch, wave)
    want = P.classify_work_items(wi, d, t)
    got = spark.read.parquet(sink).select(*want.columns)
    assert _sorted(got) == _sorted(want)


def test_phrase_filter_and_dedup_appends(spark, small_dir, scratch):
    def wave(landing):
        run_until_caught_up(phrase_filter_append(_stream(spark, landing), f"{scratch}/clean", f"{scratch}/c1"))
        run_until_caught_up(deduplicated_append(_stream(spark, landing), f"{scratch}/dedup", f"{scratch}/c2"))

    wi = _waves(spark, small_dir, scratch, wave)
    assert _sorted(spark.read.parquet(f"{scratch}/clean")) == _sorted(P.exclude_lock_messages(wi))
    dedup = spark.read.parquet(f"{scratch}/dedup")
    assert dedup.count() == wi.dropDuplicates(["source_file", "source_row"]).count()
    assert dedup.dropDuplicates(["source_file", "source_row"]).count() == dedup.count()


def test_running_counts_and_backlog(spark, small_dir, scratch):
    d, t = jobs.plant_directory(spark, small_dir), jobs.task_categories(spark, small_dir)

    def wave(landing):
        run_until_caught_up(category_counts_table(_stream(spark, landing), d, t, f"{scratch}/counts", f"{scratch}/c1"))
        run_until_caught_up(open_backlog_state(_stream(spark, landing), f"{scratch}/state", f"{scratch}/c2"))

    wi = _waves(spark, small_dir, scratch, wave)
    counts = spark.read.parquet(f"{scratch}/counts")
    assert _sorted(counts) == _sorted(Q.category_counts(P.classify_work_items(wi, d, t)))
    backlog = open_backlog_result(spark, f"{scratch}/state")
    assert _sorted(backlog) == _sorted(H.open_backlog(H.latest_per_id(wi)))


def test_hourly_counts_over_two_waves(spark, small_dir, scratch):
    def wave(landing):
        run_until_caught_up(hourly_extract_counts(_stream(spark, landing), f"{scratch}/partials", f"{scratch}/c1"))

    wi = _waves(spark, small_dir, scratch, wave)
    want = _sorted(wi.groupBy(F.window("extracted_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("id").cast("bigint").alias("ids")))
    assert _sorted(hourly_counts_result(spark, f"{scratch}/partials")) == want


def test_jobs_stream_a_table_of_several_files(spark, small_dir, scratch):
    wi = jobs.work_items(spark, small_dir)
    # Rows of one extract are spread over all files.
    wi.repartition(3).write.parquet(f"{scratch}/work_items.parquet")
    assert _sorted(jobs.streaming_phrase_filter_append(spark, scratch)) == _sorted(P.exclude_lock_messages(wi))
    want = _sorted(H.open_backlog(H.latest_per_id(wi)))
    # One file for each batch.
    stream = read_extract_stream(spark, f"{scratch}/work_items.parquet", max_files_per_trigger=1)
    run_until_caught_up(open_backlog_state(stream, f"{scratch}/state", f"{scratch}/ckpt"))
    assert _sorted(open_backlog_result(spark, f"{scratch}/state")) == want
