"""The report bundle writes exactly the individual report queries, with report
headers, and a rerun of a period replaces only that period."""

from pyspark.sql import functions as F

from worklens.plans import jobs
from worklens.plans.monthly import (
    CATEGORY_MIX_HEADERS,
    DETAIL_HEADERS,
    INVENTORY_HEADERS,
    SCORECARD_HEADERS,
    TOP_PLANTS_HEADERS,
    period_folder,
    write_report_bundle,
)

from oracle import normalized_rows


def _back(df, headers):
    names = {v: k for k, v in headers.items()}
    return df.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in df.columns])


def test_bundle_tables_equal_the_queries(spark, small_dir, scratch):
    classified = jobs.classified_work_items(spark, small_dir)
    manifest = {r.table_name: (r.row_count, r.empty) for r in
                write_report_bundle(spark, classified, scratch, (2025, 6)).collect()}
    folder = f"{scratch}/{period_folder((2025, 6))}"
    expected = {
        "detail": (jobs.detail(spark, small_dir), DETAIL_HEADERS),
        "apex": (jobs.apex_subset(spark, small_dir), DETAIL_HEADERS),
        "command": (jobs.command_subset(spark, small_dir), DETAIL_HEADERS),
        "agent_performance": (jobs.agent_performance(spark, small_dir), SCORECARD_HEADERS),
        "top_plants": (jobs.top_plants(spark, small_dir), TOP_PLANTS_HEADERS),
        "category_mix": (jobs.category_mix(spark, small_dir), CATEGORY_MIX_HEADERS),
        "inventory": (jobs.inventory(spark, small_dir), INVENTORY_HEADERS),
    }
    assert set(manifest) == set(expected)
    for name, (want, headers) in expected.items():
        stored = spark.read.parquet(f"{folder}/{name}")
        assert "Biller" in stored.columns or name not in ("top_plants", "category_mix", "inventory")
        got = _back(stored, headers)
        assert got.columns == want.columns
        rows = got.collect()
        assert manifest[name] == (len(rows), len(rows) == 0)
        assert normalized_rows(rows) == normalized_rows(want.collect())


def test_rerun_replaces_only_its_period_and_keeps_empty_schema(spark, small_dir, scratch):
    classified = jobs.classified_work_items(spark, small_dir)
    write_report_bundle(spark, classified, scratch, "2025-05")
    empty = classified.limit(0)
    manifest = write_report_bundle(spark, empty, scratch, "2025-06").collect()
    assert all(r.empty for r in manifest)
    stored = spark.read.parquet(f"{scratch}/{period_folder('2025-06')}/agent_performance")
    assert stored.count() == 0 and "Billing_Coordinator" in stored.columns
    assert spark.read.parquet(f"{scratch}/{period_folder('2025-05')}/detail").count() > 0
    write_report_bundle(spark, classified, scratch, "2025-06")
    assert spark.read.parquet(f"{scratch}/{period_folder('2025-06')}/detail").count() == classified.count()


def test_stage_funnel_observed_during_the_run(spark, small_dir, scratch):
    from worklens.operators.prepare import classify_observed
    rows, marks = classify_observed(jobs.work_items(spark, small_dir), jobs.plant_directory(spark, small_dir),
                                    jobs.task_categories(spark, small_dir))
    write_report_bundle(spark, rows, scratch, (2025, 7), stage_observations=marks)
    observed = spark.read.parquet(f"{scratch}/{period_folder((2025, 7))}/_stage_funnel")
    assert normalized_rows(observed.collect()) == normalized_rows(jobs.stage_funnel(spark, small_dir).collect())
