"""Plan shape: dimensions are broadcast, filters reach the scan, and no
analytic job runs Python code per row."""

import pytest

from worklens.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_the_directory(spark, small_dir):
    plan = _plan(jobs.classified_work_items(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_agent_filter_is_pushed_into_the_scan(spark, small_dir):
    plan = _plan(jobs.classified_work_items(spark, small_dir))
    assert "In(agent, [BLR01,BLR02,BLR03,BLR04,BLR05,BLR06,BLR07,BLR08])" in plan


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.category_counts(spark, small_dir))
    assert "customer_name" not in plan and "idoc_sd_document" not in plan


@pytest.mark.parametrize("name", ["agent_performance", "top_plants", "category_mix", "inventory",
                                  "coordinator_summary", "stage_funnel", "quality_profile",
                                  "agent_work_sessions", "monthly_category_trend"])
def test_no_python_in_analytic_jobs(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_quality_profile_reads_all_columns_once(spark, small_dir):
    """Once for the nulls; two narrow scans tell distinct texts and copies."""
    assert _plan(jobs.quality_profile(spark, small_dir)).count("FileScan parquet") == 3


def test_a_sample_does_not_shuffle_the_rows(spark, small_dir):
    plan = _plan(jobs.stratified_category_sample(spark, small_dir))
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning(category" not in plan
