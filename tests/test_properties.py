"""Laws the jobs must keep whatever the data: subsets add up, top-k is
bounded, shares add up, results do not depend on partitioning, approximate
results stay inside their stated bounds, and clusters match a brute force."""

import math

from pyspark.sql import functions as F

from worklens.functions import days_spent
from worklens.operators import reports as R
from worklens.operators.approx import frequent_issue_texts
from worklens.operators.graph import incident_clusters
from worklens.plans import jobs
from worklens.plans.monthly import write_category_subsets

from oracle import normalized_rows


def test_category_subsets_add_up(spark, small_dir, scratch):
    classified = jobs.classified_work_items(spark, small_dir)
    subsets = write_category_subsets(classified, f"{scratch}/subsets")
    assert normalized_rows(subsets.drop("subset_no").select(*classified.columns).collect()) == \
        normalized_rows(classified.collect())
    numbers = {r.category: r.subset_no for r in subsets.select("category", "subset_no").distinct().collect()}
    assert sorted(numbers.values()) == list(range(1, len(numbers) + 1))
    assert numbers.get("Other", 0) == max(numbers.values())


def test_top_plants_bounded_and_shares(spark, small_dir):
    classified = jobs.classified_work_items(spark, small_dir)
    top = R.top_plants(classified)
    assert max(r[1] for r in top.groupBy("agent").count().collect()) <= 3
    inv = R.inventory(classified)
    for agent, total in inv.groupBy("agent").agg(F.sum("ton_pct")).collect():
        assert total == 0.0 or abs(total - 100.0) < 0.1


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    wi = jobs.work_items(spark, small_dir)
    d, t = jobs.plant_directory(spark, small_dir), jobs.task_categories(spark, small_dir)
    from worklens.operators.prepare import classify_work_items
    a = R.scorecard(classify_work_items(wi, d, t), "agent")
    b = R.scorecard(classify_work_items(wi.repartition(13, "plant"), d, t), "agent")
    assert normalized_rows(a.collect()) == normalized_rows(b.collect())


def test_approximate_percentiles_within_bounds(spark, small_dir):
    classified = jobs.classified_work_items(spark, small_dir)
    got = {r.agent: r for r in jobs.approx_days_percentiles_by_agent(spark, small_dir).collect()}
    days = classified.select("agent", days_spent("start_serial", "end_serial").alias("d")).collect()
    by_agent = {}
    for a, d in days:
        by_agent.setdefault(a, []).append(d)
    for agent, values in by_agent.items():
        values.sort()
        n = len(values)
        for p, v in ((0.5, got[agent].p50), (0.9, got[agent].p90), (0.99, got[agent].p99)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)


def test_frequent_texts_within_bounds(spark, small_dir):
    classified = jobs.classified_work_items(spark, small_dir)
    got = {(r.category, r.issue): r.rows_estimate for r in frequent_issue_texts(classified).collect()}
    exact = classified.filter(F.col("work_item_text").isNotNull()).groupBy(
        "category", "work_item_text").count().collect()
    totals = {}
    for c, _, n in exact:
        totals[c] = totals.get(c, 0) + n
    for c, text, n in exact:
        if n >= 0.01 * totals[c]:
            assert abs(got[(c, text)] - n) <= 0.0025 * totals[c]
        if n < 0.005 * totals[c]:
            assert (c, text) not in got


def test_distinct_ticket_estimates_within_five_percent(spark, small_dir):
    classified = jobs.classified_work_items(spark, small_dir)
    exact = {r[0]: r[1] for r in classified.groupBy("plant").agg(F.count_distinct("ticket")).collect()}
    for r in jobs.approx_distinct_tickets_by_plant(spark, small_dir).collect():
        assert abs(r.tickets_estimate - exact[r.plant]) <= 0.05 * exact[r.plant]


def test_clusters_match_union_find(spark):
    # Made-up links: a chain through tickets and documents, a hub and a singleton.
    rows = [("a", "T1", None), ("b", "T1", "D1"), ("c", None, "D1"), ("c", "T2", None),
            ("d", "T2", None), ("e", "T3", None), ("f", "T3", None), ("g", "T3", "D9"),
            ("h", None, None), (None, "T1", "D9"), ("e", None, "D4")]
    df = spark.createDataFrame(rows, "id string, ticket string, idoc_sd_document string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in incident_clusters(df).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
                   "e": ("e", 3), "f": ("e", 3), "g": ("e", 3), "h": ("h", 1)}


def test_sample_is_reproducible_and_covers_categories(spark, small_dir):
    a = jobs.stratified_category_sample(spark, small_dir)
    b = jobs.stratified_category_sample(spark, small_dir)
    assert normalized_rows(a.collect()) == normalized_rows(b.collect())
    classified = jobs.classified_work_items(spark, small_dir)
    assert {r[0] for r in a.select("category").distinct().collect()} == \
        {r[0] for r in classified.select("category").distinct().collect()}


def test_agent_month_change_against_previous_month(spark, small_dir):
    out = {(r.agent, r.year, r.month): r for r in jobs.agent_month_change(spark, small_dir).collect()}
    for (agent, year, month), r in out.items():
        prev = (year - 1, 12) if month == 1 else (year, month - 1)
        before = out.get((agent, *prev))
        assert r.prev_tickets_processed == (before.tickets_processed if before else None)
        if before:
            assert r.tickets_processed_change == r.tickets_processed - before.tickets_processed


def test_quantity_quantiles_within_rank_bounds(spark, small_dir):
    wi = jobs.work_items(spark, small_dir)
    got = {r.unit: r for r in jobs.approx_quantity_quantiles_by_unit(spark, small_dir).collect()}
    rows = wi.filter(F.col("delivery_quantity").isNotNull() & F.col("unit").isNotNull()) \
        .select("unit", "delivery_quantity").collect()
    by_unit = {}
    for u, q in rows:
        by_unit.setdefault(u, []).append(q)
    assert set(by_unit) == set(got)
    for unit, values in by_unit.items():
        values.sort()
        n = len(values)
        assert got[unit].rows == n
        for p, v in ((0.5, got[unit].q50), (0.95, got[unit].q95)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(pos - math.ceil(p * n)) for pos in positions) <= max(1, 0.01 * n)
