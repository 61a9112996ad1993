"""Learned and statistical jobs: held-out accuracy against simple baselines,
and brute-force checks of the statistics."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from worklens.operators import models as M
from worklens.operators import prepare as P
from worklens.operators.history import latest_per_id
from worklens.operators.sampling import sample_key
from worklens.plans import jobs


def _categorized(spark, root):
    return P.categorize(P.normalize_column(jobs.work_items(spark, root)), jobs.task_categories(spark, root))


def test_task_classifier_learns_from_text_and_sales_fields(spark):
    # Made-up items: each category has its own wording, with some shared noise
    # words, and sales fields that lean towards one category.
    wording = {"Contract": "shipto not assigned to contract", "Pricing": "price condition missing",
               "Interface": "idoc status application error", "Inventory": "no stock goods issue"}
    rows = []
    for i in range(800):
        cat = list(wording)[i % 4]
        text = wording[cat] + (" please review" if i % 3 == 0 else "")
        office = f"SO{i % 4}" if i % 5 else "SO9"
        rows.append((f"f{i % 7}", i, str(i), "task", text, office, "G1", "D1", cat))
    df = spark.createDataFrame(rows, "source_file string, source_row long, id string, task_text string, "
                               "work_item_text string, sales_office string, sales_group string, "
                               "sales_district string, category string")
    keyed = df.withColumn("_k", sample_key(5, "source_file", "source_row"))
    model = M.train_task_classifier(keyed.filter(F.col("_k") >= 0.25))
    scored = M.predict_categories(model, keyed.filter(F.col("_k") < 0.25)).toPandas()
    assert (scored.category == scored.predicted_category).mean() > 0.95


def test_unmapped_predictions_cover_every_unknown_item(spark, small_dir):
    categorized = _categorized(spark, small_dir)
    out = M.predict_unmapped_tasks(categorized)
    assert out.count() == categorized.filter(F.col("category") == "Other").count()
    assert out.filter(F.col("predicted_category").isNull() | (F.col("confidence") > 1.0)).count() == 0


def test_resolution_model_learns_from_task_and_quantity(spark):
    # Made-up completed items whose days depend on the task and the quantity.
    rows = []
    for i in range(600):
        task = ["A", "B", "C"][i % 3]
        qty = float(i % 10)
        days = {"A": 1.0, "B": 5.0, "C": 10.0}[task] + (2.0 if qty >= 5 else 0.0)
        rows.append((str(i), task, "1042", f"BLR0{i % 4}", "TON", qty, days))
    df = spark.createDataFrame(rows, "id string, task_text string, plant string, agent string, "
                               "unit string, delivery_quantity double, label double")
    keyed = df.withColumn("_k", sample_key(9, "id"))
    train, test = keyed.filter(F.col("_k") >= 0.25), keyed.filter(F.col("_k") < 0.25)
    scored = M.train_resolution_model(train, num_trees=20)(test).select("label", "prediction").toPandas()
    mean = train.agg(F.avg("label")).first()[0]
    rmse = math.sqrt(((scored.label - scored.prediction) ** 2).mean())
    base = math.sqrt(((scored.label - mean) ** 2).mean())
    assert rmse < 0.5 * base


def test_resolution_predictions_cover_open_items(spark, small_dir):
    wi = jobs.work_items(spark, small_dir)
    out = M.predict_open_resolution(wi, num_trees=10)
    latest = latest_per_id(wi)
    open_items = latest.filter(F.coalesce(F.col("object_type") != "COMPLETED", F.lit(True)))
    assert out.count() == open_items.count()
    assert out.filter(F.col("predicted_days") < 0).count() == 0


def test_volume_anomalies_match_pandas(spark, small_dir):
    classified = jobs.classified_work_items(spark, small_dir)
    got = M.agent_volume_anomalies(classified).toPandas()
    starts = classified.select("agent", "start_serial").toPandas()
    days = (pd.Timestamp("1899-12-30") + pd.to_timedelta(starts.start_serial, unit="D")).dt.normalize()
    daily = starts.assign(day=days).groupby(["agent", "day"]).size()
    for agent, counts in daily.groupby(level=0):
        counts = counts.droplevel(0)
        full = counts.reindex(pd.date_range(counts.index.min(), counts.index.max()), fill_value=0)
        frame = pd.DataFrame({"rows": full.values, "weekday": (full.index.dayofweek + 1) % 7 + 1},
                             index=full.index)
        med = frame.groupby("weekday").rows.transform("median")
        mad = (frame.rows - med).abs().groupby(frame.weekday).transform("median")
        z = (frame.rows - med) / np.maximum(mad * 1.4826, 1.0)
        mine = got[got.agent == agent].set_index(pd.to_datetime(got[got.agent == agent].day)).sort_index()
        assert len(mine) == len(frame)
        assert np.allclose(mine.z_score.values, z.values)


def test_forecast_matches_least_squares(spark, small_dir):
    classified = jobs.classified_work_items(spark, small_dir)
    got = M.category_volume_forecast(classified, history_months=6).toPandas()
    start = pd.Timestamp("1899-12-30") + pd.to_timedelta(
        classified.select("start_serial").toPandas().start_serial, unit="D")
    rows = classified.select("agent", "category").toPandas().assign(
        idx=start.dt.year * 12 + start.dt.month - 1).dropna()
    following = start.max() + pd.Timedelta(days=1)
    last = following.year * 12 + following.month - 2
    counts = rows.groupby(["agent", "category", "idx"]).size()
    for (agent, category), series in counts.groupby(level=[0, 1]):
        series = series.droplevel([0, 1])
        ys = [float(series.get(last - k, 0)) for k in range(5, -1, -1)]
        slope, intercept = np.polyfit(np.arange(-5, 1), ys, 1)
        want = max(intercept + slope, 0.0)
        row = got[(got.agent == agent) & (got.category == category)].iloc[0]
        assert abs(row.forecast_rows - want) < 1e-6


def test_forecast_leaves_out_a_month_just_begun(spark):
    # Made-up items: four on the first of each month to December 2025, one in January.
    days = [(pd.Timestamp(2025, m, 1) - pd.Timestamp("1899-12-30")).days for m in range(7, 13)]
    rows = [("BLR01", "Pricing", float(d)) for d in days for _ in range(4)] + [("BLR01", "Pricing", 46024.0)]
    got = M.category_volume_forecast(spark.createDataFrame(rows, "agent string, category string, start_serial double")).first()
    assert (got.year, got.month, got.last_month_rows) == (2026, 1, 4) and abs(got.forecast_rows - 4) < 1e-6


def test_resolution_model_takes_any_number_of_plants(spark):
    # Made-up items, each with a plant of its own.
    rows = spark.range(10000).selectExpr("'A' task_text", "concat('P', id) plant", "'BLR01' agent", "'TON' unit",
                                         "1.0D delivery_quantity", "cast(id % 5 as double) label")
    assert M.train_resolution_model(rows, num_trees=2)(rows).count() == 10000


def test_issue_clusters_cover_every_text_once(spark, small_dir):
    classified = jobs.classified_work_items(spark, small_dir)
    out = M.issue_text_clusters(classified, k=5).toPandas()
    texts = classified.filter(F.col("work_item_text").isNotNull() & (F.col("work_item_text") != "")) \
        .groupBy("work_item_text").count().toPandas()
    assert sorted(out.issue) == sorted(texts.work_item_text)
    assert out.groupby("cluster").rows.sum().to_dict() == out.groupby("cluster").cluster_rows.first().to_dict()
