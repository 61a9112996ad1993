"""Tables made for others: work items without names, and facts with shared dimensions."""

import os

import pytest
from pyspark.sql import functions as F

from worklens.operators.sharing import IDENTIFYING, shareable
from worklens.plans import jobs
from worklens.plans.incident_sql import DIMENSION_MEMBERS_SQL
from worklens.plans.star_schema import DIMENSIONS, dimension_members, facts, load_extracts

from conftest import data_root
from oracle import assert_same_result, duckdb_over, normalized_rows

SECRET = b"made up for this test"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tokens_keep_counts_and_hide_values(spark, folder):
    rows = jobs.work_items(spark, os.path.join(data_root(), folder))
    shared = shareable(rows, SECRET).cache()
    assert shared.schema == rows.schema
    for column in IDENTIFYING:
        sizes = [sorted((r[0] is None, r[1]) for r in df.groupBy(column).count().collect()) for df in (rows, shared)]
        assert sizes[0] == sizes[1]
        known = rows.select(column).distinct().join(shared.select(column).distinct(), column)
        assert known.isEmpty()
    kept = [c for c in rows.columns if c not in (*IDENTIFYING, "work_item_text")]
    assert normalized_rows(shared.select(kept).collect()) == normalized_rows(rows.select(kept).collect())


def test_tokens_depend_on_the_secret_alone(spark):
    rows = spark.createDataFrame([("a", "x 12"), ("", None), (None, "Y"), ("A", "")], "id string, work_item_text string")
    token = lambda df, secret: [r[0] for r in shareable(df, secret, ["id"]).collect()]
    first = token(rows, SECRET)
    assert first[2] is None and len({*first}) == 4
    assert token(rows.filter("id = 'a'"), SECRET) == first[:1]
    assert not {*token(rows, SECRET[::-1])} & {*first[:2], first[3]}
    with pytest.raises(ValueError):
        shareable(rows, b"short", ["id"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dimensions_grow_without_new_numbers(spark, folder, scratch):
    root = os.path.join(data_root(), folder)
    rows, taxonomy = jobs.work_items(spark, root), jobs.task_categories(spark, root)
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    load_extracts(rows.filter(F.col("source_file").isin(files[:-2])), scratch)
    before = {(r.dimension, r.member): r.member_key for r in dimension_members(spark, scratch, taxonomy).collect()}
    load_extracts(rows.filter(F.col("source_file").isin(files[-2:])), scratch)
    grown = dimension_members(spark, scratch, taxonomy)
    after = {(r.dimension, r.member): r.member_key for r in grown.collect()}
    assert before.items() <= after.items()
    assert len({(d, key) for (d, _), key in after.items()}) == len(after)
    assert_same_result(grown.drop("member_key"), duckdb_over(root), DIMENSION_MEMBERS_SQL)

    whole = normalized_rows(grown.collect())
    load_extracts(rows.filter(F.col("source_file") == files[0]), scratch)
    assert normalized_rows(dimension_members(spark, scratch, taxonomy).collect()) == whole

    # Facts and dimensions together give the values back.
    back = facts(spark, scratch)
    for dimension, column in DIMENSIONS.items():
        own = grown.filter(F.col("dimension") == dimension).select(F.col("member").alias(column), F.col("member_key").alias(f"{dimension}_key"))
        back = back.join(own, f"{dimension}_key")
    columns = ["source_file", "source_row", "sold_to_party", "product_code", "agent", "task_text"]
    assert normalized_rows(back.select(columns).collect()) == normalized_rows(
        rows.dropDuplicates(["source_file", "source_row"]).select(columns).collect())
