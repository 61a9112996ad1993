"""Approximate aggregates for large inputs: distinct counts, percentiles and
frequent texts, each with a stated error bound and exact row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions import days_spent
from worklens.session import stored


def approx_distinct_tickets_by_plant(classified: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rows and an estimate of distinct non-null tickets per plant.

    Uses mergeable HLL sketches (``hll_sketch_agg``): a sketch keeps exact
    entries while a plant has few tickets, and with ``2^14`` buckets its
    relative standard error is about 0.8% beyond that, so estimates stay well
    within 5%.  Sketches are combined per task before the shuffle and can be
    stored and merged across periods.
    """
    sketch = F.hll_sketch_agg("ticket", lg_config_k)
    return classified.groupBy("plant").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.hll_sketch_estimate(sketch).cast("double").alias("tickets_estimate"))


def approx_days_percentiles_by_agent(classified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rows and approximate 50th, 90th and 99th percentiles of whole
    days spent per agent.  Values are taken from the data; their rank error
    is at most ``1/accuracy`` of the rows."""
    days = days_spent("start_serial", "end_serial")
    agg = classified.groupBy("agent").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy).alias("p"))
    return agg.select("agent", "rows", *[F.col("p")[i].cast("bigint").alias(name)
                                         for i, name in enumerate(("p50", "p90", "p99"))])


def approx_quantity_quantiles_by_unit(work_items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rows and approximate median and 95th percentile of delivery
    quantity per unit as stored (rank error at most ``1/accuracy`` of rows)."""
    rows = work_items.filter(F.col("delivery_quantity").isNotNull() & F.col("unit").isNotNull())
    agg = rows.groupBy("unit").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx("delivery_quantity", [0.5, 0.95], accuracy).alias("q"))
    return agg.select("unit", "rows", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q95"))


def frequent_issue_texts(classified: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Frequent normalised issue texts per category with their counts.

    Reports every text whose count reaches ``report_share`` of the category's
    rows with text (0.75%: every text at 1% or more is reported and none below
    0.5%).  Counts are combined on each map task before the shuffle, so a hot
    text never collects in one task; the estimates are exact counts.
    """
    texts = classified.filter(F.col("work_item_text").isNotNull())
    counts = stored(texts.groupBy("category", "work_item_text").agg(F.count(F.lit(1)).alias("n")), "issue-counts")
    totals = counts.groupBy("category").agg(F.sum("n").alias("total"))
    return (counts.join(totals, "category")
            .filter(F.col("n") >= F.col("total") * F.lit(report_share))
            .select("category", F.col("work_item_text").alias("issue"),
                    F.col("n").cast("double").alias("rows_estimate")))
