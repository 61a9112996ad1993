"""The monthly report tables, computed from classified work items.

Every report aggregates first (with map-side partial aggregation, so a hot
agent or plant never lands whole in one task) and applies windows or ranking
only to the aggregated rows, whose number is bounded by the key cardinality,
not by the data volume.  "Most frequent value" picks use ``min`` over a
``(-count, value)`` struct, an ordinary partial aggregate, instead of a window
over raw rows; conditions on the candidates sit inside that ``min`` (which
skips nulls), so no join or filter splits the plan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.config import (
    COMPLETED_STATE,
    INVENTORY_CATEGORY,
    MIX_CATEGORIES,
    NO_CATEGORY,
    TOP_PLANTS_K,
    UNKNOWN_ISSUE,
)
from worklens.functions import days_spent, percent_label, round2, safe_share
from worklens.operators.prepare import inventory_scope
from worklens.schema import require_columns
from worklens.session import checkpointed


def _keys(key):
    return [key] if isinstance(key, str) else list(key)


def scorecard(classified: DataFrame, key="agent") -> DataFrame:
    """Per-key performance scorecard.

    avg_days_spent: mean whole days from start to end (null or negative as 0),
    unrounded.  tickets_processed: distinct non-null ids.  associated_plants:
    distinct plants.  main_category: the most frequent category by rows other
    than Inventory (ties to the smallest name), else 'No Category';
    category_count its rows and category_percentage its share of all the
    key's rows (Inventory included) as a two-place label.  issue: the most
    frequent non-null normalised text among the main-category rows (ties to
    the smallest; '' can win), else 'Unknown'; occurrences its rows.
    ``key`` may be one column or several (for example a month and an agent).
    """
    keys = _keys(key)
    require_columns(classified, keys + ["category", "id", "plant", "work_item_text",
                                        "start_serial", "end_serial"], "classified table")
    base = classified.groupBy(*keys).agg(
        F.avg(days_spent("start_serial", "end_serial")).alias("avg_days_spent"),
        F.count_distinct("id").alias("tickets_processed"),
        F.count_distinct("plant").alias("associated_plants"),
        F.count(F.lit(1)).alias("_rows"),
    )
    # One chain of aggregates, no join: per (key, category, text) rows; per
    # (key, category) rows and the most frequent text of that category; per
    # key the main category, which carries its most frequent text along.
    fine = classified.groupBy(*keys, "category", "work_item_text").agg(
        F.count(F.lit(1)).alias("n"))
    top_text = F.when(F.col("work_item_text").isNotNull(),
                      F.struct((-F.col("n")).alias("neg"), F.col("work_item_text").alias("v")))
    per_category = fine.groupBy(*keys, "category").agg(
        F.sum("n").alias("n"), F.min(top_text).alias("text"))
    pick = F.when(F.col("category") != INVENTORY_CATEGORY,
                  F.struct((-F.col("n")).alias("neg"), F.col("category").alias("v"),
                           F.col("text").alias("text")))
    main = (per_category.groupBy(*keys).agg(F.min(pick).alias("best"))
            .filter(F.col("best").isNotNull())
            .select(*keys, F.col("best.v").alias("main_category"),
                    (-F.col("best.neg")).alias("category_count"),
                    F.col("best.text.v").alias("issue"),
                    (-F.col("best.text.neg")).alias("occurrences")))
    out = base.join(main, keys, "left")
    count = F.coalesce(F.col("category_count"), F.lit(0)).cast("bigint")
    return out.select(
        *keys,
        F.col("avg_days_spent").cast("double").alias("avg_days_spent"),
        F.col("tickets_processed").cast("bigint").alias("tickets_processed"),
        F.col("associated_plants").cast("bigint").alias("associated_plants"),
        F.coalesce(F.col("main_category"), F.lit(NO_CATEGORY)).alias("main_category"),
        count.alias("category_count"),
        percent_label(round2(safe_share(count, F.col("_rows")))).alias("category_percentage"),
        F.coalesce(F.col("issue"), F.lit(UNKNOWN_ISSUE)).alias("issue"),
        F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"),
    )


def top_plants(classified: DataFrame, key="agent", k: int = TOP_PLANTS_K) -> DataFrame:
    """Each key's ``k`` largest (plant, category) pairs by counted work items.

    n counts non-null ids (a pair whose ids are all null exists with n = 0);
    share is n over the key's total before the cut, as a two-place label, null
    when that total is 0.  Ties go to the smaller plant, then category.
    """
    keys = _keys(key)
    require_columns(classified, [*keys, "plant", "category", "id"], "classified table")
    pairs = classified.groupBy(*keys, "plant", "category").agg(F.count("id").alias("n"))
    by_key = Window.partitionBy(*keys)
    ranked = pairs.withColumns({
        "_total": F.sum("n").over(by_key),
        "_rank": F.row_number().over(
            by_key.orderBy(F.desc("n"), F.asc("plant"), F.asc("category"))),
    })
    share = F.when(F.col("_total") != 0, percent_label(round2(safe_share("n", "_total"))))
    return (ranked.filter(F.col("_rank") <= k)
            .select(*keys, "plant", "category", share.alias("share"),
                    F.col("n").cast("bigint").alias("n")))


def category_mix(classified: DataFrame, key="agent",
                 categories=MIX_CATEGORIES) -> DataFrame:
    """Per key, each category's share of counted work items as a label.

    A category without rows reads '0%'; one whose rows have no id reads
    '0.0%'.  The denominator counts ids over every category (Other included)
    and total adds the six rounded shares, so it can be far below 100.  With
    no ids at all, cells with rows and the total are null.
    """
    keys = _keys(key)
    require_columns(classified, [*keys, "category", "id"], "classified table")
    aggs = [F.count("id").alias("_ids")]
    for c in categories:
        hit = F.col("category") == c
        aggs.append(F.count(F.when(hit, F.col("id"))).alias(f"_n_{c}"))
        aggs.append(F.count_if(hit).alias(f"_r_{c}"))
    counts = classified.groupBy(*keys).agg(*aggs)
    has_ids = F.col("_ids") != 0
    cells, rounded = [], []
    for c in categories:
        p = round2(safe_share(f"_n_{c}", "_ids"))
        rounded.append(F.when(F.col(f"_r_{c}") > 0, p).otherwise(F.lit(0.0)))
        cell = (F.when(F.col(f"_r_{c}") == 0, F.lit("0%"))
                .when(has_ids, percent_label(p)))
        cells.append(cell.alias(c.lower()))
    total_value = rounded[0]
    for r in rounded[1:]:
        total_value = total_value + r
    total = F.when(has_ids, percent_label(round2(total_value)))
    return counts.select(*keys, *cells, total.alias("total"))


def inventory(classified: DataFrame, combine: str = "mean", key="agent") -> DataFrame:
    """Goods-issue inventory quantities per region, plant and key, by unit.

    Quantities (nulls as 0) are summed per (region, plant, unit, task, key);
    the two goods-issue tasks are then combined per unit by their ``mean``
    (the figure the monthly report has always shown) or their ``sum`` (what its documentation
    describes).  Rows without a region drop out.  Each unit's percentage is the
    cell over the key's total for that unit, two places, 0.0 when that total
    is 0.
    """
    if combine not in ("mean", "sum"):
        raise ValueError("combine must be 'mean' or 'sum'")
    keys = _keys(key)
    require_columns(classified, ["region", "plant", "unit", "delivery_quantity", *keys, "task_text"],
                    "classified table")
    scope = inventory_scope(classified, keys=keys).filter(F.col("region").isNotNull())
    per_task = (scope.groupBy("region", "plant", "unit", "task_text", *keys)
                .agg(F.sum(F.coalesce(F.col("delivery_quantity"), F.lit(0.0))).alias("q")))
    fold = F.avg if combine == "mean" else F.sum
    units = (("TON", "ton"), ("TO", "to"), ("YD3", "yd3"))
    cells = (per_task.groupBy("region", "plant", *keys)
             .agg(*[F.coalesce(fold(F.when(F.col("unit") == u, F.col("q"))), F.lit(0.0))
                    .alias(name) for u, name in units]))
    by_key = Window.partitionBy(*keys)
    pcts = {}
    for _, name in units:
        total = F.sum(name).over(by_key)
        pcts[f"{name}_pct"] = F.when(total != 0, round2(safe_share(F.col(name), total))).otherwise(
            F.lit(0.0))
    return cells.withColumns(pcts).select(
        "region", "plant", *keys, "ton", "to", "yd3", "ton_pct", "to_pct", "yd3_pct")


def coordinator_summary(classified: DataFrame) -> DataFrame:
    """Per billing coordinator and category: counted incidents (non-null ids),
    total quantity (nulls as 0), completed rows and completion rate.

    Completed rows with a null id count in the numerator only, so the rate can
    pass 100; it is null when there are no ids.
    """
    require_columns(classified, ["billing_coordinator", "category", "id", "delivery_quantity",
                                 "object_type"], "classified table")
    rows = classified.filter(F.col("billing_coordinator").isNotNull())
    agg = rows.groupBy("billing_coordinator", "category").agg(
        F.count("id").alias("total_incidents"),
        F.sum(F.coalesce(F.col("delivery_quantity"), F.lit(0.0))).alias("total_quantity"),
        F.count_if(F.col("object_type") == COMPLETED_STATE).alias("completed_count"),
    )
    rate = round2(safe_share("completed_count", "total_incidents"))
    return agg.select(
        "billing_coordinator", "category",
        F.col("total_incidents").cast("bigint"),
        F.col("total_quantity").cast("double"),
        F.col("completed_count").cast("bigint"),
        rate.alias("completion_rate"),
    )


def category_crosstab(classified: DataFrame) -> DataFrame:
    """Counted work items per (billing coordinator, plant) by category.

    One column per category present in the input, in alphabetical order and
    lower-cased, zero-filled, plus the row total.  The counts are aggregated
    once and checkpointed, so reading the category names (the only values
    collected) does not rescan the work items.
    """
    require_columns(classified, ["billing_coordinator", "plant", "category", "id"],
                    "classified table")
    counts = checkpointed(
        classified.groupBy("billing_coordinator", "plant", "category")
        .agg(F.count("id").alias("n")))
    names = sorted(r[0] for r in counts.select("category").distinct().collect())
    table = (counts.filter(F.col("billing_coordinator").isNotNull())
             .groupBy("billing_coordinator", "plant")
             .pivot("category", names).agg(F.sum("n")))
    cols = [F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias(n.lower()) for n in names]
    total = sum((F.coalesce(F.col(f"`{n}`"), F.lit(0)) for n in names), F.lit(0)).cast("bigint")
    return table.select("billing_coordinator", "plant", *cols, total.alias("total"))
