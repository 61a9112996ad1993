"""Trends, rankings and breakdowns over classified work items.

All of these aggregate first.  Rankings (top customers, top issues) then use a
``row_number`` filter, which Spark executes as a group limit on each map task
before the shuffle, so only the top rows of each partition move.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.config import APEX_TOKEN, COMMAND_TOKEN, COMPLETED_STATE, INVENTORY_UNITS
from worklens.functions import (
    contains_ci,
    days_spent,
    round2,
    safe_share,
    serial_to_timestamp,
    signed_days,
)


def with_start_month(df: DataFrame) -> DataFrame:
    """Add year and month of the start time; rows without a start time drop."""
    start = serial_to_timestamp("start_serial")
    return (df.withColumns({"year": F.year(start), "month": F.month(start)})
            .filter(F.col("year").isNotNull()))


def monthly_category_trend(classified: DataFrame) -> DataFrame:
    """Rows, distinct ids and quantity per (year, month of start, category)."""
    return (with_start_month(classified)
            .groupBy("year", "month", "category").agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_distinct("id").cast("bigint").alias("incidents"),
                F.sum(F.coalesce(F.col("delivery_quantity"), F.lit(0.0))).alias("quantity")))


def weekly_system_volume(classified: DataFrame) -> DataFrame:
    """Rows per ISO week-numbering year and week of start, per source system.

    A task naming both systems counts under both; one naming neither is left out.
    """
    start = serial_to_timestamp("start_serial")
    systems = F.array_compact(F.array(
        F.when(contains_ci("task_text", APEX_TOKEN), F.lit("APEX")),
        F.when(contains_ci("task_text", COMMAND_TOKEN), F.lit("COMMAND"))))
    rows = (classified
            .select(F.extract(F.lit("YEAROFWEEK"), start).alias("iso_year"),
                    F.weekofyear(start).alias("iso_week"), systems.alias("systems"))
            .filter(F.col("iso_year").isNotNull())
            .select("iso_year", "iso_week", F.explode("systems").alias("system")))
    return rows.groupBy("iso_year", "iso_week", "system").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.col("iso_year").cast("int"), F.col("iso_week").cast("int"), "system", "rows")


def ticket_lag_by_category(classified: DataFrame) -> DataFrame:
    """Signed whole days from ticket date to start of work, per category."""
    lag = signed_days("start_serial", "ticket_serial")
    rows = classified.select("category", lag.alias("lag")).filter(F.col("lag").isNotNull())
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("lag").alias("mean_lag"),
        F.min("lag").cast("bigint").alias("min_lag"),
        F.max("lag").cast("bigint").alias("max_lag"),
        F.count_if(F.col("lag") < 0).cast("bigint").alias("negative_rows"))


def plant_completion_rates(classified: DataFrame) -> DataFrame:
    """Rows, completed rows and completion rate per (region, plant)."""
    agg = classified.groupBy("region", "plant").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("object_type") == COMPLETED_STATE).cast("bigint").alias("completed"))
    return agg.withColumn("completion_rate", round2(safe_share("completed", "rows")))


def region_unit_monthly_quantity(classified: DataFrame, units=INVENTORY_UNITS) -> DataFrame:
    """Rows and quantity per (region, year, month of start, unit) for the
    weight and volume units; null regions are their own group."""
    rows = with_start_month(classified.filter(F.col("unit").isin(list(units))))
    return rows.groupBy("region", "year", "month", "unit").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.coalesce(F.col("delivery_quantity"), F.lit(0.0))).alias("quantity"))


def _top_per_group(counts: DataFrame, group: str, item: str, k: int) -> DataFrame:
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy(group).orderBy(F.desc("rows"), F.asc(item))))
    return ranked.filter(F.col("rank") <= k)


def top_customers_per_category(classified: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sold-to customers with most rows in each category, ties to the
    smaller customer number, with the smallest customer name seen."""
    counts = (classified.filter(F.col("sold_to_party").isNotNull())
              .groupBy("category", "sold_to_party").agg(
                  F.count(F.lit(1)).alias("rows"), F.min("customer_name").alias("customer_name")))
    return _top_per_group(counts, "category", "sold_to_party", k).select(
        "category", "sold_to_party", F.col("rank").cast("int"), F.col("rows").cast("bigint"),
        "customer_name")


def top_issues_per_category(classified: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent normalised issue texts per category ('' counts)."""
    counts = (classified.filter(F.col("work_item_text").isNotNull())
              .groupBy("category", F.col("work_item_text").alias("issue"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return _top_per_group(counts, "category", "issue", k).select(
        "category", "issue", F.col("rank").cast("int"), F.col("rows").cast("bigint"))


def issue_word_counts(classified: DataFrame) -> DataFrame:
    """Per (category, word): occurrences across the category's texts and the
    number of rows containing the word.

    Texts are counted first, so each distinct text is split once however often
    it repeats.  Its words are sorted, so equal ones stand together and the first
    of them counts the text's rows; the work grows in line with the text's length.
    """
    texts = (classified.filter(F.col("work_item_text").isNotNull()
                               & (F.col("work_item_text") != ""))
             .groupBy("category", "work_item_text").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("_words", F.array_sort(F.split("work_item_text", " "))))
    marked = F.transform("_words", lambda w, i: F.struct(
        w.alias("word"), ((i == 0) | (F.get("_words", i - 1) != w)).alias("first")))
    words = texts.select("category", "n", F.inline(marked))
    return words.groupBy("category", "word").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.sum(F.when(F.col("first"), F.col("n"))).cast("bigint").alias("rows"))


def multi_item_tickets(classified: DataFrame) -> DataFrame:
    """Tickets with two or more classified rows: rows, distinct categories and
    whether APEX and COMMAND tasks are involved."""
    return (classified.filter(F.col("ticket").isNotNull()).groupBy("ticket").agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_distinct("category").cast("bigint").alias("categories"),
                F.bool_or(contains_ci("task_text", APEX_TOKEN)).alias("has_apex"),
                F.bool_or(contains_ci("task_text", COMMAND_TOKEN)).alias("has_command"))
            .filter(F.col("rows") >= 2))


def coordinator_workload_share(classified: DataFrame) -> DataFrame:
    """Each billing coordinator's rows, distinct ids and share of all rows."""
    agg = (classified.filter(F.col("billing_coordinator").isNotNull())
           .groupBy("billing_coordinator").agg(
               F.count(F.lit(1)).cast("bigint").alias("rows"),
               F.count_distinct("id").cast("bigint").alias("incidents")))
    total = F.sum("rows").over(Window.partitionBy())
    return agg.withColumn("row_share", round2(safe_share(F.col("rows"), total)))


def days_spent_histogram(classified: DataFrame, cap: int = 30) -> DataFrame:
    """Rows per (category, whole days spent), ``cap`` standing for ``cap`` or more."""
    bucket = F.least(days_spent("start_serial", "end_serial"), F.lit(cap)).cast("int")
    return classified.groupBy("category", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def month_over_month_change(classified: DataFrame) -> DataFrame:
    """Rows per (agent, category, month) against the previous calendar month.

    The previous month is found by an equi-join on the month index, so a gap
    month counts as 0 instead of taking the last month that had rows.
    """
    monthly = (with_start_month(classified)
               .groupBy("agent", "category", "year", "month")
               .agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("_idx", F.col("year") * 12 + F.col("month") - 1))
    prev = monthly.select("agent", "category", (F.col("_idx") + 1).alias("_idx"),
                          F.col("rows").alias("prev_rows"))
    joined = monthly.join(prev, ["agent", "category", "_idx"], "left")
    prev_rows = F.coalesce(F.col("prev_rows"), F.lit(0)).cast("bigint")
    return joined.select("agent", "category", F.col("year").cast("int"),
                         F.col("month").cast("int"), F.col("rows").cast("bigint"),
                         prev_rows.alias("prev_rows"),
                         (F.col("rows") - prev_rows).cast("bigint").alias("change"))


def median_days_by_coordinator(classified: DataFrame) -> DataFrame:
    """Exact lower median of whole days spent per billing coordinator.

    Days are counted per value first; the running count then runs over that
    histogram, which is as small as the number of distinct day values.
    """
    hist = (classified.filter(F.col("billing_coordinator").isNotNull())
            .groupBy("billing_coordinator",
                     days_spent("start_serial", "end_serial").alias("days"))
            .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("billing_coordinator")
    ranked = hist.withColumns({
        "_cum": F.sum("c").over(w.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)),
        "_rows": F.sum("c").over(w),
    })
    target = F.ceil(F.col("_rows") / F.lit(2))
    return (ranked.filter(F.col("_cum") >= target)
            .groupBy("billing_coordinator").agg(
                F.first("_rows").cast("bigint").alias("rows"),
                F.min("days").cast("bigint").alias("median_days")))


def region_coordinator_rollup(classified: DataFrame) -> DataFrame:
    """Rows, distinct ids and completed rows rolled up from plant to
    coordinator to region to the grand total; ``level`` 3..0 tells the
    grouping apart from null values in the data."""
    agg = classified.rollup("region", "billing_coordinator", "plant").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("id").cast("bigint").alias("incidents"),
        F.count_if(F.col("object_type") == COMPLETED_STATE).cast("bigint").alias("completed"),
        (F.lit(3) - F.grouping("region") - F.grouping("billing_coordinator")
         - F.grouping("plant")).cast("int").alias("level"))
    return agg.select("level", "region", "billing_coordinator", "plant", "rows", "incidents",
                      "completed")


def sales_district_summary(work_items: DataFrame, identity=("source_file", "source_row")) -> DataFrame:
    """Volume, completion and quantity per (sales office, sales district) over
    distinct rows; copies of a row (equal on ``identity``) count once."""
    distinct_rows = work_items.dropDuplicates(list(identity))
    done_id = F.when(F.col("object_type") == COMPLETED_STATE, F.col("id"))
    agg = distinct_rows.groupBy("sales_office", "sales_district").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("id").cast("bigint").alias("items"),
        F.count_distinct(done_id).cast("bigint").alias("completed_items"),
        F.sum(F.coalesce(F.col("delivery_quantity"), F.lit(0.0))).alias("quantity"))
    return agg.withColumn("completion_rate", round2(safe_share("completed_items", "items")))


def change_from_previous_month(monthly: DataFrame, keys, measures) -> DataFrame:
    """Monthly rows (with ``year`` and ``month``) next to the same keys'
    values of the previous calendar month (null when that month has no row)
    and the change.  The previous month is matched by month index, so a gap
    month is not skipped over."""
    keys = list(keys)
    idx = F.col("year") * 12 + F.col("month") - 1
    cur = monthly.withColumn("_idx", idx)
    prev = cur.select(*keys, (F.col("_idx") + 1).alias("_idx"),
                      *[F.col(m).alias(f"prev_{m}") for m in measures])
    joined = cur.join(prev, keys + ["_idx"], "left")
    out = [*keys, F.col("year").cast("int"), F.col("month").cast("int")]
    for m in measures:
        out += [F.col(m), F.col(f"prev_{m}"), (F.col(m) - F.col(f"prev_{m}")).alias(f"{m}_change")]
    return joined.select(*out)
