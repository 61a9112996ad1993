"""The plant directory over time, and reports with the directory of their time.

Snapshots of the directory are filed now and then.  What they say about a plant
holds from one snapshot to the next, so any past month can be restated with
the coordinators it really had.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.config import REPORT_AGENTS
from worklens.functions import lenient_integer, normalized_has_phrase
from worklens.operators.prepare import categorize, filter_agents
from worklens.schema import require_columns
from worklens.sources.sinks import with_extract_month

ENTRY_COLUMNS = ("plant", "billing_coordinator", "region", "market_name", "stronghold")


def snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """(``ENTRY_COLUMNS``, taken_at, listings): each distinct entry of every snapshot.

    ``plant`` becomes the lenient plant number.  Rows equal in taken_at and
    source_row are copies and count once; listings counts the others.
    """
    require_columns(snapshots, [*ENTRY_COLUMNS, "taken_at", "source_row"], "directory snapshots")
    rows = snapshots.dropDuplicates(["taken_at", "source_row"]).withColumn("plant", lenient_integer("plant"))
    return rows.groupBy(*ENTRY_COLUMNS, "taken_at").agg(F.count(F.lit(1)).alias("listings"))


def validity_periods(entries: DataFrame) -> DataFrame:
    """Each entry with the periods in which successive snapshots held it unchanged.

    valid_from is the first snapshot of a period, valid_to the first one after it,
    null for what the newest snapshot still says.  Only the times of the snapshots
    are ordered as a whole; entries are ordered one by one.
    """
    times = entries.select("taken_at").distinct()
    in_order = Window.orderBy("taken_at")
    numbered = times.select("taken_at", F.row_number().over(in_order).alias("number"), F.lead("taken_at").over(in_order).alias("next_at"))
    by_entry = Window.partitionBy(*ENTRY_COLUMNS, "listings").orderBy("number")
    runs = entries.join(numbered, "taken_at").withColumn("run", F.col("number") - F.row_number().over(by_entry))
    return runs.groupBy(*ENTRY_COLUMNS, "listings", "run").agg(
        F.min("taken_at").alias("valid_from"), F.max_by("next_at", "number").alias("valid_to")).drop("run")


def update_directory_history(snapshots: DataFrame, path: str) -> DataFrame:
    """Add ``snapshots`` to the directory history stored under ``path`` and return all of it.

    The entries of each snapshot are a partition of their own, which loading the
    snapshot again replaces, so repeats and stopped runs change nothing.  The periods are
    derived from the entries and written beside them.
    """
    spark = snapshots.sparkSession
    entries = snapshot_entries(snapshots).withColumn("snapshot", F.unix_micros("taken_at"))
    entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(f"{path}/entries")
    history = validity_periods(spark.read.schema(entries.schema).parquet(f"{path}/entries").drop("snapshot"))
    history.write.mode("overwrite").parquet(f"{path}/history")
    return spark.read.schema(history.schema).parquet(f"{path}/history")


def directory_at(history: DataFrame, at) -> DataFrame:
    """The rows of the directory as it stood at time ``at``."""
    moment = F.lit(at).cast("timestamp")
    valid = history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to"))))
    return valid.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("listings").cast("int")))).select(*ENTRY_COLUMNS)


def newest_before(times: DataFrame, marks: DataFrame, time: str, mark: str) -> DataFrame:
    """(time, mark): for each distinct ``time`` the newest ``mark`` at or before it, null if there is none.

    An as-of join by one sort of both: no time meets more than one mark.  Meant for
    distinct times, such as those of extracts, not for every row of a large table.
    """
    both = times.select(F.col(time), F.lit(None).cast(dict(marks.dtypes)[mark]).alias(mark)).distinct().unionByName(
        marks.select(F.col(mark).alias(time), F.col(mark)).distinct())
    # Of equal times, marks come first.
    so_far = Window.orderBy(F.col(time), F.col(mark).isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.select(time, F.last(mark, ignorenulls=True).over(so_far).alias("_newest"), F.col(mark).isNull().alias("_asked")).filter(
        "_asked").select(time, F.col("_newest").alias(mark))


def coordinator_restatement(work_items: DataFrame, snapshots: DataFrame, taxonomy: DataFrame, agents=REPORT_AGENTS) -> DataFrame:
    """Classified work items per extract month, coordinator and category, with the plant
    directory of their time (rows_then) and with the newest one (rows_now).

    The items are counted per extract, plant and category before they meet a
    directory, so the join does not grow with them.
    """
    kept = filter_agents(work_items.filter(~normalized_has_phrase("work_item_text")), agents)
    items = (categorize(kept.select("task_text", "extracted_at", lenient_integer("plant").alias("plant")), taxonomy)
             .filter("plant is not null").groupBy("extracted_at", "plant", "category").agg(F.count(F.lit(1)).alias("items")))
    entries = snapshot_entries(snapshots).filter("plant is not null").groupBy("taken_at", "plant", "billing_coordinator").agg(
        F.sum("listings").alias("listings"))
    taken = snapshots.select("taken_at").distinct()
    of_time = newest_before(items.select("extracted_at"), taken, "extracted_at", "taken_at")
    then = items.join(of_time, "extracted_at").join(entries, ["taken_at", "plant"])
    now = items.join(entries.filter(F.col("taken_at") == taken.agg(F.max("taken_at")).scalar()), "plant")
    rows = F.col("items") * F.col("listings")
    both = then.select("extracted_at", "billing_coordinator", "category", rows.alias("then"), F.lit(0).alias("now")).unionByName(
        now.select("extracted_at", "billing_coordinator", "category", F.lit(0).alias("then"), rows.alias("now")))
    return (with_extract_month(both).groupBy("extract_year", "extract_month", "billing_coordinator", "category")
            .agg(F.sum("then").alias("rows_then"), F.sum("now").alias("rows_now"))
            .withColumn("change", F.col("rows_now") - F.col("rows_then")))
