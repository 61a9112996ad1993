"""Sessions of continuous work: runs of items whose starts are at most a gap apart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ONE_HOUR = 1.0 / 24.0


def work_sessions(classified: DataFrame, key: str = "agent", gap: float = ONE_HOUR) -> DataFrame:
    """Sessions per ``key`` over ``start_serial`` day numbers: a session ends
    when the next start is more than ``gap`` days after the previous one.

    Rows are first bucketed into slots of half the gap; two starts in one slot
    are less than ``gap`` apart, so a slot never holds a session break and can
    be reduced to (first, last, items) by an ordinary aggregation.  Only those
    slot summaries, whose number is bounded by the covered time span and not
    by the row count, are ordered per key to find breaks, so a busy key never
    sorts its raw rows in one task.
    """
    rows = classified.filter(F.col("start_serial").isNotNull())
    slot = F.floor(F.col("start_serial") / F.lit(gap / 2.0))
    slots = rows.groupBy(key, slot.alias("_slot")).agg(
        F.min("start_serial").alias("first"), F.max("start_serial").alias("last"),
        F.count(F.lit(1)).alias("items"))
    order = Window.partitionBy(key).orderBy("_slot")
    prev_last = F.lag("last").over(order)
    flagged = slots.withColumn(
        "_new", F.when(prev_last.isNull() | (F.col("first") - prev_last > F.lit(gap)), 1)
        .otherwise(0))
    numbered = flagged.withColumn(
        "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("items").cast("bigint").alias("items")).select(
        key, "session_start", "session_end", "items")
