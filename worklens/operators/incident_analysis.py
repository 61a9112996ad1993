"""What drives incidents: how long they take, which follow each other on a delivery
ticket, and where each category concentrates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.config import COMPLETED_STATE, SERIAL_MAX, SERIAL_MIN

#: Fields of classified work items in which a category may concentrate.
DRIVER_COLUMNS = ("plant", "region", "billing_coordinator", "sales_office", "sales_district", "sold_to_party",
                  "product_code", "truck_type", "unit", "agent")
#: Day number of 1970-01-01.
EPOCH_SERIAL = 25569


def _in_calendar(serial: str) -> Column:
    return F.when(F.col(serial).between(SERIAL_MIN, SERIAL_MAX), F.col(serial))


def completion_time_curve(items: DataFrame) -> DataFrame:
    """The share of each category's incidents still open after so many days (Kaplan-Meier).

    ``items`` holds each item once, with its category.  Items without a start or, if
    completed, without an end are left out.  An open item counts as at risk up to the
    day on which it was last extracted, so it neither shortens the curve nor stops it.
    """
    start, completed = _in_calendar("start_serial"), F.coalesce(F.col("object_type") == COMPLETED_STATE, F.lit(False))
    last_seen = F.unix_micros("extracted_at") / F.lit(86_400_000_000.0) + EPOCH_SERIAL
    end = F.when(completed, _in_calendar("end_serial")).otherwise(last_seen)
    by_days = (items.select("category", completed.alias("completed"), F.greatest(F.floor(end - start), F.lit(0)).alias("days"),
                            (start.isNotNull() & end.isNotNull()).alias("usable"))
               .filter("usable").groupBy("category", "days")
               .agg(F.count(F.lit(1)).alias("items"), F.count_if("completed").alias("completed")))
    # One row for each category and day number is left, however many items there are.
    longer = Window.partitionBy("category").orderBy(F.desc("days"))
    shorter = Window.partitionBy("category").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (by_days.withColumn("at_risk", F.sum("items").over(longer)).filter("completed > 0")
            .withColumn("open_share", F.product(1 - F.col("completed") / F.col("at_risk")).over(shorter))
            .select("category", F.col("days").cast("bigint"), "at_risk", "completed", "open_share"))


def _without_repeats(df: DataFrame, column: str) -> DataFrame:
    """``df`` with an array column in which no element equals the one before it."""
    return df.withColumn(column, F.filter(column, lambda x, k: (k == 0) | (x != F.get(F.col(column), k - 1))))


def ticket_incident_paths(items: DataFrame) -> DataFrame:
    """The sequences of incident categories on delivery tickets, with the tickets that
    have them, their items and the mean days from the first start to the last.

    ``items`` holds each item once, with its category; those without a ticket or a start
    are left out.  A category that directly repeats the one before is listed once.  The
    items of each day are put in order and shortened first, so a ticket with very many
    items is spread over as many groups as it has days.
    """
    of_day = (items.withColumn("start", _in_calendar("start_serial")).filter("ticket is not null and start is not null")
              .groupBy("ticket", F.floor("start").alias("day"))
              .agg(F.sort_array(F.collect_list(F.struct("start", "id", "category"))).alias("ordered"),
                   F.count(F.lit(1)).alias("items"), F.min("start").alias("first"), F.max("start").alias("last"))
              .withColumn("path", F.col("ordered.category")))
    of_ticket = (_without_repeats(of_day, "path").groupBy("ticket")
                 .agg(F.sort_array(F.collect_list(F.struct("day", "path"))).alias("ordered"), F.sum("items").alias("items"),
                      (F.max("last") - F.min("first")).alias("days"))
                 .withColumn("path", F.flatten("ordered.path")))
    return (_without_repeats(of_ticket, "path").groupBy(F.array_join("path", " > ").alias("path"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.sum("items").alias("items"), F.avg("days").alias("mean_days")))


def value_counts(classified: DataFrame, columns=DRIVER_COLUMNS) -> DataFrame:
    """(category, attribute, value, rows): how often each value of ``columns`` occurs in each category."""
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in columns)))
    return (classified.select("category", values.alias("v")).groupBy("category", "v.attribute", "v.value")
            .agg(F.count(F.lit(1)).alias("rows")))


def incident_drivers(counts: DataFrame) -> DataFrame:
    """Where each category is more frequent than the volume explains.

    ``counts`` is the stored result of ``value_counts``.  ``lift`` compares a category's rows
    with a value to those expected if the category were equally frequent everywhere.
    """
    one_attribute = counts.filter(F.col("attribute") == DRIVER_COLUMNS[0])
    # One row for each category.
    sizes = (one_attribute.groupBy("category").agg(F.sum("rows").alias("category_rows"))
             .withColumn("all_rows", F.sum("category_rows").over(Window.partitionBy())))
    expected = F.col("value_rows") * F.col("category_rows") / F.col("all_rows")
    return (counts.withColumn("value_rows", F.sum("rows").over(Window.partitionBy("attribute", "value")))
            .join(F.broadcast(sizes), "category")
            .select("category", "attribute", "value", "rows", "value_rows", expected.alias("expected_rows"),
                    (F.col("rows") / expected).alias("lift")))
