"""How work items develop over time: figures as known month by month, the daily
backlog, steps between states, incidents that come back, and active items.

An item that lasts long or changes often is never spread over its days: changes are
counted where they happen and summed up afterwards.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.config import COMPLETED_STATE, SERIAL_MAX, SERIAL_MIN, SERIAL_ORIGIN
from worklens.functions import lenient_integer, serial_to_timestamp, utc_wall_clock
from worklens.operators.history import STATE_ORDER

# Size of the distinct counts' sketches: 2^14 cells keep the error below 1 %.
SKETCH_SIZE = 14


def _is_completed() -> Column:
    return F.coalesce(F.col("object_type") == COMPLETED_STATE, F.lit(False))


def _month_number(time: Column) -> Column:
    return (F.year(time) * 12 + F.month(time) - 1).cast("int")


def _year_and_month(number: str, year: str, month: str) -> list[Column]:
    return [F.expr(f"int({number} div 12)").alias(year), F.expr(f"int({number} % 12 + 1)").alias(month)]


def _day(serial: str) -> Column:
    """Whole day number of ``serial``; null outside the calendar."""
    return F.when(F.col(serial).between(SERIAL_MIN, SERIAL_MAX), F.floor(serial))


def _day_numbers(*dates: str) -> list[Column]:
    return [F.datediff(F.lit(date).cast("date"), F.lit(SERIAL_ORIGIN).cast("date")).cast("bigint") for date in dates]


def _date(day: str) -> Column:
    return F.date_add(F.lit(SERIAL_ORIGIN).cast("date"), F.col(day).cast("int"))


def monthly_development(work_items: DataFrame) -> DataFrame:
    """Each work month's items, completed items and quantity as known at the end of each extract month.

    An id counts in the month of its start, in its latest state known by then.  Each
    state is counted once for the span of months in which it was the latest, so the
    work on items does not grow with the number of extract months.
    """
    known = _month_number(utc_wall_clock("extracted_at")).alias("known")
    state = F.struct(_month_number(serial_to_timestamp("start_serial")).alias("month"), _is_completed().alias("completed"),
                     F.coalesce("delivery_quantity", F.lit(0.0)).alias("quantity"))
    states = work_items.filter("id is not null").groupBy("id", known).agg(F.max_by(state, F.struct(*STATE_ORDER)).alias("state"))
    until = F.lead("known").over(Window.partitionBy("id").orderBy("known"))
    spans = (states.withColumn("until", until).filter("state.month is not null").groupBy("state.month", "known", "until").agg(
        F.count(F.lit(1)).alias("items"), F.count_if("state.completed").alias("completed"), F.sum("state.quantity").alias("quantity")))

    months = work_items.select(known).distinct()
    before = months.select("known", F.lag("known").over(Window.orderBy("known")).alias("before"))
    last = F.coalesce(F.col("until") - 1, months.agg(F.max("known")).scalar())
    figures = (spans.select("month", "items", "completed", "quantity", F.explode(F.sequence("known", last)).alias("known"))
               .join(before, "known").groupBy("month", "known", "before")
               .agg(*[F.sum(c).alias(c) for c in ("items", "completed", "quantity")]))
    in_order = Window.partitionBy("month").orderBy("known")
    previous = F.when(F.lag("known").over(in_order) == F.col("before"), F.lag("items").over(in_order)).otherwise(0)
    return figures.withColumn("items_added", F.col("items") - previous).select(
        *_year_and_month("month", "year", "month"), *_year_and_month("known", "known_year", "known_month"),
        "items", "completed", "quantity", "items_added")


def daily_backlog(latest: DataFrame, first: str, last: str) -> DataFrame:
    """Items opened, closed and still open per agent on every day from ``first`` to ``last``.

    ``latest`` has one row for each item.  Openings and closings are counted per day and
    then summed up, so an item open for years costs no more than any other.
    """
    begin, end = _day_numbers(first, last)
    opens = _day("start_serial")
    closes = F.when(_is_completed(), F.greatest(opens, F.coalesce(_day("end_serial"), opens)))
    events = (latest.select("agent", opens.alias("opens"), closes.alias("closes")).filter("opens is not null")
              .select("agent", F.expr("stack(2, opens, 1L, 0L, closes, 0L, 1L) as (day, opened, closed)"))
              .filter("day is not null").groupBy("agent", F.least(F.greatest("day", begin - 1), end + 1).alias("day"))
              .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    every_day = events.select("agent").distinct().select(
        "agent", F.explode(F.sequence(begin, end)).alias("day"), F.lit(0).cast("bigint").alias("opened"), F.lit(0).cast("bigint").alias("closed"))
    days = events.unionByName(every_day).groupBy("agent", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("agent").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("open_items", F.sum(F.col("opened") - F.col("closed")).over(so_far))
            .filter(F.col("day").between(begin, end)).select("agent", _date("day").alias("day"), "opened", "closed", "open_items"))


def state_transitions(work_items: DataFrame) -> DataFrame:
    """How often each state of an item follows another, and after how many days.

    A visit to a state lasts over all successive extracts that give it, so repeated
    rows change nothing; the order in which extracts arrived does not matter.
    """
    in_order = Window.partitionBy("id").orderBy(*STATE_ORDER)
    rows = work_items.filter("id is not null and object_type is not null").select("id", "object_type", *STATE_ORDER)
    visits = rows.withColumn("before", F.lag("object_type").over(in_order)).filter("before is null or before <> object_type")
    steps = visits.select(F.col("object_type").alias("from_state"), F.lead("object_type").over(in_order).alias("to_state"),
                          (F.unix_micros(F.lead("extracted_at").over(in_order)) - F.unix_micros("extracted_at")).alias("micros"))
    counts = steps.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("visits"), (F.avg("micros") / 86_400_000_000).alias("mean_days"))
    share = F.col("visits") / F.sum("visits").over(Window.partitionBy("from_state")) * 100
    return counts.select("from_state", "to_state", "visits", share.alias("visit_share"), "mean_days")


def recurring_incidents(items: DataFrame, days: int = 30) -> DataFrame:
    """How often a customer has the same kind of incident at the same plant again
    within ``days`` after one was completed.

    ``items`` has one row for each item, with its category.  Time is cut into slots of
    ``days``.  A closed item looks for the next start in its own slot, which also
    holds the first two starts of the slot after it; one pass in time order finds it,
    so a busy plant's items are never paired with each other.
    """
    key = ["sold_to_party", "plant", "category"]
    rows = (items.withColumn("plant", lenient_integer("plant")).filter("sold_to_party is not null and plant is not null")
            .select(*key, "id", "start_serial", F.when(_is_completed(), F.col("end_serial")).alias("end_serial")))
    slot = lambda serial: F.floor(F.col(serial) / days)
    starts = rows.filter("start_serial is not null").select(*key, slot("start_serial").alias("slot"), F.col("start_serial").alias("time"), "id")
    # Of two starts at least one is another item's.
    first = F.row_number().over(Window.partitionBy(*key, "slot").orderBy("time", "id"))
    borrowed = starts.withColumn("place", first).filter("place <= 2").drop("place").withColumn("slot", F.col("slot") - 1)
    ends = rows.filter("end_serial is not null").select(*key, slot("end_serial").alias("slot"), F.col("end_serial").alias("time"), "id", F.lit(True).alias("closes"))
    events = starts.unionByName(borrowed).withColumn("closes", F.lit(False)).unionByName(ends)

    # From the latest event to the earliest; starts at the time of an end come after it, as they do not follow it.
    backwards = Window.partitionBy(*key, "slot").orderBy(F.desc("time"), F.desc("closes"), F.desc("id"))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(~F.col("closes"), F.struct("time", "id"))
    linked = events.withColumn("next", F.last(start, ignorenulls=True).over(later))
    # What follows an item's own start, for items that end before they start.
    linked = linked.withColumn("after", F.last(F.when(~F.col("closes"), F.struct("time", "id", F.col("next.time").alias("then"))), ignorenulls=True).over(later))
    returned = F.when(F.col("after.id") == F.col("id"), F.col("after.then")).otherwise(F.col("after.time")) - F.col("time")
    closed = linked.filter("closes").select("plant", "category", returned.alias("days")).withColumn("days", F.when(F.col("days") <= days, F.col("days")))
    return closed.groupBy("plant", "category").agg(
        F.count(F.lit(1)).alias("closed_items"), F.count("days").alias("recurred_items"),
        (F.count("days") / F.count(F.lit(1)) * 100).alias("recurrence_rate"), F.avg("days").alias("mean_days_to_return"))


def store_summaries(work_items: DataFrame, path: str) -> None:
    """Store which items each agent was active on, as one sketch for each day and extract.

    An item is active on the days on which it starts and ends.
    A later extract adds its own and reads no earlier rows; an extract loaded again
    replaces what it stored before.  Each extract must be given whole.
    """
    days = F.explode(F.array_distinct(F.array_compact(F.array(_day("start_serial"), _day("end_serial"))))).alias("day")
    summaries = work_items.filter("id is not null").select("source_file", "agent", "id", days).groupBy("source_file", "agent", "day").agg(
        F.hll_sketch_agg("id", SKETCH_SIZE).alias("items"))
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path))


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, agent, day, items) of all extracts stored under ``path``."""
    return spark.read.schema("agent string, day bigint, items binary, source_file string").parquet(path)


def rolling_active_items(summaries: DataFrame, first: str, last: str, days: int = 90) -> DataFrame:
    """Distinct items active per agent in the ``days`` up to each day from ``first`` to ``last``.

    Reads only ``stored_summaries``, of any number of extracts.  Days are grouped
    into blocks as long as the window.  A window is then the end of one block and the
    beginning of the next, both of which one pass over the block gives.
    """
    begin, end = _day_numbers(first, last)
    known = summaries.filter(F.col("day").between(begin - days + 1, end)).groupBy("agent", "day").agg(F.hll_union_agg("items").alias("items"))
    every_day = summaries.select("agent").distinct().select("agent", F.explode(F.sequence(begin - days + 1, end)).alias("day"), F.lit(None).cast("binary").alias("items"))
    blocks = known.unionByName(every_day).groupBy("agent", "day").agg(F.max("items").alias("items")).withColumn(
        "block", F.floor((F.col("day") - begin) / days))

    def so_far(order):
        block = Window.partitionBy("agent", "block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return F.when(F.count("items").over(block) > 0, F.hll_union_agg("items").over(block))

    parts = blocks.select("agent", "day", so_far("day").alias("head"), so_far(F.desc("day")).alias("tail"))
    heads = parts.filter(F.col("day") >= begin).select("agent", "day", "head", F.lit(None).cast("binary").alias("tail"))
    tails = parts.select("agent", (F.col("day") + days - 1).alias("day"), F.lit(None).cast("binary").alias("head"), "tail")
    both = heads.unionByName(tails.filter(F.col("day") <= end)).groupBy("agent", "day").agg(F.max("head").alias("head"), F.max("tail").alias("tail"))
    window = F.coalesce(F.hll_union("head", "tail"), "head", "tail")
    return both.select("agent", _date("day").alias("day"), F.coalesce(F.hll_sketch_estimate(window), F.lit(0)).cast("double").alias("active_items"))
