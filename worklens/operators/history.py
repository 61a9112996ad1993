"""Latest state of every work item across extracts, and what depends on it.

An item is extracted again in later months (for example once it is
completed).  Its latest state is the row with the latest ``extracted_at``;
ties go to the larger ``source_file``, then the larger ``source_row`` (rows
equal there are copies).  The pick is a ``max_by`` aggregate, which Spark
combines partially on each map task, so an id repeated across many extracts
never collects in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.config import BACKLOG_AS_OF, COMPLETED_STATE

# Order in which states of the same id supersede each other.
STATE_ORDER = ("extracted_at", "source_file", "source_row")


def latest_per_id(df: DataFrame, key="id") -> DataFrame:
    """One row per non-null ``key`` (a column name, or several that together
    identify an item): its latest state, columns unchanged."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    latest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]),
                      F.struct(*[F.col(c) for c in STATE_ORDER]))
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (df.filter(present).groupBy(*keys).agg(latest.alias("_s"))
            .select([F.col("_s")[c].alias(c) for c in cols]))


def latest_backlog_states(work_items: DataFrame) -> DataFrame:
    """Latest states with only the columns that the backlog reports read."""
    return latest_per_id(work_items.select("id", "agent", "object_type", "start_serial", *STATE_ORDER))


def snapshot_as_of(work_items: DataFrame, as_of) -> DataFrame:
    """Every work item as known at ``as_of``: latest state among the rows
    extracted at or before that time."""
    cutoff = F.lit(as_of).cast("timestamp")
    return latest_per_id(work_items.filter(F.col("extracted_at") <= cutoff))


def open_backlog(latest: DataFrame, as_of: float = BACKLOG_AS_OF) -> DataFrame:
    """Open items per agent (as stored; null is its own group) in their latest
    state: count, oldest start day and mean age in days at ``as_of``.

    Open means the state is not exactly 'COMPLETED'.
    """
    is_open = F.coalesce(F.col("object_type") != COMPLETED_STATE, F.lit(True))
    age = F.lit(float(as_of)) - F.col("start_serial")
    return (latest.filter(is_open).groupBy("agent").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_items"),
        F.min("start_serial").alias("oldest_start"),
        F.avg(age).alias("mean_age_days")))


def repeated_ids(work_items: DataFrame, identity=("source_file", "source_row")) -> DataFrame:
    """Ids present in two or more distinct rows: distinct rows, extracts,
    first and last extraction time and distinct states.

    Copies of a physical row (equal on ``identity``, and so in all columns) count once.
    All rows of an id meet in one of ``spark.sql.shuffle.partitions`` parts, which Spark does
    not merge into larger ones.  Each kind of distinct value is counted on its own in there, so a
    task's memory holds the ids of a small part only, and no row is multiplied.
    """
    parts = int(work_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = work_items.filter(F.col("id").isNotNull()).repartition(parts, "id")
    first, last = F.min("extracted_at").alias("first_extracted_at"), F.max("extracted_at").alias("last_extracted_at")
    of_extracts = rows.groupBy("id", "source_file", *(c for c in identity if c != "source_file")).agg(first, last)
    of_extracts = of_extracts.groupBy("id", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("first_extracted_at").alias("first_extracted_at"), F.max("last_extracted_at").alias("last_extracted_at"))
    repeated = of_extracts.groupBy("id").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("source_file").cast("bigint").alias("extracts"),
        F.min("first_extracted_at").alias("first_extracted_at"), F.max("last_extracted_at").alias("last_extracted_at")).filter("rows >= 2")
    states = rows.select("id", "object_type").distinct().groupBy("id").agg(F.count("object_type").cast("bigint").alias("states"))
    return repeated.join(states, "id").select("id", "rows", "extracts", "first_extracted_at", "last_extracted_at", "states")


# Age buckets of open items, in days at the reference date: (label, lower bound).
AGE_BUCKETS = (("0-7", 0), ("8-30", 8), ("31-90", 31), ("91-365", 91), ("over 365", 366))


def backlog_aging(latest: DataFrame, as_of: float = BACKLOG_AS_OF) -> DataFrame:
    """Open items per agent (as stored) and age bucket at ``as_of``: whole
    days from start of work.  Items that start after ``as_of`` are in bucket 'not
    started', those without a start in 'unknown'."""
    is_open = F.coalesce(F.col("object_type") != COMPLETED_STATE, F.lit(True))
    age = F.floor(F.lit(float(as_of)) - F.col("start_serial"))
    bucket = F.lit("unknown")
    order = F.lit(len(AGE_BUCKETS) + 1)
    bucket = F.when(age < 0, F.lit("not started")).otherwise(bucket)
    order = F.when(age < 0, F.lit(0)).otherwise(order)
    for i, (label, low) in enumerate(AGE_BUCKETS):
        bucket = F.when(age >= low, F.lit(label)).otherwise(bucket)
        order = F.when(age >= low, F.lit(i + 1)).otherwise(order)
    rows = latest.filter(is_open).select("agent", bucket.alias("age_bucket"),
                                         order.alias("bucket_no"))
    return rows.groupBy("agent", "age_bucket", "bucket_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("open_items")).select(
        "agent", "age_bucket", F.col("bucket_no").cast("int"), "open_items")
