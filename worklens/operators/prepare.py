"""Preparation steps of the monthly job: clean, enrich, restrict, classify.

Each step is a narrow transformation.  The plant directory and the taxonomy are
small dimensions that Spark broadcasts by their size in bytes, so the whole chain
up to classification then runs without shuffling the work items; the allow-list filter
is a plain predicate on a stored column, which Catalyst pushes into the scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.config import (
    APEX_TOKEN,
    COMMAND_TOKEN,
    COMPLETED_STATE,
    INVENTORY_TASKS,
    INVENTORY_UNITS,
    LOCK_PHRASE,
    OTHER_CATEGORY,
    REPORT_AGENTS,
)
from worklens.functions import (
    calendar_fields,
    contains_ci,
    lenient_timestamp,
    has_lock_phrase,
    lenient_integer,
    normalize_text,
    normalized_has_phrase,
    serial_to_timestamp,
    signed_days,
    signed_days_between,
)
from worklens.schema import require_columns


def normalize_column(df: DataFrame, column: str = "work_item_text") -> DataFrame:
    """Replace ``column`` by its normalised text; no-op when it is absent."""
    if column not in df.columns:
        return df
    return df.withColumn(column, normalize_text(column))


def exclude_lock_messages(df: DataFrame, column: str = "work_item_text",
                          phrase: str = LOCK_PHRASE, normalized: bool = False) -> DataFrame:
    """Drop rows whose text holds the lock message; null text is kept.

    Without ``normalized`` the text is compared after white-space clean-up
    (NBSP, zero-width characters, BOM and runs of white space become one space,
    trimmed, lower-cased); the column itself is not altered.
    """
    require_columns(df, [column], "work-item table")
    return df.filter(~has_lock_phrase(column, phrase, normalized))


def directory_dimension(directory: DataFrame) -> DataFrame:
    """Join-ready directory: lenient ``plant_key`` plus the attached columns."""
    require_columns(directory, ["plant"], "plant directory")
    key = F.col("plant_key") if "plant_key" in directory.columns else lenient_integer("plant")
    return directory.select(
        key.alias("plant_key"),
        F.col("billing_coordinator"),
        F.col("region"),
        F.col("market_name"),
        F.col("stronghold").alias("stronghold_coord"),
    )


def enrich_plants(df: DataFrame, directory: DataFrame, match_null_keys: bool = False) -> DataFrame:
    """Attach coordinator, region and market from the plant directory.

    Inner equi-join on the lenient plant number of both sides; ``plant``
    becomes that bigint.  A plant listed k times gives k rows.  Null numbers
    never match unless ``match_null_keys`` is set, in which case every row
    without a number pairs with every directory row without one.
    """
    require_columns(df, ["plant"], "work-item table")
    dim = directory_dimension(directory)
    left = df.withColumn("plant", lenient_integer("plant"))
    cond = (left["plant"].eqNullSafe(dim["plant_key"]) if match_null_keys
            else left["plant"] == dim["plant_key"])
    joined = left.join(dim, cond, "inner")
    return joined.select(*[left[c] for c in df.columns],
                         dim["billing_coordinator"], dim["region"], dim["market_name"],
                         dim["stronghold_coord"])


def filter_agents(df: DataFrame, agents=REPORT_AGENTS, column: str = "agent") -> DataFrame:
    """Keep rows whose agent is exactly one of ``agents``; null agents drop,
    an empty list keeps nothing, ``None`` keeps everything."""
    if agents is None:
        return df
    agents = list(agents)
    if not agents:
        return df.filter(F.lit(False))
    return df.filter(F.col(column).isin(agents))


def taxonomy_lookup(taxonomy: DataFrame) -> DataFrame:
    """One row per task text; a task listed twice takes its larger list position."""
    require_columns(taxonomy, ["task_text", "category"], "task taxonomy")
    if "list_position" in taxonomy.columns:
        return taxonomy.groupBy("task_text").agg(
            F.max_by("category", "list_position").alias("category"))
    return taxonomy.groupBy("task_text").agg(F.last("category").alias("category"))


def categorize(df: DataFrame, taxonomy: DataFrame, column: str = "task_text",
               default: str = OTHER_CATEGORY) -> DataFrame:
    """Add ``category`` by exact lookup of the task text in the taxonomy.

    Unknown or null task text gives ``default``.  The lookup is a broadcast
    left join against the (size-checked) taxonomy, so rows never shuffle.
    """
    require_columns(df, [column], "work-item table")
    lookup = (taxonomy_lookup(taxonomy).withColumnRenamed("task_text", "_task").withColumnRenamed(
            "category", "_category"))
    joined = df.join(lookup, df[column] == lookup["_task"], "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(lookup["_category"], F.lit(default)).alias("category"))


def classify_work_items(work_items: DataFrame, directory: DataFrame, taxonomy: DataFrame,
                        agents=REPORT_AGENTS, match_null_keys: bool = False) -> DataFrame:
    """The monthly job's core, as one lazy plan.

    (1) normalise the work-item text, (2) drop lock messages (null text stays),
    (3) inner-join the plant directory on lenient plant numbers, (4) keep the
    report agents, (5) add the category.  Repeated input rows stay repeated.
    """
    require_columns(work_items, ["work_item_text", "plant", "task_text", "agent"],
                    "work-item table")
    # The lock test reads the raw text (normalising only rows that can match),
    # so the filter does not evaluate the normalisation a second time.
    df = work_items.filter(~normalized_has_phrase("work_item_text"))
    df = normalize_column(df)
    df = enrich_plants(df, directory, match_null_keys)
    df = filter_agents(df, agents)
    return categorize(df, taxonomy)


STAGES = ("input", "phrase_filter", "plant_join", "agent_filter", "detail")


def classify_observed(work_items: DataFrame, directory: DataFrame, taxonomy: DataFrame,
                      agents=REPORT_AGENTS, match_null_keys: bool = False):
    """The classified detail rows together with row counts observed at each
    stage while they are computed (no extra pass over the data).

    Returns ``(rows, observations)``; after an action on ``rows`` (such as
    writing the detail table), ``observed_funnel`` turns the observations into
    the stage table.  Observation points stop filters from being pushed into
    the scan, so use this only when the counts of a run are wanted.
    """
    from pyspark.sql import Observation
    marks = {name: Observation(f"stage_{name}") for name in STAGES}

    def mark(df, name):
        return df.observe(marks[name], F.count(F.lit(1)).alias("rows"))

    df = mark(work_items, "input")
    df = mark(df.filter(~normalized_has_phrase("work_item_text")), "phrase_filter")
    df = mark(enrich_plants(normalize_column(df), directory, match_null_keys), "plant_join")
    df = mark(filter_agents(df, agents), "agent_filter")
    df = mark(detail_rows(categorize(df, taxonomy)), "detail")
    return df, marks


def observed_funnel(spark, observations) -> DataFrame:
    """Stage table (stage_no, stage, rows_in, rows_out, rows_removed) from the
    observations of ``classify_observed``, once its rows have been computed."""
    counts = [int(observations[name].get["rows"]) for name in STAGES]
    rows, previous = [], counts[0]
    for i, (name, out) in enumerate(zip(STAGES, counts)):
        rows.append((i + 1, name, previous, out, previous - out))
        previous = out
    return spark.createDataFrame(
        rows, "stage_no int, stage string, rows_in bigint, rows_out bigint, rows_removed bigint")


def detail_rows(classified: DataFrame) -> DataFrame:
    """The detail report: classified rows that have a plant, all columns."""
    return classified.filter(F.col("plant").isNotNull())


def system_subset(classified: DataFrame, token: str) -> DataFrame:
    """Rows whose task text names a source system (case ignored)."""
    return classified.filter(contains_ci("task_text", token))


def apex_subset(classified: DataFrame) -> DataFrame:
    return system_subset(classified, APEX_TOKEN)


def command_subset(classified: DataFrame) -> DataFrame:
    return system_subset(classified, COMMAND_TOKEN)


def inventory_scope(classified: DataFrame, tasks=INVENTORY_TASKS,
                    units=INVENTORY_UNITS, keys=("agent",)) -> DataFrame:
    """Goods-issue inventory rows in tons, tonnes or cubic yards.

    Tests the exact task text (not the category) and the exact unit.
    """
    return (classified
            .filter(F.col("task_text").isin(list(tasks)) & F.col("unit").isin(list(units)))
            .select("region", "plant", "unit", "delivery_quantity", *keys, "task_text"))


def with_start_time(df: DataFrame) -> DataFrame:
    """Add ``start_time`` (TIMESTAMP_NTZ) from the ``start_serial`` day number."""
    return df.withColumn("start_time", serial_to_timestamp("start_serial"))


def derived_fields(df: DataFrame) -> DataFrame:
    """Add calendar and duration fields without touching the input columns.

    start_time, year, month, month_name, ISO week, days_since_ticket (signed),
    is_completed (exact 'COMPLETED') and incident_id (lenient plant number,
    '_', ticket; null when either part is null).  The start may be stored as
    a day number, as text or as a timestamp.  Fields whose inputs are absent
    are skipped.
    """
    cols = set(df.columns)
    types = dict(df.dtypes)
    new = {}
    if "start_serial" in cols:
        start = lenient_timestamp("start_serial", types["start_serial"])
        new["start_time"] = start
        new.update(calendar_fields(start))
    if {"start_serial", "ticket_serial"} <= cols:
        if types["start_serial"] == types["ticket_serial"] == "double":
            new["days_since_ticket"] = signed_days("start_serial", "ticket_serial")
        else:
            new["days_since_ticket"] = signed_days_between(*(
                lenient_timestamp(c, types[c]) for c in ("start_serial", "ticket_serial")))
    if "object_type" in cols:
        new["is_completed"] = F.when(F.col("object_type") == COMPLETED_STATE, 1).otherwise(0)
    if {"plant", "ticket"} <= cols:
        plant_no = lenient_integer("plant").cast("string")
        new["incident_id"] = F.concat(plant_no, F.lit("_"), F.col("ticket"))
    return df.withColumns(new)


def split_by_category(classified: DataFrame, order=None) -> dict:
    """One lazy subset per category that has rows, in taxonomy order with
    other categories after it and ``Other`` last.  Only category names are
    collected; each subset is a filter over the same input."""
    from worklens.plans.monthly import category_order_numbers
    names = [r[0] for r in classified.select("category").distinct().collect()]
    numbers = category_order_numbers(names)
    ordered = sorted(numbers, key=numbers.get)
    return {name: classified.filter(F.col("category") == name) for name in ordered}
