"""Data-quality diagnostics and stage accounting of the monthly job.

Counts that follow a join are computed from per-key counts on both sides
instead of materialising the join, so a fan-out never multiplies the work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.config import LOCK_PHRASE, OTHER_CATEGORY, REPORT_AGENTS
from worklens.functions import lenient_integer, normalized_has_phrase
from worklens.operators.prepare import directory_dimension


def _directory_key_counts(directory: DataFrame) -> DataFrame:
    """Rows per non-null lenient plant number of the directory (bounded by its size)."""
    return (directory_dimension(directory).filter(F.col("plant_key").isNotNull())
            .groupBy("plant_key").agg(F.count(F.lit(1)).alias("listings")))


def _after_phrase_filter(work_items: DataFrame) -> DataFrame:
    """Work items whose normalised text holds no lock message (null text kept)."""
    return work_items.filter(~normalized_has_phrase("work_item_text", LOCK_PHRASE))


def quality_profile(df: DataFrame, identity=None) -> DataFrame:
    """Long-form profile: row count, nulls per column, duplicate rows, distinct
    plant texts and distinct task texts (0 when the column is absent).

    Duplicates compare all columns with null equal to null.  When ``identity``
    names columns that already identify a physical row (rows equal there are
    copies), only those columns are shuffled to count duplicates.  Nulls are
    counted in one pass over all columns, distinct texts in one over theirs.
    """
    cols = df.columns
    row_key = list(identity) if identity else cols
    texts = {"distinct_plants": "plant", "distinct_tasks": "task_text"}
    counted = [("rows", None, F.count(F.lit(1)))]
    counted += [("nulls", c, F.count_if(F.col(f"`{c}`").isNull())) for c in cols]
    distinct = [(name, None, F.count_distinct(c) if c in cols else F.lit(0)) for name, c in texts.items()]

    def long_form(rows, figures):
        totals = rows.agg(*[value.cast("bigint").alias(f"_v{i}") for i, (_, _, value) in enumerate(figures)])
        return totals.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("metric"), F.lit(column).cast("string").alias("column_name"),
                     F.col(f"_v{i}").alias("value")) for i, (name, column, _) in enumerate(figures)])))

    pairs = df.select(*[c for c in texts.values() if c in cols]).distinct()
    profile = long_form(df, counted).unionByName(long_form(pairs, distinct))

    copies = df.groupBy(*[F.col(f"`{c}`") for c in row_key]).agg(F.count(F.lit(1)).alias("c"))
    duplicates = copies.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("value")).select(
        F.lit("duplicate_rows").alias("metric"), F.lit(None).cast("string").alias("column_name"),
        F.col("value").cast("bigint"))
    return profile.unionByName(duplicates)


def unmatched_plants(work_items: DataFrame, directory: DataFrame) -> DataFrame:
    """Lenient plant numbers used by work items (after the lock-message filter)
    that no directory row has, with the rows they lose in the join."""
    used = (_after_phrase_filter(work_items)
            .select(lenient_integer("plant").alias("plant"))
            .filter(F.col("plant").isNotNull())
            .groupBy("plant").agg(F.count(F.lit(1)).alias("rows")))
    known = _directory_key_counts(directory).select("plant_key")
    return used.join(known, used["plant"] == known["plant_key"], "left_anti").select(
        "plant", F.col("rows").cast("bigint"))


def unmatched_plant_examples(work_items: DataFrame, directory: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest unmatched plant numbers, as examples for a log line."""
    return unmatched_plants(work_items, directory).orderBy("plant").limit(n)


def join_coverage(work_items: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows entering the plant join, rows it returns (fan-out included), match
    rate in percent (unrounded, null without input) and rows lost."""
    keys = (_after_phrase_filter(work_items).select(lenient_integer("plant").alias("k"))
            .groupBy("k").agg(F.count(F.lit(1)).alias("rows")))
    listed = _directory_key_counts(directory)
    joined = keys.join(listed, keys["k"] == listed["plant_key"], "left")
    totals = joined.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.col("rows") * F.coalesce(F.col("listings"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("rows_after"),
    )
    return totals.select(
        "rows_before", "rows_after",
        (F.try_divide(F.col("rows_after").cast("double"), F.col("rows_before").cast("double"))
         * F.lit(100.0)).alias("match_rate"),
        (F.col("rows_before") - F.col("rows_after")).alias("rows_lost"),
    )


def stage_funnel(work_items: DataFrame, directory: DataFrame, agents=REPORT_AGENTS) -> DataFrame:
    """Rows in and out of each stage of the monthly job, in one pass.

    Join output is counted as the sum of directory listings per row, which
    equals the rows the inner join would return without building them.
    """
    listed = _directory_key_counts(directory)
    agent_ok = F.col("agent").isin(list(agents)) if agents else F.lit(agents is None)
    rows = (work_items
            .select(normalized_has_phrase("work_item_text").alias("lock"),
                    lenient_integer("plant").alias("k"),
                    agent_ok.alias("agent_ok")))
    joined = rows.join(listed, rows["k"] == listed["plant_key"], "left")
    fan = F.coalesce(F.col("listings"), F.lit(0))
    kept = ~F.col("lock")
    totals = joined.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(kept).alias("s2"),
        F.coalesce(F.sum(F.when(kept, fan)), F.lit(0)).alias("s3"),
        F.coalesce(F.sum(F.when(kept & F.col("agent_ok"), fan)), F.lit(0)).alias("s4"),
    )
    def stage(no, name, rows_in, rows_out):
        return F.struct(F.lit(no).alias("stage_no"), F.lit(name).alias("stage"),
                        F.col(rows_in).alias("rows_in"), F.col(rows_out).alias("rows_out"))

    stages = F.array(
        stage(1, "input", "s1", "s1"),
        stage(2, "phrase_filter", "s1", "s2"),
        stage(3, "plant_join", "s2", "s3"),
        stage(4, "agent_filter", "s3", "s4"),
        stage(5, "detail", "s4", "s4"),
    )
    out = totals.select(F.inline(stages))
    return out.select(
        F.col("stage_no").cast("int"), "stage",
        F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint"),
        (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("rows_removed"))


def category_counts(classified: DataFrame) -> DataFrame:
    """Rows per category, and whether the category is a classified one."""
    return (classified.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
            .select("category", F.col("rows").cast("bigint"),
                    (F.col("category") != OTHER_CATEGORY).alias("classified")))


def system_counts(classified: DataFrame) -> DataFrame:
    """Rows naming APEX and rows naming COMMAND in their task text."""
    from worklens.functions import contains_ci
    return classified.agg(
        F.count_if(contains_ci("task_text", "apex")).cast("bigint").alias("apex_rows"),
        F.count_if(contains_ci("task_text", "command")).cast("bigint").alias("command_rows"),
    )


def agent_counts(classified: DataFrame, agents=REPORT_AGENTS) -> DataFrame:
    """Rows per listed agent, 0 for a listed agent without rows."""
    spark = classified.sparkSession
    listed = spark.createDataFrame([(a,) for a in agents], "agent string")
    counts = classified.groupBy("agent").agg(F.count(F.lit(1)).alias("rows"))
    return (listed.join(counts, "agent", "left")
            .select("agent", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def duplicate_rows(df: DataFrame, identity=None) -> DataFrame:
    """Groups of rows identical in every column that occur more than once:
    the group's source_file, source_row and id, and its number of copies.

    ``identity`` may name columns that already identify a physical row (rows
    equal there are copies); then only those columns are shuffled.
    """
    key = list(identity) if identity else df.columns
    extra = [c for c in ("source_file", "source_row", "id") if c not in key]
    groups = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), *[F.min(c).alias(c) for c in extra])
    return (groups.filter(F.col("copies") > 1)
            .select("source_file", "source_row", "id", F.col("copies").cast("bigint")))


def directory_duplicate_plants(directory: DataFrame) -> DataFrame:
    """Lenient plant numbers listed by two or more directory rows, with the
    number of listings and of distinct coordinators among them."""
    dim = directory_dimension(directory).filter(F.col("plant_key").isNotNull())
    return (dim.groupBy("plant_key").agg(
                F.count(F.lit(1)).alias("listings"),
                F.count_distinct("billing_coordinator").alias("coordinators"))
            .filter(F.col("listings") >= 2)
            .select(F.col("plant_key").alias("plant"), F.col("listings").cast("bigint"),
                    F.col("coordinators").cast("bigint")))


def _loose_key(c):
    """Task or agent text with surrounding white space trimmed, case ignored."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def unmapped_tasks(work_items: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Task texts without an exact taxonomy match, with their rows and the
    category of a taxonomy task equal after trimming and ignoring case."""
    counts = work_items.groupBy("task_text").agg(F.count(F.lit(1)).alias("rows"))
    exact = taxonomy.select(F.col("task_text").alias("_t")).distinct()
    unknown = counts.join(exact, counts["task_text"] == exact["_t"], "left_anti")
    pos = F.col("list_position") if "list_position" in taxonomy.columns else F.lit(0)
    near = (taxonomy.select(_loose_key(F.col("task_text")).alias("_k"), pos.alias("_p"),
                        F.col("category"))
        .groupBy("_k").agg(F.max_by("category", "_p").alias("near_category")))
    keyed = unknown.withColumn("_k", _loose_key(F.col("task_text")))
    return (keyed.join(near, "_k", "left")
            .select("task_text", F.col("rows").cast("bigint"), "near_category"))


def plant_code_audit(work_items: DataFrame, directory: DataFrame) -> DataFrame:
    """Each distinct plant text as typed (null is one row): its lenient number,
    whether the directory lists that number, and the rows using the text."""
    counts = (work_items.groupBy(F.col("plant").alias("plant_text"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("plant_number", lenient_integer("plant_text")))
    known = _directory_key_counts(directory).select("plant_key")
    joined = counts.join(known, counts["plant_number"] == known["plant_key"], "left")
    return joined.select("plant_text", "plant_number",
                         F.col("plant_key").isNotNull().alias("listed"),
                         F.col("rows").cast("bigint"))


def agent_code_audit(work_items: DataFrame, agents=REPORT_AGENTS) -> DataFrame:
    """Agent values that miss the allow-list only by case or surrounding white
    space, with the listed code they stand for and the rows the exact match loses."""
    counts = (work_items.filter(F.col("agent").isNotNull())
              .groupBy("agent").agg(F.count(F.lit(1)).alias("rows")))
    canonical = _loose_key(F.col("agent"))
    listed = list(agents)
    return (counts.filter(~F.col("agent").isin(listed) & canonical.isin(listed))
            .select("agent", canonical.alias("canonical"), F.col("rows").cast("bigint")))


def validate_work_items(work_items: DataFrame, directory: DataFrame, taxonomy: DataFrame,
                        agents=REPORT_AGENTS) -> DataFrame:
    """Every work item with ``reasons`` (the monthly job's rules it fails, in
    order: lock_message, no_plant_number, plant_not_listed, agent_not_listed,
    unknown_task) and ``valid`` (no reason).  Columns are otherwise unchanged."""
    from worklens.operators.prepare import taxonomy_lookup
    known = (_directory_key_counts(directory).select(
        F.col("plant_key").alias("_plant_key")))
    tasks = taxonomy_lookup(taxonomy).select(F.col("task_text").alias("_task"))
    number = lenient_integer("plant")
    df = work_items.withColumn("_number", number)
    df = df.join(known, df["_number"] == known["_plant_key"], "left")
    df = df.join(tasks, df["task_text"] == tasks["_task"], "left")
    checks = [
        ("lock_message", normalized_has_phrase("work_item_text")),
        ("no_plant_number", F.col("_number").isNull()),
        ("plant_not_listed", F.col("_number").isNotNull() & F.col("_plant_key").isNull()),
        ("agent_not_listed", F.coalesce(~F.col("agent").isin(list(agents)), F.lit(True))
         if agents else F.lit(True)),
        ("unknown_task", F.col("_task").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (df.select(*[work_items[c] for c in work_items.columns], reasons.alias("reasons"))
            .withColumn("valid", F.size("reasons") == 0))


def split_validated(validated: DataFrame, path: str) -> DataFrame:
    """Store validated rows once, partitioned by ``valid``: the ``valid=true``
    folder is the curated table, ``valid=false`` the quarantine with reasons.
    Returns the stored rows read back."""
    validated.write.mode("overwrite").partitionBy("valid").parquet(path)
    spark = validated.sparkSession
    return spark.read.schema(validated.schema).parquet(path).select(*validated.columns)


def curated_rows(spark: SparkSession, path: str) -> DataFrame:
    """The valid rows of a stored validation, without the check columns."""
    return spark.read.parquet(path).filter(F.col("valid")).drop("reasons", "valid")


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """The failing rows of a stored validation, with their reasons."""
    return spark.read.parquet(path).filter(~F.col("valid"))


def extract_file_summary(work_items: DataFrame, identity=("source_file", "source_row")) -> DataFrame:
    """Load audit per extract file: rows, exact duplicates, distinct ids, null
    ids, start range and extraction time range.

    Copies are found on ``identity`` (rows equal there are copies), so the
    first aggregation shuffles only narrow keys and the per-file step works on
    one row per physical row.
    """
    per_row = work_items.groupBy(*identity).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("id"),
        F.min("start_serial").alias("smin"), F.max("start_serial").alias("smax"),
        F.min("extracted_at").alias("emin"), F.max("extracted_at").alias("emax"))
    return per_row.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("duplicate_rows"),
        F.count_distinct("id").cast("bigint").alias("ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("copies"))), F.lit(0))
        .cast("bigint").alias("null_ids"),
        F.min("smin").alias("min_start"), F.max("smax").alias("max_start"),
        F.min("emin").alias("first_extracted_at"), F.max("emax").alias("last_extracted_at"))


def late_extract_rows(work_items: DataFrame) -> DataFrame:
    """Per extract file: rows, rows whose work started more than one month
    before the extract's month, and the greatest such lateness in months."""
    from worklens.functions import serial_to_timestamp, utc_wall_clock
    start = serial_to_timestamp("start_serial")
    extracted = utc_wall_clock("extracted_at")
    late = ((F.year(extracted) * 12 + F.month(extracted))
            - (F.year(start) * 12 + F.month(start)) - 1)
    rows = work_items.select("source_file", late.alias("late"))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("late") > 0).cast("bigint").alias("late_rows"),
        F.max("late").cast("int").alias("max_months_late"))
