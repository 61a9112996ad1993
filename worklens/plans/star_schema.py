"""Facts and shared dimensions for reporting tools, which grow extract by extract.

Under the root folder, ``dimensions`` has a partition for each dimension and ``facts`` one for
each extract.  Members are only ever added, before the facts that need them, and an extract
replaces its own facts.  So a load that stopped half-way is repaired by running it again,
and loading an extract twice changes nothing.  One load may run at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions import lenient_integer
from worklens.operators.prepare import categorize
from worklens.plans.history_merge import add_extracts, read_if_present

#: Each dimension and the work-item column that its members come from.
DIMENSIONS = {"customer": "sold_to_party", "product": "product_code", "agent": "agent", "task": "task_text", "plant": "plant"}
MEMBER_SCHEMA = "member string, member_key bigint, dimension string"


def _members(spark: SparkSession, root: str) -> DataFrame:
    found = read_if_present(spark, MEMBER_SCHEMA, f"{root}/dimensions")
    return spark.createDataFrame([], MEMBER_SCHEMA) if found is None else found


def _add_members(rows: DataFrame, root: str) -> None:
    """Number the values of ``rows`` that no dimension has yet; all others keep their keys."""
    known = _members(rows.sparkSession, root)
    last = known.agg(F.max("member_key")).first()[0]
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(c).alias("member")) for d, c in DIMENSIONS.items())))
    new = rows.select(values.alias("v")).select("v.*").distinct().alias("new").join(
        known.alias("known"), F.expr("new.dimension = known.dimension and new.member <=> known.member"), "left_anti")
    # Unique numbers without sorting the members in one task; they have gaps.
    key = F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)
    new.select("member", key.alias("member_key"), "dimension").write.mode("append").partitionBy("dimension").parquet(f"{root}/dimensions")


def load_extracts(work_items: DataFrame, root: str) -> None:
    """Add whole extracts to the facts and their new members to the dimensions.

    Rows equal in source_file and source_row are copies and count once.  Null is a member
    like any other, and every fact has a key for each dimension.
    """
    rows = work_items.dropDuplicates(["source_file", "source_row"]).withColumn("plant", lenient_integer("plant").cast("string"))
    _add_members(rows, root)
    members = _members(work_items.sparkSession, root)
    for dimension, column in DIMENSIONS.items():
        own = members.filter(F.col("dimension") == dimension).select(
            F.col("member").alias("_member"), F.col("member_key").alias(f"{dimension}_key"))
        rows = rows.join(own, F.col(column).eqNullSafe(F.col("_member")), "left").drop("_member", column)
    add_extracts(rows, f"{root}/facts")


def facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per physical work-item row, with a key for each dimension."""
    return spark.read.parquet(f"{root}/facts").drop("part")


def dimension_members(spark: SparkSession, root: str, taxonomy: DataFrame) -> DataFrame:
    """Every member of every dimension with its key, label and number of facts.

    A customer's label is its newest name, a task's label its category; others have none.
    """
    rows = facts(spark, root)
    keys = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_key").alias("member_key")) for d in DIMENSIONS)))
    counts = rows.select(keys.alias("k")).groupBy("k.dimension", "k.member_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    names = (rows.filter("customer_name is not null").groupBy(F.col("customer_key").alias("member_key"))
             .agg(F.max_by("customer_name", F.struct("extracted_at", "source_file", "source_row")).alias("name"))
             .withColumn("dimension", F.lit("customer")))
    label = F.when(F.col("dimension") == "task", F.col("category")).otherwise(F.col("name"))
    return (categorize(_members(spark, root), taxonomy, "member").join(names, ["dimension", "member_key"], "left")
            .join(counts, ["dimension", "member_key"], "left")
            .select("dimension", "member", "member_key", label.alias("label"), F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")))
