"""The latest state of every work item, from extracts that arrive one by one.

Each extract is a partition of its own under the history's folder.  Merging an extract
writes only its partition, so a replay or a run after a stop replaces what was there and
nothing is lost or counted twice.  The latest state is one aggregation over the extracts,
in which their order of arrival plays no part.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from worklens.operators.history import latest_per_id


def read_if_present(spark: SparkSession, schema: T.StructType, path: str):
    """The Parquet table at ``path`` with ``schema``, or None when nothing is there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def add_extracts(extracts: DataFrame, path: str, part: str = "source_file") -> None:
    """Store the rows of ``extracts`` under ``path``, one partition for each value of
    ``part``; those that are there already are replaced.  Each part must be given whole."""
    (extracts.withColumn("part", F.col(part).cast("string")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))


def stored_extracts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows stored under ``path``; none before the first extract."""
    rows = read_if_present(spark, schema, path)
    return spark.createDataFrame([], schema) if rows is None else rows


def rows_without_id(extracts: DataFrame) -> DataFrame:
    """The rows that have no id and so no history, once for each physical row."""
    return extracts.filter(F.col("id").isNull()).dropDuplicates(["source_file", "source_row"])


def merge_extract_history(spark: SparkSession, work_items: DataFrame, root: str) -> DataFrame:
    """Merge the extracts in ``work_items`` into the history under ``root``.

    Writes the latest states as table ``latest`` and the rows without an id as
    table ``without_id``, and returns the former.
    """
    add_extracts(work_items, f"{root}/extracts")
    extracts = stored_extracts(spark, f"{root}/extracts", work_items.schema)
    rows_without_id(extracts).write.mode("overwrite").parquet(f"{root}/without_id")
    latest_per_id(extracts).write.mode("overwrite").parquet(f"{root}/latest")
    return spark.read.schema(work_items.schema).parquet(f"{root}/latest")
