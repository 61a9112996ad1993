"""Incremental ingest of a landing folder of workbooks.

Layout under the target root:

* ``rows/run=<token>``: the rows of the workbooks that one run decoded;
* ``loaded``: one row per workbook version ingested: path, modification_time, run.

A run decodes the latest version of each workbook unless that version or a later
one is logged, writes the rows into a folder of its own and logs the versions
last.  Readers take each workbook's rows from the run that the log names for its
latest version, so a changed file replaces its earlier rows, also when it has no
rows left, and the folder of a stopped run counts for nothing.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.plans.history_merge import read_if_present
from worklens.schema import WORKBOOK_ROW_SCHEMA
from worklens.session import checkpointed
from worklens.sources.workbooks import decode_workbooks

LOADED = "path string, modification_time timestamp, run string"
_ROWS = T.StructType([*WORKBOOK_ROW_SCHEMA.fields, T.StructField("run", T.StringType())])


def _loaded(spark: SparkSession, root: str) -> DataFrame:
    """(path, loaded_time, run): the latest logged version of every workbook."""
    log = read_if_present(spark, LOADED, f"{root}/loaded")
    log = spark.createDataFrame([], LOADED) if log is None else log
    return log.groupBy("path").agg(F.max("modification_time").alias("loaded_time"),
                                   F.max_by("run", "modification_time").alias("run"))


def ingest_new_workbooks(spark: SparkSession, files: DataFrame, root: str) -> int:
    """Ingest the workbooks of ``files`` that are new or newer than the version
    loaded before; returns how many."""
    root, run = root.rstrip("/"), uuid.uuid4().hex
    latest = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    todo = checkpointed(latest.join(_loaded(spark, root), "path", "left")
                        .filter("loaded_time is null or modification_time > loaded_time")
                        .select("path", "modification_time", F.lit(run).alias("run")))
    count = todo.count()
    if count:
        contents = files.join(todo, ["path", "modification_time"], "left_semi")
        decode_workbooks(contents).write.parquet(f"{root}/rows/run={run}")
        todo.write.mode("append").parquet(f"{root}/loaded")
    return count


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the latest version of every workbook under ``root``, in the source schema."""
    root = root.rstrip("/")
    rows = read_if_present(spark, _ROWS, f"{root}/rows")
    if rows is None:
        return spark.createDataFrame([], WORKBOOK_ROW_SCHEMA)
    current = _loaded(spark, root).select(F.col("path").alias("source_file"), "run")
    return rows.join(current, ["source_file", "run"], "left_semi").select(*WORKBOOK_ROW_SCHEMA.names)
