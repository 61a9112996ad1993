"""The monthly reports of many inputs at once, such as all workbooks of past months.

One plan computes each report for all inputs together, with the input as a further
grouping key.  Every table is partitioned by input, so running some inputs again replaces
theirs and leaves the others alone.  Besides its rows, each input has one empty row in
every table, so its partition is there, and replaced, also when a report has no rows.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.config import REPORT_AGENTS
from worklens.operators import prepare as P
from worklens.plans.monthly import DETAIL_HEADERS, REPORT_TABLES, SCORECARD_HEADERS, report_tables
from worklens.sources.workbooks import decode_workbooks

_INPUT = "source_file"


def _replace(report: DataFrame, inputs: DataFrame, path: str) -> None:
    """Store the rows of ``report`` for all ``inputs`` of this run."""
    rows = report.withColumn("is_row", F.lit(True)).unionByName(inputs.select(_INPUT, F.lit(False).alias("is_row")), allowMissingColumns=True)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_INPUT).parquet(path)


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Report ``name`` of all inputs, with report headers."""
    return spark.read.parquet(f"{root}/{name}").filter("is_row").drop("is_row")


def write_reports(rows: DataFrame, inputs: DataFrame, root: str) -> DataFrame:
    """Write the seven report tables of every input and return their manifest.

    ``rows`` are classified work items; ``inputs`` (source_file) lists all inputs of this
    run, those without rows included.  Returns source_file, table_name, path and
    row_count, which are also kept in ``<root>/manifest``.
    """
    spark = rows.sparkSession
    detail = P.detail_rows(rows)
    _replace(detail.select(*(F.col(c) if c == _INPUT else F.col(c).alias(DETAIL_HEADERS.get(c, c)) for c in detail.columns)), inputs, f"{root}/detail")
    columns = {header: name for name, header in DETAIL_HEADERS.items()}
    written = read_report(spark, root, "detail").join(inputs, _INPUT, "left_semi")
    written = written.select(*(F.col(f"`{c}`").alias(columns.get(c, c)) for c in written.columns))
    for name, table in report_tables(written, [_INPUT, "agent"]).items():
        _replace(table, inputs, f"{root}/{name}")

    counts = [spark.read.parquet(f"{root}/{name}").join(inputs, _INPUT, "left_semi").groupBy(_INPUT).agg(F.count_if("is_row").alias("row_count"))
              .select(_INPUT, F.lit(name).alias("table_name"), F.lit(f"{root}/{name}").alias("path"), "row_count") for name in REPORT_TABLES]
    _replace(reduce(DataFrame.unionByName, counts), inputs, f"{root}/manifest")
    return read_report(spark, root, "manifest").join(inputs, _INPUT, "left_semi")


def backfill_workbooks(files: DataFrame, directory: DataFrame, taxonomy: DataFrame, root: str, agents=REPORT_AGENTS) -> DataFrame:
    """Run the monthly job for every workbook of a binary-file listing; returns the manifest.

    Each workbook is reported on alone: the same item in another one doesn't matter.
    """
    times = files.select(F.col("path").alias(_INPUT), F.col("modification_time").alias("extracted_at"))
    items = decode_workbooks(files).join(times, _INPUT)
    return write_reports(P.classify_work_items(items, directory, taxonomy, agents), times.select(_INPUT), root)


def scorecards(spark: SparkSession, root: str) -> DataFrame:
    """The agents' scorecards of every input, with the library's column names."""
    table = read_report(spark, root, "agent_performance")
    return table.select(_INPUT, *(F.col(f"`{header}`").alias(name) for name, header in SCORECARD_HEADERS.items()))
