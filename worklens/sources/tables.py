"""Table readers with declared schemas and the source-header mapping."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.functions import lenient_day_number, lenient_integer, lenient_number, normalize_text
from worklens.schema import (
    DAY_COLUMNS,
    DIRECTORY_HEADERS,
    HEADER_TO_COLUMN,
    REQUIRED_COLUMNS,
    SOURCE_COLUMNS,
    WORK_ITEM_SCHEMA,
    require_columns,
)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored under ``root`` (``<root>/<name>.<fmt>``)."""
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")


def _rename_headers(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename source headers to snake_case names once; other columns pass."""
    renames = {c: mapping[c] for c in df.columns if c in mapping}
    return df.withColumnsRenamed(renames) if renames else df


def _cast_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns named in ``schema`` to their declared type, in place.

    Text becomes a number where it holds one, and a day number where it holds a date;
    other text in such a column becomes null.
    """
    declared = {f.name: f.dataType for f in schema.fields}

    def cast(column: str, kind: str):
        if kind != "string":
            return F.col(column).cast(declared[column])
        if column in DAY_COLUMNS:
            return lenient_day_number(column)
        if declared[column] == T.DoubleType():
            return lenient_number(column)
        return F.col(column).try_cast(declared[column])

    casts = {c: cast(c, t) for c, t in df.dtypes if c in declared and t != declared[c].simpleString()}
    return df.withColumns(casts) if casts else df


def curate_work_items(raw: DataFrame) -> DataFrame:
    """Curate raw work items: source headers renamed once, declared types,
    normalised ``work_item_text``; fails naming missing report columns.

    One output row per input row; unknown extra columns pass through.
    """
    df = _rename_headers(raw, HEADER_TO_COLUMN)
    require_columns(df, REQUIRED_COLUMNS, "work-item table")
    df = _cast_declared(df, WORK_ITEM_SCHEMA)
    return df.withColumn("work_item_text", normalize_text("work_item_text"))


def _with_lineage(raw: DataFrame) -> DataFrame:
    """Add source_file, source_row and extracted_at where files lack them: the
    path, the row counted as in a sheet with headers in row 1, and the file's time.

    Rows are counted for each block of a file first, so a large file stays split.
    """
    absent = [c for c in ("source_file", "source_row", "extracted_at") if c not in raw.columns]
    if not absent:
        return raw
    rows = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                      F.col("_metadata.file_modification_time").alias("_time"), F.monotonically_increasing_id().alias("_order"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("_file", "_block").agg(F.min("_order").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    values = {"source_file": F.col("_file"), "extracted_at": F.col("_time"),
              "source_row": F.col("_order") - F.col("_first") + F.col("_before") + 2}
    # There are few blocks, so the rows need no shuffle.
    return (rows.join(F.broadcast(blocks), ["_file", "_block"]).withColumns({c: values[c] for c in absent})
            .drop("_file", "_block", "_time", "_order", "_first", "_before"))


def load_work_items(spark: SparkSession, paths, fmt: str = "parquet", normalize: bool = True,
                    **options) -> DataFrame:
    """Load work-item extracts from Parquet or CSV files.

    CSV files are read with every column as text (no schema inference), then
    the 23 source headers are mapped to snake_case names and the declared types
    are applied; dates may be day numbers or ISO dates.  Quoted cells may hold line
    breaks and doubled quotes.  ``source_file`` is taken from a folder name
    ``source_file=...`` if there is one, else it is the file's path.  With
    ``normalize=True`` the work-item text is normalised as the reports expect.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, inferSchema=False, multiLine=True, escape='"', enforceSchema=False)
    raw = _with_lineage(reader.options(**options).load(paths))
    if normalize:
        return curate_work_items(raw)
    df = _rename_headers(raw, HEADER_TO_COLUMN)
    return _cast_declared(df, WORK_ITEM_SCHEMA)


def load_plant_directory(spark_or_df, path: str = None, fmt: str = "parquet") -> DataFrame:
    """Load the plant directory and add ``plant_key``, its lenient plant number.

    Accepts either a session and a path or an already loaded DataFrame.  The
    directory's workbook headers (``Plant``, ``BILLING COORDINATORS`` ...) are
    mapped to snake_case.  Fails when there is no plant column.  Rows pass
    unchanged, repeats kept.
    """
    if isinstance(spark_or_df, DataFrame):
        df = spark_or_df
    else:
        df = spark_or_df.read.format(fmt).option("header", "true").load(path)
    df = _rename_headers(df, dict(DIRECTORY_HEADERS))
    require_columns(df, ["plant"], "plant directory")
    return df.withColumn("plant_key", lenient_integer("plant"))


def load_task_categories(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the task taxonomy (list_position, task_text, category)."""
    df = spark.read.format(fmt).option("header", "true").load(path)
    require_columns(df, ["task_text", "category"], "task taxonomy")
    return df


def schema_check(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Which of the 23 expected source columns ``df`` has, case ignored.

    Reads only the schema, never fails, and does not list extra columns.
    """
    present = {c.lower() for c in df.columns}
    rows = [(name, i, name.lower() in present) for i, name in enumerate(SOURCE_COLUMNS)]
    schema = "column_name string, position int, present boolean"
    return spark.createDataFrame(rows, schema)
