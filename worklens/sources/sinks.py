"""Writers for named tables and the extract-month partitioned store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions import utc_wall_clock


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` as table ``name`` under ``root``, replacing an earlier version."""
    path = table_path(root, name)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_tables(tables: dict, root: str, fmt: str = "parquet") -> dict:
    """Write each named table under one root folder; returns name -> path."""
    return {name: write_table(df, root, name, fmt) for name, df in tables.items()}


def read_tables(spark: SparkSession, root: str, names, schemas: dict = None,
                fmt: str = "parquet") -> dict:
    """Read named tables back from ``root``, optionally with declared schemas."""
    out = {}
    for name in names:
        reader = spark.read.format(fmt)
        if schemas and name in schemas:
            reader = reader.schema(schemas[name])
        out[name] = reader.load(table_path(root, name))
    return out


def with_extract_month(df: DataFrame, column: str = "extracted_at") -> DataFrame:
    """Add ``extract_year`` and ``extract_month``: the UTC calendar month of the extract."""
    utc = utc_wall_clock(column)
    return df.withColumns({"extract_year": F.year(utc), "extract_month": F.month(utc)})


def write_partitioned_by_extract_month(df: DataFrame, path: str) -> DataFrame:
    """Store work items partitioned by extract year and month.

    Uses dynamic partition overwrite: a rewrite replaces exactly the months
    present in its input and keeps every other month, so a monthly rerun only
    touches its own partitions and readers can prune the others.  Returns the
    stored table read back with the input's column order and types.
    """
    staged = with_extract_month(df)
    (staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_year", "extract_month")
        .parquet(path))
    spark = df.sparkSession
    return spark.read.schema(staged.schema).parquet(path).select(*staged.columns)
