"""Helpers to compare a Spark result with DuckDB reference SQL as multisets."""

import datetime
import math

import duckdb

TABLES = ("work_items", "plant_directory", "plant_directory_snapshots", "task_categories")


def duckdb_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized_rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_result(spark_df, con, sql):
    result = con.execute(sql)
    duck_cols = [c[0].lower() for c in result.description]
    assert [c.lower() for c in spark_df.columns] == duck_cols
    got = normalized_rows(spark_df.collect())
    want = normalized_rows(result.fetchall())
    assert len(got) == len(want)
    assert got == want
