"""Sources and sinks: source headers, declared types, required columns, named
tables and the extract-month partitioned store."""

import pytest
from pyspark.sql import functions as F

from worklens.plans import jobs
from worklens.schema import SOURCE_HEADERS, WORK_ITEM_SCHEMA
from worklens.sources import load_plant_directory, load_work_items, schema_check
from worklens.sources.sinks import (
    read_tables,
    with_extract_month,
    write_partitioned_by_extract_month,
    write_tables,
)
from worklens.sources.tables import curate_work_items

from oracle import normalized_rows


def _with_source_headers(df):
    return df.withColumnsRenamed({name: header for header, name in SOURCE_HEADERS})


def test_csv_with_source_headers_loads_like_the_table(spark, small_dir, scratch):
    wi = jobs.work_items(spark, small_dir)
    raw = _with_source_headers(wi).withColumn(
        "extracted_at", F.date_format("extracted_at", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    (raw.write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").option("escape", '"')
     .csv(f"{scratch}/csv"))
    loaded = load_work_items(spark, f"{scratch}/csv", fmt="csv")
    assert [(f.name, f.dataType) for f in loaded.schema.fields] == \
        [(f.name, f.dataType) for f in WORK_ITEM_SCHEMA.fields]
    want = curate_work_items(wi)
    # CSV writes empty strings as empty fields, which read back as null.
    nullify = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
               for c, t in want.dtypes]
    assert normalized_rows(loaded.select(*nullify).collect()) == normalized_rows(want.select(*nullify).collect())


def test_missing_report_columns_are_named(spark, small_dir):
    wi = jobs.work_items(spark, small_dir).drop("agent", "unit")
    with pytest.raises(ValueError, match="agent, unit"):
        curate_work_items(wi)


def test_unknown_columns_pass_and_schema_check_ignores_case(spark, small_dir):
    wi = jobs.work_items(spark, small_dir).withColumn("extra", F.lit(1)).withColumnRenamed("plant", "PLANT")
    assert "extra" in curate_work_items(wi.withColumnRenamed("PLANT", "plant")).columns
    flags = {r.column_name: r.present for r in schema_check(spark, wi.drop("ticket")).collect()}
    assert flags["plant"] and not flags["ticket"] and len(flags) == 23


def test_directory_requires_plant(spark, small_dir):
    directory = jobs.plant_directory(spark, small_dir)
    assert load_plant_directory(directory).filter(F.col("plant_key") == 1042).count() == 1
    with pytest.raises(ValueError, match="plant"):
        load_plant_directory(directory.drop("plant"))


def test_named_tables_replace_earlier_versions(spark, small_dir, scratch):
    wi = jobs.work_items(spark, small_dir)
    write_tables({"work_items": wi.limit(3)}, scratch)
    write_tables({"work_items": wi, "plant_directory": jobs.plant_directory(spark, small_dir)}, scratch)
    back = read_tables(spark, scratch, ["work_items"], {"work_items": wi.schema})["work_items"]
    assert normalized_rows(back.collect()) == normalized_rows(wi.collect())


def test_month_store_rewrites_only_its_months(spark, small_dir, scratch):
    curated = curate_work_items(jobs.work_items(spark, small_dir))
    path = f"{scratch}/store"
    stored = write_partitioned_by_extract_month(curated, path)
    months = stored.select("extract_year", "extract_month").distinct().orderBy("extract_year", "extract_month").collect()
    first = months[0]
    in_first = (F.col("extract_year") == first[0]) & (F.col("extract_month") == first[1])
    first_rows = stored.filter(in_first).count()
    replacement = with_extract_month(curated).filter(in_first).limit(1).drop(
        "extract_year", "extract_month")
    write_partitioned_by_extract_month(replacement, path)
    after = spark.read.parquet(path)
    assert after.filter((F.col("extract_year") == first[0]) & (F.col("extract_month") == first[1])).count() == 1
    assert after.count() == curated.count() - first_rows + 1
    assert after.filter(F.col("extract_month") == months[-1][1]).count() > 0


def test_raw_csv_gets_lineage_and_nulls_for_junk(spark, scratch):
    import csv
    import os
    from worklens.schema import SOURCE_HEADERS
    from worklens.sources.tables import load_work_items
    # A made-up extract with the source headers only.
    os.makedirs(f"{scratch}/raw")
    with open(f"{scratch}/raw/may.csv", "w", newline="") as f:
        out = csv.writer(f)
        out.writerow([header for header, _ in SOURCE_HEADERS])
        for quantity in ("n/a", "12.5", "7"):
            out.writerow([quantity if name == "delivery_quantity" else "1" for _, name in SOURCE_HEADERS])
    rows = load_work_items(spark, f"{scratch}/raw", "csv").orderBy("source_row").collect()
    assert [(r.source_row, r.delivery_quantity) for r in rows] == [(2, None), (3, 12.5), (4, 7.0)]
    assert all(r.source_file.endswith("may.csv") and r.extracted_at for r in rows)


def test_dirty_cells_keep_their_text_and_dates_become_day_numbers(spark, scratch):
    """Made-up cells: quotes, line breaks, white space at the ends and dates in both forms."""
    import csv
    import os
    from worklens.schema import SOURCE_HEADERS
    from worklens.sources.tables import load_work_items
    names = ['say "hi"', "two\nlines", "\r\nthree\r\n\r\nlines", "  wide  ", "a,b", '"', "back\\slash", "\u00a0", "'", "#x"]
    dates = ["45659.25", "2025-01-02 06:00:00", "2025-01-02T06:00:00", "2025-01-02", "n/a", "12D", "NaN", "2025", "2025-13-40", "1e3"]
    os.makedirs(f"{scratch}/raw/source_file=may_2025.xlsb")
    with open(f"{scratch}/raw/source_file=may_2025.xlsb/part.csv", "w", newline="") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow([header for header, _ in SOURCE_HEADERS])
        for name, date in zip(names, dates):
            cells = {"customer_name": name, "start_serial": date, "end_serial": date, "delivery_quantity": date, "work_item_text": name + " 7 X"}
            out.writerow([cells.get(column, "") for _, column in SOURCE_HEADERS])
    rows = load_work_items(spark, f"{scratch}/raw", "csv").orderBy("source_row").collect()
    assert [r.customer_name for r in rows] == names and [r.source_row for r in rows] == list(range(2, 12))
    assert [r.start_serial for r in rows] == [45659.25, 45659.25, 45659.25, 45659.0, None, None, None, 2025.0, None, 1000.0]
    assert [r.end_serial for r in rows] == [r.start_serial for r in rows]
    assert [r.delivery_quantity for r in rows] == [45659.25, None, None, None, None, None, None, 2025.0, None, 1000.0]
    assert {r.source_file for r in rows} == {"may_2025.xlsb"} and len({r.extracted_at for r in rows}) == 1
    assert rows[1].work_item_text == "two lines x" and rows[0].ticket is None


def test_raw_rows_get_their_lineage_without_a_shuffle(spark, scratch):
    spark.createDataFrame([("A1", "7")], "ID string, Plant string").write.option("header", True).csv(f"{scratch}/raw/source_file=a")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = load_work_items(spark, f"{scratch}/raw", "csv", normalize=False)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_rows_are_stored_in_small_groups(spark):
    import pyarrow.parquet as pq

    from worklens.session import stored
    table = stored(spark.range(0, 20, 1, 1), "numbers", group_rows=8)
    file = pq.ParquetFile(table.inputFiles()[0].removeprefix("file://")).metadata
    assert [file.row_group(k).num_rows for k in range(file.num_row_groups)] == [8, 8, 4]
    assert sorted(r.id for r in table.collect()) == list(range(20))
