"""The monthly report run: from classified work items to the seven report
tables of one period, plus a manifest, and the per-category split.

The detail table is written first and the six other tables are computed from
that written copy, so the work items are cleaned, joined and classified once,
the reports read only the columns they need (Parquet column pruning), and a
lost executor recomputes from files instead of from the whole lineage.  Row
counts for the manifest are collected with ``observe`` while each table is
written, so no table is read twice for counting.
"""

import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.config import CATEGORY_ORDER, OTHER_CATEGORY
from worklens.operators import prepare as P
from worklens.operators import reports as R
from worklens.schema import SOURCE_HEADERS

# Report headers of the detail-style tables: the source headers, then the
# directory columns attached by the plant join and the category.
DETAIL_HEADERS = {
    **{name: header for header, name in SOURCE_HEADERS},
    "billing_coordinator": "BILLING COORDINATORS",
    "region": "REGION",
    "market_name": "MARKET_NAME",
    "stronghold_coord": "STRONGHOLD_coord",
    "category": "Category",
}

SCORECARD_HEADERS = {
    "agent": "Billing_Coordinator", "avg_days_spent": "Average_Days_Spent",
    "tickets_processed": "Tickets_Processed", "associated_plants": "Associated_Plants",
    "main_category": "Main_Category", "category_count": "Category_Count",
    "category_percentage": "Category_Percentage", "issue": "Issue", "occurrences": "Occurrences",
}
TOP_PLANTS_HEADERS = {"agent": "Biller", "plant": "Plants", "category": "Category",
                      "share": "Porcentaje", "n": "N-veces"}
CATEGORY_MIX_HEADERS = {"agent": "Biller", "contract": "Contract", "interface": "Interface",
                        "inventory": "Inventory", "pricing": "Pricing", "stpo": "STPO",
                        "incomplete": "Incomplete", "total": "Total"}
INVENTORY_HEADERS = {"region": "Region", "plant": "Plant", "agent": "Biller", "ton": "Ton",
                     "to": "To", "yd3": "YD3", "ton_pct": "Ton%", "to_pct": "To%",
                     "yd3_pct": "YD3%"}

REPORT_TABLES = ("detail", "apex", "command", "agent_performance", "top_plants",
                 "category_mix", "inventory")

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("empty", T.BooleanType(), False),
])


def period_folder(period=None) -> str:
    """Output folder name of a period given as (year, month) or 'YYYY-MM';
    defaults to the current year and month."""
    if period is None:
        today = datetime.date.today()
        year, month = today.year, today.month
    elif isinstance(period, str):
        year, month = (int(p) for p in period.split("-")[:2])
    else:
        year, month = period
    return f"Performance_{year:04d}_{month:02d}"


def _with_headers(df: DataFrame, headers: dict) -> DataFrame:
    return df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    """Write ``df`` replacing ``path`` and return its row count, observed
    during the write."""
    obs = Observation(f"rows_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def report_tables(rows: DataFrame, key="agent", inventory_combine: str = "mean") -> dict:
    """The six report tables besides the detail rows that they are computed from, with
    report headers.  More columns in ``key``, such as a file, give each value of
    theirs its own reports."""
    return {
        "apex": _with_headers(P.apex_subset(rows), DETAIL_HEADERS),
        "command": _with_headers(P.command_subset(rows), DETAIL_HEADERS),
        "agent_performance": _with_headers(R.scorecard(rows, key), SCORECARD_HEADERS),
        "top_plants": _with_headers(R.top_plants(rows, key), TOP_PLANTS_HEADERS),
        "category_mix": _with_headers(R.category_mix(rows, key), CATEGORY_MIX_HEADERS),
        "inventory": _with_headers(R.inventory(rows, inventory_combine, key), INVENTORY_HEADERS),
    }


def write_report_bundle(spark: SparkSession, classified: DataFrame, output_root: str,
                        period=None, inventory_combine: str = "mean",
                        stage_observations=None) -> DataFrame:
    """Write the seven report tables of ``period`` under ``output_root`` and
    return the manifest (table_name, row_count, empty).

    Rerunning a period replaces only that period's folder contents; empty
    tables are written with their schema.  The manifest, with paths, is also
    written next to the tables.  When ``classified`` comes from
    ``prepare.classify_observed``, pass its observations as
    ``stage_observations`` to also write the run's stage funnel
    (``_stage_funnel``), counted while the detail table was written.
    """
    folder = f"{output_root.rstrip('/')}/{period_folder(period)}"
    counts = {}
    paths = {name: f"{folder}/{name}" for name in REPORT_TABLES}

    detail = P.detail_rows(classified)
    counts["detail"] = _write_counted(_with_headers(detail, DETAIL_HEADERS), paths["detail"],
                                      "detail")
    back = {v: k for k, v in DETAIL_HEADERS.items()}
    rows = spark.read.parquet(paths["detail"])
    rows = rows.select(*[F.col(f"`{c}`").alias(back.get(c, c)) for c in rows.columns])

    # The aggregated reports are small; they are written in report order.
    order = {"agent_performance": ["Billing_Coordinator"], "top_plants": ["Biller", F.desc("N-veces"), "Plants", "Category"],
             "category_mix": ["Biller"], "inventory": ["Region", "Plant", "Biller"]}
    tables = {name: df.orderBy(*order[name]) if name in order else df
              for name, df in report_tables(rows, inventory_combine=inventory_combine).items()}
    for name, df in tables.items():
        counts[name] = _write_counted(df, paths[name], name)

    if stage_observations is not None:
        P.observed_funnel(spark, stage_observations).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/_stage_funnel")

    manifest = spark.createDataFrame(
        [(name, paths[name], counts[name], counts[name] == 0) for name in REPORT_TABLES],
        MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_manifest")
    return manifest.select("table_name", "row_count", "empty")


def category_order_numbers(categories) -> dict:
    """1-based subset number of each present category: taxonomy order, other
    categories alphabetically after it, ``Other`` last."""
    known = [c for c in CATEGORY_ORDER if c != OTHER_CATEGORY]
    present = set(categories)
    ordered = [c for c in known if c in present]
    ordered += sorted(c for c in present if c not in known and c != OTHER_CATEGORY)
    if OTHER_CATEGORY in present:
        ordered.append(OTHER_CATEGORY)
    return {c: i + 1 for i, c in enumerate(ordered)}


def write_category_subsets(classified: DataFrame, path: str) -> DataFrame:
    """Store classified rows as one folder per category and return them with
    ``subset_no``, the place of their category among the subsets that exist.

    Only category names reach the driver, read from the partition column of
    the stored table.
    """
    spark = classified.sparkSession
    classified.write.mode("overwrite").partitionBy("category").parquet(path)
    stored = spark.read.schema(classified.schema).parquet(path)
    names = [r[0] for r in stored.select("category").distinct().collect()]
    numbers = category_order_numbers(names)
    if numbers:
        mapping = F.create_map(*[x for c, n in numbers.items() for x in (F.lit(c), F.lit(n))])
        subset_no = mapping[F.col("category")]
    else:
        subset_no = F.lit(None)
    return stored.select(*classified.columns, subset_no.cast("int").alias("subset_no"))
