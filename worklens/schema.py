"""Declared schemas of the work-item tables and the mapping from source headers.

Source extracts carry spreadsheet headers such as ``Actual (last) agent`` or
``Command Order No.``, which are not valid unquoted Spark names and which clash
with the directory's ``STRONGHOLD`` once case is ignored.  They are renamed once
at the source to the snake_case names below, and report headers are restored
only at the sink.
"""

from pyspark.sql import types as T

# The 23 source headers of a work-item extract, in sheet order, with our names.
SOURCE_HEADERS = (
    ("Task text", "task_text"),
    ("Sales Office", "sales_office"),
    ("Sales Group", "sales_group"),
    ("Sales district", "sales_district"),
    ("Plant", "plant"),
    ("Sold-to party", "sold_to_party"),
    ("Name 1", "customer_name"),
    ("Ship-to party", "ship_to_party"),
    ("Ticket", "ticket"),
    ("IDOC/SD Document", "idoc_sd_document"),
    ("Work item text", "work_item_text"),
    ("ID", "id"),
    ("Product Code", "product_code"),
    ("Command Order No.", "command_order_no"),
    ("Truck Type", "truck_type"),
    ("Date", "start_serial"),
    ("Delivery quantity", "delivery_quantity"),
    ("Base Unit of Measure", "unit"),
    ("Ticket Date", "ticket_serial"),
    ("Actual (last) agent", "agent"),
    ("Object Type", "object_type"),
    ("OK - Actual End Date of Work Item", "end_serial"),
    ("Stronghold", "stronghold"),
)

SOURCE_COLUMNS = tuple(name for _, name in SOURCE_HEADERS)
HEADER_TO_COLUMN = dict(SOURCE_HEADERS)

# Source columns that hold spreadsheet day numbers or quantities.
DOUBLE_COLUMNS = ("start_serial", "delivery_quantity", "ticket_serial", "end_serial")

# Those of them that hold times; extracts may give them as day numbers or as dates.
DAY_COLUMNS = ("start_serial", "ticket_serial", "end_serial")

# Columns the reports read; a work-item table without one of them cannot be reported.
REQUIRED_COLUMNS = (
    "task_text", "plant", "work_item_text", "id", "agent", "start_serial",
    "end_serial", "object_type", "unit", "delivery_quantity",
)

# Lineage columns added when an extract file is landed.
EXTRACT_COLUMNS = ("source_file", "source_row", "extracted_at")

# Columns that identify one physical row of an extract: rows equal in these
# columns are copies of the same row (the same file loaded twice).
ROW_IDENTITY = ("source_file", "source_row")


def _source_field(name):
    kind = T.DoubleType() if name in DOUBLE_COLUMNS else T.StringType()
    return T.StructField(name, kind, True)


SOURCE_SCHEMA = T.StructType([_source_field(c) for c in SOURCE_COLUMNS])

WORK_ITEM_SCHEMA = T.StructType(
    list(SOURCE_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("source_row", T.LongType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
    ]
)

WORK_ITEM_COLUMNS = tuple(f.name for f in WORK_ITEM_SCHEMA.fields)

# Rows decoded from a landed workbook: the source columns plus file and row.
WORKBOOK_ROW_SCHEMA = T.StructType(
    list(SOURCE_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("source_row", T.LongType(), True),
    ]
)

PLANT_DIRECTORY_SCHEMA = T.StructType([
    T.StructField("plant", T.StringType(), True),
    T.StructField("billing_coordinator", T.StringType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("market_name", T.StringType(), True),
    T.StructField("stronghold", T.StringType(), True),
])

# Directory headers as the coordinators workbook writes them.
DIRECTORY_HEADERS = (
    ("Plant", "plant"),
    ("BILLING COORDINATORS", "billing_coordinator"),
    ("REGION", "region"),
    ("MARKET_NAME", "market_name"),
    ("STRONGHOLD", "stronghold"),
)

# Directory columns attached to each work item by the plant join.
ENRICH_COLUMNS = ("billing_coordinator", "region", "market_name", "stronghold_coord")

TASK_CATEGORY_SCHEMA = T.StructType([
    T.StructField("list_position", T.IntegerType(), True),
    T.StructField("task_text", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
])


def missing_columns(df, required):
    """Names in ``required`` that ``df`` lacks (exact names)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df, required, what="table"):
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")
    return df
