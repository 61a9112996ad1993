"""Hand-worked expectations on a 14-row fixture built in the test.

All rows are made up for the test.  Rows 1-10 reach the reports; row 11 is a
lock message once normalised, row 12 names a plant the directory lacks, row 13
has no plant number and row 14 has an agent outside the allow-list by case.
"""

import pytest
from pyspark.sql import functions as F

from worklens.operators import prepare as P
from worklens.operators import quality as Q
from worklens.operators import reports as R
from worklens.schema import WORK_ITEM_SCHEMA

AGENTS = ("AG1", "AG2")

GOLDEN_ROWS = [
    (1, "COMMAND - Assign Contract", "100", "Order 123 needs contract", "1", 45870, 45873, 5, "YD3", "AG1", "COMPLETED"),
    (2, "JWS/APEX - Assign Contract", "100.0", "ORDER-D245 needs contract!", "1", 45870, 45871.9, 5, "TON", "AG1", "COMPLETED"),
    (3, "COMMAND - Assign Contract", "200", "Shipto blocked", None, 45870, None, 5, "YD3", "AG1", "COMPLETED"),
    (4, "Manual Review", "200", None, "4", 45872, 45870, None, None, "AG1", "READY"),
    (5, "COMMAND - Ticket not Goods Issued", "100", "No stock", "5", 45870, 45872, 10, "TON", "AG1", "COMPLETED"),
    (6, "COMMAND - Ticket not Goods Issued", "100", "No stock", "6", 45870, 45870, 20, "TON", "AG1", "READY"),
    (7, "JWS/APEX - Ticket not Goods Issued", "100", "No stock", "7", 45870, 45871, 50, "TON", "AG1", "READY"),
    (8, "JWS/APEX - Ticket not Goods Issued", "200", "No stock", "8", 45870, 45871, 10, "TON", "AG1", "READY"),
    (9, "COMMAND - Ticket not Goods Issued", "200", "No stock", "9", 45870, 45874, 8, "YD3", "AG2", "COMPLETED"),
    (10, "COMMAND - Ticket not Goods Issued", "300", "No stock", "10", 45870, 45871, 2, "YD3", "AG2", "READY"),
    (11, "COMMAND - Interface Errors", "100", "IS currently-being 9 processed", "11", 45870, 45871, 1, "YD3", "AG1", "READY"),
    (12, "COMMAND - Interface Errors", "999", "Unknown plant", "12", 45870, 45871, 1, "YD3", "AG1", "READY"),
    (13, "COMMAND - Interface Errors", "n/a", "Dirty plant", "13", 45870, 45871, 1, "YD3", "AG1", "READY"),
    (14, "COMMAND - Interface Errors", "100", "Wrong case agent", "14", 45870, 45871, 1, "YD3", "ag1", "READY"),
]

TAXONOMY = [
    (1, "COMMAND - Assign Contract", "Contract"),
    (2, "JWS/APEX - Assign Contract", "Contract"),
    (3, "COMMAND - Interface Errors", "Interface"),
    (4, "COMMAND - Ticket not Goods Issued", "Inventory"),
    (5, "JWS/APEX - Ticket not Goods Issued", "Inventory"),
]


@pytest.fixture(scope="module")
def golden(spark):
    cols = ("source_row", "task_text", "plant", "work_item_text", "id", "start_serial",
            "end_serial", "delivery_quantity", "unit", "agent", "object_type")
    raw = spark.createDataFrame(
        [tuple(float(v) if c in ("start_serial", "end_serial", "delivery_quantity") and v is not None
               else v for c, v in zip(cols, r)) for r in GOLDEN_ROWS],
        "source_row long, task_text string, plant string, work_item_text string, id string, "
        "start_serial double, end_serial double, delivery_quantity double, unit string, "
        "agent string, object_type string")
    work_items = raw.select(*[
        (F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in WORK_ITEM_SCHEMA.fields])
    directory = spark.createDataFrame(
        [("100", "Coord A", "EAST"), ("200", "Coord B", "WEST"), ("300", "Coord B", None),
         (None, "Coord X", "NONE")], "plant string, billing_coordinator string, region string"
    ).withColumns({"market_name": F.lit(None).cast("string"), "stronghold": F.lit(None).cast("string")})
    taxonomy = spark.createDataFrame(TAXONOMY, "list_position int, task_text string, category string")
    classified = P.classify_work_items(work_items, directory, taxonomy, AGENTS)
    return work_items, directory, taxonomy, classified


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_classified_rows(golden):
    _, _, _, classified = golden
    assert sorted(r.source_row for r in classified.collect()) == list(range(1, 11))


def test_agent_performance(golden):
    got = _rows(R.scorecard(golden[3], "agent"), "agent")
    assert got == [
        ("AG1", 1.0, 6, 2, "Contract", 3, "37.5%", "order needs contract", 2),
        ("AG2", 2.5, 2, 2, "No Category", 0, "0.0%", "Unknown", 0),
    ]


def test_top_plants(golden):
    got = _rows(R.top_plants(golden[3]), "agent", F.desc("n"), "plant", "category")
    assert got == [
        ("AG1", 100, "Inventory", "42.86%", 3),
        ("AG1", 100, "Contract", "28.57%", 2),
        ("AG1", 200, "Inventory", "14.29%", 1),
        ("AG2", 200, "Inventory", "50.0%", 1),
        ("AG2", 300, "Inventory", "50.0%", 1),
    ]


def test_category_mix(golden):
    got = _rows(R.category_mix(golden[3]), "agent")
    assert got == [
        ("AG1", "28.57%", "0%", "57.14%", "0%", "0%", "0%", "85.71%"),
        ("AG2", "0%", "0%", "100.0%", "0%", "0%", "0%", "100.0%"),
    ]


def test_inventory_mean_and_sum(golden):
    mean = _rows(R.inventory(golden[3], "mean"), "region", "plant", "agent")
    assert mean == [
        ("EAST", 100, "AG1", 40.0, 0.0, 0.0, 80.0, 0.0, 0.0),
        ("WEST", 200, "AG1", 10.0, 0.0, 0.0, 20.0, 0.0, 0.0),
        ("WEST", 200, "AG2", 0.0, 0.0, 8.0, 0.0, 0.0, 100.0),
    ]
    summed = _rows(R.inventory(golden[3], "sum"), "region", "plant", "agent")
    assert summed[0][3] == 80.0 and summed[0][6] == 88.89 and summed[1][6] == 11.11


def test_coordinator_summary(golden):
    got = _rows(R.coordinator_summary(golden[3]), "billing_coordinator", "category")
    assert got == [
        ("Coord A", "Contract", 2, 10.0, 2, 100.0),
        ("Coord A", "Inventory", 3, 80.0, 1, 33.33),
        ("Coord B", "Contract", 0, 5.0, 1, None),
        ("Coord B", "Inventory", 3, 20.0, 1, 33.33),
        ("Coord B", "Other", 1, 0.0, 0, 0.0),
    ]


def test_category_crosstab(golden):
    table = R.category_crosstab(golden[3])
    assert table.columns == ["billing_coordinator", "plant", "contract", "inventory", "other", "total"]
    assert _rows(table, "billing_coordinator", "plant") == [
        ("Coord A", 100, 2, 3, 0, 5), ("Coord B", 200, 0, 2, 1, 3), ("Coord B", 300, 0, 1, 0, 1)]


def test_unmatched_and_funnel(golden):
    work_items, directory, _, _ = golden
    assert _rows(Q.unmatched_plants(work_items, directory), "plant") == [(999, 1)]
    funnel = _rows(Q.stage_funnel(work_items, directory, AGENTS), "stage_no")
    assert [r[3] for r in funnel] == [14, 13, 11, 10, 10]


def test_null_safe_join_pairs_null_plants(golden):
    work_items, directory, _, _ = golden
    joined = P.enrich_plants(work_items, directory, match_null_keys=True)
    null_rows = joined.filter(F.col("plant").isNull()).collect()
    assert [r.source_row for r in null_rows] == [13]
    assert null_rows[0].billing_coordinator == "Coord X"


def test_repeated_directory_plant_doubles_rows(spark, golden):
    work_items, directory, taxonomy, _ = golden
    doubled = directory.unionByName(directory.filter(F.col("plant") == "300"))
    rows = P.classify_work_items(work_items, doubled, taxonomy, AGENTS)
    assert rows.filter(F.col("source_row") == 10).count() == 2


def test_empty_input_keeps_schema(spark, golden):
    work_items, directory, taxonomy, _ = golden
    empty = P.classify_work_items(work_items.limit(0), directory, taxonomy, AGENTS)
    card = R.scorecard(empty, "agent")
    assert card.count() == 0
    assert card.columns[0] == "agent" and len(card.columns) == 9


def test_missing_column_is_named(golden):
    work_items, directory, taxonomy, _ = golden
    with pytest.raises(ValueError, match="plant"):
        P.enrich_plants(work_items.drop("plant"), directory)


def test_split_by_category_order(golden):
    parts = P.split_by_category(golden[3])
    assert list(parts) == ["Contract", "Inventory", "Other"]
    assert sum(p.count() for p in parts.values()) == golden[3].count()


def test_unmatched_examples(golden):
    work_items, directory, _, _ = golden
    assert [r.plant for r in Q.unmatched_plant_examples(work_items, directory).collect()] == [999]


def test_derived_fields_by_stored_type(spark):
    df = spark.createDataFrame([("2024-12-30 06:00:00", "COMPLETED", " 1042 ", "T1"),
                                ("junk", "Completed", "n/a", "T2")],
                               "start_serial string, object_type string, plant string, ticket string")
    rows = P.derived_fields(df).collect()
    assert (rows[0].year, rows[0].week, rows[0].is_completed, rows[0].incident_id) == (2024, 1, 1, "1042_T1")
    assert (rows[1].start_time, rows[1].is_completed, rows[1].incident_id) == (None, 0, None)
