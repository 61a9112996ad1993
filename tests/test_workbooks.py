"""Workbook decoding and incremental ingest on workbooks built in the test.

All cell contents are made up for the test.
"""

import datetime
import io
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from worklens.plans.workbook_ingest import ingest_new_workbooks, ingested_rows
from worklens.schema import SOURCE_HEADERS
from worklens.sources.workbooks import decode_workbook, decode_workbooks, number_text

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_xlsx(sheets):
    """``sheets``: list of (name, {row_number: {column_index: value}}); text
    values go to shared strings except those wrapped as ('inline', text)."""
    shared, index = [], {}
    sheet_xml = []
    for _, rows in sheets:
        parts = []
        for rn in sorted(rows):
            cells = []
            for ci in sorted(rows[rn]):
                v = rows[rn][ci]
                ref = f"{_col(ci)}{rn}"
                if isinstance(v, tuple):
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v[1])}</t></is></c>')
                elif isinstance(v, str):
                    if v not in index:
                        index[v] = len(shared)
                        shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
            parts.append(f'<row r="{rn}">{"".join(cells)}</row>')
        sheet_xml.append(f'<worksheet {NS}><sheetData>{"".join(parts)}</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
            + "</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets)))
        rels += f'<Relationship Id="rId{len(sheets) + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {PNS}>{rels}</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}>' + "".join(
            f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared) + "</sst>")
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
    return buf.getvalue()


HEADERS = {i: h for i, (h, _) in enumerate(SOURCE_HEADERS)}
COL = {name: i for i, (_, name) in enumerate(SOURCE_HEADERS)}


def data_rows(tag):
    return {
        1: HEADERS,
        2: {COL["task_text"]: "COMMAND - Assign Contract", COL["plant"]: 1042.0,
            COL["work_item_text"]: ("inline", f"  Text {tag} "), COL["id"]: 7000000000464.0,
            COL["start_serial"]: 45300.5, COL["delivery_quantity"]: 12.25, COL["agent"]: "BLR01"},
        3: {},
        4: {COL["plant"]: "n/a", COL["ticket"]: 4000000277.0, COL["end_serial"]: "45310.5",
            COL["unit"]: "TON"},
    }


def listing(spark, files):
    rows = [(p, datetime.datetime(2025, 1, 1, 0, 0, m), len(c), c) for p, m, c in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_decode_picks_db_sheet_and_maps_cells():
    content = make_xlsx([("Notes", {1: {0: "just notes"}}), ("DB", data_rows("a")),
                         ("Pivot", {1: {0: "x"}})])
    rows = decode_workbook(content, "f.xlsx")
    assert [r["source_row"] for r in rows] == [2, 4]
    first, second = rows
    assert first["plant"] == "1042" and first["id"] == "7000000000464"
    assert first["work_item_text"] == "  Text a " and first["start_serial"] == 45300.5
    assert first["delivery_quantity"] == 12.25 and "sales_office" not in first
    assert second["plant"] == "n/a" and second["ticket"] == "4000000277"
    assert second["end_serial"] == 45310.5


def test_first_sheet_when_no_db():
    content = make_xlsx([("Data", data_rows("b"))])
    assert len(decode_workbook(content, "g.xlsx")) == 2


def test_number_text():
    assert number_text(1042.0) == "1042" and number_text(0.1) == "0.1" and number_text(-3.0) == "-3"


def test_decode_job_and_bad_file(spark):
    good = make_xlsx([("DB", data_rows("c"))])
    df = decode_workbooks(listing(spark, [("a.xlsx", 1, good), ("b.xlsx", 1, good)]))
    assert df.count() == 4
    assert df.filter(F.col("source_file") == "a.xlsx").select("plant").orderBy("source_row").collect()[0][0] == "1042"
    with pytest.raises(Exception, match="bad.xlsx"):
        decode_workbooks(listing(spark, [("bad.xlsx", 1, b"not a zip")])).collect()


def test_incremental_ingest(spark, scratch):
    a1 = make_xlsx([("DB", data_rows("a1"))])
    a2 = make_xlsx([("DB", {1: HEADERS, 2: {COL["agent"]: "BLR02"}})])
    b = make_xlsx([("DB", data_rows("b"))])
    root = f"{scratch}/ingest"
    assert ingest_new_workbooks(spark, listing(spark, [("a.xlsx", 1, a1)]), root) == 1
    assert ingest_new_workbooks(spark, listing(spark, [("a.xlsx", 1, a1), ("b.xlsx", 1, b)]), root) == 1
    assert ingest_new_workbooks(spark, listing(spark, [("a.xlsx", 1, a1), ("b.xlsx", 1, b)]), root) == 0
    assert ingested_rows(spark, root).count() == 4
    # A changed file (new modification time) replaces its earlier rows.
    assert ingest_new_workbooks(spark, listing(spark, [("a.xlsx", 2, a2), ("b.xlsx", 1, b)]), root) == 1
    rows = ingested_rows(spark, root)
    assert rows.count() == 3
    assert [r.agent for r in rows.filter(F.col("source_file") == "a.xlsx").collect()] == ["BLR02"]


def test_emptied_and_older_workbooks(spark, scratch):
    full, empty = make_xlsx([("DB", data_rows("a"))]), make_xlsx([("DB", {1: HEADERS})])
    root = f"{scratch}/ingest"
    assert ingest_new_workbooks(spark, listing(spark, [("a.xlsx", 2, full)]), root) == 1
    assert ingest_new_workbooks(spark, listing(spark, [("a.xlsx", 3, empty)]), root) == 1
    assert ingested_rows(spark, root).count() == 0
    assert ingest_new_workbooks(spark, listing(spark, [("a.xlsx", 1, full)]), root) == 0
    assert ingested_rows(spark, root).count() == 0
