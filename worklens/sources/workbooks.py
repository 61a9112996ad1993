"""Decode landed ``.xlsx`` workbooks into work-item rows.

Spark has no spreadsheet source, so each workbook is decoded inside a task with
the standard library (``zipfile`` and ``xml.etree``).  Input is a binary-file
listing (``path, modification_time, length, content``), as
``spark.read.format("binaryFile")`` produces.  A workbook cannot be split, so
parallelism comes from the number of files: the listing is spread over tasks by
path and every task decodes whole files, emitting plain rows that Spark then
types, writes and shuffles like any other table.
"""

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame

from worklens.functions.numbers import DECIMAL_PATTERN
from worklens.session import ship_by_value
from worklens.schema import DOUBLE_COLUMNS, HEADER_TO_COLUMN, SOURCE_COLUMNS, WORKBOOK_ROW_SCHEMA

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_NUMBER = re.compile(DECIMAL_PATTERN)
DATA_SHEET = "DB"


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _rich_text(node) -> str:
    """Concatenated text runs of a string item, without phonetic runs."""
    parts = []
    for child in node:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            parts.extend(t.text or "" for t in child.iter(f"{_MAIN}t"))
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile, target: str):
    if target not in zf.namelist():
        return []
    root = ET.fromstring(zf.read(target))
    return [_rich_text(si) for si in root.iter(f"{_MAIN}si")]


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    parts = base.split("/")[:-1] + target.split("/")
    out = []
    for p in parts:
        if p == "..":
            out.pop()
        elif p and p != ".":
            out.append(p)
    return "/".join(out)


def _data_sheet_and_strings(zf: zipfile.ZipFile):
    """Path of the data sheet (named 'DB', else the first) and of shared strings."""
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): _resolve("xl/workbook.xml", r.get("Target"))
               for r in rels.iter(f"{_PKG_REL}Relationship")}
    strings = next((_resolve("xl/workbook.xml", r.get("Target"))
                    for r in rels.iter(f"{_PKG_REL}Relationship")
                    if r.get("Type", "").endswith("/sharedStrings")), "xl/sharedStrings.xml")
    sheets = [(s.get("name"), targets[s.get(f"{_REL}id")]) for s in workbook.iter(f"{_MAIN}sheet")]
    if not sheets:
        raise ValueError("workbook has no sheet")
    chosen = next((t for name, t in sheets if name == DATA_SHEET), sheets[0][1])
    return chosen, strings


def number_text(value: float) -> str:
    """Shortest decimal text of a number cell; integral values without fraction."""
    if value == int(value) and abs(value) < 1e21:
        return str(int(value))
    return repr(value)


def _cell_value(cell, shared):
    """(text, number) of a cell; either may be None.  None, None for no value."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return (_rich_text(node), None) if node is not None else (None, None)
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None, None
    if kind == "s":
        return shared[int(v.text)], None
    if kind == "n":
        return None, float(v.text)
    if kind == "b":
        return ("TRUE" if v.text.strip() == "1" else "FALSE"), None
    return v.text, None


def _to_double(text, number):
    """The number of a cell; a text that holds none ('n/a', 'nan') gives null."""
    if number is not None:
        return number
    return float(text) if text is not None and _NUMBER.fullmatch(text.strip()) else None


def decode_workbook(content: bytes, path: str):
    """Rows of a workbook's data sheet as dicts keyed by work-item column names.

    Row 1 holds the headers; every later row with at least one cell
    gives one row.  Cells go to columns by header text, absent cells are null.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    sheet, strings = _data_sheet_and_strings(zf)
    shared = _shared_strings(zf, strings)
    columns = {}
    rows, number = [], 0
    with zf.open(sheet) as fh:
        for _, row in ET.iterparse(fh):
            if row.tag != f"{_MAIN}row":
                continue
            number = int(row.get("r") or number + 1)
            values, cells = {}, 0
            for pos, cell in enumerate(row.iter(f"{_MAIN}c")):
                cells += 1
                ref = _CELL_REF.match(cell.get("r", ""))
                idx = _column_index(ref.group(1)) if ref else pos
                text, num = _cell_value(cell, shared)
                if text is not None or num is not None:
                    values[idx] = (text, num)
            row.clear()
            if number == 1:
                columns = {i: HEADER_TO_COLUMN[t] for i, (t, _) in values.items()
                           if t is not None and t in HEADER_TO_COLUMN}
                continue
            if not cells:
                continue
            out = {"source_file": path, "source_row": number}
            for i, (text, num) in values.items():
                name = columns.get(i)
                if name is None:
                    continue
                if name in DOUBLE_COLUMNS:
                    out[name] = _to_double(text, num)
                else:
                    out[name] = text if text is not None else number_text(num)
            rows.append(out)
    return rows


_OUT_COLUMNS = [f.name for f in WORKBOOK_ROW_SCHEMA.fields]


def _decode_batches(batches):
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = decode_workbook(bytes(content), path)
            except Exception as exc:
                raise ValueError(f"cannot decode workbook {path}: {exc}") from exc
            frame = pd.DataFrame(rows, columns=_OUT_COLUMNS)
            for c in DOUBLE_COLUMNS:
                frame[c] = frame[c].astype("float64")
            text_cols = [c for c in SOURCE_COLUMNS if c not in DOUBLE_COLUMNS] + ["source_file"]
            frame[text_cols] = frame[text_cols].astype(object).where(frame[text_cols].notna(), None)
            frame["source_row"] = frame["source_row"].astype("int64")
            yield frame


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Work-item rows (source schema plus source_file and source_row) of every
    workbook in a binary-file listing.  A file that cannot be decoded fails
    the job with its path in the message."""
    ship_by_value(sys.modules[__name__])
    listing = files.select("path", "content").repartition("path")
    return listing.mapInPandas(_decode_batches, WORKBOOK_ROW_SCHEMA)


def read_landing_folder(spark, folder: str) -> DataFrame:
    """Binary-file listing of the ``.xlsx`` files under ``folder``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder))
