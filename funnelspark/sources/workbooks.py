"""Spreadsheet report workbooks (``.xlsx``) read in parallel.

Spark lists the folder with the ``binaryFile`` source, so every workbook is
one row and the workbooks of a folder are spread over the tasks. Inside each
task ``mapInPandas`` reads the first sheet's cells with the standard library
(an ``.xlsx`` file is a zip of XML parts): shared and inline strings, numbers,
booleans, sparse rows and date cells stored as serial day numbers. The first
row gives the column names; every later row becomes one output row, all cells
as text, with the source file and row number.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from funnelspark.sources.report_export import typed_report_rows
from funnelspark.sources.tables import HISTORY_REPORT

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indices of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in root.iterfind("m:numFmts/m:numFmt", NS)
              if re.search(r"[dy]", re.sub(r'"[^"]*"', "", f.get("formatCode", "")), re.I)}
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in BUILTIN_DATE_FORMATS or fid in custom:
            out.add(i)
    return out


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", NS)
    rid = first.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("pr:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.iterfind("m:si", NS)]


def _number_text(raw: str, is_date: bool) -> str:
    value = float(raw)
    if is_date:
        moment = EXCEL_EPOCH + dt.timedelta(days=value)
        moment = moment.replace(microsecond=0)
        return moment.date().isoformat() if moment.time() == dt.time() else \
            moment.isoformat(sep=" ")
    return str(int(value)) if value.is_integer() else repr(value)


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Cell text of the first sheet, row by row (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: list[list[str | None]] = []
    for row in sheet.iterfind("m:sheetData/m:row", NS):
        r = int(row.get("r", len(rows) + 1)) - 1
        while len(rows) < r:
            rows.append([])
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iterfind("m:c", NS)):
            col = _column_index(c.get("r")) if c.get("r") else pos
            kind = c.get("t", "n")
            v = c.find("m:v", NS)
            if kind == "s" and v is not None:
                text = strings[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            elif kind == "b" and v is not None:
                text = "TRUE" if v.text == "1" else "FALSE"
            elif v is not None and v.text is not None:
                text = v.text if kind in ("str", "e") else _number_text(v.text, int(c.get("s", "0")) in dates)
            else:
                text = None
            cells[col] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def scan_workbooks(spark: SparkSession, folder: str, columns: list[str],
                   glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder`` (text cells).

    The header row of each workbook names its columns; cells are matched to
    ``columns`` by header name, so workbooks with reordered or extra columns
    still line up. Adds ``source_file`` and ``row_number`` (1-based, header is 1).
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    schema = ", ".join([*(f"`{c}` string" for c in columns), "source_file string", "row_number int"])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = read_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                where = {name: header.index(name) for name in columns if name in header}
                out = {c: [] for c in columns}
                out["source_file"], out["row_number"] = [], []
                for n, row in enumerate(rows[1:], start=2):
                    for c in columns:
                        i = where.get(c)
                        out[c].append(row[i] if i is not None and i < len(row) else None)
                    out["source_file"].append(path)
                    out["row_number"].append(n)
                yield pd.DataFrame(out)

    return files.mapInPandas(parse, schema)


def report_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """History report workbooks ingested into one typed table.

    Blank and footer rows drop as in the report export; ``edit_ts`` and
    ``created_date`` are parsed; the source file and row number stay.
    """
    raw = scan_workbooks(spark, folder, HISTORY_REPORT.fieldNames())
    return typed_report_rows(raw, keep=("source_file", "row_number"))
