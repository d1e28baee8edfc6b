"""Spreadsheet workbooks (.xlsx) read in parallel on the executors.

Files are listed and loaded by Spark's ``binaryFile`` source, so they can lie in
any store that Spark reads.  A workbook can't be split; one task decodes it,
row by row, and passes its rows on in small batches.  Besides the packed file it
holds the workbook's distinct texts and a single batch, however long the sheet is.
Only the first sheet is read, with row 1 as the header.  Cells keep their text;
numbers are written without a trailing ``.0`` when whole, and date-formatted
numbers become ``yyyy-MM-dd HH:mm:ss`` text.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.plans.store import materialize
from tallyhouse.schemas import REQUIRED_HEADERS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

BATCH_ROWS = 2000

# Built-in number formats that show dates or times.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

# Raw cell columns, in the order of REQUIRED_HEADERS.
RAW_COLUMNS = ["time_raw", "product_raw", "seller_raw", "unit_price_raw", "units_raw",
               "total_raw", "shipping_raw"]

# What decoding a damaged, encrypted or mislabelled file can raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, struct.error, ET.ParseError, LookupError, ValueError,
              ArithmeticError, AttributeError, TypeError, EOFError, RuntimeError)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[ymdhs]", stripped, re.IGNORECASE))


def _number_text(v: str) -> str:
    f = float(v)
    if f.is_integer() and abs(f) < 1e16:
        return str(int(f))
    return repr(f)


def _serial_to_text(v: str, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = base + dt.timedelta(days=float(v))
    moment = moment.replace(microsecond=0) + dt.timedelta(
        milliseconds=round(moment.microsecond / 1000))
    text = moment.strftime("%Y-%m-%d %H:%M:%S")
    return f"{text}.{moment.microsecond // 1000:03d}" if moment.microsecond else text


def open_workbook(data: bytes) -> tuple[list[str], Iterator[tuple[int, dict[int, str]]]]:
    """Sheet names, and the first sheet's non-empty rows one by one as (row number, {column: text})."""
    z = zipfile.ZipFile(io.BytesIO(data))
    names = set(z.namelist())
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    sheet_names = [s.get("name") for s in sheets]
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    target = targets[sheets[0].get(f"{{{_REL_NS}}}id")]
    sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
        posixpath.join("xl", target))
    shared = []
    if "xl/sharedStrings.xml" in names:
        with z.open("xl/sharedStrings.xml") as part:
            shared = [_text(si) for si in _elements(part, "si")]
    date_styles = set()
    if "xl/styles.xml" in names:
        st = ET.fromstring(z.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                  for f in st.findall("m:numFmts/m:numFmt", _NS)}
        for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                date_styles.add(i)
    return sheet_names, _sheet_rows(z, sheet_path, shared, date_styles, date1904)


def _elements(part: IO[bytes], name: str) -> Iterator[ET.Element]:
    """The elements of one name in an XML file; each is forgotten once the next is asked for."""
    parents = []
    for event, node in ET.iterparse(part, events=("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == f"{{{_NS['m']}}}{name}":
            yield node
            parents[-1].clear()


def _sheet_rows(z: zipfile.ZipFile, path: str, shared: list[str], date_styles: set[int],
                date1904: bool) -> Iterator[tuple[int, dict[int, str]]]:
    with z.open(path) as sheet:
        for pos, row in enumerate(_elements(sheet, "row"), start=1):
            cells = {}
            for col_pos, c in enumerate(row.findall("m:c", _NS)):
                ref = c.get("r")
                text = _cell_text(c, shared, date_styles, date1904)
                if text is not None:
                    cells[_col_index(ref) if ref else col_pos] = text
            if cells:
                yield int(row.get("r", pos)), cells


def _cell_text(c: ET.Element, shared: list[str], date_styles: set[int], date1904: bool) -> str | None:
    kind = c.get("t", "n")
    v = c.find("m:v", _NS)
    if kind == "inlineStr":
        inline = c.find("m:is", _NS)
        return _text(inline) if inline is not None else None
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in ("str", "e"):
        return v.text
    if int(c.get("s", "0")) in date_styles:
        return _serial_to_text(v.text, date1904)
    return _number_text(v.text)


def _header(cells: dict[int, str]) -> list[str]:
    return [cells.get(i, "") for i in range(max(cells, default=-1) + 1)]


_LINEAGE = ["source_path", "source_file", "modified_at", "byte_size"]
_DECODED = pa.schema([
    ("source_path", pa.string()), ("source_file", pa.string()), ("modified_at", pa.timestamp("us", "UTC")),
    ("byte_size", pa.int64()), ("source_row_number", pa.int32()), *((c, pa.string()) for c in RAW_COLUMNS),
    ("sheet_names", pa.list_(pa.string())), ("headers", pa.list_(pa.string())), ("error", pa.string())])


def _batch(file: pa.RecordBatch, values: dict[str, list]) -> pa.RecordBatch:
    """Rows of one file; columns without values are null."""
    n = len(next(iter(values.values())))
    same = pa.array([0] * n, pa.int32())
    lineage = {c: file[c].take(same) for c in _LINEAGE}
    return pa.RecordBatch.from_arrays(
        [lineage[f.name].cast(f.type) if f.name in lineage else pa.array(values.get(f.name, [None] * n), f.type)
         for f in _DECODED], schema=_DECODED)


def _decode_file(file: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of one workbook in small batches, then one row that describes the workbook."""
    names, header, error = [], [], None
    try:
        names, rows = open_workbook(file["content"][0].as_py())
        places = [None] * len(REQUIRED_HEADERS)
        while part := list(islice(rows, BATCH_ROWS)):
            if part[0][0] == 1:
                header = _header(part.pop(0)[1])
                places = [header.index(h) if h in header else None for h in REQUIRED_HEADERS]
            if part:
                yield _batch(file, {"source_row_number": [number for number, _ in part]} | {
                    column: [cells.get(place) for _, cells in part]
                    for column, place in zip(RAW_COLUMNS, places)})
    except UNREADABLE as e:
        names, header, error = [], [], f"{type(e).__name__}: {e}"
    yield _batch(file, {"sheet_names": [names], "headers": [header], "error": [error]})


def _decode_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every workbook's rows and, without a row number, the workbook itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from _decode_file(batch.slice(i, 1))

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", True).load(path)
             .select(F.regexp_replace("path", r"^file:", "").alias("source_path"),
                     F.substring_index("path", "/", -1).alias("source_file"),
                     F.col("modificationTime").alias("modified_at"),
                     F.col("length").alias("byte_size"), "content"))
    return files.mapInArrow(run, from_arrow_schema(_DECODED))


def read_workbooks(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All workbooks under a folder, each decoded once: their rows and the list of workbooks.

    What a load needs.  The decoded rows are kept as a table under the shared
    checkpoint folder.  The first table has the ``sheet_rows`` shape: cells are
    matched to the required headers by exact header text (the first column
    carrying it), and a missing header leaves its cell null.  Row numbers are
    sheet rows, so blank interior rows leave gaps, and the base name comes from
    the path.

    The second has one row per workbook: path, base name, sheet names, header
    row, time, size and ``error``.  The error is null unless the file can't be
    decoded; such a file has no rows, no sheet names and no headers, so a load
    rejects it.  Files without a single byte aren't listed, as Spark's file
    sources pass over them.
    """
    decoded = materialize(_decode_folder(spark, path), "workbooks")
    files = decoded.where("source_row_number is null").select(
        "source_path", "source_file", "sheet_names", "headers", "modified_at", "byte_size", "error")
    # The first rows of a damaged sheet may be read before the damage shows.
    damaged = files.where("error is not null").select("source_path")
    rows = decoded.where("source_row_number is not null").join(damaged, "source_path", "left_anti").select(
        "source_path", "source_file", "source_row_number", F.col("modified_at").alias("file_modified_at"),
        *RAW_COLUMNS)
    return rows, files


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """The list of workbooks alone, see :func:`read_workbooks`."""
    return read_workbooks(spark, path)[1]


def read_sales_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The landed rows alone, see :func:`read_workbooks`."""
    return read_workbooks(spark, path)[0]
