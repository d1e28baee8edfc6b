"""Workbooks written by the test round-trip through the parallel reader."""

import datetime as dt
import os
import tracemalloc
import zipfile

import pandas as pd

from tallyhouse.sources.workbooks import (
    open_workbook, read_sales_workbooks, read_workbook_files, read_workbooks,
)
from tallyhouse.schemas import REQUIRED_HEADERS

from tests.helpers import data_dir
from tests.xlsx_writer import write_xlsx

RAW = ["time_raw", "product_raw", "seller_raw", "unit_price_raw", "units_raw", "total_raw",
       "shipping_raw"]


def test_edge_sheet(spark, workdir):
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    # Made-up sales lines for the test.
    rows = {
        1: list(REQUIRED_HEADERS) + ["Notes"],
        2: [dt.datetime(2026, 1, 12, 0, 0, 0), "A-1", "Ana", 10.0, 2, 20.0, "Swift", "x"],
        3: ["2026-01-13 09:30:00", "  A-1\t", " Ana ", 10.0, 1, 10.05, "Swift "],
        5: ["2026-01-14 11:00:00", None, "Cy", 1.0, 1, 1.0, "Swift"],
        6: [dt.datetime(2026, 1, 15, 12, 0, 0), "a-1", "Bo", 2.675, 100, 267.5, "UNKNOWN"],
    }
    write_xlsx(os.path.join(folder, "edge.xlsx"), rows)
    write_xlsx(os.path.join(folder, "Jan 2026.xlsx"), {1: ["Time", "Product"], 2: ["x", 1001]},
               sheets=("Data", "Other"), date1904=True, inline=True)
    write_xlsx(os.path.join(folder, "empty.xlsx"), {1: list(REQUIRED_HEADERS)})
    got = read_sales_workbooks(spark, folder).toPandas()
    edge = got[got.source_file == "edge.xlsx"].sort_values("source_row_number")
    assert list(edge.source_row_number) == [2, 3, 5, 6]
    assert list(edge.time_raw) == ["2026-01-12 00:00:00", "2026-01-13 09:30:00",
                                   "2026-01-14 11:00:00", "2026-01-15 12:00:00"]
    assert list(edge.product_raw)[:2] == ["A-1", "  A-1\t"] and pd.isna(list(edge.product_raw)[2])
    assert list(edge.units_raw) == ["2", "1", "1", "100"]
    assert list(edge.unit_price_raw) == ["10", "10", "1", "2.675"]
    other = got[got.source_file == "Jan 2026.xlsx"]
    assert list(other.product_raw) == ["1001"] and other.seller_raw.isna().all()
    files = {r.source_file: r for r in read_workbook_files(spark, folder).collect()}
    assert files["Jan 2026.xlsx"].sheet_names == ["Data", "Other"]
    assert files["edge.xlsx"].headers == list(REQUIRED_HEADERS) + ["Notes"]
    assert files["empty.xlsx"].headers == list(REQUIRED_HEADERS)
    assert files["edge.xlsx"].source_path.endswith("/landing/edge.xlsx")


def test_round_trip_of_landed_rows(spark, workdir):
    src = pd.read_parquet(os.path.join(data_dir("sf0.001"), "sheet_rows.parquet"))
    src = src.drop_duplicates(["source_path", "source_row_number"])
    folder = os.path.join(workdir, "books")
    os.makedirs(folder)
    for path, part in src.groupby("source_path"):
        rows = {1: list(REQUIRED_HEADERS)}
        for _, r in part.iterrows():
            cells = [r[c] for c in RAW]
            if any(c is not None for c in cells):
                rows[int(r.source_row_number)] = cells
        write_xlsx(os.path.join(folder, os.path.basename(path)), rows)
    got = read_sales_workbooks(spark, folder).toPandas()
    expected = src[src[RAW].notna().any(axis=1)]
    assert len(got) == len(expected)
    merged = got.merge(expected, on=["source_file", "source_row_number"], suffixes=("", "_want"))
    assert len(merged) == len(expected)
    for c in RAW:
        a = merged[c].fillna("\0")
        b = merged[c + "_want"].fillna("\0")
        assert (a == b).all(), c


def test_damaged_file_is_listed_and_the_others_are_read(spark, workdir):
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    # Made-up files: a good workbook, one cut short, one that is no archive, and one without bytes.
    good = os.path.join(folder, "good.xlsx")
    write_xlsx(good, {1: list(REQUIRED_HEADERS), 2: ["2026-01-13 09:30:00", "A-1", "Ana", 1, 1, 1, "S"]})
    with open(good, "rb") as f:
        content = f.read()
    for name, data in {"cut.xlsx": content[:-40], "text.xlsx": b"no archive", "none.xlsx": b""}.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    # A sheet that breaks off after more rows than one batch holds.
    with zipfile.ZipFile(good) as source, zipfile.ZipFile(os.path.join(folder, "torn.xlsx"), "w") as torn:
        for part in source.namelist():
            text = source.read(part)
            if part.endswith("sheet1.xml"):
                text = text.partition(b"</sheetData>")[0] + b'<row><c><v>1</v></c></row>' * 5000
            torn.writestr(part, text)
    rows, files = read_workbooks(spark, folder)
    assert [r.source_file for r in rows.collect()] == ["good.xlsx"]
    errors = {r.source_file: r.error for r in files.collect()}
    assert errors.pop("good.xlsx") is None
    # Spark's file sources pass over files without bytes.
    assert sorted(errors) == ["cut.xlsx", "text.xlsx", "torn.xlsx"] and all(errors.values())
    # Both tables come from what was decoded once.
    for table in (rows, files):
        assert "MapInArrow" not in table._jdf.queryExecution().executedPlan().toString()


def test_memory_does_not_grow_with_the_sheet(workdir):
    def peak(rows: int) -> int:
        path = os.path.join(workdir, f"{rows}.xlsx")
        write_xlsx(path, {1: list(REQUIRED_HEADERS)} | {i + 2: ["t", "p", 1.5, i % 7] for i in range(rows)})
        with open(path, "rb") as f:
            data = f.read()
        tracemalloc.start()
        names, found = open_workbook(data)
        assert names == ["Sheet1"] and sum(1 for _ in found) == rows + 1
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(40_000) < 1.5 * peak(4_000)


def test_date_cells_keep_fractions_of_a_second():
    from tallyhouse.sources.workbooks import _serial_to_text

    day = 46000 + 10 / 24
    assert _serial_to_text(repr(day), False) == "2025-12-09 10:00:00"
    assert _serial_to_text(repr(day + 0.25 / 86400), False) == "2025-12-09 10:00:00.250"
