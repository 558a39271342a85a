"""Test workbook parsing on hand-built files with known cells, and on sample files against a pandas reference."""

import datetime as dt
import html
import io
import os
import re
import zipfile

import numpy as np
import pandas as pd
import pytest

from seasonloom.plans.workbooks import (
    MEASURES,
    workbook_cells,
    workbook_named_sheets,
    workbook_sheet_columns,
    workbook_sheet_summary,
    workbook_zone_months,
)
from seasonloom.sources.store import TableStore
from seasonloom.sources.workbooks import scan_workbooks
from tests.helpers import assert_same_rows, make_df, read_arrow_table, to_pandas
from tests.spreadsheets import sheet_data_xml, workbook


def test_parses_all_cell_types(spark):
    shared_strings_xml = "<si><t> Hé </t></si><si><r><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>guide</t></rPh></si>"
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"><v>7</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4"><f>1+1</f><v>2</v></c><c r="C4" s="1"/>'
        '<c r="AB4" t="e"><v>#N/A</v></c><c t="b"><v>0</v></c><c r="AD4"><f>A1</f></c></row>'
        '<row><c t="str"><f>A1</f><v>12</v></c><c t="d"><v>2021-01-01T12:00:00</v></c></row>'
    )
    files_df = make_df(
        spark,
        [("f", workbook({" A & B": rows_xml}, shared_strings_xml))],
        "path STRING, content BINARY",
    )
    cells = scan_workbooks(files_df).collect()
    assert {(cell.path, cell.sheet, cell.error) for cell in cells} == {
        ("f", " A & B", None)
    }
    assert [cell[2:7] for cell in cells] == [
        (1, 1, " Hé ", None, " Hé "),
        (1, 2, None, 7.0, None),
        (4, 1, " Hé ", None, "rich\r"),
        (4, 2, None, 2.0, None),
        (4, 28, None, None, "#N/A"),
        (4, 29, None, None, "FALSE"),
        (5, 1, " Hé ", None, "12"),
        (5, 2, None, 44197.5, None),
    ]


def test_corrupt_files_are_reported_and_skipped(spark, data_sets, tmp_path):
    cells_df = workbook_cells(spark, data_sets["odd"], str(tmp_path))
    unreadable_df = TableStore(spark, str(tmp_path)).read("unreadable_workbooks")
    assert {row.path for row in cells_df.collect()} == {"b.xlsx", "c.xlsx", "z.xlsx"}
    assert sorted(row.path for row in unreadable_df.collect()) == [
        "cut.xlsx",
        "empty.xlsx",
        "half.xlsx",
    ]


EDGE_CASE_ZONE_MONTHS = [
    ("North", dt.date(2021, 1, 1), 11.0, None, None, "c.xlsx"),
    ("North", dt.date(2021, 2, 1), 30.0, 3.0, None, "b.xlsx"),
    ("north ", dt.date(2021, 1, 1), None, None, 2.5, "b.xlsx"),
]


def test_large_sheet_is_never_partially_read(spark):
    rows_xml = sheet_data_xml([["Energy"], *([value] for value in range(25_000))])
    files = [
        ("whole", workbook({"North": rows_xml})),
        ("broken at the end", workbook({"North": rows_xml + "<row>"})),
    ]
    cells_df = scan_workbooks(make_df(spark, files, "path STRING, content BINARY"))
    assert sorted(cells_df.groupBy("path", "header").count().collect()) == [
        ("broken at the end", None, 1),
        ("whole", "Energy", 25_001),
    ]


def test_zone_months_keeps_entire_row_from_latest_workbook(spark, data_sets):
    assert (
        sorted(workbook_zone_months(spark, data_sets["odd"]).collect())
        == EDGE_CASE_ZONE_MONTHS
    )


def test_directory_input_matches_table_input(spark, data_sets, tmp_path):
    workbook_dir = tmp_path / "zone_workbooks" / "2021"
    workbook_dir.mkdir(parents=True)
    for file in read_arrow_table(data_sets["odd"], "zone_workbooks").to_pylist():
        (workbook_dir / file["path"]).write_bytes(file["content"])
        os.utime(workbook_dir / file["path"], (0, file["modified_at"].timestamp()))
    rows = workbook_zone_months(spark, str(tmp_path)).collect()
    assert (
        sorted((*row[:-1], os.path.basename(row.path)) for row in rows)
        == EDGE_CASE_ZONE_MONTHS
    )


def test_summary_uses_leftmost_column_and_counts_text_as_null(spark, data_sets):
    rows = (
        workbook_sheet_summary(spark, data_sets["odd"])
        .where("path = 'b.xlsx'")
        .collect()
    )
    assert {
        (row.sheet, row.measure): (row.n_values, row.n_nulls, row.q25, row.median)
        for row in rows
    } == {
        ("North", "Energy"): (3, 3, 30.0, 30.0),
        ("North", "Peak"): (5, 1, 2.0, 3.0),
        ("north ", "Price"): (1, 0, 2.5, 2.5),
        ("Headers & no data", "Energy"): (0, 0, None, None),
    }


def test_sheet_columns_are_listed_with_inferred_types(spark, data_sets):
    columns_df = workbook_sheet_columns(spark, data_sets["odd"])
    filtered_df = columns_df.where(
        "path = 'b.xlsx' AND sheet IN ('North', 'Headers & no data')"
    )
    assert sorted(filtered_df.drop("path").collect()) == [
        ("Headers & no data", 1, "Month", 0, 0, "empty"),
        ("Headers & no data", 2, "Energy", 0, 0, "empty"),
        ("North", 1, "Peak", 5, 0, "number"),
        ("North", 2, "Month", 3, 3, "mixed"),
        ("North", 3, "Energy", 3, 1, "mixed"),
        ("North", 4, "Energy", 1, 0, "number"),
        ("North", 5, None, 0, 1, "text"),
    ]


@pytest.fixture(scope="module")
def sample_cells(spark, data_sets):
    return to_pandas(
        workbook_cells(spark, data_sets["sample"]), "path", "sheet", "row_no", "col_no"
    )


def test_sample_cells_match_regex_extraction(data_sets, sample_cells):
    for file in read_arrow_table(data_sets["sample"], "zone_workbooks").to_pylist():
        cells = sample_cells[sample_cells.path == file["path"]]
        if not zipfile.is_zipfile(io.BytesIO(file["content"])):
            assert cells.empty
            continue
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        xml = "".join(archive.read(name).decode() for name in archive.namelist())
        numbers = re.findall(
            r'<c r="\w+"(?: s="\d+")?>(?:<f>[^<]*</f>)?<v>([^<]+)</v>', xml
        )
        assert sorted(cells.number_value.dropna()) == sorted(map(float, numbers))
        assert cells.text_value.count() == len(re.findall(r'<c [^>]* t="', xml))
        assert set(cells.sheet) == set(
            map(html.unescape, re.findall(r'<sheet name="([^"]*)"', xml))
        )


def iter_sheet_tables(cells: pd.DataFrame):
    for (path, sheet), sheet_cells in cells.groupby(["path", "sheet"]):
        leftmost_cells = sheet_cells[
            sheet_cells.col_no == sheet_cells.groupby("header").col_no.transform("min")
        ]
        data_row_numbers = sorted(set(sheet_cells.row_no) - {1})
        numbers, texts = (
            leftmost_cells.pivot(
                index="row_no", columns="header", values=value_col
            ).reindex(data_row_numbers)
            for value_col in ("number_value", "text_value")
        )
        yield path, sheet, numbers, texts


def test_sample_summary_matches_pandas(spark, data_sets, sample_cells):
    expected_rows = []
    for path, sheet, numbers, _ in iter_sheet_tables(sample_cells):
        for measure in numbers.columns.intersection(MEASURES):
            values = numbers[measure].dropna().sort_values()
            ranks = ((len(values) - 1) * np.linspace(0, 1, 5) + 0.5).astype(int)
            quantiles = values.iloc[ranks] if len(values) else [None] * 5
            counts = len(values), len(numbers) - len(values)
            expected_rows.append(
                (path, sheet, measure, *counts, values.mean(), values.std(), *quantiles)
            )
    actual = workbook_sheet_summary(spark, data_sets["sample"])
    assert_same_rows(actual, pd.DataFrame(expected_rows, columns=actual.columns))


def test_sample_zone_months_match_pandas(spark, data_sets, sample_cells):
    modified_times = (
        read_arrow_table(data_sets["sample"], "zone_workbooks")
        .to_pandas()
        .set_index("path")
        .modified_at
    )
    latest_rows = {}
    tables_oldest_first = sorted(
        iter_sheet_tables(sample_cells),
        key=lambda table: (modified_times[table[0]], table[0]),
    )
    for path, sheet, numbers, texts in tables_oldest_first:
        for row_no in numbers.index if "Month" in numbers else []:
            date_serial = numbers.Month[row_no]
            month_text = str(texts.Month[row_no])
            if not np.isnan(date_serial):
                month_text = (
                    dt.date(1899, 12, 30) + dt.timedelta(int(date_serial))
                ).strftime("%Y-%m")
            if re.fullmatch(r"\d{4}-\d\d", month_text):
                latest_rows[sheet, dt.date.fromisoformat(f"{month_text}-01")] = (
                    *numbers.loc[row_no].reindex(MEASURES),
                    path,
                )
    actual = workbook_zone_months(spark, data_sets["sample"])
    assert_same_rows(
        actual,
        pd.DataFrame(
            [key + row for key, row in latest_rows.items()], columns=actual.columns
        ),
    )


def test_named_sheets_report_per_column_statistics(spark, tmp_path):
    rows = [["Energy", 7, "Unused"], [1, "b"], [None], [3, None], ["12", "B"], [8, 2]]
    (tmp_path / "zone_workbooks").mkdir()
    sheets = {
        "Notes": sheet_data_xml(rows),
        "notes": sheet_data_xml(rows),
        "TEPAKUKE": sheet_data_xml([["Bare"]]),
    }
    (tmp_path / "zone_workbooks" / "a.xlsx").write_bytes(workbook(sheets))
    stats_df = (
        workbook_named_sheets(spark, str(tmp_path))
        .drop("path")
        .orderBy("sheet", "col_no")
    )
    assert stats_df.collect() == [
        (
            "Notes",
            1,
            "Energy",
            3,
            1,
            0,
            4,
            pytest.approx(13**0.5),
            1,
            3,
            3,
            8,
            8,
            "12",
            "12",
        ),
        ("Notes", 2, None, 1, 2, 1, 2, None, 2, 2, 2, 2, 2, "B", "b"),
        ("Notes", 3, "Unused", 0, 0, 4, *[None] * 9),
        ("TEPAKUKE", 1, "Bare", 0, 0, 0, *[None] * 9),
    ]
