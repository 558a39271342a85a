"""Jobs on workbooks that contain one sheet of monthly data per load zone.

Files are read from the ``zone_workbooks`` table or from a directory of that name. Each job parses
them once into the ``workbook_scan`` table and records corrupt files in ``unreadable_workbooks``.
If ``sheets`` is given, only sheets whose names match exactly are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from seasonloom.operators.sheets import (
    parse_cell_month,
    describe_sheets,
    sheet_columns,
    sheet_rows,
    sheet_summary,
)
from seasonloom.sources.files import Folder
from seasonloom.sources.store import TableStore
from seasonloom.sources.tables import read_table
from seasonloom.sources.workbooks import read_workbook_folder, scan_workbooks

MEASURES = ("Energy", "Peak", "Price")


def _read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = Folder(spark, data_dir)
    if folder.exists("zone_workbooks"):
        return read_workbook_folder(spark, folder.path("zone_workbooks"))
    return read_table(spark, data_dir, "zone_workbooks")


def _store_cells(
    store: TableStore, files_df: DataFrame, sheets: tuple[str, ...] | None = None
) -> DataFrame:
    scan_df = store.replace("workbook_scan", scan_workbooks(files_df, sheets))
    store.replace(
        "unreadable_workbooks",
        scan_df.filter("error IS NOT NULL").select("path", "error"),
    )
    return scan_df.filter("error IS NULL").drop("error")


def workbook_cells(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sheets: tuple[str, ...] | None = None,
) -> DataFrame:
    """Return one row per cell, which can be filtered by file, sheet and header.

    Numbers and dates populate ``number_value``, and all other values ``text_value``. Formulas use their
    cached result, and blank cells are skipped.
    """
    return _store_cells(
        TableStore(spark, store_dir), _read_workbook_files(spark, data_dir), sheets
    )


def workbook_sheet_columns(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sheets: tuple[str, ...] | None = None,
) -> DataFrame:
    """List each sheet's columns and their types, to detect moved headers and numbers stored as text."""
    return sheet_columns(workbook_cells(spark, data_dir, store_dir, sheets))


def workbook_sheet_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sheets: tuple[str, ...] | None = None,
) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and quartiles of energy, peak and price per sheet.

    Measures are matched by exact header name. ``n_nulls`` counts the data rows where the measure is blank,
    an error or text, including numbers stored as text.
    """
    return sheet_summary(workbook_cells(spark, data_dir, store_dir, sheets), MEASURES)


def workbook_describe(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sheets: tuple[str, ...] | None = None,
) -> DataFrame:
    """Profile every column of every sheet, regardless of header or type.

    Covers the non-empty rows below the header row. Reports counts of numeric, text and blank cells, the mean,
    standard deviation, min, max and quartiles of the numbers, and the min and max string in code point order.
    """
    return describe_sheets(workbook_cells(spark, data_dir, store_dir, sheets))


def workbook_named_sheets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sheets: tuple[str, ...] = ("TEPAKUKE", "Notes"),
) -> DataFrame:
    """Run ``workbook_describe`` on the given sheets, by default one zone's sheet and the notes sheet."""
    return workbook_describe(spark, data_dir, store_dir, sheets)


def workbook_zone_months(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Combine all sheets into one row per load zone and month, and overwrite the ``zone_months`` table.

    Deduplication keeps the row from the most recently modified file, breaking ties by greatest path, then last row.
    """
    store = TableStore(spark, store_dir)
    files_df = _read_workbook_files(spark, data_dir)
    records_df = sheet_rows(_store_cells(store, files_df), ["Month", *MEASURES]).select(
        col("sheet").alias("loadzone"),
        parse_cell_month(col("Month")).alias("month_start"),
        *(col(measure)["number"].alias(measure.lower()) for measure in MEASURES),
        "path",
        "row_no",
    )
    latest_record = max_by(
        struct("energy", "peak", "price", "path"),
        struct("modified_at", "path", "row_no"),
    )
    zone_months_df = (
        records_df.filter("month_start IS NOT NULL")
        .join(files_df.select("path", "modified_at"), "path")
        .groupBy("loadzone", "month_start")
        .agg(latest_record.alias("winner"))
    )
    return store.replace(
        "zone_months", zone_months_df.select("loadzone", "month_start", "winner.*")
    )
