"""Conversion of spreadsheet cells to tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    sort_array,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from seasonloom.functions.calendar import month_start, parse_date
from seasonloom.functions.columns import quoted
from seasonloom.operators.summary import QUARTILES, nearest_rank
from seasonloom.sources.workbooks import EXCEL_EPOCH

# Excel date serials for 0001-01-01 and 10000-01-01.
_FIRST_SERIAL, _END_SERIAL = -693593, 2958466


def sheet_rows(cells: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Pivot cells to one row per non-empty sheet row, including row 1, with a column for each header.

    Each column is a struct of ``number`` and ``text``, taken from the leftmost sheet column with that header.
    It is null only in sheets that lack the header.
    """
    sheet_window = Window.partitionBy("path", "sheet")
    header_positions, cell_aggs = {}, []
    for index, header in enumerate(headers):
        position_col = f"place_{index}"
        header_positions[position_col] = F.min(
            when(col("header") == header, col("col_no"))
        ).over(sheet_window)
        is_target_column = col("col_no") == col(position_col)
        number, text = (
            F.max(when(is_target_column, col(name)))
            for name in ("number_value", "text_value")
        )
        cell_aggs.append(
            when(
                count(position_col) > 0,
                struct(number.alias("number"), text.alias("text")),
            ).alias(header)
        )
    return (
        cells.withColumns(header_positions)
        .groupBy("path", "sheet", "row_no")
        .agg(*cell_aggs)
    )


def sheet_columns(cells: DataFrame) -> DataFrame:
    """Return each sheet column's header, counts of numeric and text data cells, and inferred ``data_type``."""
    is_data_row = col("row_no") > 1
    data_type = expr(
        "CASE WHEN n_numbers > 0 THEN IF(n_texts > 0, 'mixed', 'number') ELSE IF(n_texts > 0, 'text', 'empty') END"
    )
    return (
        cells.groupBy("path", "sheet", "col_no", "header")
        .agg(
            count_if(is_data_row & isnotnull("number_value")).alias("n_numbers"),
            count_if(is_data_row & isnotnull("text_value")).alias("n_texts"),
        )
        .withColumn("data_type", data_type)
    )


def _numeric_aggregates(number: Column) -> list[Column]:
    """Build summary aggregates. The file format caps a sheet at 1,048,576 rows, so a column can be sorted in memory."""
    sorted_values = sort_array(collect_list(number))
    return [
        avg(number).alias("mean"),
        stddev_samp(number).alias("std"),
        F.min(number).alias("min_value"),
        *(
            get(sorted_values, nearest_rank(count(number), q).cast("int")).alias(name)
            for name, q in QUARTILES.items()
        ),
        F.max(number).alias("max_value"),
    ]


def describe_sheets(cells: DataFrame) -> DataFrame:
    """Profile each sheet column with data cell counts by type and statistics of its numeric and text values."""
    is_data_row = col("row_no") > 1
    number, text = (
        when(is_data_row, col(name)) for name in ("number_value", "text_value")
    )
    sheet_window = Window.partitionBy("path", "sheet")
    row_rank_desc = when(
        is_data_row, dense_rank().over(sheet_window.orderBy(desc("row_no")))
    )
    return (
        cells.withColumn("n_rows", row_rank_desc)
        .withColumn("n_rows", zeroifnull(F.max("n_rows").over(sheet_window)))
        .groupBy("path", "sheet", "col_no", "header")
        .agg(
            count(number).alias("n_numbers"),
            count(text).alias("n_texts"),
            (F.max("n_rows") - count_if(is_data_row)).alias("n_blank"),
            *_numeric_aggregates(number),
            F.min(text).alias("min_text"),
            F.max(text).alias("max_text"),
        )
    )


def sheet_summary(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and quartiles per file, sheet and measure.

    ``n_nulls`` counts the data rows without a numeric value.
    """
    number = col("cell.number")
    is_data_row = col("row_no") > 1
    return (
        sheet_rows(cells, measures)
        .select(
            "path",
            "sheet",
            "row_no",
            explode(_map_by_header(measures)).alias("measure", "cell"),
        )
        .filter("cell IS NOT NULL")
        .groupBy("path", "sheet", "measure")
        .agg(
            count(number).alias("n_values"),
            count_if(is_data_row & number.isNull()).alias("n_nulls"),
            *_numeric_aggregates(number),
        )
    )


def _map_by_header(headers: Sequence[str]) -> Column:
    return map_from_arrays(lit(list(headers)), array(*map(quoted, headers)))


def parse_cell_month(cell: Column) -> Column:
    """Parse a date serial or ``YYYY-MM`` cell to the first day of its month; return null for anything else."""
    number, text = cell["number"], cell["text"]
    date_from_serial = date_add(lit(EXCEL_EPOCH.date()), floor(number).cast("int"))
    return month_start(
        when((number >= _FIRST_SERIAL) & (number < _END_SERIAL), date_from_serial).when(
            text.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), parse_date(text).cast("date")
        )
    )
