"""Helpers for building test inputs and comparing results."""

import contextlib
import datetime as dt
import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from seasonloom.sources.store import TableStore
from seasonloom.sources.tables import SCHEMAS

PANEL_SCHEMA = "unique_id STRING, ds TIMESTAMP_NTZ, y DOUBLE"


def run_sql(data_dir, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return pa.table(connection.sql(query))


def read_arrow_table(data_dir, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def _to_arrow(data) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    return (
        pa.Table.from_pandas(data, preserve_index=False)
        if isinstance(data, pd.DataFrame)
        else data
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_cols = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_cols])


def assert_same_rows(actual, expected, rtol: float = 1e-9, atol: float = 1e-8) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    if not actual.num_rows:
        return
    expected = pa.table(
        {name: expected[name].cast(actual[name].type) for name in actual.column_names}
    )
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls of {name}"
        )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol, atol, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_numpy(), expected_col.to_numpy(), err_msg=name
            )


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def collect_column(df: DataFrame, name: str, *sort_cols: str) -> list:
    """Collect a column into a list, ordered by series ID and timestamp by default."""
    return [
        row[name] for row in df.orderBy(*(sort_cols or ("unique_id", "ds"))).collect()
    ]


def make_panel(
    spark, series: dict, start=dt.datetime(2020, 1, 1), step=dt.timedelta(days=1)
) -> DataFrame:
    """Build a long-format panel from a mapping of series ID to values, with rows in reverse order."""
    rows = [
        (series_id, start + index * step, None if value is None else float(value))
        for series_id, values in series.items()
        for index, value in enumerate(values)
    ]
    return make_df(spark, rows[::-1], PANEL_SCHEMA)


def make_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(2)


def read_series_values(
    data_dir, table: str, start: str = "0001-01-01", keep_missing: bool = False
) -> dict:
    """Return ``(timestamps, values)`` for each series in a table, averaging values with duplicate timestamps."""
    query = f"""
        SELECT unique_id, ds, avg(y) FILTER (isfinite(y)) AS y FROM {table} WHERE ds >= '{start}'
        GROUP BY ALL ORDER BY unique_id, ds"""
    panel_pdf = run_sql(data_dir, query).to_pandas()
    panel_pdf = panel_pdf if keep_missing else panel_pdf.dropna()
    return {
        series_id: (group.ds.to_numpy(), group.y.to_numpy())
        for series_id, group in panel_pdf.groupby("unique_id")
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().rsplit("\n+- == Initial Plan ==", 1)[0]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows written by its shuffle stages."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^,)]+)", plan
    )
    return round(sum(map(float, row_counts)))


@contextlib.contextmanager
def stopped_while_writing(table: str):
    """Inject and expect a failure after the enclosed job writes the files of ``table`` but before it commits them."""
    original_write = TableStore._write

    def write_then_fail(store: TableStore, name: str, *args):
        written_dirs = original_write(store, name, *args)
        if name == table:
            raise RuntimeError("stopped for the test")
        return written_dirs

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(TableStore, "_write", write_then_fail)
        yield
