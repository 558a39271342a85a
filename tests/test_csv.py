"""Test CSV round trips and the jobs that ingest CSV files."""

import dataclasses
import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from seasonloom import runtime
from seasonloom.operators.profiles import day_profiles, to_panel
from seasonloom.plans import economy, economy_sql
from seasonloom.plans.load import baselines, baselines_sql, ingest, ingest_sql
from seasonloom.plans.load.study import LOAD_PANEL, DEFAULT_STUDY
from seasonloom.runtime import session_setting
from seasonloom.sources import csv_files
from seasonloom.sources.csv_files import read_csv, write_csv
from seasonloom.sources.store import TableStore
from seasonloom.sources.tables import (
    HOUR_COLUMNS,
    SCHEMAS,
    DataFolder,
    read_table,
    get_table_schema,
)
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    make_df,
    read_arrow_table,
    run_sql,
    stopped_while_writing,
)

CSV_COMPATIBLE_TABLES = [
    name for name, schema in SCHEMAS.items() if "BINARY" not in schema
]


@pytest.fixture(scope="module")
def csv_dir(spark, data_sets, tmp_path_factory):
    """Write each CSV-compatible edge-case table as a directory of CSV files and return the parent path."""
    output_dir = tmp_path_factory.mktemp("csv")
    for name in CSV_COMPATIBLE_TABLES:
        write_csv(
            read_table(spark, data_sets["odd"], name).repartition(3),
            f"{output_dir}/{name}.csv",
        )
    return str(output_dir)


@pytest.mark.parametrize("name", CSV_COMPATIBLE_TABLES)
def test_round_trip_is_lossless_except_for_empty_nullable_strings(
    spark, data_sets, csv_dir, name
):
    nullable_columns = [
        field.name for field in get_table_schema(name) if field.nullable
    ]
    expected_df = read_table(spark, data_sets["odd"], name).replace(
        "", None, nullable_columns
    )
    assert_same_rows(read_table(spark, csv_dir, name), expected_df, rtol=0, atol=0)


def test_round_trip_preserves_quotes_and_line_endings(spark, tmp_path):
    # Synthetic data: every string of 1-3 characters drawn from the CSV special characters and one letter.
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product('",\\ \r\n#a', repeat=size)
    ]
    df = make_df(spark, [(text, text) for text in texts], "first STRING, last STRING")
    write_csv(df, f"{tmp_path}/texts")
    assert sorted(read_csv(spark, f"{tmp_path}/texts", df.schema).collect()) == sorted(
        df.collect()
    )


def test_job_falls_back_to_csv_when_parquet_is_missing(spark, data_sets, csv_dir):
    assert_same_rows(
        economy.gdp_per_capita(spark, csv_dir),
        run_sql(data_sets["odd"], economy_sql.GDP_PER_CAPITA),
    )


@pytest.mark.parametrize(
    ("table", "key", "multiline", "shuffled"),
    [
        ("production_quarters", "7", None, False),
        ("employment_months", "a", False, False),
        ("employment_months", '"a\nb"', None, True),
    ],
)
def test_large_file_is_read_into_multiple_partitions(
    spark, tmp_path, table, key, multiline, shuffled
):
    (tmp_path / f"{table}.csv").write_text(
        ",".join(get_table_schema(table).names) + f"\n{key},2020-01-01,1.5" * 5000
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        df = read_table(spark, DataFolder(str(tmp_path), multiline=multiline), table)
        rows = df.select(spark_partition_id(), df[0].cast("string")).collect()
        assert ("Exchange" in get_final_plan(df)) == shuffled
    assert len(set(rows)) > 3 and [row[1] for row in rows] == [key.strip('"')] * 5000


def test_schema_inference(spark, tmp_path):
    header = ",".join(HOUR_COLUMNS)
    cells = ",".join(['"1,000"', "2.5", *["3"] * 22])
    (tmp_path / "load.csv").write_text(
        f"zone_id,year,month,day,since,{header}\n1,2004,1,1,1987,{cells}\n"
    )
    df = read_csv(spark, str(tmp_path / "load.csv"), parse_dates=["since"])
    assert df.select("zone_id", "since").collect() == [(1, dt.datetime(1987, 1, 1))]
    assert (
        to_panel(day_profiles(df, LOAD_PANEL), LOAD_PANEL).agg(F.sum("load")).first()[0]
        == 1068.5
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_columns_are_resolved_by_header_name(spark, tmp_path, multiline):
    (tmp_path / "beer.csv").write_bytes(
        "\ufeffBeer,Gas,ds,producer_id\r\n1.5,n/a,2020-04,2\r\n".encode()
    )
    df = read_csv(
        spark,
        str(tmp_path),
        get_table_schema("production_quarters"),
        multiline=multiline,
    )
    assert [row.asDict() for row in df.collect()] == [
        {"producer_id": 2, "ds": dt.datetime(2020, 4, 1), "beer": 1.5}
    ]


@pytest.mark.parametrize(
    ("files", "error"),
    [
        (["producer_id,ds\n1,2020\n"], "No columns .'beer'."),
        (["producer_id,ds,beer\n1,2020,much\n"], "FAILED_READ_FILE"),
        (
            ["producer_id,ds,beer\n1,2020,2\n", "beer,ds,producer_id\n1,2020,2\n"],
            "FAILED_READ_FILE",
        ),
    ],
)
def test_schema_mismatch_raises(spark, tmp_path, files, error):
    for i, content in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(content)
    with pytest.raises(Exception, match=error):
        read_csv(
            spark, str(tmp_path), get_table_schema("production_quarters")
        ).collect()


def test_unparseable_dates_are_written_to_rejects_table(
    spark, data_sets, csv_dir, tmp_path
):
    valid_df = economy.ingest_economy_csv(
        spark, f"{csv_dir}/economy_years.csv", str(tmp_path)
    )
    assert_same_rows(
        valid_df,
        run_sql(data_sets["odd"], f"WITH {economy_sql.DATED_YEARS_CTE} FROM dated"),
    )
    rejects_df = TableStore(spark, str(tmp_path)).read("economy_rejects")
    assert valid_df.count() + rejects_df.count() == len(
        read_arrow_table(data_sets["odd"], "economy_years")
    )


def test_ingest_raises_if_table_exists(spark, csv_dir, tmp_path):
    stored_df = ingest.ingest_load_csv(
        spark, f"{csv_dir}/load_history.csv", str(tmp_path)
    )
    with pytest.raises(FileExistsError):
        ingest.ingest_load_csv(spark, f"{csv_dir}/load_history.csv", str(tmp_path))
    assert_same_rows(stored_df, read_table(spark, csv_dir, "load_history"))


def test_raw_store_setup_creates_only_missing_tables(
    spark, data_sets, csv_dir, tmp_path
):
    paths = (
        f"{csv_dir}/load_history.csv",
        f"{csv_dir}/temperature_history.csv",
        str(tmp_path),
    )
    with stopped_while_writing("temperature"):
        ingest.set_up_raw_store(spark, *paths)
    counts = dict(
        ingest.set_up_raw_store(spark, *paths)
        .select("table_name", "row_count")
        .collect()
    )
    assert counts == {
        name: len(read_arrow_table(data_sets["odd"], f"{name}_history"))
        for name in ("load", "temperature")
    }
    assert TableStore(spark, str(tmp_path)).version("load") == 1


def test_raw_store_can_be_used_as_job_input(spark, data_sets, csv_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="load_history"):
        ingest.load_long_build(spark, str(tmp_path))
    ingest.ingest_load_csv(spark, f"{csv_dir}/load_history.csv", str(tmp_path))
    hourly_df = ingest.load_long_build(
        spark, data_dir=str(tmp_path), store_dir=str(tmp_path)
    )
    assert_same_rows(hourly_df, run_sql(data_sets["odd"], ingest_sql.LOAD_LONG_BUILD))


def test_restart_skips_completed_stages_and_config_change_reruns_affected_stages(
    spark, data_sets, csv_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    paths = (f"{csv_dir}/load_history.csv", str(tmp_path))
    stages = ["load", "load_rejects", "load_long", "forecasts", "zone_scores"]
    with stopped_while_writing("forecasts"):
        baselines.csv_to_scores(spark, *paths)
    baselines.csv_to_scores(spark, *paths)
    assert [store.version(stage) for stage in stages] == [1, 1, 1, 1, 1]
    scores_df = store.read("zone_scores").withColumnRenamed("zone_id", "unique_id")
    assert_same_rows(
        scores_df, run_sql(data_sets["odd"], baselines_sql.BASELINE_BACKTEST)
    )
    baselines.csv_to_scores(
        spark, *paths, dataclasses.replace(DEFAULT_STUDY, horizon=24)
    )
    assert [store.version(stage) for stage in stages] == [1, 1, 1, 2, 2]


def test_forecast_stage_uses_row_group_sized_input_splits(
    spark, csv_dir, tmp_path, monkeypatch
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_write = TableStore._write
    split_sizes = {}

    def spy_write(store, name, *args):
        split_sizes[name] = spark.conf.get(conf_key)
        return original_write(store, name, *args)

    monkeypatch.setattr(TableStore, "_write", spy_write)
    baselines.csv_to_scores(spark, f"{csv_dir}/load_history.csv", str(tmp_path))
    assert split_sizes["forecasts"] == str(runtime.ROW_GROUP_BYTES)
    assert spark.conf.get(conf_key) == split_sizes["load"]


def test_large_partition_is_written_as_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_FILE_ROWS", 10)
    source_df = spark.range(0, 95, numPartitions=1).selectExpr(
        "id", "concat('two', chr(10), 'lines') AS text"
    )
    write_csv(source_df, f"{tmp_path}/texts")
    result_df = read_csv(spark, f"{tmp_path}/texts", source_df.schema)
    assert len(result_df.inputFiles()) == 10
    assert_same_rows(result_df, source_df)


def test_raw_store_ingests_all_rows_from_many_small_files(
    spark, data_sets, tmp_path, monkeypatch
):
    counts = {}
    for name in ("load", "temperature"):
        df = read_table(spark, data_sets["odd"], f"{name}_history").coalesce(1)
        counts[name] = df.count()
        monkeypatch.setattr(csv_files, "MAX_FILE_ROWS", counts[name] // 5)
        write_csv(df, f"{tmp_path}/{name}")
        assert len(list((tmp_path / name).glob("*.csv"))) >= 5
    summary_df = ingest.set_up_raw_store(
        spark, f"{tmp_path}/load", f"{tmp_path}/temperature", f"{tmp_path}/store"
    )
    assert {row.table_name: row.row_count for row in summary_df.collect()} == counts
