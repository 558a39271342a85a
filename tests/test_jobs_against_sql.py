"""Compare jobs with their reference SQL, where available, on sample data, edge cases and empty tables."""

import importlib
import importlib.util
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seasonloom.jobs import discover_jobs
from tests.helpers import assert_same_rows, run_sql

ALTERNATE_SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
    "spark.sql.shuffle.partitions": "3",
}


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "job",
    [job for job in discover_jobs().values() if get_reference_sql(job)],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(spark, data_dir, job):
    actual = job(spark, data_dir).toArrow()
    expected = run_sql(data_dir, get_reference_sql(job))
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.fixture
def other_settings(spark):
    original_config = {name: spark.conf.get(name) for name in ALTERNATE_SPARK_CONFIG}
    for name, value in ALTERNATE_SPARK_CONFIG.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_config.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def split_dir(data_sets, tmp_path_factory):
    """Split each edge-case table round-robin into three Parquet files and return the output directory."""
    output_dir = tmp_path_factory.mktemp("split")
    for path in Path(data_sets["odd"]).iterdir():
        table = pq.read_table(path)
        (output_dir / path.name).mkdir()
        for part in range(3):
            pq.write_table(table[part::3], output_dir / path.name / f"{part}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    ["baseline_backtest", "custom_series_features"],
)
def test_results_are_independent_of_spark_config_and_file_layout(
    spark, other_settings, data_sets, split_dir, name
):
    job = discover_jobs()[name]
    assert_same_rows(
        job(spark, split_dir), run_sql(data_sets["odd"], get_reference_sql(job))
    )
