"""Check that the shuffle partition count scales with input size, keeping task size bounded."""

import math
import re
from pathlib import Path

import pytest

from seasonloom import runtime
from seasonloom.jobs import discover_jobs
from seasonloom.operators.audits import validate_hours
from seasonloom.plans.load.study import LOAD_PANEL, read_load_profiles
from seasonloom.sources.store import TableStore


@pytest.fixture
def twenty_shares(data_sets, monkeypatch):
    """Return a data directory, with the per-task input size patched to 1/20 of its load history."""
    file_bytes = Path(data_sets["small"], "load_history.parquet").stat().st_size
    monkeypatch.setattr(runtime, "TASK_FILE_BYTES", math.ceil(file_bytes / 20))
    return data_sets["small"]


def get_shuffle_partition_counts(df) -> set[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)))


def test_validation_partition_count_scales_with_input(spark, twenty_shares):
    assert get_shuffle_partition_counts(
        validate_hours(read_load_profiles(spark, twenty_shares), LOAD_PANEL, 2.0, 0.25)
    ) == {20}


def test_refresh_partition_count_scales_with_input(
    spark, twenty_shares, tmp_path, monkeypatch
):
    original_upsert = TableStore.upsert
    partition_counts = {}

    def spy_upsert(store, table_name, df, *args):
        partition_counts[table_name] = get_shuffle_partition_counts(df)
        return original_upsert(store, table_name, df, *args)

    monkeypatch.setattr(TableStore, "upsert", spy_upsert)
    discover_jobs()["monthly_summary_refresh"](spark, twenty_shares, str(tmp_path))
    assert partition_counts["monthly_summary"] == {20}
