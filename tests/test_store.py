"""Tests for the table store and for job recovery after interrupted writes."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, upper
from pyspark.sql.types import StructType

from seasonloom import runtime
from seasonloom.plans.load import ingest, updates, updates_sql
from seasonloom.plans.load.study import read_load_records
from seasonloom.plans.stored import compact_store, describe_store, query_store
from seasonloom.sources.store import TableStore
from seasonloom.sources.tables import read_table
from seasonloom.streaming import load_streams
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    make_df,
    read_arrow_table,
    run_sql,
    count_shuffled_rows,
    stopped_while_writing,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def history_only(data_sets, tmp_path):
    """Return a data directory with the edge-case ("odd") load history and an empty feed."""
    pq.write_table(
        read_arrow_table(data_sets["odd"], "load_history"),
        tmp_path / "load_history.parquet",
    )
    pq.write_table(
        read_arrow_table(data_sets["odd"], "load_feed")[:0],
        tmp_path / "load_feed.parquet",
    )
    return str(tmp_path)


def items(spark, *rows):
    return make_df(spark, list(rows), "part INT, id INT, label STRING")


def test_existing_table_is_not_recreated(spark, store):
    store.create("items", items(spark, (1, 1, "first")))
    with pytest.raises(FileExistsError):
        store.create("items", items(spark, (1, 1, "second")))
    assert store.ensure("items", lambda: pytest.fail("built again")).collect() == [
        (1, 1, "first")
    ]


def test_each_committed_write_increments_version(spark, store):
    for version in range(6):
        assert store.version("items") == version
        assert store.replace("items", spark.range(version)).count() == version


def test_interrupted_write_leaves_table_unchanged(spark, store):
    with stopped_while_writing("items"):
        store.create("items", items(spark, (1, 1, "lost")))
    assert store.tables() == []
    original_df = store.create("items", items(spark, (1, 1, "old")))
    with stopped_while_writing("items"):
        store.replace("items", items(spark, (1, 1, "lost")))
    assert store.read("items").collect() == [(1, 1, "old")]
    assert store.replace(
        "items", original_df.withColumn("label", upper("label"))
    ).collect() == [(1, 1, "OLD")]
    assert original_df.collect() == [(1, 1, "old")]
    assert len(store.superseded("items")) == 3


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_upserts_are_visible_before_and_after_compaction(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    partition_col = col("part") if broadcast_bytes else None
    store.create(
        "items",
        items(spark, (1, 1, "old"), (2, 2, "old"), (2, 3, "old")),
        partition_col,
    )
    original_files = store.read("items", ["1"]).inputFiles()
    affected_partitions = store.upsert(
        "items", items(spark, (2, 3, "z"), (-4, 4, "new")), ["id"], partition_col
    )
    store.upsert("items", items(spark, (2, 3, "new")), ["id"], partition_col)
    expected = [(-4, 4, "new"), (1, 1, "old"), (2, 2, "old"), (2, 3, "new")]
    assert sorted(store.read("items").collect()) == expected
    compact_store(spark, store.folder.root)
    assert sorted(
        store.read("items").collect()
    ) == expected and "Join" not in get_final_plan(store.read("items"))
    if broadcast_bytes:
        assert (
            sorted(affected_partitions) == ["-4", "2"]
            and store.read("items", ["1"]).inputFiles() == original_files
        )
        assert len(store.superseded("items")) == 2


@pytest.mark.parametrize(
    ("update", "rows_written"),
    [
        (updates.upsert_readings, 1),
        (load_streams.update_monthly_peaks, 3),
        (load_streams.update_next_day_forecast, 25),
    ],
)
def test_correction_does_not_rewrite_other_zones(spark, store, update, rows_written):
    def make_feed_batch(num_zones: int, load: int):
        timestamp_sql = "TIMESTAMP_NTZ '2008-01-02 03:00:00'"
        return spark.range(num_zones).selectExpr(
            "id AS zone_id",
            f"{load}D AS load",
            f"{timestamp_sql} AS ds",
            "ds AS received_at",
        )

    def count_stored_rows() -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(store.folder.root).rglob("*.parquet")
        )

    store.declare("feed_monthly_peaks", StructType.fromDDL(load_streams.PEAKS_SCHEMA))
    update(store, make_feed_batch(num_zones=500, load=1))
    count_before = count_stored_rows()
    update(store, make_feed_batch(num_zones=1, load=2))
    assert count_stored_rows() - count_before == rows_written


def test_upsert_above_broadcast_limit_does_not_shuffle_rows_outside_key_range(
    spark, store, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    existing_rows = [
        (part, item_id, "old")
        for part in (1, 2, None)
        for item_id in (None, *range(2000))
    ]
    upserted_rows = [
        (part, item_id, "new") for part in (1, 3) for item_id in range(100, 200, 2)
    ]
    store.create("items", items(spark, *existing_rows, (1, 101, "twice")))
    store.upsert("items", items(spark, *upserted_rows), ["part", "id"])
    unchanged_rows = [
        row for row in existing_rows if (*row[:2], "new") not in upserted_rows
    ]
    assert_same_rows(
        store.read("items"),
        items(spark, *unchanged_rows, *upserted_rows, (1, 101, "twice")),
    )
    assert 0 < count_shuffled_rows(store.read("items")) < 1000


def test_write_fails_when_concurrent_writer_commits_first(spark, store):
    slow_writer = TableStore(spark, store.folder.root)

    def write_after_concurrent_commit(*args):
        store.upsert("items", items(spark, (2, 2, "fast")), ["id"], col("part"))
        return store._write(*args)

    slow_writer._write = write_after_concurrent_commit
    with pytest.raises(FileExistsError):
        slow_writer.upsert("items", items(spark, (1, 1, "slow")), ["id"], col("part"))
    assert store.read("items").collect() == [(2, 2, "fast")]


def test_upsert_rejects_null_partition_values(spark, store):
    with pytest.raises(ValueError, match="null partition"):
        store.upsert("items", items(spark, (None, 1, "stray")), ["id"], col("part"))


def test_describe_and_query_store(spark, store):
    store.create("items", items(spark, (1, 1, "a"), (1, 2, "b")).drop("part"))
    assert sorted(describe_store(spark, store.folder.root).collect()) == [
        ("items", 1, "id", "int", 2),
        ("items", 2, "label", "string", 2),
    ]
    assert query_store(
        spark, store.folder.root, "SELECT label FROM items WHERE id = 2"
    ).collect() == [("b",)]


def test_scratch_tables_use_session_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: conf.get("spark.checkpoint.dir")
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert runtime.new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "/shared/"}), "x"
    ).startswith("/shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_cluster_session({}))


def test_long_table_is_overwritten_and_invalid_dates_are_quarantined(
    spark, data_sets, store
):
    first_run_df = ingest.load_long_build(spark, data_sets["odd"], store.folder.root)
    with stopped_while_writing("load_long"):
        ingest.load_long_build(spark, data_sets["odd"], store.folder.root)
    assert_same_rows(
        ingest.load_long_build(spark, data_sets["odd"], store.folder.root), first_run_df
    )
    assert store.read("load_rejects").count() == 14


def test_train_test_files_are_sorted_by_time_within_series(spark, data_sets, store):
    ingest.load_train_test_split(spark, data_sets["odd"], store.folder.root)
    assert store.tables() == ["test", "train"]
    for path in Path(store.folder.root).rglob("*.parquet"):
        assert (
            pq.read_table(path)
            .to_pandas()
            .groupby("unique_id")
            .ds.is_monotonic_increasing.all()
        )


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, data_sets, history_only, store
):
    updates.load_feed_upsert(spark, history_only, store.folder.root)
    early_batch, middle_batch, late_batch = updates.split_by_arrival(
        read_table(spark, data_sets["odd"], "load_feed"), 3
    )
    with stopped_while_writing("load_hourly"):
        updates.upsert_readings(store, middle_batch)
    for batch in (late_batch, early_batch, middle_batch, early_batch):
        updates.upsert_readings(store, batch)
    assert_same_rows(
        store.read("load_hourly"),
        run_sql(data_sets["odd"], updates_sql.LOAD_FEED_UPSERT),
    )


def test_incremental_refresh_matches_full_recomputation(
    spark, data_sets, history_only, store
):
    assert (
        updates.monthly_summary_refresh(spark, history_only, store.folder.root)
        .where("refreshed")
        .isEmpty()
    )
    original_files = store.read("monthly_summary", ["2004"]).inputFiles()
    feed_df = read_table(spark, data_sets["odd"], "load_feed")
    history_df = read_load_records(spark, history_only)
    first_batch, second_batch = (
        feed_df.where(pmod(F.hash("load", "received_at"), 2) == bucket)
        for bucket in (0, 1)
    )
    with stopped_while_writing("monthly_summary"):
        updates.refresh_monthly_summary(store, history_df, first_batch)
    for batch in (first_batch, second_batch):
        updates.refresh_monthly_summary(store, history_df, batch)
    assert_same_rows(
        store.read("monthly_summary"),
        run_sql(data_sets["odd"], updates_sql.MONTHLY_SUMMARY_REFRESH),
    )
    assert store.read("monthly_summary", ["2004"]).inputFiles() == original_files
