"""Compare streaming jobs with batch SQL, using incremental files, out-of-order data and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from seasonloom.plans.stored import query_store
from seasonloom.streaming import (
    load_streams,
    load_streams_sql,
    score_streams,
    score_streams_sql,
)
from seasonloom.streaming.copies import drop_local_duplicates, deduplicate_stream
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_arrow_table,
    run_sql,
    stopped_while_writing,
)


def deliver_in_batches(source_dir: str, table_name: str, data_dir):
    """Write a randomly ordered source table to ``data_dir`` as two files, yielding the batch index after each."""
    arrow_table = read_arrow_table(source_dir, table_name)
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir()
    for batch_index, batch in enumerate(
        [arrow_table[: len(arrow_table) // 2], arrow_table[len(arrow_table) // 2 :]]
    ):
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(batch, table_dir / ".arriving")
        (table_dir / ".arriving").rename(table_dir / f"{batch_index}.parquet")
        yield batch_index


@pytest.mark.parametrize(
    ("job", "query", "source", "stored"),
    [
        (
            load_streams.stream_day_completeness,
            load_streams_sql.STREAM_DAY_COMPLETENESS,
            "load_feed",
            "feed_day_audit",
        ),
        (
            load_streams.stream_monthly_peaks,
            load_streams_sql.STREAM_MONTHLY_PEAKS,
            "load_feed",
            "feed_monthly_peaks",
        ),
        (
            load_streams.stream_next_day_forecast,
            load_streams_sql.STREAM_NEXT_DAY_FORECAST,
            "load_feed",
            "next_day_forecast",
        ),
        (
            score_streams.stream_forecast_errors,
            score_streams_sql.STREAM_FORECAST_ERRORS,
            "model_forecasts",
            "daily_forecast_errors",
        ),
    ],
    ids=["audit", "peaks", "forecast", "errors"],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, data_sets, tmp_path, job, query, source, stored
):
    job_dirs = str(tmp_path), str(tmp_path / "store")
    for batch_index in deliver_in_batches(data_sets["odd"], source, tmp_path):
        if batch_index:
            with stopped_while_writing(stored):
                job(spark, *job_dirs)
        assert_same_rows(job(spark, *job_dirs), run_sql(tmp_path, query))


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, data_sets, tmp_path
):
    batches = deliver_in_batches(data_sets["odd"], "load_feed", tmp_path)
    next(batches)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            load_streams.stream_day_completeness,
            spark,
            str(tmp_path),
            every="200 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            next(batches)
            # Wait twice: the first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        future.result(),
        run_sql(data_sets["odd"], load_streams_sql.STREAM_DAY_COMPLETENESS),
    )


def test_resent_records_are_deduplicated_across_restarts(spark, data_sets, tmp_path):
    job_dirs = str(tmp_path), str(tmp_path / "store")
    for _ in deliver_in_batches(data_sets["odd"], "load_history", tmp_path):
        load_streams.stream_load_long(spark, *job_dirs)
    assert (
        query_store(spark, job_dirs[1], "SELECT * FROM arrived_rejects").count() == 14
    )
    pq.write_table(
        read_arrow_table(data_sets["odd"], "load_history"),
        tmp_path / "load_history.parquet" / "again.parquet",
    )
    expected = run_sql(data_sets["odd"], load_streams_sql.STREAM_LOAD_LONG)
    assert_same_rows(load_streams.stream_load_long(spark, *job_dirs), expected)
    # An orphan file from an interrupted batch is not in the sink's metadata log, so reads must ignore it.
    pq.write_table(
        expected, tmp_path / "store" / "arrived_load" / "sink" / "stray.parquet"
    )
    assert_same_rows(
        query_store(spark, job_dirs[1], "SELECT * FROM arrived_load"), expected
    )


def test_duplicates_are_dropped_within_partitions_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr("IF(id % 3 = 0, -1, id) AS id")
    deduplicated_df = drop_local_duplicates(df)
    assert (deduplicated_df.filter("id = -1").count(), deduplicated_df.count()) == (
        3,
        20_003,
    )


def test_deduplication_compares_all_columns(spark):
    distinct_rows = [
        ("1", None),
        (None, "1"),
        ("1", ""),
        ("1", " "),
        ("1", "null"),
        ('1","b":"', None),
        (None, None),
    ]
    actual = deduplicate_stream(
        make_df(spark, distinct_rows * 3, "a STRING, b STRING")
    ).collect()
    assert len(actual) == len(distinct_rows) and set(actual) == set(distinct_rows)
