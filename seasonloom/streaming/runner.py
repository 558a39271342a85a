"""Helpers for running checkpointed streaming queries with idempotent sinks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seasonloom.sources.store import TableStore

# Without a watermark the state is unbounded, so keep it on disk rather than on the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start(
    writer: DataStreamWriter, store: TableStore, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``, such as ``"5 minutes"``, or with ``availableNow`` if unset."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session configuration when it starts.
    with _with_default_conf(store.spark, ROCKSDB_STATE_CONFIG):
        return writer.option(
            "checkpointLocation", store.folder.path(f"checkpoints/{name}")
        ).start()


def append_to_table(
    df: DataFrame, store: TableStore, name: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a stored table. Spark's file sink logs each batch exactly once, and readers use that log."""
    writer = df.writeStream.format("parquet").option(
        "path", store.folder.path(f"{name}/sink")
    )
    query = _start(writer, store, name, every)
    store.declare(name, df.schema, sink="sink")
    return query


def for_each_batch(
    df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[TableStore, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a restart can replay the last batch."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Micro-batches belong to the streaming query's cloned session.
        process_batch(TableStore(batch.sparkSession, store.folder.root), batch)

    return _start(
        df.writeStream.outputMode("update").foreachBatch(on_batch), store, name, every
    )


def upsert_aggregate(
    aggregate_df: DataFrame,
    store: TableStore,
    name: str,
    keys: Sequence[str],
    partition_by: Column,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the groups that each micro-batch changes."""
    store.declare(name, aggregate_df.schema)
    return for_each_batch(
        aggregate_df,
        store,
        name,
        lambda batch_store, batch: batch_store.upsert(name, batch, keys, partition_by),
        every,
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
