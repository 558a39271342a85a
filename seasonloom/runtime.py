"""Spark session setup and shared helpers for checkpointing, joins and partitioning."""

import contextlib
import math
import tempfile
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType

from seasonloom.functions.columns import quoted

MAX_BROADCAST_BYTES = 64 * 2**20

# Target on-disk input size per sort or aggregation task. The data is dozens of times larger in memory.
TASK_FILE_BYTES = 4 * 2**20
# A scan cannot be split below the row group size of its files.
ROW_GROUP_BYTES = 16 * 2**20

# A hot key has more than 1 / MAX_HOT_KEYS of a join's rows, so there are fewer than MAX_HOT_KEYS hot keys.
MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 500


def get_session(
    name: str = "seasonloom", local_cores: int | None = None, local_memory: str = "4g"
) -> SparkSession:
    """Get or create a session using the cluster configuration, or a local session with ``local_cores`` threads."""
    builder = (
        SparkSession.builder.appName(name)
        # Call site capture costs several JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", local_memory)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="seasonloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextlib.contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def stage_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet, so that downstream reads benefit from column pruning.

    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, label)
    with session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        df.write.option("parquet.block.size", 32 * 2**20).parquet(
            staging_path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(staging_path)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast.

    The estimate is 16 bytes per field, plus the byte length of strings, binary values and nested values as JSON.
    """
    row_bytes = lit(16 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(quoted(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += zeroifnull(octet_length(to_json(quoted(field.name))))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough, or a sort-merge join hint otherwise."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_skewed(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join that handles arbitrary key skew in ``rows``.

    ``table`` must be materialized and narrow. Its ``weight`` column holds each key's row count in ``rows``
    and is dropped from the result. Hot keys (fewer than ``MAX_HOT_KEYS``) use a broadcast join, so only
    rows with the remaining keys are shuffled.
    """
    total_weight, max_weight = table.agg(F.sum(weight), F.max(weight)).first()
    hot_threshold = max(MIN_HOT_ROWS, (total_weight or 0) / MAX_HOT_KEYS)
    keys = list(keys)
    if (max_weight or 0) <= hot_threshold:
        return rows.join(table.drop(weight), keys, how)
    hot_df, cold_df = (
        table.filter(condition).drop(weight)
        for condition in (col(weight) > hot_threshold, col(weight) <= hot_threshold)
    )
    non_skewed_df = rows.join(broadcast(hot_df.select(*keys)), keys, "left_anti")
    return non_skewed_df.join(cold_df, keys, how).unionByName(
        rows.join(broadcast(hot_df), keys)
    )


def _get_scan_nodes(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]


def _get_bucket_columns(scan) -> tuple[str, ...]:
    catalog_table = scan.catalogTable()
    if catalog_table.isEmpty() or catalog_table.get().bucketSpec().isEmpty():
        return ()
    bucket_columns = catalog_table.get().bucketSpec().get().bucketColumnNames()
    return tuple(map(bucket_columns.apply, range(bucket_columns.size())))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for ``df``: one per ``TASK_FILE_BYTES`` of input files, and at least one per core."""
    input_bytes = sum(scan.relation().sizeInBytes() for scan in _get_scan_nodes(df))
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(input_bytes / TASK_FILE_BYTES),
    )


def split_by(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition before a sort or aggregation, scaling the partition count with the input size.

    Input that is already bucketed by these columns is returned unchanged.
    """
    if set(map(_get_bucket_columns, _get_scan_nodes(df))) == {columns}:
        return df
    return df.repartition(estimate_task_count(df), *columns)


@contextlib.contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily limit scan tasks to one row group and set shuffle partitions to ``estimate_task_count(df)``."""
    with (
        session_setting(
            df.sparkSession, "spark.sql.files.maxPartitionBytes", ROW_GROUP_BYTES
        ),
        session_setting(
            df.sparkSession, "spark.sql.shuffle.partitions", estimate_task_count(df)
        ),
        session_setting(
            df.sparkSession,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            ROW_GROUP_BYTES,
        ),
    ):
        yield


def repartition_by_key(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition with an explicit partition count before a compute-intensive step.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such a step into a few slow tasks.
    """
    spark = df.sparkSession
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    num_partitions = max(
        estimate_task_count(df), *(int(spark.conf.get(key) or 0) for key in config_keys)
    )
    return df.repartition(num_partitions, *columns)


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a scan round-robin across all cores if its partitions would occupy at most half of them."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores)
        if 2 * scan.rdd.getNumPartitions() <= num_cores
        else scan
    )
