"""Named Parquet tables with atomic commits, so an interrupted job never leaves a partial write.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a
new folder instead, and a small ``version-N.json`` manifest, written last, lists the folders that make
up the table. An upsert writes only its own rows, which are merged on read until ``compact`` rewrites
the affected partitions. Nothing is ever deleted; ``superseded`` lists what a retention job may remove.
A table supports one writer at a time, and a write fails if another writer commits first.
"""

import bisect
import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, regexp_extract, struct
from pyspark.sql.types import StructType

from seasonloom.functions.columns import quoted
from seasonloom.runtime import (
    ROW_GROUP_BYTES,
    fits_broadcast,
    new_scratch_path,
    session_setting,
    split_by,
    estimate_task_count,
)
from seasonloom.sources.files import Folder

_PARTITION_COLUMN = "table_part"
_VERSION_COLUMN = "table_version"
# Maximum number of partitions a task writes to concurrently before it falls back to sorting its rows.
_MAX_OPEN_FILES = 8


def cluster_by(df: DataFrame, partition_by: Column) -> DataFrame:
    """Rebalance rows for a partitioned write: small partitions get one file, large ones are split across tasks."""
    return (
        df.withColumn(_PARTITION_COLUMN, partition_by)
        .hint("rebalance", estimate_task_count(df), _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


def _split_by_key_range(
    base_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the base rows, without shuffling them, into those a change may replace and those no change can.

    The changes are aggregated to the min/max range of the last key column, grouped by partition and the other keys.
    """
    *leading_keys, last_key = map(quoted, keys)
    key_aliases = [f"table_key_{index}" for index in range(len(leading_keys))]
    key_ranges = (
        changes_df.groupBy(*leading_keys, _PARTITION_COLUMN)
        .agg(F.min(last_key), F.max(last_key))
        .drop(_PARTITION_COLUMN)
    )
    if not leading_keys or not fits_broadcast(key_ranges):
        return base_df, base_df.limit(0)
    key_ranges = broadcast(key_ranges.toDF(*key_aliases, "table_low", "table_high"))
    in_range = col(last_key).between(col("table_low"), col("table_high"))
    for key, alias in zip(leading_keys, key_aliases):
        in_range &= col(key) == col(alias)
    return base_df.join(key_ranges, in_range, "left_semi"), base_df.join(
        key_ranges, in_range, "left_anti"
    )


class TableStore:
    """Versioned tables under one root folder, which defaults to a new folder in the shared scratch directory.

    ``partition_by`` arguments are low-cardinality date or integer expressions, such as the month
    of a timestamp. Use the same expression for every write to a table, and apply ``cluster_by``
    with it before writing a full table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "tables"))

    def tables(self) -> list[str]:
        return [name for name in self.folder.names() if self.exists(name)]

    def version(self, name: str) -> int:
        """Return the number of committed writes to the table, or 0 if it does not exist."""
        table_folder, upper_bound = self._table(name), 1

        def is_unused(version: int) -> bool:
            return not table_folder.exists(f"version-{version}.json")

        # Streams commit many versions, so use an exponential search instead of listing the manifests.
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def exists(self, name: str) -> bool:
        return self.version(name) > 0

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only of the given partitions. Later writes do not affect it."""
        return self._resolved(name, self._current(name), partitions).drop(
            _PARTITION_COLUMN, _VERSION_COLUMN
        )

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run Spark SQL with every stored table registered as a temporary view under its name."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query, args=parameters)

    def create(
        self, name: str, df: DataFrame, partition_by: Column | None = None
    ) -> DataFrame:
        """Write a new table and read it back. Raise ``FileExistsError`` if it already exists."""
        if self.exists(name):
            raise FileExistsError(f"Table {name} already exists in {self.folder.root}")
        return self.replace(name, df, partition_by)

    def declare(self, name: str, schema: StructType, sink: str | None = None) -> None:
        """Create a table if it does not exist, either empty or backed by a file sink in its subfolder ``sink``."""
        if not self.exists(name):
            self._publish(
                name, 1, schema=schema.jsonValue(), folders={"": sink} if sink else {}
            )

    def ensure(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Column | None = None,
        stamp: str | None = None,
    ) -> DataFrame:
        """Return the stored table, building it first if no earlier run committed it.

        ``stamp`` is a fingerprint of the table's inputs. A table stored with a different stamp is rebuilt.
        """
        if self.exists(name) and stamp in (None, self._current(name)["stamp"]):
            return self.read(name)
        return self.replace(name, build(), partition_by, stamp)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | None = None,
        stamp: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself, and read it back."""
        version = self.version(name) + 1
        folders = self._write(name, df, partition_by)
        self._publish(
            name, version, schema=df.schema.jsonValue(), folders=folders, stamp=stamp
        )
        return self.read(name)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Column | None = None,
        newest_by: Sequence[str] = (),
    ) -> list[str]:
        """Upsert ``df`` into the table on ``keys`` and return the affected partitions.

        With ``newest_by``, the row with the greatest values in those columns is kept, regardless of write order.
        The only cost is writing ``df``: existing rows are neither read nor copied. Keys must be
        unique and non-null, and must determine the partition.
        """
        self.declare(name, df.schema)
        version = self.version(name) + 1
        manifest = self._current(name)
        df = df.withColumn(_VERSION_COLUMN, lit(version).cast("long"))
        new_folders = self._write(
            name,
            df if partition_by is None else cluster_by(df, partition_by),
            partition_by,
        )
        if new_folders:
            manifest_update = {
                "changes": [*manifest["changes"], new_folders],
                "keys": list(keys),
                "newest_by": list(newest_by),
            }
            self._publish(name, version, **manifest | manifest_update)
        return list(new_folders)

    def compact(self, name: str) -> None:
        """Rewrite the partitions that upserts have changed, so that reading them is a plain scan again."""
        version = self.version(name) + 1
        manifest = self._current(name)
        if changed_partitions := {
            partition for change in manifest["changes"] for partition in change
        }:
            merged_df = self._resolved(name, manifest, changed_partitions).drop(
                _VERSION_COLUMN
            )
            if changed_partitions == {""}:
                new_folders = self._write(name, merged_df.drop(_PARTITION_COLUMN), None)
            else:
                new_folders = self._write(
                    name,
                    merged_df.hint("rebalance", _PARTITION_COLUMN),
                    col(_PARTITION_COLUMN),
                )
            self._publish(
                name,
                version,
                **manifest
                | {"folders": manifest["folders"] | new_folders, "changes": []},
            )

    def superseded(self, name: str) -> list[str]:
        """List the data folders the table no longer references. Call this only while no job is writing to it."""
        manifest = self._current(name)
        table_folder = self._table(name)
        writes = manifest["folders"], *manifest["changes"]
        active_folders = {
            folder.split("/")[0] for write in writes for folder in write.values()
        }
        return [
            table_folder.path(entry)
            for entry in table_folder.names()
            if entry.startswith("data-") and entry not in active_folders
        ]

    def _resolved(
        self, name: str, manifest: dict, partitions: Collection[str] | None
    ) -> DataFrame:
        """Merge the upserted rows into the base rows.

        Unaffected rows are not shuffled as long as the changed keys, or else their ranges, can be broadcast.
        """

        def get_paths(*writes: dict[str, str]) -> list[str]:
            return [
                self.folder.path(f"{name}/{folder}")
                for write in writes
                for partition, folder in write.items()
                if partitions is None or partition in ("", *partitions)
            ]

        base_df = self._scan(manifest, get_paths(manifest["folders"]))
        if not (change_paths := get_paths(*manifest["changes"])):
            return base_df
        changes_df = self._scan(manifest, change_paths)
        keys = manifest["keys"]
        changed_keys = changes_df.select(*keys)
        if fits_broadcast(changed_keys):
            unchanged_df = base_df.join(broadcast(changed_keys), keys, "left_anti")
            candidates_df = changes_df.unionByName(
                base_df.join(broadcast(changed_keys), keys, "left_semi")
            )
        else:
            in_range_df, out_of_range_df = _split_by_key_range(
                base_df, changes_df, keys
            )
            in_range_df = split_by(in_range_df, *keys)
            changed_keys = changed_keys.hint("merge")
            unchanged_df = out_of_range_df.unionByName(
                in_range_df.join(changed_keys, keys, "left_anti")
            )
            candidates_df = split_by(
                changes_df.unionByName(
                    in_range_df.join(changed_keys, keys, "left_semi")
                ),
                *keys,
            )
        # Keep the keys outside the struct so that filters on them are pushed down to the file scan.
        latest_row = max_by(
            struct(*map(quoted, base_df.drop(*keys).columns)),
            struct(*manifest["newest_by"], _VERSION_COLUMN),
        )
        latest_df = (
            candidates_df.groupBy(*keys)
            .agg(latest_row.alias("winner"))
            .select(*keys, "winner.*")
        )
        return unchanged_df.unionByName(latest_df).select(*map(quoted, base_df.columns))

    def _scan(self, manifest: dict, paths: Sequence[str]) -> DataFrame:
        """Read ``paths`` with the partition column and the version column, which is set only for upserted rows."""
        schema = StructType.fromJson(manifest["schema"]).add(_VERSION_COLUMN, "long")
        if not paths:
            return self.spark.createDataFrame(
                [], schema.add(_PARTITION_COLUMN, "string")
            ).limit(0)
        partition = regexp_extract(
            "_metadata.file_path", f"/{_PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
        )
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .withColumn(_PARTITION_COLUMN, partition)
        )

    def _table(self, name: str) -> Folder:
        return Folder(self.spark, self.folder.path(name))

    def _current(self, name: str) -> dict:
        version = self.version(name)
        if not version:
            raise FileNotFoundError(f"No table {name} in {self.folder.root}")
        return {"stamp": None, "changes": []} | json.loads(
            self._table(name).read_text(f"version-{version}.json")
        )

    def _write(
        self, name: str, df: DataFrame, partition_by: Column | None
    ) -> dict[str, str]:
        folder = f"data-{uuid.uuid4().hex}"
        path = self.folder.path(f"{name}/{folder}")
        if partition_by is None:
            df.write.parquet(path)
            return {"": folder}
        with session_setting(
            df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        ):
            writer = df.withColumn(_PARTITION_COLUMN, partition_by).write.option(
                "parquet.block.size", ROW_GROUP_BYTES
            )
            writer.partitionBy(_PARTITION_COLUMN).parquet(path)
        partition_dirs = [
            entry
            for entry in Folder(self.spark, path).names()
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        ]
        if f"{_PARTITION_COLUMN}=__HIVE_DEFAULT_PARTITION__" in partition_dirs:
            raise ValueError(f"Some rows for table {name} have a null partition")
        return {
            dir_name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{dir_name}"
            for dir_name in partition_dirs
        }

    def _publish(self, name: str, version: int, **manifest: object) -> None:
        self._table(name).publish_text(f"version-{version}.json", json.dumps(manifest))
