"""Deduplication of rows that arrive more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch["digest"].dictionary_encode().indices.to_numpy(), return_index=True
        )
        yield batch.take(first_indices)


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``digest`` of all columns and drop duplicates within each Arrow batch, without a shuffle."""
    hashed_df = df.withColumn("digest", unhex(sha2(to_json(struct("*")), 256)))
    return hashed_df.mapInArrow(_deduplicate_batches, hashed_df.schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream with integer and string columns, however late the duplicates arrive.

    The state store keeps a 32-byte digest rather than the full row. Unlike a batch query, a stream does no
    partial aggregation before its shuffle, so rows are deduplicated locally first. Otherwise all
    duplicates of a heavily repeated row would go to one task and cause skew.
    """
    return drop_local_duplicates(df).dropDuplicates(["digest"]).drop("digest")
