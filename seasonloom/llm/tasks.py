"""UDF and broadcast helpers that run this package's code on executors without requiring it to be installed."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

from seasonloom.llm.batches import text_slices

_ROW_SLICE_BYTES = 2**21


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle, including its class definitions, and unpickles as that value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object. The caller is responsible for limiting its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def batch_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    max_bytes: int,
    *columns: Column
) -> Column:
    """Apply a function of Arrow arrays to slices holding about ``max_bytes`` of the first column, which must be text."""

    @arrow_udf(from_arrow_type(return_type))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for rows in text_slices(arrays[0], max_bytes):
                yield func(*(array[rows] for array in arrays))

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return apply.asNondeterministic()(struct(*columns))


def row_udf(func: Callable, return_type: pa.DataType, *columns: Column) -> Column:
    """Like ``batch_udf``, but call the function once per row with Python values."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), return_type
        )

    return batch_udf(apply, return_type, _ROW_SLICE_BYTES, *columns)


def sum_over_batches(
    df: DataFrame, shape: tuple[int, ...], count_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape arrays ``count_fn(batch)``. Spark aggregates the per-partition sums element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(count_fn, batches), np.zeros(shape))
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch({"cell": nonzero_idx, "count": total.flat[nonzero_idx]})

    sums = (
        df.mapInArrow(sum_partition, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
