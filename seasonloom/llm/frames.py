"""Helpers for reading input columns and adding output columns to DataFrames with arbitrary schemas."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    xxhash64,
    zeroifnull,
)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a join key that tolerates null or duplicate ids. Rows with the same key have the same text."""
    return F.struct(
        zeroifnull(doc_id()).alias("major"), xxhash64(text_or_empty()).alias("minor")
    )


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host() -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``. Empty without ``://``."""
    return ascii_lower(regexp_extract(text_or_empty("url"), "://([^/?#]*)", 1))


def url_path() -> Column:
    """Extract the URL path, from the end of the host to the next ``?`` or ``#``."""
    return regexp_extract(text_or_empty("url"), "://[^/?#]*([^?#]*)", 1)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join a key-value lookup table on ``key`` and add the fields of ``build_struct(value)`` as columns.

    Keys in ``lookup_df`` must be unique. The value is null for unmatched rows.
    """
    key_col = unique_column_name(df, "key")
    value_col = unique_column_name(df, "value")
    joined = df.join(lookup_df.toDF(key_col, value_col), key == col(key_col), "left")
    return with_struct_fields(joined, build_struct(col(value_col))).drop(
        key_col, value_col
    )
