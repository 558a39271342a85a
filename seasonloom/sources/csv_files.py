"""Read and write RFC 4180 CSV files with a header row, preserving string values exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, forall, isnotnull, lit
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from seasonloom.functions.calendar import parse_date, parse_time
from seasonloom.functions.columns import quoted
from seasonloom.runtime import ensure_min_partitions
from seasonloom.sources.csv_pieces import FILE_PATH, split_large_files, find_large_files

DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable: each is read by a single task unless it is split into chunks first.
MAX_FILE_ROWS = 100_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    parse_dates: Sequence[str] = (),
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory, inferring the schema in an extra pass if ``schema`` is not given.

    Columns are matched by header name, regardless of case and order, and extra columns are ignored.
    Timestamp columns and those in ``parse_dates`` accept partial dates such as ``1987``, and unparseable
    values become null. Empty fields are null, except in non-nullable string columns. A missing column,
    a malformed number or a file with a mismatched header fails the read.

    Spark cannot split files whose quoted fields may contain line breaks. Large files are therefore first
    split on record boundaries into chunks in the shared directory, and scans with too few partitions are
    repartitioned across all cores. By default, files are treated as splittable only if the schema shows that
    they have no string columns. Pass ``multiline=False`` if you know that no field contains a line break.
    """
    reader = spark.read.options(
        **DIALECT,
        multiLine=multiline is not False,
        mode="FAILFAST",
        enforceSchema=False,
    )
    header_schema = reader.csv(path, inferSchema=schema is None).schema
    schema = schema or header_schema
    header_columns = {name.lower() for name in header_schema.names}
    if missing_columns := [
        name for name in schema.names if name.lower() not in header_columns
    ]:
        raise ValueError(f"No columns {missing_columns} in the header of {path}")

    timestamp_columns = {
        *parse_dates,
        *(field.name for field in schema if field.dataType == TimestampNTZType()),
    }
    column_types = {
        field.name.lower(): field.dataType
        for field in schema
        if field.name not in timestamp_columns
    }
    read_schema = StructType(
        [
            StructField(name, column_types.get(name.lower(), StringType()))
            for name in header_schema.names
        ]
    )

    def convert_column(field: StructField) -> Column:
        value = col(quoted(field.name))
        if field.name in timestamp_columns:
            return parse_time(value)
        return (
            coalesce(value, lit(""))
            if field.dataType == StringType() and not field.nullable
            else value
        )

    if multiline is None:
        multiline = bool(
            header_columns
            - {field.name.lower() for field in schema if field.dataType != StringType()}
        )
    scan_df = reader.csv(path, schema=read_schema, multiLine=multiline)
    if multiline and (
        large_files := find_large_files(spark, path, header_schema.names)
    ):
        chunks_df = reader.csv(
            split_large_files(spark, path, large_files),
            schema=read_schema,
            multiLine=True,
            recursiveFileLookup=True,
        )
        scan_df = scan_df.filter(~col(FILE_PATH).isin(list(large_files))).union(
            chunks_df
        )
    raw_df = ensure_min_partitions(scan_df) if multiline else scan_df
    return raw_df.select(*(convert_column(field).alias(field.name) for field in schema))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files that round-trip through ``read_csv``."""
    writer = df.write.option("maxRecordsPerFile", MAX_FILE_ROWS)
    writer.options(**DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def split_by_date_validity(
    df: DataFrame, date_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, with all ``date_columns`` parsed, and invalid rows, left unchanged."""
    parsed_dates = {name: parse_date(name) for name in date_columns}
    has_valid_dates = forall(array(*parsed_dates.values()), isnotnull)
    return df.filter(has_valid_dates).withColumns(parsed_dates), df.filter(
        ~has_valid_dates
    )
