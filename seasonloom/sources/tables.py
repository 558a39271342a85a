"""Schemas and readers for the input tables in a data folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from seasonloom.sources.csv_files import read_csv
from seasonloom.sources.files import Folder
from seasonloom.sources.store import TableStore

# h1 is the hour starting at 00:00 and h24 the hour starting at 23:00.
HOUR_COLUMNS = tuple(f"h{number}" for number in range(1, 25))

# Bounds the work and the state changes of one micro-batch when a stream has a backlog.
MAX_BYTES_PER_TRIGGER = 16 * 2**30


def _day_record_schema(key_column: str, value_type: str) -> str:
    hour_fields = ", ".join(f"{name} {value_type}" for name in HOUR_COLUMNS)
    return f"{key_column} BIGINT, year BIGINT, month BIGINT, day BIGINT, {hour_fields}"


SCHEMAS = {
    "load_history": _day_record_schema("zone_id", "STRING"),
    "temperature_history": _day_record_schema("station_id", "BIGINT"),
    "load_feed": "zone_id BIGINT, load DOUBLE, ds TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ",
    "model_forecasts": (
        "unique_id BIGINT, ds TIMESTAMP_NTZ, y DOUBLE, model_a DOUBLE, model_b DOUBLE, model_c DOUBLE, "
        "q10 DOUBLE, q50 DOUBLE, q90 DOUBLE"
    ),
    "economy_years": "unique_id STRING NOT NULL, ds STRING, gdp DOUBLE, population DOUBLE, exports DOUBLE",
    "employment_months": "unique_id STRING NOT NULL, ds TIMESTAMP_NTZ, y DOUBLE",
    "production_quarters": "producer_id BIGINT, ds TIMESTAMP_NTZ, beer DOUBLE",
    "tourism_quarters": "unique_id STRING NOT NULL, ds TIMESTAMP_NTZ, y DOUBLE",
    "route_weeks": "ds TIMESTAMP_NTZ, airports STRING NOT NULL, fare_class STRING, y DOUBLE",
    "prescription_months": (
        "month TIMESTAMP_NTZ, concession STRING, script_type STRING, atc1 STRING, atc2 STRING, "
        "scripts DOUBLE, cost DOUBLE, district_id BIGINT, atc2_desc STRING"
    ),
    "zone_workbooks": "path STRING NOT NULL, modified_at TIMESTAMP_NTZ, content BINARY",
}

# Maps each input table of day records to its raw table name in a store.
RAW_TABLES = {"load_history": "load", "temperature_history": "temperature"}


# The column used to filter each table by series. Weather stations are shared by all zones, so they are not filtered.
SERIES_COLUMNS = {
    "load_history": "zone_id",
    "load_feed": "zone_id",
    "model_forecasts": "unique_id",
    "economy_years": "unique_id",
    "employment_months": "unique_id",
    "production_quarters": "producer_id",
    "tourism_quarters": "unique_id",
    "route_weeks": "airports",
    "prescription_months": "atc2",
}


class DataFolder(str):
    """A data folder path with read options. Every job accepts one as its ``data_dir``.

    ``series`` restricts reads to the given zones or other series IDs. For ``multiline``, see ``read_csv``.
    """

    def __new__(
        cls,
        path: str,
        series: Collection[object] | None = None,
        multiline: bool | None = None,
    ):
        folder = super().__new__(cls, path)
        folder.series, folder.multiline = series, multiline
        return folder

    @classmethod
    def of(cls, data_dir: str) -> "DataFolder":
        return data_dir if isinstance(data_dir, cls) else cls(data_dir)


def filter_series(
    df: DataFrame, name: str, series: Collection[object] | None
) -> DataFrame:
    """Filter an input table to ``series``, or keep all rows if it is None. The filter is pushed down to the scan."""
    if series is None or name not in SERIES_COLUMNS:
        return df
    key_field = df.schema[SERIES_COLUMNS[name]]
    return df.filter(
        col(key_field.name).isin(
            [lit(value).cast(key_field.dataType) for value in series]
        )
    )


def get_table_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the first available source in ``data_dir``.

    The lookup order is ``<name>.parquet``, ``<name>.csv`` with a header (each a file or a folder of files)
    and, if the folder is a store, the raw table that was ingested into it. For a table not listed in
    ``SCHEMAS``, the schema is taken from its files.
    """
    folder = Folder(spark, data_dir)
    options = DataFolder.of(data_dir)
    schema = get_table_schema(name) if name in SCHEMAS else None
    if folder.exists(f"{name}.parquet"):
        df = spark.read.load(folder.path(f"{name}.parquet"), "parquet", schema)
    elif folder.exists(f"{name}.csv"):
        df = read_csv(
            spark, folder.path(f"{name}.csv"), schema, multiline=options.multiline
        )
    elif name in RAW_TABLES and folder.exists(RAW_TABLES[name]):
        df = TableStore(spark, data_dir).read(RAW_TABLES[name])
    else:
        raise FileNotFoundError(f"Neither {name}.parquet nor {name}.csv in {data_dir}")
    return filter_series(df, name, options.series)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` in ``data_dir`` as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER
    )
    # The file source requires a directory or a glob. Using a glob lets the name match a single file too.
    df = reader.parquet(Folder(spark, data_dir).path(f"{{{name}.parquet}}"))
    return filter_series(df, name, DataFolder.of(data_dir).series)
