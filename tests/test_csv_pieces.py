"""Test that chunked reads of large CSV files return the same rows as whole-file reads. All data is synthetic."""

import gzip
import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name
from pyspark.sql.types import StructType

from seasonloom.plans.load.ingest import set_up_raw_store
from seasonloom.sources import csv_pieces
from seasonloom.sources.csv_files import read_csv
from seasonloom.sources.store import TableStore
from seasonloom.sources.tables import get_table_schema


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    monkeypatch.setattr(csv_pieces, "MAX_WHOLE_BYTES", 1000)
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 1000)


def in_quotes(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def read_two_column_csv(spark, input_dir):
    return read_csv(
        spark,
        str(input_dir),
        StructType.fromDDL("first STRING NOT NULL, last STRING NOT NULL"),
    )


def max_rows_per_file(df) -> int:
    return df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("cell", ["7", '"1,000"', '"two\nlines"', '"line\n"'])
def test_raw_store_reads_large_file_in_chunks(spark, tmp_path, monkeypatch, cell):
    for name, last_cell in {"load": cell, "temperature": "7"}.items():
        records = "".join(
            f"\n{key},2004,1,1,{'5,' * 23}{last_cell}" for key in range(200)
        )
        (tmp_path / f"{name}.csv").write_text(
            ",".join(get_table_schema(f"{name}_history").names) + records
        )
    original_write = TableStore._write
    written_dfs = {}

    def spy_write(store, name, df, *args):
        written_dfs[name] = df
        return original_write(store, name, df, *args)

    monkeypatch.setattr(TableStore, "_write", spy_write)
    set_up_raw_store(
        spark,
        f"{tmp_path}/load.csv",
        f"{tmp_path}/temperature.csv",
        f"{tmp_path}/store",
    )
    stored_df = TableStore(spark, f"{tmp_path}/store").read("load")
    assert sorted(stored_df.select("zone_id", "h24").collect()) == [
        (key, cell.strip('"')) for key in range(200)
    ]
    assert max_rows_per_file(written_dfs["load"]) < 20


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, monkeypatch, line_end):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product(['"', ",", line_end, "é"], repeat=size)
    ]
    irregular_cells = ['5"', 'a"b"', '"a"b', '"a" "b', ' "a', "", "#"]
    cells = [*map(in_quotes, texts), *irregular_cells * 20]
    rng = random.Random(1)
    for name, count in {"a 100%.csv": 900, "b.csv": 900, "small.csv": 5}.items():
        records = [",".join(rng.choices(cells, k=2)) for _ in range(count)]
        (tmp_path / name).write_bytes(
            line_end.join(["\ufeffFirst,last", *records, "", "First,last"]).encode()
        )
    chunked_df = read_two_column_csv(spark, tmp_path)
    monkeypatch.setattr(csv_pieces, "MAX_WHOLE_BYTES", 2**30)
    assert sorted(chunked_df.collect()) == sorted(
        read_two_column_csv(spark, tmp_path).collect()
    )
    assert max_rows_per_file(chunked_df) < 100


def test_field_larger_than_chunk_size_is_not_split(spark, tmp_path):
    pairs = (
        [("a", "b")] * 600 + [("long", "like,records\n" * 300)] + [("c", "d")] * 1200
    )
    (tmp_path / "pairs.csv").write_text(
        "first,last\n" + "".join(f"{a},{in_quotes(b)}\n" for a, b in pairs)
    )
    df = read_two_column_csv(spark, tmp_path)
    assert sorted(df.collect()) == sorted(pairs)
    assert max_rows_per_file(df) < 200


def test_compressed_and_cr_delimited_files_are_read_whole(spark, tmp_path):
    pairs = [(str(i), str(i**3)) for i in range(500)]
    lines = ["first,last", *map(",".join, pairs)]
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (tmp_path / "returns.csv").write_bytes("\r".join(lines).encode())
    assert sorted(read_two_column_csv(spark, tmp_path).collect()) == sorted(pairs * 2)


@pytest.mark.parametrize("start", ["last,first\n", "first,last\none,too,many\n"])
def test_large_file_with_mismatched_header_or_malformed_row_raises(
    spark, tmp_path, start
):
    (tmp_path / "good.csv").write_text("first,last\n" + "a,b\n" * 500)
    (tmp_path / "bad.csv").write_text(start + "a,b\n" * 500)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_two_column_csv(spark, tmp_path).collect()
