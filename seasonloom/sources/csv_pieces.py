"""Split large CSV files at record boundaries, which Spark's reader cannot do when quoted fields may contain newlines.

The files are scanned line by line, in blocks. The first pass finds the blocks that start inside a quoted field. The
second writes each block to its own file, moving the remainder of a record that spans blocks to the previous piece.
"""

import csv
import re
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    size,
    when,
    zeroifnull,
)

from seasonloom.runtime import new_scratch_path, session_setting
from seasonloom.sources.files import Folder

# Up to this size, reading a file in one task costs less than copying it.
MAX_WHOLE_BYTES = 256 * 2**20
PIECE_BYTES = 32 * 2**20

FILE_PATH = "_metadata.file_path"

# A quote opens a quoted field only at the start of the field, and closes it only if not escaped by doubling.
_OPEN_TEXT = '"(?:[^"]++|"")*+'
_ENDS_IN_TEXT = rf'\A(?:(?:{_OPEN_TEXT}"|(?!"))[^,]*+,)*+{_OPEN_TEXT}\z'
_MAX_HEADER_BYTES = 2**20


def find_large_files(
    spark: SparkSession, path: str, names: Sequence[str]
) -> dict[str, str]:
    """Map each file that is too large for one task to its header line, if that is plain text and matches ``names``."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(col("_metadata.file_size") > MAX_WHOLE_BYTES)
    )
    headers = {}
    for (file,) in files.select(FILE_PATH).collect():
        folder, _, name = unquote(file).rpartition("/")
        head = (
            Folder(spark, folder)
            .read_head(name, _MAX_HEADER_BYTES)
            .decode("utf-8-sig", "replace")
        )
        header_match = re.match(r"([^\r\n]+\r?)\n", head)
        if header_match and next(csv.reader([header_match[1].lower()])) == [
            column.lower() for column in names
        ]:
            headers[file] = header_match[1]
    return headers


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Summarize in one row per block how it changes the quote state, whether it starts inside or outside quotes.

    ``closing`` is the line that would end a record continued from the previous block. ``settled`` is the last line
    whose end state does not depend on its start state, and ``flips`` counts the lines from there on that enter or
    leave a quoted field.
    """
    line_variants = {"opens": col("value"), "stays": concat(lit('"'), "value")}
    line = col("line")
    opens_quote = col("opens")
    stays_quoted = col("stays")
    blocks = (
        lines.withColumns(
            {name: text.rlike(_ENDS_IN_TEXT) for name, text in line_variants.items()}
        )
        .groupBy("file", "start")
        .agg(
            F.min(when(~stays_quoted, line)).alias("closing"),
            F.max(when(opens_quote == stays_quoted, line)).alias("settled"),
            collect_list(when(opens_quote, line)).alias("openings"),
        )
    )
    toggle_count = size(
        F.filter("openings", lambda line_id: line_id >= zeroifnull("settled"))
    )
    return blocks.select(
        "file", "start", "closing", "settled", toggle_count.alias("flips")
    )


def _find_split_points(
    summaries: Sequence[Row],
) -> Iterator[tuple[str, int, int | None, int]]:
    """Yield each block's file, start offset, the line after which a new piece starts (if any) and last piece ID."""
    piece_id, in_quotes = -1, False
    for file, start, closing_line, sync_line, toggle_count in sorted(summaries):
        in_quotes = in_quotes and start > 0
        split_line = closing_line if in_quotes else -1
        piece_id += split_line is not None
        yield file, start, split_line, piece_id
        in_quotes = (in_quotes and sync_line is None) != (toggle_count % 2 == 1)


def split_large_files(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> str:
    """Split the files from ``find_large_files`` into CSV files of about ``PIECE_BYTES``, each with a header.

    Return the new scratch folder that contains them.
    """
    output_dir = new_scratch_path(spark, "csv-pieces")
    # Both passes must see the same blocks and line numbers, however many cores the cluster has at the time.
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", PIECE_BYTES),
        session_setting(spark, "spark.sql.files.openCostInBytes", PIECE_BYTES),
    ):
        lines = (
            spark.read.text(path, lineSep="\n")
            .filter(col(FILE_PATH).isin(list(headers)))
            .selectExpr(
                f"{FILE_PATH} AS file", "_metadata.file_block_start AS start", "value"
            )
            .withColumn("line", monotonically_increasing_id())
        )
        split_points = list(_find_split_points(_summarize_blocks(lines).collect()))
        blocks = spark.createDataFrame(
            split_points, "file STRING, start BIGINT, cut BIGINT, piece INT"
        )
        assigned_lines = lines.join(broadcast(blocks), ["file", "start"]).selectExpr(
            "IF(line <= cut, piece - 1, piece) AS piece", "start", "line", "value"
        )
        header_rows = [
            (piece_id, -1, -1, headers[file])
            for file, start, split_line, piece_id in split_points
            if start > 0 and split_line is not None
        ]
        pieces = assigned_lines.union(
            spark.createDataFrame(header_rows, assigned_lines.schema)
        ).repartitionById(len(split_points), "piece")
        sorted_lines = pieces.sortWithinPartitions("piece", "start", "line").select(
            "piece", "value"
        )
        sorted_lines.write.partitionBy("piece").option("maxRecordsPerFile", 0).text(
            output_dir, compression="lz4"
        )
    return output_dir
