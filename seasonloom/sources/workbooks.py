"""Read Excel workbooks into a DataFrame of cells.

Spark has no data source for ``.xlsx``. Each task unzips its own files and emits their cells; everything
else, from locating columns to choosing between workbook versions, uses DataFrame operations in ``operators.sheets``.
"""

import datetime as dt
import functools
import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, timestamp_add, unix_micros
from pyspark.sql.pandas.types import from_arrow_schema

from seasonloom.runtime import ensure_min_partitions

_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet": pa.string(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "header": pa.string(),
        "number_value": pa.float64(),
        "text_value": pa.string(),
        "error": pa.string(),
    }
)

_CELLS_PER_BATCH = 10_000

# Day 0 of spreadsheet date serials.
EXCEL_EPOCH = dt.datetime(1899, 12, 30)

# Exceptions raised by corrupt archives, malformed XML and dangling references.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    OverflowError,
    RuntimeError,
)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``.xlsx`` file under ``folder`` as ``(path, modified_at, content)``, with timestamps in UTC."""
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    epoch_micros = unix_micros("modificationTime")
    modified_at = timestamp_add(
        "MICROSECOND", epoch_micros, expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return files.select("path", modified_at.alias("modified_at"), "content")


def scan_workbooks(
    files: DataFrame, sheets: Collection[str] | None = None
) -> DataFrame:
    """Return one row per cell that stores a value, and one row with an ``error`` per unreadable file.

    Numbers and date serials go in ``number_value``; strings, error codes and booleans go in
    ``text_value``. Formulas are read as their cached results. ``header`` is the text in row 1 of the
    cell's column. A file that fails partway through parsing produces no cells. If ``sheets`` is given,
    all other sheets are skipped without being decompressed.
    """
    scan = functools.partial(_scan, sheets=sheets)
    return ensure_min_partitions(files.select("path", "content")).mapInArrow(
        scan, from_arrow_schema(_SCAN_SCHEMA)
    )


def _scan(
    batches: Iterator[pa.RecordBatch], sheets: Collection[str] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                output = _to_record_batches(
                    (path, *cell, None)
                    for cell in _iter_workbook_cells(content.as_py(), sheets)
                )
            except _CORRUPT_FILE_ERRORS as exc:
                output = _to_record_batches(
                    iter([{"path": path, "error": f"{type(exc).__name__}: {exc}"}])
                )
            yield from output


def _to_record_batches(rows: Iterator[tuple | dict]) -> list[pa.RecordBatch]:
    batches = []
    while chunk := list(itertools.islice(rows, _CELLS_PER_BATCH)):
        batches.append(
            pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(_SCAN_SCHEMA)))
        )
    return batches


def _iter_workbook_cells(
    content: bytes, sheets: Collection[str] | None
) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def open_part(target: str) -> IO[bytes]:
            return archive.open(
                posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
            )

        relationships = [
            dict(rel.attrib)
            for rel in _iter_elements(
                open_part("_rels/workbook.xml.rels"), "Relationship"
            )
        ]
        targets = {rel["Id"]: rel["Target"] for rel in relationships}
        string_tables = [
            rel["Target"]
            for rel in relationships
            if rel["Type"].endswith("/sharedStrings")
        ]
        shared_strings = [
            _text(item)
            for target in string_tables
            for item in _iter_elements(open_part(target), "si")
        ]
        for sheet in _iter_elements(open_part("workbook.xml"), "sheet"):
            attributes = {
                _local_name(key): value for key, value in sheet.attrib.items()
            }
            sheet_name = _unescape(attributes["name"])
            if sheets is not None and sheet_name not in sheets:
                continue
            for cell in _iter_sheet_cells(
                _iter_elements(open_part(targets[attributes["id"]]), "row"),
                shared_strings,
            ):
                yield sheet_name, *cell


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_elements(xml: IO[bytes], name: str) -> Iterator[Element]:
    """Yield the elements with this local name, clearing each after use so a large sheet is never fully in memory."""
    for _, element in ElementTree.iterparse(xml):
        if element.tag.endswith(name) and _local_name(element.tag) == name:
            yield element
            element.clear()


def _iter_sheet_cells(
    rows: Iterator[Element], shared_strings: list[str]
) -> Iterator[tuple]:
    headers = {}
    row_no = 0
    for row in rows:
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row:
            col_no = (
                _parse_column_number(cell.attrib["r"])
                if "r" in cell.attrib
                else col_no + 1
            )
            value = _parse_cell_value(cell, shared_strings)
            if isinstance(value, str):
                if row_no == 1:
                    headers[col_no] = value
                yield row_no, col_no, headers.get(col_no), None, value
            elif value is not None:
                yield row_no, col_no, headers.get(col_no), value, None


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> float | str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find("{*}is")
        return None if item is None else _text(item)
    raw_value = cell.findtext(f"{cell.tag[:-1]}v")
    if cell_type == "str" and raw_value is not None:
        return _unescape(raw_value)
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value in ("1", "true") else "FALSE"
    if cell_type == "d":
        return (
            dt.datetime.fromisoformat(raw_value).replace(tzinfo=None) - EXCEL_EPOCH
        ) / dt.timedelta(days=1)
    return raw_value if cell_type == "e" else float(raw_value)


def _text(item: Element) -> str:
    """Return the visible text of a plain or rich-text string, excluding phonetic guides."""
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return _unescape("".join(node.text or "" for node in text_nodes))


def _unescape(text: str) -> str:
    """Decode escapes such as ``_x000D_``, which encode characters that XML cannot represent."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
