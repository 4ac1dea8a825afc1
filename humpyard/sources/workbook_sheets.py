"""Parse XLSX and XLSB source files into blocks of rows.

A workbook is a zip archive, which Spark cannot read natively, so tasks extract the cell values of
its first sheet in Python. All later steps, starting with header matching, use DataFrame operations.
A sheet has at most 1,048,576 rows, which bounds the work that a single file adds to a task.
"""

import posixpath
import re
import struct
import sys
from collections.abc import Iterator
from functools import cache, partial
from io import BufferedReader
from xml.etree import ElementTree
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from humpyard.sources.inbox import FILE_IDENTITY, open_file

Cell = tuple[int, int, str | None]

_BLOCK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "file_size": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "header": pa.list_(pa.string()),
        "error": pa.string(),
        "first_row": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)
_SHEET_ROWS, _SHEET_COLUMNS = 1_048_576, 16_384

# XLSB record types, from the public [MS-XLSB] specification.
_ROW = 0
_PACKED_NUMBER = 2
_SHARED_TEXT = 7
_SHARED_ITEM = 19
_RICH_TEXT = 62
_BOOLEANS = (4, 10)
_NUMBERS = (5, 9)
_TEXTS = (6, 8)
_END_OF_CELLS, _SHEET = 146, 156
_MAX_RECORD_BYTES = 2**28 - 1

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_workbook_blocks(files_df: DataFrame, block_rows: int) -> DataFrame:
    """Parse workbooks in parallel. Each task holds one file's shared strings and one block."""
    return (
        files_df.select(
            *FILE_IDENTITY, "folder" if "folder" in files_df.columns else "file_bytes"
        )
        .repartition("file_path")
        .mapInArrow(
            partial(_decode_workbooks, block_rows=block_rows),
            from_arrow_schema(_BLOCK_SCHEMA, prefer_timestamp_ntz=True),
        )
    )


def _decode_workbooks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    fs_cache = {}
    for batch in batches:
        for index in range(batch.num_rows):
            (file,) = batch.slice(index, 1).to_pylist()
            try:
                for block in _group_cells_into_blocks(
                    _read_workbook_cells(file, fs_cache), block_rows
                ):
                    yield _to_record_batch(file | block)
            except MemoryError:
                raise
            except Exception as exc:
                # Corrupt archives raise many exception types, and must not block other files.
                yield _to_record_batch(
                    file | {"first_row": 1, "error": f"bad workbook: {exc!r}"}
                )


def _read_workbook_cells(file: dict, fs_cache: dict) -> Iterator[Cell]:
    if file["file_path"].endswith(".xls"):
        raise ValueError("the legacy .xls format is not supported")
    read_cells = (
        _read_xlsb_cells if file["file_path"].endswith(".xlsb") else _read_xlsx_cells
    )
    with open_file(file, fs_cache) as stream:
        yield from read_cells(ZipFile(stream))


def _to_record_batch(block: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)


def _group_cells_into_blocks(cells: Iterator[Cell], block_rows: int) -> Iterator[dict]:
    """Group cells into blocks of rows, each with the header, dropping trailing empty rows."""
    header, rows, first_row = [], [], 1
    for row, column, value in cells:
        if not value:
            continue
        if not (row == 0 or first_row <= row < _SHEET_ROWS) or column >= _SHEET_COLUMNS:
            raise ValueError("a cell is out of place")
        while row >= first_row + len(rows):
            if len(rows) == block_rows:
                yield {"header": header, "first_row": first_row, "rows": rows}
                rows, first_row = [], first_row + block_rows
            rows.append([])
        row_values = rows[row - first_row] if row else header
        row_values.extend([None] * (column + 1 - len(row_values)))
        row_values[column] = value
    yield {"header": header, "first_row": first_row, "rows": rows}


def _format_number(value: float) -> str:
    """Format a double as the shortest round-trip decimal, without scientific notation."""
    if value.is_integer() and abs(value) < 2**53:
        return str(int(value))
    return np.format_float_positional(value, trim="-")


def _read_relationships(archive: ZipFile, part: str = "") -> dict[str, str]:
    """Return the archive members that a part references, keyed by relationship ID and by type."""
    directory, name = posixpath.split(part)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, f"_rels/{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join("/", directory, rel.attrib["Target"])
        )[1:]
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = member
    return rels


def _read_xlsx_cells(archive: ZipFile) -> Iterator[Cell]:
    workbook_part = _read_relationships(archive)["officeDocument"]
    rels = _read_relationships(archive, workbook_part)
    sheet = next(_iter_xml_elements(archive, workbook_part, "sheet"))
    sheet_id = next(value for name, value in sheet.items() if name.endswith("}id"))
    items = (
        _iter_xml_elements(archive, rels["sharedStrings"], "si")
        if "sharedStrings" in rels
        else ()
    )
    shared_strings = [_extract_string_text(item) for item in items]
    row = -1
    cached_column_index = cache(_column_index)
    for row_element in _iter_xml_elements(archive, rels[sheet_id], "row"):
        row = int(row_element.get("r", row + 2)) - 1
        column = -1
        namespace = row_element.tag.removesuffix("row")
        for cell in row_element.findall(f"{namespace}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            column = cached_column_index(letters) if letters else column + 1
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(f"{namespace}v")
            if cell_type == "inlineStr":
                yield row, column, "".join(
                    map(_extract_string_text, cell.findall(f"{namespace}is"))
                )
            elif not raw_value or cell_type == "e":
                continue
            elif cell_type == "s":
                yield row, column, shared_strings[int(raw_value)]
            elif cell_type == "n":
                yield row, column, _format_number(float(raw_value))
            else:
                yield row, column, (
                    str(raw_value in ("1", "true"))
                    if cell_type == "b"
                    else _unescape(raw_value)
                )


def _iter_xml_elements(
    archive: ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    tag_suffix = "}" + tag
    for _, element in ElementTree.iterparse(archive.open(member)):
        if element.tag.endswith(tag_suffix):
            yield element
            element.clear()


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + int(letter, 36) - 9
    return index - 1


def _extract_string_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic runs."""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return _unescape(
        "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    )


def _unescape(text: str) -> str:
    """Decode escaped UTF-16 code units such as _x000D_."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _read_xlsb_cells(archive: ZipFile) -> Iterator[Cell]:
    workbook_part = _read_relationships(archive)["officeDocument"]
    rels = _read_relationships(archive, workbook_part)
    sheet_id = next(
        _read_wide_string(body, 8)
        for record_type, body in _iter_xlsb_records(archive, workbook_part)
        if record_type == _SHEET
    )
    items = (
        _iter_xlsb_records(archive, rels["sharedStrings"])
        if "sharedStrings" in rels
        else ()
    )
    shared_strings = [
        _read_wide_string(body, 1)
        for record_type, body in items
        if record_type == _SHARED_ITEM
    ]
    row = 0
    for record_type, body in _iter_xlsb_records(archive, rels[sheet_id]):
        index = int.from_bytes(body[:4], "little")
        if record_type == _SHARED_TEXT:
            yield row, index, shared_strings[struct.unpack_from("<I", body, 8)[0]]
        elif record_type == _PACKED_NUMBER:
            yield row, index, _format_number(
                _decode_rk_number(*struct.unpack_from("<i", body, 8))
            )
        elif record_type in _TEXTS or record_type == _RICH_TEXT:
            yield row, index, _read_wide_string(
                body, 9 if record_type == _RICH_TEXT else 8
            )
        elif record_type in _NUMBERS:
            yield row, index, _format_number(*struct.unpack_from("<d", body, 8))
        elif record_type in _BOOLEANS:
            yield row, index, str(bool(body[8]))
        elif record_type == _ROW:
            row = index
        elif record_type == _END_OF_CELLS:
            return
    raise EOFError("the sheet is cut off")


def _iter_xlsb_records(archive: ZipFile, member: str) -> Iterator[tuple[int, bytes]]:
    with BufferedReader(archive.open(member)) as stream:
        while first_byte := stream.read(1):
            record_type = _read_varint(first_byte[0], stream)
            yield record_type, stream.read(
                _read_varint(stream.read(1)[0], stream) & _MAX_RECORD_BYTES
            )


def _read_varint(byte: int, stream: BufferedReader) -> int:
    return (
        byte
        if byte < 0x80
        else _read_varint(stream.read(1)[0], stream) << 7 | byte & 0x7F
    )


def _read_wide_string(body: bytes, offset: int) -> str:
    (length,) = struct.unpack_from("<I", body, offset)
    return struct.unpack_from(f"{2 * length}s", body, offset + 4)[0].decode("utf-16-le")


def _decode_rk_number(rk: int) -> float:
    """Decode an RK number: a 30-bit integer or a double's top 30 bits, optionally scaled by 100."""
    is_integer, is_scaled = rk & 2, rk & 1
    double_bytes = struct.pack("<ii", 0, rk & ~3)
    value = rk >> 2 if is_integer else struct.unpack("<d", double_bytes)[0]
    return value / 100 if is_scaled else float(value)
