"""Read the inbox of partner-delivered files as a DataFrame with one row per file.

An inbox is either a directory or a *pack*: a Parquet table with ``PACK_SCHEMA`` that stores a
directory's contents, making millions of small files cheap to list and scan. Both provide
``file_path``, ``file_size`` and ``modified_at``. Pack rows hold the content in ``file_bytes``,
while directory rows hold the ``folder`` from which tasks open the file.

Directories are read through Arrow file systems because Spark's file sources silently skip empty
files and names that start with an underscore or a dot, and those files must be processed too.
"""

import hashlib
import re
import sys
from collections.abc import Callable, Iterator
from io import BufferedReader, BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, length, lit, lower, sha2
from pyspark.sql.types import BinaryType, StructField, StructType

from humpyard.sources.filesystem import FileSystem

PACK_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
FILE_IDENTITY = ("file_path", "modified_at", "file_size")

_DELIVERY_NAME_PATTERN = r"^[^/]*\.(xlsb|xlsx|xls|csv)\z"
_PACK_POSITION_COLUMNS = ["pack", "pack_row"]
_LINE_SEARCH_BYTES = 2**16
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "file_size": pa.int64(),
        "folder": pa.string(),
    }
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_inbox(spark: SparkSession, location: str) -> DataFrame:
    """Return the delivered files in a directory, or a pack if ``location`` ends in ``.parquet``."""
    if is_pack(location):
        return get_packed_deliveries(spark.read.schema(PACK_SCHEMA).parquet(location))
    return _filter_delivery_files(
        _list_folder(spark, FileSystem(spark, location).uri(location))
    )


def is_pack(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def get_packed_deliveries(pack_df: DataFrame) -> DataFrame:
    """Return the delivered files in a pack, each with its source Parquet file and row index."""
    size_expr = "CAST(length(file_bytes) AS BIGINT) AS file_size"
    position_exprs = ("_metadata.file_path AS pack", "_metadata.row_index AS pack_row")
    return _filter_delivery_files(pack_df.selectExpr("*", size_expr, *position_exprs))


def get_file_metadata(files_df: DataFrame) -> DataFrame:
    """Return file metadata without reading any content. ``file_size`` is null for a pack."""
    if "pack" not in files_df.columns:
        return files_df
    return files_df.drop("file_bytes").withColumn("file_size", lit(None).cast("long"))


def select_listed_files(files_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Make a subset of ``get_file_metadata(files_df)`` readable again, keeping any added columns.

    For a pack, this joins the content back in, scanning only Parquet files with a selected row.
    """
    if "pack" not in files_df.columns:
        return selected_df
    (pack_paths,) = selected_df.agg(collect_set("pack")).first()
    contents_df = files_df.filter(col("pack").isin(pack_paths)).select(
        *_PACK_POSITION_COLUMNS, "file_bytes"
    )
    return contents_df.join(selected_df, _PACK_POSITION_COLUMNS)


def compute_fingerprints(files_df: DataFrame) -> DataFrame:
    """Return file metadata with sizes and the SHA-256 of each readable file as ``message_id``."""
    if "file_bytes" in files_df.columns:
        sized_df = files_df.withColumn("file_size", length("file_bytes").cast("long"))
        return sized_df.withColumn("message_id", sha2("file_bytes", 256)).drop(
            "file_bytes"
        )
    digests_df = _map_file_contents(
        files_df, lambda stream, _: hashlib.file_digest(stream, "sha256").digest()
    )
    return digests_df.withColumn("message_id", lower(F.hex("file_bytes"))).drop(
        "file_bytes"
    )


def read_line_ranges(ranges_df: DataFrame) -> DataFrame:
    """Read the lines that begin in the byte range [``start``, ``stop``) into ``file_bytes``.

    ``file_bytes`` is null if the file cannot be read. A file's ranges are distributed across tasks.
    """
    if "file_bytes" not in ranges_df.columns:
        return _map_file_contents(ranges_df, _read_lines_in_range)
    aligned_df = ranges_df.withColumns(
        {"first": _find_line_start("start"), "last": _find_line_start("stop")}
    )
    lines = expr("substring(file_bytes, first + 1, last - first)")
    sliced_df = aligned_df.withColumn("file_bytes", lines).drop("first", "last")
    return sliced_df.repartition("file_path", "start")


def open_file(file: dict, fs_cache: dict) -> BinaryIO:
    """Open an inbox row's file on an executor. ``fs_cache`` reuses connections across files."""
    if "file_bytes" in file:
        return BytesIO(file["file_bytes"])
    if file["folder"] not in fs_cache:
        fs_cache[file["folder"]] = _resolve_file_system(file["folder"])
    filesystem, folder = fs_cache[file["folder"]]
    return BufferedReader(filesystem.open_input_file(f"{folder}/{file['file_path']}"))


def _filter_delivery_files(files_df: DataFrame) -> DataFrame:
    """Keep top-level files with a supported lowercase extension, and add it as ``file_format``."""
    format_expr = (
        f"regexp_extract(file_path, r'{_DELIVERY_NAME_PATTERN}', 1) AS file_format"
    )
    return files_df.selectExpr("*", format_expr).filter("file_format <> ''")


def _list_folder(spark: SparkSession, folder: str) -> DataFrame:
    filesystem, path = _resolve_file_system(folder)
    entries = [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(path))
        if entry.is_file
    ]
    columns = {
        "file_path": [entry.base_name for entry in entries],
        "modified_at": [entry.mtime_ns // 1000 for entry in entries],
        "file_size": [entry.size for entry in entries],
        "folder": [folder] * len(entries),
    }
    return spark.createDataFrame(
        pa.table(columns, _LISTING_SCHEMA),
        "file_path string, modified_at timestamp_ntz, file_size bigint, folder string",
    )


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder))


def _map_file_contents(
    files_df: DataFrame, read_fn: Callable[[BinaryIO, dict], bytes]
) -> DataFrame:
    """Apply ``read_fn`` to each file of a directory inbox and add the result as ``file_bytes``.

    Each task holds only one file in memory at a time.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = {}
        for batch in batches:
            for index, file in enumerate(batch.to_pylist()):
                try:
                    with open_file(file, fs_cache) as stream:
                        data = read_fn(stream, file)
                except OSError:
                    data = None
                yield batch.slice(index, 1).append_column(
                    "file_bytes", pa.array([data], "binary")
                )

    schema = StructType([*files_df.schema, StructField("file_bytes", BinaryType())])
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(num_partitions).mapInArrow(read_batches, schema)


def _read_lines_in_range(stream: BinaryIO, file: dict) -> bytes:
    if file["start"]:
        stream.seek(file["start"] - 1)
        stream.readline()
    remaining_bytes = file["stop"] - stream.tell()
    return (
        stream.read(remaining_bytes - 1) + stream.readline()
        if remaining_bytes > 0
        else b""
    )


def _find_line_start(offset_col: str) -> Column:
    """Return the byte offset of the first line that starts at or after ``offset_col``.

    A short lookahead is tried first; only very long lines require searching the rest of the file.
    """
    search_exprs = (
        rf"nullif(instr(decode(substring(file_bytes, {offset_col}, {lookahead}), 'ISO-8859-1'), '\n'), 0)"
        for lookahead in (_LINE_SEARCH_BYTES, "file_size")
    )
    line_start = (
        f"coalesce({offset_col} - 1 + coalesce({', '.join(search_exprs)}), file_size)"
    )
    return expr(f"CAST(if({offset_col} = 0, 0, {line_start}) AS INT)")
