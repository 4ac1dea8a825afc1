"""Read delivered files of any supported format into the 40 business columns, as raw strings.

Each format is first decoded into *blocks*. A block holds the file's identity columns, its
``header`` and either up to ``BLOCK_ROWS`` ``rows`` of cells starting at data row ``first_row``, or
an ``error`` that fails the whole file. Every file yields at least one block, so all are reported.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humpyard.model import BUSINESS_COLUMNS, FIELDS
from humpyard.operators.combine import union_all
from humpyard.sources.csv_pieces import split_csv_files
from humpyard.sources.csv_sheets import parse_csv_blocks
from humpyard.sources.inbox import FILE_IDENTITY
from humpyard.sources.workbook_sheets import parse_workbook_blocks

FORMATS = ("csv", "xlsx", "xlsb", "xls")
BLOCK_ROWS = 2000

# Map each file header to its business column name, or null if it is unknown.
_COLUMN_BY_HEADER = ", ".join(
    f"'{f.header}', '{f.name}', '{f.name}', '{f.name}'" for f in FIELDS
)
HEADER_TO_COLUMNS_EXPR = (
    f"transform(header, title -> try_element_at(map({_COLUMN_BY_HEADER}), title))"
)

log = logging.getLogger(__name__)


def read_blocks(files_df: DataFrame, formats: Collection[str] = FORMATS) -> DataFrame:
    """Decode the inbox files that match ``formats`` into blocks."""
    if not formats or not set(formats) <= set(FORMATS):
        raise ValueError(f"formats must be some of {FORMATS}, not {formats!r}")
    block_dfs = []
    if "csv" in formats:
        block_dfs.append(
            parse_csv_blocks(
                split_csv_files(_filter_by_suffix(files_df, ["csv"])), BLOCK_ROWS
            )
        )
    if suffixes := [suffix for suffix in formats if suffix != "csv"]:
        block_dfs.append(
            parse_workbook_blocks(_filter_by_suffix(files_df, suffixes), BLOCK_ROWS)
        )
    return union_all(block_dfs)


def _filter_by_suffix(files_df: DataFrame, suffixes: Collection[str]) -> DataFrame:
    return files_df.filter(
        " OR ".join(f"endswith(file_path, '.{suffix}')" for suffix in suffixes)
    )


def decode_files(
    files_df: DataFrame, output_dir: str, formats: Collection[str] = FORMATS
) -> tuple[DataFrame, DataFrame]:
    """Decode files once to Parquet in the new directory ``output_dir``, bypassing staging.

    Returns the data rows as strings, and the ``file_path`` and ``error`` of each failed file.
    """

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}")
        return files_df.sparkSession.read.schema(df.schema).parquet(
            f"{output_dir}/{name}"
        )

    decoded_df = materialize(read_deliveries(files_df, formats), "decoded")
    errors_by_file = decoded_df.filter("error IS NOT NULL").groupBy("file_path")
    failures_df = materialize(
        errors_by_file.agg(F.min("error").alias("error")), "failures"
    )
    valid_df = decoded_df.filter("row_no IS NOT NULL").join(
        failures_df, "file_path", "left_anti"
    )
    return valid_df.selectExpr("file_path", "row_no", *BUSINESS_COLUMNS), failures_df


def log_failed_files(results_df: DataFrame) -> None:
    """Log every file that has an ``error``, fetching one partition at a time to the driver."""
    failures_df = results_df.filter("error IS NOT NULL").select("file_path", "error")
    for file_path, error in failures_df.hint("rebalance").toLocalIterator():
        log.warning("%s failed: %s", file_path, error)


def read_deliveries(
    files_df: DataFrame, formats: Collection[str] = FORMATS
) -> DataFrame:
    """Return each data row with its file identity, ``error``, ``row_no`` and business columns.

    Columns are mapped by each file's own header, in either language and in any order. Duplicate
    headers resolve to the leftmost, unknown headers are dropped and missing columns are null.

    A file without data rows yields one row with a null ``row_no``. So does a failure, with the
    reason in ``error``. Other blocks of that file may still yield rows, which the caller must drop.
    """
    positions = ", ".join(f"array_position(named, '{field.name}')" for field in FIELDS)
    error = "coalesce(error, if(array_max(positions) = 0, 'no known header', NULL)) AS error"
    return (
        read_blocks(files_df, formats)
        .selectExpr("*", f"{HEADER_TO_COLUMNS_EXPR} AS named")
        .selectExpr("*", f"CAST(array({positions}) AS ARRAY<INT>) AS positions")
        .selectExpr(*FILE_IDENTITY, error, "positions", "first_row", "rows")
        .selectExpr(
            "*", "posexplode_outer(if(error IS NULL, rows, NULL)) AS (n, cells)"
        )
        .selectExpr(
            *FILE_IDENTITY,
            "error",
            "CAST(first_row + n AS BIGINT) AS row_no",
            *(
                f"get(cells, positions[{i}] - 1) AS {field.name}"
                for i, field in enumerate(FIELDS)
            ),
        )
    )
