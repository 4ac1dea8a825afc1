"""Split CSV files from a directory or a pack on record boundaries for parallel reads.

Quoted fields can contain line breaks, so a task cannot find record boundaries from its own byte
range alone. Each range is therefore scanned for both initial states, outside and inside quotes.
A window over the per-range summaries then resolves the actual state and the split offsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from humpyard.scratch import Scratch
from humpyard.sources.csv_sheets import RECORD_PATTERN, LINE_END_PATTERN
from humpyard.sources.inbox import FILE_IDENTITY, read_line_ranges

# A task holds about a dozen copies of a split in memory during decoding and regex matching.
PIECE_BYTES = 4 * 2**20

# One character per byte keeps lengths in bytes; quotes, commas and line ends are the same in UTF-8.
_BYTES_AS_TEXT = "decode(file_bytes, 'ISO-8859-1')"
_BYTE_ORDER_MARK = r"\xEF\xBB\xBF"
_FILE_ORDER_WINDOW = f"OVER (PARTITION BY {', '.join(FILE_IDENTITY)} ORDER BY start)"


def split_csv_files(files: DataFrame) -> DataFrame:
    """Return one row per split, with the header and complete records in ``file_bytes``.

    ``rows_before`` is the number of data rows preceding the split. Every file is read as byte
    ranges; a small file is a single range. ``file_bytes`` is null if the split cannot be read.
    """
    splits_df = _plan_splits(files.filter(f"file_size > {PIECE_BYTES}"))
    single_split = "array(struct(0L AS start, file_size AS stop, 0L AS rows_before, false AS unread))"
    ranges_df = files.join(splits_df, list(FILE_IDENTITY), "left").selectExpr(
        "* EXCEPT (pieces)", f"inline(coalesce(pieces, {single_split}))"
    )
    content = "if(unread, NULL, if(start = 0, file_bytes, header || file_bytes))"
    return read_line_ranges(ranges_df).selectExpr(
        *FILE_IDENTITY, f"{content} AS file_bytes", "rows_before"
    )


def _plan_splits(files: DataFrame) -> DataFrame:
    """Return each file's ``header`` and splits (``pieces``), materialized for size statistics."""
    if files.isEmpty():
        null_columns = ("binary(NULL) AS header", "NULL AS pieces")
        return files.limit(0).selectExpr(*FILE_IDENTITY, *null_columns)
    scratch = Scratch(files.sparkSession)
    splits_agg = expr(
        "sort_array(collect_list(struct(start, stop, rows_before, unread))) AS pieces"
    )
    splits_df = scratch.keep(
        _compute_split_boundaries(_scan_byte_ranges(files))
        .groupBy(*FILE_IDENTITY)
        .agg(splits_agg)
    )
    first_splits_df = files.join(splits_df, list(FILE_IDENTITY)).selectExpr(
        "*", "inline(slice(pieces, 1, 1))"
    )
    header_pattern = rf"^(?:{_BYTE_ORDER_MARK})?+(?:\r?\n)*+{RECORD_PATTERN}"
    header = rf"encode(regexp_extract({_BYTES_AS_TEXT}, r'{header_pattern}', 0) || '\r\n', 'ISO-8859-1')"
    plan_df = read_line_ranges(first_splits_df).selectExpr(
        *FILE_IDENTITY, f"{header} AS header", "pieces"
    )
    return scratch.keep(plan_df)


def _scan_byte_ranges(files: DataFrame) -> DataFrame:
    """Compute each range's record count and final quote state for both initial quote states.

    ``carried`` is the number of leading bytes that belong to a record continued from the previous
    range, assuming this range starts inside quotes.
    """
    ranges_df = files.selectExpr(
        "*", f"explode(sequence(0, file_size - 1, {PIECE_BYTES})) AS start"
    ).selectExpr("*", f"least(start + {PIECE_BYTES}, file_size) AS stop")
    record_pattern = (
        rf"(?s)(?!{LINE_END_PATTERN})(?:{RECORD_PATTERN}(?={LINE_END_PATTERN})|.++)"
    )
    closed_quotes_pattern = rf"^(?:{RECORD_PATTERN}(?:{LINE_END_PATTERN}))*+\z"
    return (
        read_line_ranges(ranges_df)
        .selectExpr("*", f"{_BYTES_AS_TEXT} AS text")
        .selectExpr(
            "*",
            f"if(start = 0, regexp_replace(text, r'^{_BYTE_ORDER_MARK}', ''), text) AS outside",
            """'"' || text AS inside""",
        )
        .selectExpr(
            *FILE_IDENTITY,
            "start",
            "length(file_bytes) AS size",
            f"regexp_count(outside, r'{record_pattern}') AS records_outside",
            f"regexp_count(inside, r'{record_pattern}') - 1 AS records_inside",
            f"CAST(outside NOT RLIKE r'{closed_quotes_pattern}' AS INT) AS open_outside",
            f"CAST(inside NOT RLIKE r'{closed_quotes_pattern}' AS INT) AS open_inside",
            f"length(regexp_extract(inside, r'^{RECORD_PATTERN}(?:{LINE_END_PATTERN})', 0)) - 1 AS carried",
        )
    )


def _compute_split_boundaries(ranges_df: DataFrame) -> DataFrame:
    """Compute each split's ``start`` and ``stop`` offsets and the number of preceding data rows.

    A range either preserves the quote state, toggles it, or resets it to a fixed value. The state
    after a range is therefore the value of the last reset, flipped once for each toggle since.
    """
    last_reset = (
        "last(if(open_outside = open_inside, open_outside - flips, NULL), true)"
    )
    return (
        ranges_df.selectExpr(
            "*", f"count_if(open_outside > open_inside) {_FILE_ORDER_WINDOW} AS flips"
        )
        .selectExpr(
            "*",
            f"(coalesce({last_reset} {_FILE_ORDER_WINDOW}, 0) + flips) % 2 = 1 AS ends_open",
        )
        .selectExpr(
            "*", f"lag(ends_open, 1, false) {_FILE_ORDER_WINDOW} AS starts_open"
        )
        .selectExpr("*", "if(starts_open, records_inside, records_outside) AS records")
        .selectExpr(
            "*",
            f"sum(records) {_FILE_ORDER_WINDOW} - records AS records_before",
            f"sum(size) {_FILE_ORDER_WINDOW} - size + if(starts_open, carried, 0) AS cut",
        )
        .filter("start = 0 OR size IS NULL OR records > 0 AND records_before > 0")
        .selectExpr(
            *FILE_IDENTITY,
            "size IS NULL AS unread",
            "coalesce(cut, start) AS start",
            f"coalesce(lead(cut) {_FILE_ORDER_WINDOW}, file_size) AS stop",
            "greatest(records_before - 1, 0) AS rows_before",
        )
    )
