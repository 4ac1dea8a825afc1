"""Parse delivered CSV files into blocks of rows using regular expressions in the JVM.

Spark's CSV source is unsuitable here: it applies one header to all files in a scan, silently
replaces invalid bytes and does not detect unclosed quotes.

Dialect: UTF-8 with an optional byte order mark, comma-delimited, LF or CRLF. A double quote is
special only at the start of a cell. Quoted cells may contain commas, line breaks and doubled quotes.
"""

from pyspark.sql import DataFrame

from humpyard.sources.inbox import FILE_IDENTITY

# All quantifiers are possessive, so matching never backtracks or overflows the stack on long cells.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")){_UNQUOTED_TEXT_PATTERN}'
RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
LINE_END_PATTERN = r"\r?\n|\z"


def parse_csv_blocks(splits_df: DataFrame, block_rows: int) -> DataFrame:
    """Parse the output of ``split_csv_files`` into blocks of up to ``block_rows`` rows of cells."""
    text = r"regexp_replace(try_validate_utf8(CAST(file_bytes AS STRING)), r'^\x{FEFF}', '')"
    header_record = rf"regexp_extract(text, r'^(?:\r?\n)*+({RECORD_PATTERN})', 1)"
    valid_pattern = f"concat(r'{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{0,', size(header) - 1, r'}}+(?={LINE_END_PATTERN})')"
    # The first malformed record consumes the remaining text, so it is always the last match.
    records = f"regexp_extract_all(text, concat(r'(?s)(?!{LINE_END_PATTERN})(?:', fitting, '|.++)'), 0)"
    error = f"""CASE
        WHEN unread THEN 'cannot be read'
        WHEN records IS NULL THEN 'not readable as UTF-8 text'
        WHEN size(records) = 0 THEN 'empty file'
        WHEN element_at(records, -1) RLIKE concat('^', fitting) THEN NULL
        WHEN element_at(records, -1) RLIKE r'^{RECORD_PATTERN}(?={LINE_END_PATTERN})'
            THEN 'record longer than the header'
        ELSE 'unclosed quote'
    END"""
    blocks = f"""transform(
        sequence(1, if(error IS NULL, greatest(size(records) - 1, 1), 1), {block_rows}),
        n -> struct(rows_before + n, if(error IS NULL, slice(records, n + 1, {block_rows}), NULL))
    )"""
    return (
        splits_df.selectExpr("*", "file_bytes IS NULL AS unread", f"{text} AS text")
        .selectExpr("*", f"{_split_record_sql(header_record)} AS header")
        .selectExpr("*", f"{valid_pattern} AS fitting")
        .selectExpr("*", f"{records} AS records")
        .selectExpr("*", f"{error} AS error")
        .selectExpr(
            *FILE_IDENTITY, "header", "error", f"inline({blocks}) AS (first_row, block)"
        )
        .selectExpr(
            "* EXCEPT (block)",
            f"transform(block, record -> {_split_record_sql('record')}) AS rows",
        )
    )


def _split_record_sql(record_expr: str) -> str:
    """Build SQL that splits a record into unquoted cells, mapping empty cells to null."""
    quoted_pattern = f'(?s)^"({_QUOTED_TEXT_PATTERN})"(.*)'
    unquoted = f"""concat(
        replace(regexp_extract(cell, r'{quoted_pattern}', 1), '""', '"'), regexp_extract(cell, r'{quoted_pattern}', 2)
    )"""
    return rf"""transform(
        regexp_extract_all(concat({record_expr}, ','), r'\G({_CELL_PATTERN}),', 1),
        cell -> CASE
            WHEN cell IN ('', '""') THEN NULL WHEN startswith(cell, '"') THEN {unquoted} ELSE cell
        END
    )"""
