"""SQL expressions that parse raw text cells into nulls and numbers. They never fail on bad input."""

from pyspark.sql.types import DataType, IntegralType

# Strings that spreadsheet and DataFrame tools use for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
_MAX_MARKER_LENGTH = max(map(len, NULL_MARKERS))
_WORKBOOK_SUFFIX_PATTERN = r"(?i)\.xls[bx]?\z"
_NUMBER_PATTERN = r"^ *([+-]?\d+(?:\.\d+)?) *\z"
_INTEGER_PATTERN = r"^ *([+-]?\d+)(?:\.0+)? *\z"


def is_workbook(file_name: str) -> str:
    """Build a case-insensitive predicate that checks for a spreadsheet file extension."""
    return f"{file_name} RLIKE r'{_WORKBOOK_SUFFIX_PATTERN}'"


def nullify_markers(cell: str, in_workbook: str) -> str:
    """Convert exact null markers, and a single space in workbooks, to null. Keep other values."""
    is_marker = f"{cell} IN ({_NULL_MARKERS_SQL}) OR {cell} = ' ' AND {in_workbook}"
    return f"if(octet_length({cell}) <= {_MAX_MARKER_LENGTH} AND ({is_marker}), NULL, {cell})"


def parse_number(cell: str, number_type: DataType) -> str:
    """Parse a plain decimal number as ``number_type``, or return null if invalid or out of range.

    Integer types accept an all-zero fractional part, which spreadsheets append to codes. Decimal
    types round half away from zero. The regex runs first because a bare cast would also accept
    "1e3" or tabs.
    """
    pattern = (
        _INTEGER_PATTERN if isinstance(number_type, IntegralType) else _NUMBER_PATTERN
    )
    return f"try_cast(regexp_extract({cell}, r'{pattern}', 1) AS {number_type.simpleString()})"


def number_error_reason(cell: str, number_type: DataType) -> str:
    """Return the error code for a non-null cell that ``parse_number`` could not parse."""
    is_integral = isinstance(number_type, IntegralType)
    return f"""CASE
        WHEN {cell} NOT RLIKE r'{_NUMBER_PATTERN}' THEN 'not_a_number'
        WHEN {is_integral} AND {cell} NOT RLIKE r'{_INTEGER_PATTERN}' THEN 'not_whole'
        ELSE 'out_of_range'
    END"""
