"""SQL expressions that parse date columns mixing spreadsheet serials and day-first strings."""

# Epoch of spreadsheet serial dates, and the accepted range of serials and years (1678 to 2261).
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL, LAST_SERIAL = -81182, 106751
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"

_SERIAL_PATTERN = r"^ *[+-]?\d+(?:\.\d+)? *\z"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_DAY_FIRST_DATE_PATTERN = rf"\d\d?[./-]\d\d?[./-](?:{_YEAR_PATTERN}|\d\d)"
_DATETIME_PATTERN = rf"^ *({_ISO_DATE_PATTERN}|{_DAY_FIRST_DATE_PATTERN})(?:[ T]\d\d?:\d\d(?::\d\d)?)? *\z"
_REWRITES_TO_ISO = (
    (r"^(\d\d?)\D(1[3-9]|[2-9]\d)\D", "$2.$1."),  # 03/25/2024 can only be month-first
    (r"^(\d\d?)\D(\d\d?)\D(\d\d)\z", "20$3-$2-$1"),
    (r"^(\d\d?)\D(\d\d?)\D(\d{4})\z", "$3-$2-$1"),
)


def parse_date(cell: str) -> str:
    """Parse a serial or a date string, detecting the format per cell. Return null if neither."""
    return f"if({cell} RLIKE r'{_SERIAL_PATTERN}', {parse_serial_date(cell)}, {parse_text_date(cell)})"


def parse_serial_date(serial: str) -> str:
    """Parse a spreadsheet serial string such as 45292.75 as a date, dropping the time of day."""
    has_negative_fraction = rf"contains({serial}, '-') AND {serial} RLIKE r'\.0*[1-9]'"
    days = f"try_cast(substring_index({serial}, '.', 1) AS INT) - CAST({has_negative_fraction} AS BIGINT)"
    return (
        f"if({days} BETWEEN {FIRST_SERIAL} AND {LAST_SERIAL},"
        f" date_add(DATE '{SERIAL_EPOCH}', CAST({days} AS INT)), NULL)"
    )


def parse_text_date(cell: str) -> str:
    """Parse an ISO or day-first string such as 4/3/24 17:45 as a date, dropping the time of day."""
    date_sql = f"nullif(regexp_extract({cell}, r'{_DATETIME_PATTERN}', 1), '')"
    for pattern, replacement in _REWRITES_TO_ISO:
        date_sql = f"regexp_replace({date_sql}, r'{pattern}', '{replacement}')"
    return f"try_cast({date_sql} AS DATE)"
