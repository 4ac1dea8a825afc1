"""Slow, pure-Python reference implementations of parsing and casting, to verify the Spark jobs."""

import math
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from humpyard.functions.cells import NULL_MARKERS
from humpyard.model import BIGINT, DATE, FIELDS, SMALLINT, TEXT

NUMBER_PATTERN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def parse_csv_records(content):
    """Parse a CSV file character by character. Raise ValueError if it is malformed."""
    records, cells, cell, state = [], [], "", "start"
    for token in re.findall(r"(?s)\r\n|.", content.decode("utf-8-sig") + "\r\n"):
        if state == "quoted":
            cell, state = (cell, "closed") if token == '"' else (cell + token, "quoted")
        elif token == '"' and state != "plain":
            cell = cell + ('"' if state == "closed" else "")
            state = "quoted"
        elif token == ",":
            cells, cell, state = [*cells, cell], "", "start"
        elif token in ("\n", "\r\n"):
            if cells or state != "start":
                records.append([*cells, cell])
            cells, cell, state = [], "", "start"
        else:
            cell, state = cell + token, "plain"
    if state == "quoted" or not records or max(map(len, records)) > len(records[0]):
        raise ValueError("unreadable")
    return records


def map_records_by_header(header, *records):
    """Map records to dicts of all business columns. Raise ValueError if no header is recognized."""
    positions = {
        field.name: [
            i for i, title in enumerate(header) if title in (field.name, field.header)
        ]
        for field in FIELDS
    }
    if not any(positions.values()):
        raise ValueError("no known header")
    padded_rows = ([*record, *[None] * len(header)] for record in records)
    return [
        {
            name: (row[indices[0]] or None) if indices else None
            for name, indices in positions.items()
        }
        for row in padded_rows
    ]


def parse_date(cell):
    text = (cell or "").strip(" ")
    if NUMBER_PATTERN.fullmatch(text):
        days = math.floor(Decimal(text))
        return (
            date(1899, 12, 30) + timedelta(days) if -81182 <= days <= 106751 else None
        )
    text = re.sub(r"[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\Z", "", text)
    if iso_match := re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text):
        year, month, day = map(int, iso_match.groups())
    elif local_match := re.fullmatch(
        r"([0-9]{1,2})[./-]([0-9]{1,2})[./-]([0-9]{2}|[0-9]{4})", text
    ):
        day, month, year = map(int, local_match.groups())
        day, month = (month, day) if month > 12 else (day, month)
        year += 2000 if len(local_match[3]) == 2 else 0
    else:
        return None
    try:
        return date(year, month, day) if 1678 <= year <= 2261 else None
    except ValueError:
        return None


def cast_cell(field, cell, in_workbook=False):
    """Cast a cell to the field's type and return ``(value, error_reason)``."""
    if cell is None or cell in NULL_MARKERS or (in_workbook and cell == " "):
        return None, None
    if field.type == DATE:
        return parse_date(cell), None
    if field.type == TEXT:
        return (
            (None, "too_long")
            if len(cell) > (field.max_length or math.inf)
            else (cell, None)
        )
    if not NUMBER_PATTERN.fullmatch(cell.strip(" ")):
        return None, "not_a_number"
    number = Decimal(cell)
    if field.type in (BIGINT, SMALLINT):
        if number != int(number):
            return None, "not_whole"
        bound = 2**63 if field.type == BIGINT else 2**15
        return (
            (int(number), None) if -bound <= number < bound else (None, "out_of_range")
        )
    tonnes = number.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    return (tonnes, None) if abs(tonnes) < 10**8 else (None, "out_of_range")
