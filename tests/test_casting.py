"""Tests for null normalization, type casting and length checks on synthetic dirty cells."""

import random
from datetime import date
from decimal import Decimal

import pytest

from humpyard.model import FIELDS, QUARANTINE, SHEET_ROWS, STAGING
from humpyard.operators.casting import (
    cast_cells,
    validate_files,
    normalize_nulls,
    parse_dates,
)
from humpyard.plans.staging import stage_sheets
from tests import brute_force
from tests.helpers import load_time_at, make_df, values

DATE_CASES = {
    date(2024, 1, 1): ["45292", "45292.99", " +045292.999999999999999999999 "],
    date(1899, 12, 30): ["0", "-0", "-0.0", "0.75"],
    date(1899, 12, 29): ["-0.5", "-1", "-1.000"],
    date(1900, 2, 28): ["60"],
    date(1677, 9, 22): ["-81182"],
    date(2192, 4, 8): ["106751.5"],
    date(2024, 3, 4): [
        *(
            "04.03.2024",
            "4/3/2024",
            "04-03-2024",
            "04.03.24",
            "4-3-24",
            " 04.03.2024 17:45 ",
        ),
        *("2024-03-04", "2024-03-04 10:00:00", "2024-03-04T99:99"),
    ],
    date(2024, 3, 25): ["03/25/2024", "3.25.24"],
    date(1678, 1, 1): ["1678-01-01"],
    date(2261, 12, 31): ["31.12.2261"],
    None: [
        *(
            "31.02.2024",
            "13/13/2024",
            "00.00.0000",
            "2024-13-04",
            "2024-3-4",
            "4.3.024",
        ),
        *(
            "20240304",
            "106752",
            "-81182.5",
            "9" * 40,
            "-2147483648.5",
            "1677-12-31",
            "1.1.2262",
        ),
        *(
            "junk",
            "NaN",
            "5d",
            "1e4",
            " ",
            "",
            None,
            "45292\n",
            "\t45292",
            "٤٥٢٩٢",
            "45292.",
        ),
    ],
}


def make_sheet_df(spark, column, cells, file_name="a.csv"):
    rows = (
        {"row_id": i, "source_file_name": file_name, column: cell}
        for i, cell in enumerate(cells)
    )
    return make_df(spark, rows, SHEET_ROWS)


def values_in_row_order(df, column):
    return [value for _, value in values(df, "row_id", column)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_mixed_date_formats_without_raising(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {
        cell: expected_date
        for expected_date, cells in DATE_CASES.items()
        for cell in cells
    }
    parsed_df = parse_dates(make_sheet_df(spark, "arrival_date", cases))
    assert dict(zip(cases, values_in_row_order(parsed_df, "arrival_date"))) == cases


@pytest.mark.parametrize(
    ("name", "space"), [("a.csv", " "), ("a.XLSB", None), ("a.xls", None)]
)
def test_only_exact_null_markers_become_null(spark, name, space):
    cells = ["", "#N/A N/A", "-1.#QNAN", "NULL", None, "na", " NULL", "  ", " "]
    cleaned_df = normalize_nulls(make_sheet_df(spark, "sender", cells, name))
    assert values_in_row_order(cleaned_df, "sender") == [None] * 5 + [
        "na",
        " NULL",
        "  ",
        space,
    ]


@pytest.mark.parametrize(
    ("column", "good", "bad"),
    [
        (
            "wagon_number",
            {
                "123.0": 123,
                " +007 ": 7,
                "-9223372036854775808": -(2**63),
                "0" * 50 + "1": 1,
            },
            {
                "123.5": "not_whole",
                "9223372036854775808": "out_of_range",
                "12 400": "not_a_number",
            },
        ),
        (
            "cargo_class",
            {"32767": 32767},
            {"32768": "out_of_range", "99999.5": "not_whole"},
        ),
        (
            "volume",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "-0.001": Decimal(0),
            },
            {
                "99999999.995": "out_of_range",
                "1,5": "not_a_number",
                "1e2": "not_a_number",
            },
        ),
        ("departure_railway", {"🚂" * 10: "🚂" * 10}, {"ж" * 10 + " ": "too_long"}),
        ("sender_okpo", {"00012345": "00012345", "NA": None}, {}),
        ("departure_region", {"x" * 500: "x" * 500}, {}),
    ],
)
def test_invalid_cells_become_null_with_error_reason(spark, column, good, bad):
    typed_rows = (
        cast_cells(make_sheet_df(spark, column, [*good, *bad]))
        .orderBy("row_id")
        .collect()
    )
    assert [row[column] for row in typed_rows] == [*good.values(), *[None] * len(bad)]
    assert {
        error.raw_value: error.reason for row in typed_rows for error in row.faults
    } == bad


def test_casting_random_cells_matches_brute_force(spark):
    rng = random.Random(1)
    tokens = [
        *"0019..--/ +T:e,",
        "12",
        "13",
        "28",
        "31",
        "2024",
        "1677",
        "45292",
        "995",
        " 7:05",
    ]
    cells = ["".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(20_000)]
    columns = ("shipment_date", "tariff", "cargo_class", "volume", "departure_railway")
    fields = [field for field in FIELDS if field.name in columns]
    rows = (
        {"row_id": i, "source_file_name": "a.csv", **dict.fromkeys(columns, cell)}
        for i, cell in enumerate(cells)
    )
    typed_df = cast_cells(make_df(spark, rows, SHEET_ROWS).repartition(4))
    for row in typed_df.select("row_id", "faults", *columns).toArrow().to_pylist():
        reasons = {error["column_name"]: error["reason"] for error in row["faults"]}
        for field in fields:
            expected = brute_force.cast_cell(field, cells[row["row_id"]])
            assert (row[field.name], reasons.get(field.name)) == expected, cells[
                row["row_id"]
            ]


def test_invalid_cell_quarantines_entire_file_with_raw_values(spark, warehouse):
    invalid_df = make_sheet_df(spark, "tariff", ["1", "x", "NULL"], "bad.csv")
    raw_df = invalid_df.union(make_sheet_df(spark, "tariff", ["2"]))
    assert values(validate_files(cast_cells(raw_df)), "file_accepted", "bad_cells") == [
        (False, 0),
        (False, 0),
        (False, 1),
        (True, 0),
    ]
    result = stage_sheets(raw_df, warehouse, load_time_at(1))
    assert values(result.bad_cells, "raw_value") == ["x"]
    assert values(warehouse.read(QUARANTINE), "tariff") == ["1", "NULL", "x"]
    assert values(warehouse.read(STAGING), "tariff", "load_dttm") == [
        (2, load_time_at(1))
    ]
