"""Tests for listing and decoding delivered files. All content, including corrupt files, is synthetic."""

import io
import random
import struct
import subprocess
import sys
from contextlib import suppress
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZIP_LZMA, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from humpyard.model import BUSINESS_COLUMNS, FIELDS
from humpyard.queries import deliveries
from humpyard.sources import csv_pieces
from humpyard.sources.deliveries import (
    BLOCK_ROWS,
    decode_files,
    read_deliveries,
    log_failed_files,
)
from humpyard.sources.inbox import open_inbox
from tests import brute_force, files
from tests.files import cell_record, deliver, row_record, encode_wide_string
from tests.helpers import load_time_at, values

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def decode(spark, tmp_path):
    def run(delivered, write_inbox=deliver):
        inbox = open_inbox(spark, write_inbox(tmp_path / "inbox", delivered))
        df, failures_df = decode_files(inbox, str(tmp_path / "decoded"))
        return df, dict(values(failures_df, "file_path", "error"))

    return run


def pack(folder, delivered):
    columns = {"file_path": [*delivered], "file_bytes": [*delivered.values()]}
    columns["modified_at"] = [load_time_at(0)] * len(delivered)
    pq.write_table(pa.table(columns), f"{folder}.parquet")
    return f"{folder}.parquet"


def read_reference_csv_rows(delivered):
    rows = []
    for name, content in sorted(delivered.items()):
        with suppress(ValueError):
            records = brute_force.map_records_by_header(
                *brute_force.parse_csv_records(content)
            )
            rows += [
                {"file_path": name, "row_no": n} | row
                for n, row in enumerate(records, 1)
            ]
    return rows


def collect_in_file_order(df):
    return (
        df.toArrow()
        .sort_by([("file_path", "ascending"), ("row_no", "ascending")])
        .to_pylist()
    )


def test_listing_accepts_special_characters_and_skips_subfolders_and_other_extensions(
    spark, tmp_path
):
    expected = [
        ".dot.csv",
        "_under.xlsb",
        "a [1] {x,y}*.xlsx",
        "old.xls",
        "отчёт a+b 5%.csv",
    ]
    ignored = ["a.CSV", "a.txt", "csv", "a.csv.bak", "sub/a.csv", "folder.csv/a.csv"]
    inbox = open_inbox(
        spark, deliver(tmp_path / "in box 7%", dict.fromkeys(expected + ignored, ""))
    )
    assert values(inbox, "file_path") == expected


def test_unknown_format_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="formats"):
        read_deliveries(open_inbox(spark, str(tmp_path)), ["ods"])


def test_csv_columns_are_mapped_by_header_per_file(decode):
    df, failures = decode(
        {
            "a.csv": "\ufeffТариф,sender,note,tariff\r\n1,A,x,9\r\n\r\n2\r\n",
            "b 5%+.csv": '\nsender,Тариф\n"ООО ""Ромашка"", \n2",3\n"",\n a\\"b ,4',
            "header only.csv": "sender\n",
        }
    )
    assert failures == {}
    assert values(df, "file_path", "row_no", "sender", "tariff", "payer") == [
        ("a.csv", 1, "A", "1", None),
        ("a.csv", 2, None, "2", None),
        ("b 5%+.csv", 1, 'ООО "Ромашка", \n2', "3", None),
        ("b 5%+.csv", 2, None, None, None),
        ("b 5%+.csv", 3, ' a\\"b ', "4", None),
    ]


def test_unreadable_files_are_fully_rejected_without_affecting_others(decode):
    valid_xlsx = files.xlsx_file([["sender"], ["A"]])
    df, failures = decode(
        {
            "good.csv": "sender\nA\n",
            "empty.csv": "",
            "blank.csv": "\r\n\n",
            "encoding.csv": "sender\nA\nЯ\n".encode("cp1251"),
            "quote.csv": 'sender\nA\n"B\nC\n',
            "long.csv": "sender\nA\nB,\nC\n",
            "foreign.csv": "Sender, sender\nA,B\n",
            "foreign.xlsx": files.xlsx_file([[], ["sender"], ["A"]]),
            "cut.xlsx": valid_xlsx[: len(valid_xlsx) // 2],
            "garbled.xlsx": files.build_xlsx_from_parts("<row><c>"),
            "cut.xlsb": files.build_xlsb_from_parts(row_record(0), complete=False),
            "renamed.xlsb": valid_xlsx,
            "empty.xlsb": "",
            "old.xls": valid_xlsx,
        }
    )
    assert values(df, "file_path") == ["good.csv"]
    bad_workbooks = (
        "cut.xlsx",
        "garbled.xlsx",
        "cut.xlsb",
        "renamed.xlsb",
        "empty.xlsb",
        "old.xls",
    )
    assert {name: error.partition(":")[0] for name, error in failures.items()} == {
        "empty.csv": "empty file",
        "blank.csv": "empty file",
        "encoding.csv": "not readable as UTF-8 text",
        "quote.csv": "unclosed quote",
        "long.csv": "record longer than the header",
        "foreign.csv": "no known header",
        "foreign.xlsx": "no known header",
        **dict.fromkeys(bad_workbooks, "bad workbook"),
    }


@pytest.mark.parametrize(
    "piece_bytes", [csv_pieces.PIECE_BYTES, 5], ids=["whole", "in pieces"]
)
@pytest.mark.parametrize("into", [deliver, pack])
def test_random_csv_matches_reference_parser(decode, monkeypatch, piece_bytes, into):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", piece_bytes)
    rng = random.Random(2)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "я",
        " ",
        "\\",
        "\0",
        "\u2028",
    ]
    headers = [
        "sender,payer,renter,operator\n",
        '"sender",x,payer',
        '\ufeff"a\nb",payer\n',
        "",
    ]
    delivered = {
        f"{n}.csv": (
            rng.choice(headers) + "".join(rng.choices(tokens, k=n % 30))
        ).encode()
        for n in range(1500)
    }
    df, _ = decode(delivered, into)
    assert collect_in_file_order(df) == read_reference_csv_rows(delivered)


def test_corrupt_workbook_failures_are_isolated_and_logged(decode, caplog):
    rng = random.Random(4)
    delivered = {"good.xlsx": files.xlsx_file([["sender"], ["A"]])}
    for n in range(400):
        write = (files.xlsx_file, files.xlsb_file)[n % 2]
        compression = (ZIP_LZMA, ZIP_DEFLATED)[n > 200]
        valid_zip = ZipFile(io.BytesIO(write([["sender"], ["A"]])))
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", compression) as archive:
            for member in valid_zip.namelist():
                archive.writestr(member, valid_zip.read(member))
        corrupted = bytearray(buffer.getvalue())
        for offset in rng.sample(range(len(corrupted)), 3):
            corrupted[offset] ^= rng.randrange(1, 256)
        delivered[f"{n}.{write.__name__[:4]}"] = bytes(corrupted)
    df, failures = decode(delivered)
    assert sorted([*values(df, "file_path"), *failures]) == sorted(delivered)
    assert "good.xlsx" not in failures and len(failures) > 150
    log_failed_files(
        df.sparkSession.createDataFrame(failures.items(), ["file_path", "error"])
    )
    assert len(caplog.records) == len(failures)


def test_files_missing_after_listing_fail_without_affecting_others(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 20)
    delivered = {
        "good.csv": "sender\nA\n",
        "small.csv": "sender",
        "large.csv": "sender\n" * 9,
    }
    inbox = open_inbox(spark, deliver(tmp_path / "inbox", delivered | {"a.xlsx": "x"}))
    stale_inbox = inbox.withColumn(
        "file_path", expr("regexp_replace(file_path, '^[^g]', '-$0')")
    )
    df, failures_df = decode_files(stale_inbox, str(tmp_path / "decoded"))
    assert values(df, "file_path") == ["good.csv"] and failures_df.count() == 3


def test_reads_large_packed_csv_with_default_heap(tmp_path):
    row_count = 120 * 2**10
    location = pack(
        tmp_path / "large", {"a.csv": b"sender\n" + (b"x" * 1023 + b"\n") * row_count}
    )
    script = f"""
from humpyard.session import start_session
from humpyard.sources.deliveries import read_deliveries
from humpyard.sources.inbox import open_inbox
inbox = open_inbox(start_session("local[2]", {{"spark.sql.shuffle.partitions": "8"}}), {location!r})
print(read_deliveries(inbox, ["csv"]).selectExpr("count(DISTINCT row_no)").first()[0])
"""
    result = subprocess.run(
        [sys.executable, "-c", script], capture_output=True, cwd=REPO_ROOT, text=True
    )
    assert result.stdout.split()[-1:] == [str(row_count)], result.stderr[:3000]


def test_long_files_and_cells_are_not_truncated(decode):
    cells = [f"row {n}" for n in range(1, 2 * BLOCK_ROWS + 2)] + [
        'a "long" one,\n' * 50_000
    ]
    sheet = [["sender"], *([cell] for cell in cells)]
    df, _ = decode(
        {
            "a.csv": files.build_csv_file(*({"sender": cell} for cell in cells)),
            "a.xlsb": files.xlsb_file(sheet),
            "a.xlsx": files.xlsx_file(sheet),
        }
    )
    assert values(df, "row_no", "sender") == sorted(3 * list(enumerate(cells, 1)))


def test_decodes_xlsx_cell_types(decode):
    shared_strings = "<si><t>sender</t></si><si><r><t> a</t></r><r><t>b </t></r><rPh><t>hint</t></rPh></si>"
    cells = {
        ' t="s"><v>1</v>': " ab ",
        ' t="inlineStr"><is><t>x_x000D_y_x005F_x000D_</t></is>': "x\ry_x000D_",
        ' t="inlineStr"><is><t>_x2028__xD83D__xDE82_</t></is>': "\u2028🚂",
        ' s="1"><v>45292</v>': "45292",
        "><v>68.400000000000006</v>": "68.4",
        "><v>1E-7</v>": "0.0000001",
        "><v>1E+22</v>": "1" + "0" * 22,
        "><f>1+1</f><v>2</v>": "2",
        ' t="e"><v>#N/A</v>': None,
        ' t="str"><f>A1</f><v>saved</v>': "saved",
        ">": None,
        ' t="b"><v>0</v>': "False",
    }
    body = "".join(
        f'<row r="{n}"><c r="AB{n}"{cell}</c></row>' for n, cell in enumerate(cells, 3)
    )
    header = '<row r="1"><c r="AB1" t="s"><v>0</v></c></row>'
    tail = '<row r="99"><c s="1"/></row>'
    df, _ = decode(
        {"a.xlsx": files.build_xlsx_from_parts(header + body + tail, shared_strings)}
    )
    assert values(df, "row_no", "sender") == list(enumerate([None, *cells.values()], 1))


def test_decodes_xlsb_cell_types(decode):
    cells = {
        (7, struct.pack("<I", 1)): "общий 🚂",
        (6, encode_wide_string(" inline ")): " inline ",
        (2, struct.pack("<i", 45292 << 2 | 2)): "45292",
        (2, struct.pack("<i", -6840 << 2 | 3)): "-68.4",
        (2, struct.pack("<d", 1.5)[4:]): "1.5",
        (5, struct.pack("<d", 0.1 + 0.2)): "0.30000000000000004",
        (3, b"\x2a"): None,
        (1, b""): None,
        (8, encode_wide_string("saved") + bytes(6)): "saved",
        (9, struct.pack("<d", 2) + bytes(6)): "2",
        (11, b"\x07" + bytes(6)): None,
        (10, bytes(7)): "False",
        (4, b"\x01"): "True",
    }
    body = b"".join(
        row_record(n) + cell_record(k, 200, v) for n, (k, v) in enumerate(cells, 2)
    )
    header = row_record(0) + cell_record(7, 200, bytes(4))
    tail = row_record(99) + cell_record(1, 0)
    df, _ = decode(
        {
            "a.xlsb": files.build_xlsb_from_parts(
                header + body + tail, ["sender", "общий 🚂"]
            )
        }
    )
    assert values(df, "row_no", "sender") == list(enumerate([None, *cells.values()], 1))


@pytest.mark.parametrize("write", [files.xlsx_file, files.xlsb_file])
def test_dataset_sheet_rows_round_trip_through_workbook(decode, data_dir, write):
    sheet = pq.read_table(f"{data_dir}/sheet_rows.parquet").to_pylist()
    fields = random.Random(3).sample(FIELDS, len(FIELDS))
    grid = [
        [field.header for field in fields],
        *([row[f.name] for f in fields] for row in sheet),
    ]
    df, _ = decode({f"a.{write.__name__[:4]}": write(grid)})
    assert [
        [row[name] for name in BUSINESS_COLUMNS] for row in collect_in_file_order(df)
    ] == [[row[name] or None for name in BUSINESS_COLUMNS] for row in sheet]


def test_dataset_csv_files_match_reference_parser(spark, data_dir, duck):
    csv_filter = "file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'"
    delivered = duck.sql(
        f"SELECT file_path, file_bytes FROM inbox_files WHERE {csv_filter}"
    ).fetchall()
    df = deliveries.read_csv_deliveries(spark, data_dir)
    assert collect_in_file_order(df) == read_reference_csv_rows(dict(delivered))


def test_folder_and_packed_inbox_return_same_rows(spark, data_dir, duck, decode):
    unpacked_df, _ = decode(
        dict(duck.sql("SELECT file_path, file_bytes FROM inbox_files").fetchall())
    )
    rows = collect_in_file_order(unpacked_df)
    assert (
        collect_in_file_order(deliveries.read_all_deliveries(spark, data_dir)) == rows
    )
    readers = {
        "xlsx": deliveries.read_xlsx_deliveries,
        "xlsb": deliveries.read_xlsb_deliveries,
    }
    for suffix, read in readers.items():
        assert collect_in_file_order(read(spark, data_dir)) == [
            row for row in rows if row["file_path"].endswith(suffix)
        ]


def test_dataset_xlsb_files_are_consistent_with_staging_table(spark, data_dir, duck):
    duck.register("decoded", deliveries.read_xlsb_deliveries(spark, data_dir).toArrow())
    for name_col, code_col in (("cargo_name", "cargo_code"), ("sender", "sender_okpo")):
        pairs_sql = f"SELECT DISTINCT {name_col} AS name, try_cast({code_col} AS BIGINT) AS code FROM"
        [(name_count, match_count)] = duck.sql(f"""
            SELECT count(DISTINCT name), count(DISTINCT name) FILTER (read.code = known.code)
            FROM ({pairs_sql} decoded) read JOIN ({pairs_sql} staged_shipments) known USING (name)
            WHERE read.code > 0 AND known.code > 0""").fetchall()
        assert match_count >= 0.9 * name_count > 0
