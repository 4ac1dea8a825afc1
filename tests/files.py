"""Builders for test input files. All content, valid or corrupt, is synthetic."""

import csv
import io
import struct
from xml.sax.saxutils import escape
from zipfile import ZipFile

from humpyard.model import BUSINESS_COLUMNS

SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def deliver(folder, files):
    """Write ``{name: text or bytes}`` to a directory and return its path."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def build_csv_file(*reports):
    """Build CSV content from the business columns of the given reports."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, BUSINESS_COLUMNS, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(reports)
    return buffer.getvalue()


def build_xlsx_from_parts(rows_xml, shared_xml=""):
    """Build an XLSX workbook whose first sheet is the second worksheet file in the archive."""
    other_rows_xml = '<row r="1"><c r="A1" t="str"><v>sender</v></c></row><row r="2"><c><v>0</v></c></row>'
    sheets_xml = '<sheet name="b" sheetId="2" r:id="first"/><sheet name="a" sheetId="1" r:id="other"/>'
    return _build_archive(
        "xml",
        f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{other_rows_xml}</sheetData></worksheet>',
        f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
        f'<sst xmlns="{SHEET_NAMESPACE}">{shared_xml}</sst>',
    )


def xlsx_file(rows):
    """Build an XLSX workbook from rows of strings, numbers and None."""

    def to_cell_xml(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value!r}</v></c>"

    return build_xlsx_from_parts(
        "".join(f"<row>{''.join(map(to_cell_xml, row))}</row>" for row in rows)
    )


def record(record_type, body=b""):
    """Encode a single XLSB record."""
    return _encode_varint(record_type) + _encode_varint(len(body)) + body


def row_record(index):
    return record(0, struct.pack("<I", index) + bytes(21))


def cell_record(record_type, column, value=b""):
    return record(record_type, struct.pack("<II", column, 0) + value)


def encode_wide_string(text):
    encoded = text.encode("utf-16-le")
    return struct.pack("<I", len(encoded) // 2) + encoded


def build_xlsb_from_parts(cells, shared_strings=(), complete=True):
    """Build an XLSB workbook whose first sheet is the second worksheet file in the archive."""
    other_cells = row_record(0) + cell_record(6, 0, encode_wide_string("sender"))
    sheet_records = (
        record(156, bytes(8) + encode_wide_string(rel_id) + encode_wide_string("s"))
        for rel_id in ("first", "other")
    )
    return _build_archive(
        "bin",
        b"".join(sheet_records),
        record(145) + other_cells + record(146),
        record(145) + cells + (record(146) if complete else b""),
        b"".join(
            record(19, b"\0" + encode_wide_string(text)) for text in shared_strings
        ),
    )


def xlsb_file(rows):
    """Build an XLSB workbook from rows of strings, numbers and None."""
    records = []
    for index, row in enumerate(rows):
        records.append(row_record(index))
        for column, value in enumerate(row):
            if isinstance(value, str):
                records.append(cell_record(6, column, encode_wide_string(value)))
            elif value is not None:
                records.append(cell_record(5, column, struct.pack("<d", value)))
    return build_xlsb_from_parts(b"".join(records))


def _encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _build_archive(suffix, workbook, other_sheet, first_sheet, shared_strings):
    def build_rels_xml(*entries):
        elements = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in entries
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    members = {
        "_rels/.rels": build_rels_xml(
            ("book", "officeDocument", f"xl/workbook.{suffix}")
        ),
        f"xl/_rels/workbook.{suffix}.rels": build_rels_xml(
            ("other", "worksheet", f"worksheets/sheet1.{suffix}"),
            ("first", "worksheet", f"/xl/worksheets/sheet2.{suffix}"),
            ("texts", "sharedStrings", f"sharedStrings.{suffix}"),
        ),
        f"xl/workbook.{suffix}": workbook,
        f"xl/worksheets/sheet1.{suffix}": other_sheet,
        f"xl/worksheets/sheet2.{suffix}": first_sheet,
        f"xl/sharedStrings.{suffix}": shared_strings,
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()
