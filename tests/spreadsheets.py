"""A deliberately simple XLSX writer and reader, used as a reference for testing the library's implementation."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

from pyspark.sql.types import DateType, DecimalType, StringType, TimestampNTZType

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
ERROR_CELL = object()


class RawXml(str):
    """Cell or row XML that is written verbatim. In a cell, `{at}` is replaced with the cell reference."""


def make_workbook(sheets, shared_strings="", properties=""):
    """Build XLSX bytes from a mapping of sheet names to rows. Cells may be strings, numbers, None or `RawXml`."""

    def render_cell(value, cell_ref):
        if isinstance(value, RawXml):
            return value.format(at=cell_ref)
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(cells, row_number):
        if isinstance(cells, RawXml):
            return cells
        cells_xml = "".join(
            render_cell(value, f"{column}{row_number}")
            for column, value in zip("ABCDEFGHIJ", cells)
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    buffer, sheet_entries_xml = io.BytesIO(), ""
    rels_xml = f'<Relationship Id="s" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="texts.xml"/>'
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, (name, sheet_rows) in enumerate(sheets.items()):
            rows_xml = "".join(
                render_row(cells, row_number)
                for row_number, cells in enumerate(sheet_rows, 1)
            )
            worksheet_xml = f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/tab{9 - index}.xml", worksheet_xml)
            sheet_entries_xml += f'<sheet name="{name}" r:id="t{index}"/>'
            rels_xml += f'<Relationship Id="t{index}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/tab{9 - index}.xml"/>'
        workbook_xml = f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{sheet_entries_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/texts.xml", f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>'
        )
    return buffer.getvalue()


def open_workbook(content):
    """Return `{sheet_name: (headers, {row_number: {header: cell}})}`, or None if the content is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            text_node.data
            for child in node.getElementsByTagName(tag)
            for text_node in child.childNodes
        )

    def get_cell_value(cell):
        cell_type = cell.getAttribute("t")
        if cell_type in ("s", "inlineStr"):
            return (
                shared_strings[int(get_text(cell, "v"))]
                if cell_type == "s"
                else get_text(cell, "t")
            )
        return ERROR_CELL if cell_type == "e" else Decimal(get_text(cell, "v"))

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    workbook = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows_by_number = {
            int(row.getAttribute("r")): {
                cell.getAttribute("r")[0]: get_cell_value(cell)
                for cell in row.childNodes
            }
            for row in find_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "row")
        }
        headers = rows_by_number.pop(1)
        non_empty_rows = {
            row_number: cells
            for row_number, cells in rows_by_number.items()
            if any(cell != "" for cell in cells.values())
        }
        workbook[sheet.getAttribute("name")] = (
            list(headers.values()),
            {
                row_number: {
                    header: cells.get(column) for column, header in headers.items()
                }
                for row_number, cells in non_empty_rows.items()
            },
        )
    return workbook


def parse_row(cells, sheet):
    """Return a row's typed values in the sheet's column order, followed by any extra cells."""
    types = {header: sheet.types[name] for name, header in sheet.headers.items()}
    return tuple(
        _parse_cell(cells[header], types.get(header, StringType()))
        for header in {**types, **cells}
    )


def _parse_cell(cell, data_type):
    if cell in (None, ERROR_CELL, "", "NA", "N/A", "NULL"):
        return None
    if data_type == StringType():
        return str(cell)
    if data_type in (DateType(), TimestampNTZType()):
        if isinstance(cell, Decimal):
            timestamp = datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86_400))
        elif re.match(r"\d{4}-", cell):
            timestamp = datetime.fromisoformat(cell)
        else:
            return None
        return timestamp.date() if data_type == DateType() else timestamp
    if isinstance(cell, str) and not re.fullmatch(r"-?\d+(\.\d+)?", cell):
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(cell).quantize(
            Decimal(1).scaleb(-data_type.scale), ROUND_HALF_UP
        )
    return None if Decimal(cell) % 1 else int(Decimal(cell))
