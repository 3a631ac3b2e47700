"""Low-level reader and writer for cell text in .xlsx files. Processes one file at a time inside a Spark task.

Values are not interpreted here: casting, cleaning and sharding are done by Spark in `workbooks`.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr, unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_SHEET_ROWS = 1_048_576
CHUNK_BYTES = 2**14
BLOCK_BYTES = 2**20
# Below this row count, row-by-row parsing is faster than vectorized parsing.
MIN_PLAIN_ROWS = 50
DAYS_FROM_1900_TO_1904 = 1_462

# A cell is encoded as a one-letter type code followed by its raw text. Dates are numbers with a date format.
TEXT = "t"
NUMBER = "n"
ERROR = "e"
DAY = "d"
MOMENT = "m"

_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile("[&<>\x00-\x08\x0b-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4})")
_MAY_NEED_ESCAPE_PATTERN = r"[&<>\x00-\x08\x0b-\x1f\x{FFFE}\x{FFFF}]|_x"
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_QUOTE_ENTITIES = {"&quot;": '"', "&apos;": "'"}

# A simple row is a non-header row with only numeric, string or empty cells in columns A to Z, in standard markup.
# The pattern only matches well-formed XML, so these rows can bypass the XML parser.
_ROW_END = b"</row>"
_ROW_ATTRIBUTES = "spans s customFormat ht hidden customHeight outlineLevel collapsed thickTop thickBot x14ac:dyDescent"
_SIMPLE_TEXT_PATTERN = (
    r"(?:[^&<>\x00-\x08\x0b-\x1f\x{FFFE}\x{FFFF}]|&(?:amp|lt|gt|quot|apos);)*"
)
_SIMPLE_CELL_PATTERN = (
    '<c r="[A-Z][0-9]+"(?: s="[0-9]+")?(?:(?: t="n")?(?: ?/>|><v>[-+.0-9Ee]*</v></c>)| t="s"><v>[0-9]{1,9}</v></c>'
    f'| t="inlineStr"><is><t(?: xml:space="preserve")?>{_SIMPLE_TEXT_PATTERN}</t></is></c>)'
)
_SIMPLE_ROW_PATTERN = (
    '^<row r="(?:[2-9]|[1-9][0-9]{1,6})"'
    + "".join(f'(?: {name}="[0-9a-z:. ]*")?' for name in _ROW_ATTRIBUTES.split())
    + f">(?:{_SIMPLE_CELL_PATTERN})*$"
)
# The fast path requires UTF-8 and no DOCTYPE, since another encoding or a DTD could change what the bytes mean.
_SIMPLE_PROLOG_PATTERN = re.compile(
    rb"(?i)(\xef\xbb\xbf)?(<\?xml version=.1\.0.( encoding=.utf-8.)?( standalone=.\w+.)? ?\?>)?\s*<worksheet"
)

# Namespaces, content types and cell templates for Office Open XML (ECMA-376).
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_CELL_TEMPLATES = {
    TEXT: (' t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"),
    NUMBER: ("><v>", "</v></c>"),
    DAY: (' s="1"><v>', "</v></c>"),
    MOMENT: (' s="2"><v>', "</v></c>"),
}
_STYLES_XML = (
    f'<styleSheet xmlns="{_MAIN_NS}"><fonts count="1"><font><sz val="11"/></font></fonts><fills count="2">'
    '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3">'
    '<xf/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/>'
    '</cellXfs><cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles></styleSheet>'
)


def index_to_column_letters(index: int) -> str:
    """Convert a zero-based column index to Excel column letters (A, B, ... Z, AA, ...)."""
    quotient, remainder = divmod(index, 26)
    return (index_to_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _next_column(letters: str) -> str:
    if letters.endswith("Z") or not letters:
        return (_next_column(letters[:-1]) if letters else "") + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1)


class Workbook:
    """Reader for an .xlsx file. A corrupt file raises either on open or while a sheet is being read."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("").get("officeDocument", "xl/workbook.xml")
        rels = self._links(workbook_part)
        root = self._parse(workbook_part)
        self.sheets = {
            sheet.attrib["name"]: rels[rel_id]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in root.iterfind("{*}workbookPr")
        )
        self.day_offset = DAYS_FROM_1900_TO_1904 if uses_1904_epoch else 0
        has_strings = rels.get("sharedStrings") in self._archive.namelist()
        self._strings = (
            [_extract_rich_text(item) for item in self._parse(rels["sharedStrings"])]
            if has_strings
            else []
        )

    def rows(
        self, sheet_name: str
    ) -> Iterator[tuple[int, dict[str, str]] | SimpleRowBatch]:
        """Yield (row number, cells by column letter) for each non-empty row. Simple rows are yielded in batches."""
        row_number = 0
        for row in self._row_elements(self.sheets[sheet_name]):
            if isinstance(row, SimpleRowBatch):
                row_number = row.last_number
                yield row
                continue
            row_number = int(row.get("r", row_number + 1))
            if cells := self._cells(row):
                yield row_number, cells

    def _row_elements(
        self, part: str
    ) -> Iterator[ElementTree.Element | SimpleRowBatch]:
        """Parse a sheet incrementally, yielding and freeing the completed rows after each chunk.

        Only the first row of a simple-row batch is parsed, to verify that the batch is not inside a comment or text.
        """
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)

        def drain_rows(row_slice: slice) -> Iterator[ElementTree.Element]:
            for sheet_data in document.iterfind("*/{*}sheetData"):
                yield from sheet_data[row_slice]
                del sheet_data[row_slice]

        def parse_chunks(xml: bytes) -> Iterator[ElementTree.Element]:
            for start in range(0, len(xml), CHUNK_BYTES):
                parser.feed(xml[start : start + CHUNK_BYTES])
                yield from drain_rows(slice(-1))

        with self._archive.open(part) as stream:
            for xml, batch_xml in _split_sheet_xml(stream):
                pending_rows = document.findall("*/{*}sheetData/*")
                yield from parse_chunks(xml)
                if batch_xml and document.findall("*/{*}sheetData/*") != pending_rows:
                    yield from drain_rows(slice(None))
                    yield SimpleRowBatch(batch_xml, self._strings)
                else:
                    yield from parse_chunks(batch_xml)
        parser.close()
        yield from drain_rows(slice(None))

    def _cells(self, row: ElementTree.Element) -> dict[str, str]:
        namespace = row.tag.removesuffix("row")
        value_tag = namespace + "v"
        inline_tag = namespace + "is"
        cells, column = {}, ""
        for cell in row:
            column = cell.get("r", "").rstrip("0123456789") or _next_column(column)
            raw_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            cell_type = TEXT
            if raw_type in (NUMBER, ERROR):
                cell_type = raw_type
            elif raw_type == "inlineStr":
                text = "".join(map(_extract_rich_text, cell.findall(inline_tag)))
            elif text and raw_type == "s":
                text = self._strings[int(text)]
            elif text:
                text = (
                    ("FALSE" if text == "0" else "TRUE")
                    if raw_type == "b"
                    else _unescape(text)
                )
            if text or cell_type == ERROR:
                cells[column] = cell_type + (text or "")
        return cells

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        targets = {}
        for rel in (
            self._parse(rels_path) if rels_path in self._archive.namelist() else ()
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                rel.attrib["Type"].rpartition("/")[2]
            ] = target
        return targets


def _split_sheet_xml(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Split a sheet's XML into pairs: (first simple row, rest of its batch) or (any other markup, empty bytes)."""
    remainder = stream.read(CHUNK_BYTES)
    has_simple_prolog = _SIMPLE_PROLOG_PATTERN.match(remainder)
    while block := stream.read(BLOCK_BYTES):
        *rows, remainder = (
            (remainder + block).split(_ROW_END)
            if has_simple_prolog
            else [remainder + block]
        )
        if not rows:
            yield remainder, b""
            remainder = b""
        for is_simple, group in groupby(
            zip(_match_simple_rows(rows), rows), itemgetter(0)
        ):
            batch = list(map(itemgetter(1), group))
            split_index = (
                1 if is_simple and len(batch) >= MIN_PLAIN_ROWS else len(batch)
            )
            yield _ROW_END.join([*batch[:split_index], b""]), _ROW_END.join(
                [*batch[split_index:], b""]
            )
    yield remainder, b""


def _match_simple_rows(rows: Sequence[bytes]) -> list[bool]:
    try:
        row_strings = pa.array(rows, pa.string())
    except pa.ArrowInvalid:
        return [False] * len(rows)
    return (
        pc.match_substring_regex(row_strings, _SIMPLE_ROW_PATTERN)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class SimpleRowBatch:
    """Consecutive simple rows, parsed with vectorized operations. `numbers` holds the non-empty rows' numbers."""

    def __init__(self, xml: bytes, shared_strings: Sequence[str]):
        data = np.frombuffer(xml, np.uint8).copy()
        tag_starts = np.flatnonzero(data == ord("<"))
        tag_ends = np.flatnonzero(data == ord(">"))
        tags = data[tag_starts + 1]
        row_tags = np.flatnonzero(tags == ord("r"))
        value_tags = np.flatnonzero((tags == ord("v")) | (tags == ord("t")))
        is_inline = tags[value_tags] == ord("t")
        cell_tags = value_tags - 1 - is_inline
        is_shared = data[tag_ends[cell_tags] - len('s"')] == ord("s")

        # Overwrite the ">" before each value with its type code, so a single slice yields the encoded cell.
        data[tag_ends[value_tags]] = np.where(is_inline, ord(TEXT), ord(NUMBER))
        values = _slices(data, tag_ends[value_tags], tag_starts[value_tags + 1])
        if b"&" in xml or b"_" in xml:
            values = _transform_matching(
                values, "&|_x", lambda text: _unescape(unescape(text, _QUOTE_ENTITIES))
            )
        if is_shared.any():
            indices = (
                pc.utf8_slice_codeunits(values.filter(is_shared), 1)
                .cast(pa.int32())
                .to_numpy()
                .tolist()
            )
            values = pc.replace_with_mask(
                values, is_shared, pa.array([TEXT + shared_strings[i] for i in indices])
            )

        self._texts = values
        self._filled = np.flatnonzero(pc.binary_length(values).to_numpy() > 1)
        self._letters = data[tag_starts[cell_tags[self._filled]] + len('<c r="')]
        cell_counts = np.diff(
            np.searchsorted(cell_tags[self._filled], row_tags), append=len(self._filled)
        )
        self._rows = np.repeat(np.cumsum(cell_counts > 0) - 1, cell_counts)
        attributes = _slices(
            data, tag_starts[row_tags] + len('<row r="'), tag_ends[row_tags]
        )
        row_numbers = pc.list_element(
            pc.split_pattern(attributes, '"', max_splits=1), 0
        ).cast(pa.int32())
        self.numbers = row_numbers.filter(cell_counts > 0)
        self.last_number = row_numbers[-1].as_py()

    def cells(
        self, columns: Sequence[str | None], fill_value: str | None = None
    ) -> pa.ListArray:
        """Return the cells in the given column letters for each row in `numbers`, with `fill_value` where missing."""
        indices = np.full((len(self.numbers), len(columns)), -1)
        for column_index, letters in enumerate(columns):
            if letters and len(letters) == 1:
                matches = np.flatnonzero(self._letters == ord(letters))
                indices[self._rows[matches], column_index] = self._filled[matches]
        values = self._texts.take(pa.array(indices.ravel(), mask=indices.ravel() < 0))
        offsets = np.arange(len(self.numbers) + 1, dtype=np.int32) * len(columns)
        return pa.ListArray.from_arrays(
            offsets, values.fill_null(fill_value) if fill_value else values
        )


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """Extract the string between each pair of start and end byte offsets. Offsets must be ascending."""
    offsets = np.append(np.column_stack([starts, ends]), len(data)).astype(np.int32)
    slices_and_gaps = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return slices_and_gaps.take(np.arange(0, len(slices_and_gaps), 2))


def _transform_matching(
    values: pa.StringArray, pattern: str, transform: Callable[[str], str]
) -> pa.StringArray:
    """Apply `transform` to the values that match `pattern`, leaving the rest unchanged."""
    mask = pc.match_substring_regex(values, pattern).fill_null(False)
    if not mask.true_count:
        return values
    return pc.replace_with_mask(
        values,
        mask,
        pa.array(map(transform, values.filter(mask).to_pylist()), pa.string()),
    )


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate the text of a string item and its rich text runs, skipping phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += _unescape(child.text or "")
        elif child.tag.endswith("}r"):
            text += _extract_rich_text(child)
    return text


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _escape(match: re.Match[str]) -> str:
    return _ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_"


def build_workbook(
    layouts: Mapping[str, Mapping[str, str]],
    pieces: Iterable[tuple[str, pa.RecordBatch]],
) -> bytes:
    """Build an .xlsx file with one sheet per entry in `layouts`, which maps each sheet's headers to cell types.

    `pieces` holds (sheet name, batch of cell text) pairs. Batches for the same sheet must be contiguous.
    """
    parts = {
        name: f"worksheets/sheet{number}.xml" for number, name in enumerate(layouts, 1)
    }
    buffer, pending_parts = io.BytesIO(), dict(parts)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for part, xml in _build_package_parts(parts).items():
            archive.writestr(part, _XML_DECLARATION + xml)
        for name, sheet_batches in groupby(pieces, itemgetter(0)):
            _write_sheet(
                archive,
                pending_parts.pop(name),
                layouts[name],
                map(itemgetter(1), sheet_batches),
            )
        for name, part in pending_parts.items():
            _write_sheet(archive, part, layouts[name], ())
    return buffer.getvalue()


def _write_sheet(
    archive: zipfile.ZipFile,
    part: str,
    layout: Mapping[str, str],
    batches: Iterable[pa.RecordBatch],
) -> None:
    with archive.open(f"xl/{part}", "w") as sheet:
        sheet.write(
            f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
        )
        sheet.write(
            _build_rows_xml(
                1,
                [TEXT] * len(layout),
                pa.record_batch({header: [header] for header in layout}),
            )
        )
        row_number = 2
        for batch in batches:
            sheet.write(_build_rows_xml(row_number, layout.values(), batch))
            row_number += batch.num_rows
        sheet.write(b"</sheetData></worksheet>")


def _build_rows_xml(
    first_row_number: int, cell_types: Iterable[str], batch: pa.RecordBatch
) -> pa.Buffer:
    """Serialize consecutive rows to XML, one column at a time. Null values produce no cell."""
    row_numbers = pa.array(np.arange(batch.num_rows) + first_row_number).cast(
        pa.string()
    )
    cells = []
    for index, (cell_type, column) in enumerate(zip(cell_types, batch.columns)):
        values, (prefix, suffix) = column.cast(pa.string()), _CELL_TEMPLATES[cell_type]
        if cell_type == TEXT:
            # Spark allows invalid UTF-8 in strings, which would make the whole file unreadable.
            values.validate(full=True)
            values = _transform_matching(
                values,
                _MAY_NEED_ESCAPE_PATTERN,
                lambda text: _NEEDS_ESCAPE_PATTERN.sub(_escape, text),
            )
        cell = pc.binary_join_element_wise(
            f'<c r="{index_to_column_letters(index)}',
            row_numbers,
            f'"{prefix}',
            values,
            suffix,
            "",
        )
        cells.append(cell.fill_null(""))
    rows = pc.binary_join_element_wise(
        '<row r="', row_numbers, '">', *cells, "</row>", ""
    )
    return pc.binary_join(pa.ListArray.from_arrays([0, len(rows)], rows), "")[
        0
    ].as_buffer()


def _build_package_parts(sheets: Mapping[str, str]) -> dict[str, str]:
    """Build the XML for every package part except the worksheets, keyed by part path."""

    def build_relationships_xml(targets: Mapping[str, str]) -> str:
        rels_xml = "".join(
            f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for number, (target, rel_type) in enumerate(targets.items(), 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rels_xml}</Relationships>'

    child_parts = {
        **dict.fromkeys(sheets.values(), "worksheet"),
        "styles.xml": "styles",
    }
    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part, part_type in {"workbook.xml": "sheet.main", **child_parts}.items()
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        for number, name in enumerate(sheets, 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
            f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(child_parts),
        "xl/styles.xml": _STYLES_XML,
    }
