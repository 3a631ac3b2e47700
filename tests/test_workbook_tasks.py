"""Test that vectorized reads and writes of large sheets match row-by-row processing."""

import io
import zipfile
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tallystar.sources import workbook_tasks, xlsx
from tests.spreadsheets import RawXml, make_workbook, open_workbook

HEADERS = ["id", "label", "amount"]
NUM_ROWS = 600
ROWS = [[number, f"Ñ & <{number}>", number / 4] for number in range(NUM_ROWS)]
SHARED_STRINGS_XML = "<si><t>paid &amp;amp; sent</t></si><si><t/></si>"
NUMERIC_ROWS_XML = "".join(
    f'<row r="{number}"><c r="A{number}"><v>1</v></c></row>' for number in range(2, 200)
)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(xlsx, "BLOCK_BYTES", 50_000, raising=False)


def decoded(content):
    file_batch = pa.record_batch(
        {"file_seq": [1], "file_name": ["a.xlsx"], "file_bytes": [content]}
    )
    batches = workbook_tasks.decode_files(
        [file_batch], {"Sheet": HEADERS}, with_rows=True
    )
    return [
        record | {"damage": bool(record["damage"])}
        for batch in batches
        for record in batch.to_pylist()
    ]


def edited(content, *replacements):
    source = zipfile.ZipFile(io.BytesIO(content))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part in source.namelist():
            xml = source.read(part)
            for old, new in replacements:
                xml = xml.replace(old, new)
            archive.writestr(part, xml)
    return buffer.getvalue()


def test_large_sheet_rarely_falls_back_to_row_parser(monkeypatch):
    parsed_rows = []
    original_cells = xlsx.Workbook._cells
    monkeypatch.setattr(
        xlsx.Workbook,
        "_cells",
        lambda workbook, row: parsed_rows.append(row) or original_cells(workbook, row),
    )
    shared_string_cell = RawXml('<c r="{at}" s="3" t="s"><v>0</v></c>')
    sheet = [[*HEADERS, "note"], *([*row, shared_string_cell] for row in ROWS * 10)]
    *records, layout = decoded(make_workbook({"Sheet": sheet}, SHARED_STRINGS_XML))
    assert [
        (record["row_no"], record["cells"], record["extra_cells"]) for record in records
    ] == [
        (row_no, [f"n{key}", f"t{label}", f"n{amount}"], ["tpaid &amp; sent"])
        for row_no, (key, label, amount) in enumerate(ROWS * 10, 2)
    ]
    assert layout["data_rows"] == len(records)
    assert len(parsed_rows) < len(records) / 20


# The irregular and malformed XML below is synthetic test data.
@pytest.mark.parametrize(
    ("row", "replacements", "verdict"),
    [
        ([None, "", RawXml('<c r="{at}" s="1"/>')], [], "ok"),
        ([None] * 5 + ["under no header"], [], "ok"),
        (
            [
                RawXml('<c r="{at}" t="s"><v>1</v></c>'),
                "_x000D_&lt;_x005F_x0041_",
                RawXml('<c r="B9"><v></v></c>'),
            ],
            [],
            "ok",
        ),
        ([1, "first", RawXml('<c r="B9" t="n"><v>2</v></c>'), "noted"], [], "ok"),
        (
            [
                RawXml('<c r="{at}" t="e"><v>#N/A</v></c>'),
                "a\r\nb",
                RawXml("<c><f>1/8</f><v>0.125</v></c>"),
            ],
            [],
            "ok",
        ),
        (
            RawXml(
                '<row r="900" spans="1:3" ht="12.5"></row><row><c><v>7</v></c></row>'
            ),
            [],
            "ok",
        ),
        (RawXml('<row r="700"><c r="AA700"><v>7</v></c></row>'), [], "ok"),
        (RawXml("<!-- ROWS -->"), [(b"ROWS", NUMERIC_ROWS_XML.encode())], "ok"),
        (["ROWS"], [(b"ROWS", f"<![CDATA[{NUMERIC_ROWS_XML}]]>".encode())], "ok"),
        (
            [1],
            [(b"<worksheet", b'<?xml version="1.0" encoding="ISO-8859-1"?><worksheet')],
            "ok",
        ),
        (
            [1],
            [
                (
                    b"<worksheet",
                    b'<!DOCTYPE worksheet [<!ATTLIST c t CDATA "str">]><worksheet',
                )
            ],
            "ok",
        ),
        (["BAD"], [(b"BAD", b"\xed\xa0\x80")], "unreadable"),
        (["BAD"], [(b"BAD", b"&nbsp;")], "unreadable"),
        (["\x01"], [], "unreadable"),
        ([RawXml('<c r="{at}" t="s"><v>2</v></c>')], [], "unreadable"),
        ([RawXml('<c r="{at}"><v>1</c>')], [], "unreadable"),
        (RawXml('<row r="700" s="1" s="1"></row>'), [], "unreadable"),
    ],
)
def test_vectorized_read_matches_row_parser_on_irregular_row(
    monkeypatch, row, replacements, verdict
):
    content = edited(
        make_workbook(
            {"Sheet": [[*HEADERS, "note"], *ROWS, row, *ROWS]}, SHARED_STRINGS_XML
        ),
        *replacements,
    )
    records = decoded(content)
    monkeypatch.setattr(xlsx, "MIN_PLAIN_ROWS", xlsx.MAX_SHEET_ROWS)
    assert records == decoded(content)
    assert records[-1]["verdict"] == verdict


def test_formatted_empty_cells_produce_no_data_rows():
    [layout] = decoded(
        make_workbook({"Sheet": [HEADERS, *[[RawXml('<c r="{at}" s="1"/>')]] * 5_000]})
    )
    assert (layout["verdict"], layout["data_rows"]) == ("ok", 0)


def test_write_handles_file_and_sheet_boundaries_within_batch(tmp_path, monkeypatch):
    monkeypatch.setattr(
        workbook_tasks.TaskContext,
        "get",
        lambda: SimpleNamespace(partitionId=lambda: 0),
    )
    table = pa.table(
        {"shard": list("aaaaabb"), "sheet": list("XXYYYYY"), "cell": list("1<3&567")}
    )
    layouts = dict.fromkeys("XY", {"label": xlsx.TEXT})
    list(
        workbook_tasks.write_files(
            table.to_batches(max_chunksize=4), tmp_path.as_uri(), layouts, max_rows=3
        )
    )
    assert {
        (path.stem, sheet): {row_no: cells["label"] for row_no, cells in rows.items()}
        for path in tmp_path.iterdir()
        for sheet, (_, rows) in open_workbook(path.read_bytes()).items()
        if rows
    } == {
        ("a-part-00000-000", "X"): {2: "1", 3: "<"},
        ("a-part-00000-000", "Y"): {2: "3"},
        ("a-part-00000-001", "Y"): {2: "&", 3: "5"},
        ("b-part-00000-000", "Y"): {2: "6", 3: "7"},
    }


def test_build_workbook_rejects_invalid_utf8():
    # The invalid UTF-8 value is synthetic test data.
    batch = pa.record_batch({"cell": pa.array([b"\xff"]).view(pa.string())})
    with pytest.raises(pa.ArrowInvalid):
        xlsx.build_workbook({"Sheet": {"label": xlsx.TEXT}}, [("Sheet", batch)])
