"""Workbook decoding: hand-written XML, round trips, and corrupt bytes."""

import io
import zipfile

import pytest

from ledgerloom.sources import workbooks
from ledgerloom.sources.xlsx import WorkbookError, column_index, decode_workbook

from .xlsx_writer import col_letters, workbook_bytes

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _zip(parts: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_column_letters_round_trip():
    for i in [0, 1, 25, 26, 27, 51, 52, 701, 702, 16383]:
        assert column_index(col_letters(i)) == i


def test_hand_written_parts():
    # Tab order comes from workbook.xml, files are found through the
    # relationships (deliberately not in name order), strings are shared,
    # rich-text and inline, cells are sparse, and an error cell keeps its code.
    parts = {
        "xl/workbook.xml": f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name=" income " sheetId="7" r:id="rB"/><sheet name="Deduction" sheetId="3" r:id="rA"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rA" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/a.xml"/>'
        '<Relationship Id="rB" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="/xl/worksheets/b.xml"/>'
        '<Relationship Id="rS" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="strings.xml"/>'
        "</Relationships>",
        "xl/strings.xml": f'<sst {NS}><si><t>Beneficiaries</t></si><si><r><t>Tot</t></r><r><t>al</t></r>'
        "<rPh><t>ignored</t></rPh></si></sst>",
        "xl/worksheets/b.xml": f"<worksheet {NS}><sheetData>"
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t> LGs </t></is></c></row>'
        '<row r="3"><c r="B3"><v>1.5E-3</v></c><c r="D3" t="e"><v>#REF!</v></c><c r="E3"/></row>'
        '<row r="4"><c r="A4" t="s"><v>1</v></c></row>'
        '<row r="5"></row>'
        "</sheetData></worksheet>",
        "xl/worksheets/a.xml": f'<worksheet {NS}><sheetData><row r="2"><c r="A2" t="str"><v>x</v></c></row></sheetData></worksheet>',
    }
    rows = list(decode_workbook(_zip(parts)))
    assert rows == [
        (0, " income ", 0, ["Beneficiaries", None, " LGs "]),
        (0, " income ", 2, [None, "1.5E-3", None, "#REF!"]),
        (0, " income ", 3, ["Total"]),
        (0, " income ", 4, []),
        (1, "Deduction", 1, ["x"]),
    ]


def test_writer_round_trip_through_spark(spark):
    tabs = [
        ("Summary", [["Prepared", "Month"], ["unit", "May"]]),
        ("Income", [["Beneficiaries", "LGs", "Total Gross Amount"], ["Arvena", 12, "1,000.50"], [None, None, None], ["  total ", None, 5]]),
    ]
    good = workbook_bytes(tabs)
    shared = workbook_bytes(tabs, shared_strings=True)
    blobs = spark.createDataFrame(
        # The third blob is made-up corrupt bytes for the test.
        [(1, bytearray(good)), (2, bytearray(shared)), (3, bytearray(b"PK\x03\x04 not really a zip"))],
        "file_id bigint, content binary",
    )
    decoded = workbooks.decode_workbooks(blobs)
    rows = {(r.file_id, r.sheet_idx, r.row_idx): (r.sheet_name, r.cells) for r in workbooks.scan_workbooks(decoded).collect()}
    for fid in (1, 2):
        assert rows[(fid, 0, 1)] == ("Summary", ["unit", "May"])
        assert rows[(fid, 1, 1)] == ("Income", ["Arvena", "12", "1,000.50"])
        assert rows[(fid, 1, 2)] == ("Income", [])
        assert rows[(fid, 1, 3)] == ("Income", ["  total ", None, "5"])
    bad = workbooks.undecodable_workbooks(decoded).collect()
    assert [r.file_id for r in bad] == [3]
    assert not any(k[0] == 3 for k in rows)


def test_decoder_output_is_chunked(monkeypatch):
    import pyarrow as pa

    from ledgerloom.sources import xlsx

    monkeypatch.setattr(xlsx, "OUTPUT_BATCH_ROWS", 3)
    rows = [["h1", "h2"]] + [[f"r{i}", str(i)] for i in range(6)]
    batch = pa.RecordBatch.from_pydict(
        # The second blob is made-up corrupt bytes for the test.
        {"file_id": [7, 8], "content": [workbook_bytes([("Income", rows)]), b"junk"]},
        schema=pa.schema([("file_id", pa.int64()), ("content", pa.binary())]),
    )
    out = list(xlsx.decode_batches(iter([batch])))
    assert [b.num_rows for b in out] == [3, 3, 2]
    table = pa.Table.from_batches(out).to_pylist()
    assert [r["row_idx"] for r in table if r["file_id"] == 7] == list(range(7))
    assert [r["error"] is not None for r in table if r["file_id"] == 8] == [True]


def test_strict_documents_are_read_and_workbooks_without_tabs_reported():
    plain = workbook_bytes([("Income", [["Beneficiaries", 5]])], shared_strings=True)
    strict = {
        b"http://schemas.openxmlformats.org/spreadsheetml/2006/main": b"http://purl.oclc.org/ooxml/spreadsheetml/main",
        b"http://schemas.openxmlformats.org/officeDocument/2006/relationships": b"http://purl.oclc.org/ooxml/officeDocument/relationships",
    }

    def rewritten(change):
        out = io.BytesIO()
        with zipfile.ZipFile(io.BytesIO(plain)) as old, zipfile.ZipFile(out, "w") as new:
            for name in old.namelist():
                if (part := change(name, old.read(name))) is not None:
                    new.writestr(name, part)
        return out.getvalue()

    def in_strict(name, part):
        for old, new in strict.items():
            part = part.replace(old, new)
        return part

    assert list(decode_workbook(rewritten(in_strict))) == list(decode_workbook(plain)) == [(0, "Income", 0, ["Beneficiaries", "5"])]
    with pytest.raises(WorkbookError):
        list(decode_workbook(rewritten(lambda name, part: None if "worksheets" in name else part)))
