"""Per-workbook decoding of ``.xlsx`` bytes into spreadsheet rows.

This is the one piece of per-record Python in the load: a workbook is a zip
of XML parts, and Spark has no reader for it. It runs inside ``mapInArrow``
tasks (see ``workbooks.decode_workbooks``), one Arrow batch of workbooks at
a time, and uses only the standard library so every executor can run it.

Each workbook yields one tuple per ``<row>`` element of every worksheet:
``(sheet_idx, sheet_name, row_idx, cells)``. ``cells`` holds columns A up
to the last non-empty cell as text: inline, rich-text and shared strings
unchanged, numbers and error codes as stored, missing cells ``None``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

# Of the relationship id of a tab, in transitional and in strict documents.
REL_NAMESPACES = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "http://purl.oclc.org/ooxml/officeDocument/relationships",
)

# Decoded rows per Arrow batch handed back to Spark, bounding output memory.
OUTPUT_BATCH_ROWS = 8192

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


class WorkbookError(Exception):
    """The bytes are not a readable workbook."""


def _q(tag: str) -> str:
    """The tag in any namespace: transitional and strict documents use different ones."""
    return f"{{*}}{tag}"


def _is(elem, tag: str) -> bool:
    return elem.tag.rpartition("}")[2] == tag


def column_index(letters: str) -> int:
    """0-based column number of a cell reference's letters (A=0, AA=26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Text of an inline or shared string: a plain ``<t>`` or rich-text runs
    ``<r><t>``; phonetic guides (``<rPh>``) are not part of the value."""
    direct = [t.text or "" for t in node.findall(_q("t"))]
    runs = [t.text or "" for t in node.findall(f"{_q('r')}/{_q('t')}")]
    return "".join(direct + runs)


def _shared_strings(zf: zipfile.ZipFile, target: str | None) -> list[str]:
    name = target or "xl/sharedStrings.xml"
    if name not in zf.namelist():
        return []
    root = ET.fromstring(zf.read(name))
    return [_text_of(si) for si in root.findall(_q("si"))]


def _sheet_parts(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """Tab names in workbook order with their part names, and the shared-strings part."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels_name = "xl/_rels/workbook.xml.rels"
    targets: dict[str, str] = {}
    shared = None
    if rels_name in zf.namelist():
        for rel in ET.fromstring(zf.read(rels_name)).findall(_q("Relationship")):
            target = rel.get("Target", "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            targets[rel.get("Id")] = path
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared = path
    sheets = []
    container = wb.find(_q("sheets"))
    for i, sh in enumerate(container.findall(_q("sheet")) if container is not None else []):
        rid = next((v for ns in REL_NAMESPACES if (v := sh.get(f"{{{ns}}}id"))), None)
        part = targets.get(rid, f"xl/worksheets/sheet{i + 1}.xml")
        sheets.append((sh.get("name", ""), part))
    return sheets, shared


def _cell_text(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(_q("is"))
        return _text_of(node) if node is not None else None
    v = c.find(_q("v"))
    if v is None or v.text is None:
        return None
    if kind == "s":
        idx = int(v.text)
        if not 0 <= idx < len(shared):
            raise WorkbookError(f"shared string {idx} out of range")
        return shared[idx]
    return v.text


def _rows_of_sheet(stream, shared: list[str]):
    """Rows of one worksheet part, parsed incrementally: each ``<row>`` is
    handled when its end tag arrives and then dropped from its parent, so memory
    holds one row at a time however large the sheet is."""
    next_row, data = 0, None
    for event, elem in ET.iterparse(stream, events=("start", "end")):
        if event == "start":
            data = elem if _is(elem, "sheetData") else data
            continue
        if not _is(elem, "row"):
            continue
        r = elem.get("r")
        row_idx = int(r) - 1 if r else next_row
        next_row = row_idx + 1
        values: dict[int, str | None] = {}
        next_col = 0
        for c in elem.findall(_q("c")):
            ref = c.get("r")
            m = _REF.match(ref) if ref else None
            col = column_index(m.group(1)) if m else next_col
            next_col = col + 1
            values[col] = _cell_text(c, shared)
        (elem if data is None else data).clear()
        present = [k for k, v in values.items() if v is not None and v != ""]
        width = max(present) + 1 if present else 0
        yield row_idx, [values.get(i) for i in range(width)]


def decode_workbook(content: bytes, tab: str | None = None):
    """Yields the rows of every worksheet: ``(sheet_idx, sheet_name, row_idx, cells)``.

    With ``tab``, only worksheets of that name are parsed, whatever its case and
    outer spaces. A worksheet without rows yields one entry with null ``row_idx`` and cells.
    Raises ``WorkbookError`` (or a zip/XML error) for unreadable bytes.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as exc:
        raise WorkbookError("not a zip archive") from exc
    sheets, shared_part = _sheet_parts(zf)
    parts = set(zf.namelist())
    if not any(part in parts for _, part in sheets):
        raise WorkbookError("no tab can be read")
    shared = _shared_strings(zf, shared_part)
    for sheet_idx, (name, part) in enumerate(sheets):
        if part not in parts or (tab is not None and name.strip().lower() != tab.strip().lower()):
            continue
        row_idx = None
        with zf.open(part) as stream:
            for row_idx, cells in _rows_of_sheet(stream, shared):
                yield sheet_idx, name, row_idx, cells
        if row_idx is None:
            yield sheet_idx, name, None, None


def decode_batches(batches, tab=None):
    """``mapInArrow`` body: ``(file_id, content)`` batches to decoded rows.

    A workbook that fails to decode yields a row with ``error`` set, after the
    rows read so far; readers leave out the rows of such files. One bad file
    never fails the task, and at most ``OUTPUT_BATCH_ROWS`` rows are held.
    """
    import pyarrow as pa

    schema = pa.schema(
        [
            ("file_id", pa.int64()),
            ("sheet_idx", pa.int32()),
            ("sheet_name", pa.string()),
            ("row_idx", pa.int32()),
            ("cells", pa.list_(pa.string())),
            ("error", pa.string()),
        ]
    )
    cols = {name: [] for name in schema.names}

    def add(values):
        for name, value in zip(schema.names, values):
            cols[name].append(value)

    def flush():
        out = pa.RecordBatch.from_pydict(cols, schema=schema)
        for values in cols.values():
            values.clear()
        return out

    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        blobs = batch.column("content").to_pylist()
        for file_id, blob in zip(ids, blobs):
            rows = decode_workbook(blob or b"", tab)
            while True:
                try:
                    row = next(rows, None)
                except Exception as exc:  # any unreadable workbook is reported, not raised
                    add((file_id, None, None, None, None, f"{type(exc).__name__}: {exc}"))
                    break
                if row is None:
                    break
                add((file_id, *row, None))
                if len(cols["file_id"]) >= OUTPUT_BATCH_ROWS:
                    yield flush()
    if cols["file_id"]:
        yield flush()
