"""A minimal workbook writer for tests, independent of the decoder.

It emits the parts a spreadsheet program writes for a simple workbook:
workbook, relationships, one worksheet per tab with inline strings and
numeric cells, and optionally a shared-strings part.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape


def col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, value, shared: dict | None) -> str:
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    text = str(value)
    if shared is not None:
        idx = shared.setdefault(text, len(shared))
        return f'<c r="{ref}" t="s"><v>{idx}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def workbook_bytes(tabs: list[tuple[str, list[list]]], shared_strings: bool = False) -> bytes:
    """``tabs``: (name, rows) in order; each row a list of cells (None = empty)."""
    shared: dict | None = {} if shared_strings else None
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        sheets_xml, rels = [], []
        for i, (name, rows) in enumerate(tabs, start=1):
            sheets_xml.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(
                f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                f'Target="worksheets/sheet{i}.xml"/>'
            )
            body = []
            for r, row in enumerate(rows, start=1):
                cells = "".join(_cell(f"{col_letters(c)}{r}", v, shared) for c, v in enumerate(row))
                body.append(f'<row r="{r}">{cells}</row>')
            z.writestr(
                f"xl/worksheets/sheet{i}.xml",
                '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                f"<sheetData>{''.join(body)}</sheetData></worksheet>",
            )
        if shared is not None:
            items = "".join(f'<si><t xml:space="preserve">{escape(t)}</t></si>' for t in shared)
            z.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" count="{len(shared)}">{items}</sst>',
            )
            rels.append(
                f'<Relationship Id="rId{len(tabs) + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" '
                'Target="sharedStrings.xml"/>'
            )
        z.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{''.join(sheets_xml)}</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f"{''.join(rels)}</Relationships>",
        )
    return buf.getvalue()
