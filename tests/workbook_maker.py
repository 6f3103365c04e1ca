"""Small .xlsx files made up for the tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
HEADERS = ["NO.", "Order ID", "Buyer Name", "Buyer Note", "Product Status", "Product Name", "Product Variation", "SKU", "Inventory SKU", "Qty"]


def letters(i: int) -> str:
    out = ""
    while i >= 0:
        out, i = chr(65 + i % 26) + out, i // 26 - 1
    return out


def sheet(rows: dict[int, list], shared: list[str] | None) -> str:
    """A sheet of ``{row number: cells}``; texts go to ``shared`` if given, else into the cells. None is a skipped cell."""
    out = []
    for number, cells in rows.items():
        text = ""
        for i, value in enumerate(cells):
            ref = f'r="{letters(i)}{number}"'
            if value is None:
                continue
            if isinstance(value, (int, float)):
                text += f"<c {ref}><v>{value!r}</v></c>"
            elif shared is None:
                text += f'<c {ref} t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
            else:
                shared.append(value)
                text += f'<c {ref} t="s"><v>{len(shared) - 1}</v></c>'
        out.append(f'<row r="{number}">{text}</row>')
    return f"<worksheet {MAIN}><sheetData>{''.join(out)}</sheetData></worksheet>"


def workbook(*sheets: dict[int, list], shared: bool = False, stored: list[int] | None = None) -> bytes:
    """A workbook with these sheets in this order; ``stored`` gives the file number of each, if not its place."""
    files = stored or list(range(1, len(sheets) + 1))
    texts: list[str] | None = [] if shared else None
    parts = {f"xl/worksheets/sheet{n}.xml": sheet(rows, texts) for n, rows in zip(files, sheets)}
    names = "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i}"/>' for i in range(len(sheets)))
    parts["xl/workbook.xml"] = f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets>{names}</sheets></workbook>'
    rels = "".join(f'<Relationship Id="rId{i}" Type="{LINKS}/worksheet" Target="worksheets/sheet{n}.xml"/>' for i, n in enumerate(files))
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships {PACKAGE}>{rels}</Relationships>"
    if texts is not None:
        parts["xl/sharedStrings.xml"] = f"<sst {MAIN}>{''.join(f'<si><t xml:space="preserve">{escape(t)}</t></si>' for t in texts)}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for name in sorted(parts, key=lambda n: -len(n)):
            z.writestr(name, parts[name])
    return buffer.getvalue()
