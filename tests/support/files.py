"""Build raw input files and read them back with simple parsers independent of the library's."""

import csv
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from itertools import count
from xml.dom import minidom
from xml.sax.saxutils import escape

from claimtrail.sources.layouts import LAYOUTS
from tests.support.frames import create_source_df

CUTOFF_DATE = date(2022, 11, 4)
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Cell styles: 0 general, 1 built-in date, 2 custom date, 3 a number whose unit looks like a date.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
    '<xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def workbook(sheets, strings="", properties=""):
    """Build .xlsx bytes from a mapping of sheet name to rows of text or raw row XML."""
    members = {
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{STYLES_XML}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
    }
    sheet_elements = []
    relationships = [
        ("s", "styles", "styles.xml"),
        ("t", "sharedStrings", "sharedStrings.xml"),
    ]
    for index, (name, rows) in enumerate(sheets.items()):
        member = f"xl/worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(map(_build_row_xml, count(1), rows))
        )
        members[member] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheet_elements.append(f'<sheet name="{name}" r:id="tab{index}"/>')
        relationships.append((f"tab{index}", "worksheet", f"/{member}"))
    members["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}'
        f"<sheets>{''.join(sheet_elements)}</sheets></workbook>"
    )
    members["xl/_rels/workbook.xml.rels"] = "<Relationships>{}</Relationships>".format(
        "".join(
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, text in members.items():
            archive.writestr(member, text)
    return buffer.getvalue()


def encode(kind, rows):
    """Serialize dicts keyed by column name to CSV or .xlsx bytes, using the layout for `kind`."""
    layout = LAYOUTS[kind]
    grid = [
        list(layout.headers.values()),
        *[[row.get(c) for c in layout.headers] for row in rows],
    ]
    if layout.workbook:
        return workbook({layout.sheet or "Hoja1": grid})
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(grid)
    return buffer.getvalue().encode()


def create_raw_files_df(spark, files, cut=CUTOFF_DATE):
    """Create a DataFrame of raw files from a mapping of path to (kind, content)."""
    rows = [
        dict(path=path, cut=cut, kind=kind, content=data)
        for path, (kind, data) in files.items()
    ]
    return create_source_df(spark, "cut_files", rows)


def parse_sample_file(kind, content):
    """Parse a sample file into status, headers {column: text} and records {row: {column: text}}."""
    layout = LAYOUTS[kind]
    try:
        grid = (
            _read_sheet_cells(content, layout.sheet)
            if layout.workbook
            else _read_csv_cells(content)
        )
    except (zipfile.BadZipFile, UnicodeDecodeError, IndexError):
        return "unreadable", {}, {}
    if grid is None:
        return "no_sheet", {}, {}
    headers = {column: text for column, text in grid.pop(1, {}).items() if text}
    if len(set(headers.values())) < len(headers):
        return "repeated_header", {}, {}
    if not set(layout.required.values()) <= set(headers.values()):
        return "missing_header", {}, {}
    null_values = {"", "nan", "NaN", "NA", "N/A", "#N/A", "NULL", "null"}
    records = {
        n: {c: v for c, v in row.items() if v not in null_values}
        for n, row in grid.items()
    }
    return (
        "ok",
        headers,
        {n: row for n, row in records.items() if row or not layout.workbook},
    )


def _build_row_xml(number, values):
    cells = [
        f'<c r="{chr(ord("A") + column)}{number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        for column, value in enumerate(values)
        if value is not None
    ]
    return f'<row r="{number}">{"".join(cells)}</row>'


def _read_csv_cells(content):
    text = content.decode("utf-8-sig")
    separator = ";" if ";" in text.splitlines()[0] else ","
    rows = [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if row
    ]
    return {
        n: dict(enumerate(row, 1))
        for n, row in enumerate(rows, 1)
        if len(row) <= len(rows[0])
    }


def _read_sheet_cells(content, sheet_name):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member, tag):
        if member not in archive.namelist():
            return []
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

    def get_text(node):
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    sheets = [
        s
        for s in find_elements("xl/workbook.xml", "sheet")
        if sheet_name in (None, s.getAttribute("name"))
    ]
    if not sheets:
        return None
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = list(map(get_text, find_elements("xl/sharedStrings.xml", "si")))
    format_ids = [
        style.getAttribute("numFmtId") for style in find_elements("xl/styles.xml", "xf")
    ]

    grid = {}
    for cell in find_elements("xl/" + targets[sheets[0].getAttribute("r:id")], "c"):
        value = get_text(cell)
        if cell.getAttribute("t") == "s":
            value = shared_strings[int(value)]
        elif format_ids[int(cell.getAttribute("s") or 0)] == "14":
            value = str(datetime(1899, 12, 30) + timedelta(float(value)))
        column_letter, row = re.fullmatch(
            r"([A-Z])(\d+)", cell.getAttribute("r")
        ).groups()
        grid.setdefault(int(row), {})[ord(column_letter) - ord("A") + 1] = value
    return grid
