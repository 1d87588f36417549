"""Read cell values from one sheet of an .xlsx workbook. Runs inside Spark tasks, once per file."""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# Quoted text, colours and escaped characters in a number format. Their letters are not date tokens.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

_LAST_COLUMN = 16_384

# Sheets with more cells than this are parsed a second time instead of cached in memory.
_MAX_CACHED_CELLS = 200_000

Row = tuple[int, list[str | None]]


class SheetNotFound(LookupError):
    """Raised when a valid workbook does not contain the requested sheet."""


def sheet_rows(content: bytes, sheet: str | None) -> list[Row]:
    """Return (row number, cell values from column A) pairs for `sheet`, or the first sheet if None."""
    iter_rows = _row_reader(content, sheet)
    return list(iter_rows())


def open_sheet(
    content: bytes, sheet: str | None
) -> tuple[list[str | None], Iterator[Row]]:
    """Return the headers (row 1) and an iterator over the other rows, for a sheet of any size.

    All cells are validated up front, then rows are yielded lazily. Duplicate row numbers are
    resolved by keeping the last occurrence.
    """
    iter_rows = _row_reader(content, sheet)
    headers = []
    cached_rows = []
    cell_count = 0
    max_row_number = 0
    last_index_by_row = {}
    for index, (row_number, values) in enumerate(iter_rows()):
        if row_number == 1:
            headers = values
        elif row_number <= max_row_number:
            last_index_by_row[row_number] = index
        max_row_number = max(max_row_number, row_number)
        cell_count += len(values) or 1
        if cell_count <= _MAX_CACHED_CELLS:
            cached_rows.append((row_number, values))
    rows = cached_rows if cell_count <= _MAX_CACHED_CELLS else iter_rows()
    return headers, (
        (row_number, values)
        for index, (row_number, values) in enumerate(rows)
        if row_number != 1 and last_index_by_row.get(row_number, index) == index
    )


def _row_reader(content: bytes, sheet: str | None) -> Callable[[], Iterator[Row]]:
    """Return a function that creates a new iterator over the sheet's rows on each call."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    parts = _parts(archive)
    matching_sheets = [
        s
        for s in workbook.iterfind("{*}sheets/{*}sheet")
        if sheet in (None, s.get("name"))
    ]
    if not matching_sheets:
        raise SheetNotFound(f"no sheet named {sheet}" if sheet else "no sheets")
    rel_id = next(
        value for key, value in matching_sheets[0].items() if key.endswith("}id")
    )

    shared_strings = [
        _extract_text(item)
        for item in _iter_elements(archive, parts.get("sharedStrings"), "si")
    ]
    date_styles = _date_styles(archive, parts.get("styles"))
    uses_1904_epoch = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def iter_rows() -> Iterator[Row]:
        row_number = 0
        for row in _iter_elements(archive, parts[rel_id], "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, column = {}, 0
            for cell in row:
                column = _column_number(cell.get("r", "")) or column + 1
                cells[column] = _parse_cell_value(
                    cell, shared_strings, date_styles, epoch
                )
            yield row_number, [cells.get(i + 1) for i in range(max(cells, default=0))]

    return iter_rows


def _parts(archive: zipfile.ZipFile) -> dict[str, str]:
    """Map relationship IDs and types (such as 'styles') to archive member paths."""
    parts = {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        member = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
            "/"
        )
        parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type"))] = member
    return parts


def _iter_elements(
    archive: zipfile.ZipFile, member: str | None, tag: str
) -> Iterator[Element]:
    """Yield elements matching `tag` without loading the whole XML tree into memory."""
    if member is None:
        return
    suffix, stack = "}" + tag, []
    with archive.open(member) as stream:
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                stack.append(element)
            elif stack.pop().tag.endswith(suffix):
                yield element
                if stack:
                    stack[-1].remove(element)


def _date_styles(archive: zipfile.ZipFile, member: str | None) -> set[str]:
    if member is None:
        return set()
    styles = ElementTree.fromstring(archive.read(member))
    format_ids = _DATE_FORMAT_IDS | {
        int(num_fmt.get("numFmtId"))
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dmyhs]",
            _FORMAT_LITERALS.sub("", num_fmt.get("formatCode")),
            re.IGNORECASE,
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in format_ids
    }


def _extract_text(item: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = item.findall(namespace + "t") or item.findall(f"{namespace}r/{namespace}t")
    return "".join(run.text or "" for run in runs)


def _parse_cell_value(
    cell: Element, shared_strings: list[str], date_styles: set[str], epoch: datetime
) -> str | None:
    namespace = cell.tag.removesuffix("c")
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find(namespace + "is")
        return None if item is None else _extract_text(item)
    raw_value = cell.findtext(namespace + "v")
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "n" and cell.get("s", "0") in date_styles:
        try:
            return (
                epoch + timedelta(seconds=round(float(raw_value) * 86400))
            ).isoformat(" ")
        except (OverflowError, ValueError):
            return raw_value
    return raw_value


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= _LAST_COLUMN:
        raise ValueError(f"{address} is not the address of a cell")
    return number
