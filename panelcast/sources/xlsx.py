"""Extract the raw cell values of named columns from an XLSX file. Type casting is left to Spark."""

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree


class InvalidWorkbookError(Exception):
    """The file is a workbook, but does not contain the expected sheet or headers."""


def read_columns(
    content: bytes, sheet_name: str, headers: Sequence[str]
) -> tuple[list[tuple], bool]:
    """Return the rows with a cell under any of ``headers``, and whether the workbook uses the 1904 date system.

    Each row is a tuple of its row number, whether the first selected cell is numeric, and each selected cell's text.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook = ElementTree.fromstring(package.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(package.read("xl/_rels/workbook.xml.rels"))
        sheet = next(
            (
                entry
                for entry in workbook.iterfind("{*}sheets/*")
                if entry.get("name") == sheet_name
            ),
            None,
        )
        if sheet is None:
            raise InvalidWorkbookError(f"no sheet {sheet_name!r}")
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        part_paths = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[
                1:
            ]
            for rel in rels
        }
        shared_strings = [
            _rich_text(item)
            for rel in rels
            if rel.get("Type").endswith("/sharedStrings")
            for item in ElementTree.fromstring(package.read(part_paths[rel.get("Id")]))
        ]
        with package.open(part_paths[rel_id]) as xml:
            rows = _select_columns_by_header(
                _iter_sheet_rows(xml, shared_strings), headers
            )
    return rows, any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )


def _select_columns_by_header(
    rows: Iterator[tuple[int, dict]], headers: Sequence[str]
) -> list[tuple]:
    header_row_no, header_row = next(rows, (1, {}))
    if header_row_no != 1:
        raise InvalidWorkbookError("no headers in row 1")
    column_by_header = {
        text: column for column, (text, _) in reversed(header_row.items())
    }
    if missing := [header for header in headers if header not in column_by_header]:
        raise InvalidWorkbookError(f"no column {missing[0]!r}")
    columns = [column_by_header[header] for header in headers]
    empty_cell = (None, False)
    return [
        (
            row_no,
            cells.get(columns[0], empty_cell)[1],
            *[cells.get(column, empty_cell)[0] for column in columns],
        )
        for row_no, cells in rows
        if not cells.keys().isdisjoint(columns)
    ]


def _iter_sheet_rows(xml, shared_strings: list[str]) -> Iterator[tuple[int, dict]]:
    """Yield non-empty rows as (row number, {column number: (text, is numeric)}). Error cells have ``None`` text."""
    row_no, column_numbers = 0, {}
    for _, row in ElementTree.iterparse(xml):
        if not row.tag.endswith("}row"):
            continue
        row_no = int(row.get("r", row_no + 1))
        namespace = row.tag[:-3]
        cells, column = {}, 0
        for cell in row.findall(namespace + "c"):
            letters, cell_type = cell.get("r", "").rstrip("0123456789"), cell.get(
                "t", "n"
            )
            if letters not in column_numbers:
                column_numbers[letters] = sum(
                    (ord(letter) - 64) * 26**i for i, letter in enumerate(letters[::-1])
                )
            column = column_numbers[letters] or column + 1
            text = (
                _rich_text(cell.find(namespace + "is"))
                if cell_type == "inlineStr"
                else cell.findtext(namespace + "v")
            )
            text = shared_strings[int(text)] if text and cell_type == "s" else text
            if text:
                cells[column] = (_cell_display_text(text, cell_type), cell_type == "n")
        row.clear()
        if cells:
            yield row_no, cells


def _cell_display_text(text: str, cell_type: str) -> str | None:
    if cell_type == "b":
        return "FALSE" if text == "0" else "TRUE"
    if cell_type == "d":
        return text.partition("T")[0]
    return None if cell_type == "e" else text


def _rich_text(item: ElementTree.Element | None) -> str:
    """Return the text of a string item, including rich text runs but excluding phonetic hints."""
    if item is None or item.tag.endswith("}rPh"):
        return ""
    return (
        (item.text or "") if item.tag.endswith("}t") else "".join(map(_rich_text, item))
    )
