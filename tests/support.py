"""Helpers to build small inputs and compare results."""

import contextlib
import datetime
import io
import math
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import numpy as np

from panelcast import EMISSIONS

START_DATE = datetime.date(2024, 1, 1)


def day(offset: int) -> datetime.date:
    return START_DATE + datetime.timedelta(int(offset))


def date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_panel_df(spark, rows):
    return spark.createDataFrame(rows, EMISSIONS.schema)


def make_series_rows(
    country: str, values, sector: str = "Power", first_day: int = 0
) -> list[tuple]:
    return [
        (day(first_day + offset), country, sector, float(value))
        for offset, value in enumerate(values)
    ]


def make_seasonal_series(n_days: int, seed: int, level: float = 10.0) -> np.ndarray:
    """Generate synthetic daily values with a weekend dip, yearly seasonality and noise."""
    days = np.arange(n_days)
    seasonality = 1 - 0.2 * (days % 7 >= 5) + 0.05 * np.cos(2 * np.pi * days / 365)
    return level * (seasonality + np.random.default_rng(seed).normal(0, 0.01, n_days))


def collect_tuples(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_query_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(statement)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, with a relative and absolute ``tolerance`` on floats."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(cell)
            for cell in row
            if cell is not None and not isinstance(cell, float)
        ]
        return (
            exact_values,
            [cell is None for cell in row],
            [cell for cell in row if isinstance(cell, float)],
        )

    def values_match(a, b) -> bool:
        if not (isinstance(a, float) and isinstance(b, float)):
            return a == b
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, data_dir: str, statement: str) -> None:
    expected = sql(data_dir, statement)
    assert df.columns == expected.columns, f"{df.columns} instead of {expected.columns}"
    assert_same_rows(collect_tuples(df), expected.fetchall())


def read_csv_lines(directory) -> list[str]:
    """Return the header of a CSV output directory, followed by the data lines of its part files in order."""
    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(directory).glob("part-*.csv"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def get_part_file_mtimes(directory) -> dict[str, int]:
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*")
    }


class RawXmlCell(str):
    """A worksheet cell specified as the raw XML that follows its cell reference attribute."""


SHEET_HEADERS = ["country", "date", "sector", "MtCO2 per day"]
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(
    rows: list[list], sheet: str = "datas", shared: bool = True, is_1904: bool = False
) -> bytes:
    """Build a minimal XLSX file with a cover sheet first, omitting None cells and empty rows."""
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawXmlCell):
            return value
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return (
            f't="s"><v>{len(shared_strings) - 1}</v>'
            if shared
            else f't="inlineStr"><is><t>{escape(value)}</t></is>'
        )

    def render_row(row_number: int, values: list) -> str:
        cells = (
            f'<c r="{chr(65 + i)}{row_number}" {render_cell(v)}</c>'
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    sheet_data = "".join(
        render_row(row_number, values)
        for row_number, values in enumerate(rows, 1)
        if values
    )
    return build_xlsx_package(sheet_data, "".join(shared_strings), sheet, is_1904)


def build_xlsx_package(
    sheet_data: str,
    shared_strings: str = "",
    sheet: str = "datas",
    is_1904: bool = False,
) -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(is_1904)}"/>'
        f'<sheets><sheet name="cover" r:id="a"/><sheet name="{sheet}" r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
