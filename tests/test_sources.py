"""Tests for readers and writers. All file contents, including corrupt files, are synthetic."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from panelcast import EMISSIONS
from panelcast.plans import ingest, ingest_sql
from panelcast.sources import workbooks
from panelcast.sources.archive import extract_file_number, unpack_files
from panelcast.sources.csv_extracts import CsvExtracts
from panelcast.sources.database import DatabaseTable, embedded_url, maintenance_url
from panelcast.sources.fact_table import FactTable
from panelcast.sources.keyed_table import KeyedTable
from tests import brute_force
from tests.awkward_tables import NAMES, TOO_LONG
from tests.support import (
    SHEET_HEADERS,
    RawXmlCell,
    assert_matches_sql,
    assert_same_rows,
    day,
    get_part_file_mtimes,
    build_xlsx_package,
    make_panel_df,
    make_series_rows,
    sql,
    collect_tuples,
    build_workbook,
)


def scan(spark, directory, files: dict[str, bytes]):
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return workbooks.read_workbooks(spark, str(directory))


def collect_sheet_rows(decoded_df) -> list[tuple]:
    return sorted(
        collect_tuples(
            workbooks.sheet_rows(decoded_df).select("row_no", *EMISSIONS.columns)
        )
    )


@pytest.mark.parametrize(("shared", "is_1904"), [(True, False), (False, True)])
def test_parses_workbook_cell_types(spark, tmp_path, shared, is_1904):
    rich_text_cell = RawXmlCell(
        't="inlineStr"><is><r><t>Po</t></r><r><rPr/><t>wer</t></r><rPh><t>hint</t></rPh></is>'
    )
    sheet = [
        ["MtCO2 per day", "note", "sector", "date", "country", "country"],
        [1.5, "ignored", "Power", 43830.5 if is_1904 else 45292.5, " A & B ", "second"],
        [" 2E-1 ", None, rich_text_cell, "2/1/2024", 7],
        [],
        [None, "only a note", "", None, None],
        [RawXmlCell('t="e"><v>#N/A</v>'), None, None, "45292"],
        [
            RawXmlCell('t="b"><v>1</v>'),
            None,
            RawXmlCell('t="str"><f>A1</f><v>x</v>'),
            RawXmlCell('t="d"><v>2024-01-03T00:00:00</v>'),
        ],
    ]
    assert collect_sheet_rows(
        scan(
            spark,
            tmp_path,
            {"a.xlsx": build_workbook(sheet, shared=shared, is_1904=is_1904)},
        )
    ) == [
        (2, day(0), " A & B ", "Power", 1.5),
        (3, day(1), "7", "Power", 0.2),
        (6, None, None, None, None),
        (7, day(2), None, "x", None),
    ]


def test_workbook_scan_matches_reference_xml_parser(spark, sample_dir):
    files = sql(sample_dir, "SELECT file_id, file_bytes FROM workbooks").fetchall()
    expected = [
        (file_id, *row)
        for file_id, content in files
        for row in brute_force.workbook_rows(content)
    ]
    assert_same_rows(
        collect_tuples(ingest.workbook_scan(spark, sample_dir)), expected, tolerance=0
    )


def test_reads_workbook_without_cell_references(spark, tmp_path):
    def build_row_xml(*texts: str) -> str:
        return (
            "<row>"
            + "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)
            + "</row>"
        )

    content = build_xlsx_package(
        build_row_xml(*SHEET_HEADERS)
        + "<row/>"
        + build_row_xml("A", "2024-01-01", "x", "1")
    )
    assert collect_sheet_rows(scan(spark, tmp_path, {"a.XLSX": content})) == [
        (3, day(0), "A", "x", 1.0)
    ]


def test_invalid_workbooks_are_reported_and_skipped(spark, tmp_path):
    sheet = [SHEET_HEADERS, ["A", 45292, "x", 1]]
    files = {
        "export_1.xlsx": build_workbook(sheet)[:200],
        "export_2.xlsx": build_workbook(sheet, sheet="Datas"),
        "export_3.xlsx": build_workbook([SHEET_HEADERS[1:]]),
        "export_4.xlsx": build_workbook([*sheet, [RawXmlCell("><broken>")]]),
        "export_5.xlsx": build_workbook([[], *sheet]),
        "notes.txt": b"not a workbook",
    }
    decoded_df = scan(spark, tmp_path, files)
    skip_reasons = {
        row.file_id: row.skip_reason.split(":")[0]
        for row in workbooks.skipped_files(decoded_df).collect()
    }
    assert skip_reasons.pop(5) == "no headers in row 1"
    assert skip_reasons == {
        1: "unreadable",
        2: "no sheet 'datas'",
        3: "no column 'country'",
        4: "unreadable",
    }
    assert collect_sheet_rows(decoded_df) == []


def test_extracts_file_number_from_end_of_filename(spark):
    expected = {
        "a/export_017.xlsx": 17,
        "a/export-3.csv": 3,
        "a/-3.csv": -3,
        "2024.d/export.csv": None,
    }
    paths_df = spark.createDataFrame([(path,) for path in expected], "path string")
    assert (
        dict(collect_tuples(paths_df.select("path", extract_file_number("path"))))
        == expected
    )


def test_unpack_files_handles_special_characters_in_path(spark, tmp_path):
    output_dir = tmp_path / "Île 100%"
    unpack_files(
        spark.createDataFrame([(-1, "é\r\n")], "file_id bigint, text string"),
        "text",
        str(output_dir),
        "csv",
    )
    assert (output_dir / "-1.csv").read_bytes() == "é\r\n".encode()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (ingest.csv_scan, ingest_sql.CSV_SCAN),
        (ingest.csv_to_fact_table, ingest_sql.CSV_TO_FACT_TABLE),
    ],
    ids=["scan", "load"],
)
def test_line_numbers_are_preserved_across_input_splits(
    spark, setting, tiny_dir, query, statement
):
    setting("spark.sql.files.maxPartitionBytes", 700)
    setting("spark.sql.files.openCostInBytes", 0)
    assert_matches_sql(query(spark, tiny_dir), tiny_dir, statement)


def test_csv_lines_with_special_characters_are_parsed_independently(spark, tmp_path):
    rng, characters = random.Random(0), [
        "\uffff",
        "\ufeff",
        "\0",
        "\x85",
        "\u2028",
        *'"",\\#\' \taé',
    ]
    lines = ["date,country,sector,mtco2_per_day"]
    expected = []
    for i in range(600):
        row = (
            day(i),
            *("".join(rng.choices(characters, k=rng.randint(1, 4))) for _ in "12"),
            float(i),
        )
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(row)
        malformed_suffix = rng.choice(["", "", "", ",", '"'])
        lines.append(buffer.getvalue() + malformed_suffix)
        expected.append(
            (i + 2, bool(malformed_suffix), *([None] * 4 if malformed_suffix else row))
        )
    (tmp_path / "1.csv").write_text("\n".join(lines))
    records_df = (
        CsvExtracts(spark, str(tmp_path))
        .records()
        .select("line_no", "is_malformed", *EMISSIONS.columns)
    )
    assert sorted(collect_tuples(records_df)) == expected


def test_typed_sheet_rows_accepts_original_sheet_headers(spark, tmp_path):
    headers = ["FILE_ID", "row_no", " Country ", "date", "Sector", "MtCO2 per day"]
    spark.createDataFrame([(1, 2, "A", "2/1/2024", "x", "5.")], headers).write.parquet(
        f"{tmp_path}/sheet_rows.parquet"
    )
    assert collect_tuples(ingest.typed_sheet_rows(spark, str(tmp_path))) == [
        (1, 2, day(1), "A", "x", 5.0)
    ]


@pytest.fixture(params=["catalog", "database"])
def fact_table(request, spark, tmp_path):
    return (
        FactTable(f"db_{tmp_path.name}")
        if request.param == "catalog"
        else DatabaseTable(embedded_url(spark))
    )


def test_replace_overwrites_table_and_preserves_names(spark, fact_table):
    fact_table.replace(
        make_panel_df(spark, make_series_rows("Old", [1, 2], first_day=-900))
    )
    rows = [
        row
        for name in [*NAMES, ""]
        for row in make_series_rows(name, [0.1, -1e-300, 1e300], first_day=364)
    ]
    for _ in range(2):
        fact_table.replace(make_panel_df(spark, rows))
        assert sorted(collect_tuples(fact_table.read(spark))) == sorted(rows)


def test_database_rejects_duplicate_keys(spark):
    table = DatabaseTable(embedded_url(spark))
    assert table.replace(make_panel_df(spark, make_series_rows("A", [1, 2]))) == {
        "n_rows": 2,
        "n_entities": 1,
    }
    stored_df = spark.read.jdbc(table.url, table.name)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        spark.createDataFrame(stored_df.collect(), stored_df.schema).write.jdbc(
            table.url, table.name, "append"
        )


def test_replace_reloads_when_task_retry_duplicates_rows(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(*args):
        monkeypatch.undo()
        original_jdbc(*args)
        original_jdbc(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    table = DatabaseTable(embedded_url(spark))
    rows = make_series_rows("A", [1, 2])
    table.replace(make_panel_df(spark, rows))
    assert sorted(collect_tuples(table.read(spark))) == rows


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        (
            "jdbc:postgresql://co2:5432/co2?ssl=true",
            ("jdbc:postgresql://co2:5432/postgres?ssl=true", "co2"),
        ),
        (
            "jdbc:sqlserver://host;databaseName=co2;a=b",
            ("jdbc:sqlserver://host;databaseName=master;a=b", "co2"),
        ),
        ("jdbc:sqlserver://host", None),
        ("jdbc:derby:co2", None),
    ],
)
def test_derives_maintenance_url(url, expected):
    # The hostnames are placeholders; no connection is opened.
    assert maintenance_url(url) == expected


def test_reads_series_from_specified_database(spark, awkward_dir):
    table = DatabaseTable(embedded_url(spark))
    rows = [
        (day(0), NAMES[4], "x", 1.0),
        (day(2), NAMES[4], "x", 3.0),
        (day(0), "Not selected", "x", 1.0),
    ]
    table.replace(make_panel_df(spark, rows))
    series_df = ingest.database_series_read(spark, awkward_dir, table.url)
    assert sorted(collect_tuples(series_df)) == [
        (NAMES[4], day(offset), offset + 1.0) for offset in range(3)
    ]


@pytest.mark.parametrize(
    ("dialect", "name_type"),
    [
        ("sqlserver", "NVARCHAR(100) COLLATE Latin1_General_100_BIN2"),
        ("mysql", "VARCHAR(50) CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"),
        ("mariadb", "VARCHAR(50) CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"),
        ("postgresql", 'VARCHAR(50) COLLATE "C"'),
        ("derby", "VARCHAR(100)"),
    ],
)
def test_name_columns_use_binary_collation(dialect, name_type):
    ddl = DatabaseTable(f"jdbc:{dialect}:unused").create_statement()
    assert f"country {name_type} NOT NULL, sector {name_type} NOT NULL" in ddl


@pytest.mark.parametrize("is_own_table", [True, False])
def test_name_filter_is_pushed_down_without_sql_interpolation(
    spark, monkeypatch, is_own_table
):
    table = DatabaseTable(embedded_url(spark), max_connections=2)
    queries = []
    original_totals_query = DatabaseTable.totals_query
    panel_df = make_panel_df(
        spark,
        [
            row
            for name in NAMES
            for sector in "xy"
            for row in make_series_rows(name, [1, 2, 3], sector)
        ],
    )
    if is_own_table:
        table.replace(panel_df)
    else:
        column_types = "obs_date VARCHAR(10), country VARCHAR(100), sector VARCHAR(100)"
        writer = panel_df.withColumn("obs_date", F.col("obs_date").cast("string")).write
        writer.option("createTableColumnTypes", column_types).jdbc(
            f"{table.url};create=true", table.name
        )
        for column in EMISSIONS.columns:
            table._execute(spark, f'RENAME COLUMN {table.name}."{column}" TO {column}')
    monkeypatch.setattr(
        DatabaseTable,
        "totals_query",
        lambda *args: queries.append(original_totals_query(*args)) or queries[-1],
    )

    # The last name simulates a SQL injection attempt.
    names = [NAMES[0], NAMES[4], NAMES[4], TOO_LONG, "x') OR ('a' = 'a"]
    totals_df = table.read_daily_totals(
        spark.createDataFrame([(name,) for name in names], "country string")
    )
    assert sorted(collect_tuples(totals_df)) == [
        (name, day(offset), 2.0 * offset + 2)
        for name in names[:2]
        for offset in range(3)
    ]
    assert len(queries) == 2
    for query in queries:
        assert (
            "country IN (SELECT" in query
            and "Hara" not in query
            and ("SUM(" in query) == is_own_table
        )


def open_table(spark, table_dir, conflict_resolver=None) -> KeyedTable:
    return KeyedTable(
        spark,
        str(table_dir),
        EMISSIONS.schema,
        EMISSIONS.key,
        "obs_date",
        conflict_resolver,
    )


def test_upsert_writes_only_incoming_rows_and_compaction_preserves_data(
    spark, tmp_path
):
    rows = [row for name in NAMES for row in make_series_rows(name, range(60))]
    open_table(spark, tmp_path).create_if_absent(make_panel_df(spark, rows))
    initial_mtimes = get_part_file_mtimes(tmp_path)

    table = open_table(spark, tmp_path)
    revised_row = (*rows[0][:3], -1.0)
    for row in ((*rows[0][:3], 99.0), revised_row):
        table.upsert(make_panel_df(spark, [row]))
    assert sorted(collect_tuples(table.read())) == sorted([revised_row, *rows[1:]])
    assert (
        initial_mtimes.items() <= get_part_file_mtimes(tmp_path).items()
        and spark.read.parquet(f"{tmp_path}/delivery-*").count() == 2
    )

    superseded_dirs = table.compact()
    assert sorted(collect_tuples(table.read())) == sorted([revised_row, *rows[1:]])
    assert len(superseded_dirs) == 3 and not any(
        old_dir in path
        for old_dir in superseded_dirs
        for path in table.read().inputFiles()
    )
    assert table.compact() == []
    table.upsert(make_panel_df(spark, rows[:1]))
    assert sorted(collect_tuples(table.read())) == sorted(rows)


def test_key_conflict_resolution_includes_existing_row(spark, tmp_path):
    def keep_max_value(candidates_df):
        return candidates_df.groupBy(EMISSIONS.key).agg(
            F.max("mtco2_per_day").alias("mtco2_per_day")
        )

    table = open_table(spark, tmp_path, keep_max_value)
    table.upsert(
        make_panel_df(spark, make_series_rows("A", [5, 5]) + make_series_rows("A", [1]))
    )
    table.compact()
    table.upsert(
        make_panel_df(
            spark, make_series_rows("A", [4, 6, 1]) + make_series_rows("A", [0, 7, 2])
        )
    )
    assert sorted(collect_tuples(table.read())) == make_series_rows("A", [5, 7, 2])


def test_ignores_uncommitted_upserts_and_compactions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.upsert(make_panel_df(spark, make_series_rows("A", [1, 2])))
    for uncommitted_dir in ("delivery-2-stopped", "base-1-stopped"):
        (tmp_path / uncommitted_dir).mkdir()
        (tmp_path / uncommitted_dir / "part-0.parquet").write_bytes(b"cut off")
    assert sorted(collect_tuples(table.read())) == make_series_rows("A", [1, 2])
    table.upsert(make_panel_df(spark, make_series_rows("A", [9])))
    assert sorted(
        collect_tuples(open_table(spark, tmp_path).read())
    ) == make_series_rows("A", [9, 2])
