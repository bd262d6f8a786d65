"""Small edge-case test dataset. All names, numbers and corrupted cells are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.config import DEFAULT_CONFIG
from panelcast.plans.tables import DEFAULT_TARGET as TARGET
from tests.support import (
    SHEET_HEADERS,
    RawXmlCell,
    day,
    make_seasonal_series,
    make_series_rows,
    build_workbook,
)

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_DATE = pa.date32()
_TIME = pa.timestamp("us")
_PANEL = {
    "obs_date": _DATE,
    "country": _TEXT,
    "sector": _TEXT,
    "mtco2_per_day": _DOUBLE,
}
_NODE = pa.struct(
    {
        "feature": _TEXT,
        "threshold": _DOUBLE,
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "node_value": _DOUBLE,
        "cover": _LONG,
    }
)
SCHEMAS = {
    "sheet_rows": {"file_id": _LONG, "row_no": _LONG}
    | dict.fromkeys(["country", "date_text", "sector", "mtco2_text"], _TEXT),
    "workbooks": {"file_id": _LONG, "file_bytes": pa.binary()},
    "csv_files": {"file_id": _LONG, "csv_text": _TEXT},
    "selected_countries": {"country": _TEXT},
    "daily_emissions": _PANEL,
    "emission_updates": {"update_id": _LONG, "published_at": _TIME} | _PANEL,
    "long_feed": {"update_id": _LONG, "published_at": _TIME} | _PANEL,
    "forecast_log": {
        "country": _TEXT,
        "model_name": _TEXT,
        "obs_date": _DATE,
        "horizon": pa.int32(),
    }
    | {"actual": _DOUBLE, "prediction": _DOUBLE},
    "forest_trees": {"tree_id": _LONG, "country": _TEXT, "nodes": pa.list_(_NODE)},
    "saved_views": {"view_id": _LONG, "country": _TEXT, "sectors": pa.list_(_TEXT)},
    "orders": {"o_orderkey": _LONG, "o_custkey": _LONG, "o_totalprice": _DOUBLE}
    | {"o_orderdate": _TIME, "o_orderpriority": _TEXT},
    "customer": {"c_custkey": _LONG, "c_nationkey": _LONG},
    "nation": {"n_nationkey": _LONG, "n_regionkey": _LONG},
    "region": {"r_regionkey": _LONG, "r_name": _TEXT},
}

# Names that differ only in case, padding or Unicode form, that need quoting, or that look like missing values.
NAMES = [
    TARGET,
    TARGET.lower(),
    f"{TARGET} ",
    "NA",
    'O\'Hara, "Free" & Co\\',
    "Île",
    "Île",
    "🌍" * 50,
]
TOO_LONG = "x" * 51
SECTORS = ["Power", "power", "Industry", " Waste"]
DATE_TEXTS = ["03/02/2024", "3/2/2024", " 2024-02-03 ", "29/02/2024", "2025-12-31"]
BAD_DATE_TEXTS = [
    "29/02/2025",
    "04/13/2024",
    "03/02/24",
    "2024-2-3",
    "2025-03",
    "\t3/2/2024",
    "٣/2/2024",
    "",
    None,
]
VALUE_TEXTS = ["1.5", "+1.50", " .5 ", "5.", "-1.5E-02", "0", "-0"]
BAD_VALUE_TEXTS = ["1d", "0,734", "NaN", "inf", "1e999", "0x1A", "１.５", ".", "", None]
NON_FINITE_VALUES = [None, float("nan"), float("inf")]


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    countries = [*NAMES, "Gappy", "Flat", "Zero", "Ninety", "Thirty", "Single"]
    tables = {
        "sheet_rows": _sheet_rows(rng),
        "workbooks": _workbooks(),
        "csv_files": _csv_files(),
        "selected_countries": [
            (name,)
            for name in [*countries[2:], TARGET, TARGET, TOO_LONG, "Without data"]
        ],
        "daily_emissions": _facts(rng),
        "emission_updates": _updates(rng),
        "forecast_log": _forecast_log(rng),
        "forest_trees": [
            (-i, name, random_tree(rng, i % 6))
            for i, name in enumerate([*countries, "Newcomer"] * 3)
        ],
        "saved_views": _views(),
        "orders": _orders(rng),
        "customer": [(1, 1), (2, 2), (3, None), (4, 3)],
        "nation": [(1, 1), (2, 2), (3, 9)],
        "region": [(1, "NORTH"), (2, "SOUTH"), (3, "UNUSED")],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"long_feed": _updates(rng)}


def random_tree(rng: random.Random, max_depth: int) -> list[dict]:
    """Build a valid random tree in depth-first order, with thresholds near the synthetic series' values."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        node = dict.fromkeys(_NODE.names) | {
            "node_value": rng.uniform(7, 11),
            "cover": rng.randint(1, 9),
        }
        nodes.append(node)
        if remaining_depth and (not node_index or rng.random() < 0.8):
            feature = rng.choice(DEFAULT_CONFIG.features)
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            thresholds = {
                "day_of_week": rng.randint(0, 5),
                "month_no": rng.randint(1, 6),
                "roll_std_7": rng.random(),
            }
            cover = nodes[left]["cover"] + nodes[right]["cover"]
            value = (
                sum(
                    nodes[child]["node_value"] * nodes[child]["cover"]
                    for child in (left, right)
                )
                / cover
            )
            node.update(
                feature=feature, threshold=thresholds.get(feature, rng.uniform(8, 11))
            )
            node.update(left_node=left, right_node=right, node_value=value, cover=cover)
        return node_index

    build_subtree(max_depth)
    return nodes


def _facts(rng: random.Random) -> list[tuple]:
    rows = [
        row
        for row in make_series_rows(
            TARGET, make_seasonal_series(420, seed=1), first_day=-20
        )
        if rng.random() > 0.05
    ]
    rows += [
        row
        for row in make_series_rows(
            TARGET, make_seasonal_series(300, 2, level=0.5), "Industry"
        )
        if rng.random() > 0.2
    ]
    for i, name in enumerate(NAMES[1:]):
        rows += make_series_rows(
            name, make_seasonal_series(35 + 12 * i, seed=i), SECTORS[i % len(SECTORS)]
        )
    rows += make_series_rows(
        "Gappy", make_seasonal_series(40, seed=3)
    ) + make_series_rows("Gappy", -make_seasonal_series(30, seed=4), first_day=740)
    rows += (
        make_series_rows("Flat", [0.1] * 100)
        + make_series_rows("Flat twin", [0.1] * 100)
        + make_series_rows("Zero", [0] * 95)
    )
    rows += make_series_rows(
        "Ninety", make_seasonal_series(90, seed=5)
    ) + make_series_rows("Eighty-nine", make_seasonal_series(89, seed=5))
    rows += make_series_rows("Two points", [1]) + make_series_rows(
        "Two points", [33], first_day=128
    )
    return (
        rows
        + make_series_rows("Thirty", make_seasonal_series(30, seed=6))
        + make_series_rows("Single", [2.5], "Shipping", first_day=-400)
    )


def _sheet_rows(rng: random.Random) -> list[tuple]:
    def sample_cell(valid_values: list, invalid_values: list):
        return rng.choice(invalid_values if rng.random() < 0.15 else valid_values)

    rows = [
        (
            sample_cell(NAMES, [TOO_LONG, "Unlisted", "", None]),
            sample_cell(DATE_TEXTS, BAD_DATE_TEXTS),
            sample_cell(SECTORS, [TOO_LONG, "", None]),
            sample_cell(VALUE_TEXTS, BAD_VALUE_TEXTS),
        )
        for _ in range(600)
    ]
    rows += [(TARGET, "1/1/2024", "Power", str(i)) for i in range(450)]
    for name in (TARGET, NAMES[4]):
        rows += [
            (name, f"{day(offset):%d/%m/%Y}", "Power", str(v))
            for offset, v in enumerate(make_seasonal_series(120, 8))
        ]
    rows += [("Flat", day(offset).isoformat(), "Power", "0.1") for offset in range(90)]
    rng.shuffle(rows)
    return [(i % 5 - 2, i // 5 + 2, *row) for i, row in enumerate(rows)]


def _workbooks() -> list[tuple]:
    history = [
        [TARGET, f"{obs_date:%d/%m/%Y}", sector, v]
        for obs_date, _, sector, v in make_series_rows(
            TARGET, make_seasonal_series(80, 9)
        )
    ]
    edge_case_rows = [[name, 43830, "Power", "2.5"] for name in [*NAMES, TOO_LONG]]
    invalid_rows = [
        [TARGET, 43831, "Power", RawXmlCell('t="e"><v>#N/A</v>')],
        [],
        ["Note: provisional"],
        [None, "Exported today"],
    ]
    return [
        (9, build_workbook([SHEET_HEADERS, *history])),
        (
            10,
            build_workbook(
                [SHEET_HEADERS, *edge_case_rows, *invalid_rows],
                shared=False,
                is_1904=True,
            ),
        ),
        (-1, build_workbook([SHEET_HEADERS])),
        (11, build_workbook([SHEET_HEADERS, *history])[:300]),
        (12, build_workbook([SHEET_HEADERS, *history], sheet="other")),
        (13, build_workbook([SHEET_HEADERS[:3], *history])),
        (14, b""),
    ]


def _csv_files() -> list[tuple]:
    header = "date,country,sector,mtco2_per_day"
    lines = [
        '2024-01-01,"O\'Hara, ""Free"" & Co\\",Power,1.5',
        "2024-01-01,NA,Power,oops",
        "2024-01-01,NA,Power,2",
        "",
        " 2024-01-02 , NA ,#Power, 3 ",
        '"2024-01-03","NA","Power","4"',
        '2024-01-04,"",Power,5',
        '2024-01-04,"""",Power,5',
        "03/01/2024,NA,Power,6",
        "2024-02-30,NA,Power,7",
        '2024-01-05,stray"quote,Power,8',
        '2024-01-05,"unclosed,Power,9',
        '2024-01-05,"closed"early,Power,9',
        "2024-01-06,NA,Power",
        "2024-01-06,NA,Power,1,extra",
        ",,,",
        " ",
        f"2024-01-07,{TOO_LONG},Power,1",
        '2024-01-08,NA,"' + 'long "" note, ' * 3000 + '",1',
        header,
    ]
    return [
        (10, "\n".join([header, *lines])),
        (
            9,
            "\r\n".join(
                [
                    'DATE, Country ,"sector",mtco2_per_day ',
                    "",
                    "2024-01-03,NA,Power,-4",
                    "",
                ]
            ),
        ),
        (-3, "day,area,activity,kt\n2024-01-03,NA,Power,99\n"),
        (-2, f"\n{header}\n2024-01-03,NA,Power,98\n"),
        (11, header),
        (12, ""),
    ]


def _updates(rng: random.Random) -> list[tuple]:
    def make_update(update_id: int) -> tuple:
        month_start = datetime.datetime(2025, rng.choice([1, 2, 4]), 1)
        published_at = month_start + datetime.timedelta(microseconds=rng.randint(-1, 1))
        obs_date = rng.choice(
            [day(rng.randint(-25, 60)), day(rng.randint(395, 405)), day(400)]
        )
        row = [
            obs_date,
            rng.choice([TARGET, TARGET, *NAMES, "Gappy", "Newcomer"]),
            rng.choice(SECTORS),
            rng.uniform(-1, 9),
        ]
        if rng.random() < 0.2:
            field_index = rng.randrange(4)
            row[field_index] = rng.choice(
                [[None], [None, "", TOO_LONG], [None, "", TOO_LONG], NON_FINITE_VALUES][
                    field_index
                ]
            )
        return update_id, published_at, *row

    rows = [make_update(i - 100) for i in range(400)]
    rows.append((1000, datetime.datetime(2025, 2, 2), day(3), "Flat", "Power", 0.1))
    rows.append((1001, datetime.datetime(2025, 9, 9), None, None, None, None))
    return rows + rows[::7]


def _forecast_log(rng: random.Random) -> list[tuple]:
    rows = []
    for model in (
        "ARIMA",
        "RandomForest",
        "GradientBoosting",
        "RegularizedBoosting",
        "Another",
    ):
        for offset in range(0 if model == "ARIMA" else 1, 16):
            horizon = offset + 1 if model == "ARIMA" else 1
            actual = float(offset % 5)
            for name in NAMES:
                prediction = (
                    rng.choice([*NON_FINITE_VALUES, 0.0])
                    if rng.random() < 0.15
                    else actual + rng.gauss(0, 1)
                )
                rows.append((name, model, day(offset), horizon, actual, prediction))
            rows.append(
                (
                    "Flat",
                    model,
                    day(offset),
                    horizon,
                    0.1,
                    0.2 if model == "ARIMA" else 0.1,
                )
            )
            rows.append(("Unscored", model, day(offset), horizon, actual, None))
        rows.append(("Single", model, day(0), 40, 0.0, 1.0))
        rows.append(("Single", model, day(1), 41, float("nan"), 1.0))
    return rows + rows[::9]


def _views() -> list[tuple]:
    sector_filters = [
        None,
        [],
        [None],
        ["Power"],
        ["Industry", None, "Power", "Power"],
        ["POWER"],
        ["power", " Waste"],
    ]
    views = [
        (country, sectors)
        for country in [None, "Unknown", "Zero", *NAMES]
        for sectors in sector_filters
    ]
    return [
        (view_id, *view) for view_id, view in enumerate(views + [(TARGET, None)] * 40)
    ]


def _orders(rng: random.Random) -> list[tuple]:
    order_date = datetime.datetime(2024, 1, 1)
    customer_keys = [1, 1, 1, 3, 4, 5, None]
    prices = [10.25, 7.126, *NON_FINITE_VALUES]
    rows = [
        (rng.choice(customer_keys), rng.choice(prices), order_date, "LOW")
        for _ in range(60)
    ]
    rows += [
        (2, 0.15, order_date, "LOW"),
        (2, 0.2, order_date, "LOW"),
        (2, 9.0, None, "LOW"),
        (2, 9.0, order_date, None),
    ]
    return [(order_key, *row) for order_key, row in enumerate(rows)]
