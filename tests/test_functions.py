import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.numeric import round_half_away, round_half_even, stable_sum
from panelcast.functions.parsing import (
    parse_date,
    parse_iso_date,
    parse_number,
    serial_to_date,
)
from tests.support import date, collect_tuples


def assert_column_mapping(spark, column_fn, data_type: str, expected: dict) -> None:
    df = spark.createDataFrame([(cell,) for cell in expected], f"cell {data_type}")
    assert dict(collect_tuples(df.select("cell", column_fn(F.col("cell"))))) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_date_parsing_is_day_first_and_strict(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid = dict.fromkeys(
        ["03/02/2024", "3/2/2024", "  2024-02-03 "], date("2024-02-03")
    )
    invalid = [
        "31/02/2025",
        "04/13/2024",
        "0/1/2024",
        "03/02/24",
        "003/2/2024",
        "2024-2-3",
        "2025-03",
        "2024-02-03T10:00",
    ]
    invalid += [
        "3/2/2024\n",
        "\t3/2/2024",
        "٣/2/2024",
        "1/1/0000",
        "0000-01-01",
        "today",
        "",
        None,
    ]
    assert_column_mapping(
        spark,
        parse_date,
        "string",
        valid | {"1/1/0001": date("0001-01-01")} | dict.fromkeys(invalid),
    )
    assert_column_mapping(
        spark,
        parse_iso_date,
        "string",
        {" 2024-02-29": date("2024-02-29"), "29/02/2024": None},
    )


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        ".5": 0.5,
        "5.": 5.0,
        " +1.50 ": 1.5,
        "-1.5E-02": -0.015,
        "1e-999": 0.0,
        "007": 7.0,
    }
    invalid = [
        "1d",
        "2.5f",
        "0,734",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "0x1p3",
        "１.５",
        ".",
        "1e",
        "1 2",
        "1\n",
        "",
        None,
    ]
    assert_column_mapping(
        spark,
        parse_number,
        "string",
        valid | dict.fromkeys([*invalid, "9" * 100_000 + "x"]),
    )


def test_serial_to_date_supports_1900_and_1904_date_systems(spark):
    expected_1900 = {
        45292.75: date("2024-01-01"),
        59.0: date("1900-02-28"),
        61.0: date("1900-03-01"),
    }
    expected_1900 |= {2958465.0: date("9999-12-31")} | dict.fromkeys(
        [60.0, 0.0, -1.0, 2958466.0, 1e300]
    )
    expected_1904 = {43830.0: date("2024-01-01"), 0.0: date("1904-01-01"), -1.0: None}
    assert_column_mapping(
        spark,
        lambda serial: serial_to_date(serial, F.lit(False)),
        "double",
        expected_1900,
    )
    assert_column_mapping(
        spark,
        lambda serial: serial_to_date(serial, F.lit(True)),
        "double",
        expected_1904,
    )


def test_rounding(spark):
    expected_half_away = {0.25: 0.3, -0.25: -0.3, 0.24: 0.2, 1e300: 1e300, None: None}
    assert_column_mapping(
        spark, lambda value: round_half_away(value, 1), "double", expected_half_away
    )
    assert_column_mapping(
        spark,
        lambda value: round_half_away(value, 2),
        "decimal(9, 3)",
        {Decimal("1.005"): 1.01},
    )
    assert_column_mapping(
        spark,
        lambda value: round_half_even(value, 1),
        "double",
        {0.25: 0.2, 0.75: 0.8, None: None},
    )


def test_stable_sum_is_correctly_rounded_regardless_of_row_order(spark):
    rng = np.random.default_rng(1)
    values = rng.choice([-1, 1], (50, 40)) * 10 ** rng.uniform(-4, 5, (50, 40))
    df = spark.createDataFrame(
        [(i, float(v)) for i, group in enumerate(values) for v in group],
        "i int, v double",
    )
    for shuffled in (df.repartition(7), df.orderBy("v")):
        assert dict(collect_tuples(shuffled.groupBy("i").agg(stable_sum("v")))) == dict(
            enumerate(map(math.fsum, values))
        )
