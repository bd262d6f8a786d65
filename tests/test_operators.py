"""Tests for relational operators on small inputs with hand-computed results."""

from decimal import Decimal

import pytest

from panelcast import ForecastConfig, PanelSpec
from panelcast.operators import analytics, cleaning, evaluation, series
from panelcast.operators.features import build_feature_table, next_day_features
from panelcast.operators.suite import build_standard_analyses
from panelcast.plans.series import feature_table_build
from tests.support import (
    assert_same_rows,
    date,
    day,
    make_panel_df,
    make_series_rows,
    collect_tuples,
)

SALES_SPEC = PanelSpec(date="sold_on", entity="shop", category="aisle", value="revenue")


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        ("2021-12-31", "A'", "x", "10.4"),
        ("2021-12-31", "A'", "y", "4.0"),
        ("2022-01-01", "A'", "x", "20.5"),
        ("2022-01-03", "A'", "x", "6.0"),
        ("2024-01-01", "A'", "y", "9.1"),
        ("2021-12-31", "B", "x", "0.4"),
        ("2022-01-01", "B", "x", "49.6"),
        ("2022-01-01", "C", "z", "25.0"),
    ]
    typed_rows = [
        (date(sold_on), shop, aisle, Decimal(revenue))
        for sold_on, shop, aisle, revenue in rows
    ]
    return spark.createDataFrame(
        typed_rows, "sold_on date, shop string, aisle string, revenue decimal(18, 2)"
    )


def test_entity_ranking_skips_ranks_after_ties(sales):
    expected = [("A'", 50.0, 40.0, 1), ("B", 50.0, 40.0, 1), ("C", 25.0, 20.0, 3)]
    assert_same_rows(
        collect_tuples(analytics.entity_ranking(sales, SALES_SPEC)), expected
    )


def test_pivots_zero_fill_and_keep_entities_without_pivot_values(sales):
    matrix_df = analytics.category_matrix(
        sales, {"x": "first", "y": "second"}, SALES_SPEC
    )
    assert_same_rows(
        collect_tuples(matrix_df),
        [("A'", 36.9, 13.1), ("B", 50.0, 0.0), ("C", 0.0, 0.0)],
    )
    assert_same_rows(
        collect_tuples(analytics.year_pivot(sales, [2024], SALES_SPEC)),
        [("A'", 9.1), ("B", 0.0), ("C", 0.0)],
    )


def test_standard_analyses_handle_quote_in_target_name(sales):
    results = {
        name: collect_tuples(analysis.in_order())
        for name, analysis in build_standard_analyses(sales, "A'", SALES_SPEC).items()
    }
    days = [
        date(text) for text in ("2021-12-31", "2022-01-01", "2022-01-03", "2024-01-01")
    ]
    assert results == {
        "country_totals": [("A'", 50, 10), ("B", 50, 25), ("C", 25, 25)],
        "sector_breakdown": [("x", 36.9, 73.8), ("y", 13.1, 26.2)],
        "monthly_trend": [("2021-12", 14.4), ("2022-01", 26.5), ("2024-01", 9.1)],
        "rolling_30d_avg": list(
            zip(days, [14.4, 20.5, 6, 9.1], [14.4, 17.45, 13.63, 12.5])
        ),
        "yearly_change": [("2021", 14, None), ("2022", 27, 92.86), ("2024", 9, None)],
        "weekday_pattern": [("Monday", 7.55), ("Friday", 14.4), ("Saturday", 20.5)],
        "top_emission_days": [
            (days[1], 20.5),
            (days[0], 14.4),
            (days[3], 9.1),
            (days[2], 6),
        ],
    }


def test_weekday_pattern_supports_monday_week_start(sales):
    pattern_df = analytics.weekday_pattern(sales, SALES_SPEC, week_start="Monday")
    assert set(collect_tuples(pattern_df.select("weekday_no", "weekday_name"))) == {
        (1, "Monday"),
        (5, "Friday"),
        (6, "Saturday"),
    }


def test_cleaning_accounts_for_every_row(spark):
    # The invalid values are synthetic test data.
    raw_rows = [
        ("A", "03/02/2024", "x", "1.5"),
        ("A", "3/2/2024", "x", "9.9"),
        ("A", "04/02/2024", "x", "oops"),
        ("A", "04/02/2024", "x", "2.5"),
        ("B", "31/02/2024", "x", "1.0"),
        ("B", "05/02/2024", "y", "-0.5"),
        ("Z", "05/02/2024", "y", "7.0"),
        (None, "exported today", None, None),
    ]
    headers = ["File_ID", "row_no", " Country", "date", "SECTOR ", "MtCO2 per day"]
    raw_df = spark.createDataFrame(
        [(1, row_no, *row) for row_no, row in enumerate(raw_rows)], headers
    )
    parsed_df = cleaning.with_parsed_cells(
        cleaning.normalize_columns(raw_df, {"MtCO2 per day": "amount"}),
        "date",
        "amount",
    )
    allowlist_df = spark.createDataFrame([("A",), ("B",), ("A",)], "country string")

    assert sorted(
        collect_tuples(
            cleaning.clean_panel(parsed_df, allowlist_df).select(
                "row_no", "obs_date", "mtco2_per_day"
            )
        )
    ) == [
        (0, date("2024-02-03"), 1.5),
        (3, date("2024-02-04"), 2.5),
        (5, date("2024-02-05"), -0.5),
    ]
    reasons = dict(
        collect_tuples(
            cleaning.get_rejected_rows(parsed_df, allowlist_df).select(
                "row_no", "reason"
            )
        )
    )
    assert reasons == {
        1: "duplicate",
        2: "bad_value",
        4: "bad_date",
        6: "unlisted_country",
        7: "bad_date",
    }
    assert collect_tuples(
        cleaning.build_load_audit(
            cleaning.validate_and_deduplicate(parsed_df, allowlist_df)
        )
    ) == [(8, 3, 1, 0, 1, 3, 2, 3)]
    assert cleaning.clean_panel(parsed_df, listed=None).count() == 4


def test_gaps_are_interpolated_only_within_series_date_range(spark):
    panel_df = make_panel_df(
        spark,
        [(day(1), "A", "x", 1.0), (day(4), "A", "x", 7.0), (day(9), "B", "x", 2.0)],
    )
    assert sorted(
        collect_tuples(series.daily_series(panel_df).drop("day_no", "n_days"))
    ) == [
        ("A", day(1), 1.0, False),
        ("A", day(2), 3.0, True),
        ("A", day(3), 5.0, True),
        ("A", day(4), 7.0, False),
        ("B", day(9), 2.0, False),
    ]


def test_trailing_window_extends_to_last_observation_before_gap(spark):
    input_days = {"dense": [0, 1, 2, 3, 4], "gap": [0, 1, 8, 9], "short": [5, 6]}
    panel_df = make_panel_df(
        spark,
        [
            (day(offset), name, "x", 1.0)
            for name, offsets in input_days.items()
            for offset in offsets
        ],
    )
    expected_days = {"dense": [2, 3, 4], "gap": [1, 8, 9], "short": [5, 6]}
    expected = [
        (name, day(offset))
        for name, offsets in expected_days.items()
        for offset in offsets
    ]
    assert (
        sorted(
            collect_tuples(
                series.latest_stretch(panel_df, 3).select("country", "obs_date")
            )
        )
        == expected
    )


def test_features_and_train_test_split_for_linear_series(spark):
    linear_df = make_panel_df(spark, make_series_rows("A", range(200)))
    features = sorted(
        collect_tuples(build_feature_table(series.daily_series(linear_df)))
    )
    assert len(features) == 170 and all(None not in row for row in features)
    assert features[0] == (
        "A",
        day(30),
        30,
        29,
        23,
        0,
        26,
        pytest.approx(2.160246899469287),
        2,
        1,
    )
    [next_day_row] = collect_tuples(next_day_features(series.daily_series(linear_df)))
    assert next_day_row == (
        "A",
        day(200),
        None,
        199,
        193,
        170,
        196,
        pytest.approx(2.160246899469287),
        4,
        7,
    )
    assert collect_tuples(series.chronological_split(linear_df)) == [
        ("A", day(0), day(199), 200, day(160), 160, 40, 131, 39)
    ]


@pytest.mark.parametrize(
    "bad",
    [
        {"lags": ()},
        {"lags": (0, 1)},
        {"lags": (1, 1)},
        {"window": 1},
        {"train_fraction": 1},
    ],
)
def test_forecast_config_rejects_invalid_or_leaky_settings(bad):
    with pytest.raises(ValueError):
        ForecastConfig(**bad)


def test_regression_metrics(spark):
    cases = {
        "usual": [(1, 1.5), (2, 2), (3, 2), (4, 5)],
        "flat and exact": [(0.1, 0.1)] * 3,
        "flat and wrong": [(2, 1), (2, 3)],
        "one day": [(4, 5)],
    }
    rows = [
        (name, float(actual), float(prediction))
        for name, pairs in cases.items()
        for actual, prediction in pairs
    ]
    rows += [("failed", 1.0, None)] * 2
    predictions_df = spark.createDataFrame(
        rows, "name string, actual double, prediction double"
    )
    expected = [
        ("usual", 4, 0.55, 0.75, 0.625, 325 / 12),
        ("flat and exact", 3, 1.0, 0.0, 0.0, 0.0),
        ("flat and wrong", 2, 0.0, 1.0, 1.0, 50.0),
        ("one day", 1, None, 1.0, 1.0, 25.0),
        ("failed", 2, None, None, None, None),
    ]
    assert_same_rows(
        collect_tuples(evaluation.regression_metrics(predictions_df, ["name"])),
        expected,
    )


@pytest.mark.parametrize(
    ("digits", "winner"), [(4, "GradientBoosting"), (3, "RandomForest")]
)
def test_best_model_is_selected_by_rounded_score(spark, digits, winner):
    rows = [
        ("A", "GradientBoosting", 0.7004),
        ("A", "RandomForest", 0.6996),
        ("A", "Other", 0.7),
        ("A", "ARIMA", None),
    ]
    scores_df = spark.createDataFrame(
        rows, "country string, model_name string, r2 double"
    )
    assert collect_tuples(
        evaluation.select_best_models(scores_df, digits=digits).select(
            "model_name", "n_models"
        )
    ) == [(winner, 3)]
