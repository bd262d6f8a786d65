"""End-to-end tests for batch job outputs, reported metrics and rerun behavior."""

import csv

import pandas as pd
import pytest

from panelcast import EMISSIONS, cli
from panelcast.jobs import loads, refresh
from panelcast.plans import (
    analytics,
    analytics_sql,
    dashboard,
    ingest,
    revisions,
    revisions_sql,
)
from panelcast.plans.series_sql import FEATURE_TABLE_BUILD
from panelcast.plans.tables import (
    SCHEMAS,
    new_fact_table,
    read_facts,
    restore_csv_files,
    restore_workbooks,
)
from tests import brute_force
from tests.awkward_tables import NAMES, TARGET, TOO_LONG
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_lines,
    day,
    get_part_file_mtimes,
    make_panel_df,
    make_seasonal_series,
    make_series_rows,
    collect_tuples,
)


def read_report(report_dir) -> pd.DataFrame:
    header, *rows = csv.reader(read_csv_lines(report_dir))
    return pd.DataFrame(rows, columns=header)


def test_clean_csv_keeps_duplicates_and_drops_invalid_and_unlisted_rows(
    spark, awkward_dir
):
    expected = make_series_rows(TARGET, make_seasonal_series(80, 9))
    expected += [
        (day(0), name, "Power", 2.5) for name in [TARGET, *NAMES[2:], TOO_LONG]
    ]
    assert_same_rows(
        collect_tuples(ingest.workbook_to_clean_csv(spark, awkward_dir)),
        expected,
        tolerance=0,
    )


def test_clean_csv_is_sorted_across_part_files(spark, setting, awkward_dir, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    _, counts = loads.clean_workbooks(
        spark, restore_workbooks(spark, awkward_dir), str(tmp_path), listed=None
    )
    assert counts == {"files_read": 3, "files_skipped": 4, "junk_rows": 3}
    assert sorted(read_report(tmp_path / "skipped_files").file_id) == [
        "11",
        "12",
        "13",
        "14",
    ]
    clean_pdf = read_report(tmp_path / "clean")
    assert list(clean_pdf.columns) == ["date", "country", "sector", "mtco2_per_day"]
    assert len(get_part_file_mtimes(tmp_path / "clean")) > 1
    assert clean_pdf.set_index(
        ["country", "date", "sector"]
    ).index.is_monotonic_increasing


def test_fact_table_csv_export_is_lossless(spark, awkward_dir):
    exported_df = ingest.tidy_csv_export(spark, awkward_dir)
    facts_df = read_facts(spark, awkward_dir)
    assert_same_rows(collect_tuples(exported_df), collect_tuples(facts_df), tolerance=0)
    assert (
        exported_df.count()
        == exported_df.where("sector IS NOT NULL").count()
        == facts_df.count()
    )


def test_csv_load_reports_skipped_files_and_rejected_rows(spark, awkward_dir, tmp_path):
    counts = loads.load_csv_extracts(
        spark,
        restore_csv_files(spark, awkward_dir),
        new_fact_table(spark),
        str(tmp_path),
    )
    assert counts == {
        "files_skipped": 3,
        "duplicate_rows": 2,
        "bad_values": 1,
        "rows_out": 4,
        "n_entities": 4,
    }
    assert sorted(map(int, read_report(tmp_path).file_id)) == [-3, -2, 12]


def test_parquet_is_reused_only_when_committed_and_non_empty(spark, tmp_path):
    def read_or_build(n_rows: int) -> tuple[int, bool]:
        df, was_reused = loads.read_or_build_parquet(
            spark, str(tmp_path), lambda: spark.range(n_rows)
        )
        return df.count(), was_reused

    assert [read_or_build(0), read_or_build(2)] == [(0, False), (2, False)]
    mtimes = get_part_file_mtimes(tmp_path)
    assert read_or_build(3) == (2, True) and get_part_file_mtimes(tmp_path) == mtimes
    (tmp_path / "_SUCCESS").unlink()
    assert read_or_build(4) == (4, False)


def test_target_study_metrics_match_exported_forecasts(spark, awkward_dir, tmp_path):
    rows = dashboard.target_forecast_run(
        spark, awkward_dir, output_folder=str(tmp_path)
    ).collect()
    assert [(row.model_name, row.split_date, row.n_test) for row in rows] == [
        ("ARIMA", day(64), 16),
        ("RandomForest", day(64), 15),
        ("GradientBoosting", day(64), 15),
    ]
    assert rows[0].model_label.startswith("ARIMA(")
    assert [row for row in rows if row.is_best] == [max(rows, key=lambda r: r.r2)]
    forecasts = (
        read_report(tmp_path / "charts/forecasts")
        .set_index("model_name")[["actual", "prediction"]]
        .astype(float)
    )
    for row in rows:
        assert row[4:8] == pytest.approx(
            brute_force.metrics(*forecasts.loc[row.model_name].values.T), abs=5e-4
        )

    assert (
        read_report(tmp_path / "charts/daily_series").y.astype(float).tolist()
        == make_seasonal_series(80, 9).tolist()
    )
    assert read_report(tmp_path / "charts/feature_importance").importance.astype(
        float
    ).sum() == pytest.approx(1)
    assert (
        len(list((tmp_path / "analyses").iterdir())) == 7
        and len(read_report(tmp_path / "stationarity")) == 1
    )
    assert (
        dashboard.target_forecast_run(
            spark, awkward_dir, output_folder=str(tmp_path)
        ).collect()
        == rows
    )


def test_dashboard_export(spark, awkward_dir, empty_dir, tmp_path):
    scores = dashboard.dashboard_export(
        spark, awkward_dir, output_folder=str(tmp_path)
    ).collect()
    assert sorted(row.country for row in scores) == sorted(
        [TARGET, *NAMES[2:], "Flat"] * 3
    )
    headers = {
        path.name: read_csv_lines(path)[0]
        for path in tmp_path.iterdir()
        if path.name != "clean_panel"
    }
    assert headers == {
        "daily_emissions": "date,country,sector,mtco2_per_day",
        "model_comparison_all": "model,R2,RMSE,MAE,MAPE,country,model_name,n_test",
        "forecasts_all": "date,actual,ARIMA,RandomForest,GradientBoosting,country",
        "shap_all": "feature,mean_abs_shap,country",
        "model_comparison": "model,R2,RMSE,MAE,MAPE,model_name,n_test",
        "forecasts": "date,actual,ARIMA,RandomForest,GradientBoosting,country",
        "feature_importance": "feature,importance",
        "shap_importance": "feature,mean_abs_shap",
        "skipped": "country,n_days",
        "failed_fits": "country,model_name,failure",
    }
    assert "Without data" in set(read_report(tmp_path / "skipped").country)
    forecasts = (
        read_report(tmp_path / "forecasts_all")
        .set_index("country")
        .drop(columns="date")
        .astype(float)
    )
    for row in scores:
        country_pdf = forecasts.loc[row.country]
        assert row.n_test == len(country_pdf) + (row.model_name == "ARIMA")
        if row.model_name != "ARIMA":
            assert row[4:] == pytest.approx(
                brute_force.metrics(country_pdf.actual, country_pdf[row.model_name]),
                rel=1e-9,
                abs=5e-5,
            )

    # The second run has empty input, so it can only succeed by reusing the cleaned data.
    assert (
        dashboard.dashboard_export(spark, empty_dir, NAMES[4], str(tmp_path)).collect()
        == scores
    )
    assert set(read_report(tmp_path / "forecasts").country) == {NAMES[4]}


@pytest.mark.parametrize("name", ["revision_upsert", "incremental_monthly_refresh"])
def test_applying_updates_is_idempotent(spark, awkward_dir, tmp_path, name):
    query = getattr(revisions, name)
    query(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        getattr(revisions_sql, name.upper()),
    )


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    revisions.incremental_feature_refresh(spark, awkward_dir, str(tmp_path))
    features_df = refresh.get_or_create_features(
        read_facts(spark, awkward_dir), str(tmp_path)
    ).read()
    assert_matches_sql(
        features_df, awkward_dir, revisions_sql.with_revised_facts(FEATURE_TABLE_BUILD)
    )
    assert revisions.incremental_feature_refresh(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()


def test_late_arriving_stale_update_is_ignored(spark, tmp_path):
    table = refresh.get_or_create_mutable_facts(
        make_panel_df(spark, make_series_rows("A", [1])), str(tmp_path)
    )
    for hour, value in [(12, 2.0), (11, 3.0)]:
        update = (
            int(value),
            pd.Timestamp(2024, 2, 1, hour).to_pydatetime(),
            day(0),
            "A",
            "Power",
            value,
        )
        refresh.apply_updates(
            table, spark.createDataFrame([update], SCHEMAS["emission_updates"])
        )
    assert collect_tuples(refresh.with_change_kind(table.read())) == [
        (day(0), "A", "Power", 2.0, "updated")
    ]


def test_cli_loads_workbooks_into_fact_table(spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            ["clean-workbooks", restore_workbooks(spark, awkward_dir), f"{tmp_path}/a"]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "load-csv",
                f"{tmp_path}/a/clean",
                f"{tmp_path}/b",
                "--table",
                "from_cli.facts",
            ]
        )
        == 0
    )
    expected = make_series_rows(TARGET, make_seasonal_series(80, 9)) + [
        (day(0), name, "Power", 2.5) for name in NAMES[1:]
    ]
    assert_same_rows(
        collect_tuples(spark.table("from_cli.facts").select(EMISSIONS.columns)),
        expected,
        tolerance=0,
    )


def test_cli_applies_model_options(spark, awkward_dir, tmp_path):
    options = [
        "--models",
        "RandomForest",
        "--lags",
        "2",
        "5",
        "--window",
        "3",
        "--train-fraction",
        "0.5",
    ]
    assert (
        cli.main(
            [
                "study-target",
                restore_workbooks(spark, awkward_dir),
                str(tmp_path),
                TARGET,
                *options,
            ]
        )
        == 0
    )
    scores = read_report(tmp_path / "model_comparison")
    assert dict(zip(scores.model_name, scores.n_test)) == {
        "ARIMA": "40",
        "RandomForest": "39",
    }
    assert {"lag_2", "lag_5", "roll_std_3"} < set(
        read_report(tmp_path / "charts/feature_importance").feature
    )


def test_comparison_reports_are_overwritten_and_numbered_across_part_files(
    spark, setting, awkward_dir, tiny_dir, tmp_path
):
    assert (
        cli.main(["compare", f"{tiny_dir}/daily_emissions.parquet", str(tmp_path)]) == 0
    )
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    reports_df = analytics.comparison_reports(spark, awkward_dir, str(tmp_path))
    assert len(get_part_file_mtimes(tmp_path / "monthly_by_country")) > 1
    assert_matches_sql(reports_df, awkward_dir, analytics_sql.COMPARISON_REPORTS)


@pytest.mark.usefixtures("spark")
def test_cli_queries(awkward_dir, empty_dir, tmp_path, capsys):
    assert (
        cli.main(["list-queries"]) == 0
        and "peak_days: Each country's five" in capsys.readouterr().out
    )
    assert cli.main(["query", "year_pivot", awkward_dir, "--csv", str(tmp_path)]) == 0
    assert "Flat,10.0,0.0,0.0" in read_csv_lines(tmp_path / "year_pivot")
    assert (
        read_report(tmp_path / "year_pivot")
        .yr_2024.astype(float)
        .is_monotonic_decreasing
    )
    assert cli.main(["query", "explorer_kpis", empty_dir]) == 1
    assert cli.main(["clean-workbooks", f"{tmp_path}/nowhere", str(tmp_path)]) == 1
