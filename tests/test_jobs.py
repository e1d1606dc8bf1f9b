"""End-to-end tests for job outputs, reruns and error handling."""

from dataclasses import replace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pytest import approx
from tests.support import assert_same_rows, at, column, series, run_reference_query
from yardwatt import cli
from yardwatt.models import load
from yardwatt.models.boosting import BoostedModels, ModelNotFoundError, ModelSpec
from yardwatt.operators.features import DAY_AHEAD_FEATURES, day_ahead_features
from yardwatt.operators.rollup import hourly_rollup
from yardwatt.plans import (
    compact,
    explore,
    leaderboard,
    regression,
    requests,
    training_data,
)
from yardwatt.queries import baselines, ingestion
from yardwatt.schema import HOUR_KEY, TABLE_SCHEMAS, MissingColumnsError
from yardwatt.session import (
    checkpoint,
    materialize,
    run_concurrently,
    temporary_scratch,
)
from yardwatt.sources import files
from yardwatt.sources.outputs import write_csv
from yardwatt.sources.tables import read_table, table_path

SMALL_BOOSTING_CONFIG = replace(load.MAIN_PARAMS, trees=10)


@pytest.fixture
def paths(awkward_dir):
    return {name: table_path(awkward_dir, name) for name in TABLE_SCHEMAS}


def read_csv(directory):
    parts = (pd.read_csv(part) for part in sorted(directory.glob("part-*.csv")))
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def is_sorted(pdf, sort_cols):
    return pdf.sort_values(sort_cols, kind="stable").index.is_monotonic_increasing


def test_write_csv_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for num_rows in (5, 2):
        write_csv(spark.range(num_rows), str(tmp_path), "result", order=["id"])
    assert list(read_csv(tmp_path / "result").id) == [0, 1]
    (tmp_path / "result" / "notes.txt").write_text("mine too")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path), "result")
    assert len(list(tmp_path.rglob("notes.txt"))) == 2


def test_prepare_training_data_writes_both_outputs_without_targets(
    spark, awkward_dir, paths, tmp_path
):
    output_dirs = str(tmp_path / "new" / "frame"), str(tmp_path / "table")
    features_df = training_data.prepare_training_data(
        spark, paths["container_readings"], *output_dirs
    )
    written = read_csv(tmp_path / "new" / "frame" / "feature_frame")
    assert list(written.columns) == features_df.columns
    assert len(written) == len(run_reference_query("observed_span_hours", awkward_dir))
    training_table = read_csv(tmp_path / "table" / "training_table")
    expected = run_reference_query("training_table", awkward_dir).sort_values(
        HOUR_KEY, ignore_index=True
    )
    pd.testing.assert_frame_equal(training_table.astype(expected.dtypes), expected)


def test_split_tables_match_their_metadata(spark, paths, tmp_path):
    training_data.export_training_split(
        spark, paths["container_readings"], str(tmp_path), validation_days=1
    )
    metadata = read_csv(tmp_path / "split_metadata").set_index("terminal_id")
    for name, is_after_cutoff in (("train", False), ("validation", True)):
        split_pdf = read_csv(tmp_path / name)
        assert split_pdf.shape[1] == 53
        assert is_sorted(split_pdf, HOUR_KEY)
        assert (
            split_pdf.terminal_id.value_counts().to_dict()
            == metadata[f"{name}_rows"].to_dict()
        )
        assert (
            (split_pdf.ts >= split_pdf.terminal_id.map(metadata.split_date))
            == is_after_cutoff
        ).all()


def test_explore_telemetry_writes_all_reports_before_completion_marker(
    spark, paths, tmp_path
):
    explore.explore_telemetry(spark, paths["container_readings"], str(tmp_path))
    row_counts = [
        len(read_csv(tmp_path / name))
        for name in (*explore.REPORTS, "terminal_summary")
    ]
    assert row_counts == [16, 9, 21, 81, 6]
    latest_file = max(tmp_path.rglob("[!.]*"), key=lambda path: path.stat().st_mtime_ns)
    assert latest_file.read_text() == "Profiling is complete.\n"


def test_naive_forecast_blends_archived_loads(result_of, data_dir):
    readings = result_of(ingestion.ingest_release_archives, data_dir).to_pandas()
    readings = readings.dropna(subset="power_w")
    loads = (
        readings.groupby(["terminal_id", readings.ts.dt.floor("h")]).power_w.sum()
        / 1000
    ).to_dict()
    expected = []
    for terminal_id, ts in (
        run_reference_query("parse_targets", data_dir)[HOUR_KEY].dropna().values
    ):
        day_ago, week_ago = (
            loads.get((terminal_id, ts - pd.Timedelta(days=days))) for days in (1, 7)
        )
        pred_kw = (
            (day_ago or week_ago or 0.0)
            if None in (day_ago, week_ago)
            else 0.7 * day_ago + 0.3 * week_ago
        )
        expected.append(
            (terminal_id, ts.strftime("%Y-%m-%dT%H:%M:%SZ"), pred_kw, 1.1 * pred_kw)
        )
    forecast = result_of(baselines.naive_forecast, data_dir)
    expected_table = forecast.from_pandas(
        pd.DataFrame(expected, columns=forecast.column_names)
    )
    assert max(pred_kw for _, _, pred_kw, _ in expected) > 0
    assert_same_rows(forecast, expected_table, tolerance=6e-7)


def test_loaded_models_reproduce_predictions_and_require_features(
    spark, awkward_dir, tmp_path
):
    tables = (
        read_table(spark, awkward_dir, n)
        for n in ("container_readings", "forecast_targets")
    )
    features_df = checkpoint(
        day_ahead_features(hourly_rollup(next(tables)), next(tables))
    )
    fitted = BoostedModels.fit(
        features_df,
        load.build_point_and_upper_specs(DAY_AHEAD_FEATURES, SMALL_BOOSTING_CONFIG),
    )
    fitted.save(str(tmp_path))
    loaded = BoostedModels.load(spark, str(tmp_path))
    assert_same_rows(
        loaded.predict(features_df), fitted.predict(features_df), tolerance=0
    )
    with pytest.raises(MissingColumnsError, match="power_w_lag_48"):
        loaded.predict(features_df.drop("power_w_lag_48"))


def test_failed_fit_preserves_saved_models(spark, tmp_path):
    train_df = series(spark, x=[1, 2], power_w=[5, 5]).withColumn(
        "split", F.lit("train")
    )
    specs = [ModelSpec("predicted_w", ["x"], SMALL_BOOSTING_CONFIG)]
    BoostedModels.fit(train_df, specs).save(str(tmp_path))
    with pytest.raises(ArithmeticException):
        BoostedModels.fit(train_df.withColumn("x", F.rand() / 0), specs).save(
            str(tmp_path)
        )
    assert column(
        BoostedModels.load(spark, str(tmp_path)).predict(train_df), "predicted_w"
    ) == [5, 5]


def test_score_requests_raises_without_saved_model(spark, paths, tmp_path):
    with pytest.raises(ModelNotFoundError, match="No saved model"):
        requests.score_requests(
            spark, paths["scoring_requests"], str(tmp_path), str(tmp_path)
        )


def test_validation_curve_stops_fifty_trees_after_best_iteration(
    spark, paths, tmp_path
):
    predictions = compact.validate_compact(
        spark, paths["container_readings"], str(tmp_path)
    ).toPandas()
    curve, errors = (
        read_csv(tmp_path / name) for name in ("validation_curve", "validation_error")
    )
    best = curve[curve.is_best].squeeze()
    assert list(curve.tree_no) == list(range(best.tree_no + 51))
    assert best.validation_rmse_w == curve.validation_rmse_w.min()
    assert best.validation_rmse_w == approx((predictions.residual_w**2).mean() ** 0.5)
    mae = predictions.residual_w.abs().mean()
    assert list(errors.squeeze()) == approx(
        [1, mae, 100 * mae / predictions.power_w.mean()]
    )


def test_leaderboard_reports_rule_violations_for_rejected_submissions(
    spark, paths, tmp_path
):
    table_names = (
        "submissions",
        "submission_rows",
        "forecast_targets",
        "container_readings",
    )
    leaderboard.rank_submissions(
        spark, *(paths[name] for name in table_names), str(tmp_path)
    )
    assert list(read_csv(tmp_path / "leaderboard").team_id) == [10, 12, 11]
    violations = (
        read_csv(tmp_path / "rejected_submissions")
        .set_index("submission_id")
        .broken_rules
    )
    assert list(violations[[90, 89, 88, 87]]) == [
        "missing_targets",
        "extra_lines",
        "duplicate_lines, non_numeric_lines",
        "negative_lines, crossed_lines",
    ]


def test_final_forecasts_are_written_in_time_order(spark, paths, tmp_path):
    inputs = (
        paths[name] for name in ("submissions", "submission_rows", "forecast_targets")
    )
    final_df = leaderboard.finalize_forecasts(spark, *inputs, str(tmp_path))
    expected = final_df.sort("submission_id", "ts").drop("ts").toPandas()
    pd.testing.assert_frame_equal(read_csv(tmp_path / "final_forecasts"), expected)


def test_compact_forecast_reports_best_iteration(spark, paths, tmp_path):
    inputs = paths["container_readings"], paths["forecast_targets"]
    forecast_df = compact.compact_forecast(spark, *inputs, str(tmp_path))
    best = read_csv(tmp_path / "best_iteration").squeeze()
    assert best.tree_no > 0 and best.validation_rmse_w > 0
    assert (
        read_csv(tmp_path / "forecast").total_power_w.count()
        == forecast_df.dropna().count()
    )


def test_linear_holdout_reports_test_mape(spark, paths, tmp_path):
    predictions = regression.linear_holdout(
        spark, paths["container_readings"], str(tmp_path)
    ).toPandas()
    relative_errors = predictions.residual_w.abs() / predictions.power_w.abs().clip(
        2**-52
    )
    mape = 100 * relative_errors.groupby(predictions.terminal_id).mean()
    reported = read_csv(tmp_path / "test_error").set_index("terminal_id").mape_pct
    assert reported.to_dict() == approx(mape.to_dict(), nan_ok=True)


def test_invalid_requests_are_reported_with_error_reason(spark, paths, tmp_path):
    model_dir = str(tmp_path / "model")
    requests.train_request_model(
        spark, paths["container_readings"], model_dir, SMALL_BOOSTING_CONFIG
    )
    responses_df = requests.score_requests(
        spark, paths["scoring_requests"], model_dir, str(tmp_path)
    )
    reported = pq.read_table(tmp_path / "invalid_requests").sort_by("request_id")
    invalid_ids = column(
        responses_df.where("status = 'invalid'"), "request_id", "request_id"
    )
    assert invalid_ids and reported["request_id"].to_pylist() == invalid_ids
    assert reported["error"].null_count == 0


def test_temporary_scratch_removes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with temporary_scratch(spark):
        (scratch_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert scratch_df.count() == 1
    assert not files.exists(spark, scratch_df.inputFiles()[0])
    assert outer_df.count() == 1


def test_cli_runs_job(spark, paths, tmp_path, capsys):
    options = ["--telemetry", paths["container_readings"], "--output", str(tmp_path)]
    cli.main(["export-occupancy", *options])
    assert is_sorted(read_csv(tmp_path / "occupancy"), HOUR_KEY)
    assert "container_count" in capsys.readouterr().out


def test_cli_exits_with_message_on_missing_columns(spark, paths):
    with pytest.raises(SystemExit, match="lacks required columns: visit_id"):
        cli.main(
            [
                "holdout-backtest",
                "--telemetry",
                paths["submissions"],
                "--holdout-days",
                "7",
            ]
        )
