"""Test that models beat simple baselines on holdout data and return exactly the requested rows."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import (
    assert_same_rows,
    make_reading,
    run_reference_query,
    write_tables,
)
from yardwatt.operators.features import COMPACT_FEATURES
from yardwatt.queries import forecasting, ingestion, streams
from yardwatt.schema import HOUR_KEY


@pytest.fixture
def frame_of(result_of):
    return lambda query, data_dir: result_of(query, data_dir).to_pandas()


def load_validation_rows(query_name, data_dir, baseline_agg="median"):
    """Return validation rows joined to each terminal's training baseline (inner join)."""
    rows = run_reference_query(query_name, data_dir)
    baseline = (
        rows[rows.split == "train"].groupby("terminal_id").power_w.agg(baseline_agg)
    )
    return rows[rows.split == "validation"].merge(
        baseline.rename("typical_w"), on="terminal_id"
    )


def join_with_expected(result, expected):
    merged = result.merge(
        expected, on=HOUR_KEY, validate="1:1", suffixes=("", "_expected")
    )
    assert len(merged) == len(result) == len(expected)
    return merged


def relative_mae(rows, predicted_w):
    return (rows.power_w - predicted_w).abs().mean() / (
        rows.power_w - rows.typical_w
    ).abs().mean()


def pinball_loss(actual, p90):
    return np.maximum(0.9 * (actual - p90), -0.1 * (actual - p90)).mean()


def compute_scores(actual, predicted, p90):
    """Return the peak threshold, overall MAE, peak MAE, pinball loss and combined score."""
    abs_error = (actual - predicted).abs()
    threshold = actual.quantile(0.8)
    metrics = [
        abs_error.mean(),
        abs_error[actual >= threshold].mean(),
        pinball_loss(actual, p90),
    ]
    return [threshold, *metrics, np.dot(metrics, [0.5, 0.3, 0.2])]


def sort_by_target(rows):
    return rows.sort_values(["terminal_id", "timestamp_utc"], ignore_index=True)


def assert_p90_floor(forecast):
    assert (forecast.pred_power_kw >= 0).all()
    assert (forecast.pred_p90_kw >= 1.05 * forecast.pred_power_kw).all()


def load_day_ahead_rows(data_dir):
    rows = run_reference_query("day_ahead_features", data_dir)
    baseline = rows[rows.row_role == "train"].groupby("terminal_id").power_w.median()
    return rows.merge(baseline.rename("typical_w"), on="terminal_id")


def test_backtest_predictions_beat_median_baseline(frame_of, data_dir):
    predictions = frame_of(forecasting.backtest_predictions, data_dir)
    rows = join_with_expected(
        predictions, load_validation_rows("backtest_features", data_dir)
    )
    assert_p90_floor(rows)
    assert list(rows.actual_kw) == approx(list(rows.power_w / 1000))
    assert relative_mae(rows, 1000 * rows.pred_power_kw) < 0.8
    assert 0.6 < (rows.actual_kw <= rows.pred_p90_kw).mean() < 0.98


def test_holdout_scores_match_metrics_recomputed_from_predictions(frame_of, data_dir):
    predictions = frame_of(forecasting.backtest_predictions, data_dir)
    rows = join_with_expected(
        predictions, load_validation_rows("backtest_features", data_dir)
    )
    scores = frame_of(forecasting.holdout_backtest, data_dir).set_index("terminal_id")
    row_counts = run_reference_query(
        "backtest_features", data_dir
    ).terminal_id.value_counts()
    assert set(scores.index) == set(rows.terminal_id)
    for terminal_id, group in rows.groupby("terminal_id"):
        metrics = compute_scores(
            group.actual_kw, group.pred_power_kw, group.pred_p90_kw
        )
        baseline_mae = (group.power_w - group.typical_w).abs().mean() / 1000
        split_sizes = [row_counts[terminal_id] - len(group), len(group)]
        assert list(scores.loc[terminal_id]) == approx(
            [*split_sizes, *metrics, baseline_mae]
        )


def test_walk_forward_folds_train_on_prior_data_and_beat_median_baseline(
    frame_of, data_dir
):
    folds = frame_of(forecasting.forward_fold_backtest, data_dir)
    expected = set()
    week = pd.Timedelta(days=7)
    for terminal_id, timestamps in (
        run_reference_query("backtest_features", data_dir).groupby("terminal_id").ts
    ):
        for fold in range(1, 5):
            end = timestamps.max() - (4 - fold) * week
            split_sizes = (timestamps <= end - week).sum(), timestamps.between(
                end - week, end, "right"
            ).sum()
            if all(split_sizes):
                expected.add((terminal_id, fold, end, *split_sizes))
    assert set(folds.iloc[:, :5].itertuples(index=False, name=None)) == expected
    assert folds.notna().all(axis=None)
    assert folds.mae_all.sum() < 0.8 * folds.baseline_mae.sum()


def test_weather_backtest_reports_gain_over_base_model(frame_of, data_dir):
    comparison = frame_of(forecasting.weather_backtest, data_dir).sort_values(
        "terminal_id"
    )
    base_scores = frame_of(forecasting.holdout_backtest, data_dir).sort_values(
        "terminal_id"
    )
    rows = load_validation_rows("backtest_features", data_dir)
    weather = rows.merge(
        run_reference_query("weather_lag_features", data_dir), on=HOUR_KEY
    )
    by_terminal = weather.groupby("terminal_id")
    assert list(comparison.weather_rows) == list(by_terminal.air_temp_c_lag_24.count())
    assert list(comparison.plain_score) == approx(list(base_scores.combined_score))
    assert list(comparison.score_gain) == approx(
        list(comparison.plain_score - comparison.weather_score)
    )
    assert (comparison.score_gain != 0).any()
    weights = comparison.validation_rows
    assert (comparison.weather_mae * weights).sum() < 0.8 * (
        comparison.baseline_mae * weights
    ).sum()


def test_models_beat_naive_baseline_on_same_hours(frame_of, sample_dir):
    comparison = frame_of(forecasting.model_versus_naive, sample_dir).set_index(
        "terminal_id"
    )
    holdout_scores = frame_of(forecasting.holdout_backtest, sample_dir).set_index(
        "terminal_id"
    )
    assert comparison.model_score.to_dict() == approx(
        holdout_scores.combined_score.to_dict()
    )
    loads = (
        run_reference_query("hourly_load_kw", sample_dir).set_index(HOUR_KEY).load_kw
    )
    for terminal_id, group in load_validation_rows(
        "backtest_features", sample_dir
    ).groupby("terminal_id"):
        lag_1d, lag_7d = (
            (group.ts - pd.Timedelta(days=n)).map(loads[terminal_id]) for n in (1, 7)
        )
        naive_kw = (0.7 * lag_1d + 0.3 * lag_7d).fillna(lag_1d).fillna(lag_7d).fillna(0)
        *_, combined_score = compute_scores(
            group.power_w / 1000, naive_kw, 1.1 * naive_kw
        )
        assert comparison.naive_score[terminal_id] == approx(combined_score)
    assert comparison.skill_pct.mean() > 0


def test_naive_baseline_ignores_hours_with_null_power(spark, tmp_path):
    # Hour 200 precedes the holdout period and is the one-week lag of a holdout hour.
    rows = [
        make_reading(hour, power_w=None if hour == 200 else 1000.0)
        for hour in range(1000)
    ]
    comparison_df = forecasting.model_versus_naive(
        spark, write_tables(tmp_path, container_readings=rows)
    )
    assert comparison_df.first().naive_score == approx(0.2 * 0.1 * 0.1)


def test_terminal_with_four_days_of_history_is_scored_from_second_day(spark, tmp_path):
    rows = [make_reading(hour) for hour in range(1000)]
    rows += [
        make_reading(hour, terminal_id=2, power_w=5000.0) for hour in range(904, 1000)
    ]
    scores_df = forecasting.fleet_backtest(
        spark, write_tables(tmp_path, container_readings=rows)
    )
    new_terminal = scores_df.where("terminal_id = 2").first()
    assert (new_terminal.hours, new_terminal.mae_all) == (72, approx(0))


def test_calibration_margin_is_fitted_on_data_before_test_period(frame_of, sample_dir):
    report = frame_of(forecasting.upper_estimate_calibration, sample_dir).set_index(
        "terminal_id"
    )
    predictions = frame_of(forecasting.backtest_predictions, sample_dir)
    for terminal_id, group in predictions.groupby("terminal_id"):
        test_mask = group.ts >= group.ts.max() - pd.Timedelta(days=10)
        margin = (group.actual_kw - group.pred_p90_kw)[~test_mask].quantile(0.9)
        test = group[test_mask]
        expected = [margin, test_mask.sum()]
        calibrated_p90 = (test.pred_p90_kw + margin).clip(1.05 * test.pred_power_kw)
        for p90 in (test.pred_p90_kw, calibrated_p90):
            expected += [
                (test.actual_kw <= p90).mean(),
                pinball_loss(test.actual_kw, p90),
            ]
        assert list(report.loc[terminal_id]) == approx(expected)


def test_fleet_model_covers_cold_start_terminals(frame_of, sample_dir):
    fleet_scores = frame_of(forecasting.fleet_backtest, sample_dir).set_index(
        "terminal_id"
    )
    holdout_scores = frame_of(forecasting.holdout_backtest, sample_dir).set_index(
        "terminal_id"
    )
    naive_scores = run_reference_query("naive_backtest", sample_dir).set_index(
        "terminal_id"
    )
    assert set(fleet_scores.index) > set(holdout_scores.index)
    assert fleet_scores.notna().all(axis=None)
    assert (
        fleet_scores.mae_all[holdout_scores.index].sum()
        < 0.8 * naive_scores.mae_all[holdout_scores.index].sum()
    )


def test_saved_models_score_every_row_and_fit_training_data(frame_of, data_dir):
    scored = frame_of(forecasting.saved_model_scoring, data_dir)
    rows = join_with_expected(scored, load_day_ahead_rows(data_dir))
    train = rows[rows.row_role == "train"]
    assert_p90_floor(rows)
    assert (rows.row_role == rows.row_role_expected).all()
    assert relative_mae(train, 1000 * train.pred_power_kw) < 0.7


def test_p90_training_coverage_is_near_90_percent(frame_of, sample_dir):
    train = frame_of(forecasting.saved_model_scoring, sample_dir).query(
        "row_role == 'train'"
    )
    assert 0.85 < (train.actual_kw <= train.pred_p90_kw).mean() < 0.97


def test_forecast_returns_one_row_per_target(frame_of, data_dir):
    scored = frame_of(forecasting.saved_model_scoring, data_dir)
    expected = run_reference_query("parse_targets", data_dir).merge(
        scored, on=HOUR_KEY, how="left"
    )
    forecast = frame_of(forecasting.model_forecast, data_dir)
    assert sort_by_target(forecast).equals(sort_by_target(expected[forecast.columns]))


def test_forecast_beats_median_baseline_on_target_hours(frame_of, data_dir):
    scored = frame_of(forecasting.saved_model_scoring, data_dir)
    rows = join_with_expected(scored, load_day_ahead_rows(data_dir))
    targets = rows[rows.row_role == "target"]
    assert relative_mae(targets, 1000 * targets.pred_power_kw) < 0.8


def test_peak_specialist_reduces_peak_hour_mae(frame_of, sample_dir):
    main_predictions = frame_of(forecasting.saved_model_scoring, sample_dir).query(
        "row_role == 'target'"
    )
    rows = join_with_expected(
        frame_of(forecasting.peak_specialist_forecast, sample_dir), main_predictions
    )
    assert_p90_floor(rows)
    assert (rows.main_power_kw == rows.pred_power_kw_expected).all()
    peaks = rows[
        rows.actual_kw
        >= rows.groupby("terminal_id").actual_kw.transform("quantile", 0.8)
    ]
    specialist_mae = (peaks.actual_kw - peaks.pred_power_kw).abs().mean()
    assert specialist_mae < (peaks.actual_kw - peaks.main_power_kw).abs().mean()


def test_every_holdout_hour_has_correct_peak_label_and_valid_probability(
    frame_of, data_dir
):
    predictions = frame_of(forecasting.peak_hour_probability, data_dir)
    rows = join_with_expected(
        predictions, load_validation_rows("backtest_features", data_dir)
    )
    train = run_reference_query("backtest_features", data_dir).query("split == 'train'")
    peak_threshold = rows.terminal_id.map(
        train.groupby("terminal_id").power_w.quantile(0.8)
    )
    assert (rows.is_peak == (rows.power_w >= peak_threshold)).all()
    assert rows.peak_probability.between(0, 1).all()


def test_peak_probability_ranks_peaks_above_other_hours(frame_of, sample_dir):
    rows = frame_of(forecasting.peak_hour_probability, sample_dir)
    peak_probs, non_peak_probs = (
        rows.peak_probability[rows.is_peak == label].values for label in (True, False)
    )
    assert (peak_probs[:, None] > non_peak_probs).mean() > 0.7


def test_constant_load_is_always_classified_as_peak(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, container_readings=[make_reading(hour) for hour in range(1000)]
    )
    predictions_df = forecasting.peak_hour_probability(spark, data_dir).select(
        "is_peak", "peak_probability"
    )
    assert list(map(tuple, predictions_df.distinct().collect())) == [(True, 1.0)]


def test_compact_model_beats_mean_baseline(frame_of, data_dir):
    predictions = frame_of(forecasting.compact_validation, data_dir)
    rows = join_with_expected(
        predictions, load_validation_rows("compact_features", data_dir, "mean")
    )
    assert list(rows.residual_w) == approx(
        list(rows.power_w_expected - rows.pred_power_w)
    )
    assert relative_mae(rows, rows.pred_power_w) < 0.7


def test_compact_forecast_is_null_only_when_timestamp_or_model_is_missing(
    frame_of, data_dir
):
    forecast = sort_by_target(frame_of(forecasting.compact_forecast, data_dir))
    targets = sort_by_target(run_reference_query("parse_targets", data_dir))
    train = run_reference_query("compact_features", data_dir).query("split == 'train'")
    is_scorable = targets.ts.notna() & targets.terminal_id.isin(train.terminal_id)
    assert forecast.iloc[:, :2].equals(targets.iloc[:, :2])
    assert (forecast.total_power_w.notna() == is_scorable).all()
    assert train.power_w.min() < forecast.total_power_w.mean() < train.power_w.max()
    assert (
        forecast.total_power_w.groupby([targets.terminal_id, targets.ts])
        .nunique()
        .max()
        == 1
    )


def test_cost_forecast_is_derived_from_compact_forecast(frame_of, sample_dir):
    cost_forecast = frame_of(forecasting.compact_outlook, sample_dir)
    totals = cost_forecast[cost_forecast.forecast_date.isna()].set_index("terminal_id")
    power_w = sort_by_target(
        frame_of(forecasting.compact_forecast, sample_dir)
    ).total_power_w
    targets = (
        sort_by_target(run_reference_query("parse_targets", sample_dir))
        .assign(kwh=power_w / 1000)
        .dropna()
    )
    energy = (
        targets.query("status == 'ok'")
        .drop_duplicates(HOUR_KEY)
        .groupby("terminal_id")
        .kwh
    )
    assert totals.cost_eur.to_dict() == approx((0.2 * energy.sum()).to_dict())
    assert (totals.scale_ratio * totals.recent_mean_kw).to_dict() == approx(
        energy.mean().to_dict()
    )


def test_heatwave_scenario_increases_predicted_load(frame_of, data_dir):
    scenario = frame_of(forecasting.heatwave_what_if, data_dir).sort_values(
        "terminal_id"
    )
    baseline = frame_of(forecasting.compact_validation, data_dir).groupby("terminal_id")
    assert list(scenario.hours) == list(baseline.size())
    assert list(scenario.actual_mean_w) == approx(list(baseline.power_w.mean()))
    assert list(scenario.base_mean_w) == approx(list(baseline.pred_power_w.mean()))
    assert scenario.heatwave_mean_w.sum() > scenario.base_mean_w.sum()


def test_occupancy_is_the_most_important_feature(frame_of, data_dir):
    importance = frame_of(forecasting.feature_importance, data_dir)
    overall = importance[importance.terminal_id.isna()].set_index("feature")
    summed_split_counts = (
        importance.dropna(subset="terminal_id").groupby("feature").split_count.sum()
    )
    assert set(overall.index) == set(COMPACT_FEATURES)
    assert overall.gain_rank["visit_count"] == 1
    assert overall.gain_share.sum() == approx(1)
    assert overall.split_count.to_dict() == summed_split_counts.to_dict()


def test_only_valid_requests_for_known_terminals_are_scored(frame_of, data_dir):
    responses = frame_of(forecasting.score_requests, data_dir)
    validated = frame_of(ingestion.validate_requests, data_dir)
    rows = validated.merge(responses, on=["request_id", "terminal_id"], validate="1:1")
    hourly = run_reference_query("hourly_rollup", data_dir)
    status_if_valid = np.where(
        rows.terminal_id.isin(hourly.terminal_id), "ok", "no_model"
    )
    assert len(rows) == len(responses) == len(validated)
    assert (
        rows.status == np.where(rows.error.isna(), status_if_valid, "invalid")
    ).all()
    assert (rows.predicted_power_load.notna() == (rows.status == "ok")).all()
    assert (
        hourly.power_w.min() < rows.predicted_power_load.mean() < hourly.power_w.max()
    )


def test_predicted_load_increases_with_yard_volume(frame_of, sample_dir):
    responses = frame_of(forecasting.score_requests, sample_dir).query("status == 'ok'")
    rows = responses.merge(
        frame_of(ingestion.validate_requests, sample_dir), on="request_id"
    )
    assert rows.predicted_power_load.rank().corr(rows.yard_volume.rank()) > 0.5


def test_streaming_scoring_matches_batch(result_of, data_dir):
    streamed = result_of(streams.stream_score_requests, data_dir)
    assert_same_rows(streamed, result_of(forecasting.score_requests, data_dir))
