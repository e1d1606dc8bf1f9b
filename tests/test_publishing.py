"""Tests for published forecasts: submission, daily, per-container and early warning."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx
from tests.support import (
    assert_same_rows,
    at,
    make_reading,
    make_spark_df,
    run_reference_query,
    write_tables,
)
from tests.test_forecasting import pinball_loss
from tests.test_jobs import SMALL_BOOSTING_CONFIG, read_csv
from yardwatt.models.containers import INPUT_COLUMNS, ContainerModel
from yardwatt.plans import containers, hand_in
from yardwatt.queries import forecasting
from yardwatt.schema import HOUR_KEY, PREDICTION_COLUMNS, UnusableInputError
from yardwatt.sources.tables import table_path


def input_paths(input_dir):
    return [
        table_path(input_dir, name)
        for name in ("container_readings", "forecast_targets")
    ]


def test_submission_has_one_row_per_target_and_calibrated_p90(result_of, data_root):
    # Errors are autocorrelated, so measuring coverage this precisely takes dozens of terminals.
    input_dir = f"{data_root}/sf0.1"
    forecast = result_of(forecasting.hand_in_forecast, input_dir).to_pandas()
    naive = run_reference_query("seasonal_naive_forecast", input_dir)
    merged = forecast.merge(naive, on=HOUR_KEY, validate="1:1", suffixes=("", "_naive"))
    assert len(merged) == len(forecast) == len(naive)
    assert (merged.pred_p90_kw >= merged.pred_power_kw).all()
    naive_preds = merged[merged.source == "naive"]
    assert list(naive_preds.pred_p90_kw) == approx(
        list(1.1 * naive_preds.pred_power_kw_naive.clip(0))
    )

    scored = result_of(forecasting.saved_model_scoring, input_dir).to_pandas()
    model_preds = forecast.merge(scored, on=HOUR_KEY, suffixes=("", "_raw"))
    assert list(model_preds.source) == ["model"] * (forecast.source == "model").sum()
    assert (model_preds.pred_power_kw == model_preds.pred_power_kw_raw).all()
    model_preds = model_preds.dropna()
    assert 0.85 <= (model_preds.actual_kw <= model_preds.pred_p90_kw).mean() <= 0.96
    raw_loss = pinball_loss(model_preds.actual_kw, model_preds.pred_p90_kw_raw)
    assert pinball_loss(model_preds.actual_kw, model_preds.pred_p90_kw) < 1.1 * raw_loss


def test_fallbacks_are_written_per_terminal_and_reported(spark, tmp_path):
    readings = [make_reading(hour) for hour in range(400)]
    readings += [
        make_reading(hour, terminal_id=2, power_w=4000.0) for hour in range(350, 400)
    ]
    targets = [(1, str(at(hour))) for hour in (401, 400, 400, 400.0001)]
    targets += [(2, str(at(400))), (2, str(at(360))), (3, str(at(400))), (3, "soon")]
    input_dir = write_tables(
        tmp_path / "in", container_readings=readings, forecast_targets=targets
    )
    (tmp_path / "hand_in" / "terminal_id=4").mkdir(parents=True)
    hand_in.hand_in_forecast(
        spark, *input_paths(input_dir), str(tmp_path), settings=SMALL_BOOSTING_CONFIG
    )
    partitions = [
        read_csv(path) for path in sorted(tmp_path.glob("hand_in/terminal_id=*"))
    ]
    assert [list(pdf.pred_power_kw) for pdf in partitions] == [[1, 0, 1], [0, 4], [0]]
    assert list(partitions[0].columns) == ["timestamp_utc", *PREDICTION_COLUMNS]
    assert partitions[0].timestamp_utc[1] == "2024-01-17T16:00:00.36Z"
    assert sorted(map(tuple, read_csv(tmp_path / "sources").values)) == [
        (1, "model", 2),
        (1, "naive", 1),
        (2, "fleet", 1),
        (2, "naive", 1),
        (3, "naive", 1),
    ]
    assert list(read_csv(tmp_path / "bad_targets").timestamp_utc) == ["soon"]


def test_invalid_submission_is_rejected(spark):
    targets_df = make_spark_df(spark, "forecast_targets", [(1, str(at(0)))])
    submission_df = targets_df.withColumns(
        {"pred_power_kw": F.lit(2.0), "pred_p90_kw": F.lit(1.0)}
    )
    with pytest.raises(UnusableInputError, match="terminal 1 has crossed_lines"):
        hand_in.require_valid_submission(submission_df, targets_df)


def test_container_model_beats_mean_baseline_and_can_be_loaded(
    spark, sample_dir, tmp_path
):
    predictions_df = containers.container_power_model(
        spark, input_paths(sample_dir)[0], str(tmp_path)
    )
    predictions = predictions_df.toPandas()
    readings = run_reference_query("clean_readings", sample_dir).dropna(
        subset=["power_w", *INPUT_COLUMNS[-2:]]
    )
    is_train = readings.ts < readings.groupby("terminal_id").ts.transform(
        "max"
    ) - pd.Timedelta(days=30)
    assert sorted(predictions.power_w) == sorted(readings.power_w[~is_train])
    abs_errors = (predictions.power_w - predictions.pred_power_w).abs()
    assert (
        abs_errors.mean()
        < 0.8 * (predictions.power_w - readings.power_w[is_train].mean()).abs().mean()
    )
    report = read_csv(tmp_path / "validation_error")
    assert len(report) == predictions.hardware_type.nunique(dropna=False)
    assert (report.mae_w * report.reading_count).sum() == approx(abs_errors.sum())

    model = ContainerModel.load(spark, str(tmp_path / "container_model"))
    input_df = predictions_df.drop("pred_power_w")
    assert_same_rows(model.predict(input_df), predictions_df, tolerance=0)
    unseen_category_df = model.predict(
        input_df.withColumn("hardware_type", F.lit("never seen"))
    )
    assert unseen_category_df.where("pred_power_w > 0").count() == len(predictions)


def test_early_warning_applies_tolerance_band_to_compact_forecast(
    result_of, awkward_dir
):
    early_warning = result_of(
        forecasting.compact_early_warning, awkward_dir
    ).to_pandas()
    (_, predictions), (_, history) = early_warning.set_index(HOUR_KEY).groupby("kind")
    loads = (
        run_reference_query("hourly_rollup_compact", awkward_dir)
        .set_index(HOUR_KEY)
        .power_w.sort_index()
    )
    assert history.actual_w.to_dict() == approx(
        loads.groupby("terminal_id").tail(168).to_dict()
    )
    assert history.iloc[:, 2:].isna().all(axis=None)
    forecast = result_of(forecasting.compact_forecast, awkward_dir).to_pandas().dropna()
    expected = forecast.merge(
        run_reference_query("parse_targets", awkward_dir)
    ).set_index(HOUR_KEY)
    assert predictions.pred_power_w.to_dict() == expected.total_power_w.to_dict()
    ratio = loads.reindex(predictions.index) / predictions.pred_power_w
    expected_statuses = pd.cut(
        ratio, [-9e9, 0.85, 1.15, 9e9], labels=["below", "inside", "above"]
    )
    assert list(predictions.status) == list(
        expected_statuses.astype(object).fillna("unknown")
    )
