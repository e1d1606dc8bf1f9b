"""Unit tests for operator edge cases, with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import at, column, make_reading, series, make_spark_df
from yardwatt.functions.statistics import pearson_correlation
from yardwatt.operators import (
    cleaning,
    features,
    insights,
    naive,
    rollup,
    scoring,
    splits,
    timeline,
)
from yardwatt.schema import MissingColumnsError

VALUES_WITH_GAPS = [None, 10, None, None, 40, None]


@pytest.fixture
def dirty(spark):
    other_container = {
        "visit_id": "v2",
        "customer_id": None,
        "container_id": "c2",
        "ambient_c": 13.0,
    }
    rows = [
        make_reading(0, power_w=1000.5),
        make_reading(0, power_w=1000.5, received_at=at(99)),
        make_reading(0, power_w=-5.0, **other_container),
        make_reading(0, power_w=-7.0, **other_container),
        make_reading(1, power_w=None, ambient_c=14.0),
        make_reading(None, power_w=900.0),
        make_reading(3, power_w=2000.0, ambient_c=18.0),
    ]
    return make_spark_df(spark, "container_readings", rows)


@pytest.fixture
def ramp(spark):
    return series(spark, power_w=list(range(200)))


def test_clean_deduplicates_before_clipping_power(dirty):
    assert column(cleaning.clean(dirty), "power_w", "power_w") == [
        0,
        0,
        1000.5,
        2000,
        None,
    ]


def test_rollup_counts_rows_and_distinct_ids(dirty):
    hourly = rollup.hourly_rollup(dirty).toArrow().sort_by("ts").to_pydict()
    assert hourly["power_w"] == [1000.5, 0, 2000]
    assert [hourly[name][0] for name in rollup.COUNTS] == [3, 2, 1]
    assert hourly["ambient_c"] == [12, 14, 18]
    assert hourly["ambient_c_std"] == [approx(3**0.5), None, None]


def test_hourly_load_uses_raw_readings_and_skips_hours_without_power(dirty):
    assert column(rollup.hourly_load(dirty), "load_kw") == [1.989, 2.0]


def test_clean_allows_only_optional_columns_to_be_missing(dirty):
    assert column(cleaning.clean(dirty.drop("stack_tier")), "stack_tier") == [None] * 5
    with pytest.raises(MissingColumnsError, match="power_w, ambient_c"):
        cleaning.clean(dirty.drop("ambient_c", "power_w"))


def test_winsorize_interpolates_bounds_and_preserves_nulls(spark):
    clipped_df = timeline.winsorize(series(spark, v=[1, 2, 3, 10, None]), ["v"])
    assert column(clipped_df, "v") == [approx(1.003), 2, 3, approx(9.979), None]


def test_linear_stepwise_and_forward_fill(spark):
    df = series(
        spark,
        line=VALUES_WITH_GAPS,
        step=VALUES_WITH_GAPS,
        causal=VALUES_WITH_GAPS,
        never=[None] * 6,
    )
    df = timeline.fill_both_ways(df, linear=["line", "never"], stepwise=["step"])
    filled = timeline.forward_fill(df, ["causal"]).toArrow().sort_by("ts").to_pydict()
    assert filled["line"] == approx([10, 10, 20, 30, 40, 40])
    assert filled["step"] == [10, 10, 10, 10, 40, 40]
    assert filled["causal"] == [None, 10, 10, 10, 40, 40]
    assert filled["never"] == [None] * 6


def test_densify_expands_multi_year_gap_to_hourly_rows(spark):
    dense_df = timeline.densify(series(spark, [0, 8192, 30_000], power_w=[1, 2, 3]))
    assert column(dense_df, "ts") == [at(hour) for hour in range(30_001)]
    assert column(dense_df.filter("observed"), "power_w") == [1, 2, 3]


def test_rolling_statistics_require_min_periods(ramp):
    rolling_stats = features.add_rolling_power(ramp).toArrow().sort_by("ts").to_pydict()
    day_mean, day_std, week_mean = (
        rolling_stats[name] for name in features.ROLLING_POWER
    )
    assert (day_mean[28], day_mean[29], day_mean[199]) == (None, 2.5, 163.5)
    assert (day_std[28], day_std[29], day_std[199]) == (
        None,
        approx(3.5**0.5),
        approx(50**0.5),
    )
    assert (week_mean[46], week_mean[47], week_mean[199]) == (None, 11.5, 91.5)


def test_time_split_assigns_cutoff_hour_to_validation(ramp):
    assert (
        column(splits.time_split(ramp, days=1), "split")
        == ["train"] * 175 + ["validation"] * 25
    )


def test_walk_forward_folds_train_on_past_data_only(ramp):
    counts_df = (
        splits.build_walk_forward_folds(ramp, folds=2, days=1)
        .groupBy("fold", "split")
        .count()
    )
    expected = [
        (1, "train", 152),
        (1, "validation", 24),
        (2, "train", 176),
        (2, "validation", 24),
    ]
    assert sorted(map(tuple, counts_df.collect())) == expected


def test_peak_weights_come_from_train_rows_only(spark):
    df = splits.time_split(series(spark, power_w=[1, 2, 3, 10, 500]), days=0)
    assert column(splits.add_peak_weights(df), "sample_weight") == [1, 1, 1, 2, None]


def test_random_split_is_exact_and_ignores_partitioning(spark):
    df = series(spark, power_w=list(range(2001)))
    labels = column(splits.random_split(df), "subset")
    assert labels.count("test") == 401
    assert 0.4 < labels[:1000].count("test") / 401 < 0.6
    assert column(splits.random_split(df.repartition(7, "power_w")), "subset") == labels
    assert column(splits.random_split(df, seed=1), "subset") != labels


def test_correlation_drops_nulls_pairwise_and_is_null_for_constant_column(spark):
    df = series(spark, x=[1, 2, 3, 9], y=[1, 3, 2, None], flat=[0.1, 0.1, 0.1, 7])
    assert tuple(
        df.agg(pearson_correlation("x", "y"), pearson_correlation("flat", "y")).first()
    ) == (approx(0.5), None)


def test_naive_forecast_gives_full_weight_to_only_available_lag(spark):
    df = series(
        spark, day_ago_kw=[100, 100, None, None], week_ago_kw=[200, None, 200, None]
    )
    forecast_df = naive.add_forecast(df)
    assert column(forecast_df, "pred_power_kw") == approx([130, 100, 200, 0])
    assert column(forecast_df, "basis") == ["blend", "day", "week", "none"]


def test_forecast_metrics_after_applying_floors(spark):
    raw_df = series(
        spark,
        actual_kw=[100, 200, 300, 400, 500],
        pred_power_kw=[110, 190, 330, 380, 450],
        pred_p90_kw=[105, 230, 340, 420, 460],
    )
    floored_df = scoring.apply_floors(raw_df)
    assert column(floored_df, "pred_p90_kw") == approx([115.5, 230, 346.5, 420, 472.5])
    scores = scoring.compute_peak_aware_scores(floored_df, ["terminal_id"]).first()
    assert tuple(scores) == approx((1, 5, 420, 24, 50, 7.19, 28.438))
    metrics = scoring.compute_regression_metrics(floored_df, ["terminal_id"]).first()
    assert tuple(metrics) == approx((1, 5, 24, 8, 800**0.5, 0.96, 8, 92))


def test_insights_apply_to_any_forecast(spark):
    forecast_df = series(
        spark,
        pred_power_kw=[100, 100, 100, 200, None],
        pred_p90_kw=[110, 160, 110, 220, None],
        actual_kw=[115, 116, 84, None, 50],
    )
    statuses = column(insights.add_tolerance_band(forecast_df), "status")
    assert statuses == ["inside", "above", "below", "unknown", "unknown"]
    peaks_df = insights.rank_daily_peak_hours(
        forecast_df, history=series(spark, load_kw=[150, 150])
    )
    assert column(peaks_df, "risk", order="day_rank") == ["likely", "possible"]
    assert column(
        insights.compute_energy_cost(forecast_df), "cost_eur", order="forecast_date"
    ) == [100, 100]


def test_day_ahead_features_ignore_last_day_and_other_terminals(spark):
    def make_history_reading(hour, **overrides):
        return make_reading(hour, power_w=float(hour), ambient_c=hour % 7.0) | overrides

    history_rows = [make_history_reading(hour) for hour in range(370) if hour % 11]
    future_rows = [
        make_history_reading(h, power_w=9e9, ambient_c=3.3, visit_id="x")
        for h in range(377, 401)
    ]
    other_terminal_rows = [
        make_history_reading(hour, terminal_id=2, ambient_c=99.0) for hour in range(401)
    ]
    targets_df = make_spark_df(
        spark, "forecast_targets", [(1, str(at(hour))) for hour in (370, 400)]
    )

    def get_features_at_hour_400(rows):
        hourly_df = rollup.hourly_rollup(
            make_spark_df(spark, "container_readings", rows)
        )
        features_df = features.day_ahead_features(hourly_df, targets_df).filter(
            F.col("split") == "target"
        )
        return (
            features_df.orderBy(F.desc("ts"))
            .select(*features.DAY_AHEAD_FEATURES)
            .first()
        )

    assert get_features_at_hour_400(
        history_rows + future_rows + other_terminal_rows
    ) == get_features_at_hour_400(history_rows)
