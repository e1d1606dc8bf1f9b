"""Small test cases with hand-calculated expected results."""

from pytest import approx

from tests.support import at, column, make_reading, series, make_spark_df, write_tables
from yardwatt.operators.features import build_compact_target_features
from yardwatt.queries import baselines, features, profiles


def test_late_arriving_reading_affects_only_hindsight_forecast(spark, tmp_path):
    late_reading = make_reading(176, visit_id="v2", power_w=3000.0, received_at=at(200))
    readings = [make_reading(32, power_w=2000.0), make_reading(176), late_reading]
    targets = [(1, str(at(200)))]
    input_dir = write_tables(
        tmp_path, container_readings=readings, forecast_targets=targets
    )
    row = baselines.as_received_forecast(spark, input_dir).first()
    assert (row.pred_power_kw, row.hindsight_power_kw) == approx((0.7 + 0.6, 2.8 + 0.6))
    assert (row.basis, row.late_readings) == ("blend", 1)


def test_margin_is_90th_percentile_of_historical_errors(spark, tmp_path):
    # The second day exceeds the first by 1, 2 and 6 kW.
    kw_by_hour = {0: 1, 1: 1, 2: 1, 24: 2, 25: 3, 26: 7}
    readings = [
        make_reading(hour, power_w=1000.0 * kw) for hour, kw in kw_by_hour.items()
    ]
    targets = [(1, str(at(49)))]
    input_dir = write_tables(
        tmp_path, container_readings=readings, forecast_targets=targets
    )
    assert baselines.calibrated_p90(spark, input_dir).first()[2:] == approx(
        (3, 8.2, 5.2, 3)
    )


def test_hardware_target_encoding_uses_only_pre_holdout_power(spark, tmp_path):
    train_samples = [("A", 1000.0), ("A", 2000.0), ("B", 6000.0)]
    readings = [
        make_reading(0, hardware_type=hardware, power_w=watts)
        for hardware, watts in train_samples
    ]
    readings += [
        make_reading(999, hardware_type=hardware, power_w=9e9)
        for hardware in ("A", "new", None)
    ]
    input_dir = write_tables(tmp_path, container_readings=readings)
    hourly_rows = (
        features.hardware_target_encoding(spark, input_dir).sort("ts").collect()
    )
    assert [row[2:] for row in hourly_rows] == [
        (3, 0, 9000),
        (3, 2, 1500 + 3000 + 3000),
    ]


def test_sensor_bias_and_weather_lags(spark, tmp_path):
    readings = [
        make_reading(0, ambient_c=12.0),
        make_reading(0, ambient_c=16.0),
        make_reading(24, ambient_c=21.0),
    ]
    station_temps = [
        (-500, 3.0),
        (0.2, 9.0),
        (0.2, 9.0),
        (0.7, 11.0),
        (24, 20.0),
        (900, 99.0),
    ]
    weather = [(1, at(hour), temp_c, None) for hour, temp_c in station_temps]
    input_dir = write_tables(
        tmp_path, container_readings=readings, weather_observations=weather
    )
    assert profiles.ambient_sensor_bias(spark, input_dir).collect() == [
        (1, 1, 0, 3, 3, 6)
    ]
    lagged_df = features.weather_lag_features(spark, input_dir)
    assert column(lagged_df, "air_temp_c") == [10, *[None] * 23, 20]
    assert column(lagged_df, "air_temp_c_lag_24") == [3] * 24 + [10]


def test_detects_meter_resets_within_day_and_across_all_null_day(spark, tmp_path):
    meter_values = [
        (0, 1),
        (1, 3),
        (1, 2),
        (1.5, 1),
        (2, None),
        (3, 4),
        (30, None),
        (50, 2),
    ]
    readings = [
        make_reading(hour, energy_total_wh=kwh and 1000.0 * kwh)
        for hour, kwh in meter_values
    ]
    audit_df = profiles.visit_energy_audit(
        spark, write_tables(tmp_path, container_readings=readings)
    )
    assert audit_df.collect() == [(1, "v1", at(0), at(50), 51, 6, 8, 2, 3 + 4 + 2, 1)]


def test_attributes_load_change_to_arrivals_departures_and_ongoing_visits(
    spark, tmp_path
):
    loads = [
        (0, "stays", 2),
        (0, "leaves", 3),
        (0, None, 1),
        (24, "stays", 6),
        (24, "comes", 5),
    ]
    readings = [
        make_reading(hour, visit_id=visit, power_w=1000.0 * kw)
        for hour, visit, kw in loads
    ]
    readings.append(make_reading(24.5, visit_id="silent", power_w=None))
    input_dir = write_tables(tmp_path, container_readings=readings)
    changes_df = profiles.load_change_attribution(spark, input_dir)
    assert changes_df.collect() == [(1, at(24), 5, 2, 1, 1, 5, 3, 4, -1)]


def test_imputes_missing_lag_with_reference_mean_when_available(spark):
    hourly_df = series(spark, power_w=[1, 3, 8], ambient_c=[5] * 3, visit_count=[1] * 3)
    targets_df = make_spark_df(spark, "forecast_targets", [(1, str(at(26)))])
    for reference_df, expected_mean in (
        (None, 4),
        (hourly_df.filter("power_w < 8"), 2),
        (hourly_df.limit(0), 4),
    ):
        row = build_compact_target_features(hourly_df, targets_df, reference_df).first()
        assert (row.power_w_lag_24, row.power_w_lag_168) == (8, expected_mean)
