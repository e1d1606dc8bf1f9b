"""Test the query plan properties required to handle large and skewed datasets."""

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_reading,
    run_sql,
    series,
    write_tables,
)
from yardwatt import session
from yardwatt.models import load
from yardwatt.models.boosting import BoostedModels, ModelSpec
from yardwatt.operators import timeline
from yardwatt.operators.features import build_train_and_target_features
from yardwatt.operators.skew import join_lookup, add_group_row_number, salted_join
from yardwatt.queries import baselines, features, forecasting, profiles, sql
from yardwatt.queries import series as hourly
from yardwatt.sources.tables import read_table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by AQE."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def test_hourly_load_uses_column_pruning_and_predicate_pushdown(
    spark, configured, sample_dir
):
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(hourly.hourly_load_kw(spark, sample_dir))
    assert (
        "ReadSchema: struct<terminal_id:bigint,ts:timestamp_ntz,power_w:double>" in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(ts\)", plan)
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [
        baselines.seasonal_naive_forecast,
        baselines.as_received_forecast,
        baselines.calibrated_p90,
        baselines.compare_naive_blends,
        baselines.daily_peak_hours,
        features.backtest_features,
        features.hardware_mix_features,
        forecasting.holdout_backtest,
        hourly.timeline_gaps,
        profiles.approx_distinct_counts,
        profiles.correlation_matrix,
    ],
    ids=lambda query: query.__name__,
)
def test_readings_are_scanned_once_without_single_partition_shuffle(
    spark, configured, awkward_dir, query
):
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(query(spark, awkward_dir))
    assert plan.count("container_readings.parquet") == 1
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )


def test_feature_windows_share_one_shuffle(spark, configured, awkward_dir):
    with configured(NO_BROADCAST):
        plan = get_final_plan(features.training_table(spark, awkward_dir))
    between_windows = plan[plan.index("Window [") : plan.rindex("Window [")]
    assert "Exchange" not in between_windows


@pytest.fixture
def hot_rows(spark, configured):
    """Yield a DataFrame with a third of its rows on one key, with low AQE thresholds and no broadcast."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997).alias("key")
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(NO_BROADCAST | skew_conf):
        yield spark.range(0, 60_000, numPartitions=8).select("id", key)


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "query",
    [
        features.prepare_training_data,
        features.day_ahead_features,
        features.weather_lag_features,
    ],
    ids=lambda query: query.__name__,
)
def test_blocks_shorter_than_lags_preserve_results(
    spark, monkeypatch, awkward_dir, query
):
    monkeypatch.setattr(timeline, "BLOCK_HOURS", 100)
    assert_same_rows(
        query(spark, awkward_dir),
        run_sql(sql.build_statement(query.__name__), awkward_dir),
    )


def test_far_future_target_causes_no_skew_or_extra_feature_rows(spark, tmp_path):
    century_hours = 876_600
    input_dir = write_tables(
        tmp_path,
        container_readings=[make_reading(hour) for hour in range(200)],
        forecast_targets=[(1, str(at(century_hours)))],
    )
    timeline_df = hourly.filled_timeline(spark, input_dir)
    assert timeline_df.count() == century_hours + 1
    assert max_partition_rows(timeline_df) < century_hours / 4
    targets_df = read_table(spark, input_dir, "forecast_targets")
    rows = (
        build_train_and_target_features(
            hourly.hourly_rollup(spark, input_dir), targets_df
        )
        .sort("ts")
        .collect()
    )
    assert [row.split for row in rows] == ["train"] * 32 + ["target"]
    assert (rows[-1].power_w_lag_24, rows[-1].ambient_c_lag_24) == (None, 10)
    assert (
        timeline.with_lookback(series(spark, [0, century_hours], x=[1, 2]), 191).count()
        == 193
    )


def test_join_to_aggregated_lookup_splits_skewed_partition(hot_rows):
    assert "skew=true" in get_final_plan(
        join_lookup(hot_rows, hot_rows.groupBy("key").count(), "key")
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(hot_rows):
    lookup_df = (
        hot_rows.filter("key < 900").groupBy("key").agg(F.min("id").alias("first_id"))
    )
    joined_df = salted_join(hot_rows, lookup_df, "key", salt_by=["id"])
    assert max_partition_rows(joined_df) < 10_000
    assert_same_rows(joined_df, hot_rows.join(lookup_df, "key", "left"))


def test_row_numbers_are_exact_when_group_spans_range_partitions(spark, configured):
    df = spark.range(3000).selectExpr("id", "id % 50 > 0 AS hot", "hash(id) AS v")
    sort_cols = [(F.col("v") % 7).desc(), "id"]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = add_group_row_number(df, ["hot"], sort_cols, "place").toArrow()
    expected_row_number = F.row_number().over(
        Window.partitionBy("hot").orderBy(*sort_cols)
    )
    assert_same_rows(ranked, df.withColumn("place", expected_row_number))


def test_large_terminal_is_scored_across_multiple_tasks(spark):
    hourly_df = series(spark, x=list(range(400)), power_w=list(range(400)))
    spec = ModelSpec("predicted_w", ["x"], replace(load.BACKTEST_PARAMS, trees=5))
    model = BoostedModels.fit(
        hourly_df.withColumn("split", F.lit("train")), [spec]
    ).checkpoint()
    scored_df = model.predict(hourly_df, rows_per_task=25)
    assert max_partition_rows(scored_df) < 400 / 3
    assert_same_rows(scored_df, model.predict(hourly_df))


def test_cluster_session_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)
