"""Shuffles are minimized for readings and trees, by far the largest tables."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_reading,
    series,
    make_spark_df,
    write_tables,
)
from yardwatt.models import load
from yardwatt.models.boosting import BoostedModels, ModelSpec, predict_holdout
from yardwatt.operators import cleaning, gathering, insights, rollup
from yardwatt.plans.training_data import export_training_split
from yardwatt.queries import features, forecasting, ingestion, profiles, streams
from yardwatt.queries import series as hourly
from yardwatt.session import checkpoint
from yardwatt.streaming.job import StreamJob


def get_shuffle_schemas(df):
    """Return the schema of each shuffle exchange in the DataFrame's physical plan."""
    schemas = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().catalogString())
        children = node.children()
        nodes.extend(children.apply(index) for index in range(children.size()))
    return schemas


def assert_no_raw_readings_shuffled(shuffle_schemas):
    assert any("ts:array" in schema for schema in shuffle_schemas)
    assert not [
        s for s in shuffle_schemas if "visit_id:" in s and "ts:timestamp_ntz" in s
    ]


@pytest.fixture
def shuffles(spark, configured, monkeypatch):
    """Record the shuffle schemas of writes and checkpoints, with auto-broadcast joins disabled."""
    schemas = []

    def spy_on(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def record_and_call(self, *args, **kwargs):
            schemas.extend(get_shuffle_schemas(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_and_call)

    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    spy_on(DataFrameWriter, "csv", lambda writer: writer._df)
    spy_on(type(spark.range(0)), "checkpoint", lambda df: df)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield schemas


@pytest.fixture
def few_readings(tmp_path):
    rows = [make_reading(0), make_reading(200), make_reading(0, received_at=at(201))]
    return write_tables(
        tmp_path, container_readings=rows, forecast_targets=[(1, str(at(201)))]
    )


def test_small_chunk_and_share_sizes_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(gathering, "CHUNK_BYTES", 1)
    monkeypatch.setattr(gathering, "SHARE_READINGS", 200)
    readings_df = make_spark_df(
        spark, "container_readings", awkward.make_input_tables()["container_readings"]
    )
    duplicated_df = readings_df.union(readings_df.repartition(3))
    expected_df = cleaning.clip_power(
        cleaning.get_timestamped_readings(readings_df).distinct()
    )
    assert_same_rows(cleaning.clean(duplicated_df), expected_df)
    assert_same_rows(
        rollup.hourly_rollup(duplicated_df),
        rollup.aggregate_hourly_measures(expected_df),
    )


def test_repartition_deduplicates_only_when_requested(spark):
    duplicates_df = make_spark_df(
        spark, "container_readings", [make_reading(0)] * 3000
    ).coalesce(1)
    assert (
        gathering.repartition_by_terminal_day(duplicates_df, thin_copies=True).count()
        == 1
    )
    assert gathering.repartition_by_terminal_day(duplicates_df).count() == 3000


def test_upsert_shuffles_bundled_readings(spark, shuffles, few_readings):
    upserted_df = hourly.upsert_hourly_rollup(spark, few_readings)
    assert column(upserted_df, "change_kind") == ["unchanged", "inserted"]
    assert_no_raw_readings_shuffled(shuffles)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_hourly_rollup,
        forecasting.model_forecast,
        streams.stream_clean_readings,
        features.refresh_power_features,
        forecasting.peak_specialist_forecast,
        features.export_training_split,
        profiles.approx_clip_temperatures,
        hourly.filled_timeline,
        features.day_ahead_features,
        hourly.hourly_rollup,
        profiles.customer_energy_cost,
        profiles.load_factors,
    ],
    ids=lambda query: query.__name__,
)
def test_query_does_not_shuffle_raw_readings(spark, shuffles, few_readings, query):
    result_df = query(spark, few_readings)
    assert_no_raw_readings_shuffled(shuffles + get_shuffle_schemas(result_df))


def test_scoring_shuffles_trees_once_without_gain_column(spark, shuffles):
    hourly_df = series(spark, x=list(range(100)), power_w=list(range(100)))
    spec = ModelSpec("predicted_w", ["x"], replace(load.BACKTEST_PARAMS, trees=2))
    model = BoostedModels.fit(
        hourly_df.withColumn("split", F.lit("train")), [spec]
    ).checkpoint()
    (tree_schema,) = (
        schema
        for schema in get_shuffle_schemas(model.predict(hourly_df))
        if "threshold:" in schema
    )
    assert "gain:" not in tree_schema


def test_features_are_sorted_once_for_both_output_files(spark, shuffles, few_readings):
    features.prepare_training_data(spark, few_readings)
    assert_no_raw_readings_shuffled(shuffles)
    assert sum("power_w_lag_168:" in schema for schema in shuffles) == 1


def test_clean_readings_shuffles_unbundled_rows_only_for_sort(
    spark, shuffles, few_readings
):
    assert ingestion.clean_readings(spark, few_readings).count() == 2
    assert ["ts:array" in schema for schema in shuffles] == [False, True]


@pytest.mark.parametrize("pool_bytes, bundles_per_visit", [(2**20, 1), (1, 24)])
def test_visit_readings_are_bundled_across_chunks(
    spark, monkeypatch, pool_bytes, bundles_per_visit
):
    visit_ids = ["a", "b", None]
    readings = [
        make_reading(h, visit_id=v, power_w=h + n)
        for h in range(24)
        for n, v in enumerate(visit_ids)
    ]
    readings_df = cleaning.get_timestamped_readings(
        make_spark_df(spark, "container_readings", readings)
    )

    def map_hourly_batches(self, func, schema):
        batches = self.toArrow().combine_chunks().to_batches(len(visit_ids))
        return pa.Table.from_batches(func(batches)).to_pylist()

    monkeypatch.setattr(type(readings_df), "mapInArrow", map_hourly_batches)
    monkeypatch.setattr(gathering, "CHUNK_BYTES", 1)
    monkeypatch.setattr(gathering, "POOL_BYTES", pool_bytes, raising=False)
    bundles = gathering._bundle_readings(readings_df, thin_copies=True)
    assert len(bundles) == bundles_per_visit * len(visit_ids)
    for n, visit_id in enumerate(visit_ids):
        visit_bundles = [b for b in bundles if b["visit_id"] == visit_id]
        pairs = [pair for b in visit_bundles for pair in zip(b["ts"], b["power_w"])]
        assert pairs == [(at(h), h + n) for h in range(24)]


@pytest.fixture
def large_fleet(spark):
    """Return three hours of rows for 30,000 synthetic visits, in arrival order."""
    visit_id = F.md5((F.col("id") % 30_000).cast("string")).alias("visit_id")
    received_at = F.lit(str(at(0))).cast("timestamp_ntz").alias("received_at")
    return spark.range(90_000, numPartitions=1).select(visit_id, received_at)


def assert_ids_are_stored_once(path):
    id_metadata = pq.read_metadata(path).row_group(0).column(0)
    assert id_metadata.num_values == 90_000
    assert id_metadata.total_uncompressed_size < 1.5 * 30_000 * 36


def test_replayed_file_dictionary_encodes_visit_ids(
    spark, large_fleet, monkeypatch, tmp_path
):
    class NoOpStreamJob(StreamJob):
        name = "idle"

        def apply(self, batch_name, batch):
            pass

        def result(self):
            return None

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    NoOpStreamJob(spark, str(tmp_path)).replay(large_fleet, batches=1)
    (replayed_path,) = tmp_path.glob("replayed/idle/*.parquet")
    assert_ids_are_stored_once(replayed_path)


def test_fit_shuffles_single_precision_and_saves_trees_with_zstd(
    spark, shuffles, tmp_path
):
    values = [hour / 3 for hour in range(100)]
    train_df = series(spark, x=values, power_w=values).withColumn(
        "split", F.lit("train")
    )
    spec = ModelSpec("predicted_w", ["x"], replace(load.BACKTEST_PARAMS, trees=2))
    BoostedModels.fit(train_df, [spec]).save(str(tmp_path))
    (input_schema,) = shuffles
    assert "x:float" in input_schema and "double" not in input_schema
    file_metadata = (
        pq.read_metadata(path) for path in tmp_path.glob("trees/*.parquet")
    )
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}


def test_release_merge_shuffles_bundled_readings(spark, shuffles, awkward_dir):
    merged_df = ingestion.merge_release_readings(spark, awkward_dir)
    assert not merged_df.filter("file_id IS NOT NULL").isEmpty()
    assert_no_raw_readings_shuffled(shuffles)
    assert sum("visit_id:string" in schema for schema in shuffles) == 2


def test_training_split_is_sorted_without_shuffling_features(
    spark, shuffles, configured, tmp_path
):
    rows = [
        make_reading(hour, terminal_id=terminal)
        for hour in range(200)
        for terminal in range(9)
    ]
    telemetry_path = (
        f"{write_tables(tmp_path, container_readings=rows)}/container_readings.parquet"
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_training_split(spark, telemetry_path, str(tmp_path), validation_days=1)
    assert not [schema for schema in shuffles if "power_w_lag_168:" in schema]
    for split, hours in {
        "train": range(168, 175),
        "validation": range(175, 200),
    }.items():
        part_files = sorted((tmp_path / split).glob("part-*"))
        keys = [
            line.split(",")[:2]
            for path in part_files
            for line in path.read_text().splitlines()[1:]
        ]
        assert len(part_files) > 1
        assert keys == [
            [str(terminal), str(at(hour))] for terminal in range(9) for hour in hours
        ]


def test_skips_fit_for_series_without_holdout_rows(spark):
    hourly_df = series(spark, x=list(range(100)), power_w=list(range(100)))
    # The weight column does not exist, so any attempt to fit would fail.
    spec = ModelSpec("predicted_w", ["x"], load.BACKTEST_PARAMS, weight="absent")
    assert (
        predict_holdout(hourly_df.withColumn("split", F.lit("train")), [spec]).collect()
        == []
    )


def test_load_factors_shuffle_one_row_per_terminal_and_factor(spark, configured):
    ascending = list(range(48))
    hourly_df = series(
        spark, **dict.fromkeys(rollup.HOURLY_MEASURES, ascending)
    ).repartition(4)
    weather_df = series(
        spark, range(24, 72), air_temp_c=ascending, wind_ms=ascending[::-1]
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        factors_df = insights.correlate_load_factors(hourly_df, weather_df)
        factor_stats = {
            row.factor: (row.hours, round(row.correlation or 0))
            for row in factors_df.collect()
        }
    assert (factor_stats["ambient_c"], factor_stats["wind_ms"]) == ((48, 1), (24, -1))
    node = factors_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert (
        node.metrics().apply("shuffleRecordsWritten").value() == len(factor_stats) == 10
    )


def count_shuffled_rows(df, column_name):
    """Count the shuffled rows that include the given column in an executed, non-adaptive plan."""
    row_count = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and column_name in node.schema().fieldNames():
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes.extend(children.apply(index) for index in range(children.size()))
    return row_count


def test_specialist_forecast_shuffles_training_rows_once_and_no_trees(
    spark, configured, tmp_path
):
    rows = [make_reading(hour, power_w=1000.0 + hour % 24) for hour in range(200)]
    input_dir = write_tables(
        tmp_path, container_readings=rows, forecast_targets=[(1, str(at(200)))]
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        forecast_df = forecasting.peak_specialist_forecast(spark, input_dir)
        (prediction,) = forecast_df.collect()
    assert prediction.specialist_power_kw > prediction.main_power_kw
    assert count_shuffled_rows(forecast_df, "threshold") == 0
    assert count_shuffled_rows(forecast_df, "peak_weight") == len(range(168, 201))


@pytest.mark.parametrize("rows_per_task, trees_sent", [(100, 0), (50, 2 * 2 * 4)])
def test_lazy_fit_shuffles_trees_only_for_skewed_terminals(
    spark, configured, rows_per_task, trees_sent
):
    def make_terminal_df(terminal_id, num_hours, split, weight):
        values = [hour / 3 for hour in range(num_hours)]
        df = series(spark, x=values, power_w=values[::-1], weight=[weight] * num_hours)
        terminal_id_col = F.lit(terminal_id).cast("bigint")
        return df.withColumns({"terminal_id": terminal_id_col, "split": F.lit(split)})

    skewed_df = make_terminal_df(1, 100, "train", 2.0)
    null_weight_df = make_terminal_df(2, 50, "train", None)
    untrained_df = make_terminal_df(3, 5, "target", 1.0)
    unscored_df = make_terminal_df(4, 30, "train", 1.0)
    null_id_df = make_terminal_df(None, 30, "train", 1.0)
    early_stopping_df = make_terminal_df(5, 40, "train", 1.0).union(
        make_terminal_df(5, 10, "validation", 1.0)
    )
    combined_df = (
        skewed_df.union(null_weight_df)
        .union(untrained_df)
        .union(unscored_df)
        .union(null_id_df)
    )
    hourly_df = checkpoint(combined_df.union(early_stopping_df).coalesce(2))
    targets_df = hourly_df.filter("terminal_id IS DISTINCT FROM 4").union(untrained_df)
    base_spec = ModelSpec(
        "plain_w", ["x"], replace(load.BACKTEST_PARAMS, trees=3, patience=2)
    )
    models = BoostedModels.fit(
        hourly_df, [base_spec, replace(base_spec, name="weighted_w", weight="weight")]
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        scored_df = models.predict(targets_df, rows_per_task=rows_per_task)
        assert len(scored_df.collect()) == 210
    assert count_shuffled_rows(scored_df, "threshold") == trees_sent
    assert_same_rows(scored_df, models.checkpoint().predict(targets_df), tolerance=0)
