"""Test that table writes are idempotent and recover from job failures at any stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    column,
    make_reading,
    series,
    make_spark_df,
)
from yardwatt.models.boosting import ModelNotFoundError
from yardwatt.operators import cleaning, rollup
from yardwatt.plans.requests import train_request_model
from yardwatt.schema import HOUR_COLUMNS, HOUR_KEY
from yardwatt.sources import files
from yardwatt.sources.releases import CsvFileSource
from yardwatt.sources.stored import (
    NUM_BUCKETS_CONFIG_KEY,
    PartitionedTable,
    collect_slots_by_day,
)
from yardwatt.streaming import follow, forecasts, telemetry
from yardwatt.streaming.job import merge_partial_sums


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_marker(monkeypatch, marker):
    """Inject a single failure just before writing a marker file whose path contains `marker`."""
    original_write_text = files.write_text

    def write_or_fail(spark, path, text=""):
        if marker in path:
            monkeypatch.undo()
            raise Stopped(path)
        original_write_text(spark, path, text)

    monkeypatch.setattr(files, "write_text", write_or_fail)


def write_input_batch(directory, rows, table_name="container_readings"):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )
    return str(directory)


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path), HOUR_COLUMNS | {"total": "double"}, period_days=1
    )
    partitioned_table.upsert(
        "first", series(spark, [0, 1, 24, 48], total=[1, 1, 1, 1]), HOUR_KEY
    )
    return partitioned_table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    files_before = set(tmp_path.glob("period=*/bucket=*/part-*"))
    updates_df = series(spark, [1, 2], total=[5, 5])
    table.upsert("second", updates_df, HOUR_KEY, collect_slots_by_day(updates_df))
    assert column(table.read(), "total") == [1, 5, 5, 1, 1]
    assert len(files_before & set(tmp_path.glob("period=*/bucket=*/part-*"))) == 2
    assert not list(tmp_path.glob("_staged/*/*"))


def test_compaction_merges_files_and_preserves_rows(spark, table, tmp_path):
    for hour in (2, 3):
        table.insert_new(series(spark, [1, hour], total=[7, 7]), HOUR_KEY)
    assert len(list(tmp_path.glob("period=*/bucket=*/part-*"))) == 5
    table.compact("tidy")
    assert len(list(tmp_path.glob("period=*/bucket=*/part-*"))) == 3
    assert column(table.read(), "total") == [1, 1, 7, 7, 1, 1]


def test_revision_can_empty_partition(spark, table):
    affected_partitions = collect_slots_by_day(series(spark, [0, 24], total=[0, 0]))
    table.revise(
        "second",
        lambda existing_df: existing_df.where("day(ts) = 2"),
        affected_partitions,
    )
    assert column(table.read(), "ts") == [at(24), at(48)]


@pytest.mark.parametrize("marker", ["/complete", "/_applied/"])
def test_interrupted_revision_is_applied_exactly_once(
    spark, table, monkeypatch, marker
):
    def increment_totals():
        updates_df = series(spark, [1, 24], total=[10, 10])
        table.revise(
            "second",
            lambda existing_df: merge_partial_sums(existing_df, updates_df, HOUR_KEY),
            collect_slots_by_day(updates_df),
        )

    fail_before_marker(monkeypatch, marker)
    with pytest.raises(Stopped):
        increment_totals()
    increment_totals()
    increment_totals()
    assert column(table.read(), "total") == [1, 11, 11, 1]


def test_retry_restores_partition_lost_during_overwrite(
    spark, table, monkeypatch, tmp_path
):
    updates_df = series(spark, [1], total=[5])
    fail_before_marker(monkeypatch, "/_applied/")
    with pytest.raises(Stopped):
        table.upsert("second", updates_df, HOUR_KEY, collect_slots_by_day(updates_df))
    min(tmp_path.glob("period=*/bucket=*/part-*")).unlink()
    table.upsert("second", updates_df, HOUR_KEY, collect_slots_by_day(updates_df))
    assert column(table.read(), "total") == [1, 5, 1, 1]


@pytest.mark.parametrize(
    "kind",
    [
        telemetry.HourlyRollupStream,
        telemetry.LatestStateStream,
        forecasts.NaiveForecastStream,
    ],
)
def test_single_terminal_batch_rewrites_only_its_bucket(spark, tmp_path, kind):
    def apply_and_list_files(batch_name, rows):
        kind(spark, str(tmp_path)).apply(
            batch_name, make_spark_df(spark, "container_readings", rows)
        )
        return set(tmp_path.rglob("part-*"))

    files_before = apply_and_list_files(
        "fleet", [make_reading(0, terminal_id=i) for i in range(30)]
    )
    spark.conf.set(NUM_BUCKETS_CONFIG_KEY, "7")
    try:
        replaced_files = files_before - apply_and_list_files(
            "one", [make_reading(1, terminal_id=9)]
        )
    finally:
        spark.conf.unset(NUM_BUCKETS_CONFIG_KEY)
    assert len({path.parent.name for path in files_before}) == 4
    assert len({path.parent.name for path in replaced_files}) == 1
    result = kind(spark, str(tmp_path)).result().toPandas()
    assert result.terminal_id.nunique() == 30
    assert not result.duplicated(HOUR_KEY).any()


def test_backlog_is_processed_in_batches_of_configured_size(spark, tmp_path):
    for hour in range(3):
        source_dir = write_input_batch(tmp_path / "in", [make_reading(hour)])
    loads_df = follow.follow_readings(
        spark, source_dir, "hourly_load", str(tmp_path), files_per_batch=2
    )
    assert loads_df.count() == 3
    assert len(list(tmp_path.glob("hourly_load/_applied/batch-*"))) == 2


@pytest.mark.parametrize(
    "kind, in_one_batch",
    [
        (telemetry.CleanReadingsStream, cleaning.clean),
        (telemetry.HourlyLoadStream, rollup.hourly_load),
        (telemetry.HourlyRollupStream, rollup.hourly_rollup),
    ],
)
def test_stream_restart_does_not_double_count_written_batch(
    spark, tmp_path, kind, in_one_batch
):
    class FailAfterWriteStream(kind):
        def apply(self, batch_name, batch_df):
            super().apply(batch_name, batch_df)
            raise Stopped(batch_name)

    first_batch = [make_reading(0, power_w=-5.0), make_reading(900), make_reading(None)]
    second_batch = [
        make_reading(0, power_w=-7.0),
        make_reading(900, received_at=at(5000)),
    ]
    source_dir = write_input_batch(tmp_path / "in", first_batch)
    job_dir = str(tmp_path / "job")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        FailAfterWriteStream(spark, job_dir).start(source_dir).awaitTermination()
    resumed_stream = kind(spark, job_dir)
    resumed_stream.start(
        write_input_batch(tmp_path / "in", second_batch)
    ).awaitTermination()
    expected_df = in_one_batch(
        make_spark_df(spark, "container_readings", first_batch + second_batch)
    )
    assert_same_rows(resumed_stream.result(), expected_df)


def test_replay_uses_multiple_batches_and_is_idempotent(spark, tmp_path):
    readings_df = make_spark_df(
        spark, "container_readings", [make_reading(hour % 4) for hour in range(48)]
    )
    for _ in range(2):
        loads_df = telemetry.HourlyLoadStream(spark, str(tmp_path)).replay(
            readings_df.coalesce(1)
        )
        assert column(loads_df, "reading_count") == [12] * 4
    assert len(list(tmp_path.glob("hourly_load/_applied/batch-*"))) == 3


def test_readings_with_null_timestamp_are_quarantined(spark, tmp_path):
    source_dir = write_input_batch(
        tmp_path / "in", [make_reading(0), make_reading(None, visit_id="lost")]
    )
    assert (
        follow.follow_readings(
            spark, source_dir, "clean_readings", str(tmp_path)
        ).count()
        == 1
    )
    assert pq.read_table(tmp_path / "quarantine")["visit_id"].to_pylist() == ["lost"]


def test_latest_state_uses_event_time_not_arrival_order(spark, tmp_path):
    def ingest_and_get_state(*rows):
        source_dir = write_input_batch(tmp_path / "in", rows)
        return follow.follow_readings(
            spark, source_dir, "latest_state", str(tmp_path)
        ).first()[2:]

    assert ingest_and_get_state(make_reading(5), make_reading(4, visit_id="v9")) == (
        1000,
        1,
        10,
    )
    assert ingest_and_get_state(
        make_reading(3, visit_id="v8"), make_reading(5.5, ambient_c=20.0)
    ) == (2000, 1, 15)
    assert ingest_and_get_state(
        make_reading(6, power_w=None, ambient_c=None, visit_id=None)
    ) == (0, 0, None)


def test_late_readings_retract_and_raise_alerts(spark, tmp_path):
    targets_dir = write_input_batch(
        tmp_path / "targets", [(1, str(at(200)))], "forecast_targets"
    )

    def ingest_and_get_alerts(*rows):
        source_dir = write_input_batch(tmp_path / "in", rows)
        return column(
            follow.follow_alerts(spark, source_dir, targets_dir, str(tmp_path)),
            "status",
        )

    assert ingest_and_get_alerts(
        make_reading(176), make_reading(200, power_w=400.0)
    ) == ["below"]
    assert ingest_and_get_alerts(make_reading(200, power_w=600.0)) == []
    assert ingest_and_get_alerts(make_reading(32, power_w=100.0)) == ["above"]


def test_zip_files_are_ingested_incrementally(spark, tmp_path):
    partition_dir = tmp_path / "in" / "terminal_id=3"
    partition_dir.mkdir(parents=True)
    archive = awkward.make_zip_archive(
        {"release.csv": f"{awkward.HEADER}\n{awkward.line(0)}"}
    )
    (partition_dir / "cut-off.zip").write_bytes(archive[:50])
    for count in (1, 2):
        (partition_dir / f"{count}.zip").write_bytes(archive)
        loads_df = follow.follow_archives(
            spark, str(partition_dir.parent), str(tmp_path / "job")
        )
        assert list(map(tuple, loads_df.drop("ts").collect())) == [
            (3, count, count, count)
        ]
    assert pq.read_table(tmp_path / "job" / "unusable_archives").num_rows == 1


def test_requests_are_deduplicated_across_runs(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    job_dir = str(tmp_path / "job")
    with pytest.raises(ModelNotFoundError):
        forecasts.PredictionRequestStream(spark, job_dir, model_dir)
    train_request_model(
        spark, write_input_batch(tmp_path / "telemetry", [make_reading(0)]), model_dir
    )
    valid_request = (1, 1, at(0), awkward.VALID_PAYLOAD)
    invalid_request = (2, 1, at(900), "{")
    for requests in ([valid_request], [invalid_request, valid_request]):
        source_dir = write_input_batch(tmp_path / "in", requests, "scoring_requests")
        responses_df = follow.follow_requests(spark, source_dir, model_dir, job_dir)
    assert sorted(map(tuple, responses_df.collect())) == [
        (1, 1, "ok", 1000),
        (2, 1, "invalid", None),
    ]
    invalid_df = forecasts.PredictionRequestStream(
        spark, job_dir, model_dir
    ).invalid_requests()
    assert list(map(tuple, invalid_df.collect())) == [(2, 1, "bad_json")]
