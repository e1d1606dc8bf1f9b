"""Sources return the same rows whether they read from tables or raw files."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward, plain
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    column,
    make_reading,
    make_spark_df,
)
from yardwatt.operators.requests import validate_requests
from yardwatt.queries import ingestion
from yardwatt.schema import MissingColumnsError, UnusableInputError
from yardwatt.sources import archives, inputs
from yardwatt.sources.releases import CsvFileSource
from yardwatt.sources.tables import read_table, table_path


def write_files(directory, suffix, contents):
    directory.mkdir(parents=True)
    for index, content in enumerate(contents):
        if content:
            data = content.encode() if isinstance(content, str) else content
            (directory / f"{index}.{suffix}").write_bytes(data)


def test_archive_ingestion_matches_python_reference(result_of, data_dir):
    expected = [
        {"archive_id": archive["archive_id"], "terminal_id": archive["terminal_id"]}
        | row
        for archive in pq.read_table(
            table_path(data_dir, "release_archives")
        ).to_pylist()
        for row in plain.parse_archive_readings(archive["content"])
    ]
    actual = result_of(ingestion.ingest_release_archives, data_dir)
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_chunking_archive_members_does_not_change_results(
    spark, result_of, awkward_dir
):
    unpacked = archives.unpack(
        read_table(spark, awkward_dir, "release_archives"), piece_size=61
    )
    readings_df = unpacked.readings("archive_id")
    assert_same_rows(
        readings_df, result_of(ingestion.ingest_release_archives, awkward_dir)
    )


def test_unusable_archives_are_reported_with_reason(spark, awkward_dir):
    unusable_df = archives.unpack(
        read_table(spark, awkward_dir, "release_archives")
    ).unusable
    reasons = [
        reason.partition(":")[0]
        for reason in column(unusable_df, "reason", "archive_id")
    ]
    assert reasons[:4] == ["empty member"] * 2 + ["missing columns"] * 2
    assert reasons[4:] == ["no content", *["unreadable"] * 3, "no member release.csv"]


def test_archive_directory_matches_table_source(
    spark, result_of, awkward_dir, tmp_path
):
    write_files(tmp_path / "terminal_id=6", "zip", awkward.make_archives())
    expected = result_of(ingestion.ingest_release_archives, awkward_dir)
    actual_df = inputs.read_telemetry(spark, str(tmp_path))
    assert_same_rows(actual_df.drop("received_at"), expected.drop_columns("archive_id"))


def test_csv_directory_matches_table_source(spark, result_of, awkward_dir, tmp_path):
    write_files(tmp_path / "terminal_id=6", "csv", awkward.make_release_texts())
    source = CsvFileSource.from_folder(spark, str(tmp_path))
    expected_readings = result_of(ingestion.ingest_release_files, awkward_dir)
    assert_same_rows(source.readings(), expected_readings.drop_columns("file_id"))
    nonempty_files_report = result_of(
        ingestion.validate_release_files, awkward_dir
    ).sort_by("file_id")[2:]
    assert_same_rows(
        source.report().drop("file_id"), nonempty_files_report.drop_columns("file_id")
    )


def test_line_endings_and_boms_parse_identically_in_files_and_tables(
    spark, configured, tmp_path
):
    bom = "\N{BYTE ORDER MARK}"
    header = awkward.HEADER.replace("AvPowerCons", "x") + ";AvPowerCons"
    row = f"{awkward.line(0)};7"
    bodies = [
        f"{row}\r",
        f"{row}\r\n{row}\r",
        f"{row}\r\r\n\r",
        f"{bom}\n{row}\r\n{bom}\r\n",
    ]
    texts = [
        f"{prefix}{header}\r\n{body}"
        for prefix in ("", bom, 2 * bom)
        for body in bodies
    ]
    texts += [
        f"\n{bom}{header}\n{row}",
        "\n" * 999 + f"{header}\n{row}",
        f"{header}\r",
        "\r",
        bom,
    ]
    write_files(tmp_path / "terminal_id=1", "csv", texts)
    rows = [(file_id, 1, at(0), text) for file_id, text in enumerate(texts)]
    table_source = CsvFileSource.from_table(make_spark_df(spark, "release_files", rows))
    with configured({"spark.sql.files.maxPartitionBytes": "300"}):
        file_source = CsvFileSource.from_folder(spark, str(tmp_path))
    assert_same_rows(file_source.load().readings, table_source.readings())
    assert_same_rows(
        file_source.report().drop("file_id"), table_source.report().drop("file_id")
    )
    assert set(column(table_source.readings(), "power_w")) == {7.0, None}


def test_mixed_format_directory_is_fully_read_or_rejected(spark, tmp_path):
    csv_text, archived_text = (
        f"{awkward.HEADER}\n{awkward.line(hour)}" for hour in (1, 2)
    )
    (tmp_path / "loose.Csv").write_text(csv_text)
    (tmp_path / "packed.zip").write_bytes(
        awkward.make_zip_archive({"release.csv": archived_text})
    )
    assert column(inputs.read_telemetry(spark, str(tmp_path)), "ts") == [at(1), at(2)]
    with pytest.raises(UnusableInputError, match="csv and zip"):
        inputs.read_releases(spark, str(tmp_path))
    assert inputs.read_archives(spark, f"{tmp_path}/*.zip").count() == 1
    pq.write_table(
        make_arrow_table("container_readings", [make_reading(0)]),
        tmp_path / "table.parquet",
    )
    with pytest.raises(UnusableInputError, match="parquet"):
        inputs.read_telemetry(spark, str(tmp_path))


def test_large_csv_file_is_split_across_partitions(spark, configured, tmp_path):
    path = tmp_path / "release.csv"
    path.write_text(
        "\n".join([awkward.HEADER, *(awkward.line(hour) for hour in range(500))])
    )
    with configured({"spark.sql.files.maxPartitionBytes": "4k"}):
        readings_df = CsvFileSource.from_folder(spark, str(path)).readings()
        actual = (
            readings_df.select("ts", F.spark_partition_id().alias("task"))
            .toArrow()
            .sort_by("ts")
        )
    assert len(actual["task"].unique()) > 5
    assert actual["ts"].to_pylist() == [at(hour) for hour in range(500)]


def test_parse_errors_are_recorded_per_file(spark, awkward_dir):
    loaded = inputs.read_releases(
        spark, table_path(awkward_dir, "release_files")
    ).load()
    assert not any("release_files" in path for df in loaded for path in df.inputFiles())
    rejected = {row.file_id: row for row in loaded.rejected_files.collect()}
    assert sorted(rejected) == [0, 1, 2, 4, 5]
    assert (rejected[4].status, rejected[4].missing) == (
        "missing_columns",
        "AvPowerCons",
    )
    error_counts = Counter(
        (row.file_id, row.fault) for row in loaded.bad_lines.collect()
    )
    assert error_counts == {(8, "too_many_fields"): 2, (9, "unclosed_quote"): 2}


def test_rejects_telemetry_missing_required_column(spark, tmp_path):
    table = make_arrow_table("container_readings", [make_reading(0)])
    pq.write_table(table.drop_columns("supply_c"), tmp_path / "table.parquet")
    with pytest.raises(MissingColumnsError, match="supply_c"):
        inputs.read_telemetry(spark, str(tmp_path / "table.parquet"))
    (tmp_path / "file.csv").write_text(awkward.HEADER.replace("EventTime", "When"))
    with pytest.raises(MissingColumnsError, match="EventTime"):
        inputs.read_telemetry(spark, str(tmp_path / "file.csv"))


def test_logs_warning_for_skipped_files(spark, awkward_dir, caplog):
    releases_path = table_path(awkward_dir, "release_files")
    readings_pdf = inputs.read_telemetry(
        spark, releases_path, needed=["power_w"]
    ).toPandas()
    assert "Skipping 5 files" in caplog.text
    assert list(readings_pdf.dropna(axis=1, how="all")) == [
        "terminal_id",
        "power_w",
        "received_at",
    ]


def test_tables_are_cast_to_declared_schema(spark, tmp_path):
    table = make_arrow_table("container_readings", [make_reading(5)]).drop_columns(
        "energy_wh"
    )
    type_overrides = {
        "ts": pa.timestamp("us", "UTC"),
        "power_w": pa.int32(),
        "terminal_id": pa.int32(),
    }
    schema = pa.schema(
        {
            field.name: type_overrides.get(field.name, field.type)
            for field in table.schema
        }
    )
    pq.write_table(table.cast(schema), tmp_path / "table.parquet")
    expected = make_arrow_table("container_readings", [make_reading(5, energy_wh=None)])
    assert_same_rows(inputs.read_telemetry(spark, str(tmp_path)), expected)


def test_terminal_id_is_optional_in_csv_targets(spark, tmp_path):
    (tmp_path / "one.csv").write_text("timestamp_utc\n2024-01-01T05:00:00Z\n junk \n")
    (tmp_path / "many.csv").write_text("timestamp_utc,terminal_id\n2024-01-01,7\n")
    without_id_df, with_id_df = (
        inputs.read_targets(spark, str(tmp_path / n)) for n in ("one.csv", "many.csv")
    )
    assert list(map(tuple, without_id_df.collect())) == [
        (0, "2024-01-01T05:00:00Z"),
        (0, " junk "),
    ]
    assert list(map(tuple, with_id_df.collect())) == [(7, "2024-01-01")]


def test_submissions_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "7.csv").write_text(
        'pred_p90_kw,timestamp_utc,pred_power_kw\r\n2,a,"1,5"\r\n4,b,3'
    )
    (tmp_path / "8.csv").write_text("timestamp_utc,total_power\nc,9\n")
    rows = sorted(
        map(tuple, inputs.read_submission_rows(spark, str(tmp_path)).collect())
    )
    assert rows == [
        (7, 1, "a", "1,5", "2"),
        (7, 2, "b", "3", "4"),
        (8, 1, "c", None, None),
    ]
    (tmp_path / "predictions.csv").write_text("timestamp_utc\n")
    with pytest.raises(UnusableInputError, match="predictions.csv"):
        inputs.read_submission_rows(spark, str(tmp_path))


def test_requests_allow_very_large_extra_fields(spark):
    extra_fields = [
        f'"n": {"9" * 1500}',
        f'"d": {"[" * 1200}{"]" * 1200}',
        f'"{"k" * 60_000}" : "\\""',
    ]
    extra_fields += [f'"{"k" * 60_000}\\x": 1', f'"{"k" * 60_000}: 1']
    payloads = [f"{{{field}, {awkward.VALID_PAYLOAD[1:]}" for field in extra_fields]
    requests = [
        (request_id, 1, at(0), payload) for request_id, payload in enumerate(payloads)
    ]
    validated_df = validate_requests(make_spark_df(spark, "scoring_requests", requests))
    assert column(validated_df, "error", "request_id") == [None] * 3 + ["bad_json"] * 2
