"""Test that sketches and samples stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_reading,
    run_sql,
    make_spark_df,
    write_tables,
)
from yardwatt.operators import profiling, sketches
from yardwatt.queries import profiles, sql
from yardwatt.sources.tables import read_table, table_path


def assert_within_rank_error(values, estimate, quantile, rank_error):
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approx_quartiles_are_within_rank_error(result_of, data_dir):
    readings = run_sql(sql.build_statement("numeric_readings"), data_dir)
    all_values = np.array(readings["numbers"].to_pylist(), dtype=float)
    terminal_ids = readings["terminal_id"].to_numpy()
    rows = result_of(profiles.approx_profile_quantiles, data_dir).to_pylist()
    estimates = {(row["terminal_id"], row["column_name"]): row for row in rows}
    for terminal_id in (None, *set(terminal_ids)):
        group_values = (
            all_values
            if terminal_id is None
            else all_values[terminal_ids == terminal_id]
        )
        for name, values in zip(profiling.NUMERIC_COLUMNS, group_values.T):
            values = values[~np.isnan(values)]
            if len(values):
                row = estimates.pop((terminal_id, name))
                assert row["value_count"] == len(values)
                assert (row["min_value"], row["max_value"]) == (
                    values.min(),
                    values.max(),
                )
                for label, quantile in profiling.QUARTILES.items():
                    assert_within_rank_error(values, row[label], quantile, 0.001)
    assert not estimates


def test_sketches_stay_within_rank_error_after_compression(spark):
    num_rows = 600_000
    value_col = (F.col("id") * 7919 % num_rows).cast("double")
    template_df = make_spark_df(
        spark,
        "container_readings",
        [make_reading(0), make_reading(24), make_reading(48)],
    )
    expanded_df = spark.range(num_rows).join(
        template_df, F.col("id") % 3 == F.day("ts") - 1
    )
    readings_df = expanded_df.withColumn("ambient_c", value_col)
    values = np.arange(num_rows)
    for row in (
        sketches.approx_quartiles(readings_df)
        .filter("column_name = 'ambient_c'")
        .collect()
    ):
        assert (row.value_count, row.min_value, row.max_value) == (
            num_rows,
            0,
            num_rows - 1,
        )
        for label, quantile in profiling.QUARTILES.items():
            assert_within_rank_error(values, row[label], quantile, 0.001)
    lower, upper = sketches.estimate_spike_bounds(readings_df).first().ambient_c_bounds
    assert_within_rank_error(values, lower, 0.001, 0.0002)
    assert_within_rank_error(values, upper, 0.999, 0.0002)


def test_approx_distinct_counts_are_within_five_percent(result_of, data_dir):
    exact = run_sql(sql.build_statement("distinct_counts"), data_dir)
    sort_keys = [("terminal_id", "ascending"), ("load_date", "ascending")]
    exact = exact.sort_by(sort_keys).to_pydict()
    estimated = (
        result_of(profiles.approx_distinct_counts, data_dir)
        .sort_by(sort_keys)
        .to_pydict()
    )
    for name in ("terminal_id", "load_date", "row_count"):
        assert estimated[name] == exact[name]
    for name in sketches.ID_COUNTS:
        for estimate, count in zip(estimated[name], exact[name]):
            assert abs(estimate - count) <= 0.05 * count


def test_sampling_is_deterministic_and_draws_from_full_table(
    spark, configured, sample_dir
):
    sample = profiles.sample_readings(spark, sample_dir).toArrow()
    with configured({"spark.sql.files.maxPartitionBytes": "64k"}):
        assert_same_rows(profiles.sample_readings(spark, sample_dir), sample)
    table = pq.read_table(table_path(sample_dir, "container_readings"))
    index_by_row = {repr(row): index for index, row in enumerate(table.to_pylist())}
    sampled_indices = [index_by_row[repr(row)] for row in sample.to_pylist()]
    assert len(set(sampled_indices)) == 10
    assert max(sampled_indices) - min(sampled_indices) > len(table) / 2


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    rows = [make_reading(0)] * 500 + [
        make_reading(hour, terminal_id=2) for hour in range(500)
    ]
    readings_df = read_table(
        spark, write_tables(tmp_path, container_readings=rows), "container_readings"
    )
    sample_counts = Counter(
        row.terminal_id
        for row in profiling.sample_rows(readings_df, size=200).collect()
    )
    assert 75 < sample_counts[1] < 125
    assert profiling.sample_rows(readings_df, size=5000).count() == 1000
