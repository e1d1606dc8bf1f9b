"""Jobs for exploratory analysis and profiling of telemetry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yardwatt.operators import profiling, rollup, timeline
from yardwatt.schema import HOUR_KEY
from yardwatt.session import checkpoint, run_concurrently
from yardwatt.sources import files
from yardwatt.sources.inputs import read_telemetry
from yardwatt.sources.outputs import write_csv

REPORTS = {
    "profile_columns": profiling.profile_columns,
    "profile_numeric": profiling.profile_numeric,
    "value_counts": profiling.value_counts,
    "correlation_matrix": profiling.correlation_matrix,
}


def explore_telemetry(spark: SparkSession, telemetry: str, output: str) -> DataFrame:
    """Write profiling reports and a per-terminal summary; record completion in ``status.txt``."""
    readings = read_telemetry(spark, telemetry)
    status_path = f"{output}/status.txt"
    files.write_text(spark, status_path, "Profiling has not finished.\n")

    def write_report(name: str) -> None:
        write_csv(REPORTS[name](readings), output, name)

    run_concurrently(spark, *(partial(write_report, name) for name in REPORTS))
    summary = checkpoint(profiling.terminal_summary(readings))
    write_csv(summary, output, "terminal_summary", order=["terminal_id"])
    files.write_text(spark, status_path, "Profiling is complete.\n")
    return summary


def export_occupancy(spark: SparkSession, telemetry: str, output: str) -> DataFrame:
    """Write ``occupancy``, a gap-filled hourly count of plugged-in containers, for plotting."""
    series = checkpoint(
        timeline.occupancy(rollup.hourly_rollup(read_telemetry(spark, telemetry)))
    )
    write_csv(series, output, "occupancy", order=HOUR_KEY)
    return series
