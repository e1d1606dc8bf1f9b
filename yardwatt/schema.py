"""Schemas of the input tables.

Every terminal is one time series. All timestamps are UTC and stored without a time zone.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.times import instant_to_utc

HOUR_COLUMNS = {"terminal_id": "bigint", "ts": "timestamp_ntz"}
HOUR_KEY = list(HOUR_COLUMNS)

# A forecast is a point estimate and an upper estimate that targets the 90th percentile (P90).
PREDICTION_COLUMNS = ("pred_power_kw", "pred_p90_kw")

READING_SCHEMA = {
    "terminal_id": "bigint",
    "visit_id": "string",
    "customer_id": "string",
    "container_id": "string",
    "hardware_type": "string",
    "ts": "timestamp_ntz",
    "power_w": "double",
    "energy_wh": "double",
    "energy_total_wh": "double",
    "setpoint_c": "double",
    "ambient_c": "double",
    "return_c": "double",
    "supply_c": "double",
    "container_size": "string",
    "stack_tier": "double",
}
MEASUREMENTS = tuple(
    name for name, dtype in READING_SCHEMA.items() if dtype == "double"
)
TEMPERATURES = ("setpoint_c", "ambient_c", "return_c", "supply_c")

# Columns required by the hourly rollup. All other telemetry columns are optional.
REQUIRED_READING_COLUMNS = (
    "terminal_id",
    "visit_id",
    "customer_id",
    "container_id",
    "ts",
    "power_w",
    *TEMPERATURES,
)

TABLE_SCHEMAS = {
    "container_readings": {**READING_SCHEMA, "received_at": "timestamp_ntz"},
    "release_files": {
        "file_id": "bigint",
        "terminal_id": "bigint",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
    "release_archives": {
        "archive_id": "bigint",
        "terminal_id": "bigint",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
    "forecast_targets": {"terminal_id": "bigint", "timestamp_utc": "string"},
    "weather_observations": {
        "terminal_id": "bigint",
        "observed_at": "timestamp_ntz",
        "air_temp_c": "double",
        "wind_ms": "double",
    },
    "submissions": {
        "submission_id": "bigint",
        "terminal_id": "bigint",
        "team_id": "bigint",
        "submitted_at": "timestamp_ntz",
    },
    "submission_rows": {
        "submission_id": "bigint",
        "line_no": "bigint",
        "timestamp_utc": "string",
        "pred_power_kw": "string",
        "pred_p90_kw": "string",
    },
    "scoring_requests": {
        "request_id": "bigint",
        "terminal_id": "bigint",
        "requested_at": "timestamp_ntz",
        "payload": "string",
    },
}


class UnusableInputError(ValueError):
    """Raised when reading an input would cause silent data loss."""


class MissingColumnsError(UnusableInputError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Fail fast with ``MissingColumnsError`` if ``df`` is missing any required column."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )


def cast_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast columns to the types in ``schema``, adding missing columns as nulls."""
    actual_types, cast_exprs = dict(df.dtypes), {}
    for name, dtype in schema.items():
        if name not in actual_types:
            cast_exprs[name] = F.lit(None).cast(dtype)
        elif actual_types[name] == "timestamp":
            cast_exprs[name] = instant_to_utc(name).cast(dtype)
        elif actual_types[name] != dtype:
            cast_exprs[name] = F.col(name).try_cast(dtype)
    return df.withColumns(cast_exprs) if cast_exprs else df


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a name-to-type mapping as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
