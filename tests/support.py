"""Helpers for building small test tables and comparing results."""

import datetime
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from yardwatt.queries import sql
from yardwatt.schema import HOUR_COLUMNS, TABLE_SCHEMAS, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Each Hypothesis example runs a Spark job, so use a few large examples and disable shrinking.
few_large_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.too_slow],
)

# Test data starts on a Monday.
START_TIME = datetime.datetime(2024, 1, 1)


def at(hours: float) -> datetime.datetime:
    """Return ``START_TIME`` offset by the given number of hours."""
    return START_TIME + datetime.timedelta(hours=hours)


def make_reading(hour: float | None, **overrides) -> dict:
    """Build a default reading at the given hour offset, with optional column overrides."""
    return {
        "terminal_id": 1,
        "visit_id": "v1",
        "customer_id": "u1",
        "container_id": "c1",
        "hardware_type": "Model-A",
        "ts": None if hour is None else at(hour),
        "power_w": 1000.0,
        "energy_wh": 1000.0,
        "energy_total_wh": 5000.0,
        "setpoint_c": -20.0,
        "ambient_c": 10.0,
        "return_c": -19.0,
        "supply_c": -21.0,
        "container_size": "40",
        "stack_tier": 1.0,
        "received_at": at((hour or 0) + 1),
    } | overrides


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema from dicts or column-ordered tuples."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_spark_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a Spark DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def series(
    spark: SparkSession, hours: Iterable[int] | None = None, **columns: list
) -> DataFrame:
    """Build an hourly time series for one terminal with the given double columns."""
    hours = list(range(len(next(iter(columns.values())))) if hours is None else hours)
    table = pa.table(
        {"terminal_id": [1] * len(hours), "ts": [at(hour) for hour in hours]}
        | {name: pa.array(values, pa.float64()) for name, values in columns.items()}
    )
    return spark.createDataFrame(
        table, to_ddl(HOUR_COLUMNS | dict.fromkeys(columns, "double"))
    )


def column(df: DataFrame, name: str, order: str = "ts") -> list:
    """Collect one column's values, sorted by the ``order`` column."""
    return df.toArrow().sort_by(order)[name].to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference SQL query and return the result as a pandas DataFrame."""
    return run_sql(sql.build_statement(name), data_dir).to_pandas()


def _sort_canonically(table: pa.Table) -> pa.Table:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = table.drop_columns(float_columns)
    for name in float_columns:
        sort_keys = sort_keys.append_column(name, pc.round(table[name], 5))
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows within floating-point tolerance, ignoring row order."""
    actual, expected = (
        _sort_canonically(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"
