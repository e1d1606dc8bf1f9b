"""Read Parquet input tables using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.schema import (
    REQUIRED_READING_COLUMNS,
    TABLE_SCHEMAS,
    require_columns,
    cast_to_schema,
)


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast and select an input table's declared columns, raising if a required one is missing.

    Missing optional telemetry columns are filled with nulls; other tables require every column.
    """
    schema = TABLE_SCHEMAS[table_name]
    required_columns = (
        REQUIRED_READING_COLUMNS if table_name == "container_readings" else schema
    )
    require_columns(df, required_columns, table_name)
    return cast_to_schema(df, schema).selectExpr(*schema)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at a path and conform them to the named input table's schema."""
    return conform_to_schema(spark.read.parquet(path), table_name)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named input table from a data directory."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)
