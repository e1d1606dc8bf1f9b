"""Writers for job outputs.

A job writes each output under a fixed name in its output directory. A rerun overwrites those
outputs and leaves the rest of the directory untouched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter

from yardwatt.sources import files

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Parquet options for the largest tables.
ZSTD_OPTIONS = {"compression": "zstd"}

# Parquet falls back to plain encoding unless IDs repeat within the first page and fit in the
# dictionary. In arrival order, an ID only repeats after the rest of the fleet has reported, so both
# the data pages and the dictionary page must be large.
ARRIVALS_PARQUET_OPTIONS = ZSTD_OPTIONS | {
    "parquet.page.row.count.limit": 400_000,
    "parquet.page.size": 16 * 2**20,
    "parquet.dictionary.page.size": 16 * 2**20,
}


def _safe_overwrite_writer(
    df: DataFrame, path: str, own_prefix: str = "part-"
) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if the path has unrelated files or job inputs."""
    existing_names = {
        n
        for n in files.list_names(df.sparkSession, path)
        if not n.startswith(("_", "."))
    }
    for name in existing_names:
        if not name.startswith(own_prefix):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier result"
            )
    # Spark's output file names are unique, so comparing base names is enough.
    if existing_names and existing_names & {
        input_file.rpartition("/")[2] for input_file in df.inputFiles()
    }:
        raise FileExistsError(
            f"{path} is an input of this job; choose another output folder"
        )
    return df.write.mode("overwrite")


def write_csv(
    df: DataFrame, output_dir: str, name: str, order: Sequence[Column | str] = ()
) -> None:
    """Write CSV files with a header. With ``order``, rows are sorted across files in name order."""
    path = f"{output_dir}/{name}"
    _safe_overwrite_writer(df.orderBy(*order) if order else df, path).options(
        **CSV_OPTIONS
    ).csv(path)


def write_csv_per_terminal(df: DataFrame, output_dir: str, name: str) -> None:
    """Write one CSV file per ``terminal_id=N`` partition, sorting by and then dropping ``ts``."""
    path = f"{output_dir}/{name}"
    sorted_df = (
        df.repartition("terminal_id")
        .sortWithinPartitions("terminal_id", "ts")
        .drop("ts")
    )
    writer = _safe_overwrite_writer(
        sorted_df, path, own_prefix="terminal_id="
    ).partitionBy("terminal_id")
    writer.options(partitionOverwriteMode="static", **CSV_OPTIONS).csv(path)


def write_table(
    df: DataFrame, output_dir: str, name: str, **options: int | str
) -> DataFrame:
    """Write a Parquet table with the given writer options and read it back."""
    path = f"{output_dir}/{name}"
    _safe_overwrite_writer(df, path).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
