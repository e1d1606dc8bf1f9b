"""Train/validation splits for hourly data, and sample weights for peak hours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardwatt.functions.times import HOURS_PER_DAY, add_hours
from yardwatt.functions.windows import terminal_window

SEED = 42
HOLDOUT_DAYS = 30

# Hours with load at or above this quantile are peaks and get double weight in training.
PEAK_QUANTILE = 0.8
PEAK_WEIGHT = 2.0


def is_train() -> Column:
    """Return whether ``split`` assigns a row to the training set."""
    return F.col("split") == "train"


def is_validation() -> Column:
    """Return whether ``split`` assigns a row to the validation set."""
    return F.col("split") == "validation"


def holdout_start(days: int) -> Column:
    """Return the inclusive start of a holdout period covering a terminal's last ``days`` days."""
    return add_hours(F.max("ts").over(terminal_window()), -days * HOURS_PER_DAY)


def time_split(df: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Add ``split``: 'validation' for each terminal's last ``days`` days, otherwise 'train'."""
    is_holdout = F.col("ts") >= holdout_start(days)
    return df.withColumn("split", F.when(is_holdout, "validation").otherwise("train"))


def filter_trainable_series(
    df: DataFrame, keys: Sequence[str] = ("terminal_id",)
) -> DataFrame:
    """Keep the series that have training rows, and add the count as ``train_rows``."""
    with_counts = df.withColumn(
        "train_rows", F.count_if(is_train()).over(Window.partitionBy(*keys))
    )
    return with_counts.filter(F.col("train_rows") > 0)


def summarize_split(df: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return each terminal's ``time_split`` cutoff and its training and validation row counts."""
    return df.groupBy("terminal_id").agg(
        add_hours(F.max("ts"), -days * HOURS_PER_DAY).alias("split_date"),
        F.count_if(is_train()).alias("train_rows"),
        F.count_if(is_validation()).alias("validation_rows"),
        F.lit(days).alias("validation_days"),
    )


def build_walk_forward_folds(df: DataFrame, folds: int = 4, days: int = 7) -> DataFrame:
    """Replicate rows per ``fold``, validating on its last ``days`` days and training on the rest.

    The last fold ends at the terminal's last row. Each fold excludes the rows after its end.
    """
    fold_hours = days * HOURS_PER_DAY
    is_holdout = F.col("ts") > add_hours("fold_end", -fold_hours)
    return (
        df.withColumn("fold_end", F.max("ts").over(terminal_window()))
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
        .withColumn(
            "fold_end", add_hours("fold_end", (F.col("fold") - folds) * fold_hours)
        )
        .filter(F.col("ts") <= F.col("fold_end"))
        .withColumn("split", F.when(is_holdout, "validation").otherwise("train"))
    )


def random_split(df: DataFrame, test_percent: int = 20, seed: int = SEED) -> DataFrame:
    """Add ``subset``: 'test' for ``test_percent`` percent of each terminal's rows, rounded up.

    Rows are ordered by a hash of their key, so the split is independent of storage and partitioning.
    """
    hash_window = terminal_window().orderBy(
        F.xxhash64(F.lit(seed), "terminal_id", "ts"), "ts"
    )
    test_count = F.ceil(F.count("*").over(terminal_window()) * test_percent / 100)
    is_test = F.row_number().over(hash_window) <= test_count
    return df.withColumn("subset", F.when(is_test, "test").otherwise("train"))


def train_quantile(quantile: float, keys: Sequence[str] = ("terminal_id",)) -> Column:
    """Return the exact power quantile over a series' training rows, or null if it has none."""
    train_power = F.when(is_train(), F.col("power_w"))
    return F.percentile(train_power, quantile).over(Window.partitionBy(*keys))


def add_peak_weights(
    df: DataFrame,
    keys: Sequence[str] = ("terminal_id",),
    quantile: float = PEAK_QUANTILE,
) -> DataFrame:
    """Add ``sample_weight`` to training rows to penalize peak-hour errors more heavily."""
    is_peak = F.col("power_w") >= train_quantile(quantile, keys)
    weight = F.when(is_peak, PEAK_WEIGHT).otherwise(1.0)
    return df.withColumn("sample_weight", F.when(is_train(), weight))
