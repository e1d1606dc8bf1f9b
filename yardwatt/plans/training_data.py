"""Jobs that export model-ready data."""

from pyspark.sql import DataFrame, SparkSession

from yardwatt.operators import cleaning, features, hardware, rollup, splits
from yardwatt.schema import HOUR_KEY
from yardwatt.session import checkpoint, materialize, run_concurrently
from yardwatt.sources.inputs import read_targets, read_telemetry
from yardwatt.sources.outputs import ZSTD_OPTIONS, write_csv, write_table


def prepare_training_data(
    spark: SparkSession,
    telemetry: str,
    frame_output: str,
    training_output: str,
    targets: str | None = None,
) -> DataFrame:
    """Write the full ``feature_frame`` and the model-ready ``training_table`` as CSV.

    If ``targets`` is given, the frame extends to each terminal's last target, so it can also be
    used for inference.
    """
    hourly = rollup.hourly_rollup(read_telemetry(spark, telemetry))
    targets_df = None if targets is None else read_targets(spark, targets)
    # Both outputs preserve the checkpointed frame's order, so only one sort is needed.
    feature_frame = checkpoint(
        features.feature_frame(hourly, targets_df).orderBy(HOUR_KEY)
    )
    training_table = features.training_table(feature_frame)
    run_concurrently(
        spark,
        lambda: write_csv(feature_frame, frame_output, "feature_frame"),
        lambda: write_csv(training_table, training_output, "training_table"),
    )
    return feature_frame


def export_training_split(
    spark: SparkSession,
    telemetry: str,
    output: str,
    targets: str | None = None,
    validation_days: int = splits.HOLDOUT_DAYS,
) -> DataFrame:
    """Split trainable rows by time and write ``train``, ``validation`` and ``split_metadata``.

    ``targets`` is read only to validate its columns, since any hours it would add are unlabeled.
    """
    if targets is not None:
        read_targets(spark, targets)
    hourly = materialize(
        rollup.hourly_rollup(read_telemetry(spark, telemetry)), **ZSTD_OPTIONS
    )
    # Range-partition by terminal while rows are narrow to avoid shuffling the feature columns.
    feature_frame = features.build_observed_features(
        hourly.repartitionByRange("terminal_id")
    )
    trainable = feature_frame.filter(features.is_trainable())
    split_rows = checkpoint(
        splits.time_split(trainable, validation_days).sortWithinPartitions(HOUR_KEY)
    )
    train = split_rows.filter(splits.is_train()).drop("split")
    validation = split_rows.filter(splits.is_validation()).drop("split")
    metadata = splits.summarize_split(split_rows, validation_days)
    run_concurrently(
        spark,
        lambda: write_csv(train, output, "train"),
        lambda: write_csv(validation, output, "validation"),
        lambda: write_csv(metadata, output, "split_metadata"),
    )
    return metadata


def encode_hardware(
    spark: SparkSession,
    telemetry: str,
    output: str,
    holdout_days: int = splits.HOLDOUT_DAYS,
) -> DataFrame:
    """Save ``hardware_codes`` for later scoring and return the expected hourly load they imply."""
    cleaned = cleaning.clean(read_telemetry(spark, telemetry))
    hardware_hourly = checkpoint(
        hardware.aggregate_hardware_hourly(cleaned, holdout_days)
    )
    encoding = write_table(
        hardware.fit_hardware_encoding(hardware_hourly), output, "hardware_codes"
    )
    return hardware.compute_expected_load(hardware_hourly, encoding)
