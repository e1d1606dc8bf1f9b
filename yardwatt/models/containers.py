"""Predict a container's power draw from its temperatures, controller model, size and stack tier.

One MLlib model serves all terminals. Readings with the same categories and temperature bins are
first aggregated into one weighted example. This has a negligible effect under squared error loss,
and makes training cost scale with the number of distinct conditions rather than readings.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.functions.numbers import clip
from yardwatt.models.boosting import ModelNotFoundError
from yardwatt.operators.skew import repartition_deterministically
from yardwatt.operators.splits import SEED
from yardwatt.session import materialize
from yardwatt.sources import files

CATEGORICAL_COLUMNS = ("hardware_type", "container_size")
INPUT_COLUMNS = (*CATEGORICAL_COLUMNS, "stack_tier", "ambient_c", "setpoint_c")
_FEATURES = (
    *(f"{name}_code_w" for name in CATEGORICAL_COLUMNS),
    "tier",
    "ambient_c",
    "setpoint_c",
    "lift_c",
)

# MLlib trees do not accept nulls. This sentinel is below any real tier, so one split isolates it.
_MISSING_TIER = -1.0


def _mean_power() -> Column:
    """Return the mean power, rounded to float32 to mask summation-order noise between runs."""
    return (F.sum("total_w") / F.sum("readings")).cast("float").cast("double")


def _fit_target_encoding(aggregated: DataFrame) -> DataFrame:
    """Return the mean power per categorical column (``label``) and category (``value``).

    The row with a null ``label`` holds the global mean.
    """
    unpivoted = aggregated.unpivot(
        ["total_w", "readings"], list(CATEGORICAL_COLUMNS), "label", "value"
    )
    keys = ["label", "value"]
    return unpivoted.groupingSets([keys, []], *keys).agg(_mean_power().alias("code_w"))


def _with_features(df: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add feature columns. Null is its own category, and unseen categories get the global mean."""
    (global_mean,) = encodings.filter(F.isnull("label")).select("code_w").first()
    for name in CATEGORICAL_COLUMNS:
        lookup = encodings.filter(F.col("label") == name).select("value", "code_w")
        df = (
            df.join(lookup, F.col(name).eqNullSafe(F.col("value")), "left")
            .withColumn(f"{name}_code_w", F.coalesce("code_w", F.lit(global_mean)))
            .drop("value", "code_w")
        )
    lift = F.col("ambient_c") - F.col("setpoint_c")
    return df.withColumns(
        {"tier": F.coalesce("stack_tier", F.lit(_MISSING_TIER)), "lift_c": lift}
    )


@dataclass(frozen=True)
class ContainerModel:
    """Gradient-boosted trees and the target encodings for controller model and container size."""

    trees: PipelineModel
    codes: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        bin_width_c: float = 1.0,
        num_trees: int = 12,
        learning_rate: float = 0.25,
        max_depth: int = 6,
    ) -> ContainerModel:
        """Fit on readings with power and temperatures, binning temperatures by ``bin_width_c``."""
        binned = {
            n: F.round(F.col(n) / bin_width_c) * bin_width_c
            for n in ("ambient_c", "setpoint_c")
        }
        aggregated = materialize(
            train.withColumns(binned)
            .groupBy(*INPUT_COLUMNS)
            .agg(F.sum("power_w").alias("total_w"), F.count("*").alias("readings"))
        )
        encodings = materialize(_fit_target_encoding(aggregated))
        label = (F.col("total_w") / F.col("readings")).cast("float")
        examples = _with_features(aggregated, encodings).withColumn("label", label)
        regressor = GBTRegressor(
            maxIter=num_trees,
            stepSize=learning_rate,
            maxDepth=max_depth,
            weightCol="readings",
            seed=SEED,
        )
        stages = [
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            regressor,
        ]
        return cls(
            Pipeline(stages=stages).fit(
                repartition_deterministically(examples, INPUT_COLUMNS)
            ),
            encodings,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred_power_w`` to readings that have both temperatures."""
        predictions = self.trees.transform(_with_features(df, self.codes))
        return predictions.select(
            *df.columns, clip("prediction", 0.0).alias("pred_power_w")
        )

    def save(self, path: str) -> None:
        """Save a new version and mark it as current once it is fully written."""
        version = uuid.uuid4().hex
        self.trees.save(f"{path}/{version}/trees")
        self.codes.write.parquet(f"{path}/{version}/codes")
        files.write_text(self.codes.sparkSession, f"{path}/current", version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ContainerModel:
        """Load the current version. The training data is not required."""
        if not files.exists(spark, f"{path}/current"):
            raise ModelNotFoundError(f"No saved model at {path}; train one first.")
        version_path = f"{path}/{files.read_text(spark, f'{path}/current')}"
        return cls(
            PipelineModel.load(f"{version_path}/trees"),
            spark.read.parquet(f"{version_path}/codes"),
        )
