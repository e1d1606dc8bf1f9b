"""Load forecasting model specs and hyperparameters."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from yardwatt.functions.numbers import kilowatts
from yardwatt.models.boosting import ModelSpec
from yardwatt.models.trees import BoostingParams
from yardwatt.operators.scoring import UPPER_QUANTILE, apply_floors
from yardwatt.schema import cast_to_schema

MAIN_PARAMS = BoostingParams(trees=400, learning_rate=0.05, max_leaves=63)
BACKTEST_PARAMS = BoostingParams(trees=300, learning_rate=0.05, max_leaves=31)
COMPACT_PARAMS = BoostingParams(
    trees=1000,
    learning_rate=0.03,
    max_leaves=128,
    max_depth=7,
    row_fraction=0.8,
    patience=50,
)

# Minimum hours per leaf of the P90 model, given enough data, so that ten exceed the leaf value.
UPPER_MIN_LEAF_HOURS = 100.0


def build_point_spec(feature_cols: Sequence[str], params: BoostingParams) -> ModelSpec:
    """Build the point forecast spec: absolute error loss, with peak hours upweighted."""
    return ModelSpec(
        "point_w", feature_cols, replace(params, quantile=0.5), weight="sample_weight"
    )


def build_point_and_upper_specs(
    feature_cols: Sequence[str], params: BoostingParams
) -> list[ModelSpec]:
    """Build specs for the point forecast and an unweighted 90th percentile load model."""
    upper_params = replace(
        params, quantile=UPPER_QUANTILE, min_leaf_weight=UPPER_MIN_LEAF_HOURS
    )
    return [
        build_point_spec(feature_cols, params),
        ModelSpec("upper_w", feature_cols, upper_params),
    ]


def to_forecast(predictions_df: DataFrame) -> DataFrame:
    """Convert predictions and any actual load from watts to kW, then apply the forecast floors.

    Without an upper quantile model, the upper estimate falls back to the fixed uplift.
    """
    source_cols = {
        "pred_power_kw": "point_w",
        "pred_p90_kw": "upper_w",
        "actual_kw": "power_w",
    }
    typed_df = cast_to_schema(
        predictions_df, dict.fromkeys(source_cols.values(), "double")
    )
    return apply_floors(
        typed_df.withColumns(
            {kw_col: kilowatts(w_col) for kw_col, w_col in source_cols.items()}
        )
    )
