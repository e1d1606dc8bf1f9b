"""Per-terminal boosted-tree models, trained in parallel and stored as a table of trees.

Terminals differ in size by orders of magnitude and the data scales with their number, so each gets
its own models. Training uses hourly rows rather than raw readings, so a large terminal costs no
more than a small one and any number of terminals needs only a single shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from yardwatt.functions.numbers import zero_if_null
from yardwatt.models import trees
from yardwatt.models.trees import SCORING_FIELDS, BoostingParams, Tree
from yardwatt.operators.skew import (
    broadcast_if_small,
    join_lookup,
    repartition_and_group,
)
from yardwatt.schema import HOUR_KEY, require_columns
from yardwatt.session import checkpoint, materialize
from yardwatt.sources import files
from yardwatt.sources.outputs import ZSTD_OPTIONS, write_table

# A terminal with more rows to score than this is scored by several tasks.
ROWS_PER_TASK = 50_000

_TREE_SCHEMA = pa.schema(
    {
        "terminal_id": pa.int64(),
        "model": pa.string(),
        "tree_no": pa.int32(),
        "in_model": pa.bool_(),
        "validation_rmse_w": pa.float64(),
        "feature": pa.list_(pa.int16()),
        "threshold": pa.list_(pa.float32()),
        "missing_left": pa.list_(pa.bool_()),
        "left": pa.list_(pa.int16()),
        "gain": pa.list_(pa.float64()),
        "value": pa.list_(pa.float64()),
    }
)


class ModelNotFoundError(FileNotFoundError):
    """Raised when no complete saved model exists at the given path."""


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a ``power_w`` model. ``name`` is its prediction column, in watts.

    The model is fitted on rows whose ``split`` is 'train', excluding those with a null ``weight``.
    Rows marked 'validation' are used only for early stopping.
    """

    name: str
    features: Sequence[str]
    settings: BoostingParams
    weight: str | None = None


def _column_to_float32(table: pa.Table, name: str) -> np.ndarray:
    """Return a column with nulls as NaN, in float32 to mask rounding noise from summation order."""
    return table[name].to_numpy().astype(np.float32)


def _build_feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([_column_to_float32(table, name) for name in features])


def _fit(series: pa.Table, spec: ModelSpec) -> tuple[list[Tree], list[float], int]:
    """Fit one series and return its trees, validation errors and the number of trees to keep."""
    series = series.sort_by("ts")
    split = series["split"].to_numpy()
    weight = (split == "train").astype(float)
    if spec.weight is not None:
        weight *= np.nan_to_num(_column_to_float32(series, spec.weight))
    if not weight.any():
        return [], [], 0
    is_validation = (split == "validation") & (spec.settings.patience is not None)
    mask = is_validation | (weight > 0)
    features = _build_feature_matrix(series, spec.features)
    label = _column_to_float32(series, "power_w").astype(float)
    ensemble, errors = trees.boost(
        features[mask], label[mask], weight[mask], is_validation[mask], spec.settings
    )
    return ensemble, errors, int(np.argmin(errors)) + 1 if errors else len(ensemble)


def _fit_to_table(series: pa.Table, spec: ModelSpec) -> pa.Table:
    ensemble, errors, best_num_trees = _fit(series, spec)
    if not ensemble:
        return _TREE_SCHEMA.empty_table()
    tree_ids = np.arange(len(ensemble))
    offsets = np.cumsum([0, *(len(tree.left) for tree in ensemble)])
    nodes = (
        pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
        for arrays in zip(*ensemble)
    )
    keys = (
        pa.repeat(value, len(ensemble))
        for value in (series["terminal_id"][0], spec.name)
    )
    columns = [
        *keys,
        tree_ids,
        tree_ids < best_num_trees,
        errors or pa.nulls(len(ensemble)),
        *nodes,
    ]
    return pa.table(columns, schema=_TREE_SCHEMA)


def _trees_from_table(table: pa.Table) -> list[Tree]:
    """Deserialize trees for scoring, omitting the split gains that scoring does not need."""
    table = table.sort_by("tree_no")
    ends = pc.list_value_length(table["left"]).to_numpy().cumsum()[:-1]
    fields = (
        np.split(pc.list_flatten(table[name]).to_numpy(), ends)
        for name in SCORING_FIELDS
    )
    return [
        Tree(*split_fields, gain=None, value=value)
        for *split_fields, value in zip(*fields)
    ]


def _append_double_fields(schema: StructType, names: Iterable[str]) -> StructType:
    return StructType([*schema, *(StructField(name, DoubleType()) for name in names)])


def _is_train_or_validation() -> Column:
    return F.col("split").isin("train", "validation")


def _filter_by_terminals(df: DataFrame, terminals: DataFrame) -> DataFrame:
    return join_lookup(df, terminals, "terminal_id", "left_semi")


def _apply_per_series_and_model(
    df: DataFrame,
    specs: Sequence[ModelSpec],
    keys: Sequence[str],
    func: Callable[[pa.Table, ModelSpec], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each series and model. A series is the hourly rows that share ``keys``."""
    specs_by_name = {spec.name: spec for spec in specs}
    exploded = df.where(_is_train_or_validation()).withColumn(
        "model", F.explode(F.lit(list(specs_by_name)))
    )

    def apply_to_group(series: pa.Table) -> pa.Table:
        return func(
            series.drop_columns("model"), specs_by_name[series["model"][0].as_py()]
        )

    return repartition_and_group(exploded, [*keys, "model"]).applyInArrow(
        apply_to_group, schema
    )


def predict_holdout(
    df: DataFrame, specs: Sequence[ModelSpec], keys: Sequence[str] = ("terminal_id",)
) -> DataFrame:
    """Fit each series and return its validation rows with predictions, discarding the models.

    Series without training rows produce no output, and those without validation rows are skipped.
    """
    model_names = [spec.name for spec in specs]

    def fit_predict(series: pa.Table, spec: ModelSpec) -> pa.Table:
        is_validation = series["split"].to_numpy() == "validation"
        ensemble, _, best_num_trees = (
            _fit(series, spec) if is_validation.any() else ([], [], 0)
        )
        holdout = series.filter(is_validation & bool(ensemble))
        predictions = trees.predict(
            ensemble[:best_num_trees], _build_feature_matrix(holdout, spec.features)
        )
        for name in model_names:
            is_other_model = np.full(len(predictions), name != spec.name)
            holdout = holdout.append_column(
                name, pa.array(predictions, mask=is_other_model)
            )
        return holdout

    by_model = _apply_per_series_and_model(
        df, specs, keys, fit_predict, _append_double_fields(df.schema, model_names)
    )
    hour_keys = [*keys, "ts"]
    aggs = (
        F.expr(f"max({name}) AS {name}")
        for name in by_model.columns
        if name not in hour_keys
    )
    # Partition by series so that downstream evaluation windows can reuse the partitioning.
    return by_model.repartition(*keys).groupBy(hour_keys).agg(*aggs)


@dataclass(frozen=True)
class _FitPlan:
    """The hourly rows and model specs for a deferred fit."""

    series: DataFrame
    specs: Sequence[ModelSpec]

    def grow(self, terminals: DataFrame | None = None) -> DataFrame:
        """Return the table of fitted trees for the given terminals, or for all by default."""
        series = (
            self.series
            if terminals is None
            else _filter_by_terminals(self.series, terminals)
        )
        schema = from_arrow_schema(_TREE_SCHEMA)
        return _apply_per_series_and_model(
            series, self.specs, ["terminal_id"], _fit_to_table, schema
        )

    def grow_and_score(self, df: DataFrame, terminals: DataFrame) -> DataFrame:
        """For each given terminal, fit all its models and score its rows in a single task."""
        specs = self.specs

        def fit_predict(table: pa.Table, series: pa.Table) -> pa.Table:
            for spec in specs:
                ensemble, _, best_num_trees = _fit(series, spec)
                predictions = pa.nulls(len(table), pa.float64())
                if ensemble:
                    predictions = pa.array(
                        trees.predict(
                            ensemble[:best_num_trees],
                            _build_feature_matrix(table, spec.features),
                        )
                    )
                table = table.append_column(spec.name, predictions)
            return table

        def group_by_terminal(table: DataFrame) -> GroupedData:
            filtered = _filter_by_terminals(table, terminals)
            # Both sides may share a source. Re-alias the columns to avoid ambiguous references.
            return repartition_and_group(
                filtered.toDF(*filtered.columns), ["terminal_id"]
            )

        cogrouped = group_by_terminal(df).cogroup(
            group_by_terminal(self.series.where(_is_train_or_validation()))
        )
        return cogrouped.applyInArrow(
            fit_predict, _append_double_fields(df.schema, (spec.name for spec in specs))
        )


@dataclass(frozen=True)
class BoostedModels:
    """Fitted models: one table row per terminal, model and tree, and each model's features."""

    trees: DataFrame
    features: Mapping[str, Sequence[str]]
    _planned: _FitPlan | None = None

    @classmethod
    def fit(cls, df: DataFrame, specs: Sequence[ModelSpec]) -> BoostedModels:
        """Lazily fit on hourly rows. Training runs when models are saved, checkpointed or used."""
        inputs = {
            name for spec in specs for name in (*spec.features, spec.weight) if name
        }
        # Training reads its inputs as float32, so cast early to reduce the shuffle size.
        float_columns = (
            F.col(name).cast("float") for name in ("power_w", *sorted(inputs))
        )
        plan = _FitPlan(df.select(*HOUR_KEY, "split", *float_columns), tuple(specs))
        return cls(
            plan.grow(), {spec.name: tuple(spec.features) for spec in specs}, plan
        )

    def checkpoint(self) -> BoostedModels:
        """Run the fit now and checkpoint the trees to avoid recomputing them."""
        return BoostedModels(checkpoint(self.trees), self.features)

    def save(self, path: str) -> None:
        """Write the trees and feature lists, overwriting old models only once the fit succeeds."""
        is_overwrite = files.exists(self.trees.sparkSession, _features_path(path))
        fitted = checkpoint(self.trees) if is_overwrite else self.trees
        write_table(fitted, path, "trees", **ZSTD_OPTIONS)
        files.write_text(
            self.trees.sparkSession, _features_path(path), json.dumps(self.features)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModels:
        """Load saved models. The training data is not required."""
        if not files.exists(spark, _features_path(path)):
            raise ModelNotFoundError(f"No saved model at {path}; train one first.")
        features = json.loads(files.read_text(spark, _features_path(path)))
        saved_trees = spark.read.schema(from_arrow_schema(_TREE_SCHEMA)).parquet(
            f"{path}/trees"
        )
        return cls(saved_trees, features)

    def predict(
        self, df: DataFrame, row_id: str = "ts", rows_per_task: int = ROWS_PER_TASK
    ) -> DataFrame:
        """Add a prediction column per model, null where the terminal has no such model.

        Each terminal's rows are hash-partitioned by ``row_id`` into as many shards as needed, and
        its trees are replicated to each. Trees are larger than their training data, so if the fit
        is still deferred, a single-shard terminal is fitted and scored in the same task. ``df`` is
        read more than once.
        """
        for feature_names in self.features.values():
            require_columns(df, feature_names, "the feature table")
        row_counts = materialize(
            df.groupBy("terminal_id").agg(F.count("*").alias("_rows"))
        )
        if self._planned is None:
            return self._score_in_shards(df, row_counts, row_id, rows_per_task)
        is_large = F.col("_rows") > rows_per_task
        small_terminals = row_counts.where(~is_large)
        large_terminals = row_counts.where(is_large)
        scored = self._planned.grow_and_score(df, broadcast_if_small(small_terminals))
        if large_terminals.isEmpty():
            return scored
        remaining_models = BoostedModels(
            self._planned.grow(broadcast_if_small(large_terminals)), self.features
        )
        return scored.unionByName(
            remaining_models._score_in_shards(
                df, large_terminals, row_id, rows_per_task
            )
        )

    def _score_in_shards(
        self, df: DataFrame, row_counts: DataFrame, row_id: str, rows_per_task: int
    ) -> DataFrame:
        """Score the rows of the terminals in ``row_counts`` using the table of trees."""
        features = dict(self.features)
        sizes = broadcast_if_small(row_counts)
        num_shards = F.ceil(F.col("_rows") / rows_per_task)

        def group_by_shard(table: DataFrame, shard: Column) -> GroupedData:
            with_counts = join_lookup(table, sizes, "terminal_id", "inner")
            sharded = with_counts.withColumn("_shard", shard).drop("_rows")
            return repartition_and_group(
                sharded, ["terminal_id", "_shard"], tasks_per_core=1
            )

        def score(table: pa.Table, tree_table: pa.Table) -> pa.Table:
            for model, feature_names in features.items():
                model_trees = tree_table.filter(pc.equal(tree_table["model"], model))
                predictions = pa.nulls(len(table), pa.float64())
                if len(model_trees) and len(table):
                    predictions = pa.array(
                        trees.predict(
                            _trees_from_table(model_trees),
                            _build_feature_matrix(table, feature_names),
                        )
                    )
                table = table.append_column(model, predictions)
            return table.drop_columns("_shard")

        row_shards = group_by_shard(df, F.pmod(F.xxhash64(row_id), num_shards))
        all_shards = F.explode(F.sequence(F.lit(0), num_shards - 1))
        scoring_columns = ("terminal_id", "model", "tree_no", *SCORING_FIELDS)
        active_trees = self.trees.where("in_model").select(*scoring_columns)
        cogrouped = row_shards.cogroup(group_by_shard(active_trees, all_shards))
        return cogrouped.applyInArrow(score, _append_double_fields(df.schema, features))

    def validation_curve(self) -> DataFrame:
        """Return the validation error per iteration of early-stopped models, flagging the best."""
        best_iter = F.max(F.when(F.col("in_model"), F.col("tree_no")))
        is_best = F.col("tree_no") == best_iter.over(
            Window.partitionBy("terminal_id", "model")
        )
        return self.trees.select(
            "terminal_id",
            "model",
            "tree_no",
            "validation_rmse_w",
            is_best.alias("is_best"),
        )

    def feature_importance(self, model: str) -> DataFrame:
        """Rank features by gain and split count, per terminal and overall (null ``terminal_id``)."""
        feature_names = list(self.features[model])
        active_trees = self.trees.where(F.col("in_model") & (F.col("model") == model))
        splits = (
            active_trees.select(
                "terminal_id", F.inline(F.arrays_zip("feature", "left", "gain"))
            )
            .where(F.col("left") > 0)
            .select(
                "terminal_id",
                F.get(F.lit(feature_names), "feature").alias("feature"),
                "gain",
            )
        )
        all_features = active_trees.where(F.col("tree_no") == 0).select(
            "terminal_id", F.explode(F.lit(feature_names)).alias("feature")
        )
        keys = ["terminal_id", "feature"]
        totals = (
            splits.unionByName(all_features, allowMissingColumns=True)
            .groupingSets([keys, ["feature"]], *keys)
            .agg(
                F.count("gain").alias("split_count"),
                zero_if_null(F.sum("gain")).alias("total_gain"),
            )
        )
        window = Window.partitionBy("terminal_id")

        def rank_by(metric: str) -> Column:
            return F.row_number().over(window.orderBy(F.desc(metric), "feature"))

        return totals.withColumns(
            {
                "mean_gain": F.try_divide("total_gain", "split_count"),
                "gain_share": F.try_divide(
                    "total_gain", F.sum("total_gain").over(window)
                ),
                "gain_rank": rank_by("total_gain"),
                "split_rank": rank_by("split_count"),
            }
        )


def _features_path(path: str) -> str:
    """Return the path of the feature list file.

    It is written last and replaced along with the trees, so it also acts as a success marker.
    """
    return f"{path}/trees/_features.json"
