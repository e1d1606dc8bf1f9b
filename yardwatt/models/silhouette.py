"""Silhouette scores using Euclidean distance (Rousseeuw, 1987).

MLlib's evaluator only offers the squared distance, which gives a different, more optimistic score.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.numbers import zero_if_null
from yardwatt.operators.skew import repartition_and_group
from yardwatt.session import checkpoint

MAX_ERROR = 0.02

# These limit memory use per task and do not affect results.
CELLS_PER_BLOCK = 4096
_DISTANCE_BATCH_SIZE = 1 << 18


def _to_feature_matrix(table: pa.Table, feature_cols: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [table[name].to_numpy().astype(float) for name in feature_cols]
    )


def _distance_sums(
    points: np.ndarray, other_points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weighted distances to ``other_points`` for each point and column of ``weights``."""
    sums = []
    for batch in np.array_split(
        points, 1 + len(points) * len(other_points) // _DISTANCE_BATCH_SIZE
    ):
        squared_distances = sum(
            (other_coords - coords[:, None]) ** 2
            for other_coords, coords in zip(other_points.T, batch.T)
        )
        sums.append(np.sqrt(squared_distances) @ weights)
    return np.concatenate(sums)


def _silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    cluster_ids, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(cluster_ids) < 2:
        return np.zeros(len(points))
    is_same_cluster = cluster_idx[:, None] == np.arange(len(cluster_ids))
    distance_sums = _distance_sums(points, points, is_same_cluster.astype(float))
    intra_dist = distance_sums[is_same_cluster] / np.maximum(sizes[cluster_idx] - 1, 1)
    inter_dist = np.where(is_same_cluster, np.inf, distance_sums / sizes).min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.where(
        sizes[cluster_idx] > 1,
        (inter_dist - intra_dist) / np.where(max_dist > 0, max_dist, 1),
        0.0,
    )


def silhouette_per_terminal(
    clustered_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact mean silhouette of each terminal's clustered hours, or null if undefined.

    Distances are summed in batches within each task to avoid materializing pairs of hours as rows.
    """

    def add_silhouette_scores(table: pa.Table) -> pa.Table:
        scores = _silhouettes(
            _to_feature_matrix(table, feature_cols), table["cluster_id"].to_numpy()
        )
        return table.append_column("silhouette", pa.array(scores))

    points_df = clustered_df.select("terminal_id", "cluster_id", *feature_cols)
    terminal_groups = repartition_and_group(
        points_df, ["terminal_id"], tasks_per_core=1
    )
    scored_df = terminal_groups.applyInArrow(
        add_silhouette_scores, points_df.withColumn("silhouette", F.lit(0.0)).schema
    )
    row_count = F.count("*")
    cluster_count = F.count_distinct("cluster_id")
    return scored_df.groupBy("terminal_id").agg(
        row_count.alias("row_count"),
        cluster_count.cast("int").alias("cluster_count"),
        F.when(cluster_count.between(2, row_count - 1), F.avg("silhouette")).alias(
            "silhouette"
        ),
    )


def _with_grid_coordinates(
    points_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add grid coordinates as ``place``: offsets from the cluster centroid over the mean radius.

    An asinh transform compresses large offsets.
    """
    # Broadcast both lookup tables, which have only one row per cluster.
    centroids_df = points_df.groupBy("cluster_id").agg(
        *(F.avg(n).alias(f"_mid_{n}") for n in feature_cols)
    )
    with_centroid_df = points_df.join(F.broadcast(centroids_df), "cluster_id")
    offsets = [F.col(name) - F.col(f"_mid_{name}") for name in feature_cols]
    radius = F.avg(F.sqrt(sum(offset**2 for offset in offsets))).alias("_radius")
    with_radius_df = with_centroid_df.join(
        F.broadcast(with_centroid_df.groupBy("cluster_id").agg(radius)), "cluster_id"
    )
    grid_coords = F.array(
        *(F.asinh(zero_if_null(F.try_divide(offset, "_radius"))) for offset in offsets)
    )
    return with_radius_df.select(*points_df.columns, grid_coords.alias("place"))


def _aggregate_grid_cells(
    grid_points_df: DataFrame, feature_cols: Sequence[str], width: float
) -> DataFrame:
    """Compute each cell's centroid, count (``rows``) and RMS distance to centroid (``shift``)."""
    cell_keys = (
        F.floor(F.col("place")[axis] / width) for axis in range(len(feature_cols))
    )
    return (
        grid_points_df.groupBy("cluster_id", *cell_keys)
        .agg(
            *(F.avg(name).alias(name) for name in feature_cols),
            F.count("*").alias("rows"),
            F.sqrt(sum(F.var_pop(name) for name in feature_cols)).alias("shift"),
        )
        .select("cluster_id", *feature_cols, "rows", "shift")
        .withColumn("cell_id", F.monotonically_increasing_id())
    )


def _distances_to_clusters(
    cells_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Sum the ``distance`` from each cell to the rows of each cluster (``other``), tile by tile."""

    def sum_tile_distances(left: pa.Table, right: pa.Table) -> pa.Table:
        cluster_ids, cluster_idx = np.unique(
            right["cluster_id"].to_numpy(), return_inverse=True
        )
        weights = (
            np.eye(len(cluster_ids))[cluster_idx] * right["rows"].to_numpy()[:, None]
        )
        sums = _distance_sums(
            _to_feature_matrix(left, feature_cols),
            _to_feature_matrix(right, feature_cols),
            weights,
        )
        cell_ids = left["cell_id"].to_numpy().repeat(len(cluster_ids))
        target_cluster_ids = np.tile(cluster_ids, len(left)).astype(np.int64)
        return pa.table(
            {"cell_id": cell_ids, "other": target_cluster_ids, "distance": sums.ravel()}
        )

    num_blocks = max(1, math.ceil(cells_df.count() / CELLS_PER_BLOCK))
    block_id = F.pmod(F.hash("cell_id"), F.lit(num_blocks))
    all_block_ids = F.sequence(F.lit(0), F.lit(num_blocks - 1))
    tile_keys = ["row", "column"]
    row_blocks, column_blocks = (
        repartition_and_group(
            cells_df.withColumn(hash_key, block_id).withColumn(
                replica_key, F.explode(all_block_ids)
            ),
            tile_keys,
            1,
        )
        for hash_key, replica_key in (tile_keys, tile_keys[::-1])
    )
    partial_sums_df = row_blocks.cogroup(column_blocks).applyInArrow(
        sum_tile_distances, "cell_id long, other long, distance double"
    )
    return partial_sums_df.groupBy("cell_id", "other").agg(
        F.sum("distance").alias("distance")
    )


def _row_weighted_mean(name: str) -> Column:
    return (F.sum(F.col(name) * F.col("rows")) / F.sum("rows")).alias(name)


def _estimate_silhouette(cells_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Estimate the mean ``silhouette`` of the cells' rows, with an upper bound on its ``error``.

    The error in a row's mean distance to a cluster is at most the row's displacement (``shift``)
    plus the cluster's mean displacement. Given those errors in a and b, the error in
    (b - a) / max(a, b) is at most twice their sum divided by max(a, b).
    """
    cluster_stats_df = cells_df.groupBy("cluster_id").agg(
        F.sum("rows"), _row_weighted_mean("shift")
    )
    cluster_stats_df = cluster_stats_df.toDF("other", "size", "other_shift")
    is_same_cluster = F.col("other") == F.col("cluster_id")
    pair_count = F.col("size") - is_same_cluster.cast("int")
    mean_dist = F.try_divide("distance", pair_count)
    dist_error = F.try_divide(F.col("other_shift") * F.col("size"), pair_count)
    intra_dist = F.max(F.when(is_same_cluster, mean_dist))
    inter_dist = F.min(F.when(~is_same_cluster, mean_dist))
    total_dist_error = (
        F.max(F.when(is_same_cluster, dist_error))
        + inter_dist
        - F.min(F.when(~is_same_cluster, mean_dist - dist_error))
    )
    max_dist = F.greatest(intra_dist, inter_dist)
    return (
        _distances_to_clusters(cells_df, feature_cols)
        .join(cells_df, "cell_id")
        .join(F.broadcast(cluster_stats_df), "other")
        .groupBy("cell_id", "cluster_id", "rows", "shift")
        .agg(
            zero_if_null(F.try_divide(inter_dist - intra_dist, max_dist)).alias(
                "silhouette"
            ),
            zero_if_null(
                F.try_divide(2 * (2 * F.col("shift") + total_dist_error), max_dist)
            ).alias("error"),
        )
        .rollup("cluster_id")
        .agg(
            F.sum("rows").alias("row_count"),
            _row_weighted_mean("silhouette"),
            _row_weighted_mean("error"),
        )
    )


def approx_silhouette(
    clustered_df: DataFrame, feature_cols: Sequence[str], max_error: float = MAX_ERROR
) -> DataFrame:
    """Approximate the mean silhouette per cluster and overall (null ``cluster_id``).

    No sampling is used: each row is snapped to the centroid of its grid cell, and the silhouette of
    those weighted points is computed exactly. The rows' displacement bounds the error, and the grid
    is refined until that bound is within ``max_error``.
    """
    points_df = checkpoint(clustered_df.select("cluster_id", *feature_cols))
    grid_points_df = _with_grid_coordinates(points_df, feature_cols)
    width = max_error / 4
    while True:
        estimate_df = checkpoint(
            _estimate_silhouette(
                checkpoint(_aggregate_grid_cells(grid_points_df, feature_cols, width)),
                feature_cols,
            )
        )
        agg_exprs = (
            F.count("cluster_id"),
            zero_if_null(F.max("row_count")),
            zero_if_null(F.max("error")),
        )
        cluster_count, row_count, error_bound = estimate_df.agg(*agg_exprs).first()
        if not error_bound > max_error:
            silhouette = F.when(
                F.lit(2 <= cluster_count < row_count), F.col("silhouette")
            )
            return estimate_df.select(
                "cluster_id", "row_count", silhouette.alias("silhouette")
            )
        width *= 0.8 * max_error / error_bound
