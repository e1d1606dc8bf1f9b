"""K-means clustering of hourly rows, per terminal or across all terminals.

Features are not scaled. Clusters are numbered from 0 by ascending centroid, comparing the features
in the order given, so that labels are stable across runs.
"""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardwatt.functions.windows import terminal_window
from yardwatt.operators.skew import repartition_deterministically, repartition_and_group
from yardwatt.operators.splits import SEED
from yardwatt.schema import HOUR_KEY
from yardwatt.session import checkpoint

_LOG = logging.getLogger(__name__)

DEFAULT_NUM_CLUSTERS = 3

_NUM_INITS = 5

# Centroids have converged once they move by less than this fraction of the total standard deviation.
_CONVERGENCE_TOLERANCE = 1e-5


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm to convergence with k-means++ seeding; return the cost and labels."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum((x - c[:, None]) ** 2 for x, c in zip(points.T, centroids.T))

    centroids = points[[rng.integers(len(points))]]
    while (
        len(centroids) < k and (cost := squared_distances(centroids).min(axis=0)).any()
    ):
        centroids = np.vstack([centroids, rng.choice(points, p=cost / cost.sum())])
    labels = squared_distances(centroids).argmin(axis=0)
    prev_cost = np.inf
    while True:
        sums = np.column_stack([np.bincount(labels, column) for column in points.T])
        centroids = sums / np.bincount(labels)[:, None]
        cost = ((points - centroids[labels]) ** 2).sum()
        new_labels = squared_distances(centroids).argmin(axis=0)
        if (
            not cost < prev_cost
            or not np.bincount(new_labels, minlength=len(centroids)).all()
        ):
            return cost, labels
        prev_cost, labels = cost, new_labels


def cluster_each_terminal(
    hourly: DataFrame,
    features: Sequence[str],
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster each terminal's non-null rows, adding ``cluster_id`` and ``centre_<feature>``."""
    df = hourly.select(*HOUR_KEY, *features).dropna()

    def assign_clusters(series: pa.Table) -> pa.Table:
        series = series.sort_by("ts")
        points = np.column_stack(
            [series[name].to_numpy().astype(float) for name in features]
        )
        rng = np.random.default_rng(seed)
        _, labels = min(
            (_k_means(points, k, rng) for _ in range(_NUM_INITS)), key=lambda r: r[0]
        )
        return series.append_column("cluster_id", pa.array(labels, pa.int32()))

    schema = df.withColumn("cluster_id", F.lit(0)).schema
    labelled = repartition_and_group(
        df, ["terminal_id"], tasks_per_core=1
    ).applyInArrow(assign_clusters, schema)
    cluster_window = Window.partitionBy("terminal_id", "cluster_id")
    centroids = {
        f"centre_{name}": F.avg(name).over(cluster_window) for name in features
    }
    cluster_id = F.dense_rank().over(terminal_window().orderBy(*centroids)) - 1
    return labelled.withColumns(centroids).withColumn("cluster_id", cluster_id)


def _cluster_with_mllib(
    df: DataFrame, features: Sequence[str], k: int, seed: int, max_steps: int
) -> DataFrame:
    total_stddev = F.sqrt(sum(F.var_pop(name) for name in features))
    (tolerance,) = df.agg(_CONVERGENCE_TOLERANCE * total_stddev).first()
    if tolerance is None:
        return df.withColumn("label", F.lit(0))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df
    )
    estimator = KMeans(
        k=k, seed=seed, maxIter=max_steps, tol=tolerance, predictionCol="label"
    )
    model = estimator.fit(repartition_deterministically(vectors, HOUR_KEY))
    if model.summary.numIter >= max_steps:
        _LOG.warning("The clusters have not settled after %d steps.", max_steps)
    return model.transform(vectors).drop("features")


def cluster_all_terminals(
    hourly: DataFrame,
    features: Sequence[str],
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
    max_steps: int = 300,
) -> DataFrame:
    """Like ``cluster_each_terminal``, but fit a single MLlib model across all terminals.

    Logs a warning if the model has not converged after ``max_steps`` iterations.
    """
    df = checkpoint(hourly.select(*HOUR_KEY, *features).dropna())
    labelled = _cluster_with_mllib(df, features, k, seed, max_steps)
    centroid_columns = [f"centre_{name}" for name in features]
    clusters = (
        labelled.groupBy("label")
        .agg(
            *(
                F.avg(name).alias(alias)
                for name, alias in zip(features, centroid_columns)
            )
        )
        .agg(
            F.sort_array(F.collect_list(F.struct(*centroid_columns, "label"))).alias(
                "clusters"
            )
        )
        .select(F.posexplode("clusters").alias("cluster_id", "cluster"))
        .select("cluster_id", "cluster.*")
    )
    # Safe to broadcast: there are at most k clusters.
    return labelled.join(F.broadcast(clusters), "label").drop("label")
