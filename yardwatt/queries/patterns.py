"""Queries that explain the load with linear regression and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.models import clustering, silhouette
from yardwatt.plans import regression
from yardwatt.queries.features import compact_features
from yardwatt.queries.series import hourly_rollup_compact
from yardwatt.schema import HOUR_KEY
from yardwatt.session import new_scratch_path
from yardwatt.sources.tables import read_table, table_path

CONDITION_FEATURES = ("ambient_c", "visit_count")
REGIME_FEATURES = ("power_w_lag_168", "visit_count", "ambient_c")


def linear_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each terminal's load as a linear function of temperature, occupancy and last week's load.

    The coefficients are in watts per unit. They are null where the fit has no unique solution.
    """
    return regression.fit_linear_load_model(
        read_table(spark, data_dir, "container_readings")
    )


def linear_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a random 20% of the hours from temperature and occupancy, training on the rest."""
    telemetry_path = table_path(data_dir, "container_readings")
    return regression.linear_holdout(
        spark, telemetry_path, new_scratch_path(spark, "linear-holdout")
    )


def cluster_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hours per terminal into three operating conditions by temperature and occupancy."""
    return clustering.cluster_each_terminal(
        hourly_rollup_compact(spark, data_dir), CONDITION_FEATURES
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each terminal's operating-condition clusters.

    The score ranges from -1 to 1; values near 0 indicate no real separation between clusters.
    """
    return silhouette.silhouette_per_terminal(
        cluster_conditions(spark, data_dir), CONDITION_FEATURES
    )


def _cluster_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_all_terminals(
        compact_features(spark, data_dir), REGIME_FEATURES
    )


def cluster_load_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pooled hours of all terminals into three load regimes.

    Regime 0 has the lowest load. The features are not scaled, so last week's load in watts
    dominates.
    """
    return _cluster_regimes(spark, data_dir).select(
        *HOUR_KEY,
        "cluster_id",
        "centre_ambient_c",
        "centre_visit_count",
        F.col("centre_power_w_lag_168").alias("centre_lag_168_w"),
    )


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of the load regimes, per regime and overall."""
    return silhouette.approx_silhouette(
        _cluster_regimes(spark, data_dir), REGIME_FEATURES
    )
