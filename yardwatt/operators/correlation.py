"""Pairwise Pearson correlations, computed in a single pass over the data.

Each task aggregates its rows to one set of central moments per pair, and only those are shuffled.
Moments are merged as in Chan, Golub and LeVeque (1979), which is numerically stable for large
values with low variance, such as meter totals.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class _Moments(NamedTuple):
    """Count, means, sums of centred products and min/max for rows where both values are present."""

    rows: float
    mean_x: float
    mean_y: float
    xx: float
    yy: float
    xy: float
    min_x: float
    min_y: float
    max_x: float
    max_y: float

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> "_Moments":
        mean_x, mean_y = x.mean(), y.mean()
        dx, dy = x - mean_x, y - mean_y
        extrema = x.min(), y.min(), x.max(), y.max()
        return cls(float(len(x)), mean_x, mean_y, dx @ dx, dy @ dy, dx @ dy, *extrema)

    def pooled(self, other: "_Moments") -> "_Moments":
        other_weight = other.rows / (self.rows + other.rows)
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        return _Moments(
            self.rows + other.rows,
            self.mean_x + other_weight * dx,
            self.mean_y + other_weight * dy,
            self.xx + other.xx + self.rows * other_weight * dx * dx,
            self.yy + other.yy + self.rows * other_weight * dy * dy,
            self.xy + other.xy + self.rows * other_weight * dx * dy,
            min(self.min_x, other.min_x),
            min(self.min_y, other.min_y),
            max(self.max_x, other.max_x),
            max(self.max_y, other.max_y),
        )


_PARTIAL_MOMENTS_SCHEMA = ", ".join(
    ["x long", "y long", *(f"{name} double" for name in _Moments._fields)]
)


def _compute_partial_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield moments for each column index pair ``x <= y`` that has a row where both are finite."""
    moments_by_pair: dict[tuple[int, int], _Moments] = {}
    for batch in batches:
        values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        finite_masks = [np.isfinite(column) for column in values]
        for x, y in itertools.combinations_with_replacement(range(len(values)), 2):
            if (valid_mask := finite_masks[x] & finite_masks[y]).any():
                moments = _Moments.of(values[x][valid_mask], values[y][valid_mask])
                moments_by_pair[x, y] = (
                    moments_by_pair[x, y].pooled(moments)
                    if (x, y) in moments_by_pair
                    else moments
                )
    if moments_by_pair:
        rows = [
            {"x": x, "y": y, **moments._asdict()}
            for (x, y), moments in moments_by_pair.items()
        ]
        yield pa.RecordBatch.from_pylist(rows)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for every ordered pair ``column_a``, ``column_b``.

    Null and non-finite values are dropped pairwise. The coefficient is null if either column is
    constant over the remaining rows.
    """
    numeric_df = df.select([F.col(name).cast("double") for name in columns])
    pair_window = Window.partitionBy("x", "y")
    row_count = F.col("rows")
    moments_df = numeric_df.mapInArrow(
        _compute_partial_moments, _PARTIAL_MOMENTS_SCHEMA
    )
    for axis in "xy":
        partition_mean = F.col(f"mean_{axis}")
        global_mean = F.sum(row_count * partition_mean).over(pair_window) / F.sum(
            row_count
        ).over(pair_window)
        moments_df = moments_df.withColumn(f"d{axis}", partition_mean - global_mean)
    xx, yy, xy = (
        F.expr(f"sum({a}{b} + rows * d{a} * d{b})") for a, b in ("xx", "yy", "xy")
    )
    has_variance = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    upper_triangle_df = moments_df.groupBy("x", "y").agg(
        F.sum(row_count.cast("long")).alias("pair_count"),
        F.when(has_variance, F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy))).alias(
            "correlation"
        ),
    )
    column_pairs = [
        {"column_a": name_a, "column_b": name_b, "x": min(a, b), "y": max(a, b)}
        for (a, name_a), (b, name_b) in itertools.product(enumerate(columns), repeat=2)
    ]
    column_pairs_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(column_pairs)
    )
    return (
        column_pairs_df.join(upper_triangle_df, ["x", "y"], "left")
        .drop("x", "y")
        .fillna({"pair_count": 0})
    )
