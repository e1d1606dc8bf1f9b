"""Gap filling for hourly series with outages.

A single bad timestamp can create a gap of centuries, so whole-series operations such as clipping
and filling run on observed hours only. Gaps are expanded afterwards, either in time blocks
distributed across the cluster or only within the lookback needed for lags.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.numbers import clip
from yardwatt.functions.times import epoch_hour, add_hours
from yardwatt.functions.windows import (
    ordered_terminal_window,
    backward_fill,
    previous_known,
    lag_rows,
    terminal_window,
)
from yardwatt.operators.rollup import COUNTS
from yardwatt.operators.skew import repartition_by_keys
from yardwatt.operators.targets import get_target_span
from yardwatt.schema import HOUR_KEY, TEMPERATURES

# Temperatures outside these quantiles are treated as sensor glitches.
WINSORIZE_QUANTILES = (0.001, 0.999)

# Measures that are forward-filled during an outage.
FORWARD_FILL_MEASURES = (*COUNTS, "power_per_container")

# Length of a time block. Affects only partitioning, not results.
BLOCK_HOURS = 8192


def _winsorize_bound_exprs(
    columns: Sequence[str], quantiles: tuple[float, float], learn_from: Column | None
) -> dict[str, Column]:
    fit_condition = F.lit(True) if learn_from is None else learn_from
    return {
        f"{name}_bounds": F.percentile(
            F.when(fit_condition, F.col(name)), list(quantiles)
        )
        for name in columns
    }


def compute_winsorize_bounds(
    hourly: DataFrame, learn_from: Column | None = None
) -> DataFrame:
    """Compute the per-terminal ``<temperature>_bounds`` used by ``winsorize``, for later reuse."""
    bounds = _winsorize_bound_exprs(TEMPERATURES, WINSORIZE_QUANTILES, learn_from)
    return hourly.groupBy("terminal_id").agg(
        *(expr.alias(name) for name, expr in bounds.items())
    )


def clip_to_bounds(df: DataFrame, columns: Sequence[str] = TEMPERATURES) -> DataFrame:
    """Clip each column to its ``<column>_bounds``, then drop the bounds columns."""
    bound_cols = {name: F.col(f"{name}_bounds") for name in columns}
    clipped = {
        name: clip(name, bounds[0], bounds[1]) for name, bounds in bound_cols.items()
    }
    return df.withColumns(clipped).drop(*bound_cols.values())


def winsorize(
    hourly: DataFrame,
    columns: Sequence[str] = TEMPERATURES,
    quantiles: tuple[float, float] = WINSORIZE_QUANTILES,
    learn_from: Column | None = None,
) -> DataFrame:
    """Clip columns to their per-terminal lower and upper quantiles.

    ``learn_from`` filters the rows used to compute the bounds; clipping applies to all rows.
    """
    bounds = _winsorize_bound_exprs(columns, quantiles, learn_from)
    with_bounds = hourly.withColumns(
        {name: expr.over(terminal_window()) for name, expr in bounds.items()}
    )
    return clip_to_bounds(with_bounds, columns)


def _with_gap(hourly: DataFrame, end_col: str | None = None) -> DataFrame:
    """Add ``_gap``, the number of missing hours after each row."""
    end = F.col("ts") if end_col is None else F.greatest("ts", end_col)
    next_ts = F.coalesce(
        F.lead("ts").over(ordered_terminal_window()), add_hours(end, 1)
    )
    return (
        hourly.withColumn("_following", next_ts)
        .withColumn("_gap", epoch_hour("_following") - epoch_hour("ts") - 1)
        .drop("_following", *([end_col] if end_col else []))
    )


def _with_interpolation_deltas(hourly: DataFrame, linear: Sequence[str]) -> DataFrame:
    deltas = {
        name: F.lead(name).over(ordered_terminal_window()) - F.col(name)
        for name in linear
    }
    return hourly.withColumns(
        {f"_{name}_rise": delta for name, delta in deltas.items()}
    )


def _explode_hours(
    df: DataFrame, offsets: Column, carry: Sequence[str], linear: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per hour offset. Offset 0 is the original row."""
    offset, gap = F.col("_step"), F.col("_gap")

    def build_fill_expr(name: str) -> Column:
        if name in linear:
            return F.coalesce(
                F.col(name) + F.col(f"_{name}_rise") * offset / (gap + 1), name
            )
        return F.col(name) if name in carry else F.when(offset == 0, F.col(name))

    measures = [name for name in df.columns if name not in HOUR_KEY and name[0] != "_"]
    return df.withColumn("_step", F.explode(offsets)).select(
        "terminal_id",
        add_hours("ts", offset).alias("ts"),
        *(build_fill_expr(name).alias(name) for name in measures),
        (offset == 0).alias("observed"),
    )


def build_dense_blocks(
    hourly: DataFrame,
    overlap: int,
    end_col: str | None = None,
    carry: Sequence[str] = (),
    linear: Sequence[str] = (),
) -> DataFrame:
    """Expand each series to every hour, adding ``time_block`` and an ``observed`` flag.

    Each block starts with copies of the preceding ``overlap`` hours as lookback for ``BY_BLOCK``
    windows; ``without_overlap`` removes them. ``end_col`` names a timestamp column that can extend
    a terminal's series. In added rows, ``carry`` columns are forward-filled, ``linear`` columns
    are interpolated and all others are null.
    """
    row_hour = epoch_hour("ts")
    gap = F.col("_gap")
    block = F.col("time_block")
    last_block = F.floor((row_hour + gap + overlap) / BLOCK_HOURS)
    block_ids = F.explode(F.sequence(F.floor(row_hour / BLOCK_HOURS), last_block))
    segments = _with_gap(
        _with_interpolation_deltas(hourly, linear), end_col
    ).withColumn("time_block", block_ids)
    start = block * BLOCK_HOURS - row_hour
    offsets = F.sequence(
        F.greatest(start - overlap, F.lit(0)), F.least(start + BLOCK_HOURS - 1, gap)
    )
    partitioned = repartition_by_keys(
        segments, ["terminal_id", "time_block"], tasks_per_core=1
    )
    return _explode_hours(partitioned, offsets, [*carry, "time_block"], linear)


def without_overlap(blocks: DataFrame) -> DataFrame:
    """Drop the overlap rows added by ``build_dense_blocks``, so each hour appears once."""
    is_in_block = epoch_hour("ts") >= F.col("time_block") * BLOCK_HOURS
    return blocks.filter(is_in_block).drop("time_block")


def densify(hourly: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Add rows for missing hours and an ``observed`` flag. Only ``carry`` columns are filled."""
    return build_dense_blocks(hourly, overlap=0, carry=carry).drop("time_block")


def with_lookback(
    hourly: DataFrame, hours: int, carry: Sequence[str] = (), linear: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps like ``build_dense_blocks``, but only up to ``hours`` before each observed row.

    This keeps lags of up to ``hours`` rows correct for observed rows, and a long gap costs no
    more than a short one.
    """
    gap = F.col("_gap")
    lookback = F.sequence(F.greatest(gap - hours + 1, F.lit(0)), gap)
    offsets = F.when(gap < hours, lookback).otherwise(
        F.array_prepend(lookback, F.lit(0).cast("long"))
    )
    return _explode_hours(
        _with_gap(_with_interpolation_deltas(hourly, linear)), offsets, carry, linear
    )


def forward_fill(timeline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the last known value. This is the only fill that never looks ahead."""
    return timeline.withColumns({name: previous_known(name) for name in columns})


def fill_both_ways(
    timeline: DataFrame, linear: Sequence[str] = (), stepwise: Sequence[str] = ()
) -> DataFrame:
    """Interpolate the ``linear`` columns in time; fill ``stepwise`` forward, then backward."""
    neighbours, filled = {}, {}
    for name in (*linear, *stepwise):
        before = f"_{name}_before"
        after = f"_{name}_after"
        neighbours |= {before: previous_known(name), after: backward_fill(name)}
        filled[name] = F.coalesce(before, after)
        if name in linear:
            start, end = f"{before}_ts", f"{after}_ts"
            observed_ts = f"if({name} IS NULL, NULL, ts)"
            neighbours |= {
                start: previous_known(observed_ts),
                end: backward_fill(observed_ts),
            }
            fraction = f"try_divide(bigint(ts - {start}), bigint({end} - {start}))"
            interpolated = F.expr(f"{before} + ({after} - {before}) * {fraction}")
            filled[name] = F.coalesce(name, interpolated, filled[name])
    # Computing all neighbours in one step requires only one sort in each direction.
    return timeline.withColumns(neighbours).withColumns(filled).drop(*neighbours)


def clean_observed_hours(hourly: DataFrame) -> DataFrame:
    """Winsorize the hourly rollup and impute nulls. Power is the label, so it is never imputed."""
    return fill_both_ways(
        winsorize(hourly), linear=TEMPERATURES, stepwise=FORWARD_FILL_MEASURES
    )


def build_filled_blocks(
    hourly: DataFrame, targets: DataFrame | None, overlap: int
) -> DataFrame:
    """Build dense blocks from the filled rollup, extended to each terminal's last target."""
    series = clean_observed_hours(hourly)
    end_col = None
    if targets is not None:
        end_col = "last_target"
        series = series.join(
            get_target_span(targets).drop("first_target"), "terminal_id", "left"
        )
    return build_dense_blocks(
        series, overlap, end_col, FORWARD_FILL_MEASURES, TEMPERATURES
    ).drop("observed")


def build_filled_timeline(
    hourly: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Build a gap-free timeline from the hourly rollup."""
    return build_filled_blocks(hourly, targets, overlap=0).drop("time_block")


def occupancy(hourly: DataFrame) -> DataFrame:
    """Return the hourly count of plugged-in containers, forward-filled through outages."""
    return densify(
        hourly.select(*HOUR_KEY, "container_count"), carry=["container_count"]
    )


def gaps(hourly: DataFrame) -> DataFrame:
    """Return one row per outage, with the power before and after it."""
    intervals = hourly.select(
        "terminal_id",
        add_hours(lag_rows("ts", 1), 1).alias("gap_start"),
        add_hours("ts", -1).alias("gap_end"),
        (epoch_hour("ts") - epoch_hour(lag_rows("ts", 1)) - 1).alias("missing_hours"),
        lag_rows("power_w", 1).alias("power_before_w"),
        F.col("power_w").alias("power_after_w"),
    )
    return intervals.filter(F.col("missing_hours") > 0)


def get_latest_rows(hourly: DataFrame, num_rows: int) -> DataFrame:
    """Return the ``num_rows`` most recent rows for each terminal."""
    ranked = hourly.withColumn(
        "_age", F.row_number().over(terminal_window().orderBy(F.desc("ts")))
    )
    return ranked.filter(F.col("_age") <= num_rows).drop("_age")
