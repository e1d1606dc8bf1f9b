"""Window expressions over each terminal's hourly time series.

Use these only on tables with at most one row per terminal and observed hour. This limits a window
partition to 8,760 rows per year of history regardless of reading volume, so busy terminals do not
cause skew. Gap-filled timelines have no such bound and are partitioned by time block instead.

Interval-based range frames are only available in Spark SQL syntax, so the lag, rolling and fill
helpers take ``value`` as a column name or SQL expression.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

BY_TERMINAL = "terminal_id"
BY_BLOCK = "terminal_id, time_block"

_TIME_ORDERED_SPEC = f"PARTITION BY {BY_TERMINAL} ORDER BY ts"
_PAST_WINDOW = f"({_TIME_ORDERED_SPEC} ROWS UNBOUNDED PRECEDING)"
# Sort descending to run in linear time; Spark rescans an UNBOUNDED FOLLOWING frame for each row.
_FUTURE_WINDOW = f"({_TIME_ORDERED_SPEC} DESC ROWS UNBOUNDED PRECEDING)"


def terminal_window() -> WindowSpec:
    """Return a window partitioned by terminal."""
    return Window.partitionBy("terminal_id")


def ordered_terminal_window() -> WindowSpec:
    """Return a window partitioned by terminal and ordered by ascending timestamp."""
    return terminal_window().orderBy("ts")


def _hour_range_window(
    oldest: int | None, newest: int, partition_by: str = BY_TERMINAL
) -> str:
    start = "UNBOUNDED" if oldest is None else f"INTERVAL {oldest} HOURS"
    frame = f"RANGE BETWEEN {start} PRECEDING AND INTERVAL {newest} HOURS PRECEDING"
    return f"(PARTITION BY {partition_by} ORDER BY ts {frame})"


def lag_hours(value: str, hours: int) -> Column:
    """Return the value exactly ``hours`` hours earlier, or null if that hour is missing."""
    return F.expr(f"first({value}) OVER {_hour_range_window(hours, hours)}")


def last_non_null_as_of_lag(value: str, hours: int) -> Column:
    """Return the latest non-null value from at least ``hours`` hours earlier."""
    return F.expr(f"last({value}, true) OVER {_hour_range_window(None, hours)}")


def lag_rows(value: str, offset: int, partition_by: str = BY_TERMINAL) -> Column:
    """Return the value ``offset`` rows earlier. Rows equal hours only on a gap-free timeline."""
    return F.expr(
        f"lag({value}, {offset}) OVER (PARTITION BY {partition_by} ORDER BY ts)"
    )


def rolling(
    agg_func: str,
    value: str,
    oldest: int,
    newest: int,
    min_values: int,
    partition_by: str = BY_TERMINAL,
) -> Column:
    """Compute a rolling aggregate from ``oldest`` through ``newest`` hours before each row.

    Returns null if the window has fewer than ``min_values`` non-null values.
    """
    window = _hour_range_window(oldest, newest, partition_by)
    has_min_values = f"count({value}) OVER {window} >= {min_values}"
    return F.expr(f"if({has_min_values}, {agg_func}({value}) OVER {window}, NULL)")


def previous_known(value: str) -> Column:
    """Forward-fill with the latest non-null value at or before the current row."""
    return F.expr(f"last({value}, true) OVER {_PAST_WINDOW}")


def backward_fill(value: str) -> Column:
    """Backward-fill with the earliest non-null value at or after the current row."""
    return F.expr(f"last({value}, true) OVER {_FUTURE_WINDOW}")


def series_quantile(value: Column | str, quantile: float) -> Column:
    """Compute the exact, linearly interpolated quantile of each terminal's non-null values."""
    return F.percentile(value, quantile).over(terminal_window())
