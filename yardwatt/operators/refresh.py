"""Incremental refresh of the stored power features affected by changed hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.times import add_hours
from yardwatt.functions.windows import BY_BLOCK
from yardwatt.operators import features, timeline
from yardwatt.operators.features import LOOKBACK_HOURS
from yardwatt.schema import HOUR_KEY

POWER_FEATURES = ("power_w", *features.POWER_LAGS, *features.ROLLING_POWER)

# Differences within this tolerance are treated as rounding noise rather than updates.
_TOLERANCE_W = 1e-6


def get_affected_ranges(changed_hours: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each terminal's affected range (``start`` to ``end``) and lookback start (``since``).

    A changed hour affects the features of later hours. If it falls outside the stored span, the
    range also covers the missing hours in between.
    """
    stored_span = stored.groupBy("terminal_id").agg(
        F.min("ts").alias("stored_first"), F.max("ts").alias("stored_last")
    )
    changed_span = changed_hours.groupBy("terminal_id").agg(
        F.min("ts").alias("changed_first"), F.max("ts").alias("changed_last")
    )
    start = F.least("changed_first", "stored_last")
    return changed_span.join(stored_span, "terminal_id", "left").select(
        "terminal_id",
        add_hours(start, -LOOKBACK_HOURS).alias("since"),
        start.alias("start"),
        F.greatest(add_hours("changed_last", LOOKBACK_HOURS), "stored_first").alias(
            "end"
        ),
    )


def recompute_features(
    stored: DataFrame, changed_hours: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Recompute features within ``ranges``, with changed hours overriding the stored power."""
    unchanged = stored.join(changed_hours, HOUR_KEY, "left_anti").select(
        changed_hours.columns
    )
    series = (
        unchanged.union(changed_hours)
        .join(ranges, "terminal_id")
        .filter(F.col("ts").between(F.col("since"), F.col("end")))
        .select(*changed_hours.columns, "start")
    )
    return (
        timeline.build_dense_blocks(series, LOOKBACK_HOURS, carry=["start"])
        .withColumns(features.build_lag_columns(["power_w"], by=BY_BLOCK))
        .transform(features.add_rolling_power, BY_BLOCK)
        .transform(timeline.without_overlap)
        .filter(F.col("ts") >= F.col("start"))
        .select(*HOUR_KEY, *POWER_FEATURES)
    )


def merge(stored: DataFrame, recomputed: DataFrame, new_row_kind: str) -> DataFrame:
    """Upsert recomputed features into the stored rows, flagging changes in ``change_kind``."""
    updates = recomputed.select(*HOUR_KEY, F.struct(*POWER_FEATURES).alias("fresh"))
    has_changed = " OR ".join(
        f"abs(fresh.{name} - {name}) > {_TOLERANCE_W} OR isnull(fresh.{name}) != isnull({name})"
        for name in POWER_FEATURES
    )
    stored_kind = F.col("change_kind")
    change_kind = (
        F.when(stored_kind.isNull(), new_row_kind)
        .when(
            F.isnotnull("fresh") & (stored_kind == "unchanged") & F.expr(has_changed),
            "updated",
        )
        .otherwise(stored_kind)
    )
    values = {
        name: F.expr(f"if(fresh IS NULL, {name}, fresh.{name})")
        for name in POWER_FEATURES
    }
    merged = stored.join(updates, HOUR_KEY, "full").withColumns(
        values | {"change_kind": change_kind}
    )
    return merged.drop("fresh")
