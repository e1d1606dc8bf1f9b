"""Filling, clipping and rolling windows match pandas on random time series with gaps."""

import pandas as pd
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_same_rows, at, few_large_examples
from yardwatt.operators import features, timeline

VALUE_COLUMNS = ("power_w", "line", "step", "causal")
SCHEMA = "terminal_id bigint, ts timestamp_ntz, " + ", ".join(
    f"{name} double" for name in VALUE_COLUMNS
)

values = st.none() | st.integers(-500, 500).map(lambda tenths: tenths / 10)
series_strategy = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 30]), values), min_size=1, max_size=90
)


def compute_pandas_reference(observed_pdf):
    hourly_pdf = (
        observed_pdf.set_index("ts")
        .asfreq("h")
        .assign(terminal_id=observed_pdf.terminal_id.iloc[0])
    )
    clipped = hourly_pdf.line.clip(*hourly_pdf.line.quantile([0.001, 0.999]))
    lagged_power = hourly_pdf.power_w.shift(24)
    return hourly_pdf.assign(
        line=clipped.interpolate(limit_direction="both"),
        step=hourly_pdf.step.ffill().bfill(),
        causal=hourly_pdf.causal.ffill(),
        power_roll_mean_24=lagged_power.rolling(24, 6).mean(),
        power_roll_std_24=lagged_power.rolling(24, 6).apply(pd.Series.std),
        power_roll_mean_168=lagged_power.rolling(168, 24).mean(),
    )


@few_large_examples
@given(st.lists(series_strategy, min_size=8, max_size=8))
def test_series_transforms_match_pandas_per_terminal(spark, terminal_series):
    long_series = [step for steps in terminal_series for step in steps]
    raw_pdf = pd.DataFrame(
        (terminal_id, *step)
        for terminal_id, steps in enumerate([*terminal_series, long_series])
        for step in steps
    )
    observed_pdf = pd.DataFrame(
        {"terminal_id": raw_pdf[0], "ts": raw_pdf.groupby(0)[1].cumsum().map(at)}
        | dict.fromkeys(VALUE_COLUMNS, raw_pdf[2].astype(float))
    )
    actual = (
        spark.createDataFrame(pa.Table.from_pandas(observed_pdf), SCHEMA)
        .transform(timeline.winsorize, ["line"])
        .transform(timeline.densify)
        .transform(timeline.fill_both_ways, linear=["line"], stepwise=["step"])
        .transform(timeline.forward_fill, ["causal"])
        .transform(features.add_rolling_power)
        .drop("observed")
        .toArrow()
    )
    expected_pdf = pd.concat(
        compute_pandas_reference(group)
        for _, group in observed_pdf.groupby("terminal_id")
    ).reset_index()
    assert_same_rows(actual, pa.Table.from_pandas(expected_pdf, actual.schema))
