"""Streaming jobs for forecasting, alerting and scoring prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.functions.numbers import kilowatts
from yardwatt.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK, epoch_day, add_hours
from yardwatt.functions.windows import terminal_window
from yardwatt.models.boosting import BoostedModels
from yardwatt.operators import insights, naive, rollup
from yardwatt.operators.requests import validate_requests
from yardwatt.operators.targets import get_target_times
from yardwatt.plans.requests import RESPONSE_SCHEMA, answer, invalid_requests
from yardwatt.schema import HOUR_COLUMNS, HOUR_KEY
from yardwatt.session import cached, checkpoint, materialize
from yardwatt.sources.stored import PartitionedTable, collect_slots_by_day
from yardwatt.streaming.job import StreamJob, merge_partial_sums


class NaiveForecastStream(StreamJob):
    """Maintains a forecast for the 24 hours after each terminal's latest observed load.

    The lookback is at most one week and the latest hour never decreases, so state is bounded at 168
    hourly sums per terminal regardless of how long the stream runs.
    """

    name = "naive_forecast"
    source_columns = ("terminal_id", *rollup.LOAD_INPUTS)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        recent_schema = {**HOUR_COLUMNS, "power_w": "double"}
        self.recent = PartitionedTable(
            spark, f"{output_dir}/recent_load", recent_schema, time_column=None
        )
        forecast_schema = {
            **HOUR_COLUMNS,
            "lead_hours": "int",
            "basis": "string",
            "pred_power_kw": "double",
            "pred_p90_kw": "double",
        }
        self.forecast = PartitionedTable(
            spark, f"{output_dir}/naive_forecast", forecast_schema, time_column=None
        )

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        def update_recent_load(existing_df: DataFrame) -> DataFrame:
            return (
                merge_partial_sums(
                    existing_df,
                    rollup.aggregate_hourly_power(batch_df).drop("reading_count"),
                    HOUR_KEY,
                )
                .withColumn("latest", F.max("ts").over(terminal_window()))
                .filter(F.col("ts") > add_hours("latest", -HOURS_PER_WEEK))
            )

        slots_by_day = collect_slots_by_day(batch_df)
        self.recent.revise(batch_name, update_recent_load, slots_by_day)
        load_df = self.recent.read(slots_by_day).select(
            *HOUR_KEY, kilowatts("power_w").alias("load_kw")
        )
        targets_df = (
            load_df.groupBy("terminal_id")
            .agg(F.max("ts").alias("latest"))
            .withColumn(
                "lead_hours", F.explode(F.sequence(F.lit(1), F.lit(HOURS_PER_DAY)))
            )
            .withColumn("ts", add_hours("latest", F.col("lead_hours")))
        )
        self.forecast.revise(
            batch_name,
            lambda _: naive.forecast_seasonal_naive(load_df, targets_df),
            slots_by_day,
        )

    def result(self) -> DataFrame:
        return self.forecast.read()


class BandAlertStream(StreamJob):
    """Maintains alerts for target hours whose load is outside the tolerance band.

    Each monitored hour stores its own power plus the one-day and one-week lags. A late reading for
    any of the three can change the status and raise, update or clear the alert.
    """

    name = "alerts"
    source_columns = ("terminal_id", *rollup.LOAD_INPUTS)

    _SUMS = {
        name.replace("_kw", "_w"): lag_hours
        for name, lag_hours in naive.LOAD_LAG_HOURS.items()
    }

    def __init__(
        self, spark: SparkSession, output_dir: str, targets: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.targets = checkpoint(get_target_times(targets))
        sum_columns = dict.fromkeys(self._SUMS, "double")
        self.watched = PartitionedTable(
            spark, f"{output_dir}/watched_hours", {**HOUR_COLUMNS, **sum_columns}
        )
        metric_columns = dict.fromkeys(
            ("pred_power_kw", "lower_kw", "upper_kw", "actual_kw"), "double"
        )
        alert_schema = {**HOUR_COLUMNS, **metric_columns, "status": "string"}
        self.alerts = PartitionedTable(spark, f"{output_dir}/alerts", alert_schema)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        agg_exprs = (
            naive.value_at_lag("power_w", lag_hours).alias(name)
            for name, lag_hours in self._SUMS.items()
        )
        increments_df = naive.group_lagged_hours(
            self.targets, rollup.aggregate_hourly_power(batch_df), "inner"
        ).agg(*agg_exprs)
        with cached(increments_df):
            slots_by_day = collect_slots_by_day(increments_df)
            self.watched.revise(
                batch_name,
                lambda df: merge_partial_sums(df, increments_df, HOUR_KEY),
                slots_by_day,
            )
        load_exprs = dict(zip(naive.LOAD_LAG_HOURS, map(kilowatts, self._SUMS)))
        forecast_df = naive.add_forecast(
            self.watched.read(slots_by_day).withColumns(load_exprs)
        )
        active_alerts_df = insights.add_tolerance_band(forecast_df).filter(
            "status IN ('above', 'below')"
        )
        self.alerts.revise(batch_name, lambda _: active_alerts_df, slots_by_day)

    def result(self) -> DataFrame:
        return self.alerts.read()


class PredictionRequestStream(StreamJob):
    """Scores each prediction request once, using a model loaded at startup.

    A duplicate request has the same ``requested_at`` as the original, so deduplication only checks
    responses for that hour.
    """

    name = "answers"
    source_table = "scoring_requests"

    def __init__(self, spark: SparkSession, output_dir: str, model: str) -> None:
        super().__init__(spark, output_dir)
        # Checkpoint the model so retraining cannot change it while the stream is running.
        self.model = BoostedModels.load(spark, model).checkpoint()
        schema = {**RESPONSE_SCHEMA, "requested_at": "timestamp_ntz", "error": "string"}
        self.answers = PartitionedTable(
            spark,
            f"{output_dir}/answers",
            schema,
            "requested_at",
            period_days=1,
            buckets=1,
        )

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        with cached(validate_requests(batch_df, "requested_at")) as validated_df:
            slots_by_day = collect_slots_by_day(validated_df, epoch_day("requested_at"))
            pending_df = materialize(
                self.answers.missing(validated_df, ["request_id"], slots_by_day)
            )
        self.answers.append(answer(pending_df, self.model))

    def result(self) -> DataFrame:
        return self.answers.read().select(*RESPONSE_SCHEMA)

    def invalid_requests(self) -> DataFrame:
        """Return the stored responses for requests that failed validation."""
        return invalid_requests(self.answers.read())
