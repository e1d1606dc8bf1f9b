"""Command-line interface with one subcommand per job and one option per scalar job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from yardwatt.models.boosting import ModelNotFoundError
from yardwatt.plans import (
    backtests,
    compact,
    containers,
    daily,
    explore,
    forecasts,
    hand_in,
    incremental,
    ingest,
    leaderboard,
    regression,
    requests,
    training_data,
)
from yardwatt.schema import UnusableInputError
from yardwatt.session import build_session, temporary_scratch
from yardwatt.streaming import follow

JOBS = (
    ingest.ingest_files,
    ingest.ingest_archives,
    ingest.clean_telemetry,
    ingest.roll_up_releases,
    ingest.clip_temperatures,
    incremental.store_readings,
    incremental.merge_releases,
    incremental.compact_readings,
    incremental.upsert_hourly,
    incremental.refresh_power_features,
    explore.explore_telemetry,
    explore.export_occupancy,
    training_data.prepare_training_data,
    training_data.export_training_split,
    training_data.encode_hardware,
    forecasts.naive_forecast,
    forecasts.model_forecast,
    forecasts.saved_model_forecast,
    hand_in.hand_in_forecast,
    daily.next_day_forecast,
    containers.container_power_model,
    compact.compact_forecast,
    compact.validate_compact,
    backtests.holdout_backtest,
    regression.linear_holdout,
    requests.train_request_model,
    requests.score_requests,
    leaderboard.check_submissions,
    leaderboard.rank_submissions,
    leaderboard.finalize_forecasts,
    follow.follow_readings,
    follow.follow_archives,
    follow.follow_alerts,
    follow.follow_requests,
)

_OPTION_TYPES = {str: str, str | None: str, int: int, float: float}


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation in _OPTION_TYPES:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_OPTION_TYPES[parameter.annotation],
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="yardwatt", description="Run a job on Spark.")
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; omit under spark-submit"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark = build_session(options.pop("master"))
    try:
        with temporary_scratch(spark):
            if (result_df := job(spark, **options)) is not None:
                result_df.show(truncate=False)
    except (UnusableInputError, ModelNotFoundError, FileExistsError) as error:
        raise SystemExit(f"yardwatt: {error}") from error
