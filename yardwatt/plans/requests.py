"""Jobs that score prediction requests. Training and scoring run separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.models import load
from yardwatt.models.boosting import BoostedModels
from yardwatt.models.trees import BoostingParams
from yardwatt.operators import features, rollup, splits
from yardwatt.operators.requests import REQUEST_FEATURES, validate_requests
from yardwatt.session import checkpoint
from yardwatt.sources.inputs import read_telemetry
from yardwatt.sources.outputs import write_table
from yardwatt.sources.tables import read_parquet

RESPONSE_SCHEMA = {
    "request_id": "bigint",
    "terminal_id": "bigint",
    "status": "string",
    "predicted_power_load": "double",
}


def train_request_model(
    spark: SparkSession,
    telemetry: str,
    model: str,
    settings: BoostingParams = load.MAIN_PARAMS,
) -> None:
    """Fit and save a point model whose features are exactly the six request fields."""
    hourly = features.add_calendar(
        rollup.hourly_rollup(read_telemetry(spark, telemetry))
    )
    train = hourly.withColumns(
        {"yard_volume": F.col("container_count"), "split": F.lit("train")}
    )
    spec = load.build_point_spec(REQUEST_FEATURES, settings)
    BoostedModels.fit(splits.add_peak_weights(train), [spec]).save(model)


def answer(validated: DataFrame, model: BoostedModels) -> DataFrame:
    """Add a ``status`` to each validated request and, if it is 'ok', a prediction in watts."""
    is_valid = F.col("error").isNull()
    prediction_w = F.col("point_w")
    predictions = model.predict(validated.filter(is_valid), row_id="request_id")
    status = (
        F.when(~is_valid, "invalid")
        .when(prediction_w.isNull(), "no_model")
        .otherwise("ok")
    )
    all_requests = predictions.unionByName(
        validated.filter(~is_valid), allowMissingColumns=True
    )
    return all_requests.withColumns(
        {"status": status, "predicted_power_load": prediction_w}
    )


def invalid_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their errors."""
    return validated.filter(F.col("error").isNotNull()).select(
        "request_id", "terminal_id", "error"
    )


def score_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Score logged requests with a saved model and write ``answers`` and ``invalid_requests``."""
    saved_model = BoostedModels.load(spark, model)
    request_log = read_parquet(spark, requests, "scoring_requests")
    validated = checkpoint(validate_requests(request_log))
    write_table(invalid_requests(validated), output, "invalid_requests")
    return write_table(
        answer(validated, saved_model).select(*RESPONSE_SCHEMA), output, "answers"
    )
