"""Checking JSON requests for a single load prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.functions.columns import with_pushdown_barrier
from yardwatt.functions.payloads import json_integer, json_number, parse_json_object

# The members of a request in the order they are checked, with the column each one fills.
REQUEST_FIELDS = {
    "TempAmbient": ("ambient_c", json_number),
    "TempSetPoint": ("setpoint_c", json_number),
    "YardVolume": ("yard_volume", json_number),
    "Hour": ("hour", json_integer),
    "DayOfWeek": ("day_of_week", json_integer),
    "Month": ("month", json_integer),
}
REQUEST_FEATURES = tuple(column for column, _ in REQUEST_FIELDS.values())


def validate_requests(requests: DataFrame, *keep: str) -> DataFrame:
    """Type each request once, and name its first fault in ``error``.

    Repeats of a request are exact copies. They are removed after parsing, so that a few numbers
    are shuffled instead of the payloads.
    """
    identity = ["request_id", "terminal_id", *keep]
    parsed = with_pushdown_barrier(parse_json_object("payload", REQUEST_FIELDS)).alias(
        "body"
    )
    body = F.col("body")
    typed = requests.select(*identity, parsed).select(
        *identity,
        *(
            read(body[member]).alias(column)
            for member, (column, read) in REQUEST_FIELDS.items()
        ),
        F.when(body.isNull(), "bad_json").alias("error"),
    )
    unfit = (
        F.when(F.col(column).isNull(), member)
        for member, (column, _) in REQUEST_FIELDS.items()
    )
    return typed.distinct().withColumn("error", F.coalesce("error", *unfit))
