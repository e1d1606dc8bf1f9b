"""Join wide rows, such as full documents, to narrow lookup tables without unnecessary shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def broadcast_join_if_small(
    df: DataFrame, lookup_df: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to ``lookup_df``, broadcasting it if it has at most ``MAX_BROADCAST_ROWS`` rows.

    ``lookup_df`` should be materialized and have only a few fixed-width columns. It is counted up
    front because adaptive query execution (AQE) would choose a broadcast only after shuffling
    ``df``. Above the threshold, both sides are shuffled and AQE handles skewed keys.
    """
    should_broadcast = lookup_df.count() <= MAX_BROADCAST_ROWS
    return df.join(
        F.broadcast(lookup_df) if should_broadcast else lookup_df, join_keys, how
    )
