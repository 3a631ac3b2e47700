"""Helpers to materialize intermediate tables of corpus-wide operators and join them back to the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallystar.operators.lookup import lookup
from tallystar.session import broadcast_limit
from tallystar.storage.scratch import stage

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Shuffling full texts is expensive, so broadcast staged tables up to this size even if the session threshold is lower.
BROADCAST_THRESHOLD_BYTES = 8 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint directory and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the broadcast threshold in bytes for staged tables, or a negative value if broadcasts are disabled."""
    session_threshold = broadcast_limit(df.sparkSession)
    return (
        session_threshold
        if session_threshold < 0
        else max(session_threshold, BROADCAST_THRESHOLD_BYTES)
    )


def join_staged(
    df: DataFrame, staged_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join a staged table with one row per key, broadcasting it if its files are small and salting hot keys otherwise."""
    return lookup(
        df, staged_df, join_key, how, broadcast_bytes=get_broadcast_threshold(staged_df)
    )
