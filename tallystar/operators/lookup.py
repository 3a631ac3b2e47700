"""Many-to-one joins that broadcast small lookup tables and salt skewed keys for large ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from tallystar.frames import estimate_size_bytes, quoted
from tallystar.session import broadcast_limit, get_shuffle_partitions

SALT_COLUMN = "_salt"
# Hot keys are detected by sampling. The sample only affects partitioning, never the join result.
SAMPLE_FRACTION = 0.02
MIN_SAMPLE_HITS = 20
MAX_HOT_KEYS = 1_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    broadcast_bytes: int | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with one or a few rows per key, using a `left`, `inner`, `semi` or `anti` join.

    A small table is broadcast. Otherwise both sides are shuffled, and any key that would dominate a task
    is salted: its rows are distributed across tasks, and its lookup rows are replicated for every salt value.

    Args:
        broadcast_bytes: maximum table size to broadcast; defaults to the session's broadcast threshold.
        probe: DataFrame to sample for hot keys instead of `rows`; should be cheaper to read, with similar skew.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if estimate_size_bytes(table) <= (
        broadcast_bytes or broadcast_limit(table.sparkSession)
    ):
        return rows.join(broadcast(table), keys, how)

    salt_count = 2 * get_shuffle_partitions(rows.sparkSession)
    # Cast keys to the lookup table's types before hashing, so that both sides identify the same hot keys.
    typed_keys = [
        f"TRY_CAST({quoted(key)} AS {table.schema[key].dataType.simpleString()})"
        for key in keys
    ]
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    hot_hashes = _find_hot_key_hashes(
        rows if probe is None else probe, key_hash, min_share=1 / salt_count
    )
    if not hot_hashes:
        return rows.join(table, keys, how)

    salts_per_key = expr(
        f"IF({key_hash} IN ({', '.join(map(str, hot_hashes))}), {salt_count}, 1)"
    )
    # Salt by input partition ID, which distributes even identical rows and is stable across task retries.
    salted_df = rows.withColumn(SALT_COLUMN, spark_partition_id() % salts_per_key)
    replicated_df = table.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def _find_hot_key_hashes(rows: DataFrame, key_hash: str, min_share: float) -> list[int]:
    """Return hashes of keys with at least `min_share` of the sampled rows. Milder skew is left to AQE."""
    sample_df = rows.selectExpr(f"{key_hash} AS key_hash").sample(
        SAMPLE_FRACTION, seed=0
    )
    frequent_df = (
        sample_df.rollup("key_hash").count().filter(col("count") >= MIN_SAMPLE_HITS)
    )
    counts_by_hash = dict(
        frequent_df.orderBy(desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    sample_size = counts_by_hash.pop(None, 0)
    return [
        hash_value
        for hash_value, count in counts_by_hash.items()
        if count >= min_share * sample_size
    ]
