"""Detect and drop training documents that contain benchmark items.

The items are indexed, and each task queries its own copy of the index with every passage of its documents, so
the corpus is never shuffled. A benchmark has either the columns `item_id` and `text`, where the second half of
the text is treated as the answer, or `item_id`, `question` and `answer`. Empty benchmarks, items without words,
and null or empty documents never match. Each row is checked in full and independently, regardless of its id,
its length or duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    lit,
    octet_length,
    size,
    sort_array,
)

from tallystar.llm.benchmark_index import (
    LEAK_METRICS_SCHEMA,
    BenchmarkIndex,
    ContaminationRule,
)
from tallystar.llm.columns import apply_in_slices, sanitize_text
from tallystar.llm.staging import materialize
from tallystar.operators.running import with_running_totals

MAX_INDEX_BYTES = 4 << 20


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`, sorted by `item_id`, with the score and overlaps of each leak.

    Other columns are ignored, and duplicate benchmark items are reported once.

    Args:
        max_index_bytes: maximum text size per index, which may be exceeded by up to one item. Larger benchmarks
            are searched in multiple passes, so this bounds memory usage on the driver and in each task.
    """
    result_df = documents.select("doc_id", "text", array().alias("leaks"))
    for pass_index, leaks_expr in enumerate(
        _build_search_expressions(benchmark, rule, max_index_bytes)
    ):
        result_df = (materialize(result_df) if pass_index else result_df).withColumn(
            "leaks", concat("leaks", leaks_expr)
        )
    return result_df.select("doc_id", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no leaks, preserving all columns regardless of their names."""
    for pass_index, leaks_expr in enumerate(
        _build_search_expressions(benchmark, rule, max_index_bytes)
    ):
        documents = (materialize(documents) if pass_index else documents).filter(
            size(leaks_expr) == 0
        )
    return documents


def _build_search_expressions(
    benchmark: DataFrame, rule: ContaminationRule, max_index_bytes: int
) -> Iterator[Column]:
    """Yield one expression per size-bounded benchmark shard (at least one) that finds its items in `text`."""
    question, answer = (
        ("text", lit("")) if "text" in benchmark.columns else ("question", "answer")
    )
    items = benchmark.select(
        "item_id",
        sanitize_text(question).alias("question"),
        sanitize_text(answer).alias("answer"),
    )
    items = items.distinct().withColumn(
        "bytes", octet_length("question") + octet_length("answer") + 1
    )
    sort_cols = ["item_id", "question", "answer"]
    shards = [items]
    if (total_bytes := items.agg(F.sum("bytes")).first()[0] or 0) > max_index_bytes:
        items = materialize(with_running_totals(items, ["bytes"], sort_cols))
        shard_expr = expr(f"(running_bytes - bytes) DIV {max_index_bytes}")
        shards = [
            items.filter(shard_expr == shard_id)
            for shard_id in range(-(-total_bytes // max_index_bytes))
        ]

    leaks_type = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, {LEAK_METRICS_SCHEMA}>>"
    for shard in shards:
        table = (
            shard.select(sort_cols)
            .toArrow()
            .sort_by([(name, "ascending") for name in sort_cols])
        )
        index = BenchmarkIndex(
            *(column.combine_chunks() for column in table.columns), rule
        )
        yield apply_in_slices(index.leaks, sanitize_text("text"), leaks_type)
