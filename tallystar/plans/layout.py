"""Partition and compact the fact tables by period.

Unless a period is specified, a load writes its rows without a shuffle and records their date range. That is
enough to prune daily appends. A large historical load written this way, or the many small files produced by
a stream, benefits from a one-time repartition by period.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import SparkSession

from tallystar.model import FACTS, Fact
from tallystar.operators.calendar import join_calendar_date
from tallystar.plans.loads import read_calendar
from tallystar.storage.run import Run
from tallystar.storage.snapshot import read_segments
from tallystar.storage.store import Store, open_store


def partition_facts(
    spark: SparkSession, warehouse: str | Store, *, period: str = "month"
) -> None:
    """Partition both fact tables by `month`, `quarter` or `year` into evenly sized files, leaving the data unchanged.

    Later writes use the same period. Rerunning compacts only the partitions that they appended to.
    """
    with open_store(spark, warehouse).run("partition_facts") as run:
        run.perform(*(partial(_repartition_fact, run, fact, period) for fact in FACTS))


def _repartition_fact(run: Run, fact: Fact, period: str) -> None:
    contents = run.before.contents(fact)
    segments_per_period = Counter(
        segment.first_day for segment in contents.pieces if contents.period == period
    )
    compacted_segments = [
        segment
        for segment in contents.pieces
        if segment.is_period and segments_per_period[segment.first_day] == 1
    ]
    segments_to_rewrite = [
        segment for segment in contents.pieces if segment not in compacted_segments
    ]
    df = read_segments(run.spark, segments_to_rewrite, run.before.schema(fact))
    run.replace(
        fact,
        join_calendar_date(df, read_calendar(run.before), "left"),
        keep=compacted_segments,
        period=period,
    )
