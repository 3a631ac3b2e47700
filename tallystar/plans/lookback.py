"""Incremental load that captures late-arriving and updated rows by reloading a lookback window per fact."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallystar.functions.dates import day_literal, to_calendar_date
from tallystar.model import DIMENSIONS, FACTS, Fact, Sheet
from tallystar.operators.calendar import join_calendar_date, resolve_date_key
from tallystar.operators.marks import is_after_watermark
from tallystar.operators.measures import select_loadable_rows
from tallystar.plans.loads import Load, logged_mark, read_calendar
from tallystar.plans.repairs import overwrite_date_range
from tallystar.quality.profiles import lateness_profile
from tallystar.sources.delivery import Delivery, read_delivery
from tallystar.storage.run import Run
from tallystar.storage.store import Store, open_store


@dataclass(frozen=True)
class ReloadResult:
    """Row counts for one fact: removed and reloaded up to the watermark (`mark`), and appended after it."""

    mark: date | None
    lookback_days: int
    rows_removed: int
    rows_reloaded: int
    rows_appended: int


def incremental_load_with_lookback(
    spark: SparkSession,
    source: str | Delivery,
    warehouse: str | Store,
    *,
    run_date: date,
    share: float = 0.98,
) -> dict[Fact, ReloadResult]:
    """Upsert the dimensions, append new facts, and overwrite the lookback window with the source rows.

    Each fact's window extends back from its watermark far enough to cover `share` of its source rows,
    according to `lateness_profile`. The sheets must therefore still contain all rows in that window. Once the
    fact is partitioned by period, which the first run ensures, only the overlapping months are rewritten.
    """
    if not 0 < share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {share}")
    with open_store(spark, warehouse).run("incremental_load_with_lookback") as run:
        delivery = read_delivery(spark, source)
        candidate_windows = lateness_profile(spark, delivery, run_date).filter(
            col("share_within") >= share
        )
        lookback_by_table, *watermarks = run.perform(
            lambda: dict(
                candidate_windows.groupBy("table_name")
                .agg(F.min("days_late"))
                .collect()
            ),
            *(partial(logged_mark, run, fact) for fact in FACTS),
        )
        steps = (
            partial(
                _reload_lookback_window,
                run,
                fact,
                delivery.sheets,
                mark,
                lookback_by_table.get(fact.sheet.table, 0),
            )
            for fact, mark in zip(FACTS, watermarks)
        )
        _, *results = run.perform(Load(run, delivery, DIMENSIONS).apply, *steps)
    return dict(zip(FACTS, results))


def _reload_lookback_window(
    run: Run,
    fact: Fact,
    sheets: Mapping[Sheet, DataFrame],
    mark: date | None,
    lookback_days: int,
) -> ReloadResult:
    calendar = read_calendar(run.before)
    first_day, last_day = date.max, date.min
    recent_df = sheets[fact.sheet]
    if mark:
        first_day = date.fromordinal(max(1, mark.toordinal() - lookback_days))
        last_day = mark
        recent_df = recent_df.filter(
            to_calendar_date(fact.date_column) >= day_literal(first_day)
        )
    run.log.note(f"look back {lookback_days} days in {fact.name}", mark=mark)

    window_dates = calendar.filter(
        col("calendar_date").between(day_literal(first_day), day_literal(last_day))
    )
    removed_count = join_calendar_date(
        run.before.read_near(fact, first_day, last_day), window_dates
    ).count()
    dated_df = resolve_date_key(
        select_loadable_rows(fact, recent_df, sheets), calendar, fact.date_column
    )
    # Dates missing from the calendar are not reloaded, because their stored rows cannot be identified by date key.
    incoming_df = dated_df.select(
        *fact.columns,
        "calendar_date",
        is_after_watermark(fact.date_column, mark).alias("is_new"),
    )
    incoming_df = incoming_df.filter("is_new OR date_key IS NOT NULL")
    count_exprs = {"reload": count_if(~col("is_new")), "append": count_if("is_new")}
    metrics = {
        "remove": removed_count,
        **overwrite_date_range(
            run, fact, first_day, last_day, incoming_df, count_exprs
        ).figures,
    }
    for step in ("remove", *count_exprs):
        run.log.note(f"{step} rows of {fact.name}", row_count=metrics[step])
    return ReloadResult(
        mark, lookback_days, removed_count, metrics["reload"], metrics["append"]
    )
