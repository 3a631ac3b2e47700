"""The audit table, which reconciles row counts for every sheet that a load reads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone

from tallystar.frames import create_local_df
from tallystar.model import StarTable, Table
from tallystar.sources.delivery import Delivery
from tallystar.storage.run import Run

RUN_AUDIT = Table("run_audit")
AUDIT_SCHEMA = (
    "run_id string, logged_at timestamp, table_name string, rows_read bigint, rows_dropped bigint, "
    "rows_skipped bigint, rows_held bigint, rows_inserted bigint, rows_updated bigint, "
    "mark_before date, mark_after date"
)


class UnusableDeliveryError(ValueError):
    """Raised when a full load would overwrite existing tables with empty ones."""


@dataclass(frozen=True, kw_only=True)
class TableAudit:
    """Row counts by load outcome for one sheet.

    Skipped rows are facts dated on or before the watermark, or dimension rows superseded by a later row. Held
    rows are facts dated after the run date. A dimension row whose key already exists counts as updated.
    """

    table_name: str
    rows_read: int
    rows_skipped: int = 0
    rows_held: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    mark_before: date | None = None
    mark_after: date | None = None

    @property
    def rows_dropped(self) -> int:
        """Count of the remaining rows: those with null values, and sales without a unit cost."""
        return (
            self.rows_read
            - self.rows_skipped
            - self.rows_held
            - self.rows_inserted
            - self.rows_updated
        )

    def __str__(self) -> str:
        metrics = ("read", "dropped", "skipped", "held", "inserted", "updated")
        counts = ", ".join(
            f"{getattr(self, f'rows_{metric}')} {metric}" for metric in metrics
        )
        return (
            f"{counts}; mark {self.mark_before} -> {self.mark_after}"
            if self.mark_after
            else counts
        )


def append_audit_records(run: Run, audits: Iterable[TableAudit]) -> None:
    """Append a run's metrics to the audit table, to be committed with the tables they describe."""
    run_metadata = {"run_id": run.log.run_id, "logged_at": datetime.now(timezone.utc)}
    records = [
        {**run_metadata, **asdict(audit), "rows_dropped": audit.rows_dropped}
        for audit in audits
    ]
    run.append(RUN_AUDIT, create_local_df(run.spark, records, AUDIT_SCHEMA))


def require_loadable_rows(
    delivery: Delivery, row_counts: Mapping[StarTable, int]
) -> None:
    """Raise if no table receives any rows, or if a non-empty sheet has no loadable rows."""
    if not any(row_counts.values()):
        message = "the source has no row that can be loaded"
    elif unloadable_sheets := [
        t.sheet.name
        for t, count in row_counts.items()
        if not (count or delivery.sheets[t.sheet].isEmpty())
    ]:
        message = f"every row of {' and '.join(unloadable_sheets)} would be dropped"
    else:
        return
    if delivery.refused_files is not None and (
        rejected_file := delivery.refused_files.first()
    ):
        message += f" ({rejected_file.file_name} is {rejected_file.reason})"
    raise UnusableDeliveryError(
        f"{message}; check its ids, dates and numbers, or allow an empty load"
    )
