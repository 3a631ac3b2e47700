"""Test atomic commits, partition pruning, the run log and scratch storage."""

import shutil
from datetime import date

import pyarrow as pa
import pytest

from tallystar.model import DIM_DATE, FACT_EXPENSES, Table
from tallystar.storage import files, scratch
from tallystar.storage.snapshot import MissingTableError
from tallystar.storage.store import ConcurrentRunError, Store, read_store
from tests.compare import values
from tests.tables import make_january_calendar

LEFT, RIGHT = Table("left"), Table("right")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store ñ"))


def make_dated_expenses(spark, *days):
    arrow_table = pa.table(
        {
            "expense_id": range(len(days)),
            "calendar_date": pa.array(days, pa.string()).cast(pa.date32()),
        }
    )
    return spark.createDataFrame(arrow_table).selectExpr(
        "*", "1L AS date_key", "1.5 AS amount", "'x' AS expense_type"
    )


def test_run_commits_tables_atomically(spark, store):
    with store.run("job") as run:
        run.replace(LEFT, spark.range(2))
        run.replace(RIGHT, spark.range(3))
        assert store.snapshot().tables == {}
        assert values(store.runs(), "state") == ["unfinished"]
    assert [store.snapshot().read(table).count() for table in (LEFT, RIGHT)] == [2, 3]
    assert values(store.run_log(), "stage") == [
        "finished",
        "started",
        "write left",
        "write right",
    ]
    assert None not in values(store.run_log(), "logged_at")


def test_snapshot_is_isolated_from_later_overwrite(spark, store):
    with store.run("job") as run:
        run.replace(LEFT, spark.range(2))
    old_snapshot = store.snapshot()
    with store.run("job") as run:
        run.replace(LEFT, old_snapshot.read(LEFT).selectExpr("id + 10 AS id"))
    assert values(old_snapshot.read(LEFT), "id") == [0, 1]
    assert values(store.snapshot().read(LEFT), "id") == [10, 11]
    assert store.unused_folders() == [piece.path for piece in old_snapshot.pieces(LEFT)]


def test_append_casts_to_table_schema_and_hides_trace_columns(spark, store):
    with store.run("job") as run:
        run.append(LEFT, spark.range(1))
    with store.run("job") as run:
        write_result = run.append(
            LEFT, spark.sql("SELECT 7S AS id, 'why' AS note"), trace=["note"]
        )
    assert write_result.read().columns == ["id", "note"]
    assert store.snapshot().read(LEFT).dtypes == [("id", "bigint")]
    assert values(store.snapshot().read(LEFT), "id") == [0, 7]


def test_concurrent_runs_conflict_only_when_writing_same_table(spark, store):
    with store.run("outer") as outer, store.run("inner") as inner:
        outer.append(LEFT, spark.range(1))
        inner.append(RIGHT, spark.range(1))
    assert set(store.snapshot().tables) == {"left", "right"}

    with pytest.raises(ConcurrentRunError, match="left"), store.run(
        "outer"
    ) as outer, store.run("inner") as inner:
        outer.append(LEFT, spark.range(10, 11))
        inner.append(LEFT, spark.range(20, 21))
    assert values(store.snapshot().read(LEFT), "id") == [0, 20]


@pytest.mark.parametrize(
    ("period", "newest"), [("month", [3]), ("quarter", [2, 3]), ("year", [1, 2, 3])]
)
def test_fact_reads_prune_partitions_by_period(spark, store, period, newest):
    expenses_df = make_dated_expenses(
        spark, "2023-12-31", "2024-01-01", "2024-04-01", "2024-06-30", None
    )
    with store.run("job") as run:
        run.replace(FACT_EXPENSES, expenses_df, period=period)
    snapshot = store.snapshot()
    assert values(snapshot.read(FACT_EXPENSES), "expense_id") == [0, 1, 2, 3, 4]
    assert values(snapshot.read_newest(FACT_EXPENSES), "expense_id") == newest
    assert values(
        snapshot.read_near(FACT_EXPENSES, date.min, date(2023, 12, 31)), "expense_id"
    ) == [0]
    assert store.unused_folders() == []


def test_unpartitioned_appends_are_pruned_by_date_range(spark, store):
    for days in (
        ["2024-01-01", "2024-01-05", None],
        ["2024-01-06", "2024-01-07"],
        [None],
    ):
        with store.run("job") as run:
            run.append(FACT_EXPENSES, make_dated_expenses(spark, *days))
    assert store.snapshot().read_newest(FACT_EXPENSES).count() == 2
    assert (
        store.snapshot()
        .read_near(FACT_EXPENSES, date(2024, 1, 5), date(2024, 1, 5))
        .count()
        == 3
    )


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    with store.run("job") as run:
        run.replace(LEFT, spark.range(2))
    copy_path = shutil.copytree(tmp_path / "a store ñ", tmp_path / "copy")
    df = Store(spark, str(copy_path)).snapshot().read(LEFT)
    assert df.count() == 2 and all("/copy/" in path for path in df.inputFiles())


def test_fork_shares_data_files_without_modifying_source(spark, folder_with, tmp_path):
    source_path = folder_with(dim_date=make_january_calendar())
    original_listing = files.list_folder(spark, source_path)
    fork = Store(spark, source_path).fork(str(tmp_path), [DIM_DATE])
    assert fork.snapshot().read(DIM_DATE).count() == 31 and not list(
        tmp_path.rglob("*.parquet")
    )
    with fork.run("job") as run:
        run.clear(DIM_DATE)
    assert read_store(spark, source_path).read(DIM_DATE).count() == 31
    assert files.list_folder(spark, source_path) == original_listing


def test_read_store_raises_for_nonexistent_path(spark, store):
    with pytest.raises(MissingTableError):
        read_store(spark, store)


def test_stage_writes_to_checkpoint_folder(spark):
    checkpoint_folder = files.qualify_path(
        spark, scratch.get_checkpoint_folder(spark)
    ).removeprefix("file:")
    assert all(
        checkpoint_folder in path for path in scratch.stage(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_checkpoint_folder(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_checkpoint_folder(spark)
