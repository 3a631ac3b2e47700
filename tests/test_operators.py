"""Test operators against brute-force reference implementations and check their physical plans."""

import random
import statistics
from bisect import bisect_right
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from tallystar.model import DIM_DATE, FACT_SALES, PRODUCTS, SALES
from tallystar.operators.calendar import (
    join_calendar_date,
    build_missing_calendar_rows,
    resolve_date_key,
)
from tallystar.operators.components import find_connected_components
from tallystar.operators.lookup import lookup
from tallystar.operators.marks import filter_after_watermark
from tallystar.operators.measures import build_costed_sales
from tallystar.operators.positions import compute_quantile_boundaries, with_range_lookup
from tallystar.operators.running import compute_exact_medians, with_running_totals
from tallystar.operators.upsert import upsert
from tallystar.sources.bundle import read_bundle
from tallystar.storage.store import read_store
from tests.compare import collect_by_key, get_physical_plan, rows, values

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
LONGS = st.integers(-(2**63), 2**63 - 1)


def frame(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def make_int64_array(numbers):
    return pa.array(numbers, pa.int64())


def largest_task_share(df):
    partition_sizes = rows(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(shuffling_spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE int(id % 999) END AS key"
    facts_df = shuffling_spark.range(20_000, numPartitions=8).selectExpr(key_expr)
    lookup_df = shuffling_spark.range(500).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup(facts_df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))


def test_lookup_spreads_identical_skewed_rows_across_partitions(shuffling_spark):
    facts_df = shuffling_spark.range(60_000, numPartitions=32).selectExpr(
        "IF(id % 3 > 0, 7, id) AS key"
    )
    lookup_df = shuffling_spark.range(60_000).selectExpr("id AS key", "id AS value")
    assert largest_task_share(facts_df.join(lookup_df, "key")) > 0.66
    assert largest_task_share(lookup(facts_df, lookup_df, "key", "inner")) < 0.25


def test_lookup_broadcasts_only_small_tables(spark):
    facts_df = spark.range(10**7).withColumnRenamed("id", "key")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(facts_df, spark.range(10).toDF("key"), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(facts_df, spark.range(10**9).toDF("key"), "key")
    )


def test_running_totals_accumulate_across_partitions(shuffling_spark):
    rng = random.Random(1)
    data = [
        (rng.choice(["hot", "hot", None, f"g{n % 40}"]), n, rng.randint(-9, 9))
        for n in range(2_000)
    ]
    groups, positions, amounts = zip(*data)
    totals_df = with_running_totals(
        frame(shuffling_spark, g=groups, n=positions, v=amounts),
        ["v"],
        [desc("n")],
        ["g"],
    )

    expected = Counter()
    for group in set(groups):
        group_rows = [row for row in reversed(data) if row[0] == group]
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected.update(
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        )
    assert rows(totals_df, "g", "n", "v", "running_v", "total_v") == expected


def test_medians_are_exact(shuffling_spark):
    rng = random.Random(2)
    groups = {
        size: [Decimal(rng.randint(-50, 400)) / 100 for _ in range(size)]
        for size in (1, 2, 3, 4, 51, 1000)
    }
    df = frame(
        shuffling_spark,
        g=[g for g in groups for _ in range(g)],
        v=sum(groups.values(), []),
    )
    medians_df = compute_exact_medians(df.groupBy("g", "v").count(), ["g"], "v")
    assert collect_by_key(medians_df, "g", "median") == {
        key: statistics.median(group) for key, group in groups.items()
    }


def brute_force_boundaries(numbers, num_buckets):
    sizes = [len(numbers[bucket::num_buckets]) for bucket in range(num_buckets)]
    return [
        sorted(numbers)[sum(sizes[:bucket])]
        for bucket in range(num_buckets)
        if sizes[bucket]
    ]


@fast_hypothesis_settings
@given(st.lists(LONGS, unique=True, max_size=30), st.integers(1, 9))
def test_quantile_boundaries_on_small_input(spark, numbers, num_buckets):
    assert compute_quantile_boundaries(
        frame(spark, n=make_int64_array(numbers)), "n", num_buckets
    ) == brute_force_boundaries(numbers, num_buckets)


def test_quantile_boundaries_on_large_clustered_input(spark):
    numbers = [-(2**63), 2**63 - 1, *range(0, 90_000, 3), *range(2**60, 2**60 + 20_001)]
    assert compute_quantile_boundaries(
        frame(spark, n=make_int64_array(numbers)), "n", 8
    ) == brute_force_boundaries(numbers, 8)


@fast_hypothesis_settings
@given(st.lists(st.integers(-40, 40), unique=True).map(sorted))
def test_range_lookup_uses_last_start_at_or_before_key(spark, starts):
    result_df = with_range_lookup(
        spark.range(-45, 45), "v", "id", {start: 3 * start for start in starts}
    )
    range_values = [None, *(3 * start for start in starts)]
    assert collect_by_key(result_df, "id", "v") == {
        key: range_values[bisect_right(starts, key)] for key in range(-45, 45)
    }


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (301, 302),
        (302, 300),
        (300, 301),
    ]
    src, dst = zip(*edges, (400, 400))
    root_by_node = collect_by_key(
        find_connected_components(frame(spark, a=src, b=dst), "a", "b"), "node", "root"
    )
    nodes_by_root = {0: range(1, 100), 200: [*range(201, 260), 999], 300: [301, 302]}
    assert root_by_node == {
        node: root for root, nodes in nodes_by_root.items() for node in nodes
    }


@fast_hypothesis_settings
@given(
    *[st.dictionaries(st.integers(0, 6), st.sampled_from(["a", "A", "a ", None]))] * 2
)
def test_upsert_matches_dict_update(spark, existing, incoming):
    def make_df(entries):
        return frame(
            spark,
            key=make_int64_array(list(entries)),
            value=pa.array(list(entries.values()), pa.string()),
        )

    def get_expected_outcome(key):
        if key not in existing or key not in incoming:
            return "kept" if key in existing else "inserted"
        return "unchanged" if existing[key] == incoming[key] else "updated"

    merged_df = upsert(make_df(existing), make_df(incoming), "key", ["value"])
    expected = {
        (key, value, get_expected_outcome(key)): 1
        for key, value in {**existing, **incoming}.items()
    }
    assert rows(merged_df, "key", "value", "outcome") == expected


def test_calendar_join_does_not_shuffle_facts(shuffling_spark, samples):
    snapshot = read_store(shuffling_spark, str(samples / "sf0.001"))
    plan = get_physical_plan(
        join_calendar_date(snapshot.read(FACT_SALES), snapshot.read(DIM_DATE))
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_duplicate_calendar_date_does_not_duplicate_facts(spark):
    day = date(2024, 1, 1)
    calendar_df = frame(spark, date_key=[5, 3], calendar_date=[day] * 2)
    resolved_df = resolve_date_key(frame(spark, day=[day, None]), calendar_df, "day")
    assert values(resolved_df, "date_key") == [3, None]


@pytest.mark.parametrize("stored_key", [-7, 20240102, 2**63 - 1])
def test_new_date_keys_do_not_collide_with_existing_keys(spark, stored_key):
    calendar_df = frame(spark, date_key=[stored_key], calendar_date=[date(2024, 1, 1)])
    dates_df = frame(
        spark,
        calendar_date=[
            date(2024, 1, 1),
            date(2024, 1, 2),
            date(2024, 1, 2),
            date(999, 1, 2),
            None,
        ],
    )
    new_keys = values(build_missing_calendar_rows(calendar_df, dates_df), "date_key")
    assert len({stored_key, *new_keys}) == 1 + len(new_keys) == 3


def test_sales_transform_avoids_python_udfs_and_pushes_down_filters(spark, samples):
    folder = str(samples / "sf0.001")
    sheets = read_bundle(spark, folder, [SALES, PRODUCTS])
    sales_df = build_costed_sales(
        filter_after_watermark(sheets[SALES], "sale_date", date(2024, 1, 1)),
        sheets[PRODUCTS],
    )
    plan = get_physical_plan(
        resolve_date_key(
            sales_df, read_store(spark, folder).read(DIM_DATE), "sale_date"
        )
    )
    assert (
        "GreaterThanOrEqual(sale_date,2024-01-02T00:00)" in plan
        and "IsNotNull(status)" in plan
    )
    assert "struct<source_seq:bigint,product_id:bigint,unit_cost:decimal(18,2)>" in plan
    assert "SortMergeJoin" not in plan and "Python" not in plan
