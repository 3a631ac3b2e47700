"""Running totals and exact medians over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from tallystar.storage.scratch import stage

SLICE, PART = "_slice", "_part"


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum `running_<column>` and the group total `total_<column>` for each column.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned evenly,
    summed within each partition, and offset by the group's sums from the other partitions.
    `order_by` must be unique within a group.
    """
    # Materialize so both passes see the same partitions; Spark would otherwise resample the range bounds.
    partitioned_df = stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            SLICE, spark_partition_id()
        )
    )
    join_key = struct(*group_by, SLICE).alias(PART)

    group_window = Window.partitionBy(*group_by).orderBy(SLICE)
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_sums = partitioned_df.groupBy(*group_by, SLICE).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = partition_sums.select(
        join_key,
        count(lit(1)).over(all_partitions).alias("_slices"),
        *(
            F.sum(name).over(preceding_partitions).alias(f"running_{name}")
            for name in columns
        ),
        *(F.sum(name).over(all_partitions).alias(f"total_{name}") for name in columns),
    )
    # Only a partition's first and last groups can span partitions, so this broadcasts at most two rows per partition.
    offsets = broadcast(offsets.filter("_slices > 1").drop("_slices"))

    local_window = Window.partitionBy(*group_by, SLICE).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = {}
    for name in columns:
        sum_exprs[f"running_{name}"] = F.sum(name).over(running_window) + coalesce(
            f"running_{name}", lit(0)
        )
        sum_exprs[f"total_{name}"] = coalesce(
            f"total_{name}", F.sum(name).over(total_window)
        )
    return (
        partitioned_df.select("*", join_key)
        .join(offsets, PART, "left")
        .withColumns(sum_exprs)
        .drop(PART, SLICE)
    )


def compute_exact_medians(
    value_counts: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's `median` and `row_count`, given one row per distinct value with its `count`.

    The median of an even number of values is the mean of the middle two.
    """
    cumulative_counts = with_running_totals(
        value_counts, ["count"], order_by=[value_column], group_by=group_by
    )
    middle_rows = cumulative_counts.filter(
        "2 * running_count >= total_count AND 2 * (running_count - count) <= total_count"
    )
    return middle_rows.groupBy(*group_by).agg(
        expr(f"(min({value_column}) + max({value_column})) * 0.5").alias("median"),
        F.max("total_count").alias("row_count"),
    )
