"""Record linkage for customers entered under multiple ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    lit,
    struct,
)

from tallystar.frames import union_all
from tallystar.functions.text import name_key
from tallystar.model import CUSTOMERS, DIM_CUSTOMER
from tallystar.operators.components import find_connected_components
from tallystar.operators.lookup import lookup
from tallystar.operators.upsert import get_latest_complete_rows
from tallystar.sources.delivery import Delivery, read_sheet
from tallystar.storage.scratch import stage

MATCH_COLUMNS = ("region_name", "registered_on")
MAX_SMALL_BLOCK_SIZE = 100


def link_duplicate_customers(
    spark: SparkSession,
    source: str | Delivery,
    *,
    few_namesakes: int = MAX_SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return each customer's `master_id` (the lowest id in their duplicate group) and `group_size`.

    Two customers are linked if their names match, ignoring case and whitespace, and they share a region or
    a registration date. Each group is a connected component of these links.

    See `group_duplicates` for `few_namesakes`.
    """
    return group_duplicates(
        get_latest_complete_rows(read_sheet(spark, source, CUSTOMERS), DIM_CUSTOMER),
        few_namesakes,
    )


def group_duplicates(
    df: DataFrame, few_namesakes: int = MAX_SMALL_BLOCK_SIZE
) -> DataFrame:
    """Assign `master_id` and `group_size` to complete customer rows that are unique by id.

    The normalized name is the blocking key, since links never cross names. Blocks of up to `few_namesakes`
    customers are resolved within a single row. Larger blocks use distributed connected components.
    Both methods are exact.
    """
    customers = stage(
        df.select(
            "customer_id", name_key(col("customer_name")).alias("name"), *MATCH_COLUMNS
        )
    )
    named_customers = customers.filter("name <> ''")
    large_block_keys = stage(
        named_customers.groupBy("name")
        .count()
        .filter(col("count") > few_namesakes)
        .select("name")
    )

    group_dfs = [
        customers.filter("name = ''").selectExpr(
            "customer_id", "customer_id AS master_id", "1L AS group_size"
        ),
        _group_small_blocks(lookup(named_customers, large_block_keys, "name", "anti")),
    ]
    if not large_block_keys.isEmpty():
        group_dfs.append(
            _group_large_blocks(
                stage(lookup(named_customers, large_block_keys, "name", "semi"))
            )
        )
    return union_all(group_dfs)


def _group_small_blocks(customers: DataFrame) -> DataFrame:
    def add_customer(groups: Column, customer: Column) -> Column:
        """Merge the customer and all groups linked to them into a single group."""

        def is_linked(group: Column) -> Column:
            region_field, date_field = MATCH_COLUMNS
            return exists(
                group,
                lambda member: (member[region_field] == customer[region_field])
                | (member[date_field] == customer[date_field]),
            )

        merged_group = array_append(flatten(F.filter(groups, is_linked)), customer)
        return array_append(
            F.filter(groups, lambda group: ~is_linked(group)), merged_group
        )

    blocks = customers.groupBy("name").agg(
        collect_list(struct("customer_id", *MATCH_COLUMNS)).alias("all")
    )
    empty_groups = array().cast(
        f"array<{blocks.schema['all'].dataType.simpleString()}>"
    )
    groups = blocks.select(
        explode(aggregate("all", empty_groups, add_customer)).alias("members")
    )
    return groups.selectExpr(
        "explode(members.customer_id) AS customer_id",
        "array_min(members.customer_id) AS master_id",
        "bigint(size(members)) AS group_size",
    )


def _group_large_blocks(customers: DataFrame) -> DataFrame:
    """Group customers by linking each to its block's lowest id per region and per date, avoiding all-pairs edges."""
    min_id_columns = [f"lowest_by_{column}" for column in MATCH_COLUMNS]
    edges = customers
    for column, min_id_column in zip(MATCH_COLUMNS, min_id_columns):
        min_ids = customers.groupBy("name", column).agg(
            F.min("customer_id").alias(min_id_column)
        )
        edges = lookup(edges, min_ids, ["name", column])
    edges = stage(edges.select("customer_id", *min_id_columns))

    components = find_connected_components(edges, *min_id_columns)
    labeled_df = lookup(
        edges.withColumnRenamed(min_id_columns[0], "node"), components, "node"
    )
    members = stage(
        labeled_df.selectExpr("customer_id", "coalesce(root, node) AS master_id")
    )
    group_sizes = members.groupBy("master_id").agg(count(lit(1)).alias("group_size"))
    return lookup(members, group_sizes, "master_id", "inner")
