"""Near-duplicate detection using single-hash bottom-k sketches, verified against full shingle sets.

1. Documents with identical sets collapse into one *node*, so exact duplicates add no further work.
2. An inverted index of sketch values finds overlapping nodes. Near duplicates share a known minimum number of
   values, so prefix filtering keeps each node in only as many of its shortest posting lists as needed to find
   a match. This keeps most nodes out of the long posting lists caused by boilerplate, without a cap.
3. The remaining nodes form *clusters* (the `party` column), each led by the most central node on their lists.
   In a large cluster, near duplicates of the leader are linked to it directly and never compared pairwise.
4. The shingles unique to a node bound the size of its near duplicates, so clusters beyond that bound are pruned.
   This separates pages built from one template, which overlap heavily without being near duplicates.
5. Clusters are split into tiles of bounded size, and tiles that share a posting list are compared in a task. The task
   filters pairs by union sketch, verifies them by exact Jaccard similarity, and emits only a spanning forest.
6. The connected components of these edges are the duplicate groups.

Work is quadratic in group size only for members that steps 3 and 4 leave unresolved, and that work is
distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallystar.llm.columns import apply_in_slices, row_key, sanitize_text
from tallystar.llm.shingle_sets import SimilarityConfig
from tallystar.llm.staging import join_staged, get_broadcast_threshold, materialize
from tallystar.operators.components import find_connected_components
from tallystar.operators.lookup import lookup

# Target number of shingles and approximate maximum number of nodes per tile.
TILE_SHINGLES, TILE_NODES = 1 << 19, 128


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Null texts and texts without words have no shingles and match nothing. Long texts are not truncated.
    Rows are matched on text alone, so repeated rows are treated like any other duplicates, and `kept` is true
    for every row whose id equals the component id. Null ids sort last. Other columns are ignored,
    and empty input gives empty output.
    """
    rows = _assign_components(documents, config)
    is_kept = col("doc_id").eqNullSafe(col("first.doc_id"))
    return rows.select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, with the smallest `doc_id`. All columns are preserved, regardless of name."""
    duplicates = _assign_components(documents, config).filter("in_group")
    is_first = col("row_key") == col("first.row_key")
    keep_flags = duplicates.groupBy("row_key").agg(
        bool_or(is_first).alias("stays"), count("*").alias("rows")
    )
    keep_flags = materialize(keep_flags.filter("NOT stays OR rows > 1").drop("rows"))

    rows = documents.select(
        struct("*").alias("row"), row_key("doc_id", "text").alias("row_key")
    )
    deduplicated = join_staged(rows, keep_flags, "row_key", "anti")
    if not (repeated_keys := keep_flags.filter("stays")).isEmpty():
        deduplicated = deduplicated.unionByName(
            join_staged(rows, repeated_keys, "row_key", "semi").dropDuplicates(
                ["row_key"]
            )
        )
    return deduplicated.select("row.*")


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Label each row with its component's representative (`first`) and whether it has any duplicates (`in_group`)."""
    texts = documents.select(
        "doc_id",
        row_key("doc_id", "text").alias("row_key"),
        sanitize_text("text").alias("text"),
    )
    rows = _sketch_documents(texts, config)
    nodes = rows.filter("node = number AND n_shingles > 0")
    edges = _links(_find_candidates(nodes, config), texts, config)
    roots = find_connected_components(
        edges, "node", "other", broadcast_bytes=get_broadcast_threshold(edges)
    )

    rows = join_staged(rows.drop("sketch"), roots, "node").withColumn(
        "root", coalesce("root", "node")
    )
    sort_key = struct(isnull("doc_id").alias("unnumbered"), "doc_id", "row_key")
    groups = rows.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    rows = join_staged(
        rows, materialize(groups.filter("rows > 1").drop("rows")), "root"
    )
    return rows.withColumns(
        {"in_group": isnotnull("first"), "first": coalesce("first", sort_key)}
    )


def _sketch_documents(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each row a unique `number` and a `node`, the lowest among identical sets. Only that row keeps its `sketch`."""
    set_summary = apply_in_slices(
        config.sketches,
        col("text"),
        "set_digest binary, n_shingles long, sketch array<long>",
    )
    rows = texts.select("doc_id", "row_key", set_summary.alias("set")).select(
        "doc_id", "row_key", "set.*"
    )
    rows = materialize(rows.withColumn("number", monotonically_increasing_id()))
    by_digest = rows.filter("n_shingles > 0").groupBy("set_digest")
    duplicate_sets = (
        by_digest.agg(F.min("number").alias("node"), count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    rows = join_staged(rows, materialize(duplicate_sets), "set_digest").withColumn(
        "node", coalesce("node", "number")
    )
    return materialize(
        rows.withColumn("sketch", expr("IF(node = number, sketch, NULL)")).drop(
            "set_digest"
        )
    )


def _min_sketch_overlap(config: SimilarityConfig) -> Column:
    """Return the minimum number of union-sketch values shared with a near duplicate. This is guaranteed for small sets."""
    percent = config.percent
    small_union_bound = expr(f"(n_shingles * {percent} + 99) DIV 100")
    full_sketch_bound = config.sketch_size - expr(
        f"n_shingles * {100 - percent} DIV {percent}"
    )
    return least(
        small_union_bound, greatest(full_sketch_bound, lit(config.least_full_overlap()))
    )


def _find_candidates(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes with sufficient sketch overlap, each with its shared posting `lists` and its cluster `leader`."""
    postings = nodes.select("node", explode("sketch").alias("value"))
    list_lengths = (
        postings.groupBy("value").agg(count("*").alias("length")).filter("length > 1")
    )
    shared = lookup(postings, materialize(list_lengths), "value", "inner")
    shared = shared.groupBy("node").agg(
        sort_array(collect_list(struct("length", "value"))).alias("shared")
    )
    node_stats = nodes.select(
        "node",
        "row_key",
        "n_shingles",
        _min_sketch_overlap(config).alias("least_overlap"),
    )

    # Prefix filter: if two nodes have m values in common, the rarest precedes the last m - 1 shared values of each.
    prefix_length = (size("shared") - col("least_overlap") + 1).cast("int")
    centrality = aggregate(
        "shared.length", lit(0.0), lambda acc, length: acc + log(length)
    )
    overlapping = node_stats.join(shared, "node").filter(prefix_length > 0)
    overlapping = overlapping.withColumns(
        {"lists": F.slice("shared.value", 1, prefix_length), "centrality": centrality}
    )
    overlapping = materialize(overlapping.drop("shared"))

    prefix_postings = overlapping.select(
        "node", "centrality", explode("lists").alias("value")
    )
    most_central = F.max(struct("centrality", "node")).alias("best")
    list_leaders = (
        prefix_postings.groupBy("value")
        .agg(most_central, count("*").alias("length"))
        .filter("length > 1")
        .drop("length")
    )
    by_node = lookup(
        prefix_postings.drop("centrality"), list_leaders, "value", "inner"
    ).groupBy("node")
    node_leaders = by_node.agg(
        F.max("best")["node"].alias("leader"), collect_list("value").alias("lists")
    )
    return materialize(
        overlapping.drop("lists", "centrality").join(node_leaders, "node")
    )


def _links(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges (`node`, `other`) that span the connected components of near-duplicate candidates."""
    candidate_texts = join_staged(
        texts, candidates.select("row_key", "node", "leader"), "row_key", "inner"
    )
    candidate_texts = candidate_texts.select("node", "leader", "text").distinct()
    shingles = apply_in_slices(config.full_sets, col("text"), "array<long>")
    shingle_sets = materialize(
        candidate_texts.select("node", "leader", shingles.alias("shingles"))
    )

    leader_edges = _match_to_leaders(candidates, shingle_sets, config)
    tile = struct("party", "tile")
    other_tile = struct(
        col("other.party").alias("party"), col("other_tile").alias("tile")
    )
    comparison_plan = _plan_comparisons(
        _prune_candidates(candidates, shingle_sets, config), leader_edges
    )
    replicated = comparison_plan.join(shingle_sets, "node").withColumn(
        "other", explode("others")
    )
    replicated = replicated.withColumn(
        "other_tile", explode(sequence(lit(0), col("other.tiles") - 1))
    )
    tile_pairs = replicated.select(
        least(tile, other_tile).alias("hosts"),
        greatest(tile, other_tile).alias("guests"),
        when(tile != other_tile, tile > other_tile).alias("is_guest"),
        "node",
        "least_overlap",
        "shingles",
    )
    # Most tile pairs hold two nodes, but a few hold two full tiles. Range partitioning, unlike hashing, separates the large ones.
    by_tile_pair = tile_pairs.repartitionByRange("hosts", "guests").groupBy(
        "hosts", "guests"
    )
    tile_edges = by_tile_pair.applyInArrow(
        lambda group: config.spanning_links(group), "node long, other long"
    )
    return materialize(tile_edges.unionByName(leader_edges))


def _tile_count() -> Column:
    return ceil(F.sum("n_shingles") / TILE_SHINGLES + count("*") / TILE_NODES).alias(
        "tiles"
    )


def _match_to_leaders(
    candidates: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """For clusters larger than one tile, return an edge to the leader from each member that is its near duplicate."""
    large_clusters = (
        candidates.groupBy(col("leader").alias("node"))
        .agg(_tile_count())
        .filter("tiles > 1")
    )
    leaders = shingle_sets.join(large_clusters, "node", "semi").selectExpr(
        "node AS leader", "shingles AS leader_shingles"
    )
    members = join_staged(shingle_sets, materialize(leaders), "leader", "inner")
    intersection_size = size(array_intersect("shingles", "leader_shingles")).cast(
        "long"
    )
    total_size = size("shingles").cast("long") + size("leader_shingles")
    matches = members.filter(
        (100 + config.percent) * intersection_size >= config.percent * total_size
    )
    return materialize(matches.selectExpr("node", "leader AS other"))


def _prune_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the candidates that can still have a near duplicate, adding its maximum possible set size as `reach`.

    Shingles unique to one candidate count towards every union with that node but never towards an intersection.
    """
    by_shingle = shingle_sets.select(
        "node", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).filter("holders = 1")
    with_counts = candidates.join(
        unique_shingles.groupBy("node").agg(count("*").alias("n_private")),
        "node",
        "left",
    )
    with_counts = with_counts.withColumn(
        "n_shared", expr("n_shingles - coalesce(n_private, 0)")
    )
    max_match_size = expr(
        f"n_shared * {100 + config.percent} DIV {config.percent} - n_shingles"
    )
    eligible = with_counts.filter(
        100 * col("n_shared") >= config.percent * col("n_shingles")
    )
    return materialize(
        eligible.select(*candidates.columns, max_match_size.alias("reach"))
    )


def _plan_comparisons(candidates: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Return each node's cluster (`party`), `tile`, and the clusters on its posting lists left to compare (`others`)."""
    cluster_key = struct("leader", isnotnull("other").alias("is_settled"))
    members = join_staged(candidates, leader_edges, "node").withColumn(
        "party", cluster_key
    )
    cluster_stats = struct(
        "party",
        _tile_count(),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("reach"),
    )
    members = lookup(
        members,
        members.groupBy("party").agg(cluster_stats.alias("profile")),
        "party",
        "inner",
    )
    members = materialize(
        members.drop("other").withColumn(
            "tile", pmod(xxhash64("node"), "profile.tiles")
        )
    )

    postings = members.withColumn("value", explode("lists"))
    list_clusters = postings.groupBy("value").agg(
        collect_set("profile").alias("parties")
    )
    comparisons = lookup(
        postings.select("node", "party", "n_shingles", "reach", "value"),
        list_clusters,
        "value",
        "inner",
    )
    comparisons = comparisons.withColumn("other", explode("parties")).filter(
        "other.party != party OR NOT party.is_settled"
    )
    comparisons = comparisons.filter(
        "other.smallest <= reach AND n_shingles <= other.reach"
    )
    target_clusters = comparisons.groupBy("node").agg(
        collect_set("other").alias("others")
    )
    return members.select("node", "least_overlap", "party", "tile").join(
        target_clusters, "node"
    )
