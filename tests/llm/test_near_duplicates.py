"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from math import comb
from random import Random

import pytest

from tallystar.llm import near_duplicates
from tallystar.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallystar.llm.shingle_sets import SimilarityConfig
from tests.compare import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    edited,
    make_edge_case_rows,
    generate_prose,
    table,
    words_of,
)


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(documents):
    shingle_sets = [shingles(text) for _, text in documents]
    clusters = [{i} for i in range(len(documents))]
    for a, b in combinations(range(len(documents)), 2):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if clusters[a] is not clusters[b]
            else 0
        )
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    min_ids = [
        min({documents[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    ids = [doc_id for doc_id, _ in documents]
    return Counter(
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for doc_id, shingle_set, min_id in zip(ids, shingle_sets, min_ids)
    )


def make_adversarial_texts():
    words = generate_prose("sliding", 900).split()
    shared_prefix = generate_prose("banner", 60)
    return [
        *(edited(generate_prose("crowd", 120), seed, seed % 9) for seed in range(250)),
        *(" ".join(words[start : start + 200]) for start in range(0, 700, 25)),
        *(f"{shared_prefix} {generate_prose(seed, seed % 40)}" for seed in range(120)),
        *[generate_prose("copied")] * 150,
        # Pairs exactly at and just below the Jaccard threshold, from tiny sets to sets much larger than a sketch.
        *(
            " ".join(
                f"{size}-{extra}-{word_idx}" for word_idx in range(num_shingles + 4)
            )
            for size in (1, 5, 16, 20, 40, 300)
            for extra in (0, 1)
            for num_shingles in (3 * size, 4 * size + extra)
        ),
        *("Two Words", "two\twords", "two words more", "É", "é"),
    ]


def test_matches_brute_force_on_adversarial_texts_with_small_tiles(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 24)
    texts = make_adversarial_texts()
    documents = [
        *zip(Random(0).sample(range(100, 10**6), len(texts)), texts),
        *make_edge_case_rows(),
        (None, generate_prose("copied")),
    ]
    assert rows(
        find_near_duplicates(table(shuffling_spark, documents, clashing=True))
    ) == brute_force_near_duplicates(documents)


def test_keeps_one_row_per_cluster_without_comparing_large_candidate_groups(
    spark, monkeypatch
):
    def fail_on_large_group(
        self, candidates, original_method=SimilarityConfig.spanning_links
    ):
        if len(candidates) > 3:
            raise RuntimeError("the crowd met in a task")
        return original_method(self, candidates)

    monkeypatch.setattr(near_duplicates, "TILE_NODES", 24)
    monkeypatch.setattr(SimilarityConfig, "spanning_links", fail_on_large_group)
    large_cluster = [
        (100 + seed, edited(generate_prose("crowd", 200), seed, 1))
        for seed in range(600)
    ]
    templated = [
        (
            1_000 + seed,
            f"{generate_prose('template', 120)} {generate_prose(seed, 24 + seed % 30)}",
        )
        for seed in range(600)
    ]
    duplicates = [
        *large_cluster,
        (None, generate_prose("twice") + " more"),
        (None, "WORD"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, [*make_edge_case_rows(), *templated, *duplicates], clashing=True)
    )
    assert rows(deduplicated_df) == Counter(
        {
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in [*make_edge_case_rows(), *templated, large_cluster[0]]
        }
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("miss_probability", [1e-15, 1e-9, 0.01])
def test_required_overlap_is_largest_within_miss_probability(miss_probability):
    def compute_false_negative_rate(overlap):
        return sum(comb(64, shared) * 3**shared for shared in range(overlap)) / 4**64

    overlap = SimilarityConfig(miss_probability=miss_probability).least_full_overlap()
    assert (
        compute_false_negative_rate(overlap)
        <= miss_probability
        < compute_false_negative_rate(overlap + 1)
    )
