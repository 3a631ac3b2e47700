"""Tests that compare bottom-k fingerprint estimates with exact results from the full shingle sets."""

import re

import pytest
from pyspark.sql.functions import length, lit

from tallystar.llm import fingerprints as prints
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import (
    edited,
    make_edge_case_rows,
    generate_prose,
    table,
    words_of,
)


def shingles(text):
    words = words_of((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_similarity(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    sketches_df = pairs_df.select(
        "n", *(prints.fingerprint(column).alias(column) for column in "ab")
    )
    metrics = (
        prints.estimate_jaccard("a", "b"),
        prints.estimate_containment("a", "b"),
        prints.estimate_distinct_shingles("a"),
    )
    return [
        tuple(row[1:]) for row in sorted(sketches_df.select("n", *metrics).collect())
    ]


def compute_exact_similarity(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def test_estimates_are_exact_for_short_texts(spark):
    text = generate_prose(1, 50)
    reformatted = text.upper().replace(" ", "\n\t")
    pairs = [
        (text, edited(text, 0, 3)),
        (text, reformatted),
        ("a b", "a b c"),
        ("a " * 99, "a " * 5),
    ]
    assert estimate_similarity(spark, pairs) == [
        compute_exact_similarity(*pair) for pair in pairs
    ]
    assert estimate_similarity(spark, [(None, ""), ("", text), (text, None)]) == [
        (1, None, 0),
        (0, None, 0),
        (0, 0, 46),
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    pairs = [
        (
            generate_prose(n, 3_000),
            edited(generate_prose(n, 3_000), n, 40 * n)
            + " "
            + generate_prose(-n - 99, 100 * n),
        )
        for n in range(20)
    ]
    for estimate, exact in zip(
        estimate_similarity(spark, pairs),
        (compute_exact_similarity(*pair) for pair in pairs),
    ):
        assert estimate[:2] == pytest.approx(exact[:2], abs=0.17)
        assert estimate[2] == pytest.approx(exact[2], rel=0.35)


def test_merged_chunk_fingerprints_equal_full_text_fingerprint(spark):
    words = generate_prose(2, 2_000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2_000, 100)
    ]
    sketches_df = table(spark, [*chunks, (None, None)]).select(
        "doc_id", prints.fingerprint("text").alias("hash")
    )
    expected = (
        spark.range(1).select(prints.fingerprint(lit(" ".join(words)))).first()[0]
    )
    merged_df = prints.merge_fingerprints_by_key(sketches_df, "doc_id", "hash")
    assert dict(merged_df.collect()) == {1: expected, None: []}
    assert re.search(r"row_number\(\), 128, Partial", get_physical_plan(merged_df))

    half_sketches = (
        prints.fingerprint(lit(" ".join(half))) for half in (words[:904], words[900:])
    )
    assert (
        spark.range(1).select(prints.merge(*half_sketches, lit(None))).first()[0]
        == expected
    )


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    hex_length = length(prints.fingerprint_to_hex(prints.fingerprint("text"))).alias(
        "digits"
    )
    lengths_df = table(spark, make_edge_case_rows(), clashing=True).select(
        "doc_id", hex_length
    )
    assert set(rows(lengths_df)) == {
        (doc_id, 16 * min(len(shingles(text)), prints.DEFAULT_SKETCH_SIZE))
        for doc_id, text in make_edge_case_rows()
    }
    assert "Python" not in get_physical_plan(lengths_df)
    assert not rows(table(spark, []), hex_length)
