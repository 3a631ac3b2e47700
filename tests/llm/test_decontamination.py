"""Tests for block-max WAND against brute-force scoring, and for leak detection in synthetic documents."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallystar.llm import bm25, ragged
from tallystar.llm.benchmark_index import ContaminationRule
from tallystar.llm.decontamination import drop_contaminated, find_leaks
from tallystar.llm.queries.documents import find_contamination
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    edited,
    make_edge_case_rows,
    generate_prose,
    table,
)

BENCHMARK_ITEMS = {
    1: generate_prose("a", 40),
    2: generate_prose("b", 15),
    3: generate_prose("c", 300),
    4: "Die Straße, große Füße!",
    5: "今天的天气怎么样我们去公园",
}


def benchmark(spark, extra_items=()):
    filler_items = ((100 + n, generate_prose(f"item {n}", 30)) for n in range(60))
    return spark.createDataFrame(
        [*BENCHMARK_ITEMS.items(), *filler_items, *extra_items],
        "item_id long, text string",
    )


def find_leaked_items(documents_df, items_df, **options):
    results = find_leaks(documents_df, items_df, **options).collect()
    return {doc_id: [leak.item_id for leak in leaks] for doc_id, leaks in results}


@pytest.mark.parametrize(
    ("threshold", "run_words"), [(0.05, 30), (0.3, 30), (0.8, 30), (0.8, 6)]
)
def test_wand_search_matches_brute_force_scoring(threshold, run_words, monkeypatch):
    monkeypatch.setattr(bm25, "CELLS_AT_ONCE", 2_000)
    rng = np.random.default_rng(0)
    entries = [(rng.zipf(1.3, rng.integers(1, 30)) % 300).tolist() for _ in range(77)]
    vocabulary = set(sum(entries, []))
    avg_length = np.mean(list(map(len, entries)))
    queries = [
        sorted(vocabulary & set((rng.zipf(1.3, size) % 300).tolist()))
        for size in range(150)
    ]

    def compute_bm25_weights(entry):
        doc_freq = {term: sum(term in other for other in entries) for term in entry}
        return {
            term: math.log(1 + (77 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            for term, term_freq in Counter(entry).items()
        }

    def compute_threshold(entry):
        weights = compute_bm25_weights(entry)
        ngrams = zip(*(entry[shift:] for shift in range(run_words)))
        return min(
            [
                threshold,
                *(
                    sum(map(weights.get, set(ngram))) / sum(weights.values()) - 1e-12
                    for ngram in ngrams
                ),
            ]
        )

    thresholds = list(map(compute_threshold, entries))
    scores = {
        (query_idx, entry_idx): sum(weights.get(term, 0) for term in query)
        / sum(weights.values())
        for entry_idx, weights in enumerate(map(compute_bm25_weights, entries))
        for query_idx, query in enumerate(queries)
    }
    index = bm25.Bm25Index(
        np.array(sum(entries, [])),
        ragged.lengths_to_offsets(list(map(len, entries))),
        threshold,
        run_words,
    )
    term_ids = index.term_numbers(np.array(sum(queries, [])))
    offsets = ragged.lengths_to_offsets(list(map(len, queries)))
    hit_queries, hit_entries, hit_scores = index.search(term_ids, offsets)
    expected = {
        pair: score for pair, score in scores.items() if score >= thresholds[pair[1]]
    }
    assert len(hit_scores) == len(expected) > 0
    assert dict(zip(zip(hit_queries, hit_entries), hit_scores)) == pytest.approx(
        expected
    )


def test_detects_injected_items_without_false_positives(spark):
    words = BENCHMARK_ITEMS[1].split()
    cases = [
        *(
            (
                f"{generate_prose(n, n)} {BENCHMARK_ITEMS[2]} {generate_prose(-n, n % 7)}",
                [2],
            )
            for n in range(0, 270, 3)
        ),
        (
            f"{generate_prose('long', 50_000)}\n{BENCHMARK_ITEMS[1].upper().replace(' ', ' | ')}",
            [1],
        ),
        (f"{edited(BENCHMARK_ITEMS[3], 0, 20)} and “{BENCHMARK_ITEMS[2]}”", [2, 3]),
        (f"{generate_prose(1)} {edited(BENCHMARK_ITEMS[1], 0, 2)}", [1]),
        (" ".join(words[20:]), [1]),
        ("DIE STRASSE — GROSSE FÜSSE", [4]),
        (f"他说：{BENCHMARK_ITEMS[5]}吧", [5]),
        (" ".join(words[::-1]), []),
        (" ".join(words[:7]), []),
        ("Die Straße", []),
    ]
    documents_df = table(spark, enumerate(text for text, _ in cases))
    expected = dict(enumerate(item_ids for _, item_ids in cases))
    assert find_leaked_items(documents_df, benchmark(spark)) == expected
    assert (
        find_leaked_items(documents_df, benchmark(spark), max_index_bytes=5_000)
        == expected
    )


def test_detects_quotes_of_long_item_iff_they_reach_min_length(spark):
    words = BENCHMARK_ITEMS[3].split()
    min_length = ContaminationRule().quote_words
    quotes = [
        words[start : start + length]
        for length in (min_length, min_length - 1)
        for start in range(len(words) - min_length + 1)
    ]
    documents_df = table(
        spark,
        (
            (n, " ".join([*["pad"] * (n % 150), *quote]))
            for n, quote in enumerate(quotes)
        ),
    )
    assert find_leaked_items(documents_df, benchmark(spark)) == {
        n: [3] * (len(quote) == min_length) for n, quote in enumerate(quotes)
    }


def test_question_and_answer_overlaps_are_checked_separately(spark):
    question = generate_prose("question", 20)
    answer = generate_prose("answer", 90)
    items_df = spark.createDataFrame(
        [
            ("long", question, answer),
            ("short", BENCHMARK_ITEMS[2], "Forty two"),
            ("none", None, None),
        ],
        ["item_id", "question", "answer"],
    )
    texts = [
        question,
        answer,
        f"{BENCHMARK_ITEMS[2]} It is forty-two.",
        BENCHMARK_ITEMS[2],
        "forty two",
    ]
    results = sorted(find_leaks(table(spark, enumerate(texts)), items_df).collect())
    assert [
        [(leak.item_id, leak.question_overlap, leak.answer_overlap) for leak in leaks]
        for _, leaks in results
    ] == [
        [("long", 1, 0)],
        [("long", 0, 1)],
        [("short", 1, 1)],
        [("short", 1, 0)],
        [],
    ]


def test_handles_edge_case_documents_and_items(spark):
    items_df = benchmark(
        spark,
        [
            (6, None),
            (7, ""),
            (8, "?!"),
            (None, generate_prose("no item id")),
            (1, BENCHMARK_ITEMS[1]),
        ],
    )
    documents_df = table(
        spark,
        [
            *make_edge_case_rows(),
            (None, BENCHMARK_ITEMS[1]),
            (4, generate_prose("no item id")),
        ],
        clashing=True,
    )
    assert rows(drop_contaminated(documents_df, items_df)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in make_edge_case_rows()
    )
    assert find_leaked_items(table(spark, [(1, BENCHMARK_ITEMS[1])]), items_df) == {
        1: [1]
    }
    assert find_leaked_items(table(spark, []), items_df) == {}
    for empty_items_df in (items_df.limit(0), items_df.filter("item_id IN (6, 7, 8)")):
        assert find_leaked_items(
            table(spark, [(1, BENCHMARK_ITEMS[1]), (2, None)]), empty_items_df
        ) == {1: [], 2: []}


def test_flags_sample_documents_containing_an_item_without_shuffle(spark, samples):
    def normalize(texts):
        return texts.map(lambda text: " ".join(re.findall(r"\w+", text.casefold())))

    documents_pdf = pd.read_parquet(samples / "sf0.01/documents.parquet")
    items = normalize(pd.read_parquet(samples / "sf0.01/benchmark.parquet").text)
    contains_item = normalize(documents_pdf.text).map(
        lambda text: any(item in text for item in items)
    )
    result_df = find_contamination(spark, str(samples / "sf0.01"))
    assert contains_item.any() and rows(result_df, "doc_id", "contaminated") == Counter(
        zip(documents_pdf.doc_id, contains_item)
    )
    assert "Exchange" not in get_physical_plan(result_df)
