"""Test line deduplication against a reference implementation that counts every line exactly."""

from collections import Counter, defaultdict
from functools import reduce
from random import Random

import numpy as np
import pytest

from tallystar.llm.bloom import DuplicateBloomFilter, holds
from tallystar.llm.repeated_lines import LineDeduplicator
from tests.compare import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    ascii_lower,
    make_edge_case_rows,
    generate_prose,
    table,
)

NOTICE = "All rights reserved by the owner"


def reference_deduplicate_lines(documents, select_owner):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: select_owner(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def make_corpus():
    rng = Random(0)
    common_lines = [NOTICE] * 9 + [
        f" \t{NOTICE.upper()}\x0b\r",
        f"\xa0{NOTICE}",
        "😀" * 19,
        "😀" * 20,
        "É" * 20,
        "é" * 20,
        "",
    ]
    rare_lines = [generate_prose(seed, 6) for seed in range(900)]
    texts = (
        "\n".join(
            rng.choice(rng.choice([common_lines, rare_lines]))
            for _ in range(rng.randrange(9))
        )
        for _ in range(900)
    )
    return [
        *enumerate(texts, 100),
        *make_edge_case_rows(),
        (None, NOTICE),
        (8, f"{NOTICE}\n" * 20_000),
        (8, f"own\n{NOTICE}"),
    ]


@pytest.mark.parametrize(
    ("deduplicator", "choose"),
    [(LineDeduplicator(keep="last"), max), (LineDeduplicator(max_filter_bytes=8), min)],
)
def test_report_is_exact_even_with_saturated_bloom_filters(
    shuffling_spark, deduplicator, choose
):
    report_df = deduplicator.report(
        table(shuffling_spark, make_corpus(), clashing=True)
    )
    assert rows(report_df) == Counter(
        reference_deduplicate_lines(make_corpus(), choose)
    )


def test_clean_modifies_only_texts_with_removed_lines(spark):
    documents = [
        (1, f"{NOTICE}\n{NOTICE}"),
        (2, f"a\n{NOTICE}\nb"),
        (3, NOTICE),
        (3, NOTICE),
        (4, None),
    ]
    expected = [documents[0], (2, "a\nb"), (3, ""), (3, ""), (4, None)]
    cleaned_df = LineDeduplicator().clean(table(spark, documents, clashing=True))
    assert rows(cleaned_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )
    assert cleaned_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]


def test_duplicate_candidates_have_low_false_positive_rate(spark):
    documents = [
        (n, "\n".join([NOTICE, *(f"line {i} of the document {n}" for i in range(100))]))
        for n in range(300)
    ]
    assert (
        300
        <= LineDeduplicator().suspects(table(spark, documents)).count()
        < 300 + 0.01 * 30_000
    )


def test_merged_bloom_filters_have_no_false_negatives():
    hashes = np.random.default_rng(0).integers(2**64, size=3_000, dtype=np.uint64)
    filters = [DuplicateBloomFilter.empty(750) for _ in range(3)]
    for filter_index, batch in (
        (0, hashes[:1_000]),
        (0, hashes[:50]),
        (1, hashes[1_000:]),
        (2, hashes[50:100]),
    ):
        filters[filter_index].add(batch)
    is_candidate = holds(reduce(DuplicateBloomFilter.merge, filters).twice, hashes)
    assert is_candidate[:100].all() and is_candidate[100:].mean() < 0.01


def test_handles_empty_input(spark):
    assert LineDeduplicator().report(table(spark, [])).collect() == []
