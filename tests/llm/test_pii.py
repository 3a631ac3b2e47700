"""Test PII detection and masking against a reference regex implementation. All addresses and numbers are synthetic."""

import hashlib
import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import size

from tallystar.llm.pii import BASE_RECOGNIZERS, mask_pii, detect_pii
from tallystar.llm.queries.documents import find_personal_data
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import make_edge_case_rows, table


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    reversed_digits = digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def found_in(spark, texts, *detect_args):
    spans_by_doc_id = dict(
        table(spark, enumerate(texts))
        .select("doc_id", detect_pii("text", *detect_args))
        .collect()
    )
    return [spans_by_doc_id[doc_id] for doc_id in range(len(texts))]


def test_base_recognizers_match_reference_on_random_texts(spark):
    rng = Random(0)
    fragments = [
        *"0129..@+- ()a_\n😀é٣\x01$",
        "255",
        "256",
        "1.2.3",
        "a@b.c",
        "4111 1111",
        "+1 555",
        "0000",
        " order ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3_000)]
    texts += [
        "a@b.c_d@e.f",
        "4111111111111111@a.b",
        "0" * 40 + "1.2.3.4",
        "9" * 40 + ".2.3.4",
        "version 1.2.3.4",
    ]
    detected = found_in(spark, texts, BASE_RECOGNIZERS)
    assert [[tuple(span[:3]) for span in spans] for spans in detected] == list(
        map(plain_spans, texts)
    )
    assert all(
        span.value == text[span.start : span.end]
        for text, spans in zip(texts, detected)
        for span in spans
    )
    assert min(Counter(span.kind for spans in detected for span in spans).values()) > 50


def test_extended_recognizers_require_checksum_or_context(spark):
    expected = {
        "Pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000.": ["iban", "iban"],
        "Pay GB82WEST12345698765433.": [],
        "From 2001:db8::8a2e:370:7334 at 12:30:45, std::bad::add": ["ipv6"],
        "It is 123-45-6789, not 666-45-6789.": ["ssn"],
        "Your order 123-45-6789 has left.": [],
        "Call (202) 555-0143 today.": ["local_phone"],
        "They scored 202 555 0143 points.": [],
        "Call +1 (202) 555-0143 today.": ["phone"],
    }
    assert [
        [span.kind for span in spans] for spans in found_in(spark, list(expected))
    ] == list(expected.values())


def test_only_nearby_whole_words_affect_score(spark):
    contexts = [
        "{}",
        "VISA: {}",
        "{} is the invoice",
        "discard {}",
        "card" + " x" * 30 + " {}",
    ]
    detected = found_in(
        spark, [context.format("4111 1111 1111 1111") for context in contexts]
    )
    assert [span.score for [span] in detected] == [0.7, 1.0, 0.5, 0.7, 0.7]


def test_handles_edge_case_rows_and_long_repetitive_texts(spark):
    long_text_span_counts = dict.fromkeys(
        ["1" * 300_000, "1 " * 150_000, "+1" + "(" * 300_000], 0
    )
    long_text_span_counts |= {"a@b" + ".c" * 150_000: 1, "a@b.c " * 30_000: 30_000}
    documents_df = table(
        spark,
        [*make_edge_case_rows(), *enumerate(long_text_span_counts, 100)],
        clashing=True,
    )
    expected = Counter(
        [
            *((doc_id, 0) for doc_id, _ in make_edge_case_rows()),
            *enumerate(long_text_span_counts.values(), 100),
        ]
    )
    assert (
        rows(documents_df, "doc_id", size(detect_pii("text")).alias("spans"))
        == expected
    )
    assert found_in(spark, []) == []


def test_masking_replaces_only_detected_spans(spark):
    masked_by_text = {
        "😀 a@b.c\ufeff é\x01 10.0.0.1.": "😀 [email]\ufeff é\x01 [ip].",
        "x4111111111111111@1.2.3.4.org, +1 202 555 0143": "[email], [phone]",
        "+1 202 555 0143@b.c stays out": "[phone] stays out",
        "a@b.c+1 202 555 0143": "[email][phone]",
        "é a@b.c " * 30_000: "é [email] " * 30_000,
    }
    documents_df = table(
        spark, [*make_edge_case_rows(), *enumerate(masked_by_text, 100)], clashing=True
    )
    masked_df = documents_df.select("doc_id", mask_pii("text").alias("text"))
    unchanged = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    assert rows(masked_df) == Counter(
        [*unchanged, *enumerate(masked_by_text.values(), 100)]
    )
    assert not re.search("Python|Arrow", get_physical_plan(masked_df))


def test_sample_report_matches_reference_without_python_udfs_or_shuffles(
    spark, samples
):
    def build_expected_row(doc_id, text):
        spans = plain_spans(text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        return (
            doc_id,
            *(counts[kind] for kind in REFERENCE_RULES),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    report_df = find_personal_data(spark, str(samples / "sf0.01"))
    documents = pq.read_table(
        samples / "sf0.01/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert rows(report_df.drop("spans")) == Counter(
        build_expected_row(**row) for row in documents
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
