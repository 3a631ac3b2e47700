"""Test the corpus pipeline by running each stage on the previous stage's output. All texts are synthetic."""

import hashlib
from collections import Counter

import pyarrow as pa
import pytest

from corpus_pipeline import STAGES, run
from tests.compare import rows
from tests.llm.corpus import edited, make_edge_case_rows, generate_prose, table

COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
FOOTER = generate_prose("footer", 12)
ITEM = generate_prose("item", 30)
CLEAN = {n: generate_prose(f"clean {n}", 5 + n % 90) for n in range(100, 300)}
JUNK = {n: generate_prose(n).upper().replace(" ", "!! ") for n in range(300, 360)}
PLANTED_DOCS = {
    **{n: f"{generate_prose(f'own {n}')}\n{FOOTER}" for n in (10, 11, 12)},
    9: FOOTER,
    20: generate_prose("original", 200),
    21: edited(generate_prose("original", 200), 0, 2),
    30: f"{generate_prose('leaky')} {ITEM}",
}


def documents(spark, records):
    return table(
        spark,
        [(doc_id, text, text and len(text) or 0) for doc_id, text in records],
        clashing=True,
        **COLUMNS,
    )


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_documents_and_preserves_schema(spark, folder):
    documents_df = documents(
        spark, [*(CLEAN | JUNK | PLANTED_DOCS).items(), *make_edge_case_rows()]
    )
    expected_dtypes = documents_df.dtypes
    stage_outputs = []
    for name, stage in STAGES[:-1]:
        stage(spark, documents_df, folder).write.parquet(f"{folder}/{name}")
        documents_df = spark.read.parquet(f"{folder}/{name}")
        assert documents_df.dtypes == expected_dtypes
        stage_outputs.append(rows(documents_df, "doc_id", "text"))

    filtered, line_deduped, doc_deduped, decontaminated = stage_outputs
    assert set((CLEAN | PLANTED_DOCS).items()) <= set(filtered) and not {
        *JUNK.items(),
        (1, None),
        (2, ""),
    } & set(filtered)
    assert line_deduped - filtered == {
        (10, generate_prose("own 10")): 1,
        (11, generate_prose("own 11")): 1,
    }
    assert filtered - line_deduped == {(n, PLANTED_DOCS[n]): 1 for n in (9, 10, 11)}
    assert line_deduped - doc_deduped == {
        (21, PLANTED_DOCS[21]): 1,
        (4, generate_prose("twice")): 1,
    }
    assert doc_deduped - decontaminated == {(30, PLANTED_DOCS[30]): 1}
    assert documents_df.filter("n_chars <> length(text)").isEmpty()
    digests = Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in decontaminated.elements()
    )
    assert (
        rows(STAGES[-1][1](spark, documents_df, folder), "doc_id", "decoded_sha256")
        == digests
    )


def test_handles_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    encoded_df = run(spark, folder)
    assert encoded_df.columns[:2] == ["doc_id", "n_tokens"] and encoded_df.isEmpty()
