"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import sys
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallystar.llm import merging, ragged
from tallystar.llm.bpe import MULTILINGUAL_RANKS_FILE, BytePairCodec
from tallystar.llm.pretokenizer import Pretokenizer
from tallystar.llm.queries.documents import token_digests
from tests.compare import rows
from tests.llm.corpus import make_edge_case_rows, generate_prose, table

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load()


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("' \nslre1.", repeat=length)
    ]
    data, offsets = ragged.from_binary(pa.array(texts))
    pieces = [
        data[start:end].decode()
        for start, end in pairwise(Pretokenizer().piece_bounds(data, offsets))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_token_ids_match_tiktoken_on_unicode_and_long_pieces(
    spark, codec, expected_ids
):
    chars = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode // 8, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f" {char}'s{char} 1" for char in chars[start::20])
        for start in range(20)
    ]
    texts += [
        "ab" * 3_000,
        " " * 500 + "x",
        "中文字" * 400,
        "=" * 97,
        "a" * 96,
        "<|endoftext|> I'LL we've",
    ]
    encoded_df = table(spark, enumerate(texts)).select(
        "doc_id", codec.encode("text")["ids"]
    )
    assert dict(encoded_df.collect()) == dict(enumerate(map(expected_ids, texts)))


def test_edge_case_rows_round_trip_losslessly(spark, codec):
    documents_df = table(spark, make_edge_case_rows(), clashing=True)
    expected = Counter(
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    )
    assert (
        rows(documents_df, "doc_id", codec.decode(codec.encode("text")["ids"]))
        == expected
    )
    assert rows(documents_df, "doc_id", codec.round_trip("text")["decoded"]) == expected
    assert not rows(table(spark, []), codec.round_trip("text")["decoded"])


def test_offsets_map_token_spans_to_byte_ranges(spark, codec):
    text = "Naïve 😀 tokens can't split évenly."
    encoded_df = (
        table(spark, [(1, "before"), (2, text)])
        .coalesce(1)
        .select("doc_id", codec.encode("text").alias("coded"))
    )
    results = encoded_df.select(
        "doc_id", "coded.offsets", codec.decode(F.slice("coded.ids", 3, 4))
    ).collect()
    _, offsets, decoded = max(results)
    assert offsets[0] == 0 and decoded == text.encode()[offsets[2] : offsets[6]]


def test_decode_returns_empty_for_null_and_raises_for_unknown_ids(spark, codec):
    assert (
        spark.range(1).select(codec.decode(lit(None).cast("array<int>"))).first()[0]
        == b""
    )
    with pytest.raises(Exception, match="out of bounds"):
        spark.range(1).select(codec.decode(lit([60_000]))).collect()


def test_full_cache_resets_without_changing_token_ids(ranks, expected_ids, monkeypatch):
    monkeypatch.setattr(merging, "CACHED_PIECES", 50)
    merger = merging.PairMerger(ranks)
    for seed in (1, 1, 2, 3, 1):
        pieces = pa.array(
            regex.findall(PRETOKENIZER_PATTERN, generate_prose(seed)), pa.binary()
        )
        ids = np.frombuffer(b"".join(merger.packed_ids(pieces).to_pylist()), "<u4")
        assert ids.tolist() == expected_ids(generate_prose(seed))
        assert len(merger.cache) <= len(ranks) + 50 + len(pieces)


def test_token_digests_match_tiktoken_on_sample_data(spark, samples, expected_ids):
    def compute_digests(doc_id, text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    documents = pq.read_table(
        samples / "sf0.01/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert rows(token_digests(spark, str(samples / "sf0.01"))) == Counter(
        compute_digests(**row) for row in documents
    )
