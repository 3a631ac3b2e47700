"""The array helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import ragged
from tallystar.llm.parcels import pack_arrays, unpack
from tallystar.llm.words import hash_shingles, split_words
from tests.llm.corpus import words_of


@settings(deadline=None)
@given(st.lists(st.text("aA\0é \n\x0b\xa0", max_size=40), max_size=8))
def test_shingle_hashes_are_equal_exactly_where_the_shingles_are(texts):
    words = split_words(*ragged.from_binary(pa.array(["skipped", *texts])[1:]))
    hashes, bounds = hash_shingles(words.hashes, words.bounds, 3)
    by_text = [
        [tuple(own[at : at + 3]) for at in range(max(len(own) - 2, bool(own)))]
        for own in map(words_of, texts)
    ]
    shingles = sum(by_text, [])
    assert np.diff(bounds).tolist() == list(map(len, by_text))
    assert (
        len(set(zip(shingles, hashes.tolist())))
        == len(set(shingles))
        == len(set(hashes.tolist()))
    )


def test_batches_cover_everything_within_the_limit():
    batches = ragged.batches(np.array([2, 3, 9, 0, 0, 5, 1]), 5)
    assert list(batches) == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]


def test_sums_of_empty_lists_are_zero():
    assert ragged.segment_sums(
        np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 3, 0]


def test_packed_arrays_come_back_with_their_types():
    arrays = [
        np.array([-1, 2**62]),
        np.zeros(3, "u8"),
        np.array([], bool),
        np.float32([1.5]),
        np.arange(70_000)[::2],
    ]
    for before, after in zip(arrays, unpack(pack_arrays(*arrays)), strict=True):
        assert before.dtype == after.dtype and np.array_equal(before, after)
