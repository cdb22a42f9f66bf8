"""Tests for NumPy-based word splitting and hashing."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stopline.llm.words import (
    ALPHANUMERIC_TABLE,
    LOWER_CASE_TABLE,
    VERBATIM_TABLE,
    Words,
    hash_spans,
    slice_text_batches,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXTS = st.lists(st.none() | st.text("aaaAÉé1.\0 \n\u00a0", max_size=40), max_size=6)


def assert_hashes_one_to_one(items: list, hashes: list) -> None:
    assert len(items) == len(hashes)
    assert len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes)))


@given(TEXTS)
def test_each_translation_table_matches_its_reference_regex(texts):
    lowercased = [brute_force.ascii_lower(text) for text in texts]
    for table, reference_texts, pattern in [
        (VERBATIM_TABLE, texts, brute_force.WORD),
        (LOWER_CASE_TABLE, lowercased, brute_force.WORD),
        (ALPHANUMERIC_TABLE, lowercased, brute_force.ALPHANUMERIC_WORD),
    ]:
        expected = [brute_force.words(text, pattern) for text in reference_texts]
        words = Words(pa.array(texts, "string"), table)
        assert list(words.counts) == [len(doc_words) for doc_words in expected]
        assert_hashes_one_to_one(sum(expected, []), list(words.hashes))


@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=12), max_size=5),
    st.integers(1, 4),
)
def test_window_hashes_are_position_independent(texts, window_size):
    words = Words(
        pa.array([" ".join(text) for text in texts], "string"), VERBATIM_TABLE
    )
    doc_indices, offsets = words.windows(window_size)
    hashes = hash_spans(words.hashes, words.bounds[doc_indices] + offsets, window_size)
    expected = [
        window for text in texts for window in brute_force.windows(text, window_size)
    ]
    assert_hashes_one_to_one(expected, list(hashes))


def test_long_words_differing_in_last_byte_have_distinct_hashes():
    words = Words(pa.array(EDGE_CASE_TEXTS), VERBATIM_TABLE)
    assert_hashes_one_to_one(
        sum(map(brute_force.words, EDGE_CASE_TEXTS), []), list(words.hashes)
    )


def test_batch_slicing_keeps_texts_intact():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS})
    slices = list(slice_text_batches([batch, batch.slice(0, 0)], size=1_000))
    assert len(slices) > 1
    assert [
        text for batch_slice in slices for text in batch_slice["text"].to_pylist()
    ] == EDGE_CASE_TEXTS
