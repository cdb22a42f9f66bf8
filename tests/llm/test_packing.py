"""Tests for tokenization, bin completion and sequence packing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopline.llm import queries
from stopline.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from stopline.llm.packing import assemble_sequences, pack_pieces
from stopline.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.brute_force import min_bin_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sort_rows,
    collect_sorted,
    read_sample_table,
    text,
    with_conflicting_columns,
)

BY_WORD = queries.TOKENIZER
BY_BYTE = "byte_bpe_50k.json"


def expected_pieces(docs, tokenizer_name: str, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, doc_text in docs:
        token_ids = tokenizer.encode(doc_text or "", add_special_tokens=False).ids + [1]
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece_tokens = np.array(token_ids[start : start + max_tokens], "<u4")
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return sort_rows(pieces)


def count_sequences(packed_df, max_tokens: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within max_tokens."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= max_tokens
    return len(end_offsets)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=9))
def test_small_groups_are_packed_optimally(sizes):
    bins = pack_bins(sizes, 30)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        lower_bound(sizes, 30)
        <= len(bins)
        == min_bin_count(sorted(sizes, reverse=True), 30)
    )


@pytest.mark.parametrize("bins", [2, 6, 20])
def test_bin_completion_finds_perfect_packings_that_best_fit_misses(bins):
    rng, sizes = random.Random(bins), []
    for _ in range(bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, 260)
        sizes += [first, second, 1_000 - first - second]
    assert len(pack_bins(sizes, 1_000)) == bins < len(best_fit_decreasing(sizes, 1_000))


def test_packs_all_items_when_search_budget_is_exhausted():
    rng = random.Random(0)
    sizes = [rng.randint(900, 1_700) for _ in range(3_000)]
    bins = pack_bins(sizes, 4_096)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert max(map(sum, bins)) <= 4_096
    assert len(bins) < len(best_fit_decreasing(sizes, 4_096))


@pytest.mark.parametrize(
    ("name", "by_word"), [(BY_WORD, True), (BY_WORD, False), (BY_BYTE, False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    tokenizer_edge_cases = [
        "it's 12,5% \a \a\a x\a",
        "a <|endoftext|>b",
        "e \u0301 ΟΔΟΣ İ",
        "a " * 63,
        "a " * 64,
    ]
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *tokenizer_edge_cases, text(0, 900)]),
        (None, "no id"),
        (3, "one"),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_docs_df(spark, docs)),
        resolve_tokenizer_path(name),
        1,
        64,
        by_word,
    )
    assert collect_sorted(pieces_df) == expected_pieces(docs, name, 64)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            make_docs_df(spark, []),
            resolve_tokenizer_path(BY_BYTE),
            1,
            64,
            by_word=True,
        )


def test_sequences_preserve_all_pieces_across_multiple_groups(spark):
    docs = [(doc_id, text(doc_id, doc_id % 50)) for doc_id in range(300)]
    docs += [(None, None)] * 100 + [docs[7]]
    pieces_df = tokenize_into_pieces(
        make_docs_df(spark, docs), resolve_tokenizer_path(BY_WORD), 1, 64, by_word=True
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), 64, pieces_per_group=100
    )
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_sequences(packed_df, 64)
    actual = [
        (doc_id, row.token_ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    expected = [(piece[0], piece[-1]) for piece in expected_pieces(docs, BY_WORD, 64)]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("length", [None, 0, 65])
def test_invalid_piece_length_raises(spark, length):
    pieces_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="1 to 64"):
        pack_pieces(pieces_df, 64)


def test_sample_packs_into_minimum_number_of_sequences(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    expected = expected_pieces(
        read_sample_table(sample_dir, "documents", "doc_id", "text"), BY_WORD, 4_096
    )
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [(*piece[:-1], zlib.crc32(piece[-1])) for piece in expected]
    assert count_sequences(packed_df, 4_096) == -(
        -sum(piece[3] for piece in expected) // 4_096
    )
