"""Vectorized tokenization of text batches into 64-bit word hashes, with no per-word Python loop."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopline.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_list_indices,
    mix64,
    is_run_start,
)

# Process texts in slices of about this size so that the arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text length, so that slices of very short texts are also bounded.
ROW_BYTES = 64

SPACE = ord(" ")
WHITESPACE_BYTES = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte table that maps `separators` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


VERBATIM_TABLE = build_translation_table(WHITESPACE_BYTES, fold_case=False)
LOWER_CASE_TABLE = build_translation_table(WHITESPACE_BYTES, fold_case=True)
ALPHANUMERIC_TABLE = build_translation_table(ASCII_NON_ALPHANUMERICS, fold_case=True)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word i is `data[starts[i]:ends[i]]`. Text t contains the words from `bounds[t]` up to
    `bounds[t + 1]` and starts at byte offset `text_starts[t]`. A null text has no words.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        self.texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded = b" ".join([b"", *self.texts, b" " * 8])
        self.data = np.frombuffer(padded.translate(translation_table), np.uint8)
        self.text_starts = 1 + sizes_to_offsets(
            np.array([len(text) + 1 for text in self.texts], int)
        )
        in_word = self.data != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash_words()

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and in-text word offset of every n-gram of `size` words."""
        return expand_list_indices(np.maximum(self.counts - size + 1, 0))

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each span of `data` into a uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def _hash_words(self) -> np.ndarray:
        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                self.leading_bytes(starts, remaining)
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        parent_indices, chunk_indices = expand_list_indices(
            (lengths[long_words] - 1) >> 3
        )
        word_indices = long_words[parent_indices]
        offsets = 8 * chunk_indices + 8
        tail_hashes = hash_chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, tail_hashes)
        return hashes


def hash_spans(
    hashes: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray | int,
    base: np.uint64 = GOLDEN_GAMMA,
) -> np.ndarray:
    """Compute a rolling hash of each word span. A different odd `base` gives a different hash."""
    powers = np.cumprod(np.full(len(hashes), base))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(base), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty slices of about `size` bytes of text."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        slice_starts = np.flatnonzero(
            is_run_start(sizes_to_offsets(row_sizes)[:-1] // size)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
