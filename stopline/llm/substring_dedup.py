"""Substring deduplication using fixed-size blocks as anchors.

1. Split each text into non-overlapping blocks of half a window, so that every window contains a
   complete block.
2. Probe the blocks with the rolling hash of every block-length n-gram. A hit marks both the n-gram
   and the block as anchors. Every occurrence of a repeated window, including the first, then
   contains an anchor, while most other text contains none.
3. Expand the anchors to the surrounding windows. Group the windows by fingerprint and map each to
   its first occurrence, so a passage shared by millions of documents needs no pairwise comparison.
4. Merge windows that are consecutive in both the text and its source into maximal repeats.

Step 2 shuffles four bytes per word; a hash collision there only adds work. Step 3 determines the
actual matches, using a fingerprint of at least 96 bits.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from stopline.llm.arrays import (
    MIX_MULTIPLIERS,
    sizes_to_offsets,
    is_run_start,
    to_structured_array,
    to_list_array,
)
from stopline.llm.shards import (
    SHARD_BYTES,
    ShardRequest,
    shard_documents,
    add_shard_key,
)
from stopline.llm.texts import select_id_and_text
from stopline.llm.words import VERBATIM_TABLE, Words, hash_spans
from stopline.sources.workspace import write_table

WINDOW_WORDS = 20
RESULT_SCHEMA = (
    "text string, n_words long, n_removed long,"
    " repeats array<struct<start long, length long, source_doc_id long, source_start long>>"
)

# A probe packs 30 bits of an n-gram's hash with two flags: is a block, and repeats within its shard.
PROBE = np.dtype("<u4")
IS_BLOCK = 1
IS_REPEATED = 2
POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4")])
WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("check", "<u4"), *POSITION_DTYPE.descr])


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every span of `window` words that has an earlier occurrence in the corpus.

    An occurrence is earlier if it has a smaller doc_id or starts earlier in the same text. Windows
    are matched against the original input. Words are split on ASCII whitespace and compared
    verbatim. Each removed word's trailing whitespace is removed too; all other text is preserved.

    Returns one row per input row: `document` (a struct of all input columns with the updated text),
    n_words (before removal), n_removed and repeats. A repeat is a maximal span of `length` words
    from `start` that matches its source word for word.

    Null texts stay null. Rows with the same id are ordered by text. Rows with a null id cannot be
    ordered, so they are left unchanged and never used as a source.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    metadata = struct("*").withField("text", lit("")).alias("document")
    shards = shard_documents(
        add_shard_key(select_id_and_text(docs, metadata)), shard_bytes
    )

    probes = shards.ask(lambda rows: _Shard(rows, window).probes())
    hits = write_table(shards.answer(probes, PROBE, _find_probe_hits))
    windows = shards.ask(
        lambda rows, hits: _Shard(rows, window, hits).first_windows(), hits
    )
    deduplicated = shards.apply(
        lambda rows, hits, first_positions: _Shard(rows, window, hits).cut(
            np.frombuffer(first_positions, POSITION_DTYPE)
        ),
        StructType.fromDDL(RESULT_SCHEMA).add(shards.schema["document"]),
        hits,
        shards.answer(windows, WINDOW_DTYPE, _find_first_occurrences),
    )
    document = col("document").withField("text", col("text")).alias("document")
    return deduplicated.select(document, "n_words", "n_removed", "repeats")


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Apply `remove_repeated_substrings` to `docs` and drop rows whose words were all removed."""
    is_fully_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return (
        remove_repeated_substrings(docs, window)
        .filter(~is_fully_removed)
        .select("document.*")
    )


def _find_probe_hits(probes: np.ndarray) -> np.ndarray:
    """Return a mask of the probes whose n-gram is a block in any shard and occurs more than once."""
    _, group_ids, counts = np.unique(
        probes >> 2, return_inverse=True, return_counts=True
    )
    flags = np.where(counts > 1, IS_REPEATED, 0)
    for flag in (IS_BLOCK, IS_REPEATED):
        flags[group_ids[probes & flag > 0]] |= flag
    return (flags == IS_BLOCK | IS_REPEATED)[group_ids]


def _find_first_occurrences(windows: np.ndarray) -> np.ndarray:
    """Return, for each window, the earliest position among windows with the same fingerprint."""
    order = np.lexsort([windows[name] for name in reversed(WINDOW_DTYPE.names)])
    is_first = is_run_start(windows["hash"][order], windows["check"][order])
    first_indices = np.empty(len(windows), int)
    first_indices[order] = order[is_first][np.cumsum(is_first) - 1]
    return to_structured_array(
        POSITION_DTYPE, *(windows[name][first_indices] for name in POSITION_DTYPE.names)
    )


class _Shard:
    """One shard's rows in corpus order, with their probe results once available."""

    def __init__(self, rows: pa.Table, window: int, hits: bytes = b""):
        self.rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "version", "text")]
        )
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()
        self.versions = self.rows["version"].to_numpy()
        self.words = Words(self.rows["text"], VERBATIM_TABLE)
        self.window = window
        self.block = (window + 1) // 2
        self.hits = np.frombuffer(hits, bool)

    def probes(self) -> ShardRequest:
        """Build one probe per distinct block-length n-gram, flagging blocks and local repeats."""
        starts, positions = self._starts(self.block)
        hashes = hash_spans(self.words.hashes, starts, self.block)
        keys, counts = np.unique(hashes, return_counts=True)
        probes = (keys << 2).astype(PROBE)
        probes[
            np.searchsorted(keys, np.sort(hashes[positions % self.block == 0]))
        ] |= IS_BLOCK
        probes[counts > 1] |= IS_REPEATED
        return keys, probes

    def first_windows(self) -> ShardRequest:
        """Return the first position in this shard of each distinct window containing an anchor."""
        starts, keys, hashes = self._anchored_windows
        is_first = is_run_start(keys, hashes)
        text_indices, positions = self._locate(starts[is_first])
        row_keys = self.doc_ids[text_indices], self.versions[text_indices]
        return keys[is_first], to_structured_array(
            WINDOW_DTYPE, hashes[is_first], keys[is_first], *row_keys, positions
        )

    def cut(self, first_positions: np.ndarray) -> pa.Table:
        """Remove repeats, given the corpus-wide first position of each `first_windows` entry."""
        starts, lengths, sources = self._maximal_repeats(first_positions)
        text_indices, positions = self._locate(starts)
        repeats = pa.StructArray.from_arrays(
            [
                positions,
                lengths,
                sources["doc_id"].copy(),
                sources["start"].astype(int),
            ],
            ["start", "length", "source_doc_id", "source_start"],
        )
        # Repeats are sorted by both start and end, so clipping each to the previous end removes overlaps.
        ends = starts + lengths
        starts = np.maximum(starts, np.append(0, ends[:-1]))
        span_offsets = np.searchsorted(text_indices, np.arange(len(self.rows) + 1))
        return pa.table(
            {
                "text": self._texts_without(starts, ends, span_offsets),
                "n_words": self.words.counts,
                "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
                "repeats": to_list_array(repeats, span_offsets),
                "document": self.rows["document"],
            }
        )

    @cached_property
    def _anchored_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start index and two hashes of each anchored window, sorted by hashes, then position."""
        word_hashes = self.words.hashes
        ngram_starts, _ = self._starts(self.block)
        _, probe_indices = np.unique(
            hash_spans(word_hashes, ngram_starts, self.block), return_inverse=True
        )
        anchors_before = sizes_to_offsets(
            np.bincount(
                ngram_starts[self.hits[probe_indices]], minlength=len(word_hashes)
            )
        )
        starts, _ = self._starts(self.window)
        ngrams_per_window = self.window - self.block + 1
        starts = starts[
            anchors_before[starts + ngrams_per_window] > anchors_before[starts]
        ]
        keys, hashes = (
            hash_spans(word_hashes, starts, self.window, base)
            for base in MIX_MULTIPLIERS
        )
        order = np.lexsort([hashes, keys])
        return starts[order], keys[order], hashes[order]

    def _maximal_repeats(
        self, first_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, length and source of each maximal repeat, sorted by start."""
        starts, keys, hashes = self._anchored_windows
        text_indices, positions = self._locate(starts)
        is_first = is_run_start(keys, hashes)
        occurrences = to_structured_array(
            POSITION_DTYPE,
            self.doc_ids[text_indices],
            self.versions[text_indices],
            positions,
        )
        sources = first_positions[np.cumsum(is_first) - 1]
        repeated = np.flatnonzero(~is_first | (sources != occurrences))
        # Within a text, use the previous occurrence as the source, so periodic text forms one long repeat.
        same_text_repeats = np.flatnonzero(~is_run_start(keys, hashes, text_indices))
        sources[same_text_repeats] = occurrences[same_text_repeats - 1]

        repeated = repeated[np.argsort(starts[repeated])]
        starts = starts[repeated]
        sources = sources[repeated]
        ranks = np.arange(len(repeated))
        run_starts = np.flatnonzero(
            is_run_start(
                text_indices[repeated],
                starts - ranks,
                sources["doc_id"],
                sources["start"] - ranks,
            )
        )
        return (
            starts[run_starts],
            np.diff(run_starts, append=len(starts)) + self.window - 1,
            sources[run_starts],
        )

    def _texts_without(
        self, starts: np.ndarray, ends: np.ndarray, span_offsets: np.ndarray
    ) -> pa.Array:
        """Remove the given word spans from the texts; `span_offsets` delimits each text's spans."""
        words = self.words
        byte_offsets = np.append(words.starts, len(words.data))
        texts = list(words.texts)
        for i in np.flatnonzero(np.diff(span_offsets)):
            spans = slice(span_offsets[i], span_offsets[i + 1])
            byte_ends = byte_offsets[ends[spans]] - words.text_starts[i]
            byte_starts = byte_offsets[starts[spans]] - words.text_starts[i]
            retained_ranges = zip([0, *byte_ends], [*byte_starts, None])
            texts[i] = b"".join(texts[i][start:stop] for start, stop in retained_ranges)
        is_null = self.rows["text"].is_null().to_numpy()
        return pa.array(texts, pa.binary(), mask=is_null).view(pa.string())

    def _starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each `size`-word span's start within the shard and its text, skipping null ids."""
        text_indices, positions = self.words.windows(size)
        with_id = slice(np.searchsorted(text_indices, len(self.doc_ids)))
        return (
            self.words.bounds[text_indices[with_id]] + positions[with_id],
            positions[with_id],
        )

    def _locate(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard-level word indices to text indices and positions within those texts."""
        text_indices = np.repeat(np.arange(len(self.rows)), self.words.counts)[starts]
        return text_indices, starts - self.words.bounds[text_indices]
