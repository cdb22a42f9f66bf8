"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stopline.llm.arrays import (
    sizes_to_offsets,
    expand_list_indices,
    to_binary_array,
    to_list_array,
)
from stopline.llm.texts import select_id_and_text
from stopline.llm.words import slice_text_batches

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
# Bytes of text split into words per batch, and the maximum number of words in a worker's cache.
SHARED_WORDS_BYTES = 8 << 20
REMEMBERED_WORDS = 1_000_000
# Batching words is faster than one tokenizer call per word. A rare character is the delimiter.
WORDS_PER_CALL, DIVIDER = 200, "\a"
WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split the result into pieces of `max_tokens`.

    Returns doc_id, piece (zero-based), start (token offset within the row), length and token_ids
    (packed little-endian uint32). A row's last piece may be shorter. A null or empty text yields
    only `eos_id`. Rows with a null or duplicate id are encoded like any other.

    `tokenizer_path` is a `tokenizers` file that only needs to be readable on the driver. `by_word`
    encodes each distinct word once, which is several times faster. It produces the same ids if the
    tokenizer splits on whitespace and discards it, and raises ValueError if a spot check shows
    that the tokenizer doesn't.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _ignores_whitespace(_load_tokenizer(tokenizer_json)):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it can't be applied by word"
        )
    # Each worker process deserializes a broadcast once, so the `memo` cache persists across its tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer_json, memo = broadcast_state.value
        encode = partial(_encode_by_word, memo=memo) if by_word else _encode_full_texts
        for rows, ids, offsets in encode(_load_tokenizer(tokenizer_json), batches):
            yield _split_into_pieces(rows["doc_id"], ids, offsets, eos_id, max_tokens)

    return select_id_and_text(docs).mapInArrow(tokenize_partition, PIECE_SCHEMA)


# A batch of rows, their concatenated token ids, and each row's offset into those ids.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def _encode_full_texts(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[EncodedBatch]:
    for rows in slice_text_batches(batches):
        ids, token_counts = _encode_texts(
            tokenizer, rows["text"].fill_null("").to_pylist()
        )
        yield rows, ids, sizes_to_offsets(token_counts)


def _encode_by_word(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch], memo: dict[str, pa.Table]
) -> Iterator[EncodedBatch]:
    for batch in slice_text_batches(batches, SHARED_WORDS_BYTES):
        words = pc.ascii_split_whitespace(batch["text"].fill_null(""))
        dict_encoded = words.flatten().dictionary_encode()
        words = pa.ListArray.from_arrays(words.offsets, dict_encoded.indices)
        ids_by_word = _encode_words_cached(tokenizer, dict_encoded.dictionary, memo)
        # Otherwise Arrow retains its hash table memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        for rows in slice_text_batches([batch]):
            row_words = words[: len(rows)]
            words = words[len(rows) :]
            ids = ids_by_word.take(row_words.flatten())
            word_offsets = row_words.offsets.to_numpy()
            token_offsets = ids.offsets.to_numpy()[word_offsets - word_offsets[0]]
            yield rows, ids.flatten().to_numpy(), token_offsets


def _encode_words_cached(
    tokenizer: Tokenizer, words: pa.Array, memo: dict[str, pa.Table]
) -> pa.Array:
    """Return the token ids of each of the distinct `words`, encoding only those not in `memo`."""
    cache = memo.get("known", WORD_CACHE_SCHEMA.empty_table())
    # Build the hash table on the input words, the smaller side, and probe it with the cached words.
    word_indices = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
    cache_indices = np.full(len(words), -1)
    cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
    new_words = words.filter(cache_indices < 0)
    if len(new_words):
        cache_indices[cache_indices < 0] = len(cache) + np.arange(len(new_words))
        new_entries = pa.table(
            [new_words, _encode_words(tokenizer, new_words.to_pylist())],
            schema=WORD_CACHE_SCHEMA,
        )
        cache = pa.concat_tables([cache, new_entries])
        memo["known"] = cache[:REMEMBERED_WORDS]
    return cache["ids"].take(cache_indices).combine_chunks()


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    """Return the token ids of each word, encoding the words in delimited batches.

    A batch falls back to per-word encoding if any of its words produces the delimiter's token id.
    """
    delimiter_ids, _ = _encode_texts(tokenizer, [DIVIDER])
    parts = []
    for word_batch in batched(words, WORDS_PER_CALL):
        ids, _ = _encode_texts(tokenizer, [f" {DIVIDER} ".join([*word_batch, ""])])
        is_delimiter = np.isin(ids, delimiter_ids)
        if len(delimiter_ids) == 1 and is_delimiter.sum() == len(word_batch):
            parts.append(
                (
                    ids[~is_delimiter],
                    np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1,
                )
            )
        else:
            parts.append(_encode_texts(tokenizer, list(word_batch)))
    ids, token_counts = map(np.concatenate, zip(*parts))
    return to_list_array(ids, sizes_to_offsets(token_counts))


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    ids = np.concatenate([np.array(text_ids, np.uint32) for text_ids in ids_per_text])
    return ids, np.array([len(text_ids) for text_ids in ids_per_text])


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    eos_id: int,
    max_tokens: int,
) -> pa.RecordBatch:
    ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
    token_counts = np.diff(offsets).astype(int) + 1
    row_indices, piece_indices = expand_list_indices(-(-token_counts // max_tokens))
    lengths = np.minimum(
        token_counts[row_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "token_ids": to_binary_array(ids_with_eos, sizes_to_offsets(lengths)),
        }
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, so every text is encoded in full."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    sample = " One  two,\nit's\t3 4. "
    full_text_ids, _ = _encode_texts(tokenizer, [sample])
    per_word_ids, _ = _encode_texts(tokenizer, sample.split())
    return np.array_equal(full_text_ids, per_word_ids)
