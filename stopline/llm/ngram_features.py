"""Hashed n-gram features over words and word shapes.

Shape features generalize to out-of-vocabulary words. They encode capitalization, digits, symbols,
word length, and whether a word repeats the previous one.
"""

import numpy as np
import pyarrow as pa

from stopline.llm.arrays import GOLDEN_GAMMA, expand_list_indices, mix64, is_run_start
from stopline.llm.words import VERBATIM_TABLE, Words

WORD_ORDER, SHAPE_ORDER = 2, 3
# Word n-grams hash into the lower half of the feature space, shape n-grams into the upper half.
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
FAMILIES, FAMILY_BITS = 2, FEATURE_BITS - 1

# Word length buckets: up to 1, 3, 6 and 12 bytes, and longer.
LENGTH_CLASSES = np.searchsorted([1, 3, 6, 12], np.arange(14)).astype(np.uint64)


def _byte_class(code: int) -> int:
    """Map lowercase and non-ASCII bytes to "a", uppercase to "A", digits to "0"; keep the rest."""
    character = chr(code)
    if code > 127 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


BYTE_CLASSES = np.array([_byte_class(code) for code in range(256)], np.uint64)


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs of a batch, in ascending order."""
    words = Words(texts, VERBATIM_TABLE)
    text_indices, positions = expand_list_indices(words.counts)
    is_repeat = (words.hashes == np.roll(words.hashes, 1)) & (positions > 0)
    shapes = (
        BYTE_CLASSES[words.data[words.starts]] << 12
        | BYTE_CLASSES[words.data[words.ends - 1]] << 4
        | LENGTH_CLASSES[np.minimum(words.ends - words.starts, len(LENGTH_CLASSES) - 1)]
        << 1
        | is_repeat
    )
    pairs = []
    for family, (tokens, order) in enumerate(
        [(words.hashes, WORD_ORDER), (shapes, SHAPE_ORDER)]
    ):
        prefixes = (text_indices * FAMILIES + family) << FAMILY_BITS
        ngrams = np.zeros_like(tokens)
        for lag in range(order):
            ngrams = mix64(ngrams + np.roll(tokens, lag) + GOLDEN_GAMMA)
            pairs.append(
                (prefixes | (ngrams >> (64 - FAMILY_BITS)).view(int))[positions >= lag]
            )
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[is_run_start(pairs)]
    return pairs >> FEATURE_BITS, pairs & (NUM_FEATURES - 1)


def scale_features(
    text_indices: np.ndarray, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Weight binary features by `ratios`, scaling each text's word and shape norms to below 1."""
    values = ratios[features]
    families = text_indices * FAMILIES + (features >> FAMILY_BITS)
    return values / np.sqrt(1 + np.bincount(families, values * values))[families]
