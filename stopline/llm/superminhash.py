"""Shingle sets and SuperMinHash signatures, vectorized over a batch of texts.

Based on Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation"
(2017). Each element generates its own permutation of the signature slots. Its candidate value for
the slot at rank j is j plus a random fraction. An element with a small value in one slot therefore
has large values in the others, which reduces variance. Once all slots of a set are filled, later
ranks cannot lower them, so a large set needs only one candidate per element.
"""

import numpy as np

from stopline.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_list_indices,
    mix64,
    is_run_start,
)
from stopline.llm.words import Words, hash_spans

UNSET = np.iinfo(np.uint64).max
# Signature values are fixed-point: the rank is stored above this many fractional bits.
FRACTION_BITS = 48


def compute_shingle_sets(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the size of each set.

    A text with fewer than `shingle_size` words is a single shingle. A text with no words has none.
    """
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    text_indices, positions = expand_list_indices(counts)
    lengths = np.minimum(words.counts, shingle_size)[text_indices]
    shingles = hash_spans(words.hashes, words.bounds[text_indices] + positions, lengths)
    for text_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    is_first = is_run_start(text_indices, shingles)
    return shingles[is_first], np.bincount(
        text_indices[is_first], minlength=len(counts)
    )


def compute_signatures(
    elements: np.ndarray, set_sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return a signature of `num_slots` values for each set.

    The probability that two sets match in a slot equals their Jaccard similarity.
    """
    signatures = np.full((len(set_sizes), num_slots), UNSET)
    set_indices, _ = expand_list_indices(set_sizes)
    for rank in range(num_slots):
        random_bits = mix64(
            elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % (1 << 64))
        )
        swap_indices = rank + (
            (random_bits & 0xFFFFFFFF) * np.uint64(num_slots - rank) >> 32
        ).view(np.int64)
        if rank == 0:
            slots = swap_indices
        else:
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        candidates = np.uint64(rank << FRACTION_BITS) | random_bits >> (
            64 - FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1), set_indices * num_slots + slots, candidates
        )

        has_empty_slot = np.zeros(len(set_sizes), bool)
        active_sets = set_indices[is_run_start(set_indices)]
        has_empty_slot[active_sets] = signatures[active_sets].max(axis=1) == UNSET
        is_active = has_empty_slot[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        if not len(elements):
            break
        if rank == 0:
            # Allocate Fisher-Yates shuffle state only for the elements that are still active.
            row_offsets = np.arange(len(elements)) * num_slots
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
            )
            permutations[row_offsets + swap_indices[is_active]] = 0
        else:
            row_offsets = row_offsets[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band of each signature. Equal values in the same band share a key."""
    salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    return mix64(signatures + salts).reshape(len(signatures), num_bands, -1).sum(axis=2)


def compute_set_digests(elements: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Return two 64-bit checksums per set, used to detect identical sets."""
    prefix_sums = np.zeros((len(elements) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(elements), np.cumsum(
        mix64(elements + GOLDEN_GAMMA)
    )
    return np.diff(prefix_sums[sizes_to_offsets(set_sizes)], axis=0)
