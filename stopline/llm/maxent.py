"""Scoring and gradients for a hashed maximum-entropy language model on one batch of tokens.

A token's probability is the product of three factors: P(class), P(leaf | class) and
P(token | leaf). The first two form a hierarchical softmax with FAN_OUT choices per node, driven by
hashed n-gram and skip-gram features. Each frequent token has its own leaf. Other tokens share a
leaf by suffix hash and split its probability in proportion to their counts. With all weights at
zero, the model reduces to the smoothed unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopline.llm.arrays import GOLDEN_GAMMA, expand_list_indices, mix64
from stopline.llm.words import LOWER_CASE_TABLE, Words

FAN_OUT = 32
ENDINGS = 511
# One leaf is reserved for out-of-vocabulary tokens.
FREQUENT_TOKENS = FAN_OUT**2 - ENDINGS - 1
# Pseudo-count added to every token's count. Unknown tokens have only this count.
SMOOTHING = 0.5
END_TOKEN, BEFORE_TEXT = 0, FAN_OUT**2
# Tokens per softmax chunk. The softmaxes take 128 bytes per distinct (node, context) pair.
TOKENS_AT_ONCE = 1 << 19


class Tokens:
    """Lowercased, hashed tokens for a batch of texts, with an end token appended to each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = Words(texts, LOWER_CASE_TABLE)
        suffix_lengths = np.minimum(words.ends - words.starts, 2)
        endings = (
            mix64(words.leading_bytes(words.ends - suffix_lengths, suffix_lengths))
            % ENDINGS
        )
        self.hashes = np.insert(words.hashes, words.bounds[1:], END_TOKEN)
        self.endings = np.insert(endings.astype(np.uint16), words.bounds[1:], 0)
        self.counts = words.counts + 1
        self.texts, self.places = expand_list_indices(self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token `values` for each text."""
        return np.bincount(self.texts, values)


class SoftmaxFactor(NamedTuple):
    """One level of the hierarchical softmax, evaluated for a chunk of tokens.

    Tokens with the same softmax node and context form a group (a "situation") and share one
    softmax computation. Natural text has several times fewer groups than tokens.
    """

    part: slice
    # Per token: the target class or leaf within its class, and the group id.
    choices: np.ndarray
    situations: np.ndarray
    # Active hash slot, indexed by feature and group.
    features: list[np.ndarray]
    # Probabilities, indexed by choice and group.
    chances: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy model sized by `contexts` and the weight shape, independent of the corpus."""

    # Lookback distances of the context tokens for each feature.
    contexts: tuple[tuple[int, ...], ...]
    # Hashes of the frequent tokens, in ascending order.
    frequent: np.ndarray
    # Leaf index of each suffix bucket, then each frequent token, then the unknown token.
    leaves: np.ndarray
    # Smoothed count of each leaf.
    masses: np.ndarray
    # Indexed by feature, choice and hashed context.
    weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        frequent_hashes: np.ndarray,
        masses: np.ndarray,
        contexts: tuple[tuple[int, ...], ...],
        hash_bits: int,
    ) -> "MaxEnt":
        """Build the unigram model from smoothed counts of suffix buckets and frequent tokens."""
        masses = np.append(masses, SMOOTHING)
        order = np.argsort(-masses, kind="stable")
        masses = np.pad(masses[order], (0, FAN_OUT**2 - len(masses)))
        weights = np.zeros((len(contexts), FAN_OUT, 1 << hash_bits), np.float32)
        return cls(contexts, frequent_hashes, np.argsort(order), masses, weights)

    def log10_probabilities(self, tokens: Tokens, counts: np.ndarray) -> np.ndarray:
        """Return log10 P(token | preceding tokens), given each token's training count."""
        history = self._leaves_of(tokens)
        leaves = np.where(counts > 0, history, self.leaves[-1])
        probs = (counts + SMOOTHING) / self.masses[leaves]
        for factor in self._factors(tokens, history, leaves):
            probs[factor.part] *= factor.chances[factor.choices, factor.situations]
        return np.log10(probs)

    def add_counts(
        self, tokens: Tokens, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate the observed and expected feature counts for each weight, in place.

        Their difference is the gradient of the log-likelihood.
        """
        leaves = self._leaves_of(tokens)
        num_slots = self.weights.shape[2]
        for _, choices, group_ids, features, probs in self._factors(
            tokens, leaves, leaves
        ):
            for feature, active_slots in enumerate(features):
                np.add.at(
                    observed[feature].reshape(-1),
                    choices * num_slots + active_slots[group_ids],
                    1.0,
                )
            group_sizes = np.bincount(group_ids).astype(float)
            for choice in range(FAN_OUT):
                expected_counts = probs[choice] * group_sizes
                for feature, active_slots in enumerate(features):
                    expected[feature, choice] += np.bincount(
                        active_slots, expected_counts, num_slots
                    )

    def _leaves_of(self, tokens: Tokens) -> np.ndarray:
        indices = (
            pc.index_in(tokens.hashes, pa.array(self.frequent)).fill_null(-1).to_numpy()
        )
        return self.leaves[np.where(indices >= 0, ENDINGS + indices, tokens.endings)]

    def _factors(
        self, tokens: Tokens, history: np.ndarray, leaves: np.ndarray
    ) -> Iterator[SoftmaxFactor]:
        """Yield the class softmax, then the leaf softmax, for each chunk of tokens."""
        contexts = [
            _encode_context(history, tokens.places, distances)
            for distances in self.contexts
        ]
        full_context = _encode_context(
            history, tokens.places, tuple(sorted(set().union(*self.contexts)))
        )
        slot_mask = np.uint64(self.weights.shape[2] - 1)
        for start in range(0, len(leaves), TOKENS_AT_ONCE):
            chunk = slice(start, start + TOKENS_AT_ONCE)
            classes, leaf_offsets = np.divmod(leaves[chunk], FAN_OUT)
            for nodes, choices in (
                (np.zeros_like(classes), classes),
                (1 + classes, leaf_offsets),
            ):
                group_ids, unique_indices = _factorize_keys(
                    full_context[chunk] + nodes.view(np.uint64)
                )
                salts = nodes[unique_indices].view(np.uint64)
                hashes = (
                    mix64(context[chunk][unique_indices] + salts)
                    for context in contexts
                )
                features = [
                    (feature_hashes & slot_mask).view(int) for feature_hashes in hashes
                ]
                probs = self._softmax(nodes[unique_indices], features)
                yield SoftmaxFactor(chunk, choices, group_ids, features, probs)

    def _softmax(self, nodes: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
        """Compute the softmax over classes at node 0, or over class c's leaves at node 1 + c."""
        masses_by_class = self.masses.reshape(FAN_OUT, FAN_OUT)
        priors = np.column_stack(
            [masses_by_class.sum(axis=1), masses_by_class.T]
        ).astype(np.float32)
        probs = np.zeros((FAN_OUT, len(nodes)), np.float32)
        for choice, row in enumerate(probs):
            for weights, active_slots in zip(self.weights, features):
                row += weights[choice].take(active_slots, mode="clip")
            np.exp(row, out=row)
            row *= priors[choice].take(nodes, mode="clip")
        probs /= probs.sum(axis=0)
        return probs


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based dictionary codes for `keys` and the index of one occurrence per code."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(int)
    unique_indices = np.empty(len(encoded.dictionary), int)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


def _encode_context(
    history: np.ndarray, places: np.ndarray, distances: tuple[int, ...]
) -> np.ndarray:
    """Hash the leaves at the given `distances` before each token, within the same text."""
    context = np.zeros(len(history), np.uint64)
    for distance in distances:
        lagged_leaves = np.where(
            places >= distance, np.roll(history, distance), BEFORE_TEXT
        )
        context = (context + lagged_leaves.view(np.uint64) + 1) * GOLDEN_GAMMA
    return context
