"""Tests for SuperMinHash signatures, and for near-duplicate groups against an all-pairs comparison."""

import numpy as np
import pytest

from stopline.llm import borderline, queries
from stopline.llm.arrays import GOLDEN_GAMMA, mix64
from stopline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stopline.llm.superminhash import FRACTION_BITS, compute_signatures
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_docs_df,
    generate_words,
    collect_sorted,
    read_sample_table,
    text,
    with_conflicting_columns,
)


def reference_signature(elements: np.ndarray, num_slots: int) -> list[int]:
    signature = [1 << 64] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        draws = mix64(
            element + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_index = rank + ((draw & 0xFFFFFFFF) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            candidate = rank << FRACTION_BITS | draw >> (64 - FRACTION_BITS)
            signature[permutation[rank]] = min(signature[permutation[rank]], candidate)
    return signature


def test_early_termination_does_not_change_signatures():
    sizes = np.array([1, 400, 0, 3, 40])
    elements = np.random.default_rng(0).integers(
        1 << 63, size=sizes.sum(), dtype=np.uint64
    )
    for set_elements, signature in zip(
        np.split(elements, np.cumsum(sizes)), compute_signatures(elements, sizes, 32)
    ):
        assert not len(set_elements) or signature.tolist() == reference_signature(
            set_elements, 32
        )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(
        1 << 63, size=(2_000, 40), dtype=np.uint64
    )
    sizes = np.full(len(unions), 30)
    left, right = (
        compute_signatures(subsets.ravel(), sizes, 128)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / 128)


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_band_count_bounds_false_negative_rate(percent):
    config = SimilarityConfig(min_percent=percent)
    assert (
        1 - (percent / 100) ** config.band_rows
    ) ** config.bands <= config.miss_chance


def test_groups_chains_clusters_and_shared_passages_across_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(borderline, "BLOCK_SHINGLES", 10_000)
    chain_words = generate_words(1, 400)
    passage = text(2, 100)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        replace_random_words(generate_words(3, 100), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    texts += [
        replace_random_words(generate_words(4, 100), seed, 2) for seed in range(100)
    ]
    texts += [f"{passage} {text(seed, 4 + seed % 20)}" for seed in range(100, 220)]
    texts += [text(5, 50)] * 200 + [text(5, 50).replace("a", "A")] + EDGE_CASE_TEXTS * 2
    docs = [(i * 7_919 % 1_009 - 500, doc_text) for i, doc_text in enumerate(texts)]
    docs += [
        (None, text(5, 50)),
        (None, text(5, 50)),
        docs[3],
        (docs[4][0], text(6, 30)),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_docs_df(spark, docs)), SimilarityConfig(3, 85)
    )
    assert collect_sorted(groups_df) == brute_force.near_duplicate_groups(docs, 3, 85)


def test_finds_matches_for_every_version_of_a_skewed_id(spark):
    docs = [(0, text(seed, 100)) for seed in range(40)] * 10
    docs += [
        (1 + seed, replace_random_words(generate_words(seed, 100), seed, 1 + seed % 4))
        for seed in range(50)
    ]
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, docs), SimilarityConfig(3, 85)
    )
    assert collect_sorted(groups_df) == brute_force.near_duplicate_groups(docs, 3, 85)


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    words = generate_words(1, 24)
    other_words = generate_words(2, 24)
    docs = [(2, " ".join(words)), (1, " ".join(words[:20])), (1, " ".join(words[:20]))]
    docs += [
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:19])),
        (5, None),
        (6, None),
        (None, "a"),
    ]
    input_df = with_conflicting_columns(make_docs_df(spark, docs + [(None, "a")]))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (None,),
        (None,),
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents", "doc_id", "text")
    expected = brute_force.near_duplicate_groups(docs, 3, 85)
    assert collect_sorted(queries.near_duplicates(spark, sample_dir)) == expected
