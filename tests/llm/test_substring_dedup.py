"""Tests for substring deduplication against a brute-force set of all windows."""

import random

import pytest

from stopline.llm import queries
from stopline.llm.substring_dedup import (
    deduplicate_substrings,
    remove_repeated_substrings,
)
from tests.faults import inject_task_failures
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sort_rows,
    generate_words,
    collect_sorted,
    read_sample_table,
    text,
    with_conflicting_columns,
)


def assert_matches_brute_force(result_df, docs, window):
    actual = [
        (
            row.document.doc_id,
            row.n_words,
            row.n_removed,
            brute_force.words(row.document.text),
        )
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == brute_force.remove_repeated_windows(docs, window)


@pytest.mark.parametrize("window", [1, 2, 7, 12])
def test_finds_repeats_at_every_alignment_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(80)]
    docs = list(enumerate(texts, -40))
    result_df = remove_repeated_substrings(make_docs_df(spark, docs), window)
    assert_matches_brute_force(result_df, docs, window)

    words_by_id = {doc_id: doc_text.split() for doc_id, doc_text in docs}
    for doc_id, repeats in result_df.select("document.doc_id", "repeats").collect():
        for start, length, source_id, source_start in repeats:
            assert length >= window and (source_id, source_start) < (doc_id, start)
            assert (
                words_by_id[doc_id][start:][:length]
                == words_by_id[source_id][source_start:][:length]
            )


def test_handles_boundary_length_passages_edge_case_rows_and_task_failures(spark):
    texts = list(EDGE_CASE_TEXTS)
    for prefix_length in range(12):
        for length in (19, 20, 21):
            passage = generate_words(100 * prefix_length + length, length)
            texts.append(
                " ".join(generate_words(len(texts) + 5_000, prefix_length) + passage)
            )
            texts.append(" ".join(["b", *passage]))
    texts += [f"{text(seed, 5)} {text(1, 60)}" for seed in range(6_000, 6_100)]
    docs = [
        *enumerate(texts),
        (None, text(1, 60)),
        (-1, text(2, 30)),
        (-1, text(2, 30)),
    ]
    input_df = inject_task_failures(make_docs_df(spark, docs), 1)
    assert_matches_brute_force(
        remove_repeated_substrings(
            with_conflicting_columns(input_df), shard_bytes=5_000
        ),
        docs,
        20,
    )


def test_rows_with_same_id_keep_their_order_across_shards(spark):
    docs = [
        (5, f"{text(seed, seed % 7)} {text(1, 25)} {text(seed, 22)}")
        for seed in range(10, 70)
    ]
    docs += [(5, text(2, 30))] * 60 + [(5, None)] + [(None, text(2, 30))] * 60
    docs += [(4, text(10, 22)), (6, text(1, 25)), (6, text(3, 30)), (6, text(3, 30))]
    input_df = with_conflicting_columns(
        inject_task_failures(make_docs_df(spark, docs), 1)
    )
    assert_matches_brute_force(
        remove_repeated_substrings(input_df, shard_bytes=2_000), docs, 20
    )


def test_repeats_are_maximal_and_remaining_whitespace_is_preserved(spark):
    passage = text(1, 55)
    docs = [
        (1, f"x {passage}"),
        (2, f" Héad\n\n{passage} \ttail  end\n"),
        (3, "la " * 100),
    ]
    rows = (
        remove_repeated_substrings(make_docs_df(spark, docs))
        .orderBy("document.doc_id")
        .collect()
    )
    assert [row.document.text for row in rows] == [
        docs[0][1],
        " Héad\n\ntail  end\n",
        "la ",
    ]
    assert [list(map(tuple, row.repeats)) for row in rows] == [
        [],
        [(1, 55, 1, 1)],
        [(1, 99, 3, 0)],
    ]


def test_drops_only_fully_duplicated_documents(spark):
    input_df = with_conflicting_columns(
        make_docs_df(spark, [(1, text(1, 30)), (2, text(1, 30)), (3, None), (4, "")])
    )
    deduplicated_df = deduplicate_substrings(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text", "n_words") == [
        (1, text(1, 30), "extra"),
        (3, None, "extra"),
        (4, "", "extra"),
    ]


def test_sample_deduplication_matches_brute_force(spark, sample_dir):
    expected = brute_force.remove_repeated_windows(
        read_sample_table(sample_dir, "documents", "doc_id", "text"), 20
    )
    assert collect_sorted(queries.repeat_removal(spark, sample_dir)) == [
        (*row[:-1], brute_force.sha256(" ".join(row[-1]))) for row in expected
    ]
