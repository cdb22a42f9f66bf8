"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import math
import random

from stopline.llm import queries
from stopline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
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


def test_finds_full_partial_short_and_edge_case_matches(spark):
    item = generate_words(1, 30)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, " ".join(item[5:17])),
        (3, "One"),
    ]
    items += [
        (4, "two, three"),
        (5, "a b a b a"),
        (6, None),
        (7, "?!"),
        (None, text(2, 12)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "_".join(item).replace("a", "A"),
        " ".join(item[:9]),
        " ".join(item[20:]),
    ]
    texts += [
        f"{text(3, 7)} {' '.join(item[:12])}; x {' '.join(item[2:13])}",
        text(2, 12),
    ]
    texts += [
        "b a b a b",
        "a b a b a b a",
        "two three one",
        "three two",
        " ".join(reversed(item)),
    ]
    docs = [*enumerate(texts), (None, "one"), (0, "one more"), (3, "one")]
    result_df = find_contamination(
        with_conflicting_columns(make_docs_df(spark, docs)),
        make_docs_df(spark, items, "item_id"),
    )
    expected = brute_force.contamination(docs, items)
    assert (
        collect_sorted(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    )
    for row in result_df.collect():
        assert row.n_hit == sum(span.length for span in row.spans)
        assert row.contaminated == (row.n_hit > 0)


def test_filters_keep_all_fuzzy_matches_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("stopline.operators.hints.BROADCAST_ROWS", 0)
    rng = random.Random(0)
    items = [rng.choices("abcde", k=rng.randint(1, 12)) for _ in range(12)]
    docs = [rng.choices("abcde", k=rng.randint(0, 60)) for _ in range(60)]

    def is_fuzzy_match(item_window: tuple, doc_window: tuple) -> bool:
        item_shingles, doc_shingles = (
            brute_force.shingles(list(window), 2)
            for window in (item_window, doc_window)
        )
        tolerance = len(item_shingles) - math.ceil(len(item_shingles) * 70 / 100)
        matches = (
            shingle in doc_shingles[max(0, pos - tolerance) : pos + tolerance + 1]
            for pos, shingle in enumerate(item_shingles)
        )
        return sum(matches) >= len(item_shingles) - tolerance

    expected = []
    for doc_id, doc in enumerate(docs):
        hits = {
            (item_id, start + offset)
            for item_id, item in enumerate(items)
            for item_window in brute_force.shingles(item, 8)
            for start, doc_window in enumerate(
                brute_force.windows(doc, len(item_window))
            )
            if is_fuzzy_match(item_window, doc_window)
            for offset in range(len(item_window))
        }
        expected.append(
            (doc_id, len({hit[1] for hit in hits}), sorted({hit[0] for hit in hits}))
        )
    result_df = find_contamination(
        make_docs_df(spark, list(enumerate(map(" ".join, docs)))),
        make_docs_df(spark, list(enumerate(map(" ".join, items))), "item_id"),
        OverlapConfig(window_words=8, shingle_words=2, min_percent=70),
    )
    assert collect_sorted(result_df, "doc_id", "n_hit", "item_ids") == sort_rows(
        expected
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(spark):
    docs = [
        (1, text(1, 40)),
        (1, text(2, 40)),
        (None, text(1, 12)),
        (None, "clean"),
        (2, None),
    ]
    input_df = with_conflicting_columns(make_docs_df(spark, docs))
    clean_df = drop_contaminated(
        input_df, make_docs_df(spark, [(0, text(1, 15))], "item_id")
    )
    assert clean_df.columns == input_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(
        [docs[1], docs[3], docs[4]]
    )


def test_empty_benchmark_keeps_all_rows(spark):
    docs_df = make_docs_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    assert drop_contaminated(
        docs_df, make_docs_df(spark, [], "item_id")
    ).count() == len(EDGE_CASE_TEXTS)


def test_sample_overlap_matches_brute_force(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents", "doc_id", "text")
    items = read_sample_table(sample_dir, "benchmark", "item_id", "text")
    assert collect_sorted(queries.benchmark_overlap(spark, sample_dir)) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force.contamination(docs, items)
    ]
