"""Tests for text metrics, quality rules and rule ordering in the filter cascade."""

import random
from collections import Counter

from pyspark.sql.functions import col, lit, repeat, sha2

from stopline.llm import queries
from stopline.llm.cascade import RuleProfile, apply_rules_in_order, profile_rules
from stopline.llm.quality_rules import apply_quality_rules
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

BASIC_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_metrics_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "a\r\n", " \n", "<é> "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    docs = [
        *enumerate(texts + EDGE_CASE_TEXTS + ["a " * 8, "a " * 9]),
        (None, "no id"),
        (0, texts[0]),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_docs_df(spark, docs)), report=BASIC_METRIC_COLUMNS
    )
    expected = [
        (doc_id, *brute_force.text_metrics(doc_text)) for doc_id, doc_text in docs
    ]
    assert collect_sorted(result_df, "doc_id", *BASIC_METRIC_COLUMNS) == sort_rows(
        expected
    )


def test_each_rule_rejects_its_junk_type_and_boundary_values_pass(spark):
    # The low-quality texts are synthetic.
    cases = [
        (text(1, 20), None),
        (f"{text(2, 15)} {text(3, 70)} {text(2, 15)}", None),
        (f"menu\n{text(1, 40)}\nmenu", None),
        (text(1, 19), "too_short"),
        (None, "too_short"),
        (f"{text(2, 15)} {text(3, 69)} {text(2, 15)}", "repetitive"),
        (" ".join("abcdefghijklmnopqrstuvwxyz"), "odd_word_length"),
        (" | ".join(generate_words(1, 40)), "symbols"),
        (text(1, 40).upper(), "shouting"),
        ("\nmenu\n".join(generate_words(1, 40)), "repeated_lines"),
    ]
    result_df = apply_quality_rules(
        make_docs_df(
            spark, [(doc_id, doc_text) for doc_id, (doc_text, _) in enumerate(cases)]
        )
    )
    expected = [(doc_id, rule, rule is None) for doc_id, (_, rule) in enumerate(cases)]
    assert collect_sorted(result_df, "doc_id", "rejected_by", "kept") == expected


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = {("cheap", "twin"): 30, ("dear",): 50, ("rare",): 5, (): 15}
    costs = {"dear": 20.0, "twin": 1.5, "rare": 1.0, "cheap": 1.0}
    profile = RuleProfile(
        costs,
        Counter(
            {
                frozenset(rule_names): row_count
                for rule_names, row_count in outcomes.items()
            }
        ),
    )
    assert profile.best_order() == ["cheap", "rare", "dear", "twin"]


def test_profiling_orders_equally_selective_rules_by_cost(spark):
    is_even = col("id") % 2 == 0
    digest = sha2(repeat(col("id").cast("string"), 300_000), 512)
    profile = profile_rules(
        spark.range(200), {"slow": (digest != "") & is_even, "fast": is_even}
    )
    assert profile.selectivity("slow") == profile.selectivity("fast") == 0.5
    assert profile.best_order() == ["fast", "slow"]


def test_rule_evaluation_short_circuits_on_rejection(spark):
    rules = {
        "zero": col("id") == 0,
        "divides": 6 % col("id") == 0,
        "unknown": lit(None) > 0,
    }
    rows = apply_rules_in_order(spark.range(5), rules).orderBy("id").collect()
    assert [row.rejected_by for row in rows] == [
        "zero",
        "divides",
        "divides",
        "divides",
        None,
    ]


def test_sample_metrics_match_brute_force_and_junk_is_rejected(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in queries.rule_verdicts(spark, sample_dir).collect()
    }
    for doc_id, doc_text in read_sample_table(
        sample_dir, "documents", "doc_id", "text"
    ):
        row = verdicts[doc_id]
        assert tuple(
            row[column] for column in BASIC_METRIC_COLUMNS
        ) == brute_force.text_metrics(doc_text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.kept and row.base_failed)
    labels = read_sample_table(sample_dir, "labels", "doc_id", "quality")
    is_correct = [
        verdicts[doc_id].kept == label
        for doc_id, label in labels
        if not verdicts[doc_id].base_failed
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
