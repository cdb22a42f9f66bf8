"""Heuristic text quality filters, built from native column expressions and run as a cascade."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stopline.llm.cascade import Rules, draw_sample, run_cascade
from stopline.llm.texts import NON_WHITESPACE_PATTERN, let, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. All are inclusive: a text exactly at a threshold passes."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_mean_word_chars: int = 2
    max_mean_word_chars: int = 12
    max_symbols_per_100_words: int = 25
    max_capital_percent: int = 50
    # Duplicate lines must exceed both thresholds, so a short page may repeat its header or footer.
    max_dup_lines: int = 3
    max_dup_line_percent: int = 30


def compute_text_metrics(text: Column) -> dict[str, Column]:
    """Return the metric expressions used by the quality rules, keyed by name.

    Words are split on ASCII whitespace, and null text has no words. n_dup_lines counts non-blank
    lines that duplicate an earlier line. n_repeat_words counts the words covered by any window of
    REPEAT_WINDOW words that occurs more than once in the text.
    """
    text = coalesce(text, lit(""))
    words = split_words(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": let(words, _count_words_in_repeats),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def build_quality_rules(
    metrics: Mapping[str, Column], thresholds: QualityThresholds = QualityThresholds()
) -> Rules:
    """Build rejection rules from `compute_text_metrics` expressions or precomputed columns."""
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    n_dup_lines = metrics["n_dup_lines"]
    return {
        "too_short": n_words < thresholds.min_words,
        "repetitive": 100 * metrics["n_repeat_words"]
        > thresholds.max_repeat_percent * n_words,
        "odd_word_length": ~word_chars.between(
            thresholds.min_mean_word_chars * n_words,
            thresholds.max_mean_word_chars * n_words,
        ),
        "symbols": 100 * metrics["n_symbols"]
        > thresholds.max_symbols_per_100_words * n_words,
        "shouting": 100 * metrics["n_capitals"]
        > thresholds.max_capital_percent * word_chars,
        "repeated_lines": (n_dup_lines > thresholds.max_dup_lines)
        & (100 * n_dup_lines > thresholds.max_dup_line_percent * metrics["n_lines"]),
    }


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    report: tuple[str, ...] = (),
) -> DataFrame:
    """Add `rejected_by`, `kept`, and the `compute_text_metrics` columns listed in `report`.

    Reported metrics are computed for every row and reused by the rules. Other metrics are computed
    only for rows that reach their rule. Each row is evaluated on its text alone. Null or blank text
    has 0 for every metric and is therefore rejected as too short.
    """
    metrics = compute_text_metrics(col("text"))
    report_cols = {name: metrics[name] for name in report}
    rules = build_quality_rules(
        metrics | {name: col(name) for name in report}, thresholds
    )
    return run_cascade(
        docs.withColumns(report_cols), rules, draw_sample(docs).withColumns(report_cols)
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count words in repeated windows. Most texts have none, so a distinct check skips the sort."""
    num_windows = size(words) - REPEAT_WINDOW + 1
    windows = transform(
        sequence(lit(0), num_windows - 1),
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )

    def count_covered(windows: Column) -> Column:
        indexed_windows = transform(
            windows, lambda window, i: struct(window.alias("words"), i.alias("start"))
        )
        return when(
            size(array_distinct(windows)) < size(windows),
            let(
                let(sort_array(indexed_windows), _duplicate_window_starts),
                _count_covered_words,
            ),
        )

    return coalesce(when(num_windows > 1, let(windows, count_covered)), lit(0))


def _duplicate_window_starts(ordered: Column) -> Column:
    """Return the sorted start positions of duplicate windows. `ordered` must be sorted by words."""
    duplicates = F.filter(
        ordered,
        lambda window, i: (get(ordered, i - 1)["words"] == window["words"])
        | (get(ordered, i + 1)["words"] == window["words"]),
    )
    return sort_array(duplicates["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, counting overlaps once."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
