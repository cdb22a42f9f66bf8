"""A short-circuiting cascade of rejection rules, ordered by rejection rate per unit of cost.

Evaluation of a row stops at the first rule that rejects it. Rule order affects the runtime and
which rule a rejection is attributed to, but never which rows are kept.
"""

import time
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, count_if, lit, when

from stopline.sources.workspace import cached

SAMPLE_ROWS = 500
# Minimum cost in seconds, applied to rules that are too fast to time reliably.
MIN_RULE_COST = 0.005

# Maps each rule name to a predicate that is true for the rows to reject.
Rules = Mapping[str, Column]


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: each rule's cost in seconds, and row counts per set of rejecting rules."""

    costs: dict[str, float]
    outcomes: Counter[frozenset[str]]

    def selectivity(
        self, name: str, preceding_rules: frozenset[str] = frozenset()
    ) -> float:
        """Return the rejection rate of rule `name` among the rows that pass `preceding_rules`."""
        passed_counts = {
            names: count
            for names, count in self.outcomes.items()
            if not names & preceding_rules
        }
        num_rejected = sum(
            count for names, count in passed_counts.items() if name in names
        )
        return num_rejected / max(1, sum(passed_counts.values()))

    def best_order(self) -> list[str]:
        """Order rules greedily by remaining rows rejected per second; ties go to the cheapest."""
        order: list[str] = []

        def priority(name: str) -> tuple[float, float]:
            return (
                self.selectivity(name, frozenset(order)) / self.costs[name],
                -self.costs[name],
            )

        while len(order) < len(self.costs):
            order.append(
                max((name for name in self.costs if name not in order), key=priority)
            )
        return order


def run_cascade(df: DataFrame, rules: Rules, sample_df: DataFrame) -> DataFrame:
    """Profile `rules` on `sample_df` to choose their order, then apply them to `df`."""
    order = profile_rules(sample_df, rules).best_order()
    return apply_rules_in_order(df, {name: rules[name] for name in order})


def draw_sample(df: DataFrame, size: int = SAMPLE_ROWS) -> DataFrame:
    """Sample about `size` rows uniformly from `df`. Call this before adding expensive columns."""
    return df.sample(fraction=min(1.0, size / max(1, df.count())), seed=0)


def apply_rules_in_order(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `rejected_by`, the first matching rule, and `kept`. A null predicate does not reject."""
    rejected_by = when(lit(False), lit(""))
    for name, predicate in rules.items():
        rejected_by = rejected_by.when(predicate, name)
    return df.withColumn("rejected_by", rejected_by).withColumn(
        "kept", col("rejected_by").isNull()
    )


def profile_rules(sample_df: DataFrame, rules: Rules) -> RuleProfile:
    """Evaluate and time every rule on a bounded-size sample, in a single task."""
    with cached(sample_df.repartition(1)) as cached_df:
        failed_rules = array_compact(
            array(*(when(rule, name) for name, rule in rules.items()))
        )
        outcome_counts = (
            cached_df.select(failed_rules.alias("failed"))
            .groupBy("failed")
            .count()
            .collect()
        )
        overhead = _time_rule(cached_df, lit(True))
        costs = {
            name: _time_rule(cached_df, rule) - overhead for name, rule in rules.items()
        }
    return RuleProfile(
        {name: max(cost, MIN_RULE_COST) for name, cost in costs.items()},
        Counter({frozenset(names): count for names, count in outcome_counts}),
    )


def _time_rule(sample_df: DataFrame, rule: Column) -> float:
    """Return the faster of two timings in seconds, since the first includes code generation."""
    durations = []
    for _ in range(2):
        rejections = sample_df.agg(count_if(rule))
        start = time.perf_counter()
        rejections.collect()
        durations.append(time.perf_counter() - start)
    return min(durations)
