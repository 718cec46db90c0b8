"""Cost-based ordering of filter rules to minimize the expected cost per row, using only Spark SQL functions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    java_method,
    lit,
    struct,
    transform,
    when,
)


class RuleOutcome(NamedTuple):
    """Row count and per-rule evaluation time for the sampled rows rejected by the same set of rules."""

    rejected_by: frozenset[str]
    rows: int
    nanoseconds: Mapping[str, int]


def try_rules(sample_df: DataFrame, rules: Mapping[str, Column]) -> list[RuleOutcome]:
    """Profile every rule on every row of a bounded sample, using the JVM clock for timing."""
    if not rules:
        return []

    def profile_rule(name_col: Column) -> Column:
        is_rejected = coalesce(
            *(when(name_col == name, rule) for name, rule in rules.items()), lit(False)
        )
        return struct(
            name_col.alias("name"),
            _nano_time().alias("began"),
            is_rejected.alias("rejects"),
            _nano_time().alias("ended"),
        )

    trials = col("trials")
    rejected_by = F.filter(trials, lambda trial: trial["rejects"])["name"]
    duration_aggs = (
        F.sum(trials[i]["ended"] - trials[i]["began"]) for i in range(len(rules))
    )
    trials_df = sample_df.select(
        transform(lit(list(rules)), profile_rule).alias("trials")
    )
    outcomes = (
        trials_df.groupBy(rejected_by.alias("rejected_by"))
        .agg(count("*"), *duration_aggs)
        .collect()
    )
    return [
        RuleOutcome(frozenset(names), row_count, dict(zip(rules, durations)))
        for names, row_count, *durations in outcomes
    ]


def order_rules(names: Sequence[str], outcomes: Sequence[RuleOutcome]) -> list[str]:
    """Greedily order the rules by rejections per unit cost, highest first.

    Each rule is scored only on the rows that pass the earlier rules, so redundant rules go last.
    Rules that reject no additional rows are ordered cheapest first.
    """

    def rule_priority(name: str) -> tuple[float, int]:
        cost = 1 + sum(outcome.nanoseconds[name] for outcome in outcomes)
        return (
            sum(outcome.rows for outcome in outcomes if name in outcome.rejected_by)
            / cost,
            -cost,
        )

    order = []
    while len(order) < len(names):
        order.append(
            max((name for name in names if name not in order), key=rule_priority)
        )
        outcomes = [
            outcome for outcome in outcomes if order[-1] not in outcome.rejected_by
        ]
    return order


def first_rejection(rules: Mapping[str, Column], order: Sequence[str]) -> Column:
    """Return the name of the first rule in `order` that rejects the row, or null. Later rules are not evaluated."""
    return coalesce(
        *(when(rules[name], name) for name in order), lit(None).cast("string")
    )


def _nano_time() -> Column:
    return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
