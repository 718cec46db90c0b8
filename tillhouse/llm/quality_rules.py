"""Filter out non-prose documents with a cascade of quality rules, using only Spark SQL functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, try_divide

from tillhouse.llm.cascade import first_rejection, order_rules, try_rules
from tillhouse.llm.columns import (
    alias_passthrough_columns,
    with_columns_evaluated_once,
    restore_passthrough_columns,
    sanitize_text,
)
from tillhouse.llm.text_measures import compute_text_measures, split_words

# A rule takes the named measures from `compute_text_measures` and returns a predicate that is true for rejected documents.
Rule = Callable[[Mapping[str, Column]], Column]

RULES: Mapping[str, Rule] = {
    "too_short": lambda measures: measures["n_words"] < 20,
    "repeated_passages": lambda measures: 100 * measures["n_repeat_words"]
    > 30 * measures["n_words"],
    "repeated_lines": lambda measures: 2 * measures["n_dup_lines"]
    > measures["n_lines"],
    "repeated_words": lambda measures: 100 * measures["n_stutters"]
    > 30 * measures["n_words"],
    "many_symbols": lambda measures: 10 * measures["n_symbols"] > measures["n_words"],
    "mostly_capitals": lambda measures: 2 * measures["n_capitals"]
    > measures["word_chars"],
    "few_letters": lambda measures: 2 * measures["n_letters"] < measures["word_chars"],
    "odd_word_length": lambda measures: ~try_divide(
        measures["word_chars"], measures["n_words"]
    ).between(2, 15),
}
SAMPLE_ROWS = 1000


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Apply the rules to the full `text`, adding `kept` (no rule rejects it) and `rejected_by` (the first that does).

    Rules are profiled on a sample and run in order of rejections per unit cost. The order affects
    performance and which rule is reported when several reject a document, but never `kept`.

    Null text is treated as empty and has no words. A rule that evaluates to null does not reject. Rows
    are evaluated independently, so duplicates and null IDs are preserved. Empty input produces empty
    output. Added columns overwrite existing columns with the same names.

    Args:
        report: Measures to add as columns. They are computed for every row, so rules reuse them at no extra cost.
        sample_rows: Approximate number of documents, sampled across the whole table, used to order the rules.
    """
    texts = docs.select(
        *alias_passthrough_columns(docs), sanitize_text("text").alias("text")
    )
    sample_df = texts.sample(sample_rows / max(1, sample_rows, docs.count()), seed=0)

    measures = compute_text_measures(col("text"), col("words"))
    report_columns = {name: col(name) for name in report}
    predicates = {name: rule(measures | report_columns) for name, rule in rules.items()}

    def with_measures(df: DataFrame) -> DataFrame:
        words_df = with_columns_evaluated_once(df, words=split_words(col("text")))
        return with_columns_evaluated_once(
            words_df, **{name: measures[name] for name in report}
        )

    rule_order = order_rules(
        list(predicates), try_rules(with_measures(sample_df), predicates)
    )
    evaluated_df = with_columns_evaluated_once(
        with_measures(texts), rejected_by=first_rejection(predicates, rule_order)
    )
    return restore_passthrough_columns(
        evaluated_df,
        docs,
        **report_columns,
        kept=isnull("rejected_by"),
        rejected_by=col("rejected_by")
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their columns unchanged."""
    return restore_passthrough_columns(
        evaluate_quality(
            docs.select(*alias_passthrough_columns(docs), "text"), rules
        ).filter("kept"),
        docs,
    )
