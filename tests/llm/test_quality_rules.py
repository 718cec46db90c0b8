import random
import re
from collections import Counter

from pyspark.sql.functions import array_distinct, assert_true, col, lit, sequence, size

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, prose, table
from tillhouse.llm import queries
from tillhouse.llm.cascade import RuleOutcome, first_rejection, order_rules, try_rules
from tillhouse.llm.quality_rules import (
    RULES,
    evaluate_quality,
    drop_low_quality_documents,
)

# One synthetic low-quality text per rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 19),
    "repeated_passages": " ".join([prose(2, 10), prose(3, 40), prose(2, 10)]),
    "repeated_lines": "".join(
        f"{prose(n, 3).replace(chr(10), '')}\nMore\nMore\n" for n in range(20)
    ),
    "repeated_words": " ".join(f"{word} {word}" for word in prose(4).split()),
    "many_symbols": " | ".join(prose(5).split()),
    "mostly_capitals": prose(6).upper(),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "odd_word_length": " ".join(word * 9 for word in prose(7).split()),
}


def base_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b😀#\n", "\n", " \x0b", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(120)]
    texts += [
        "a " * 8,
        "a " * 9,
        *LOW_QUALITY_TEXTS.values(),
        *(row[1] for row in EDGE_CASE_DOCUMENTS),
    ]
    metrics_df = evaluate_quality(
        table(spark, enumerate(texts)), report=queries.BASE_MEASURES
    ).orderBy("doc_id")
    assert list(
        map(tuple, metrics_df.select(*queries.BASE_MEASURES).collect())
    ) == list(map(base_measures, texts))


def test_each_rule_rejects_low_quality_text_and_keeps_prose(spark):
    for name, low_quality_text in LOW_QUALITY_TEXTS.items():
        docs = table(
            spark,
            enumerate(
                [
                    low_quality_text,
                    prose(1, 20),
                    prose(2, 500, "de"),
                    prose(3, 50, "fr"),
                ]
            ),
        )
        results = (
            evaluate_quality(docs, {name: RULES[name]}).orderBy("doc_id").collect()
        )
        assert [(row.kept, row.rejected_by) for row in results] == [(False, name)] + [
            (True, None)
        ] * 3


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    def make_outcome(count: int, *rejected_by: str) -> RuleOutcome:
        return RuleOutcome(
            frozenset(rejected_by),
            count,
            {"slow": 90 * count, "wide": count, "twin": count, "rare": 2 * count},
        )

    outcomes = [
        make_outcome(30, "wide", "twin"),
        make_outcome(5, "wide"),
        make_outcome(4, "rare"),
        make_outcome(40, "slow"),
        make_outcome(21),
    ]
    assert order_rules(["slow", "twin", "rare", "wide"], outcomes) == [
        "wide",
        "rare",
        "slow",
        "twin",
    ]


def test_profiling_measures_cost_and_selectivity(spark):
    slow_predicate = size(array_distinct(sequence(lit(0), col("id") + 50_000))) % 2 == 0
    rules = {
        "slow": slow_predicate,
        "quick": col("id") % 4 == 0,
        "null": lit(None).cast("boolean"),
    }
    outcomes = try_rules(spark.range(400), rules)
    assert {"".join(outcome.rejected_by): outcome.rows for outcome in outcomes} == {
        "slow": 200,
        "quick": 100,
        "": 100,
    }
    assert order_rules(list(rules), outcomes) == ["quick", "slow", "null"]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = {"zero": col("id") == 0, "failing": assert_true(col("id") > 0).isNotNull()}
    assert to_multiset(
        spark.range(2).select(first_rejection(rules, ["zero", "failing"]))
    ) == {("zero",): 1, (None,): 1}


def test_filters_edge_case_rows_independently(odd_docs, no_docs):
    filtered_df = drop_low_quality_documents(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert to_multiset(filtered_df.select("doc_id")) == {
        (1,): 3,
        (None,): 1,
        (5,): 1,
        (-7,): 1,
    }
    assert drop_low_quality_documents(no_docs).collect() == []


def test_query_matches_quality_labels(spark, medium_data):
    labels = queries.read_table(spark, medium_data, "labels")
    results = (
        queries.quality_verdicts(spark, medium_data)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert all(
        row.base_failed == (row.n_words < 20 or row.n_repeat_words > 0.3 * row.n_words)
        for row in results
    )
    assert not any(row.kept for row in results if row.base_failed)
    labelled = [
        row for row in results if row.quality is not None and not row.base_failed
    ]
    assert all(row.kept for row in labelled if row.quality)
    assert sum(row.kept != row.quality for row in labelled) <= 0.01 * len(labelled)
