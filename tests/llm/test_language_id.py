import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
import regex

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, SYLLABLES, to_multiset, prose, table
from tillhouse.llm import queries
from tillhouse.llm.language_id import (
    identify_languages,
    filter_identified_languages,
    train_language_model,
)

TRAINING_DOCS = [
    (n, prose(n, 80, lang), lang) for lang in SYLLABLES for n in range(10, 14)
]


def split_words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def features(word: str, order: int) -> list[str]:
    return (
        [f" {word} "[start : start + order] for start in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def reference_prediction(text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for _, train_text, lang in TRAINING_DOCS:
        for order in range(5):
            counts[lang, order].update(
                feature
                for word in split_words(train_text)
                for feature in features(word, order)
            )

    def score_word(word: str, lang: str) -> float:
        for order in (0, 4, 3, 2, 1):
            if in_vocab := [
                f
                for f in features(word, order)
                if any(f in counts[label, order] for label in SYLLABLES)
            ]:
                return mean(
                    math.log10(
                        counts[lang, order][f] / counts[lang, order].total() or 1e-8
                    )
                    for f in in_vocab
                )

    likelihoods = {
        lang: 10 ** mean(score_word(word, lang) for word in split_words(text))
        for lang in SYLLABLES
    }
    best_lang = max(sorted(likelihoods), key=likelihoods.get)
    return best_lang, likelihoods[best_lang] / sum(likelihoods.values())


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, TRAINING_DOCS))


def test_scores_match_reference_backoff_model(spark, model):
    texts = [prose(n, n, lang) for n in (1, 2, 30) for lang in SYLLABLES]
    texts += ["SCHÜTZ", "xçx", "日本 th", "th-eau 1 ß"]
    for row in identify_languages(table(spark, enumerate(texts)), model).collect():
        lang, score = reference_prediction(row.text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score))


def test_small_model_respects_max_entries_and_backs_off(spark):
    model = train_language_model(table(spark, TRAINING_DOCS), max_entries=300)
    assert 0 < len(model.entries) <= 300
    held_out_df = table(
        spark, [(n, prose(n, 30, lang), lang) for n in range(5) for lang in SYLLABLES]
    )
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(held_out_df, model).collect()
    )


def test_ties_break_alphabetically_and_text_without_letters_is_undetermined(spark):
    model = train_language_model(
        table(
            spark, [(1, "ab", "zz"), (2, "ab", "yy"), (3, "12", "xx"), (4, "cd", None)]
        )
    )
    predictions_df = identify_languages(
        table(spark, enumerate(["ab", "ж", "12 ?", "\u0301", "", None])), model
    )
    assert to_multiset(predictions_df.select("lang_pred", "score")) == {
        ("yy", 0.5): 2,
        ("und", 0.0): 4,
    }


def test_filter_drops_low_confidence_and_excluded_languages(spark, model):
    docs = table(spark, enumerate([prose(1), prose(1, lang="de"), "жжж ююю", None]))
    assert to_multiset(filter_identified_languages(docs, model).select("doc_id")) == {
        (0,): 1,
        (1,): 1,
    }
    assert to_multiset(
        filter_identified_languages(docs, model, ["de"]).select("doc_id")
    ) == {(1,): 1}


def test_trains_and_predicts_on_edge_case_and_empty_input(odd_docs, no_docs):
    model = train_language_model(odd_docs)
    predictions = identify_languages(odd_docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    assert [
        row.lang_pred for row in predictions if row.doc_id != 6
    ] == "en en en und und und de fr en und".split()
    assert filter_identified_languages(odd_docs, model).dtypes == odd_docs.dtypes

    empty_model = train_language_model(no_docs)
    assert set(
        to_multiset(
            identify_languages(odd_docs, empty_model).select("lang_pred", "score")
        )
    ) == {("und", 0.0)}
    assert (
        filter_identified_languages(odd_docs, empty_model).collect()
        == filter_identified_languages(no_docs, model).collect()
        == []
    )


def test_predicts_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs = queries.read_table(spark, medium_data, "documents")
    mislabelled_df = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(held_out) == pytest.approx(docs.count() / 4, rel=0.2)
    assert mean(row.lang_pred == row.lang for row in held_out) >= 0.98


def test_very_long_word_uses_ngrams_for_training_and_scoring(spark):
    model = train_language_model(
        table(spark, [(1, "𐐨𐐩" * 50_000, "zz"), (2, "ab", "yy")])
    )
    assert max(map(len, model.entries["feature"].to_pylist())) == 4
    assert not [
        feature for feature in model.entries["feature"].to_pylist() if "?" in feature
    ]
    assert (
        identify_languages(table(spark, [(1, "𐐩𐐨" * 50_000)]), model).first().lang_pred
        == "zz"
    )
