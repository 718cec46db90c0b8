"""Word-based language identification with character n-gram backoff (Jauhiainen et al. 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its known n-grams, at the longest length that has any. A text's score is the
mean over its words. Words are lowercased runs of letters and combining marks.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log10,
    regexp_extract_all,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.columns import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    sanitize_text,
)
from tillhouse.llm.tasks import (
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    slice_batches,
    text_slices,
)
from tillhouse.storage.scratch import staged

UNDETERMINED = "und"
# Feature kinds in backoff order: 0 is the whole word, the others are n-gram lengths.
WORD, GRAM_LENGTHS = 0, (4, 3, 2, 1)
# Frequency assumed for a feature that was not seen in a language.
UNSEEN_FREQUENCY = 1e-8
MAX_MODEL_ENTRIES = 2_000_000
# Longer words back off to n-grams, which also bounds the size of each model entry.
MAX_MODEL_WORD_LENGTH = 40
MIN_SCORE = 0.65

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `entries` has a `gain` per `kind`, `feature` and `lang`: log10(frequency / `UNSEEN_FREQUENCY`)."""

    entries: pa.Table

    @property
    def languages(self) -> list[str]:
        """The languages in the model, sorted by name."""
        return sorted(self.entries["lang"].unique().to_pylist())


def train_language_model(
    docs_df: DataFrame, max_entries: int = MAX_MODEL_ENTRIES
) -> LanguageModel:
    """Train a model by counting words and n-grams in the full `text` of every row labelled with a `lang`.

    Rows with a null language or no words contribute nothing, and duplicate rows are counted each time.
    Other columns are ignored. Empty input gives a model with no languages.

    Args:
        max_entries: size limit for the model, which is broadcast. Each language and feature kind gets
            an equal quota for its most frequent features; rarer words back off to n-grams.
    """
    labelled_df = docs_df.where(isnotnull("lang")).select(
        "lang", sanitize_text("text").alias("text")
    )
    partial_counts_df = labelled_df.mapInArrow(
        _count_words, "lang string, word string, count long"
    )
    word_counts_df = partial_counts_df.groupBy("lang", "word").agg(
        F.sum("count").alias("count")
    )

    padded_word = concat(lit(" "), "word", lit(" "))
    features_by_kind = {
        n: regexp_extract_all(padded_word, lit(f"(?=(.{{{n}}}))."))
        for n in GRAM_LENGTHS
    }
    features_by_kind[WORD] = when(
        length("word") <= MAX_MODEL_WORD_LENGTH, array("word")
    )
    feature_structs = array(
        *(
            struct(lit(kind).alias("kind"), features.alias("features"))
            for kind, features in features_by_kind.items()
        )
    )
    feature_counts_df = (
        word_counts_df.select("lang", "count", inline(feature_structs))
        .select("lang", "count", "kind", explode("features").alias("feature"))
        .groupBy("lang", "kind", "feature")
        .agg(F.sum("count").alias("count"))
    )
    with staged(feature_counts_df) as staged_df:
        return LanguageModel(_select_top_features(staged_df, max_entries).toArrow())


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the top-scoring language for the full `text`, and its confidence `score` from 0 to 1.

    The score is the likelihood of an average word, normalized across languages. Ties (e.g. for an unseen
    script) are broken by language name. Null text, text without letters, and any text scored by a model
    with no languages get `und` and 0. Rows are scored independently, so duplicate rows and nulls in
    other columns are preserved. Existing columns with the same names are overwritten.
    """
    get_scorer = cache_per_worker(
        docs_df.sparkSession, _Scorer, model.entries, model.languages
    )

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    get_scorer().predict(texts[text_slice])
                    for text_slice in text_slices(texts)
                ]
            )

    predictions_df = docs_df.select(
        *alias_passthrough_columns(docs_df),
        predict(sanitize_text("text")).alias("prediction"),
    )
    return restore_passthrough_columns(
        predictions_df,
        docs_df,
        lang_pred=col("prediction.lang_pred"),
        score=col("prediction.score"),
    )


def filter_identified_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all in the model) with at least `min_score`; columns are unchanged."""
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions_df = identify_languages(
        docs_df.select(*alias_passthrough_columns(docs_df), "text"), model
    )
    return restore_passthrough_columns(
        predictions_df.where(is_target_language & (col("score") >= min_score)), docs_df
    )


def _select_top_features(feature_counts_df: DataFrame, max_entries: int) -> DataFrame:
    """Select the most frequent features as model entries. Cutoffs come from a count histogram to avoid sorting the vocabulary."""
    num_languages = feature_counts_df.select("lang").distinct().count()
    quota = max_entries // max(1, num_languages * (1 + len(GRAM_LENGTHS)))
    window = Window.partitionBy("lang", "kind")
    cutoffs_df = (
        feature_counts_df.groupBy("lang", "kind", "count")
        .agg(count("*").alias("features"))
        .withColumn("reached", F.sum("features").over(window.orderBy(desc("count"))))
        .groupBy("lang", "kind")
        .agg(
            F.min(when(col("reached") <= quota, col("count"))).alias("cutoff"),
            F.sum(col("count") * col("features")).alias("total"),
        )
        .where(isnotnull("cutoff"))
    )
    gain = greatest(log10(col("count") / col("total") / UNSEEN_FREQUENCY), lit(0.0))
    # Safe to broadcast: one cutoff per language and kind, each with at least one entry, so at most `max_entries` rows.
    top_features_df = feature_counts_df.join(
        broadcast(cutoffs_df), ["lang", "kind"]
    ).where(col("count") >= col("cutoff"))
    return top_features_df.select("kind", "feature", "lang", gain.alias("gain"))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize `texts`, returning the distinct words and the word index and text index of each occurrence."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique():
            words, word_indices, _ = _words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            counts = np.bincount(word_indices)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(words)), "word": words, "count": counts}
            )


def _extract_ngrams(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of the space-padded words, and the word index of each n-gram."""
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    ngram_counts = np.maximum(padded_lengths - n + 1, 0)
    utf8_bytes = np.frombuffer(f" {'  '.join(words.to_pylist())} ".encode(), np.uint8)
    char_offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))
    char_starts = concat_ranges(lengths_to_offsets(padded_lengths)[:-1], ngram_counts)
    byte_starts = char_offsets[char_starts]
    byte_lengths = char_offsets[char_starts + n] - byte_starts
    buffers = pa.py_buffer(lengths_to_offsets(byte_lengths)), pa.py_buffer(
        utf8_bytes[concat_ranges(byte_starts, byte_lengths)]
    )
    return pa.LargeStringArray.from_buffers(len(byte_starts), *buffers), np.repeat(
        np.arange(len(words)), ngram_counts
    )


class _GainMatrix:
    """Sparse feature-by-language matrix of the gains for one feature kind."""

    def __init__(self, entries: pa.Table, languages: list[str]):
        encoded = (
            entries["feature"]
            .combine_chunks()
            .cast(pa.large_string())
            .dictionary_encode()
        )
        row_indices = encoded.indices.to_numpy()
        order = np.argsort(row_indices)
        self._features = encoded.dictionary
        self._bounds = lengths_to_offsets(np.bincount(row_indices))
        self._width = len(languages)
        self._languages = pc.index_in(
            entries["lang"], value_set=pa.array(languages, pa.string())
        ).to_numpy()[order]
        self._gains = entries["gain"].to_numpy()[order]

    def means(
        self, features: pa.Array, word_indices: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gains over its known features, and a mask of the words that have any."""
        row_indices = (
            pc.index_in(features.cast(pa.large_string()), value_set=self._features)
            .fill_null(-1)
            .to_numpy()
        )
        row_indices, word_indices = (
            row_indices[row_indices >= 0],
            word_indices[row_indices >= 0],
        )
        row_sizes = self._bounds[row_indices + 1] - self._bounds[row_indices]
        entry_indices = concat_ranges(self._bounds[row_indices], row_sizes)
        flat_indices = (
            np.repeat(word_indices, row_sizes) * self._width
            + self._languages[entry_indices]
        )
        sums = np.bincount(
            flat_indices, self._gains[entry_indices], num_words * self._width
        ).reshape(num_words, self._width)
        known_counts = np.bincount(word_indices, minlength=num_words)
        return sums / np.maximum(known_counts, 1)[:, None], known_counts > 0


class _Scorer:
    def __init__(self, entries: pa.Table, languages: list[str]):
        self._languages = languages or [UNDETERMINED]
        self._learned = bool(languages)
        self._gains = {
            kind: _GainMatrix(entries.filter(pc.field("kind") == kind), self._languages)
            for kind in (WORD, *GRAM_LENGTHS)
        }

    def predict(self, texts: pa.Array) -> pa.StructArray:
        words, word_indices, text_indices = _words(texts)
        sums = np.array(
            [
                np.bincount(text_indices, gains[word_indices], len(texts))
                for gains in self._word_gains(words).T
            ]
        )
        means = sums / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        scores = 1 / (10 ** (means - means.max(axis=0))).sum(axis=0)
        top_languages = pa.array(self._languages).take(means.argmax(axis=0))
        is_determined = pc.and_(pc.match_substring_regex(texts, r"\pL"), self._learned)
        columns = [
            pc.if_else(is_determined, top_languages, UNDETERMINED),
            pc.if_else(is_determined, pa.array(scores), 0.0),
        ]
        return pa.StructArray.from_arrays(columns, type=_PREDICTION_TYPE)

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains, is_known = self._gains[WORD].means(
            words, np.arange(len(words)), len(words)
        )
        oov_indices = np.flatnonzero(~is_known)
        for n in GRAM_LENGTHS:
            if len(oov_indices):
                gains[oov_indices], is_known = self._gains[n].means(
                    *_extract_ngrams(words.take(oov_indices), n), len(oov_indices)
                )
                oov_indices = oov_indices[~is_known]
        return gains
