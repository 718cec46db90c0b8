"""Text statistics as Spark SQL expressions. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


def split_words(text: Column) -> Column:
    """Split non-null text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def compute_text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Return all measure expressions by name. `words` is referenced many times, so it must be a precomputed column.

    * `n_words`, `word_chars`: number of words and their total length in code points.
    * `n_symbols`, `n_letters`, `n_capitals`: number of characters in each class.
    * `n_lines`, `n_dup_lines`: number of non-blank lines, and how many of them duplicate an earlier line.
    * `n_stutters`: number of words equal to the preceding word.
    * `n_repeat_words`: number of words covered by an 8-gram that occurs more than once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": _bind_once(lines, _count_duplicates),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams, skipping the sort and exact comparison if all n-gram hashes are distinct."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def equals_neighbour(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, equals_neighbour)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(span_lengths, lit(0), lambda total, count: total + count)

    all_starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    ngrams = transform(
        all_starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(
            _bind_once(_window_hashes(words, WINDOW_WORDS), _count_duplicates) == 0, 0
        )
        .otherwise(
            _bind_once(
                _bind_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Hash the `width`-word window starting at each word by recursively combining the hashes of its two halves."""
    if width == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        shifted_hashes = F.slice(half_hashes, width // 2 + 1, size(half_hashes))
        return zip_with(
            half_hashes, shifted_hashes, lambda left, right: xxhash64(left, right)
        )

    return _bind_once(_window_hashes(words, width - width // 2), combine_halves)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]
