"""Detect short license notices in text, using fuzzy matching to tolerate typos and corruption.

If a notice is split into k + 1 seeds, any k edits leave at least one seed intact. A single pass of an
Aho-Corasick automaton finds all seeds, so the regex library's slow fuzzy matching only runs on a
small window around each one.

Text is normalized before matching: A-Z is lowercased, and each run of non-alphanumeric ASCII
characters is collapsed to one space.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.columns import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    sanitize_text,
)


class Notice(NamedTuple):
    """A lowercase `phrase` that identifies the license `label` when matched within edit distance `max_edits`.

    `name` is a word in the phrase that must match exactly, because an edit or two would turn it
    into another word or another license.
    """

    label: str
    phrase: str
    max_edits: int
    name: str = ""


NOTICES = (
    Notice("agpl", "affero general public license", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache", "apache license", 2),
    Notice("bsd", "bsd license", 1, "bsd"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "attribution noncommercial", 3),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0 universal", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("gpl", "general public license", 3),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license", 1, "mit"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("unlicense", "free and unencumbered software", 3),
)

_WORD_RE = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_RE.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def scan_licenses(docs_df: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add the word count `n_words` and `notices`, every notice match in the full `text`, ordered by position.

    Each match has the notice's `label` and `phrase`, the zero-based index of its first `word`, its `start`
    and `end` offsets in code points, its number of `edits`, and a `similarity` from 0 to 1. All exact
    matches are reported; a fuzzy match is dropped if it overlaps a better match of the same notice.

    Null or empty text has no words and no notices. Rows are scanned independently, so duplicate rows
    and nulls in other columns are preserved, and empty input gives empty output. Existing columns
    with the same names are overwritten.
    """
    if any(not 0 <= notice.max_edits < len(notice.phrase) for notice in notices):
        raise ValueError("a notice needs more characters than edits")

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = NoticeScanner(notices)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py()) for text in texts], _SCAN_RESULT_TYPE
            )

    scanned_df = docs_df.select(
        *alias_passthrough_columns(docs_df), scan(sanitize_text("text")).alias("scan")
    )
    return restore_passthrough_columns(
        scanned_df, docs_df, n_words=col("scan.n_words"), notices=col("scan.notices")
    )


class NoticeScanner:
    """Reusable scanner that matches texts against a list of license notices."""

    def __init__(self, notices: Sequence[Notice]):
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for notice in notices:
            num_seeds = notice.max_edits + 1
            padded = f" {notice.phrase} "
            for i in range(num_seeds):
                seed_start = i * len(padded) // num_seeds
                seed_end = (i + 1) * len(padded) // num_seeds
                seed = padded[seed_start:seed_end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice, seed_end)]
                )
            escaped_phrase = regex.escape(notice.phrase)
            self._patterns[notice] = [
                regex.compile(f" (?:{escaped_phrase}){{e<={edits}}} ")
                for edits in range(1, num_seeds)
            ]
        self._seeds.make_automaton()

    def scan(self, text: str) -> dict:
        """Return the word count (`n_words`) and notice matches (`notices`) for a text."""
        words = text.encode().translate(_NORMALIZATION_TABLE).split()
        normalized_text = f" {b' '.join(words).decode()} "
        seed_hits = self._seeds.iter(normalized_text) if self._patterns else ()
        candidates = {
            (notice, last_index + 1 - seed_end)
            for last_index, entries in seed_hits
            for notice, seed_end in entries
        }
        matches = {
            match
            for notice, start in candidates
            if (match := self._verify(normalized_text, notice, start))
        }
        return {
            "n_words": len(words),
            "notices": (
                list(
                    _map_to_source_offsets(
                        text, normalized_text, _resolve_overlaps(matches)
                    )
                )
                if matches
                else []
            ),
        }

    def _verify(
        self, normalized_text: str, notice: Notice, start: int
    ) -> tuple[int, int, int, Notice] | None:
        """Return the match near `start` with the fewest edits as (edits, start, end, notice), or None.

        The returned offsets point at the spaces before and after the match.
        """
        end = start + len(notice.phrase) + 1
        if start >= 0 and normalized_text.startswith(f" {notice.phrase} ", start):
            return 0, start, end, notice
        for edits, pattern in enumerate(self._patterns[notice], 1):
            match = pattern.search(
                normalized_text, max(0, start - edits), end + edits + 1
            )
            if match and (not notice.name or notice.name in match[0].split(" ")):
                return edits, match.start(), match.end() - 1, notice
        return None


def _resolve_overlaps(
    matches: set[tuple[int, int, int, Notice]],
) -> list[tuple[int, int, int, Notice]]:
    """Drop fuzzy matches that overlap a better match of the same notice; return sorted (start, end, edits, notice) tuples."""
    covered_positions, accepted_matches = set(), []
    for edits, start, end, notice in sorted(matches):
        match_positions = {
            (notice.phrase, notice.label, position) for position in range(start, end)
        }
        if not edits or covered_positions.isdisjoint(match_positions):
            covered_positions |= match_positions
            accepted_matches.append((start, end, edits, notice))
    return sorted(accepted_matches)


def _map_to_source_offsets(
    text: str, normalized_text: str, matches: list[tuple[int, int, int, Notice]]
) -> Iterator[tuple]:
    """Yield the matches with offsets into the original `text`. Assumes one space before each word in `normalized_text`."""
    word_spans = [word.span() for word in _WORD_RE.finditer(text)]
    word_index = prev_start = 0
    for start, end, edits, notice in matches:
        word_index += normalized_text.count(" ", prev_start, start)
        prev_start = start
        last_word_index = word_index + normalized_text.count(" ", start + 1, end)
        similarity = 1 - edits / len(notice.phrase)
        yield notice.label, notice.phrase, word_index, word_spans[word_index][
            0
        ], word_spans[last_word_index][1], edits, similarity
