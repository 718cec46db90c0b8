import re

from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table
from tillhouse.llm import queries
from tillhouse.llm.license_scan import NOTICES, Notice, NoticeScanner, scan_licenses

SCANNER = NoticeScanner(NOTICES)
BASE_PHRASE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def find_notices(text: str) -> list[tuple[str, str, int]]:
    return [
        (label, text[start:end], edits)
        for label, _, _, start, end, edits, _ in SCANNER.scan(text)["notices"]
    ]


def test_match_spans_index_into_original_text():
    # Synthetic text with deliberate misspellings.
    text = "Ünïcode 😀 -- the MIT\n\n  Licence; GNU Genral Pubic Lisense (v3), *Apache*_License, allrights reserved"
    assert find_notices(text) == [
        ("mit", "MIT\n\n  Licence", 1),
        ("gpl", "Genral Pubic Lisense", 3),
        ("apache", "Apache*_License", 0),
        ("all-rights-reserved", "allrights reserved", 1),
    ]


def test_similar_phrases_produce_no_false_positives():
    assert (
        find_notices(
            "Submit license forms; a git license, cc by nd, and a general public library. "
            + prose(1, 500)
        )
        == []
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 22), st.sampled_from(["", "x", "e", " "]), st.integers(0, 1)
        ),
        max_size=5,
    )
)
def test_seed_search_finds_all_matches_within_max_edit_distance(edits):
    phrase = mutated = "general public license"
    for position, inserted, num_deleted in edits:
        mutated = mutated[:position] + inserted + mutated[position + num_deleted :]
    words = split_words(f"under the {mutated} of old")
    ngrams = [
        " ".join(words[start:stop])
        for stop in range(len(words) + 1)
        for start in range(stop)
    ]
    min_distance = min(distance(phrase, ngram) for ngram in ngrams)
    assume(min_distance <= 4)
    matches = NoticeScanner([Notice("gpl", phrase, 3)]).scan(" ".join(words))["notices"]
    assert [match[5] for match in matches] == [min_distance] * (min_distance <= 3)


def test_scan_preserves_edge_case_rows(odd_docs, no_docs):
    scanned_df = scan_licenses(odd_docs)
    assert scanned_df.columns == odd_docs.columns
    expected = [(len(split_words(text)), []) for _, text, *_ in EDGE_CASE_DOCUMENTS]
    assert [(row.n_words, row.notices) for row in scanned_df.collect()] == expected
    assert scan_licenses(no_docs).collect() == []


def test_query_counts_all_exact_matches(spark, medium_data, tmp_path):
    texts = [
        row.text
        for row in queries.read_table(spark, medium_data, "documents").collect()
    ]
    texts += [
        None,
        "MIT licence, mit-license MIT\tLICENSE",
        "mit\u00a0license",
        "é apache license" * 3000,
    ]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))

    for row in queries.license_labels(spark, str(tmp_path)).collect():
        words = split_words(texts[row.doc_id])
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for size in (2, 3)
            for n in range(len(words) - size + 1)
        )
        matches = {
            position: BASE_PHRASE_LABELS[ngram]
            for position, ngram in ngrams
            if ngram in BASE_PHRASE_LABELS
        }
        labels = sorted(set(matches.values()))
        assert row[1:5] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
        assert row.score == 1 if matches else (row.score > 0.8) == bool(row.labels)
