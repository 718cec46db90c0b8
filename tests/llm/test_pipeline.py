from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import SYLLABLES, prose, table
from tillhouse.storage.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, tokenize):
    clean_docs = [
        (n, prose(n, 400, lang), lang, f"source {n % 2}")
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    # Synthetic documents, each of which should be dropped by a specific stage.
    low_quality_doc = (100, "buy ### " * 40, "en", "source 0")
    unknown_lang_doc = (
        101,
        " ".join(f"слово{chr(0x430 + n)}" for n in range(30)),
        None,
        "source 0",
    )
    duplicates = [
        (102, clean_docs[0][1], "en", "source 1"),
        (103, clean_docs[1][1] + " ach", "de", "source 1"),
    ]

    docs = table(spark, [*clean_docs, low_quality_doc, unknown_lang_doc, *duplicates])
    results = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    quality_ids, lang_ids, deduped_ids, mixed_ids = (
        Counter(row.doc_id for row in rows) for rows in results[:4]
    )

    assert deduped_ids == Counter(range(60))
    assert (quality_ids - lang_ids, lang_ids - deduped_ids) == (
        {101: 1},
        {102: 1, 103: 1},
    ) and 100 not in quality_ids
    assert set(mixed_ids) < set(deduped_ids) and max(mixed_ids.values()) > 1
    token_counts = Counter()
    for sequence in results[4]:
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            token_counts[doc_id] += length
    assert token_counts == {
        doc_id: count * (len(tokenize(clean_docs[doc_id][1])) + 1)
        for doc_id, count in mixed_ids.items()
    }


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_and_empty_input(spark, odd_docs, no_docs, name, stage):
    result = materialize(stage(spark, odd_docs, ""))
    assert result.count() > 0
    assert result.dtypes == odd_docs.dtypes or name == STAGES[-1][0]
    assert stage(spark, no_docs, "").collect() == []


def test_pipeline_packs_sample_into_nearly_full_sequences(spark, small_data):
    sequences = run(spark, small_data).collect()
    assert all(len(row.ids) == 4 * row.n_tokens <= 4096 for row in sequences)
    assert sum(row.n_tokens for row in sequences) > 0.95 * 1024 * len(sequences) > 0
