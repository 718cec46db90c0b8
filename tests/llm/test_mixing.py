import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, table
from tillhouse.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates


def reference_poisson_quantile(mean: float, probability: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


@pytest.fixture
def skewed(spark):
    source = (
        when(col("id") < 8000, "hot").when(col("id") < 9500, "small").alias("source")
    )
    return spark.range(10_000).select(
        col("id").alias("doc_id"), lit("abc").alias("text"), source
    )


def test_poisson_quantile_matches_reference(spark):
    cases = [
        (mean, p)
        for mean in (1e-6, 0.3, 1.0, 7.5, 99.0, 150.0, 5000.0)
        for p in (1e-9, 0.2, 0.5, 0.97, 1 - 1e-7)
    ]
    actual_df = table(spark, cases, "mean double, p double").select(
        poisson_quantile(col("mean"), col("p"))
    )
    assert [row[0] for row in actual_df.collect()] == [
        reference_poisson_quantile(*case) for case in cases
    ]


def test_mixture_matches_weights_and_is_shuffled(skewed, no_broadcast):
    rates = compute_sampling_rates(skewed, {"hot": 1, None: 3, "absent": 5}, epochs=2)
    mixed = mix_sources(skewed, rates).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"hot": 5000, None: 15_000}, rel=0.04
    )
    assert sum(row.source == "hot" for row in mixed[:1000]) == pytest.approx(
        250, abs=50
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixed, mixed[1:])) < 60

    copy_histogram = Counter(
        Counter(row.doc_id for row in mixed if row.source == "hot").values()
    )
    for count in (1, 2):
        assert copy_histogram[count] == pytest.approx(
            8000 * math.exp(-0.625) * 0.625**count / count, rel=0.1
        )


def test_defaults_to_temperature_sampling_without_weights(skewed):
    shares = {row.source: row.share for row in compute_sampling_rates(skewed).collect()}
    assert shares["hot"] / shares[None] == pytest.approx(4) and sum(
        shares.values()
    ) == pytest.approx(1)
    assert [
        row.rate for row in compute_sampling_rates(skewed, temperature=1).collect()
    ] == pytest.approx([1, 1, 1])


def test_sampling_depends_on_seed_but_not_partitioning(skewed):
    rates = compute_sampling_rates(skewed)
    mixed = to_multiset(mix_sources(skewed, rates))
    assert (
        mixed
        == to_multiset(mix_sources(skewed.repartition(3), rates))
        != to_multiset(mix_sources(skewed, rates, seed=1))
    )


def test_high_sampling_rate_yields_contiguous_copy_indices(spark):
    docs = table(spark, [(1, "a", "en", "tiny")])
    indices = sorted(
        row["copy"]
        for row in mix_sources(
            docs, compute_sampling_rates(docs, epochs=3000)
        ).collect()
    )
    assert indices == list(range(len(indices))) and len(indices) == pytest.approx(
        3000, rel=0.08
    )


def test_upsampling_preserves_edge_case_rows(odd_docs, no_broadcast):
    mixed_df = mix_sources(
        odd_docs, compute_sampling_rates(odd_docs, temperature=1, epochs=20)
    )
    assert mixed_df.columns == odd_docs.columns
    row_counts = to_multiset(
        mixed_df.filter(col("rate") == "extra").select(
            "doc_id", "text", "lang", "source"
        )
    )
    assert (
        set(row_counts) == set(EDGE_CASE_DOCUMENTS)
        and row_counts[EDGE_CASE_DOCUMENTS[0]] % 2 == 0
    )


def test_empty_mixture_returns_no_rows_and_negative_weight_raises(no_docs, skewed):
    assert mix_sources(no_docs, compute_sampling_rates(no_docs)).collect() == []
    assert (
        mix_sources(skewed, compute_sampling_rates(skewed, {"absent": 1})).collect()
        == []
    )
    with pytest.raises(ValueError):
        compute_sampling_rates(skewed, {"hot": -1})
