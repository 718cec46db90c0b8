"""Data skew tests: a row duplicated across all partitions, ID included, must not be shuffled to a single task."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import to_multiset
from tillhouse.llm import quality_rules
from tillhouse.llm.mixing import mix_sources, compute_sampling_rates
from tillhouse.llm.token_shards import read_token_shards, write_token_shards
from tillhouse.llm.url_filter import BLOCK, classify_urls, build_rule_table

NUM_ROWS = 3200


@pytest.fixture
def repeated(spark, configure) -> DataFrame:
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exprs = (
        "7L AS doc_id",
        "7L AS page_id",
        "'a text' AS text",
        "'a' AS source",
        "'http://example.net/a' AS url",
    )
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(*exprs)


def max_partition_share(df: DataFrame, partition_col) -> float:
    sizes = to_multiset(df.select(partition_col))
    return max(sizes.values()) / sizes.total()


def test_mixing_distributes_duplicates_across_partitions(repeated):
    mixed_df = mix_sources(
        repeated, compute_sampling_rates(repeated, epochs=5)
    ).withColumn("task", spark_partition_id())
    assert set(to_multiset(mixed_df.select("copy")).values()) == {NUM_ROWS}
    assert max_partition_share(mixed_df.filter("copy = 0"), "task") < 0.35


def test_url_filter_distributes_duplicates_across_partitions(spark, repeated):
    classified_df = classify_urls(
        repeated, build_rule_table(spark, [(BLOCK, "net", "/")])
    )
    assert to_multiset(classified_df.select("page_id", "verdict")) == {
        (7, BLOCK): NUM_ROWS
    }
    assert max_partition_share(classified_df, spark_partition_id()) < 0.35


def test_token_shards_distribute_duplicates_with_contiguous_offsets(
    spark, repeated, vocabulary, tokenize, tmp_path
):
    write_token_shards(repeated, str(tmp_path), vocabulary, end_id=0)
    length = len(tokenize("a text")) + 1
    offsets = sorted(
        row.start for row in read_token_shards(spark, str(tmp_path)).collect()
    )
    assert offsets == list(range(0, NUM_ROWS * length, length))
    assert (
        max_partition_share(spark.read.parquet(str(tmp_path / "documents")), "shard")
        < 0.35
    )


def test_quality_rule_profiling_uses_requested_sample_size(repeated, monkeypatch):
    sizes = []
    monkeypatch.setattr(
        quality_rules,
        "try_rules",
        lambda sample, rules: sizes.append(sample.count()) or [],
    )
    assert to_multiset(
        quality_rules.evaluate_quality(repeated, sample_rows=100).select("kept")
    ) == {(False,): NUM_ROWS}
    assert sizes == [pytest.approx(100, abs=40)]
