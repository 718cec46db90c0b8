"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
scratch directory, so losing an executor recomputes at most one stage's tasks.
All stages but the last preserve every column, including extra ones, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import language_id, mixing, packing, quality_rules, simhash
from tillhouse.llm.columns import alias_passthrough_columns, restore_passthrough_columns
from tillhouse.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_LENGTH,
    read_table,
    vocabulary_path,
)
from tillhouse.session import build_session
from tillhouse.storage.scratch import materialize, successive_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality_rules.drop_low_quality_documents(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on labelled documents and drop documents that clearly match no known language.

    Prediction uses only the text, so a document with a null `lang` can be retained. If no document is
    labelled, the model has no languages and every document is dropped.
    """
    return language_id.filter_identified_languages(
        docs, language_id.train_language_model(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep the original document ID, and null is treated as a separate source.
    """
    aliased_df = docs.select(
        *alias_passthrough_columns(docs), "doc_id", "source", "text"
    )
    return restore_passthrough_columns(
        mixing.mix_sources(aliased_df, mixing.compute_sampling_rates(docs)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return packed sequences with their token and document IDs."""
    return packing.pack_documents(
        docs, vocabulary_path(), SEQUENCE_END_ID, SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with successive_tables() as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline as a spark-submit job."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
