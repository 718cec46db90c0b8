"""Queries that run each corpus operator on a full table. Each takes a SparkSession and the data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    to_json,
)

from tillhouse.llm import (
    html_templates,
    language_id,
    license_scan,
    mixing,
    packing,
    quality_rules,
    simhash,
    top_k,
)
from tillhouse.llm.token_shards import read_token_shards, write_token_shards
from tillhouse.llm.tokenizing import TOKEN_DTYPE
from tillhouse.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from tillhouse.storage.scratch import scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
SHARD_END_ID = 0
SEQUENCE_END_ID = 2
SEQUENCE_LENGTH = 1024
BASE_PHRASES = ("mit license", "apache license", "general public license")
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def vocabulary_path() -> str:
    """Return the URI of the tokenizer file in the local directory set by the TOKENIZER_DIR environment variable."""
    return "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = html_templates.extract_main_text(
        pages, html_templates.infer_templates(pages)
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document. The base columns cover only exact matches of `BASE_PHRASES`."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    notices = col("notices")
    base_notices = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["similarity"]), lit(0.0)).alias("score"),
        to_json(notices).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's offset, token count and checksum."""
    shard_dir = scratch_folder(spark, "tokens").uri
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        vocabulary_path(),
        SHARD_END_ID,
    )
    n_tokens = (length("ids") / TOKEN_DTYPE.itemsize).cast("long")
    tokens_df = read_token_shards(spark, shard_dir)
    return tokens_df.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches for every 50th embedding, with all vectors quantized to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 256).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked `held_out` are excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = language_id.train_language_model(docs.filter(~col("held_out")))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by the crawl rules, and report the matching rule."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch in which each source's share is proportional to the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures, whether it is too short or repetitive, and whether it passes all rules."""
    evaluated_df = quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents"), report=BASE_MEASURES
    )
    base_failed = quality_rules.RULES["too_short"](evaluated_df) | quality_rules.RULES[
        "repeated_passages"
    ](evaluated_df)
    return evaluated_df.select(
        "doc_id", *BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        docs, vocabulary_path(), SEQUENCE_END_ID, SEQUENCE_LENGTH
    )
    return packing.assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )
