"""Predict a commodity for products that have no valid one in the product table."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    right,
    split,
    when,
)

from tillhouse.schemas import TEXT, UNKNOWN
from tillhouse.storage.scratch import materialize

# Products whose UPC ends in one of these digits are held out for model evaluation.
TEST_SPLIT_DIGITS = ("0", "5")

# Feature hashing keeps the model size independent of the vocabulary size. Smoothing applies to
# every hash bucket, including empty ones, so it must be small.
HASH_BUCKETS = 2**16
SMOOTHING = 0.05


def _feature_terms() -> Column:
    description_words = regexp_extract_all(
        lower("product_description"), lit(r"[\p{L}\p{N}]+"), 0
    )
    brand_words = split(lower("brand"), " ")
    attribute_terms = array(
        concat(lit("brand="), "brand"),
        concat(lit("size="), "product_size_standardized"),
    )
    # Most descriptions repeat the brand, so remove its words to avoid double counting.
    return concat(array_except(description_words, brand_words), attribute_terms)


def _split_name() -> Column:
    is_holdout = right("upc", lit(1)).isin(*TEST_SPLIT_DIGITS)
    return (
        when(col("commodity") == UNKNOWN, "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def classify_products(products: DataFrame) -> DataFrame:
    """Predict each product's commodity from its description, brand and size using naive Bayes."""
    output_cols = ["upc", "commodity", "split_name"]
    examples = materialize(
        products.withColumn("split_name", _split_name()).select(
            *output_cols, _feature_terms().alias("terms")
        )
    )
    train_df = examples.filter(col("split_name") == "train")
    if train_df.isEmpty():
        return examples.select(
            *output_cols, lit(None).cast(TEXT).alias("predicted_commodity")
        )

    label_indexer = StringIndexer(inputCol="commodity", outputCol="label").fit(train_df)
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_commodity",
            labels=label_indexer.labels,
        ),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(train_df))
    return model.transform(examples).select(*output_cols, "predicted_commodity")
