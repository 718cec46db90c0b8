"""Column profiling: null counts, UPC lengths and value frequencies."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillhouse.functions.measures import zero_if_null, safe_divide
from tillhouse.functions.parsing import UPC_LENGTH, read_id
from tillhouse.silver.frames import SilverFrames
from tillhouse.sources.source import Source


def _raw_tables(source: Source) -> dict[str, DataFrame]:
    return {
        "transactions": source.transactions(),
        "products": source.products(),
        "promotions": source.promotions(),
    }


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and nulls in every column of every table, in one pass per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            struct(
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
            )
            for column in df.columns
        )
        stats_df = df.agg(array(*column_stats).alias("columns"))
        return stats_df.select(lit(name).alias("table_name"), inline("columns"))

    return reduce(
        DataFrame.unionByName, (profile_table(name, df) for name, df in tables.items())
    )


def nulls_before_and_after(source: Source, silver: SilverFrames) -> DataFrame:
    """Return `null_counts` for the three raw tables and their cleaned counterparts."""
    raw_tables = _raw_tables(source)
    before_cleaning = {
        f"raw_{name}": df.drop("load_stamp") for name, df in raw_tables.items()
    }
    return null_counts(
        before_cleaning | {f"silver_{name}": df for name, df in zip(raw_tables, silver)}
    )


def upc_lengths(source: Source) -> DataFrame:
    """Profile the unparsed UPCs in each raw table by length, including counts of non-numeric values."""
    upc = col("upc").cast("string")
    upc_dfs = (
        raw.select(lit(name).alias("source_name"), upc)
        for name, raw in _raw_tables(source).items()
    )
    return (
        reduce(DataFrame.unionByName, upc_dfs)
        .groupBy("source_name", "upc")
        .count()
        .groupBy("source_name", length("upc").alias("upc_length"))
        .agg(
            F.sum("count").alias("row_count"),
            count("upc").alias("distinct_codes"),
            zero_if_null(F.sum(when(read_id("upc").isNull(), col("count")))).alias(
                "non_numeric_rows"
            ),
        )
        .withColumn("wrong_length", ~col("upc_length").eqNullSafe(UPC_LENGTH))
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and share of rows for each distinct value in the given string columns."""
    counts = (
        df.unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
    )
    total_rows = counts.agg(F.sum("row_count") / len(columns)).scalar()
    return counts.withColumn("row_share", safe_divide("row_count", total_rows))


def standardized_values(products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return `value_frequencies` for the standardized columns, to expose spelling variants that cleaning missed."""
    product_frequencies = value_frequencies(
        products, ["commodity", "product_size_standardized"]
    )
    return product_frequencies.unionByName(
        value_frequencies(promotions, ["feature_desc", "display_desc"])
    )
