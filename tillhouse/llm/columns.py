"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract,
    spark_partition_id,
    struct,
    translate,
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def sanitize_text(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def url_host(url: str | Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) and lowercase A-Z; empty if missing."""
    host = regexp_extract(sanitize_text(url), _URL_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if missing."""
    return regexp_extract(sanitize_text(url), _URL_PATTERN, 2)


def input_partition_id() -> Column:
    """Return the row's input partition ID, which is stable across task retries.

    Use it to salt a shuffle key: it spreads heavily duplicated rows, which a salt based on their values cannot do.
    """
    return spark_partition_id().alias("split")


def alias_passthrough_columns(df: DataFrame) -> list[Column]:
    """Alias all columns to positional names to avoid collisions with an operator's own columns."""
    quoted_names = (f"`{name.replace('`', '``')}`" for name in df.columns)
    return [col(name).alias(f"carried_{i}") for i, name in enumerate(quoted_names)]


def restore_passthrough_columns(
    df: DataFrame, original_df: DataFrame, **new_columns: Column
) -> DataFrame:
    """Select the passthrough columns under their names in `original_df`, adding or overwriting `new_columns`."""
    columns = {
        name.lower(): col(f"carried_{i}").alias(name)
        for i, name in enumerate(original_df.columns)
    }
    return df.select(
        *(
            columns | {name: column.alias(name) for name, column in new_columns.items()}
        ).values()
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that they are evaluated once per row.

    Catalyst inlines an ordinary column's expression into every filter and lambda that references it.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values))) if columns else df
