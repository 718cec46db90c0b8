"""Strict parsing of the CSV files that some tills deliver.

Spark's CSV reader tolerates unescaped quotes, which could let a misaligned amount into bronze.
This parser marks any line that does not fully match the format as malformed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from tillhouse.schemas import FLAG, INT, TEXT, TILL_LINE

HEADER = ",".join(TILL_LINE.names)
OK = "ok"
MALFORMED = "malformed"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_FIELD_PATTERN_BY_TYPE = {
    TEXT: _ANY_FIELD_PATTERN,
    INT: '(?:"[0-9]{0,9}"|[0-9]{0,9})',
    FLAG: '(?:"[01]?"|[01]?)',
}
_RECORD_PATTERN = (
    r"\A"
    + ",".join(_FIELD_PATTERN_BY_TYPE[field.dataType] for field in TILL_LINE)
    + r"\z"
)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the files under `path` as `line_id`, `file_name` and `line_text`."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Add `status` and the eleven `TILL_LINE` columns to each line, skipping empty lines and headers.

    All `TILL_LINE` columns are null for malformed lines.
    """
    text = col("line_text")
    fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_ANY_FIELD_PATTERN}),"))
    split_df = lines.filter(~text.isin("", HEADER)).withColumn(
        "_fields", when(text.rlike(_RECORD_PATTERN), fields)
    )
    return split_df.select(
        *lines.columns,
        when(text.rlike(_RECORD_PATTERN), OK).otherwise(MALFORMED).alias("status"),
        *(
            _unquote(col("_fields")[i]).cast(field.dataType).alias(field.name)
            for i, field in enumerate(TILL_LINE)
        ),
    )
