"""Small test documents and DataFrame helpers. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th er on an ing sh wh ly ed ble".split(),
    "de": "sch ung keit ü ß ach ein tz pf ö".split(),
    "fr": "eau é è oi ç que eux ment elle ê".split(),
}
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row words key draw rate copies copy first shuffle_key kept rejected_by n_words notices scan prediction score "
    "lang_pred fingerprint identity group host path template length serial rank offset sequence_id count _salt "
    "_bucket _place"
).split()


def prose(seed: int, words: int = 60, lang: str = "en") -> str:
    """Generate sentences of synthetic words from the syllables of `lang`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "", ",", ".\n"])
        for _ in range(words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, prose(1), "en", "a"),
    (1, prose(1), "en", "a"),
    (1, prose(2), "en", "a"),
    (2, None, "en", "a"),
    (3, "", None, None),
    (4, " \t\n", "de", "b"),
    (None, prose(3, lang="de"), "de", None),
    (5, prose(4, 40_000, "fr"), "fr", "b"),
    (6, "naïve 日本語 😀\u00a0\u2003 x <|endoftext|> it's  12,5\x00", None, "b"),
    (-7, prose(5), None, "a"),
    (None, None, None, None),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, padding missing trailing values with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus a map column with a dotted name."""
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("a.map"))


def to_multiset(df: DataFrame) -> Counter:
    """Collect `df` into a multiset of row tuples."""
    return Counter(map(tuple, df.collect()))
