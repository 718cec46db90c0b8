"""Gap-based sessionization of rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_session_start(
    df: DataFrame,
    key: Sequence[str],
    start_col: str,
    max_gap: int,
    name: str,
    end_col: str | None = None,
) -> DataFrame:
    """Add the column `name` with the first `start_col` value of the row's session. `start_col` must not be null.

    With `end_col`, each row represents the interval from `start_col` to `end_col`. All rows of a key go to one
    task, so pre-aggregate by position or interval to keep each key's size bounded by the calendar.
    """
    window = Window.partitionBy(*key).orderBy(start_col)
    previous_end = F.max(end_col or start_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(col(start_col) - previous_end <= max_gap, None).otherwise(
        col(start_col)
    )
    return df.withColumn(name, session_start).withColumn(name, F.max(name).over(window))
