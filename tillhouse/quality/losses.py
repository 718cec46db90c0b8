"""Count and reconcile the rows dropped between the source and the fact table."""

import json
from collections.abc import Mapping
from itertools import accumulate, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.bronze.watermarks import saved_marks
from tillhouse.functions.measures import money_sum, zero_if_null
from tillhouse.functions.parsing import read_day
from tillhouse.operators.groups import apply_per_group
from tillhouse.schemas import LONG, TILL_LINE
from tillhouse.silver.promotions import (
    promotion_checks,
    parse_promotion_values,
    deduplicate_promotions,
)
from tillhouse.silver.transactions import (
    ImputationMeans,
    fill_missing,
    is_accepted,
    line_checks,
    parse_values,
)
from tillhouse.sources.source import Source


def _cumulative_pass_counts(checks: Mapping[str, Column]) -> dict[str, Column]:
    """Build an aggregate per check that counts the rows passing it and all preceding checks."""
    return dict(zip(checks, map(count_if, accumulate(checks.values(), and_))))


def _build_funnel(
    source_name: str,
    df: DataFrame,
    raw_count: Column,
    step_counts: Mapping[str, Column],
) -> DataFrame:
    """Build one row per cleaning step from aggregates that count the raw rows and the rows left after each step."""
    counts = {"raw_rows": raw_count, **step_counts}
    steps = (
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step_name"),
            col(previous_step).alias("rows_in"),
            col(step).alias("rows_out"),
            (col(previous_step) - col(step)).alias("rows_removed"),
        )
        for step_no, (previous_step, step) in enumerate(pairwise(counts), start=1)
    )
    counts_df = df.agg(
        *(zero_if_null(count).alias(name) for name, count in counts.items())
    )
    return counts_df.select(
        lit(source_name).alias("source_name"), inline(array(*steps))
    )


def _count_line_duplicates(raw: DataFrame, means: ImputationMeans) -> DataFrame:
    """Count the raw `copies` of each distinct parsed and imputed line, and how many had a non-null sales amount."""
    parsed = parse_values(raw).withColumn("has_amount", isnotnull("dollar_sales"))
    counts = F.count("*").alias("copies"), count_if("has_amount").alias(
        "copies_with_amount"
    )
    return apply_per_group(
        fill_missing(parsed, means),
        ["store"],
        lambda lines: lines.groupBy(TILL_LINE.names).agg(*counts),
    )


def transaction_steps(
    raw: DataFrame, means: ImputationMeans | None = None
) -> DataFrame:
    """Count the transaction lines removed by each cleaning step. If omitted, `means` is computed from `raw` first."""
    lines = _count_line_duplicates(raw, means or ImputationMeans.of(raw))
    return _build_funnel(
        "transactions",
        lines,
        F.sum("copies"),
        {"duplicates": F.count("*"), **_cumulative_pass_counts(line_checks())},
    )


def product_steps(raw: DataFrame) -> DataFrame:
    """Count the product rows removed by each cleaning step."""
    has_upc = col("upc") >= 0
    step_counts = {
        "upc": count_if(has_upc),
        "duplicates": count_distinct(when(has_upc, col("upc"))),
    }
    return _build_funnel("products", raw, F.count("*"), step_counts)


def promotion_steps(raw: DataFrame) -> DataFrame:
    """Count the promotion rows removed by each cleaning step."""
    step_counts = {
        "duplicates": F.count("*"),
        **_cumulative_pass_counts(promotion_checks()),
    }
    return _build_funnel(
        "promotions",
        deduplicate_promotions(parse_promotion_values(raw)),
        raw.agg(F.count("*")).scalar(),
        step_counts,
    )


def cleaning_steps(source: Source) -> DataFrame:
    """Count the rows each cleaning step removes from each table, in one pass per table."""
    steps = transaction_steps(source.transactions()).union(
        product_steps(source.products())
    )
    return steps.union(promotion_steps(source.promotions()))


def reconcile(raw_lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile weekly raw row counts and sales against the rejected, duplicate and fact rows.

    `fact` is the stored fact table, including its lookup values. Nothing was lost or double-counted if, in every week,
    raw_rows = rejected_rows + duplicate_rows + fact_rows, and
    raw_sales + filled_sales = rejected_sales + duplicate_sales + fact_sales.
    """
    copies = col("copies")
    copies_with_amount = col("copies_with_amount")
    is_valid = is_accepted()

    def sum_rows(count: Column) -> Column:
        return zero_if_null(F.sum(count))

    def sum_sales(count: Column) -> Column:
        return money_sum(col("dollar_sales") * count)

    fact_lines = fact.select("week", "dollar_sales", lit(1).alias("in_fact"))
    return (
        _count_line_duplicates(raw_lines, ImputationMeans.of(raw_lines))
        .unionByName(fact_lines, allowMissingColumns=True)
        .groupBy("week")
        .agg(
            sum_rows(copies).alias("raw_rows"),
            sum_sales(copies_with_amount).alias("raw_sales"),
            sum_rows(when(~is_valid, copies)).alias("rejected_rows"),
            sum_sales(when(~is_valid, copies_with_amount)).alias("rejected_sales"),
            sum_sales(when(is_valid, copies - copies_with_amount)).alias(
                "filled_sales"
            ),
            sum_rows(when(is_valid, copies - 1)).alias("duplicate_rows"),
            sum_sales(when(is_valid, copies - 1)).alias("duplicate_sales"),
            sum_rows(col("in_fact")).alias("fact_rows"),
            sum_sales(col("in_fact")).alias("fact_sales"),
        )
    )


def late_rows(source: Source, watermark_docs: DataFrame) -> DataFrame:
    """Count each load's rows at or below the watermark active at load time, which a strict incremental extract skips."""
    history = saved_marks(watermark_docs)

    def count_late_rows(
        source_name: str, raw: DataFrame, event_time: Column, watermark_name: str
    ) -> DataFrame:
        # The history is sorted newest first, so the first watermark saved before a load is the active one.
        watermarks = json.dumps(
            [
                {"stamp": stamp, "mark": getattr(values, watermark_name)}
                for stamp, values in history
            ]
        )
        watermarks = from_json(
            lit(watermarks), "array<struct<stamp: string, mark: int>>"
        )
        active_watermark = get(
            F.filter(watermarks, lambda entry: entry["stamp"] < col("load_stamp")), 0
        )
        lag = col("mark").cast(LONG) - event_time
        count = col("count")
        return (
            raw.groupBy(raw.columns)
            .count()
            .withColumn("mark", zero_if_null(active_watermark["mark"]))
            .groupBy(lit(source_name).alias("source_name"), "load_stamp", "mark")
            .agg(
                F.sum(count).alias("row_count"),
                zero_if_null(F.sum(when(lag >= 0, count))).alias("late_rows"),
                zero_if_null(F.sum(when(lag.isNull(), count))).alias("undated_rows"),
                F.max(when(lag >= 0, lag)).alias("max_lag"),
            )
        )

    lines = count_late_rows(
        "transactions",
        source.transactions().select("load_stamp", "day"),
        read_day(),
        "last_day",
    )
    promotions = count_late_rows(
        "promotions",
        source.promotions().select("load_stamp", "week"),
        col("week"),
        "last_week",
    )
    return lines.unionByName(promotions)
