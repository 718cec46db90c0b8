"""Bronze-to-silver transformations for transaction lines: parse, impute, validate and deduplicate."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tillhouse.functions.parsing import (
    hhmm_to_timestamp,
    is_valid_id,
    parse_amount,
    parse_hhmm,
    read_day,
    read_id,
    upc_text,
)
from tillhouse.operators.groups import apply_per_group
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sieve import bloom_prefilter
from tillhouse.schemas import (
    AMOUNT,
    CHECKOUT_ORDER,
    GEOGRAPHIES,
    INT,
    LINE_KEY,
    LONG,
    TILL_LINE,
    UNKNOWN_ID,
)
from tillhouse.storage.scratch import materialize

_CENT = Decimal("0.01")
_ID_COLUMNS = ["household", "store", "basket"]


@dataclass(frozen=True)
class ImputationMeans:
    """Means used to impute null amounts and unit counts. None disables imputation for that column."""

    dollar_sales: Decimal | None = None
    units: int | None = None

    @staticmethod
    def totals(weight: Column | int = 1) -> list[Column]:
        """Return the sum and count aggregates for the means, counting each raw line `weight` times.

        The totals are additive across batches. Sums are cast to strings to preserve precision in JSON.
        """
        measures = {"amount": _column_parsers()["dollar_sales"], "units": col("units")}
        return [
            *(
                F.sum(value * weight).cast("string").alias(f"{name}_sum")
                for name, value in measures.items()
            ),
            *(
                F.sum(when(value.isNotNull(), weight)).alias(f"{name}_count")
                for name, value in measures.items()
            ),
        ]

    @classmethod
    def from_totals(cls, partial_totals: Iterable[Mapping]) -> ImputationMeans:
        """Combine partial `totals` into means, rounding dollars half up to the cent and truncating units."""
        partial_totals = list(partial_totals)

        def mean(name: str) -> Decimal | None:
            count = sum(totals[f"{name}_count"] or 0 for totals in partial_totals)
            return (
                sum(Decimal(totals[f"{name}_sum"] or 0) for totals in partial_totals)
                / count
                if count
                else None
            )

        amount, units = mean("amount"), mean("units")
        return cls(
            None if amount is None else amount.quantize(_CENT, ROUND_HALF_UP),
            None if units is None else int(units),
        )

    @classmethod
    def of(cls, raw: DataFrame) -> ImputationMeans:
        """Compute the means over all parseable values in `raw`, including duplicate and rejected lines."""
        # Prices repeat, so pre-aggregating on the raw strings leaves far fewer values to parse.
        value_counts = raw.groupBy("dollar_sales", "units").count()
        return cls.from_totals(value_counts.agg(*cls.totals(col("count"))).collect())


NO_MEANS = ImputationMeans()


@cache
def _column_parsers() -> dict[str, Column]:
    return {
        **{name: read_id(name) for name in ("upc", *_ID_COLUMNS)},
        "dollar_sales": parse_amount(),
        "time_of_transaction": parse_hhmm(),
        "day": read_day(),
        "coupon": col("coupon").cast(INT),
    }


@cache
def _silver_conversions() -> dict[str, Column]:
    return {
        "upc": upc_text(col("upc")),
        "time_of_transaction": hhmm_to_timestamp(col("time_of_transaction")),
    }


def parse_values(raw: DataFrame) -> DataFrame:
    """Parse numeric string columns, returning null for unparseable values. Other columns pass through.

    `upc` and the transaction time stay numeric here because numbers are cheaper to compare and shuffle.
    """
    return raw.withColumns(_column_parsers())


def fill_missing(parsed_df: DataFrame, means: ImputationMeans) -> DataFrame:
    """Impute null measures with `means`, and fill null household, store and basket IDs with `UNKNOWN_ID`."""
    return parsed_df.fillna(UNKNOWN_ID, _ID_COLUMNS).withColumns(
        {
            "dollar_sales": coalesce(
                "dollar_sales", lit(means.dollar_sales).cast(AMOUNT)
            ),
            "units": coalesce("units", lit(means.units)),
        }
    )


def line_checks(raw: bool = False) -> dict[str, Column]:
    """Return ordered, named validation rules for parsed (or `raw`) lines. Rules never evaluate to null."""
    return {
        "upc": is_valid_id("upc") if raw else isnotnull("upc"),
        "coupon": isnotnull("coupon"),
        "geography": isnotnull("geography") & col("geography").isin(*GEOGRAPHIES),
    }


@cache
def is_accepted(raw: bool = False) -> Column:
    """Return a predicate that is true when a parsed (or `raw`) line passes every validation rule."""
    return reduce(and_, line_checks(raw).values())


def _valid_values(raw: DataFrame, means: ImputationMeans) -> DataFrame:
    # Validation has already matched the UPC against its pattern, so a plain cast is enough.
    parsed_df = raw.filter(is_accepted(raw=True)).withColumns(
        _column_parsers() | {"upc": col("upc").try_cast(LONG)}
    )
    return fill_missing(parsed_df, means)


def filter_valid_lines(raw: DataFrame, means: ImputationMeans = NO_MEANS) -> DataFrame:
    """Return the valid rows of `raw` cast to silver types, keeping duplicates and extra columns.

    This avoids a shuffle, so it suits jobs that only check whether a purchase occurred.
    """
    return _valid_values(raw, means).withColumns(_silver_conversions())


def clean_transactions(
    raw: DataFrame, means: ImputationMeans | None = None
) -> DataFrame:
    """Validate, parse, impute and deduplicate `raw`, which may be a stream if `means` is given.

    If `means` is omitted, it is computed from `raw` first. Rows are colocated by store, which keeps
    this shuffle and downstream ones small. For a very large store, each task instead deduplicates its rows
    before the shuffle, so even a heavily duplicated line does not cause skew.
    """
    valid_df = _valid_values(
        raw.select(TILL_LINE.names), means or ImputationMeans.of(raw)
    )
    return apply_per_group(
        valid_df, ["store"], lambda df: df.dropDuplicates()
    ).withColumns(_silver_conversions())


def sort_by_checkout(lines: DataFrame) -> DataFrame:
    """Sort each partition in checkout order to improve compression in files and downstream shuffles."""
    return lines.sortWithinPartitions(*CHECKOUT_ORDER)


def clean_imputed_lines(raw: DataFrame, means: ImputationMeans) -> DataFrame:
    """Return the subset of `clean_transactions` that depends on `means`: all lines for keys with an imputed value."""
    # Struct equality is null-safe, which is needed for join keys with a null day or time.
    valid_df = _valid_values(raw.select(TILL_LINE.names), NO_MEANS).withColumn(
        "_key", struct(*LINE_KEY)
    )
    keys = materialize(
        valid_df.filter(isnull("dollar_sales") | isnull("units"))
        .select("_key")
        .distinct()
    )
    matched_df = lookup(
        bloom_prefilter(valid_df, keys, ["_key"]), keys, ["_key"], "left_semi"
    ).select(TILL_LINE.names)
    return (
        fill_missing(matched_df, means)
        .dropDuplicates()
        .withColumns(_silver_conversions())
    )


def rejected_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation, unchanged, with the first failed rule as `reason`."""
    failures = (
        when(~is_valid, name) for name, is_valid in line_checks(raw=True).items()
    )
    return raw_lines.withColumn("reason", coalesce(*failures)).filter(
        isnotnull("reason")
    )
