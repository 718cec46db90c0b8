"""Weekly unit demand forecasts by store and commodity.

A forecast is a series' level times its commodity's seasonal index. Store-level data is too noisy to
estimate seasonality, so the index is fitted across the whole chain. The level is an exponentially weighted
mean of the deseasonalized series; its half-life is selected by backtesting on the last observed weeks.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
)

from tillhouse.functions.calendar import FIRST_WEEK, LAST_WEEK, WEEKS_PER_YEAR
from tillhouse.functions.measures import (
    is_known,
    zero_if_null,
    safe_divide,
    units_or_zero,
)
from tillhouse.schemas import COMMODITIES, UNKNOWN
from tillhouse.silver.products import with_product_attributes
from tillhouse.storage.scratch import materialize

HORIZON_WEEKS = 8
# Candidate half-lives for the backtest, in weeks.
HALF_LIVES = (2, 4, 8, 16, 32)
# Number of weeks on either side used to smooth the seasonal index.
SEASON_RADIUS = 4


def weekly_series(lines: DataFrame, products: DataFrame, last_week: int) -> DataFrame:
    """Return one row per store and commodity, with `first_week` and a `units` map keyed by week up to `last_week`."""
    filtered_lines = lines.filter(
        is_known("store") & col("week").between(FIRST_WEEK, last_week)
    )
    units_by_week = map_from_entries(collect_list(struct("week", "units")))
    return (
        with_product_attributes(
            filtered_lines.select("store", "upc", "week", "units"),
            products,
            "commodity",
        )
        .groupBy("store", "commodity", "week")
        .agg(units_or_zero())
        .groupBy("store", "commodity")
        .agg(F.min("week").alias("first_week"), units_by_week.alias("units"))
    )


def seasonal_index(weekly_units: np.ndarray) -> np.ndarray:
    """Return smoothed units relative to the mean for each week of the year, or 1 where there is no data."""
    week_offsets = (
        np.arange(WEEKS_PER_YEAR)[:, None] - np.arange(len(weekly_units))
    ) % WEEKS_PER_YEAR
    in_window = np.minimum(week_offsets, WEEKS_PER_YEAR - week_offsets) <= SEASON_RADIUS
    units = weekly_units.clip(min=0)
    observed = in_window @ units
    expected = in_window.sum(axis=1) * units.sum() / max(len(units), 1)
    return np.divide(
        observed, expected, out=np.ones(WEEKS_PER_YEAR), where=observed > 0
    )


class _Forecaster:
    """Builds forecast expressions over `weekly_series` rows, using only the weeks up to `origin`."""

    def __init__(self, chain_units: dict[tuple[str, int], int], origin: int):
        self.origin = origin
        weeks = range(FIRST_WEEK, origin + 1)
        seasonal_indices = {
            commodity: seasonal_index(
                np.array([chain_units.get((commodity, week), 0) for week in weeks])
            )
            for commodity in (*COMMODITIES, UNKNOWN)
        }
        self._seasons = from_json(
            lit(json.dumps(seasonal_indices, default=list)), "map<string,array<double>>"
        )

    def season(self, week: Column) -> Column:
        """Return the seasonal index of the row's commodity in `week`."""
        return self._seasons[col("commodity")][
            pmod(week - FIRST_WEEK, lit(WEEKS_PER_YEAR))
        ]

    def level(self, half_life: int) -> Column:
        """Return the row's deseasonalized weekly units. Weeks before its first sale are excluded, not zero-filled."""
        weeks = sequence("first_week", lit(self.origin))

        def weighted_sum(value_fn) -> Column:
            return aggregate(
                weeks,
                lit(0.0),
                lambda acc, week: acc * 0.5 ** (1 / half_life) + value_fn(week),
            )

        return greatest(
            safe_divide(weighted_sum(_units_in_week), weighted_sum(self.season)),
            lit(0.0),
        )


def _units_in_week(week: Column) -> Column:
    return zero_if_null(try_element_at("units", week))


def _select_half_life(series: DataFrame, forecaster: _Forecaster, horizon: int) -> int:
    """Return the half-life with the lowest absolute error over the `horizon` weeks after the forecaster's origin."""
    week = col("week")
    backtest_df = (
        series.filter(col("first_week") <= forecaster.origin)
        .withColumn("levels", array(*map(forecaster.level, HALF_LIVES)))
        .withColumn(
            "week",
            explode(
                sequence(lit(forecaster.origin + 1), lit(forecaster.origin + horizon))
            ),
        )
    )
    abs_errors = (
        F.abs(col("levels")[i] * forecaster.season(week) - _units_in_week(week))
        for i in range(len(HALF_LIVES))
    )
    total_errors = backtest_df.agg(
        *(zero_if_null(F.sum(error)) for error in abs_errors)
    ).first()
    return min(zip(total_errors, HALF_LIVES))[1]


def forecast_demand(
    lines: DataFrame,
    products: DataFrame,
    origin: int = LAST_WEEK - HORIZON_WEEKS,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Return forecast and actual units for the `horizon` weeks after `origin`, for each series that started by then."""
    series = materialize(
        weekly_series(lines, products, origin + horizon).filter(
            col("first_week") <= origin
        )
    )
    # Safe to collect: one row per calendar week for each of five commodities.
    totals = (
        series.select("commodity", explode("units"))
        .groupBy("commodity", "key")
        .sum("value")
        .collect()
    )
    chain_units = {(commodity, week): units for commodity, week, units in totals}

    half_life = _select_half_life(
        series, _Forecaster(chain_units, origin - horizon), horizon
    )
    forecaster = _Forecaster(chain_units, origin)
    week = col("week")
    return (
        series.withColumn("level", forecaster.level(half_life))
        .withColumn("week", explode(sequence(lit(origin + 1), lit(origin + horizon))))
        .select(
            "store",
            "commodity",
            "week",
            _units_in_week(week).alias("actual_units"),
            (col("level") * forecaster.season(week)).alias("forecast_units"),
        )
    )
