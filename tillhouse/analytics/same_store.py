"""Year-over-year same-store sales growth, adjusted for openings, closures and store ID changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_distinct, least, when

from tillhouse.analytics.successions import store_successions
from tillhouse.functions.calendar import (
    WEEKS_PER_QUARTER,
    WEEKS_PER_YEAR,
    bucket_number,
    is_in_calendar,
)
from tillhouse.functions.measures import is_known, money_sum, safe_divide, total_sales
from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize

# Minimum active weeks a site needs in a quarter, in both years, to be comparable.
MIN_WEEKS = 12


def same_store_sales(lines: DataFrame) -> DataFrame:
    """Compute each site's quarterly sales in both years, its growth, and overall growth across comparable sites.

    A site identifies a store across ID changes, as resolved by `store_successions`.
    """
    weekly = (
        lines.filter(is_in_calendar() & is_known("store"))
        .groupBy("store", "week")
        .agg(total_sales())
    )
    weekly_with_site = lookup(
        weekly, materialize(store_successions(lines).select("store", "site")), ["store"]
    )

    def when_in_year(year: int, column: str) -> Column:
        return when(bucket_number("week", WEEKS_PER_YEAR) == year, col(column))

    quarter = bucket_number((col("week") - 1) % WEEKS_PER_YEAR + 1, WEEKS_PER_QUARTER)
    prior_sales = col("sales_year_1")
    current_sales = col("sales_year_2")
    site_quarters = materialize(
        weekly_with_site.groupBy(
            coalesce("site", "store").alias("site"), quarter.alias("quarter_no")
        )
        .agg(
            *(
                count_distinct(when_in_year(year, "week")).alias(f"weeks_year_{year}")
                for year in (1, 2)
            ),
            *(
                money_sum(when_in_year(year, "dollar_sales")).alias(
                    f"sales_year_{year}"
                )
                for year in (1, 2)
            ),
        )
        .withColumn(
            "comparable",
            (least("weeks_year_1", "weeks_year_2") >= MIN_WEEKS) & (prior_sales > 0),
        )
        .withColumn(
            "growth",
            when(
                col("comparable"), safe_divide(current_sales - prior_sales, prior_sales)
            ),
        )
    )
    chain_growth = safe_divide(
        F.sum(current_sales - prior_sales), F.sum(prior_sales)
    ).alias("chain_growth")
    # Safe to broadcast: one row per quarter, so at most four rows.
    chain_quarters = broadcast(
        site_quarters.filter("comparable").groupBy("quarter_no").agg(chain_growth)
    )
    return site_quarters.join(chain_quarters, "quarter_no", "left").select(
        *site_quarters.columns, "chain_growth"
    )
