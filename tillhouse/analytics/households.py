"""Household analytics: penetration, RFM scores, cohort retention and panel sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.functions.calendar import (
    LAST_WEEK,
    WEEKS_PER_QUARTER,
    WEEKS_PER_YEAR,
    is_in_calendar,
    period_of_day,
)
from tillhouse.functions.measures import (
    is_dated_household_line,
    is_known,
    safe_divide,
    total_sales,
)
from tillhouse.operators.ordered import running_total
from tillhouse.schemas import LONG
from tillhouse.silver.products import with_product_attributes
from tillhouse.storage.scratch import materialize

RFM_BUCKETS = 5
PANEL_FRACTION = 0.05
PANEL_SEED = 20240101


def penetration(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the share of all households that bought each brand and each commodity (null brand)."""
    household_lines = lines.filter(is_known("household")).select(
        "household", "upc", "dollar_sales"
    )
    totals = materialize(
        with_product_attributes(household_lines, products, "commodity", "brand")
        .groupingSets([["commodity", "brand"], ["commodity"], []], "commodity", "brand")
        .agg(count_distinct("household").alias("buyers"), total_sales())
    )
    total_households = totals.filter(isnull("commodity")).select("buyers").scalar()
    return (
        totals.filter(isnotnull("commodity"))
        .withColumns(
            {
                "penetration": safe_divide("buyers", total_households),
                "sales_per_buyer": safe_divide("dollar_sales", "buyers"),
            }
        )
        .drop("dollar_sales")
    )


def _period_mask_for_week(first_end_week: int) -> Column:
    """Build a bitmask over one year of end weeks, with a bit set for each period containing the row's week."""

    def week_bit(week: Column) -> Column:
        position = least(greatest(week - first_end_week, lit(0)), lit(WEEKS_PER_YEAR))
        return call_function("shiftleft", lit(1).cast(LONG), position)

    return week_bit(col("week") + WEEKS_PER_QUARTER) - week_bit(col("week"))


def rolling_penetration(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each commodity's share of active households over a rolling 13-week window.

    A household's lines are aggregated into bitmasks of the periods they fall in, so the shuffle
    moves one narrow row per household and commodity instead of 13 copies of each line.
    """
    first_end_weeks = range(WEEKS_PER_QUARTER, LAST_WEEK + 1, WEEKS_PER_YEAR)
    household_lines = lines.filter(is_known("household") & is_in_calendar()).select(
        "household", "upc", "week"
    )
    masks = (
        with_product_attributes(
            household_lines, products, "commodity", repeats_matter=False
        )
        .groupingSets(
            [["household", "commodity"], ["household"]], "household", "commodity"
        )
        .agg(
            array(
                *(
                    bit_or(_period_mask_for_week(end_week))
                    for end_week in first_end_weeks
                )
            ).alias("masks")
        )
    )
    offset = col("end_week") - first_end_weeks[0]
    buyer_counts = (
        masks.withColumn(
            "end_week", explode(sequence(lit(first_end_weeks[0]), lit(LAST_WEEK)))
        )
        .filter(
            bit_get(
                col("masks")[(offset / WEEKS_PER_YEAR).cast("int")],
                offset % WEEKS_PER_YEAR,
            )
            == 1
        )
        .groupBy("commodity", "end_week")
        .agg(count("*").alias("buyers"))
    )
    # The all-commodities row always has the highest buyer count, so the max is the number of active households.
    return (
        buyer_counts.withColumn(
            "active_households", F.max("buyers").over(Window.partitionBy("end_week"))
        )
        .filter(isnotnull("commodity"))
        .withColumn("penetration", safe_divide("buyers", "active_households"))
    )


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each household's recency, frequency and monetary value from 1 to 5; ties get the same score.

    A score is one plus the number of exact quintile boundaries that the value exceeds, so only
    the distinct values need sorting, not the households.
    """
    households = materialize(
        lines.filter(is_dated_household_line())
        .groupBy("household")
        .agg(
            F.max("day").alias("last_day"),
            count_distinct("day").alias("shopping_days"),
            total_sales(),
        )
    )
    score_names = {
        "last_day": "recency_score",
        "shopping_days": "frequency_score",
        "dollar_sales": "monetary_score",
    }
    histogram = (
        households.unpivot([], list(score_names), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )

    def quintile_bounds(measure: str) -> Column:
        conditions = (
            col("running_total") * RFM_BUCKETS >= col("group_total") * k
            for k in range(1, RFM_BUCKETS)
        )
        return array(
            *(
                F.min(when((col("measure") == measure) & condition, col("value")))
                for condition in conditions
            )
        )

    latest_day = F.max(when(col("measure") == "last_day", col("value"))).cast("int")
    cumulative_counts = running_total(histogram, "measure", ["value"], "count")
    as_of_day, *bounds = cumulative_counts.agg(
        latest_day, *map(quintile_bounds, score_names)
    ).first()
    score_columns = (
        sum(
            (
                when(col(measure) > lit(bound), 1).otherwise(0)
                for bound in measure_bounds
            ),
            lit(1),
        ).alias(score_name)
        for (measure, score_name), measure_bounds in zip(score_names.items(), bounds)
    )
    recency = (lit(as_of_day) - col("last_day")).alias("recency_days")
    return households.select(
        "household", recency, "shopping_days", "dollar_sales", *score_columns
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute household retention per four-week period, with cohorts defined by the period of first purchase."""
    return (
        lines.filter(is_dated_household_line())
        .groupBy("household", period_of_day().alias("period"))
        .agg(total_sales())
        .withColumn("cohort", F.min("period").over(Window.partitionBy("household")))
        .groupBy("cohort", (col("period") - col("cohort")).alias("periods_since"))
        .agg(count("*").alias("active_households"), total_sales())
        .withColumn(
            "cohort_size", F.max("active_households").over(Window.partitionBy("cohort"))
        )
        .withColumn("retention", safe_divide("active_households", "cohort_size"))
        .select(
            "cohort",
            "periods_since",
            "active_households",
            "cohort_size",
            "retention",
            "dollar_sales",
        )
    )


def sample_household_panel(
    lines: DataFrame, fraction: float = PANEL_FRACTION, seed: int = PANEL_SEED
) -> DataFrame:
    """Return all lines for a pseudorandom sample of households.

    Sampling is based on a hash of the household ID, so members stay in the panel as the data grows,
    and increasing `fraction` only adds members.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "household"), 11) / 2**53
    return lines.filter(is_known("household") & (normalized_hash < fraction))
