"""Predict which recently active households will churn (make no purchases) in the next quarter.

The model is trained on household snapshots taken one quarter before the cutoff, labelled by their
activity up to the cutoff. It then scores the snapshots taken at the cutoff.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log1p,
    when,
)

from tillhouse.functions.calendar import CUTOFF_DAY, DAYS_PER_QUARTER
from tillhouse.functions.measures import is_dated_household_line
from tillhouse.storage.scratch import materialize

# A household is active if it made a purchase within the last `ACTIVE_DAYS`.
# It churns if it makes no purchase in the next `HORIZON_DAYS`.
ACTIVE_DAYS = 2 * DAYS_PER_QUARTER
HORIZON_DAYS = DAYS_PER_QUARTER


def household_snapshots(lines: DataFrame, snapshot_days: list[int]) -> DataFrame:
    """Build point-in-time `features` and the `lapsed` label for households active on each snapshot day (`as_of`)."""
    days_ago = col("as_of") - col("day")

    def count_recent_visits(window_days: int) -> Column:
        return count_if(days_ago.between(0, window_days - 1))

    recency = F.min(when(days_ago >= 0, days_ago))
    tenure = F.max(days_ago)
    visit_count = count_if(days_ago >= 0)
    # Expected number of visits since the last purchase, given the household's historical visit rate.
    missed_visits = recency * visit_count / (tenure - recency + HORIZON_DAYS)
    features = array(
        recency / ACTIVE_DAYS,
        log1p(missed_visits),
        log1p(count_recent_visits(HORIZON_DAYS)),
        log1p(count_recent_visits(ACTIVE_DAYS)),
        log1p(count_recent_visits(2 * ACTIVE_DAYS)),
        least(tenure / ACTIVE_DAYS, lit(2.0)),
    )
    return (
        lines.filter(is_dated_household_line())
        .select("household", "day")
        .distinct()
        .withColumn("as_of", explode(lit(snapshot_days)))
        .groupBy("household", "as_of")
        .agg(
            recency.alias("recency_days"),
            (count_if(days_ago.between(-HORIZON_DAYS, -1)) == 0).alias("lapsed"),
            features.alias("features"),
        )
        .filter(col("recency_days") < ACTIVE_DAYS)
    )


def predict_churn(lines: DataFrame, cutoff_day: int = CUTOFF_DAY) -> DataFrame:
    """Return the predicted churn `probability` and actual outcome for each household active at `cutoff_day`."""
    snapshots = materialize(
        household_snapshots(lines, [cutoff_day - HORIZON_DAYS, cutoff_day])
    )
    examples = snapshots.withColumns(
        {"features": array_to_vector("features"), "label": col("lapsed").cast("double")}
    )
    train_df = examples.filter(col("as_of") < cutoff_day)
    scoring_df = examples.filter(col("as_of") == cutoff_day)

    household_count, churned_count = train_df.agg(
        count("*"), count_if("lapsed")
    ).first()
    if 0 < churned_count < household_count:
        scoring_df = (
            LogisticRegression(regParam=1e-3, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        # Fall back to the smoothed base rate if the training set is empty or has only one class.
        probability = lit((churned_count + 1) / (household_count + 2))
    return scoring_df.select(
        "household", "recency_days", "lapsed", probability.alias("probability")
    )
