"""Household segmentation by k-means clustering on commodity mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from tillhouse.functions.measures import is_known, safe_divide
from tillhouse.schemas import COMMODITIES, UNKNOWN
from tillhouse.silver.products import with_product_attributes
from tillhouse.storage.scratch import materialize

NUM_SEGMENTS = 5
SEED = 7

SHARE_COLUMNS = dict(
    zip(("pasta_share", "sauce_share", "syrup_share", "pancake_share"), COMMODITIES)
)


def commodity_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each commodity's share of a household's lines, excluding lines with an unknown commodity."""
    return (
        with_product_attributes(
            lines.filter(is_known("household")).select("household", "upc"),
            products,
            "commodity",
        )
        .filter(col("commodity") != UNKNOWN)
        .groupBy("household")
        .agg(
            *(
                safe_divide(count_if(col("commodity") == c), count("*")).alias(name)
                for name, c in SHARE_COLUMNS.items()
            )
        )
    )


def segment_households(
    lines: DataFrame,
    products: DataFrame,
    segments: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Return each household's commodity mix and k-means `segment`.

    Most households share a few simple mixes, so the model is fitted on the distinct mixes,
    weighted by household count. This optimizes the same objective on far fewer rows.
    """
    households = materialize(commodity_mix(lines, products))
    if households.isEmpty():
        return households.withColumn("segment", lit(0))
    features = array_to_vector(array(*SHARE_COLUMNS))
    distinct_mixes = (
        households.groupBy(*SHARE_COLUMNS).count().withColumn("features", features)
    )
    # The default block solver fails when there are fewer distinct mixes than segments.
    kmeans = KMeans(
        k=segments, seed=seed, weightCol="count", maxIter=50, tol=1e-3, solver="row"
    )
    model = kmeans.setPredictionCol("segment").fit(distinct_mixes)
    return model.transform(households.withColumn("features", features)).drop("features")
