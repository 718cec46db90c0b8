"""Mix sources to target weights with Poisson resampling, using only Spark SQL functions.

A source's sampling rate is its target size divided by its actual size. Each document is replicated
a Poisson-distributed number of times with that mean. The random draw is a hash of the document, so
it needs no coordination between tasks and is deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    alias_passthrough_columns,
    with_columns_evaluated_once,
    input_partition_id,
    restore_passthrough_columns,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizes import shuffle_partitions
from tillhouse.storage.scratch import materialize

# A document's copies are generated in chunks of at most this size.
COPIES_PER_CHUNK = 1024


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each `source` with its `size`, target `share` of the mixture and sampling `rate`.

    A document's size is its text length in bytes plus one for the end-of-document marker, so null and
    empty texts also count. A null source is treated like any other source.

    Args:
        weights: Relative weight per source. Unlisted sources get zero weight, and the weight of a
            source with no documents is redistributed among the others.
        temperature: If `weights` is None, each source is weighted by size ** (1 / `temperature`).
        epochs: Size of the mixture as a multiple of the size of `docs`.
    """
    if (
        not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
        or not temperature > 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    doc_size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    source_sizes = docs.groupBy("source").agg(F.sum(doc_size).alias("size"))
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            when(col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    source_weights = materialize(source_sizes.withColumn("weight", weight))
    total_size, total_weight = source_weights.agg(
        F.sum("size"), F.sum("weight")
    ).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return source_weights.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample `docs` at the rates from `compute_sampling_rates` and shuffle the result globally.

    Adds a zero-based `copy` index and the `shuffle_key` that each partition is sorted by, overwriting
    columns with those names. Both depend only on `doc_id`, `source` and the full `text`, any of which
    may be null or empty. Duplicate rows therefore get the same number of copies, though not necessarily
    in the same partitions. Sources without a rate are dropped, and empty input produces empty output.
    """
    source_key = struct("source").alias("key")
    doc_hash = xxhash64(lit(seed), "doc_id", "source", "text").alias("draw")
    hashed_df = docs.select(
        *alias_passthrough_columns(docs), source_key, doc_hash, input_partition_id()
    )
    uniform_draw = shiftrightunsigned("draw", 11) / float(1 << 53)
    docs_with_rates = lookup(
        hashed_df,
        rates.filter(col("rate") > 0).select(source_key, "rate"),
        ["key"],
        "inner",
    )
    sampled_df = with_columns_evaluated_once(
        docs_with_rates, copies=poisson_quantile(col("rate"), uniform_draw)
    ).filter(col("copies") > 0)

    last_copy = col("copies") - 1
    chunks = sampled_df.withColumn(
        "first",
        explode(sequence(lit(0).cast("long"), last_copy, lit(COPIES_PER_CHUNK))),
    )
    if not rates.filter(col("rate") > COPIES_PER_CHUNK).isEmpty():
        # Avoid skew: the few tasks that read a small, heavily weighted source would otherwise generate all its copies.
        chunks = chunks.repartition(shuffle_partitions(docs), "draw", "first", "split")
    copy_index = explode(
        sequence("first", least(col("first") + (COPIES_PER_CHUNK - 1), last_copy))
    )
    replicated_df = chunks.withColumn("copy", copy_index).withColumn(
        "shuffle_key", xxhash64("draw", "copy")
    )
    # The key is uniform, so hash partitioning randomizes as well as range partitioning and avoids its sampling pass.
    shuffled_df = replicated_df.repartition(
        "shuffle_key", "split"
    ).sortWithinPartitions("shuffle_key")
    return restore_passthrough_columns(
        shuffled_df, docs, copy=col("copy"), shuffle_key=col("shuffle_key")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`. `mean` must be positive.

    `exp(-mean)` underflows for large means, so probability masses are summed relative to the mass ten
    standard deviations below the mean. The truncated tails are negligible at double precision.
    """
    half_width = 10 * sqrt(mean)
    lower_bound = greatest(floor(mean - half_width), lit(0))
    counts = sequence(lower_bound + 1, ceil(mean + half_width) + 20)

    def accumulate_until(limit: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            mass = acc["mass"] * mean / count
            next_state = make_state(count, mass, acc["total"] + mass, acc["limit"])
            return when(acc["total"] > acc["limit"], acc).otherwise(next_state)

        return aggregate(
            counts, make_state(lower_bound, lit(1.0), lit(1.0), limit), add_term
        )

    def make_state(*values: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("count", "mass", "total", "limit"))
            )
        )

    return accumulate_until(probability * accumulate_until(lit(math.inf))["total"])[
        "count"
    ]
