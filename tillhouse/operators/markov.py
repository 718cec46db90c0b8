"""Steady-state distributions of Markov chains with random restarts.

Restarts are uniform, as are transitions out of dangling states. The steady state is therefore
proportional to the expected visits `x` between restarts, which solve `x = 1 + damping * P'x`. That
system is solved by Jacobi iteration, with one join and one sum per step. Each state's increment per
pass soon decays geometrically, so the rest of the series is extrapolated (Aitken's method).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from tillhouse.operators.lookup import lookup, lookup_all
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.storage.scratch import materialize, staged, successive_tables

# A state's outgoing transitions are split across tasks, with one task per this many transitions.
TRANSITIONS_PER_TASK = 100_000
STEPS_PER_PASS = 6
TOLERANCE = 1e-9

_STATE_KEY = ["chain", "state", "parts"]


def steady_state(
    transitions: DataFrame,
    damping: float,
    task_moves: int = TRANSITIONS_PER_TASK,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the steady-state probability (`share`) of each `state` in each `chain`.

    Args:
        transitions: `chain`, `source`, `target` and `probability`; the first three are non-null strings.
        damping: the probability, below 1, that a step follows `transitions` rather than restarting.
        tolerance: iteration stops when no state's estimate has a relative change above this in one pass.
    """
    with (
        staged(
            transitions.select(
                "chain",
                "source",
                "target",
                (col("probability") * damping).alias("weight"),
            )
        ) as damped,
        staged(_build_states(damped, task_moves)) as states,
        staged(_transition_weights(damped, states)) as weights,
        successive_tables() as checkpoint,
    ):
        estimates = states.withColumns(
            {"gain": lit(0.0), "estimate": lit(0.0), "change": lit(1.0)}
        )
        while not estimates.filter(col("change") > tolerance).isEmpty():
            visits = estimates
            for _ in range(STEPS_PER_PASS):
                visits = _propagate_visits(visits, weights, states)
            estimates = checkpoint(
                _extrapolate_visits(visits, estimates, damping**STEPS_PER_PASS)
            )

        totals = estimates.groupBy("chain").agg(F.sum("estimate").alias("all_visits"))
        share = col("estimate") / col("all_visits")
        return materialize(
            lookup(estimates, totals, ["chain"]).select(
                "chain", "state", share.alias("share")
            )
        )


def _build_states(transitions: DataFrame, task_moves: int) -> DataFrame:
    """Return each state with its number of transition splits (`parts`) and expected consecutive `visits` per arrival."""
    self_loop = when(col("source") == col("target"), col("weight")).otherwise(0.0)
    sources = transitions.select(
        "chain",
        col("source").alias("state"),
        lit(1).alias("moves"),
        self_loop.alias("staying"),
    )
    num_splits = (1 + floor(F.sum("moves") / task_moves)).cast("int")
    return (
        sources.union(transitions.select("chain", "target", lit(0), lit(0.0)))
        .groupBy("chain", "state")
        .agg(num_splits.alias("parts"), (1 / (1 - F.sum("staying"))).alias("visits"))
    )


def _transition_weights(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Return the expected visits to `target` per visit to `state`, for each transition between distinct states."""
    sources = states.select(_STATE_KEY).toDF("chain", "source", "source_parts")
    lookups = [
        (sources, ["chain", "source"]),
        (states.withColumnRenamed("state", "target"), ["chain", "target"]),
    ]
    weights = lookup_all(
        transitions.filter(col("source") != col("target")), lookups
    ).select(
        "chain",
        col("source").alias("state"),
        pmod(F.hash("target"), "source_parts").alias("part"),
        "target",
        "parts",
        (col("weight") * col("visits")).alias("weight"),
    )
    # If the states are broadcast, the weights are never reshuffled. Partitioning by target lets them be summed map-side.
    return (
        weights.hint("rebalance", "chain", "target")
        if fits_broadcast(states)
        else weights
    )


def _propagate_visits(
    visits: DataFrame, weights: DataFrame, restarts: DataFrame
) -> DataFrame:
    split_id = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    source_visits = visits.select("chain", "state", split_id, "visits")
    joined = weights.join(
        broadcast(source_visits) if fits_broadcast(restarts) else source_visits,
        ["chain", "state", "part"],
    )
    contributions = joined.select(
        "chain", "target", "parts", col("weight") * col("visits")
    )
    return (
        restarts.union(contributions)
        .groupBy(_STATE_KEY)
        .agg(F.sum("visits").alias("visits"))
    )


def _extrapolate_visits(
    visits: DataFrame, previous_df: DataFrame, max_decay_ratio: float
) -> DataFrame:
    """Add each state's `gain` in this pass, the `estimate` of its converged visits, and the estimate's relative `change`."""
    gain = col("visits") - col("before.visits")
    decay_ratio = greatest(
        least(try_divide(gain, "before.gain"), lit(max_decay_ratio)), lit(0.0)
    )
    estimate = col("visits") + gain * decay_ratio / (1 - decay_ratio)
    previous_values = previous_df.select(
        *_STATE_KEY, struct("visits", "gain", "estimate").alias("before")
    )
    return (
        visits.join(previous_values, _STATE_KEY)
        .withColumns(
            {
                "gain": gain,
                "estimate": estimate,
                "change": F.abs(1 - col("before.estimate") / estimate),
            }
        )
        .drop("before")
    )
