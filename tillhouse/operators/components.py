"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk 2018).

Each iteration labels every node with the first node of its neighbourhood in a new pseudo-random order,
then contracts the graph to the edges between the resulting groups. The number of iterations is
logarithmic in the number of nodes, even for a path graph, and each processes less data than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from tillhouse.operators.lookup import lookup, lookup_all
from tillhouse.storage.scratch import materialize, successive_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` that has an edge with its `component`, identified by one of the component's nodes.

    `edges` must have `node` and `neighbour` columns and contain each edge in both directions.
    """
    history = []
    with successive_tables() as checkpoint:
        while not edges.isEmpty():
            assignments = materialize(_assign_components(edges, seed=len(history)))
            edges = checkpoint(_contract_edges(edges, assignments))
            history.append(assignments)

    labels = (
        history.pop()
        if history
        else edges.select("node", col("node").alias("component"))
    )
    for assignments in reversed(history):
        parent_labels = labels.select(
            col("node").alias("component"), col("component").alias("later")
        )
        final_label = coalesce("later", "component").alias("component")
        labels = lookup(assignments, parent_labels, ["component"]).select(
            "node", final_label
        )
    return labels


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(column: str | Column) -> Column:
        return xxhash64(lit(seed), column)

    min_neighbour = min_by("neighbour", hash_rank("neighbour"))
    component = when(
        hash_rank(min_neighbour) < hash_rank("node"), min_neighbour
    ).otherwise(col("node"))
    return edges.groupBy("node").agg(component.alias("component"))


def _contract_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    lookups = [
        (assignments.toDF(endpoint, f"{endpoint}_group"), [endpoint])
        for endpoint in ("node", "neighbour")
    ]
    contracted = (
        lookup_all(edges, lookups)
        .select("node_group", "neighbour_group")
        .toDF("node", "neighbour")
    )
    return contracted.filter(col("node") != col("neighbour")).distinct()
