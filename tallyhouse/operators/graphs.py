"""Connected components and absorbing Markov chains on edge-list DataFrames."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.literals import empty_table, literal_table
from tallyhouse.session import materialize_as_parquet

STEPS_PER_PASS = 8
TOLERANCE = 1e-12


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each pass merges every node into
    the neighbour with the lowest hash. The graph shrinks by a constant factor per pass regardless
    of its diameter, and fully contracted components drop out. Node IDs are ``bigint``.
    """
    mapping_dfs: list[DataFrame] = []
    edges_df = _to_simple_graph(edges_df)
    while not edges_df.isEmpty():
        # Use each seed twice: a star graph contracts fully in two passes with the same hash, but
        # only halves with each new hash.
        seed = lit(len(mapping_dfs) // 2)
        a_has_lower_hash = xxhash64(seed, "a") < xxhash64(seed, "b")
        mapping_df = (
            edges_df.withColumn(
                "winner", when(a_has_lower_hash, col("a")).otherwise(col("b"))
            )
            .select(explode(array("a", "b")).alias("node"), "winner")
            .groupBy("node")
            .agg(min_by("winner", xxhash64(seed, "winner")).alias("into"))
        )
        mapping_dfs.append(mapping_df)
        edges_df = _to_simple_graph(
            _relabel(_relabel(edges_df, "a", mapping_df), "b", mapping_df)
        )

    labels_df = empty_table(edges_df.sparkSession, "node bigint, into bigint")
    for mapping_df in reversed(mapping_dfs):
        labels_df = _relabel(mapping_df, "into", labels_df)
    return labels_df.withColumnRenamed("into", "component")


def _to_simple_graph(edges_df: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    # A checkpoint would retain the size estimate, which is cubed on each pass until planning stalls.
    return materialize_as_parquet(
        edges_df.where(col("a") != col("b")).select(*endpoints).distinct()
    )


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, mapping_df.toDF(column, "_label"), [column], "left")
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")


def compute_hitting_probabilities(transitions_df: DataFrame, goal: str) -> DataFrame:
    """Compute the ``probability`` that a Markov chain ever reaches ``goal`` from each ``state``.

    ``transitions_df`` has one row per ``source`` and ``target``, with the transition probability in
    ``chance``. A state terminates with probability 1 minus the sum of its outgoing probabilities,
    and the chain must eventually terminate from every state. States that cannot reach the goal
    are omitted.

    The probabilities of arriving in exactly 1, 2, 3... steps (the gains) are summed until
    convergence. Each materialized pass runs several steps and then estimates the limit by reduced
    rank extrapolation, so even a slowly converging chain needs few passes.
    """
    transitions_df = materialize_as_parquet(_normalize_self_loops(transitions_df, goal))
    initial_rows = [{"state": goal, "probability": 0.0, "gain_0": 1.0}]
    schema = "state string, probability double, gain_0 double"
    states_df = literal_table(transitions_df.sparkSession, initial_rows, schema)
    min_residual = 1.0
    gains = [col(f"gain_{step}") for step in range(STEPS_PER_PASS + 1)]
    while True:
        for step in range(STEPS_PER_PASS):
            states_df = _propagate_backward(transitions_df, states_df, step)
        states_df = materialize_as_parquet(states_df)
        dot_products = states_df.agg(
            *(F.sum(x * y) for x in gains for y in gains)
        ).first()
        weights, residual = _compute_extrapolation_weights(
            np.reshape(dot_products, (len(gains), -1)), min_residual
        )
        # The residual of the first n gains' sum is the next gain. By linearity, a weighted sum of
        # these partial sums has the same weighted sum of the gains as its residual.
        increment = _weighted_sum(gains, 1 - np.cumsum(weights))
        states_df = states_df.select(
            "state", col("probability") + increment, _weighted_sum(gains, weights)
        )
        states_df = states_df.toDF("state", "probability", "gain_0")
        min_residual = min(residual, min_residual)
        if residual <= TOLERANCE:
            probability = least(greatest("probability", lit(0.0)), lit(1.0))
            probability = when(col("state") == goal, 1.0).otherwise(probability)
            return states_df.select("state", probability.alias("probability"))


def _normalize_self_loops(transitions_df: DataFrame, goal: str) -> DataFrame:
    """Condition transitions on leaving the state; give each state a self-loop with null ``chance``."""
    transitions_df = transitions_df.where(col("source") != goal)
    is_self_loop = col("source") == col("target")
    exit_probs_df = transitions_df.groupBy("source").agg(
        (1 - null_to_zero(F.sum(when(is_self_loop, col("chance"))))).alias("leaving")
    )
    outgoing_df = lookup_join(
        transitions_df.where(~is_self_loop), exit_probs_df, ["source"]
    ).selectExpr("source", "target", "chance / leaving AS chance")
    goal_df = literal_table(
        transitions_df.sparkSession, [{"source": goal}], "source string"
    )
    states_df = exit_probs_df.select("source").union(goal_df)
    return union_all([outgoing_df, states_df.withColumn("target", col("source"))])


def _propagate_backward(
    transitions_df: DataFrame, states_df: DataFrame, step: int
) -> DataFrame:
    """Add the next step's gain column. Self-loops carry over each state's existing columns."""
    is_self_loop = col("chance").isNull()
    return (
        lookup_join(
            transitions_df, states_df.withColumnRenamed("state", "target"), ["target"]
        )
        .groupBy(col("source").alias("state"))
        .agg(
            *(
                F.sum(when(is_self_loop, col(name)).otherwise(0))
                for name in states_df.columns[1:]
            ),
            F.sum(null_to_zero("chance") * col(f"gain_{step}")),
        )
        .toDF(*states_df.columns, f"gain_{step + 1}")
    )


def _compute_extrapolation_weights(
    gram_matrix: np.ndarray, min_residual: float
) -> tuple[np.ndarray, float]:
    """Return weights summing to 1 that minimize the combined gains' norm, and a bound on that norm.

    If this does not halve ``min_residual``, put all weight on the last gain instead. That is plain
    iteration, which is guaranteed to converge.
    """
    norms = np.sqrt(np.diag(gram_matrix))
    if norms[-1] > TOLERANCE:
        # The ridge term absorbs rounding errors in the dot products.
        cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
        weights = np.linalg.solve(cosines, 1 / norms) / norms
        if weights.sum() > (min_residual / 2) ** -2:
            return weights / weights.sum(), weights.sum() ** -0.5
    return np.eye(len(norms))[-1], norms[-1]


def _weighted_sum(columns: list[Column], weights: np.ndarray) -> Column:
    return sum(column * weight for column, weight in zip(columns, weights.tolist()))
