"""Distributed solver for sparse linear systems whose matrix and vectors are DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfstat.scaling.hot_keys import HotKeys
from shelfstat.scaling.joins import join_lookup
from shelfstat.sources.scratch import Measured, checkpoint

_STATE_COLUMNS = ("diagonal", "solution", "residual", "direction", "image")


def solve(
    unknowns: Measured, entries: DataFrame, tolerance: float, max_iterations: int = 1000
) -> DataFrame:
    """Solve a symmetric positive definite system by conjugate gradients; return ``id, solution``.

    ``unknowns`` has the columns ``id, diagonal, target``, and ``entries`` has ``id, other, value``
    with one row per off-diagonal pair. The solver converges when every residual, divided by its
    diagonal entry, is below ``tolerance`` in absolute value.

    Each iteration is one join and one aggregation. The Chronopoulos and Gear (1989) variant allows
    the inner products to be observed during checkpointing, so only three scalars reach the driver.
    """
    edges = entries.selectExpr(
        "stack(2, id, other, other, id) AS (id, receiver)", "value"
    )
    hot = HotKeys(edges, ["id"])
    state = unknowns.derive(
        unknowns.frame.selectExpr(
            "id",
            "diagonal",
            "0D solution",
            "target residual",
            "0D direction",
            "0D image",
        )
    )
    prev_gamma = prev_alpha = float("inf")
    for _ in range(max_iterations):
        state = _with_matrix_product(state, edges, hot)
        if (state.metrics["largest_move"] or 0.0) < tolerance:
            return state.frame.select("id", "solution")
        gamma = state.metrics["energy"]
        beta = gamma / prev_gamma
        alpha = gamma / (state.metrics["curvature"] - beta * gamma / prev_alpha)
        state = state.derive(_update_state(state.frame, beta, alpha))
        prev_gamma, prev_alpha = gamma, alpha
    raise RuntimeError(f"The system was not solved in {max_iterations} steps.")


def _with_matrix_product(state: Measured, edges: DataFrame, hot: HotKeys) -> Measured:
    """Add the Jacobi-preconditioned residual (``move``) and its matrix-vector ``product``."""
    preconditioned = state.select("id", expr("residual / diagonal AS move"))
    contributions = join_lookup(edges, preconditioned, ["id"], "inner", hot).selectExpr(
        "receiver AS id", "value * move AS push"
    )
    agg_exprs = [f"sum({name}) AS {name}" for name in _STATE_COLUMNS] + [
        "sum(residual) / sum(diagonal) AS move",
        "sum(residual) + coalesce(sum(push), 0) AS product",
    ]
    combined = state.frame.unionByName(contributions, allowMissingColumns=True)
    return checkpoint(
        combined.groupBy("id").agg(*map(expr, agg_exprs)),
        largest_move=expr("max(abs(move))"),
        energy=expr("sum(residual * move)"),
        curvature=expr("sum(product * move)"),
    )


def _update_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction = col("move") + beta * col("direction")
    matrix_times_direction = col("product") + beta * col("image")
    return state.select(
        "id",
        "diagonal",
        (col("solution") + alpha * direction).alias("solution"),
        (col("residual") - alpha * matrix_times_direction).alias("residual"),
        direction.alias("direction"),
        matrix_times_direction.alias("image"),
    )
