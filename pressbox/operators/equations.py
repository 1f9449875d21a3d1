"""Sparse linear systems on weighted graphs, solved by preconditioned conjugate gradients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.operators.joins import measure_size, with_join_hint
from pressbox.workspace import materialize

_NODE_KEY = ["system", "node"]


def solve_damped_laplacian(
    edges: DataFrame, damping: float, tolerance: float = 1e-6
) -> DataFrame:
    """Solve ``damping * x[node] + sum(weight * (x[node] - x[other])) = sum(target)`` for x.

    ``edges`` has ``system``, ``node``, ``other``, a positive ``weight`` and ``target``, with each
    edge in both directions, and should be cheap to rescan. Returns ``system``, ``node`` and ``x``,
    accurate to ``tolerance``: the matrix is diagonally dominant by ``damping``, so the error is
    bounded by the maximum absolute residual divided by ``damping``.

    All systems are solved together using joins and aggregations. Each iteration collects only a
    few scalar aggregates to the driver.
    """
    state = materialize(
        edges.groupBy(*_NODE_KEY)
        .agg(
            (F.sum("weight") + damping).alias("diagonal"),
            F.sum("target").cast("double").alias("residual"),
        )
        .withColumns({"x": F.lit(0.0), "direction": F.expr("residual / diagonal")})
    )
    size = measure_size(state.select(*_NODE_KEY, "direction"))
    while size.rows:
        neighbours = state.select("system", F.col("node").alias("other"), "direction")
        neighbour_sums = (
            edges.join(with_join_hint(neighbours, size), ["system", "other"])
            .groupBy(*_NODE_KEY)
            .agg(F.expr("sum(weight * direction) AS pull"))
        )
        matvec = F.expr("diagonal * direction - pull")
        state = materialize(
            state.join(neighbour_sums, _NODE_KEY)
            .withColumn("image", matvec)
            .drop("pull")
        )
        max_residual, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            state.selectExpr(
                "max(abs(residual))",
                "sum(residual * residual / diagonal)",
                "sum(direction * image)",
                "sum(residual * image / diagonal)",
                "sum(image * image / diagonal)",
            ).first()
        )
        if max_residual <= tolerance * damping:
            break
        alpha = residual_norm_sq / curvature
        # Derive the next residual's squared preconditioned norm from these sums to save a pass.
        beta = 1 + alpha * (alpha * matvec_norm_sq - 2 * cross_term) / residual_norm_sq
        residual = F.col("residual") - alpha * F.col("image")
        state = state.withColumns(
            {
                "x": F.col("x") + alpha * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("diagonal") + beta * F.col("direction"),
            }
        )
    return state.select(*_NODE_KEY, "x")
