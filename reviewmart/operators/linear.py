"""Solve a large sparse linear system with one unknown per graph node."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.errors import NotConvergedError
from reviewmart.operators.graph import SendMessages
from reviewmart.sources.scratch import ScratchSpace

# Global aggregates needed by each iteration. ``image`` is the matrix times ``direction``.
_METRICS = {
    "worst": "coalesce(max(abs(residual) / tolerance), 0)",
    "curvature": "sum(direction * image)",
    "residual_residual": "sum(residual * residual / diagonal)",
    "residual_image": "sum(residual * image / diagonal)",
    "image_image": "sum(image * image / diagonal)",
}


def weighted_sums(send: SendMessages, vector: DataFrame) -> DataFrame:
    """Multiply a (node, value) vector by the adjacency matrix of edge ``weight`` values."""
    return send(vector).groupBy("node").agg(F.expr("sum(weight * value) AS value"))


def solve_symmetric(
    equations: DataFrame,
    coupling: Callable[[DataFrame], DataFrame],
    max_iterations: int = 500,
) -> DataFrame:
    """Solve for (node, value) rows such that every equation's residual is within its tolerance.

    ``equations`` has columns (node, diagonal, target, tolerance), and ``coupling`` is a linear map
    from (node, value) rows to (node, value) rows. Each node's equation is

        diagonal * value - coupling(values) = target,

    and the system matrix must be symmetric positive definite. Uses Jacobi-preconditioned conjugate
    gradients, which needs several times fewer passes than fixed-point iteration. Each iteration is
    a single write, with the inner products collected as observed metrics.
    """
    scratch = ScratchSpace(equations.sparkSession, "solver")
    previous = None
    metrics = {name: F.expr(formula) for name, formula in _METRICS.items()}
    static_cols = ["node", "diagonal", "tolerance"]
    state = equations.selectExpr(
        *static_cols,
        "0D AS value",
        "target AS residual",
        "target / diagonal AS direction",
    )
    for _ in range(max_iterations):
        coupled = coupling(state.selectExpr("node", "direction AS value")).toDF(
            "node", "coupled"
        )
        with_matvec = state.join(coupled, "node", "left").selectExpr(
            *state.columns, "diagonal * direction - coalesce(coupled, 0) AS image"
        )
        current = scratch.save(with_matvec, **metrics)
        if previous:
            scratch.discard(previous)
        if current.metrics["worst"] <= 1:
            return current.rows.select("node", "value")

        alpha, beta = _compute_step_sizes(current.metrics)
        next_residual = f"(residual - {alpha}D * image)"
        state = current.rows.selectExpr(
            *static_cols,
            f"value + {alpha}D * direction AS value",
            f"{next_residual} AS residual",
            f"{next_residual} / diagonal + {beta}D * direction AS direction",
        )
        previous = current
    raise NotConvergedError(
        f"an equation is outside its tolerance after {max_iterations} steps"
    )


def _compute_step_sizes(metrics: dict[str, float]) -> tuple[float, float]:
    """Return the conjugate gradient step size (alpha) and direction update coefficient (beta)."""
    if not metrics["curvature"] > 0:
        raise NotConvergedError(
            "the matrix is not positive definite, or a value is not a number"
        )
    norm_sq = metrics["residual_residual"]
    alpha = norm_sq / metrics["curvature"]
    next_norm_sq = (
        norm_sq
        - 2 * alpha * metrics["residual_image"]
        + alpha**2 * metrics["image_image"]
    )
    return alpha, max(next_norm_sq, 0.0) / norm_sq
