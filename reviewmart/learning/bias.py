"""Product ratings adjusted for reviewer bias.

The model is ``rating = mean + reviewer offset + product offset``, fitted by ridge regression.
Reviewer offsets have a closed form given the product offsets, which leaves one linear system over
the products. Alternating least squares converges very slowly when a reviewer-product pair has
many rows, so the system is solved by preconditioned conjugate gradients, in the variant that needs
one pass per iteration (Chronopoulos and Gear, 1989).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.learning import ConvergenceError
from reviewmart.operators.skew import lookup_join
from reviewmart.sources.scratch import save


def adjusted_ratings(
    facts: DataFrame,
    shrinkage: float = 5.0,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Return each product's raw mean and adjusted rating (global mean + offset), within ``tolerance``.

    ``shrinkage`` is the L2 penalty on the offsets; it pulls products with few reviews towards the mean.
    """
    pairs = save(
        facts.groupBy("reviewerid", "asin").agg(
            F.count("*").alias("n"), F.sum("average_rating").alias("stars")
        ),
        mean=F.try_divide(F.sum("stars"), F.sum("n")),
    )
    global_mean = pairs.totals["mean"] or 0.0
    system = save(_build_linear_system(pairs.rows, global_mean, shrinkage)).rows
    solution = _solve(system, pairs.rows, shrinkage, tolerance, max_steps)
    adjusted = (F.col("offset") + global_mean).alias("adjusted_rating")
    return solution.select("asin", "fact_rows", "plain_rating", adjusted)


def _build_linear_system(
    pairs: DataFrame, global_mean: float, shrinkage: float
) -> DataFrame:
    """Compute the matrix ``diagonal``, ``row_sum`` and initial ``residual`` (at offset 0) per product."""
    centred = pairs.withColumn("surplus", F.col("stars") - F.col("n") * global_mean)
    reviewers = centred.groupBy("reviewerid").agg(
        (F.sum("n") + shrinkage).alias("weight"),
        F.sum("surplus").alias("reviewer_surplus"),
    )
    return (
        lookup_join(centred, reviewers, "reviewerid")
        .groupBy("asin")
        .agg(
            F.expr("sum(n) AS fact_rows"),
            F.expr("sum(stars) / sum(n) AS plain_rating"),
            (F.expr("sum(n * (1 - n / weight))") + shrinkage).alias("diagonal"),
            (F.expr("1 + sum(n / weight)") * shrinkage).alias("row_sum"),
            F.expr("sum(surplus - n * reviewer_surplus / weight) AS residual"),
        )
    )


def _with_matrix_vector_product(
    state: DataFrame, pairs: DataFrame, shrinkage: float
) -> DataFrame:
    """Add ``probe`` (the preconditioned residual) and ``response`` (the system matrix times ``probe``)."""
    state = state.withColumn("probe", F.expr("residual / diagonal"))
    reviewers = (
        lookup_join(pairs, state.select("asin", "probe"), "asin")
        .groupBy("reviewerid")
        .agg((F.expr("sum(n * probe)") / (F.sum("n") + shrinkage)).alias("absorbed"))
    )
    coupling_terms = (
        lookup_join(pairs, reviewers, "reviewerid")
        .groupBy("asin")
        .agg(F.expr("sum(n * absorbed) AS echo"))
    )
    matvec = (F.col("fact_rows") + shrinkage) * F.col("probe") - F.col("echo")
    return (
        state.join(coupling_terms, "asin").withColumn("response", matvec).drop("echo")
    )


def _solve(
    system: DataFrame,
    pairs: DataFrame,
    shrinkage: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve the linear system and return it with each product's ``offset``.

    The matrix has non-positive off-diagonal entries and positive row sums, so the error in every
    offset is bounded by ``max(abs(residual) / row_sum)``.
    """
    state = system.selectExpr("*", "0D AS offset", "0D AS direction", "0D AS effect")
    previous, step_size = None, 0.0
    for _ in range(max_steps):
        error_bound = state.agg(F.expr("max(abs(residual) / row_sum)")).first()[0]
        if (error_bound or 0) <= tolerance:
            return state
        current = save(
            _with_matrix_vector_product(state, pairs, shrinkage),
            fit=F.expr("sum(residual * probe)"),
            curvature=F.expr("sum(response * probe)"),
        )
        rho = current.totals["fit"]
        curvature = current.totals["curvature"]
        beta = 0.0
        if previous:
            beta = rho / previous.totals["fit"]
            curvature -= beta * rho / step_size
            previous.discard()
        previous, step_size = current, rho / curvature

        direction = F.col("probe") + F.col("direction") * beta
        direction_matvec = F.col("response") + F.col("effect") * beta
        state = current.rows.withColumns(
            {
                "direction": direction,
                "effect": direction_matvec,
                "offset": F.col("offset") + direction * step_size,
                "residual": F.col("residual") - direction_matvec * step_size,
            }
        )
    raise ConvergenceError(
        f"offsets are not within {tolerance} after {max_steps} steps"
    )
