"""Reviewer segmentation by activity, average rating and recency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.learning import ConvergenceError
from reviewmart.sources.scratch import save

_FEATURES = {
    "activity": "ln(fact_rows)",
    "generosity": "avg_rating",
    "recency": "double(unix_date(last_day))",
}
# A standard deviation this small is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-9


def segment_reviewers(
    facts: DataFrame, k: int = 5, seed: int = 1, max_steps: int = 1000
) -> DataFrame:
    """Return each reviewer's metrics and ``segment`` (1 to ``k``), using k-means on standardized features."""
    reviewers = save(
        facts.groupBy("reviewerid").agg(
            F.count("*").alias("fact_rows"),
            F.avg("average_rating").alias("avg_rating"),
            F.max("date_value").alias("last_day"),
        ),
        today=F.max(F.unix_date("last_day")),
        **{f"{name}_mean": F.expr(f"avg({expr})") for name, expr in _FEATURES.items()},
        **{
            f"{name}_spread": F.expr(f"stddev_pop({expr})")
            for name, expr in _FEATURES.items()
        },
    )
    stats = reviewers.totals

    def standardize(name: str) -> Column:
        mean = stats[f"{name}_mean"]
        stddev = stats[f"{name}_spread"]
        return (
            (F.expr(_FEATURES[name]) - mean) / stddev
            if stddev > _MIN_SPREAD
            else F.lit(0.0)
        )

    if stats["today"] is None:
        predictions = reviewers.rows.withColumn("prediction", F.lit(0))
    else:
        feature_vector = array_to_vector(F.array(*map(standardize, _FEATURES)))
        features = reviewers.rows.withColumn("features", feature_vector)
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=k, seed=seed, tol=0.01, maxIter=max_steps, solver="row")
        model = kmeans.fit(features)
        if model.summary.numIter >= max_steps:
            raise ConvergenceError(
                f"the segments have not settled after {max_steps} steps"
            )
        predictions = model.transform(features)
    return predictions.select(
        "reviewerid",
        "fact_rows",
        "avg_rating",
        (F.lit(stats["today"]) - F.unix_date("last_day")).alias("idle_days"),
        (F.col("prediction") + 1).alias("segment"),
    )
