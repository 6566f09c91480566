"""Score document quality as a calibrated probability, using a two-layer network over pooled word vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.network import Network, fit_network
from reviewmart.llm.ragged import RaggedArray
from reviewmart.llm.tasks import Columns, select_corpus, map_batches, make_text_udf
from reviewmart.llm.word_vectors import learn_word_vectors, pool

_HIDDEN_UNITS = 32
_CALIBRATION_SPLIT_DIVISOR = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the classifier trained on them. ``network`` is ``None`` if there were no labels."""

    word_vectors: np.ndarray
    network: Network | None

    def scores(self, text: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each full text.

        Null texts and texts without words score 0. If there is no network, all others score 0.5.
        """
        features = pool(text, self.word_vectors)
        probabilities = (
            self.network.probabilities(features)[:, 1] if self.network else 0.5
        )
        return pa.array(np.where(features[:, -1] > 0, probabilities, 0.0))

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return :meth:`scores` as a column expression that requires no shuffle."""
        return make_text_udf(spark, self.scores, "double")(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 30_000
) -> QualityModel:
    """Train word vectors on all of ``docs`` and the network on the labelled subset.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values and labels for missing documents
    are ignored, and multiple labels for a document are averaged. At most ``max_labelled`` documents
    are sampled by hash to fit the network; a fifth of them are held out for temperature scaling.
    """
    texts = select_corpus(docs)
    word_vectors = learn_word_vectors(docs)
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    sampled_targets = (
        targets.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_labelled)
    )

    def extract_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        features = [row.tobytes() for row in pool(batch["text"], word_vectors)]
        yield {"draw": batch["draw"], "target": batch["target"], "features": features}

    labelled_docs = texts.join(F.broadcast(sampled_targets), "doc_id")
    labelled_features = map_batches(
        labelled_docs, extract_features, "draw long, target double, features binary"
    )
    sample = labelled_features.dropDuplicates(["draw"]).toArrow().sort_by("draw")
    if not len(sample):
        return QualityModel(word_vectors, None)
    features = RaggedArray.from_arrow(sample["features"], np.float64).values.reshape(
        len(sample), -1
    )
    positive_rates = sample["target"].to_numpy()
    return QualityModel(
        word_vectors,
        _fit_calibrated(
            features, np.column_stack([1 - positive_rates, positive_rates])
        ),
    )


def _fit_calibrated(features: np.ndarray, targets: np.ndarray) -> Network:
    holdout_size = len(features) // _CALIBRATION_SPLIT_DIVISOR
    network = fit_network(
        features[holdout_size:], targets[holdout_size:], _HIDDEN_UNITS
    )
    # Smooth the labels, as in Platt scaling, to avoid overconfidence on a small holdout set with no errors.
    smoothing = 1 / (holdout_size + 2)
    return network.calibrated(
        features[:holdout_size],
        targets[:holdout_size] * (1 - 2 * smoothing) + smoothing,
    )
