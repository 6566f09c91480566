"""Tests for word vectors, calibration, and the quality classifier's held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reviewmart.llm import queries
from reviewmart.llm.network import fit_network
from reviewmart.llm.quality import fit_quality_model
from reviewmart.llm.word_vectors import learn_word_vectors, pool
from tests.compare import collect_tuples
from tests.llm.texts import make_edge_case_rows, make_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_word_vectors_reflect_context_and_are_independent_of_partitioning(documents):
    texts = ["the cat sleeps", "the dog sleeps", "buy cheap pills"] * 5
    docs_df = documents(enumerate(texts))
    embeddings = learn_word_vectors(docs_df)
    cat, dog, cheap = pool(pa.array(["cat", "dog", "cheap"]), embeddings)[
        :, : embeddings.shape[1]
    ]
    assert cat @ dog == pytest.approx(1) and cat @ cheap < 0.6
    assert np.array_equal(embeddings, learn_word_vectors(docs_df.coalesce(1)))


def test_temperature_scaling_calibrates_overfitted_network():
    rng = np.random.default_rng(0)
    inputs = rng.standard_normal((2100, 20))
    targets = np.eye(2)[(inputs[:, 0] + rng.standard_normal(2100) > 0).astype(int)]
    network = fit_network(inputs[:100], targets[:100], hidden_units=32, steps=300)
    calibrated = network.calibrated(inputs[100:1100], targets[100:1100])
    probabilities = calibrated.probabilities(inputs[1100:])
    accuracy = (probabilities.argmax(axis=1) == targets[1100:].argmax(axis=1)).mean()
    assert calibrated.temperature > 2 and probabilities.max(
        axis=1
    ).mean() == pytest.approx(accuracy, abs=0.05)


def test_held_out_accuracy(spark, samples):
    scores = queries.quality_scores(spark, samples / "sf0.1").toPandas()
    labelled = scores.merge(
        pq.read_table(samples / "sf0.1" / "labels.parquet").to_pandas()
    ).query("held_out")
    assert len(scores) == scores.doc_id.nunique() == 10_000
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    error_rate = (labelled.predicted != labelled.quality).mean()
    baseline_error_rate = 1 - labelled.quality.mean()
    assert error_rate < 0.4 * baseline_error_rate


def test_edge_case_rows_and_labels(session, documents, frame):
    # Simulate low-quality documents by deliberately corrupting the text.
    clean = [(doc_id, make_text(60, doc_id)) for doc_id in range(40)]
    noisy = [
        (doc_id, make_text(60, doc_id).replace(" ", "$$$ ")) for doc_id in range(40, 80)
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(5, 75)]
    labels += [(5, 1), (6, None), (7, 9), (None, 0), (4711, 0), (1001, 1), (1009, 1)]
    docs_df = documents(clean + noisy + make_edge_case_rows())
    model = fit_quality_model(
        docs_df, frame(LABEL_SCHEMA, labels, session), max_labelled=60
    )
    scored_rows = collect_tuples(
        docs_df.select("doc_id", model.score(session, "text").alias("score"))
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == 80 + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [scores[doc_id] > 0.5 for doc_id in range(80)] == [True] * 40 + [False] * 40
    assert scores[1001] == scores[1002] == scores[1003] == 0


def test_no_labels_and_no_documents(session, documents, frame):
    model = fit_quality_model(documents([]), frame(LABEL_SCHEMA, [], session))
    assert model.scores(pa.array(["some words", None])).to_pylist() == [0.5, 0]
    assert documents([]).select(model.score(session, "text")).collect() == []
