"""Helpers for merging and removing document spans. A span is a half-open interval ``[start, end)``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import merge_spans, lengths_to_offsets
from reviewmart.llm.ragged import RaggedArray, nest, unnest
from reviewmart.llm.tasks import Columns, map_batches
from reviewmart.sources.scratch import save

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def unite_spans(spans_df: DataFrame) -> DataFrame:
    """Merge ``(doc_id, start, end)`` rows into ``(doc_id, spans)`` with sorted, maximal spans per document."""

    def merge_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        row_indices, spans = unnest(batch["spans"])
        row_indices, starts, ends = merge_spans(
            row_indices, spans["start"], spans["end"]
        )
        merged = nest(
            np.bincount(row_indices, minlength=len(batch)), start=starts, end=ends
        )
        yield {"doc_id": batch["doc_id"], "spans": merged}

    spans_by_doc = spans_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return save(
        map_batches(spans_by_doc, merge_batch, f"doc_id long, spans {_SPANS_TYPE}")
    ).rows


def join_spans(docs: DataFrame, merged_spans: DataFrame) -> tuple[DataFrame, Column]:
    """Left-join ``docs`` to their spans. Return the result and a spans column that defaults to an empty array."""
    return docs.join(merged_spans, "doc_id", "left"), F.coalesce(
        merged_spans["spans"], F.array().cast(_SPANS_TYPE)
    )


def sum_span_lengths(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """Remove spans of ``texts.values``. Spans must be sorted and must not cross text boundaries."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return RaggedArray(texts.values[keep_mask], texts.offsets - removed_before)
