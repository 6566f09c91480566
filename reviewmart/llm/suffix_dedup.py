"""Exact substring deduplication using suffix arrays over corpus shards.

1. Each shard of documents is suffix-sorted in the task that reads it, to find its local duplicates.
2. The remaining substrings must be compared across shards. A substring's *anchor* is its minimizer:
   the minimum hash among its n-grams of a third of its length. Equal substrings have equal anchors,
   and adjacent ones usually share one, forming a *segment*. Segments with a unique anchor are skipped.
3. The other segments are hash-partitioned into buckets by anchor. Each bucket is suffix-sorted shard
   by shard, and the shards' sorted substrings are merged by binary search.
4. Skewed anchors are split. Spark deduplicates their identical segments, and the distinct segments
   get new anchors from longer n-grams, and finally from the entire substrings.

Hashes are used only to select candidates. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import (
    find_consecutive_runs,
    ngram_hashes,
    merge_spans,
    concat_ranges,
    sliding_min,
)
from reviewmart.llm.ragged import RaggedArray, unnest
from reviewmart.llm.spans import join_spans, remove_spans, unite_spans
from reviewmart.llm.suffix_array import (
    SortedStrings,
    deduplicate_strings,
    find_duplicate_starts,
    merge_strings,
)
from reviewmart.llm.tasks import (
    Columns,
    slice_by_size,
    select_corpus,
    map_batches,
    get_shuffle_partitions,
    make_text_udf,
)
from reviewmart.operators.skew import lookup_join
from reviewmart.sources.scratch import ScratchTable, read_scratch_tables, save

_SPAN_SCHEMA = "doc_id long, start long, end long"
_SEGMENT_SCHEMA = "doc_id long, start long, anchor long, content binary"
# To limit skew, a single anchor may fill at most 1 / _ANCHORS_PER_BUCKET of a bucket.
_ANCHORS_PER_BUCKET = 16


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 2**18,
    bucket_stretches: int = 30_000,
) -> DataFrame:
    """Return each text's UTF-8 size, removed spans and remaining bytes as ``(doc_id, n_bytes, spans, kept)``.

    A byte is removed if it is part of a ``length``-byte substring that also occurs earlier: in a
    document with a smaller id, or at a lower offset in the same one. Occurrences may overlap, never
    cross documents, and are matched against the original input. Nothing is removed from shorter,
    null or empty texts. ``kept`` is binary because a span boundary may split a multi-byte character.

    ``shard_bytes`` and ``bucket_stretches`` bound the memory per task and do not affect the result.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    texts = select_corpus(docs)
    scan = partial(_scan_shards, length=length, shard_bytes=shard_bytes)
    scanned = save(
        map_batches(texts, scan, f"{_SPAN_SCHEMA}, anchor long", shard_bytes)
    )
    skew_threshold = bucket_stretches // _ANCHORS_PER_BUCKET + 1
    local_spans = save(scanned.rows.filter("anchor IS NULL").drop("anchor"))
    candidates = save(
        _filter_shared_anchors(
            scanned.rows.filter("anchor IS NOT NULL"), skew_threshold
        )
    )
    scanned.discard()
    cross_shard_spans = _find_cross_shard_duplicates(
        _with_content(texts, candidates.rows), length, shard_bytes, skew_threshold
    )
    joined, spans = join_spans(
        texts, unite_spans(read_scratch_tables([local_spans, *cross_shard_spans]))
    )
    candidates.discard()
    remaining_bytes = make_text_udf(docs.sparkSession, _remove_byte_spans, "binary")(
        "text", spans
    )
    n_bytes = F.octet_length("text").cast("long")
    return joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        remaining_bytes.alias("kept"),
    )


@dataclass(frozen=True)
class _Segments:
    """Document segments, each with its document id and start offset.

    A *corpus position* (as in ``first_places``) is one integer that sorts by document, then by byte offset.
    """

    content: RaggedArray
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch) -> _Segments:
        return cls(
            RaggedArray.from_arrow(table["content"]),
            table["doc_id"].to_numpy(),
            table["start"].to_numpy(),
        )

    @cached_property
    def _documents(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.doc_ids, return_inverse=True)

    @cached_property
    def first_places(self) -> np.ndarray:
        return self._documents[1] << 32 | self.starts

    def spans(
        self, positions: np.ndarray, lengths: np.ndarray | int
    ) -> dict[str, np.ndarray]:
        """Return the merged document spans covered by the substrings at the given corpus positions."""
        starts = positions & 0xFFFFFFFF
        doc_indices, starts, ends = merge_spans(
            positions >> 32, starts, starts + lengths
        )
        return {"doc_id": self._documents[0][doc_indices], "start": starts, "end": ends}

    def by_anchor(
        self, offsets: np.ndarray, length: int, gram: int
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Group the substrings at the given content offsets into contiguous segments that share an anchor.

        Return each segment's offset in the content, along with its span and anchor.
        """
        anchors = sliding_min(
            ngram_hashes(self.content.values, gram), length - gram + 1
        )[offsets]
        run_starts, run_lengths = find_consecutive_runs(offsets, anchors)
        row_indices = self.content.rows_at(offsets[run_starts])
        starts = (
            self.starts[row_indices]
            + offsets[run_starts]
            - self.content.offsets[row_indices]
        )
        spans = {
            "doc_id": self.doc_ids[row_indices],
            "start": starts,
            "end": starts + run_lengths + length - 1,
        }
        return offsets[run_starts], spans | {
            "anchor": anchors[run_starts].view(np.int64)
        }


def _compute_corpus_positions(
    content: RaggedArray, start_positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the corpus position of each byte, or -1 where fewer than ``length`` bytes remain in its row."""
    positions = concat_ranges(start_positions, content.lengths)
    tail_lengths = np.minimum(content.lengths, length - 1)
    positions[concat_ranges(content.offsets[1:] - tail_lengths, tail_lengths)] = -1
    return positions


def _iter_shards(
    batch: pa.RecordBatch, length: int, shard_bytes: int
) -> Iterator[_Segments]:
    """Yield the batch as one shard, or as overlapping shards if it is a single long text."""
    texts = RaggedArray.from_arrow(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    if len(texts) > 1:
        yield _Segments(texts, doc_ids, np.zeros(len(texts), np.int64))
        return
    for start in range(0, len(texts.values) - length + 1, shard_bytes):
        chunk = texts.values[start : start + shard_bytes + length - 1]
        yield _Segments(
            RaggedArray(chunk, np.array([0, len(chunk)])), doc_ids, np.array([start])
        )


def _scan_shards(
    batch: pa.RecordBatch, length: int, shard_bytes: int
) -> Iterator[Columns]:
    """Yield each shard's duplicate spans with a null anchor, then its other substrings as anchored segments."""
    for shard in _iter_shards(batch, length, shard_bytes):
        data = shard.content.values
        positions = _compute_corpus_positions(shard.content, shard.first_places, length)
        duplicate_starts = find_duplicate_starts(data, positions, length)
        spans = shard.spans(positions[duplicate_starts], length)
        yield spans | {"anchor": pa.nulls(len(spans["start"]), pa.int64())}

        positions[duplicate_starts] = -1
        yield shard.by_anchor(np.flatnonzero(positions >= 0), length, length // 3)[1]


def _filter_shared_anchors(segments: DataFrame, skew_threshold: int) -> DataFrame:
    """Keep segments with a repeated anchor, setting ``crowded`` if its count exceeds ``skew_threshold``."""
    anchor_counts = segments.groupBy("anchor").count().filter("count > 1")
    return lookup_join(
        segments,
        anchor_counts.select(
            "anchor", (F.col("count") > skew_threshold).alias("crowded")
        ),
        "anchor",
        "inner",
    )


def _with_content(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Add a ``content`` column with each segment's bytes, extracted from its document."""

    def extract_content(batch: pa.RecordBatch) -> Iterator[Columns]:
        documents, (row_indices, fields) = RaggedArray.from_arrow(
            batch["text"]
        ), unnest(batch["wanted"])
        starts = documents.clip(row_indices, fields["start"])
        ends = documents.clip(row_indices, fields.pop("end"))
        content = documents.excerpts(starts, ends - starts).to_arrow()
        yield fields | {"doc_id": batch["doc_id"].take(row_indices), "content": content}

    segments_agg = F.collect_list(F.struct("start", "end", "anchor", "crowded")).alias(
        "wanted"
    )
    joined = texts.join(segments.groupBy("doc_id").agg(segments_agg), "doc_id")
    return map_batches(
        joined, extract_content, f"{_SEGMENT_SCHEMA}, crowded boolean", text_bytes=2**17
    )


def _find_cross_shard_duplicates(
    segments: DataFrame, length: int, shard_bytes: int, skew_threshold: int
) -> Iterator[ScratchTable]:
    """Yield tables of the duplicate spans among segments that share an anchor."""
    n_partitions = get_shuffle_partitions(segments.sparkSession)

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(_find_bucket_duplicates(bucket, length, shard_bytes))

    for next_ngram_size in (length - length // 8, length, None):
        candidates = save(segments, all=F.count("*"), crowded=F.count_if("crowded"))
        n_buckets = max(
            candidates.totals["all"] // (skew_threshold * _ANCHORS_PER_BUCKET) + 1,
            4 * n_partitions,
        )
        bucketed = candidates.rows.filter("NOT crowded").select(
            "doc_id",
            "start",
            "content",
            F.pmod("anchor", F.lit(n_buckets)).alias("bucket"),
        )
        yield save(bucketed.groupBy("bucket").applyInArrow(merge_bucket, _SPAN_SCHEMA))
        if not candidates.totals["crowded"]:
            candidates.discard()
            return
        skewed = candidates.rows.filter("crowded").select(
            "content", F.struct("doc_id", "start").alias("place")
        )
        distinct = save(
            skewed.groupBy("content").agg(
                F.min("place").alias("first"), F.count("*").alias("copies")
            )
        )
        duplicates = lookup_join(
            skewed, distinct.rows.filter("copies > 1"), "content", "inner"
        ).filter("place > first")
        yield save(
            duplicates.selectExpr("place.*", "place.start + length(content) AS end")
        )
        candidates.discard()
        split = partial(_split_segments, length=length, gram=next_ngram_size)
        segments = _filter_shared_anchors(
            map_batches(
                distinct.rows.select("first.*", "content"), split, _SEGMENT_SCHEMA
            ),
            skew_threshold,
        )


def _split_segments(batch: pa.RecordBatch, length: int, gram: int) -> Iterator[Columns]:
    segments = _Segments.from_arrow(batch)
    substring_starts = np.flatnonzero(
        _compute_corpus_positions(segments.content, segments.first_places, length) >= 0
    )
    offsets, subsegments = segments.by_anchor(substring_starts, length, gram)
    lengths = subsegments.pop("end") - subsegments["start"]
    yield subsegments | {
        "content": segments.content.excerpts(offsets, lengths).to_arrow()
    }


def _find_bucket_duplicates(
    bucket: pa.Table, length: int, shard_bytes: int
) -> dict[str, np.ndarray]:
    """Return the duplicate spans among a bucket's segments. Identical segments are sorted only once."""
    segments = _Segments.from_arrow(bucket)
    encoded = bucket["content"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct = RaggedArray.from_arrow(encoded.dictionary)
    first_positions = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, codes, segments.first_places)
    is_duplicate = segments.first_places > first_positions[codes]

    positions = _compute_corpus_positions(distinct, first_positions, length)
    merged = SortedStrings(positions[:0], positions[:0])
    duplicate_positions = []
    for row_slice in slice_by_size(distinct.lengths, shard_bytes):
        shard = slice(
            distinct.offsets[row_slice.start], distinct.offsets[row_slice.stop]
        )
        strings, local_duplicates = deduplicate_strings(
            distinct.values[shard], positions[shard], length
        )
        strings = SortedStrings(strings.starts + shard.start, strings.places)
        merged, cross_shard_duplicates = merge_strings(
            distinct.values, merged, strings, length
        )
        duplicate_positions += [
            positions[shard][local_duplicates],
            cross_shard_duplicates,
        ]

    duplicate_positions = np.concatenate(duplicate_positions)
    lengths = np.concatenate(
        [
            segments.content.lengths[is_duplicate],
            np.full(len(duplicate_positions), length),
        ]
    )
    return segments.spans(
        np.concatenate([segments.first_places[is_duplicate], duplicate_positions]),
        lengths,
    )


def _remove_byte_spans(text: pa.Array, spans: pa.ListArray) -> pa.Array:
    texts, (row_indices, fields) = RaggedArray.from_arrow(text), unnest(spans)
    return remove_spans(
        texts,
        texts.clip(row_indices, fields["start"]),
        texts.clip(row_indices, fields["end"]),
    ).to_arrow()
