"""Find and remove passages that are exact or near duplicates of those in an earlier document.

1. For each hash function, compact windows group a text's passages by min-hash.
2. A min-hash shared by several documents is assigned a *source*: its first occurrence. Windows are
   joined only to the source, which avoids an all-pairs join for very common passages.
3. The window intervals are overlaid, and passages that collide under enough functions become candidates.
4. Each candidate is verified against the aligned passage in each of its sources.
5. A candidate with unmatched words is compared with all earlier candidates that could match it, using
   :mod:`reviewmart.llm.passage_search`, so a non-matching source cannot mask a match in another document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import (
    find_consecutive_runs,
    coverage,
    ngram_hashes,
    merge_spans,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from reviewmart.llm.compact_windows import WindowFinder
from reviewmart.llm.passage_rule import PassageMatchRule
from reviewmart.llm.passage_search import CHUNK_SCHEMA, search_pieces
from reviewmart.llm.ragged import RaggedArray, nest, unnest
from reviewmart.llm.spans import join_spans, remove_spans, unite_spans
from reviewmart.llm.tasks import (
    SLICE_BYTES,
    Columns,
    slice_by_size,
    get_byte_lengths,
    select_corpus,
    map_batches,
    make_text_udf,
)
from reviewmart.llm.words import PUNCTUATION_ATTACHED, split_words
from reviewmart.sources.scratch import save

_OCCURRENCE_SCHEMA = "min_hash long, doc_id long, centre int"
_WINDOW_SCHEMA = f"{_OCCURRENCE_SCHEMA}, first int, last int"
_HITS_SCHEMA = (
    "doc_id long, hits array<struct<first: int, last: int, source: long, shift: int>>"
)
_CANDIDATE_TYPE = (
    "struct<doc_id: long, start: long, shift: long, shingles: binary, marks: binary>"
)
_VERIFY_REQUEST_SCHEMA = f"source long, suspects array<{_CANDIDATE_TYPE}>"
_VERIFIED_SPAN_SCHEMA = "doc_id long, start long, end long, exact byte"

_PASSAGES_PER_CHUNK = 128
_PASSAGE_BATCH_SIZE = 4096


def find_duplicate_passages(
    docs: DataFrame, rule: PassageMatchRule = PassageMatchRule()
) -> DataFrame:
    """Return ``(doc_id, spans)`` for documents with passages that match one in a document with a smaller ID.

    Spans are zero-based word offsets. Words are split on ASCII whitespace, with A-Z lowercased.
    First occurrences and duplicates within a single document are never reported. Texts shorter
    than one passage, including null and empty texts, have no spans.
    """
    texts = select_corpus(docs)
    occurrences = map_batches(
        texts, partial(_find_first_occurrences, rule=rule), _OCCURRENCE_SCHEMA
    )
    doc_id_bounds = [F.min("doc_id").alias("source"), F.max("doc_id").alias("latest")]
    min_hash_stats = occurrences.groupBy("min_hash").agg(
        *doc_id_bounds, F.min_by("centre", "doc_id").alias("there")
    )
    sources = save(min_hash_stats.filter("source < latest").drop("latest"))

    windows = map_batches(
        texts, partial(_emit_minhash_windows, rule=rule), _WINDOW_SCHEMA
    )
    hit = F.struct("first", "last", "source", F.expr("there - centre AS shift")).alias(
        "hit"
    )
    # Most windows have no source, so hashing the sources is cheaper than sorting the windows.
    collisions = save(
        windows.join(sources.rows.hint("shuffle_hash"), "min_hash").select(
            "doc_id", hit
        )
    )
    sources.discard()

    hits_by_doc = collisions.rows.groupBy("doc_id").agg(
        F.collect_list("hit").alias("hits")
    )
    hits = save(
        map_batches(
            hits_by_doc, partial(_find_candidate_collisions, rule=rule), _HITS_SCHEMA
        )
    )
    collisions.discard()

    # Force a sort-merge join: the planner would broadcast hits based on disk size, but they are far larger in memory.
    candidate_docs = texts.join(hits.rows.hint("merge"), "doc_id")
    requests = save(
        map_batches(
            candidate_docs,
            partial(_extract_candidates, rule=rule),
            _VERIFY_REQUEST_SCHEMA,
        )
    )
    requests_with_text = requests.rows.join(
        texts.withColumnRenamed("doc_id", "source"), "source"
    )
    verified_spans = save(
        map_batches(
            requests_with_text,
            partial(_verify_candidates, rule=rule),
            _VERIFIED_SPAN_SCHEMA,
        )
    )
    requests.discard()

    spans_by_doc = verified_spans.rows.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "exact")).alias("spans")
    )
    chunks = save(
        map_batches(
            candidate_docs.join(spans_by_doc, "doc_id", "left"),
            partial(_pieces, rule=rule),
            CHUNK_SCHEMA,
        )
    )
    hits.discard()

    spans = unite_spans(
        verified_spans.rows.drop("exact").unionByName(search_pieces(chunks.rows, rule))
    )
    chunks.discard()
    verified_spans.discard()
    passages = F.filter("spans", lambda span: span["end"] - span["start"] >= rule.words)
    return spans.withColumn("spans", passages).filter(F.size("spans") > 0)


def remove_passages(
    docs: DataFrame, passages: DataFrame, spans_column: str | None = None
) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`find_duplicate_passages` removed from ``text``.

    Whitespace following a span is also removed. Everything else is preserved, including null texts.
    If ``spans_column`` is given, the spans are stored in that column.
    """
    joined, spans = join_spans(docs, passages)
    text = docs["text"]
    deduped_text = make_text_udf(docs.sparkSession, _remove_word_spans, "string")(
        text, spans
    )
    columns = {name: docs[f"`{name}`"] for name in docs.columns} | {
        "text": F.when(text.isNotNull(), deduped_text)
    }
    if spans_column:
        columns[spans_column] = spans
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _shingles(text: pa.Array, rule: PassageMatchRule) -> RaggedArray:
    texts = RaggedArray.from_arrow(text)
    lowercased = RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )
    return split_words(lowercased, PUNCTUATION_ATTACHED).hashes.grams(
        rule.shingle_words
    )


def _compute_minhash_windows(text: pa.Array, rule: PassageMatchRule) -> np.ndarray:
    """Return the min-hash, row, centre, and first and last start of every window for each hash function."""
    shingles = _shingles(text, rule)
    finder = WindowFinder(shingles, rule.shingles)
    results = []
    for seed in mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64)):
        # Shingles are already hashed, so any odd multiplier gives a new random permutation.
        hashes = shingles.values * (seed | 1)
        windows = finder.windows(hashes)
        min_hashes = hashes[shingles.offsets[windows[0]] + windows[1]]
        results.append(np.vstack([min_hashes.view(np.int64), windows]))
    return np.hstack(results)


def _emit_minhash_windows(
    batch: pa.RecordBatch, rule: PassageMatchRule
) -> Iterator[Columns]:
    min_hashes, rows, centres, first_starts, last_starts = _compute_minhash_windows(
        batch["text"], rule
    )
    yield dict(
        min_hash=min_hashes,
        doc_id=batch["doc_id"].take(rows),
        centre=centres,
        first=first_starts,
        last=last_starts,
    )


def _find_first_occurrences(
    batch: pa.RecordBatch, rule: PassageMatchRule
) -> Iterator[Columns]:
    """Yield the first window centre of each min-hash in each document."""
    min_hashes, rows, centres, _, _ = _compute_minhash_windows(batch["text"], rule)
    order = np.argsort(min_hashes + rows)
    run_starts, _ = find_runs(min_hashes[order], rows[order])
    unique_indices = order[run_starts]
    first_centres = np.minimum.reduceat(centres[order], run_starts)
    yield dict(
        min_hash=min_hashes[unique_indices],
        doc_id=batch["doc_id"].take(rows[unique_indices]),
        centre=first_centres,
    )


class _Collisions(NamedTuple):
    """Colliding windows, each with its batch row, its source, and the shift that aligns the two.

    ``[starts, ends)`` are ranges of passage starts, indexed into the batch's flattened shingles.
    """

    rows: np.ndarray
    sources: np.ndarray
    is_own_source: np.ndarray
    shifts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def only(self, selection: np.ndarray) -> _Collisions:
        return _Collisions(*(values[selection] for values in self))

    def joined(self) -> _Collisions:
        """Merge adjacent windows that have the same source and shift."""
        hits = self.only(np.lexsort([self.shifts, self.rows, self.sources]))
        run_starts, sizes = find_runs(hits.sources, hits.rows, hits.shifts)
        alignments, starts, ends = merge_spans(
            segment_ids(sizes), hits.starts, hits.ends
        )
        return hits.only(run_starts[alignments])._replace(starts=starts, ends=ends)

    def hold_any(self, passage_mask: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(passage_mask)
        return prefix_sums[self.ends] > prefix_sums[self.starts]


def _find_candidate_collisions(
    batch: pa.RecordBatch, rule: PassageMatchRule
) -> Iterator[Columns]:
    """Keep hits containing a passage that meets the collision threshold, dropping documents with none."""
    rows, hit = unnest(batch["hits"])
    boundaries, boundary_indices = np.unique(
        (rows << 32) + [hit["first"], hit["last"] + 1], return_inverse=True
    )
    starts, ends = boundary_indices.reshape(2, -1)
    prefix_sums = lengths_to_offsets(
        coverage(len(boundaries), starts, ends) >= rule.collisions
    )
    has_candidate = prefix_sums[ends] > prefix_sums[starts]
    rows, sizes = np.unique(rows[has_candidate], return_counts=True)
    yield dict(
        doc_id=batch["doc_id"].take(rows),
        hits=nest(sizes, **{name: hit[name][has_candidate] for name in hit}),
    )


def _read_collisions(
    batch: pa.RecordBatch, shingles: RaggedArray, rule: PassageMatchRule
) -> _Collisions:
    rows, hit = unnest(batch["hits"])
    is_own_source = hit["source"] == batch["doc_id"].to_numpy()[rows]
    row_offsets = shingles.offsets[rows]
    bounds = row_offsets + [hit["first"], hit["last"] + 1]
    # Rows with the same ID but different text receive each other's hits, which may be out of bounds.
    in_bounds = hit["last"] + rule.shingles <= shingles.lengths[rows]
    return _Collisions(rows, hit["source"], is_own_source, hit["shift"], *bounds).only(
        in_bounds
    )


def _extract_candidates(
    batch: pa.RecordBatch, rule: PassageMatchRule
) -> Iterator[Columns]:
    """Yield excerpts containing candidate passages, grouped by the source to verify them against."""
    shingles = _shingles(batch["text"], rule)
    hits = _read_collisions(batch, shingles, rule)
    is_candidate = (
        coverage(len(shingles.values), hits.starts, hits.ends) >= rule.collisions
    )

    hits = hits.only(~hits.is_own_source).joined()
    hits = hits.only(hits.hold_any(is_candidate))
    counts = hits.ends - hits.starts
    candidate_mask = is_candidate[concat_ranges(hits.starts, counts)].view(np.uint8)

    run_starts, sizes = find_runs(hits.sources)
    candidates = nest(
        sizes,
        doc_id=batch["doc_id"].take(hits.rows),
        start=hits.starts - shingles.offsets[hits.rows],
        shift=hits.shifts.astype(np.int64),
        shingles=_truncate_to_32_bits(shingles)
        .excerpts(hits.starts, counts + rule.shingles - 1)
        .to_arrow(),
        marks=RaggedArray(candidate_mask, lengths_to_offsets(counts)).to_arrow(),
    )
    yield {"source": hits.sources[run_starts], "suspects": candidates}


def _truncate_to_32_bits(shingles: RaggedArray) -> RaggedArray:
    """Truncate shingle hashes to 32 bits, which is enough to distinguish them within a pair of passages."""
    return RaggedArray(shingles.values.astype(np.uint32), shingles.offsets)


def _verify_candidates(
    batch: pa.RecordBatch, rule: PassageMatchRule
) -> Iterator[Columns]:
    """Yield spans that match their source. Every passage in an ``exact`` span is identical to an earlier one."""
    source_ids = batch["source"].to_numpy()
    _, unique_indices, source_rows = np.unique(
        source_ids, return_index=True, return_inverse=True
    )
    sources = _truncate_to_32_bits(_shingles(batch["text"].take(unique_indices), rule))
    source_hashes = ngram_hashes(sources.values, rule.shingles)
    candidates = batch["suspects"].flatten()
    request_rows = segment_ids(batch["suspects"].value_lengths().to_numpy())

    for batch_slice in slice_by_size(
        get_byte_lengths(candidates.field("shingles")), SLICE_BYTES
    ):
        doc_ids, starts, shifts, shingles, candidate_mask = candidates[
            batch_slice
        ].flatten()
        excerpts = RaggedArray.from_arrow(shingles, np.uint32)
        candidate_mask = RaggedArray.from_arrow(candidate_mask)
        doc_ids = doc_ids.to_numpy()
        request_idx = request_rows[batch_slice]
        positions = np.flatnonzero(candidate_mask.values)
        excerpt_idx = candidate_mask.rows_at(positions)
        relative_starts = positions - candidate_mask.offsets[excerpt_idx]
        source_idx = source_rows[request_idx][excerpt_idx]
        word_starts = starts.to_numpy()[excerpt_idx] + relative_starts
        candidate_starts = excerpts.offsets[excerpt_idx] + relative_starts
        aligned_starts = np.clip(
            word_starts + shifts.to_numpy()[excerpt_idx],
            0,
            sources.lengths[source_idx] - rule.shingles,
        )
        source_starts = sources.offsets[source_idx] + aligned_starts
        candidate_hashes = ngram_hashes(excerpts.values, rule.shingles)[
            candidate_starts
        ]

        eligible_idx = np.flatnonzero(
            (source_ids[request_idx] < doc_ids)[excerpt_idx] & (aligned_starts >= 0)
        )
        is_exact = (
            candidate_hashes[eligible_idx] == source_hashes[source_starts[eligible_idx]]
        )
        exact_idx = eligible_idx[is_exact]
        inexact_idx = eligible_idx[~is_exact]
        matched_idx, span_starts, span_ends = merge_spans(
            excerpt_idx[exact_idx], word_starts[exact_idx], word_starts[exact_idx] + 1
        )
        yield dict(
            doc_id=doc_ids[matched_idx],
            start=span_starts,
            end=span_ends + rule.words - 1,
            exact=np.ones_like(span_ends),
        )

        match_starts, match_ends = word_starts[inexact_idx] + _find_duplicate_bounds(
            excerpts.values,
            candidate_starts[inexact_idx],
            sources.values,
            source_starts[inexact_idx],
            rule,
        )
        is_similar = match_starts < match_ends
        matched_idx, span_starts, span_ends = merge_spans(
            excerpt_idx[inexact_idx][is_similar],
            match_starts[is_similar],
            match_ends[is_similar],
        )
        yield dict(
            doc_id=doc_ids[matched_idx],
            start=span_starts,
            end=span_ends,
            exact=np.zeros_like(span_ends),
        )


def _pieces(batch: pa.RecordBatch, rule: PassageMatchRule) -> Iterator[Columns]:
    """Yield chunks of passages that meet the collision threshold, excluding verified exact duplicates."""
    shingles = _shingles(batch["text"], rule)
    hits = _read_collisions(batch, shingles, rule)
    num_shingles = len(shingles.values)
    cross_doc_hits = hits.only(~hits.is_own_source)
    word_counts = shingles.lengths + rule.shingle_words - 1
    word_offsets = lengths_to_offsets(word_counts)

    rows, span = unnest(batch["spans"])
    in_bounds = span["end"] <= word_counts[rows]
    rows = rows[in_bounds]
    span_starts = span["start"][in_bounds]
    span_ends = span["end"][in_bounds]
    is_exact = span["exact"][in_bounds] > 0
    duplicate_mask = (
        coverage(word_offsets[-1], *(word_offsets[rows] + [span_starts, span_ends])) > 0
    )
    is_exact_duplicate = (
        coverage(
            num_shingles,
            *(shingles.offsets[rows] + [span_starts, span_ends - rule.words + 1])[
                :, is_exact
            ],
        )
        > 0
    )

    passages = np.flatnonzero(
        (coverage(num_shingles, hits.starts, hits.ends) >= rule.collisions)
        & ~is_exact_duplicate
    )
    rows = shingles.rows_at(passages)
    starts = passages - shingles.offsets[rows]
    word_starts = word_offsets[rows] + starts
    duplicate_prefix_sums = lengths_to_offsets(duplicate_mask)
    is_unresolved = (
        coverage(num_shingles, cross_doc_hits.starts, cross_doc_hits.ends)[passages]
        >= rule.collisions
    )
    is_unresolved &= (
        duplicate_prefix_sums[word_starts + rule.words]
        - duplicate_prefix_sums[word_starts]
        < rule.words
    )

    _, sizes = find_consecutive_runs(passages, rows)
    chunk_starts, counts = find_runs(
        segment_ids(sizes),
        concat_ranges(np.zeros_like(sizes), sizes) // _PASSAGES_PER_CHUNK,
    )
    excerpts = shingles.excerpts(passages[chunk_starts], counts + rule.shingles - 1)
    doc_ids = batch["doc_id"].to_numpy()[rows[chunk_starts]]
    starts = starts[chunk_starts]
    positions = concat_ranges(starts, excerpts.lengths).view(np.uint64)
    content_hashes = np.add.reduceat(
        mix64(excerpts.values + positions), excerpts.offsets[:-1]
    )
    yield dict(
        piece=(content_hashes + mix64(doc_ids.view(np.uint64))).view(np.int64),
        doc_id=doc_ids,
        start=starts,
        shingles=excerpts.to_arrow(),
        cut=RaggedArray(duplicate_mask.view(np.uint8), word_offsets)
        .excerpts(word_starts[chunk_starts], counts + rule.words - 1)
        .to_arrow(),
        seeks=np.logical_or.reduceat(is_unresolved, chunk_starts),
    )


def _find_duplicate_bounds(
    candidate_shingles: np.ndarray,
    candidate_starts: np.ndarray,
    source_shingles: np.ndarray,
    source_starts: np.ndarray,
    rule: PassageMatchRule,
) -> np.ndarray:
    """Return the start and end word offsets of the duplicate span in each candidate passage. Candidate-source
    pairs are given by their starts in the two shingle arrays. Both offsets are 0 if the pair does not match.
    """
    bounds = np.zeros((2, len(candidate_starts)), np.int64)
    for batch_start in range(0, len(candidate_starts), _PASSAGE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
        candidates = sliding_window_view(candidate_shingles, rule.shingles)[
            candidate_starts[batch_slice]
        ]
        sources = sliding_window_view(source_shingles, rule.shingles)[
            source_starts[batch_slice]
        ]
        union_sizes = _count_distinct(np.hstack([candidates, sources]))
        intersection_sizes = (
            _count_distinct(candidates) + _count_distinct(sources) - union_sizes
        )
        matched_idx = np.flatnonzero(
            intersection_sizes / union_sizes >= rule.similarity
        )
        is_shared = (
            candidates[matched_idx, :, None] == sources[matched_idx, None, :]
        ).any(axis=2)
        bounds[:, batch_start + matched_idx] = is_shared.argmax(
            axis=1
        ), rule.words - is_shared[:, ::-1].argmax(axis=1)
    return bounds


def _count_distinct(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)


def _remove_word_spans(text: pa.Array, spans: pa.ListArray) -> pa.Array:
    texts, (rows, span) = RaggedArray.from_arrow(text), unnest(spans)
    words = split_words(texts, PUNCTUATION_ATTACHED)
    word_starts = np.append(words.starts, len(texts.values))
    starts, ends = (
        np.minimum(
            word_starts[words.hashes.clip(rows, span[bound])], texts.offsets[rows + 1]
        )
        for bound in ("start", "end")
    )
    return remove_spans(texts, starts, ends).to_arrow().view(pa.string())
