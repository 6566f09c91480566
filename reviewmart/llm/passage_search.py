"""Compare unresolved passages with all earlier passages that could match them.

Consecutive passages are grouped into *chunks* (``pieces``). Identical chunks are deduplicated, keeping
the earliest. A *probe* is a chunk that may still contain undetected duplicate words. Its join *keys* are
rare shingles, at least one of which a *candidate* must contain to match it and extend its duplicate spans.

Keys with the same earliest candidate form a *bucket* (the ``cell`` column), in which each of their probes
and candidates appears once. Within a bucket, keys are reselected from the candidates' shingles, and a probe
stops as soon as it is resolved. This avoids materializing a table of pairs without missing a relevant pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import (
    find_consecutive_runs,
    coverage,
    merge_spans,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from reviewmart.llm.passage_rule import PassageMatchRule
from reviewmart.llm.ragged import RaggedArray, nest, unnest
from reviewmart.llm.tasks import (
    Columns,
    slice_by_size,
    get_byte_lengths,
    map_batches,
    get_shuffle_partitions,
)
from reviewmart.operators.frames import union_all
from reviewmart.operators.skew import lookup_join, get_top_k_per_group
from reviewmart.sources.scratch import ScratchTable, read_scratch_tables, save

# ``cut`` is a mask of the known duplicate words. Only chunks with ``seeks`` set are searched for more.
_CONTENT_SCHEMA = "piece long, doc_id long, start long, shingles binary, cut binary"
CHUNK_SCHEMA = f"{_CONTENT_SCHEMA}, seeks boolean"

_POSTING_SCHEMA = "shingle long, doc_id long, piece long, place int, fewest int"
_SHINGLE_STATS_TYPE = "array<struct<place: int, holders: long, fewest: int>>"
_PROBE_SCHEMA = (
    f"{_CONTENT_SCHEMA}, known {_SHINGLE_STATS_TYPE}, keys array<struct<shingle: long>>"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"

_SHINGLE_BATCH_BYTES = 2**17
_PAIR_BATCH_SIZE = 512


def search_pieces(
    pieces: DataFrame, rule: PassageMatchRule, earliest: int = 128, tile_rows: int = 512
) -> DataFrame:
    """Return ``(doc_id, start, end)`` for additional word spans that duplicate chunks of earlier documents.

    The first ``earliest`` candidates resolve most probes in a large bucket. Remaining probes are compared with
    all candidates, in tiles of about ``tile_rows`` rows per side. Neither parameter affects the result.
    """
    pieces = pieces.withColumn("content", F.xxhash64("shingles"))
    chunks_with_source = lookup_join(
        pieces,
        _find_shared_keys(pieces, "content").select("content", "source"),
        "content",
    )
    is_copy = F.expr("(doc_id > source) IS TRUE")
    flagged_chunks = save(
        chunks_with_source.withColumn("is_copy", is_copy).drop("content", "source")
    )
    end_expr = f"start + length(shingles) div 8 + {rule.shingle_words - 1} AS end"
    span_tables = [
        save(
            flagged_chunks.rows.filter("is_copy").selectExpr(
                "doc_id", "start", end_expr
            )
        )
    ]
    distinct_chunks = flagged_chunks.rows.filter("NOT is_copy").drop("is_copy")

    # Without join hints, the planner would estimate one posting per chunk and broadcast the postings.
    unresolved_chunks = distinct_chunks.filter("seeks")
    shared_shingles = _find_shared_keys(
        _postings(distinct_chunks, rule), "shingle", F.min("fewest").alias("fewest")
    ).hint("shuffle_hash")
    matched_postings = lookup_join(
        _postings(unresolved_chunks, rule).drop("fewest"),
        shared_shingles,
        "shingle",
        "inner",
    ).filter("source < doc_id")
    shingle_stats = matched_postings.groupBy("piece").agg(
        F.collect_list(F.struct("place", "holders", "fewest")).alias("known")
    )
    probes = _build_probes(
        unresolved_chunks.join(shingle_stats.hint("merge"), "piece").withColumn(
            "spans", F.array().cast(_SPANS_TYPE)
        ),
        rule,
    )

    if probes.totals["size"]:
        span_tables += _search_buckets(
            probes.rows, distinct_chunks, rule, earliest, tile_rows
        )
    probes.discard()
    flagged_chunks.discard()
    return read_scratch_tables(span_tables)


def _find_shared_keys(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return keys found in multiple documents, with the earliest as ``source`` and the row count as ``holders``."""
    base_aggs = [
        F.min("doc_id").alias("source"),
        F.max("doc_id").alias("latest"),
        F.count("*").alias("holders"),
    ]
    return (
        df.groupBy(key)
        .agg(*base_aggs, *extra_aggs)
        .filter("source < latest")
        .drop("latest")
    )


def _build_probes(pieces: DataFrame, rule: PassageMatchRule) -> ScratchTable:
    """Merge ``spans`` into the ``cut`` mask and return the chunks that remain unresolved, with their probe keys."""

    def emit_probes(input_batch: pa.RecordBatch) -> Iterator[Columns]:
        for batch, shingles in _iter_shingle_batches(input_batch):
            rows, shingle_stats = unnest(batch["known"])
            frequencies, min_distinct = np.zeros((2, len(shingles.values)), np.int64)
            positions = shingles.offsets[rows] + shingle_stats["place"]
            frequencies[positions], min_distinct[positions] = (
                shingle_stats["holders"],
                shingle_stats["fewest"],
            )

            word_masks, (rows, span) = RaggedArray.from_arrow(
                batch["cut"], bool
            ), unnest(batch["spans"])
            base_offsets = word_masks.offsets[rows] - batch["start"].to_numpy()[rows]
            duplicate_mask = word_masks.values | (
                coverage(
                    len(word_masks.values),
                    base_offsets + span["start"],
                    base_offsets + span["end"],
                )
                > 0
            )

            key_positions, _ = _select_probe_keys(
                shingles, duplicate_mask, frequencies, min_distinct, rule
            )
            rows, sizes = np.unique(shingles.rows_at(key_positions), return_counts=True)
            yield {
                name: batch[name].take(rows)
                for name in ("piece", "doc_id", "start", "shingles", "known")
            } | {
                "cut": RaggedArray(duplicate_mask.view(np.uint8), word_masks.offsets)
                .to_arrow()
                .take(rows),
                "keys": nest(
                    sizes, shingle=shingles.values[key_positions].view(np.int64)
                ),
            }

    return save(map_batches(pieces, emit_probes, _PROBE_SCHEMA), size=F.count("*"))


def _search_buckets(
    probes: DataFrame,
    pieces: DataFrame,
    rule: PassageMatchRule,
    earliest: int,
    tile_rows: int,
) -> list[ScratchTable]:
    """Match probes against the earliest candidates in their buckets, then unresolved probes against all of them."""
    keys = probes.select(F.inline("keys"), "doc_id", "piece")
    postings = _postings(pieces, rule).select(*keys.columns)
    candidates = save(postings.join(keys.hint("shuffle_hash"), "shingle", "left_semi"))
    buckets = candidates.rows.groupBy("shingle").agg(
        F.min(F.struct("doc_id", "piece"))["piece"].alias("cell")
    )
    members = save(
        lookup_join(
            _union_probes_and_candidates(keys, candidates.rows), buckets, "shingle"
        )
        .drop("shingle")
        .distinct()
    )
    candidates.discard()

    bucket_probes = members.rows.filter("seeks")
    bucket_candidates = members.rows.filter("NOT seeks")
    earliest_candidates = get_top_k_per_group(
        bucket_candidates, ["cell"], ["doc_id", "piece"], earliest
    ).drop("place")
    span_tables = [
        _run_tiled_search(
            _union_probes_and_candidates(bucket_probes, earliest_candidates),
            _union_probes_and_candidates(probes, pieces),
            rule,
            tile_rows,
        )
    ]

    large_buckets = (
        bucket_candidates.groupBy("cell").count().filter(F.col("count") > earliest)
    )
    large_bucket_probes = save(
        lookup_join(bucket_probes, large_buckets, "cell", "left_semi"),
        size=F.count("*"),
    )
    if large_bucket_probes.totals["size"]:
        spans_by_chunk = (
            span_tables[0]
            .rows.groupBy("piece")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )
        unresolved_probes = _build_probes(
            probes.join(large_bucket_probes.rows, "piece", "left_semi").join(
                spans_by_chunk, "piece", "left"
            ),
            rule,
        )
        if unresolved_probes.totals["size"]:
            bucket_probes = large_bucket_probes.rows.join(
                unresolved_probes.rows, "piece", "left_semi"
            )
            span_tables.append(
                _run_tiled_search(
                    _union_probes_and_candidates(bucket_probes, bucket_candidates),
                    _union_probes_and_candidates(unresolved_probes.rows, pieces),
                    rule,
                    tile_rows,
                )
            )
        unresolved_probes.discard()
    large_bucket_probes.discard()
    members.discard()
    return span_tables


def _union_probes_and_candidates(probes: DataFrame, holders: DataFrame) -> DataFrame:
    return union_all(
        [
            probes.withColumn("seeks", F.lit(True)),
            holders.withColumn("seeks", F.lit(False)),
        ]
    )


def _run_tiled_search(
    members: DataFrame, pieces: DataFrame, rule: PassageMatchRule, tile_rows: int
) -> ScratchTable:
    """Search each bucket by hash-partitioning its probes and candidates, with one tile per pair of partitions."""
    is_probe = F.col("seeks")
    partition_counts = members.groupBy("cell").agg(
        F.ceil(F.count_if(is_probe) / tile_rows).alias("asking"),
        F.ceil(F.count_if(~is_probe) / tile_rows).alias("holding"),
    )
    partitioned_members = (
        lookup_join(members, partition_counts, "cell")
        .filter("asking > 0")
        .selectExpr(
            "cell",
            "piece",
            "seeks",
            "pmod(xxhash64(piece), if(seeks, asking, holding)) AS own",
            "if(seeks, holding, asking) AS others",
        )
    )
    assignments = save(partitioned_members, size=F.sum("others"))

    num_partitions = get_shuffle_partitions(members.sparkSession)
    contents = pieces.select(
        "piece",
        "seeks",
        "doc_id",
        "start",
        "shingles",
        F.when(is_probe, F.col("cut")).alias("cut"),
    )
    tile = F.expr(
        "if(seeks, xxhash64(cell, own, other), xxhash64(cell, other, own)) AS tile"
    )
    tiled = (
        contents.join(assignments.rows.hint("shuffle_hash"), ["piece", "seeks"])
        .withColumn("other", F.explode(F.expr("sequence(0L, others - 1)")))
        .select(*contents.columns, tile)
        .withColumn(
            "group",
            F.pmod(
                "tile",
                F.lit(assignments.totals["size"] // tile_rows + 4 * num_partitions),
            ),
        )
    )

    def search_group(group: pa.Table) -> pa.Table:
        return _search_tiles(group, rule)

    grouped = tiled.repartition(num_partitions, "group").groupBy("group")
    spans = save(
        grouped.applyInArrow(
            search_group, "piece long, doc_id long, start long, end long"
        )
    )
    assignments.discard()
    return spans


def _search_tiles(group: pa.Table, rule: PassageMatchRule) -> pa.Table:
    """Return each probe's new duplicate spans, matched against earlier candidates in its tile."""
    probes = group.filter(group["seeks"])
    candidates = group.filter(pc.invert(group["seeks"]))
    spans = (
        _find_duplicate_spans(probes, _InvertedIndex(candidates, rule))
        if len(candidates)
        else []
    )
    return pa.table(
        list(np.hstack([np.empty((4, 0), np.int64), *spans])),
        ["piece", "doc_id", "start", "end"],
    )


def _find_duplicate_spans(
    probes: pa.Table, holders: _InvertedIndex
) -> Iterator[np.ndarray]:
    for input_batch in probes.combine_chunks().to_batches():
        for batch, shingles in _iter_shingle_batches(input_batch):
            word_masks = RaggedArray.from_arrow(batch["cut"], bool)
            new_duplicates = np.flatnonzero(
                holders.cut_from(batch, shingles, word_masks) > word_masks.values
            )
            run_starts, sizes = find_consecutive_runs(
                new_duplicates, word_masks.rows_at(new_duplicates)
            )
            rows = word_masks.rows_at(new_duplicates[run_starts])
            chunk_id, doc_id, start = (
                batch[name].to_numpy()[rows] for name in ("piece", "doc_id", "start")
            )
            start += new_duplicates[run_starts] - word_masks.offsets[rows]
            yield np.stack([chunk_id, doc_id, start, start + sizes])


class _InvertedIndex:
    """Index from (tile, shingle) to candidate chunks, with posting lists sorted by document ID."""

    def __init__(self, pieces: pa.Table, rule: PassageMatchRule) -> None:
        pieces = pieces.sort_by("doc_id")
        self._rule = rule
        self._doc_ids = pieces["doc_id"].to_numpy()
        self._shingles = shingles = RaggedArray.from_arrow(
            pieces["shingles"], np.uint64
        )
        self._fewest = _count_min_distinct_shingles(shingles, rule)
        self._values, shingle_ids = np.unique(
            _salt_by_tile(shingles, pieces["tile"]), return_inverse=True
        )
        postings = np.sort(shingle_ids * len(shingles) + segment_ids(shingles.lengths))
        self._postings = postings[find_runs(postings)[0]]
        shingle_ids, self._rows = np.divmod(self._postings, len(shingles))
        self._firsts, _ = find_runs(shingle_ids)
        self._least = np.minimum.reduceat(self._fewest[self._rows], self._firsts)

    def cut_from(
        self, probes: pa.RecordBatch, shingles: RaggedArray, words: RaggedArray
    ) -> np.ndarray:
        """Return the duplicate word mask after comparing each probe with the candidates that could extend it."""
        num_candidates = len(self._shingles)
        rows = segment_ids(shingles.lengths)
        salted_shingles = _salt_by_tile(shingles, probes["tile"])
        shingle_ids = np.searchsorted(self._values[:-1], salted_shingles)
        num_earlier = np.searchsorted(self._doc_ids, probes["doc_id"].to_numpy())
        posting_starts = self._firsts[shingle_ids]
        posting_counts = (
            np.searchsorted(
                self._postings, shingle_ids * num_candidates + num_earlier[rows]
            )
            - posting_starts
        )
        posting_counts *= self._values[shingle_ids] == salted_shingles

        duplicate_mask = words.values.copy()
        compared_pairs = np.empty(0, np.int64)
        scan_limit = 1
        while posting_counts.any():
            key_positions, max_distinct = _select_probe_keys(
                shingles,
                duplicate_mask,
                posting_counts,
                self._least[shingle_ids],
                self._rule,
            )
            scan_counts = np.minimum(posting_counts[key_positions], scan_limit)
            key_idx = segment_ids(scan_counts)
            posting_rows = self._rows[
                concat_ranges(posting_starts[key_positions], scan_counts)
            ]
            pairs = np.setdiff1d(
                (rows[key_positions][key_idx] * num_candidates + posting_rows)[
                    self._fewest[posting_rows] <= max_distinct[key_idx]
                ],
                compared_pairs,
            )
            for batch_start in range(0, len(pairs), _PAIR_BATCH_SIZE):
                probe_rows, candidate_rows = np.divmod(
                    pairs[batch_start : batch_start + _PAIR_BATCH_SIZE], num_candidates
                )
                pair_idx, starts, ends = _compare(
                    _take_rows(shingles, probe_rows),
                    _take_rows(self._shingles, candidate_rows),
                    self._rule,
                )
                duplicate_mask[
                    concat_ranges(
                        words.offsets[probe_rows[pair_idx]] + starts, ends - starts
                    )
                ] = True
            posting_counts *= np.isin(
                rows, rows[key_positions[posting_counts[key_positions] > scan_limit]]
            )
            compared_pairs = np.append(compared_pairs, pairs)
            scan_limit = 4 * scan_limit
        return duplicate_mask


def _salt_by_tile(
    shingles: RaggedArray, tiles: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Salt shingle hashes with their tile ID so they do not match across tiles."""
    return shingles.values + np.repeat(
        tiles.to_numpy().view(np.uint64), shingles.lengths
    )


def _take_rows(shingles: RaggedArray, rows: np.ndarray) -> RaggedArray:
    return shingles.excerpts(shingles.offsets[rows], shingles.lengths[rows])


def _iter_shingle_batches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    for batch_slice in slice_by_size(
        get_byte_lengths(batch["shingles"]), _SHINGLE_BATCH_BYTES
    ):
        yield batch[batch_slice], RaggedArray.from_arrow(
            batch["shingles"][batch_slice], np.uint64
        )


def _factorize_shingles(
    shingles: RaggedArray, *sort_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign IDs to each chunk's distinct shingles. Return the ID at each position and each ID's first position."""
    keys = [shingles.values, *sort_keys, segment_ids(shingles.lengths)]
    order = np.lexsort(keys)
    run_starts, sizes = find_runs(*(key[order] for key in keys))
    shingle_ids = np.empty(len(order), np.int32)
    shingle_ids[order] = segment_ids(sizes)
    return shingle_ids, order[run_starts]


def _postings(pieces: DataFrame, rule: PassageMatchRule) -> DataFrame:
    """Explode each chunk into one row per shingle, with the chunk's :func:`_count_min_distinct_shingles` value."""

    def emit_postings(input_batch: pa.RecordBatch) -> Iterator[Columns]:
        for batch, shingles in _iter_shingle_batches(input_batch):
            rows = segment_ids(shingles.lengths)
            yield dict(
                shingle=shingles.values.view(np.int64),
                doc_id=batch["doc_id"].take(rows),
                piece=batch["piece"].take(rows),
                place=np.arange(len(rows)) - shingles.offsets[rows],
                fewest=_count_min_distinct_shingles(shingles, rule)[rows],
            )

    return map_batches(
        pieces.select("piece", "doc_id", "shingles"), emit_postings, _POSTING_SCHEMA
    )


def _count_min_distinct_shingles(
    shingles: RaggedArray, rule: PassageMatchRule
) -> np.ndarray:
    """Return the minimum distinct shingle count across the passages of each chunk."""
    lengths = shingles.lengths
    in_bounds = np.arange(lengths.max()) < lengths[:, None]
    padded = np.full(in_bounds.shape, ~np.uint64(0))
    padded[in_bounds] = shingles.values
    padded.sort(axis=1)
    rows_with_repeats = np.flatnonzero(
        ((padded[:, 1:] == padded[:, :-1]) & in_bounds[:, 1:]).any(axis=1)
    )

    shingles = _take_rows(shingles, rows_with_repeats)
    order = np.argsort(shingles.values, kind="stable")
    sorted_shingles = shingles.values[order]
    repeat_idx = np.flatnonzero(
        (sorted_shingles[1:] == sorted_shingles[:-1]) & (np.diff(order) < rule.shingles)
    )
    repeat_counts = coverage(
        len(order),
        np.maximum(order[repeat_idx + 1] - rule.shingles + 1, 0),
        order[repeat_idx] + 1,
    )
    passage_counts = shingles.lengths - rule.shingles + 1
    min_distinct = np.full(len(lengths), rule.shingles)
    min_distinct[rows_with_repeats] -= np.maximum.reduceat(
        repeat_counts[concat_ranges(shingles.offsets[:-1], passage_counts)],
        lengths_to_offsets(passage_counts)[:-1],
    )
    return min_distinct


def _select_probe_keys(
    shingles: RaggedArray,
    cut: np.ndarray,
    holders: np.ndarray,
    fewest: np.ndarray,
    rule: PassageMatchRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe key positions and, for each key, the maximum distinct shingle count of a match.

    A match can miss only a few shingles, so it must contain one of the passage's rarest (prefix filtering).
    To mark a new duplicate word it must also contain a shingle covering that word, unless the word lies
    between two known duplicates. Neither key set has false negatives, so each passage uses the rarer one.
    """
    starts, word_starts = _find_unresolved_passages(shingles, cut, holders > 0, rule)
    if not len(starts):
        return starts, np.empty(0)
    shingle_ids, first_positions = _factorize_shingles(shingles, holders)
    holders = holders[first_positions]
    fewest = fewest[first_positions]
    unshared_prefix_sums = lengths_to_offsets(
        np.bincount(first_positions[holders == 0], minlength=len(shingle_ids))
    )
    can_match = (
        rule.shingles
        - unshared_prefix_sums[starts + rule.shingles]
        + unshared_prefix_sums[starts]
    ) / rule.shingles >= rule.similarity

    passages = sliding_window_view(shingle_ids, rule.shingles)[starts[can_match]]
    cut = sliding_window_view(cut, rule.words)[word_starts[can_match]]
    by_rarity = np.sort(passages, axis=1)
    missing_counts = np.cumsum(
        np.diff(by_rarity, axis=1, prepend=by_rarity[:, :1]) > 0, axis=1
    )
    max_overlap = missing_counts[:, -1:] + 1 - missing_counts
    size_limits = _compute_max_union_sizes(rule)[max_overlap] - missing_counts
    prefix_frequencies = holders[by_rarity] * (
        np.maximum(max_overlap, fewest[by_rarity]) <= size_limits
    )

    unresolved_frequencies = holders[passages] * ~sliding_window_view(
        cut, rule.shingle_words, axis=1
    ).all(axis=2)
    has_gap = cut[:, 0] + np.count_nonzero(cut[:, 1:] > cut[:, :-1], axis=1) > 1
    use_prefix = (
        has_gap | (prefix_frequencies.sum(axis=1) <= unresolved_frequencies.sum(axis=1))
    )[:, None]
    size_limits *= prefix_frequencies > 0
    max_distinct = np.zeros(len(first_positions), np.int64)
    selected_limits = np.where(
        use_prefix,
        size_limits,
        size_limits.max(axis=1, keepdims=True) * (unresolved_frequencies > 0),
    )
    np.maximum.at(
        max_distinct,
        np.where(use_prefix, by_rarity, passages).ravel(),
        selected_limits.ravel(),
    )
    return first_positions[max_distinct > 0], max_distinct[max_distinct > 0]


def _find_unresolved_passages(
    shingles: RaggedArray,
    cut: np.ndarray,
    is_shared: np.ndarray,
    rule: PassageMatchRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Find passages with an unmarked word in the range from their first shared shingle to their last.

    A match can only mark words in that range. Return the passage starts as shingle offsets and word offsets.
    """
    passage_counts = shingles.lengths - rule.shingles + 1
    starts = concat_ranges(shingles.offsets[:-1], passage_counts)
    word_shifts = segment_ids(passage_counts) * (rule.shingle_words - 1)
    shared_positions = np.flatnonzero(is_shared)
    shared_prefix_sums = lengths_to_offsets(is_shared)
    unmarked_prefix_sums = lengths_to_offsets(~cut)
    has_shared = shared_prefix_sums[starts + rule.shingles] > shared_prefix_sums[starts]
    starts = starts[has_shared]
    word_shifts = word_shifts[has_shared]
    span_starts = shared_positions[shared_prefix_sums[starts]]
    span_ends = (
        shared_positions[shared_prefix_sums[starts + rule.shingles] - 1]
        + rule.shingle_words
    )
    is_unresolved = (
        unmarked_prefix_sums[span_ends + word_shifts]
        > unmarked_prefix_sums[span_starts + word_shifts]
    )
    return starts[is_unresolved], (starts + word_shifts)[is_unresolved]


def _compute_max_union_sizes(rule: PassageMatchRule) -> np.ndarray:
    """Return the largest union size that meets the Jaccard threshold for each intersection size."""
    intersection_sizes = np.arange(rule.shingles + 1)[:, None]
    union_sizes = np.arange(1, 2 * rule.shingles + 1)
    return np.count_nonzero(intersection_sizes / union_sizes >= rule.similarity, axis=1)


def _compare(
    probes: RaggedArray, holders: RaggedArray, rule: PassageMatchRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of chunks, return the spans where a probe passage duplicates any candidate passage."""
    sides = [probes, holders]
    spans = [np.empty((3, 0), np.int64)]
    min_unshared = _count_min_unshared_shingles(
        *sides, rule
    ), _count_min_unshared_shingles(*sides[::-1], rule)
    max_overlap = rule.shingles - np.maximum(*min_unshared)
    passage_indices = sliding_window_view(
        np.arange((probes.lengths + holders.lengths).max()), rule.shingles
    ).copy()
    for row in np.flatnonzero(
        max_overlap / (max_overlap + sum(min_unshared)) >= rule.similarity
    ):
        probe, candidate = (
            side.values[side.offsets[row] : side.offsets[row + 1]] for side in sides
        )
        vocabulary, shingle_ids = np.unique(
            np.concatenate([probe, candidate]), return_inverse=True
        )
        probe_passages = shingle_ids.take(
            passage_indices[: len(probe) - rule.shingles + 1]
        )
        candidate_passages = shingle_ids.take(
            passage_indices[len(probe) : len(shingle_ids) - rule.shingles + 1]
        )
        in_probe = _build_membership_matrix(probe_passages, len(vocabulary))
        in_candidate = _build_membership_matrix(candidate_passages, len(vocabulary))
        intersection_sizes = (in_probe @ in_candidate.T).astype(np.float64)
        matches = (
            intersection_sizes
            / (
                in_probe.sum(axis=1)[:, None]
                + in_candidate.sum(axis=1)
                - intersection_sizes
            )
            >= rule.similarity
        )
        if (matched_starts := np.flatnonzero(matches.any(axis=1))).size:
            is_shared = np.take_along_axis(
                matches[matched_starts] @ in_candidate > 0,
                probe_passages[matched_starts],
                axis=1,
            )
            span_starts = is_shared.argmax(axis=1)
            span_ends = rule.words - is_shared[:, ::-1].argmax(axis=1)
            spans.append(
                np.stack(
                    [
                        np.full_like(matched_starts, row),
                        matched_starts + span_starts,
                        matched_starts + span_ends,
                    ]
                )
            )
    return merge_spans(*np.hstack(spans))


def _count_min_unshared_shingles(
    left: RaggedArray, right: RaggedArray, rule: PassageMatchRule
) -> np.ndarray:
    """For each chunk pair, return a lower bound on the distinct shingles per ``left`` passage absent from ``right``."""
    left_salted, right_salted = (
        side.values + mix64(segment_ids(side.lengths).view(np.uint64))
        for side in (left, right)
    )
    first_positions = np.unique(
        np.concatenate([right_salted, left_salted]), return_index=True
    )[1] - len(right_salted)
    prefix_sums = lengths_to_offsets(
        np.bincount(first_positions[first_positions >= 0], minlength=len(left_salted))
    )
    passage_counts = left.lengths - rule.shingles + 1
    starts = concat_ranges(left.offsets[:-1], passage_counts)
    return np.minimum.reduceat(
        prefix_sums[starts + rule.shingles] - prefix_sums[starts],
        lengths_to_offsets(passage_counts)[:-1],
    )


def _build_membership_matrix(passages: np.ndarray, vocabulary_size: int) -> np.ndarray:
    """Build a binary matrix with one row per passage and a 1 for each shingle it contains."""
    matrix = np.zeros(len(passages) * vocabulary_size, np.float32)
    matrix[(passages + np.arange(0, len(matrix), vocabulary_size)[:, None]).ravel()] = 1
    return matrix.reshape(-1, vocabulary_size)
