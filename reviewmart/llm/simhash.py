"""Near-duplicate document grouping with SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one
segment differs in at most one bit (Zhang et al., 2013). Such segments share a *variant*: the segment
with one bit replaced by a wildcard. An equi-join on variants finds them, and the candidate
fingerprints are grouped into a *bucket* (the ``cell`` column), where exact distances are verified.

Fingerprints are deduplicated first, and variants are generated from distinct segments only, so no
variant has more than two rows. Oversized buckets are split again on their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewmart.llm.components import EDGE_SCHEMA, connected_components, stars
from reviewmart.llm.ragged import unnest
from reviewmart.llm.tasks import Columns, select_corpus, map_batches
from reviewmart.operators.skew import lookup_join
from reviewmart.sources.scratch import ScratchTable, read_scratch_tables, save

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the minimum id in the connected component. A null text or one without words has fingerprint 0
    and is grouped like any other.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        yield {
            "doc_id": batch["doc_id"],
            "fingerprint": [fingerprint(text, shingle_words) for text in texts],
        }

    fingerprints = save(
        map_batches(
            select_corpus(docs), fingerprint_batch, "doc_id long, fingerprint long"
        )
    )
    return group_fingerprints(fingerprints.rows, max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 5_000
) -> DataFrame:
    """Group non-null ``(doc_id, fingerprint)`` rows as described in :func:`find_near_duplicate_groups`.

    ``max_bucket_size`` bounds the work per task and does not affect the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    edge_tables = list(_build_edges(nodes, max_distance, max_bucket_size))
    parents = connected_components(
        read_scratch_tables(edge_tables),
        sum(table.totals["count"] for table in edge_tables),
    )
    components = nodes.join(parents, "node", "left").select(
        "fingerprint", F.coalesce("parent", "node").alias("component_id")
    )
    return lookup_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    words forms one shingle. A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(shingle_size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _build_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> Iterator[ScratchTable]:
    """Yield edge tables with the same connected components as the graph of all near-duplicate pairs."""
    n_segments, n_bits = max_distance // 2 + 1, 64
    members = nodes.select(
        "*", F.lit(0).alias("cell"), F.col("fingerprint").alias("bits")
    )
    verify = partial(_verify_buckets, max_distance=max_distance)
    while True:
        bucketed = _split_into_buckets(members, n_bits, n_segments)
        n_bits -= n_bits // n_segments
        # Once too few bits remain to split on, a bucket's members can differ in only a few bits.
        is_oversized = (F.col("count") > max_bucket_size) & F.lit(n_bits >= n_segments)
        buckets = (
            bucketed.groupBy("cell")
            .count()
            .filter("count > 1")
            .select("cell", is_oversized.alias("crowded"))
        )
        candidates = save(
            lookup_join(bucketed, buckets, "cell", "inner"),
            crowded=F.count_if("crowded"),
        )
        members_agg = F.collect_list(F.struct("node", "fingerprint")).alias("members")
        small_buckets = (
            candidates.rows.filter("NOT crowded").groupBy("cell").agg(members_agg)
        )
        yield save(map_batches(small_buckets, verify, EDGE_SCHEMA), count=F.count("*"))
        if not candidates.totals["crowded"]:
            return
        members = candidates.rows.filter("crowded")


def _split_into_buckets(members: DataFrame, n_bits: int, n_segments: int) -> DataFrame:
    """Split buckets, keeping members together if a segment of their ``n_bits`` bits differs by at most one bit.

    For each segment, a member is assigned to the bucket for its own value and to those for existing
    values with one of its set bits cleared. That segment is then removed from its ``bits``.
    """
    width = n_bits // n_segments
    segment_structs = [
        F.struct(
            F.xxhash64("cell", F.lit(start)).alias("segment"),
            _extract_bit_field(start, width).alias("value"),
            (
                _extract_bit_field(0, start)
                + F.shiftleft(
                    _extract_bit_field(start + width, n_bits - start - width), start
                )
            ).alias("bits"),
        )
        for start in range(0, width * n_segments, width)
    ]
    segments = members.select(
        "node", "fingerprint", F.inline(F.array(*segment_structs))
    )

    wildcards = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(width))
    )
    values = (
        segments.select("segment", "value")
        .distinct()
        .withColumn("wildcard", F.explode(wildcards))
    )
    variants = values.withColumn("variant", F.expr("value & ~wildcard"))
    join_keys = ["variant", "wildcard", "segment"]
    # Force a sort-merge join: the planner's size estimate ignores the explode, so it would broadcast.
    neighbours = (
        variants.filter("value != variant")
        .select(*join_keys)
        .join(
            variants.filter("value = variant").select(*join_keys).hint("merge"),
            join_keys,
        )
        .groupBy("segment", F.expr("variant | wildcard").alias("value"))
        .agg(F.collect_list("variant").alias("neighbours"))
    )
    bucket_values = F.array_append(
        F.coalesce("neighbours", F.array().cast("array<long>")), F.col("value")
    )
    assignments = lookup_join(segments, neighbours, ["segment", "value"]).withColumn(
        "host", F.explode(bucket_values)
    )
    return assignments.select(
        "node", "fingerprint", F.xxhash64("segment", "host").alias("cell"), "bits"
    )


def _extract_bit_field(start: int, width: int) -> Column:
    mask = F.lit(2**width - 1 if width < 64 else -1).cast("long")
    return F.shiftrightunsigned("bits", start).bitwiseAND(mask)


def _verify_buckets(batch: pa.RecordBatch, max_distance: int) -> Iterator[Columns]:
    """Check pairwise Hamming distances in each bucket, keeping only the edges needed for connectivity."""
    bucket_ids, members = unnest(batch["members"])
    nodes = members["node"]
    fingerprints = members["fingerprint"].view(np.uint64)
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
    left = nodes[:0]
    right = nodes[:0]
    active = np.arange(len(nodes))
    offset = 1
    while len(active := active[active + offset < bucket_ends[active]]):
        matches = active[
            np.bitwise_count(fingerprints[active] ^ fingerprints[active + offset])
            <= max_distance
        ]
        left = np.append(left, nodes[matches])
        right = np.append(right, nodes[matches + offset])
        if len(left) > 4 * len(nodes):
            left, right = stars(left, right).values()
        offset += 1
    yield stars(left, right)
