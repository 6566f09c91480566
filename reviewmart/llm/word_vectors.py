"""Word vectors by random indexing (Kanerva et al., 2000; Sahlgren, 2005), pooled per document.

Each word has a fixed, sparse *index vector* derived from its hash. Its learned vector is the sum
of the index vectors of adjacent words across the corpus. Words are hashed into a fixed number of
buckets, so the size of the embedding table is independent of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewmart.llm.ragged import RaggedArray
from reviewmart.llm.tasks import (
    SLICE_BYTES,
    slice_by_size,
    get_byte_lengths,
    select_corpus,
    configure_workers,
)
from reviewmart.llm.words import PUNCTUATION_ISOLATED, split_words

_NUM_BLOCKS = 256
_BLOCK_SCHEMA = "block long, sums binary"
_CODEC = "zstd"
# Bit offsets in a word's hash that encode the non-zero entries of its index vector when it is a
# left or right neighbour. The low bits select its hash bucket.
_LEFT_ENTRIES, _RIGHT_ENTRIES = (24, 34), (44, 54)


def learn_word_vectors(
    docs: DataFrame, slots: int = 2**16, dimensions: int = 32
) -> np.ndarray:
    """Learn a ``(slots, dimensions)`` embedding table of unit vectors from all words in the corpus.

    Splitting is case-sensitive and treats runs of punctuation as separate words. Each task builds
    one table of partial sums, and these are merged block by block. ``slots`` is the number of hash
    buckets; a bucket stays zero if none of its words has a neighbour.
    """
    if slots % _NUM_BLOCKS or not 1 <= dimensions <= 512:
        raise ValueError(
            f"slots must be a multiple of {_NUM_BLOCKS}, and dimensions from 1 to 512"
        )
    configure_workers(docs.sparkSession)
    block_bytes = 8 * slots * dimensions // _NUM_BLOCKS

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(slots * dimensions, np.int64)
        for batch in batches:
            for row_slice in slice_by_size(
                get_byte_lengths(batch["text"]), SLICE_BYTES
            ):
                _accumulate_contexts(
                    sums, _hash_words(batch["text"][row_slice]), slots, dimensions
                )
        yield _compress_blocks(
            {
                block: values
                for block, values in enumerate(sums.reshape(_NUM_BLOCKS, -1))
                if values.any()
            }
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in _decompress_blocks(batch, block_bytes):
                totals[block] = totals.get(block, 0) + sums
        yield _compress_blocks(totals)

    partial_sums = (
        select_corpus(docs).select("text").mapInArrow(sum_contexts, _BLOCK_SCHEMA)
    )
    embeddings = np.zeros((slots, dimensions))
    for block, sums in _decompress_blocks(
        partial_sums.repartition("block")
        .mapInArrow(merge_blocks, _BLOCK_SCHEMA)
        .toArrow(),
        block_bytes,
    ):
        embeddings.reshape(_NUM_BLOCKS, -1)[block] = sums
    # Mean-centre the vectors, as frequent neighbours shared by all words would mask their differences.
    is_nonzero = embeddings.any(axis=1)
    if is_nonzero.any():
        unit_vectors = _l2_normalize(embeddings[is_nonzero])
        embeddings[is_nonzero] = _l2_normalize(unit_vectors - unit_vectors.mean(axis=0))
    return embeddings.astype(np.float32)


def pool(texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text.

    The features are the per-dimension mean and standard deviation, the mean cosine similarity of
    adjacent words, and ``log1p`` of the word count. A text with no words produces all zeros.
    """
    words = _hash_words(texts)
    buckets = RaggedArray(
        (words.values % np.uint64(len(embeddings))).astype(np.intp), words.offsets
    )
    sums, sum_squares = np.zeros((2, len(texts), embeddings.shape[1]))
    cosine_sums = np.zeros(len(texts))
    chunk_size = 2**14
    for row_idx, row_buckets in enumerate(buckets):
        for start in range(0, len(row_buckets), chunk_size):
            vectors = embeddings.take(
                row_buckets[start : start + chunk_size + 1], axis=0
            )
            cosine_sums[row_idx] += np.vdot(vectors[:-1], vectors[1:])
            vectors = vectors[:chunk_size]
            ones = np.ones(len(vectors), np.float32)
            sums[row_idx] += ones @ vectors
            sum_squares[row_idx] += ones @ np.square(vectors)
    counts = np.maximum(words.lengths, 1)[:, None]
    means = sums / counts
    std_devs = np.sqrt(np.maximum(sum_squares / counts - means**2, 0))
    return np.column_stack(
        [means, std_devs, cosine_sums[:, None] / counts, np.log1p(words.lengths)]
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    return split_words(RaggedArray.from_arrow(texts), PUNCTUATION_ISOLATED).hashes


def _accumulate_contexts(
    sums: np.ndarray, words: RaggedArray, slots: int, dimensions: int
) -> None:
    hashes = words.values.view(np.int64)
    row_offsets = (words.values % np.uint64(slots)).view(np.int64) * dimensions
    same_text_mask = np.ones(len(hashes) + 1, np.int64)
    same_text_mask[words.offsets] = 0
    for target_offsets, context_hashes, bit_offsets in (
        (row_offsets[1:], hashes[:-1], _LEFT_ENTRIES),
        (row_offsets[:-1], hashes[1:], _RIGHT_ENTRIES),
    ):
        for bit_offset in bit_offsets:
            entry = context_hashes >> bit_offset
            dimension = (entry & 511) * dimensions >> 9
            sign = (entry >> 8 & 2) - 1
            np.add.at(sums, target_offsets + dimension, sign * same_text_mask[1:-1])


def _compress_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [pa.compress(sums, _CODEC, asbytes=True) for sums in blocks.values()]
    return pa.record_batch(
        {
            "block": pa.array([*blocks], pa.int64()),
            "sums": pa.array(compressed, pa.binary()),
        }
    )


def _decompress_blocks(
    batch: pa.RecordBatch | pa.Table, block_bytes: int
) -> Iterator[tuple[int, np.ndarray]]:
    for block, compressed in zip(batch["block"].to_pylist(), batch["sums"]):
        yield block, np.frombuffer(
            pa.decompress(compressed.as_buffer(), block_bytes, _CODEC), np.int64
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
