"""Pack tokenized documents into training sequences with little padding and few document splits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from reviewmart.llm.bin_completion import pack_sizes
from reviewmart.llm.ragged import RaggedArray
from reviewmart.llm.tasks import Columns, select_corpus, map_batches, configure_workers
from reviewmart.llm.tokens import Encoder
from reviewmart.sources.scratch import save


def split_into_chunks(
    docs: DataFrame, encoder: Encoder, capacity: int = 1024
) -> DataFrame:
    """Tokenize documents, including an EOS token, and return ``(doc_id, piece, start, length, ids)`` chunks.

    Only documents longer than ``capacity`` are split, and every chunk except the first is full.
    ``ids`` holds little-endian unsigned 32-bit integers. Null or empty text produces one chunk
    containing only the EOS token. Duplicate rows produce duplicate chunks.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids = encoder.encode(batch["text"])
        chunk_counts = -(-ids.lengths // capacity)
        row_indices = segment_ids(chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        ends = (
            ids.lengths[row_indices]
            - (chunk_counts[row_indices] - 1 - chunk_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": chunk_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": RaggedArray(ids.values, lengths_to_offsets(lengths)).to_arrow(),
        }

    return map_batches(
        select_corpus(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        2**22,
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 1024, pool_size: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Chunks need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are preserved.
    Chunk lengths are hash-partitioned into pools of about ``pool_size``, so each pool follows the corpus's
    length distribution, and each pool is packed by bin completion. Larger pools need less padding.
    """
    configure_workers(chunks.sparkSession)
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    # Each chunk starts with its own sequence id, which is the join key for its final assignment.
    keyed_df = chunks.drop("sequence_id", "offset").withColumn(
        "sequence_id", F.monotonically_increasing_id()
    )
    saved = save(keyed_df, all=F.count("*"), unfit=F.count_if(~has_valid_length))
    if saved.totals["unfit"]:
        raise ValueError(
            f"{saved.totals['unfit']} pieces have no length from 1 to {capacity}"
        )
    num_pools = saved.totals["all"] // pool_size + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "draw", "sequence_id")]
        )
        bins = pack_sizes(pool["length"].to_numpy(), capacity)
        counts = np.array([len(items) for items in bins])
        sizes = np.fromiter(chain(*bins), np.int64)
        bin_ids = segment_ids(counts)
        pool_offsets = lengths_to_offsets(sizes)[:-1]
        offsets = pool_offsets - pool_offsets[lengths_to_offsets(counts)[bin_ids]]
        size_order = np.argsort(sizes, kind="stable")
        sequence_ids = bin_ids[size_order] * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {
                "sequence_id": pool["sequence_id"],
                "packed_in": sequence_ids,
                "offset": offsets[size_order],
            }
        )

    lengths_df = saved.rows.select(
        "sequence_id", "length", F.xxhash64("doc_id", "piece").alias("draw")
    )
    pooled_df = lengths_df.withColumn(
        "pool", F.pmod("draw", F.lit(num_pools)).cast("int")
    ).repartitionById(num_pools, "pool")
    assignments = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, "sequence_id long, packed_in long, offset long"
    )
    input_cols = (saved.rows[f"`{name}`"] for name in keyed_df.columns[:-1])
    return saved.rows.join(assignments, "sequence_id").select(
        *input_cols, assignments["packed_in"].alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate chunks into ``(sequence_id, lengths, ids)`` rows, keeping chunk lengths for attention masking."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped_df = packed_df.groupBy("sequence_id").agg(chunks)
    return grouped_df.select(
        "sequence_id", F.col("pieces.length").alias("lengths"), ids.alias("ids")
    )
