"""Grammar-compressed storage for a tokenized corpus, with random access to individual documents.

``<path>/shards`` is Parquet with one row per shard of consecutive documents: their ids and token
counts, and the shard's :class:`~reviewmart.llm.grammar.Grammar` in bit-packed columns.
``<path>/starts`` holds the global token offset of each shard.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.arrays import find_consecutive_runs, lengths_to_offsets
from reviewmart.llm.grammar import Grammar, compress, pack_bits, unpack_bits
from reviewmart.llm.ragged import RaggedArray
from reviewmart.llm.tasks import (
    Columns,
    select_corpus,
    map_batches,
    get_shuffle_partitions,
)
from reviewmart.llm.tokens import Encoder
from reviewmart.operators.skew import RangePartitionedWindow

_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_SHARD_SCHEMA = (
    "first_doc_id long, last_doc_id long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "terminals long, rules binary, rule_lengths binary, sequence binary"
)


def write_token_files(
    docs: DataFrame, encoder: Encoder, path: str, shard_bytes: int = 2**21
) -> None:
    """Tokenize all texts and write them in ascending ``doc_id`` order to ``path``, which must have no files yet.

    Each shard covers about ``shard_bytes`` of text, or a single longer text. A null or empty text is
    stored as just the end-of-document token. Rows are not deduplicated.
    """
    spark = docs.sparkSession
    sorted_docs = (
        select_corpus(docs)
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = map_batches(
        sorted_docs,
        partial(_compress_shard, encoder=encoder),
        _SHARD_SCHEMA,
        shard_bytes,
    )
    shards.withColumn("shard", F.monotonically_increasing_id()).write.parquet(
        f"{path}/shards"
    )

    shard_window = RangePartitionedWindow([], ["shard"])
    shard_sizes = shard_window.split(
        _read_shards(spark, path).select("shard", "n_tokens")
    )
    starts = shard_window.total_before(shard_sizes, F.col("n_tokens"), "start")
    starts.select("shard", "start").write.parquet(f"{path}/starts")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each document, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers. Only the grammar symbols that overlap a requested document are expanded.
    """
    shards = _read_shards(spark, path)
    requested_ids = None
    if doc_ids is not None:
        requested_ids = np.array(list(doc_ids), np.int64)
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        shards = shards.filter(
            F.exists(
                F.lit(requested_ids), lambda doc_id: doc_id.between(first_id, last_id)
            )
        )
    starts = spark.read.schema("shard long, start long").parquet(f"{path}/starts")
    return map_batches(
        shards.join(starts, "shard"),
        partial(_decompress_shards, wanted=requested_ids),
        _DOCUMENT_SCHEMA,
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, shard long").parquet(f"{path}/shards")


def _compress_shard(batch: pa.RecordBatch, encoder: Encoder) -> Iterator[Columns]:
    doc_ids = batch["doc_id"].to_numpy()
    token_ids = encoder.encode(batch["text"])
    grammar = compress(token_ids.values)
    shard = {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_tokens": len(token_ids.values),
        "doc_ids": doc_ids,
        "doc_tokens": token_ids.lengths,
        "terminals": grammar.terminals,
        "rules": pack_bits(grammar.rules),
        "rule_lengths": pack_bits(grammar.lengths),
        "sequence": pack_bits(grammar.sequence),
    }
    yield {name: [value] for name, value in shard.items()}


def _decompress_shards(
    batch: pa.RecordBatch, wanted: np.ndarray | None
) -> Iterator[Columns]:
    for row in batch.to_struct_array():
        shard = row.as_py()
        rules, lengths, sequence = (
            unpack_bits(shard[name]) for name in ("rules", "rule_lengths", "sequence")
        )
        grammar = Grammar(shard["terminals"], rules.reshape(-1, 2), lengths, sequence)
        doc_ids = np.array(shard["doc_ids"])
        offsets = lengths_to_offsets(shard["doc_tokens"])
        doc_indices = (
            np.arange(len(doc_ids))
            if wanted is None
            else np.flatnonzero(np.isin(doc_ids, wanted))
        )
        run_starts, run_lengths = find_consecutive_runs(doc_indices)
        for first_idx, num_docs in zip(doc_indices[run_starts], run_lengths):
            bounds = offsets[first_idx : first_idx + num_docs + 1]
            yield {
                "doc_id": doc_ids[first_idx : first_idx + num_docs],
                "start": shard["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": RaggedArray(
                    grammar.extract(bounds[0], bounds[-1]), bounds - bounds[0]
                ).to_arrow(),
            }
