"""Per-document token counts for flat token files, which have no index, only end-of-document (EOD) ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.tasks import Columns, map_batches, get_shuffle_partitions
from reviewmart.operators.skew import RangePartitionedWindow
from reviewmart.sources.folder import Folder
from reviewmart.sources.scratch import save


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_type: DTypeLike = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return ``(file, position, start, n_tokens, complete)`` for each document in the files under ``path``.

    ``position`` is the document's zero-based index in its file, and ``start`` is its token offset.
    ``n_tokens`` includes the EOD token, so it is 1 for an empty document. Tokens after a file's last
    EOD token form a final document with ``complete`` set to false. Empty files produce no rows,
    and trailing bytes that do not form a whole token id are ignored.

    Blocks of ``block_tokens`` tokens are scanned independently, regardless of file or document size.
    A prefix scan then gives each block the number of documents that ended before it and the last
    end offset. Executors read the blocks through Arrow, which supports mounted directories, HDFS,
    S3 and GCS. Hadoop mount table paths are resolved first, and ``file`` holds the resolved URI.
    """
    id_type = np.dtype(id_type)
    resolved_uri = Folder(spark, path).resolved().uri
    files = (
        spark.read.format("binaryFile")
        .load(resolved_uri)
        .filter(F.col("length") >= id_type.itemsize)
    )
    num_tokens = F.expr(f"length div {id_type.itemsize}")
    blocks = files.select(
        F.col("_metadata.file_path").alias("file"),
        num_tokens.alias("size"),
        F.explode(
            F.sequence(F.lit(0).cast("long"), num_tokens - 1, F.lit(block_tokens))
        ).alias("first"),
    )
    find_ends = partial(
        _find_document_ends, end_id=end_id, id_type=id_type, block_tokens=block_tokens
    )
    ends_schema = "file string, size long, first long, ends array<long>"
    scanned = save(
        map_batches(
            blocks.repartition(get_shuffle_partitions(spark)), find_ends, ends_schema
        )
    )

    file_window = RangePartitionedWindow(["file"], ["first"])
    blocks = file_window.split(scanned.rows)
    scanned.discard()
    blocks = file_window.total_before(blocks, F.size("ends"), "ended_before")
    blocks = file_window.highest_before(blocks, F.array_max("ends"), "last_end_before")
    assemble = partial(_assemble_documents, block_tokens=block_tokens)
    return map_batches(
        blocks,
        assemble,
        "file string, position long, start long, n_tokens long, complete boolean",
    )


def resolve_arrow_path(url: str) -> tuple[FileSystem, str]:
    """Convert a Spark file URL to an Arrow filesystem and path."""
    return FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


def _find_document_ends(
    batch: pa.RecordBatch, end_id: int, id_type: np.dtype, block_tokens: int
) -> Iterator[Columns]:
    """Yield each block with the file-relative token offset just past each of its EOD tokens."""
    for row_idx, block in enumerate(batch.to_pylist()):
        filesystem, path = resolve_arrow_path(block["file"])
        num_tokens = min(block_tokens, block["size"] - block["first"])
        with filesystem.open_input_file(path) as file:
            content = file.read_at(
                num_tokens * id_type.itemsize, block["first"] * id_type.itemsize
            )
        ends = (
            block["first"]
            + np.flatnonzero(np.frombuffer(content, id_type) == end_id)
            + 1
        )
        yield batch[row_idx : row_idx + 1].to_pydict() | {"ends": [ends]}


def _assemble_documents(batch: pa.RecordBatch, block_tokens: int) -> Iterator[Columns]:
    """Yield the documents that end in each block. The first may start many blocks earlier."""
    for block, ends in zip(batch.drop_columns("ends").to_pylist(), batch["ends"]):
        bounds = np.concatenate(
            [[block["last_end_before"] or 0], ends.values.to_numpy()]
        )
        if bounds[-1] < block["size"] <= block["first"] + block_tokens:
            bounds = np.append(bounds, block["size"])
        doc_indices = np.arange(len(bounds) - 1)
        yield {
            "file": pa.repeat(block["file"], len(doc_indices)),
            "position": block["ended_before"] + doc_indices,
            "start": bounds[:-1],
            "n_tokens": np.diff(bounds),
            "complete": doc_indices < len(ends),
        }
