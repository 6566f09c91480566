"""Helpers for running NumPy code in Spark tasks on size-limited slices of Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reviewmart
from reviewmart.llm.arrays import lengths_to_offsets
from reviewmart.sources.scratch import new_scratch_folder

Columns = Mapping[str, Any]

SLICE_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23

_PACKAGE = Path(reviewmart.__file__).parent
_configured_contexts: WeakSet[SparkContext] = WeakSet()


def select_corpus(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def configure_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers, which may not have it installed, and limit the Arrow batch size.

    Batches are kept small because several copies are held off-heap during transfer, and they are
    processed in smaller slices anyway. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    context = spark.sparkContext
    if context in _configured_contexts or not _PACKAGE.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in _PACKAGE.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = new_scratch_folder(spark)
    name = "reviewmart-workers.zip"
    folder.publish(name, archive.getvalue())
    context.addPyFile(folder.url(name))
    _configured_contexts.add(context)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    boundaries = [0]
    while boundaries[-1] < len(sizes):
        max_end = (
            int(np.searchsorted(offsets, offsets[boundaries[-1]] + limit, "right")) - 1
        )
        boundaries.append(max(max_end, boundaries[-1] + 1))
    return (slice(start, end) for start, end in pairwise(boundaries))


def get_byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each value in a string or binary column."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    text_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return the named columns it yields as a DataFrame.

    A batch with a ``text`` column is sliced to at most ``text_bytes`` of text, or to one oversized row.
    """
    configure_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_text = "text" in batch.schema.names
            sizes = (
                get_byte_lengths(batch["text"])
                if has_text
                else np.zeros(len(batch), int)
            )
            for row_slice in slice_by_size(sizes, text_bytes):
                for columns in func(batch[row_slice]):
                    yield pa.record_batch(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on input slices limited by the first column's byte size."""
    configure_workers(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(get_byte_lengths(columns[0]), SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_slices, result_type)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages whose input size understates their cost."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
