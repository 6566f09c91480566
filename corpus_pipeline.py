"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing ``labels`` and ``benchmark``. All stages except the last
preserve the columns of ``docs``. Rows with a null id are dropped, null text is treated as empty,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm import queries
from reviewmart.llm.decontamination import benchmark_matches
from reviewmart.llm.packing import split_into_chunks, pack_chunks
from reviewmart.llm.passage_dedup import remove_passages, find_duplicate_passages
from reviewmart.llm.simhash import find_near_duplicate_groups
from reviewmart.llm.tokens import Encoder
from reviewmart.sources.scratch import save


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    score = queries.build_quality_score(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return _drop_null_doc_ids(docs).filter(score >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the lowest id per near-duplicate group."""
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    return (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .to(docs.schema)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of passages in earlier documents, then drop blank documents."""
    deduplicated = remove_passages(
        _drop_null_doc_ids(docs), find_duplicate_passages(docs)
    )
    # The generator blocks predicate pushdown, which would run passage removal twice per document.
    deduplicated = deduplicated.withColumn("text", F.explode(F.array("text")))
    if "n_chars" in docs.columns:
        deduplicated = deduplicated.withColumn("n_chars", F.length("text").cast("long"))
    return deduplicated.filter(F.col("text").rlike(r"\S"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item."""
    matches = benchmark_matches(docs, queries.read_table(spark, sf_dir, "benchmark"))
    contaminated = save(matches.select("doc_id")).rows
    return (
        _drop_null_doc_ids(docs)
        .join(contaminated, "doc_id", "left_anti")
        .to(docs.schema)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, then assign each chunk a sequence and offset."""
    encoder = Encoder.load(queries.TOKENIZER_FILE, queries.END_ID)
    return pack_chunks(
        split_into_chunks(docs, encoder, queries.SEQUENCE_TOKENS),
        queries.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        output = save(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs, previous_output = output.rows, output
    return docs


def _drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull())
