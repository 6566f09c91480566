"""Queries that run the corpus operators on a data directory's tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.decontamination import benchmark_matches
from reviewmart.llm.html_extraction import extract_main_text
from reviewmart.llm.neighbours import build_index, search
from reviewmart.llm.packing import split_into_chunks, pack_chunks
from reviewmart.llm.passage_dedup import remove_passages, find_duplicate_passages
from reviewmart.llm.quality import fit_quality_model
from reviewmart.llm.simhash import find_near_duplicate_groups
from reviewmart.llm.spans import sum_span_lengths
from reviewmart.llm.suffix_dedup import remove_repeated_bytes
from reviewmart.llm.tasks import select_corpus
from reviewmart.llm.token_files import read_token_files, write_token_files
from reviewmart.llm.tokens import Encoder
from reviewmart.sources.scratch import new_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, dropping menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as grammar-compressed token files, read them back and checksum each document."""
    path = new_scratch_folder(spark).uri
    write_token_files(
        read_table(spark, data_dir, "documents"),
        Encoder.load(TOKENIZER_FILE, END_ID),
        path,
    )
    return _with_checksum(read_token_files(spark, path))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality. ``held_out`` labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    score = build_quality_score(docs, read_table(spark, data_dir, "labels"))
    scored = select_corpus(docs).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth id by cosine similarity, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors, k=5),
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        k=5,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and a position within it."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder.load(TOKENIZER_FILE, END_ID)
    return pack_chunks(
        _with_checksum(split_into_chunks(docs, encoder, SEQUENCE_TOKENS)),
        SEQUENCE_TOKENS,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that cover at least half of a benchmark item, and count the matching items."""
    docs = read_table(spark, data_dir, "documents")
    matches = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("items"), F.max("coverage").alias("best")
    )
    return (
        select_corpus(docs)
        .join(match_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.zeroifnull("items").alias("n_items"),
            F.zeroifnull("best").alias("coverage"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    docs = select_corpus(read_table(spark, data_dir, "documents"))
    return remove_passages(
        docs, find_duplicate_passages(docs), spans_column="spans"
    ).select(
        "doc_id",
        sum_span_lengths(F.col("spans")).alias("n_removed_words"),
        F.size("spans").cast("long").alias("n_spans"),
        "spans",
        "text",
    )


def build_quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model on ``docs`` without the held-out labels and return a column that scores ``text``."""
    return fit_quality_model(docs, labels.filter(~_is_held_out())).score(
        docs.sparkSession, "text"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
