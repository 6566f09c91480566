"""Ingestion: convert raw CSV to clean CSV and quarantine records that cannot be parsed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import model
from reviewmart.operators import records, staging
from reviewmart.operators.frames import union_all
from reviewmart.operators.screening import accepted, raise_on_rejects, get_rejected_rows
from reviewmart.operators.splitting import (
    split_chunks_into_lines,
    split_records,
    reassemble_chunk_text,
)
from reviewmart.sources.csv_files import (
    list_files,
    read_csv,
    read_lines,
    write_files,
    write_records,
)
from reviewmart.sources.folder import ManagedFolder
from reviewmart.sources.scratch import save, new_scratch_folder
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Load, Snapshot, Warehouse

_SOURCE_COLUMNS = ("file_name", "record_pos")


@dataclass(frozen=True)
class FeedSpec:
    """A feed's input file schema, cleaning function and output tables."""

    files: Table
    clean: Callable[[DataFrame], DataFrame]
    output: Table
    quarantine: Table
    log: Table


@dataclass(frozen=True)
class CsvFeed:
    """A feed's parsed rows, its rejected records, and the backing scratch folder."""

    rows: DataFrame
    rejects: DataFrame
    scratch: ManagedFolder


def drop_index(rows: DataFrame) -> DataFrame:
    """Drop the exported row index column, under any of the names that CSV readers give it."""
    return rows.drop(model.INDEX_COLUMN, "_c0", "Unnamed: 0")


def _clean_reviews(rows: DataFrame) -> DataFrame:
    return staging.nullify_missing_tokens(drop_index(rows), model.REVIEW_FIELDS)


REVIEWS = FeedSpec(
    model.REVIEW_FILES,
    _clean_reviews,
    model.CLEAN_REVIEWS,
    model.REJECTED_REVIEW_RECORDS,
    model.REVIEW_INGESTION_LOG,
)
PRODUCTS = FeedSpec(
    model.PRODUCT_FILES,
    staging.clean_products,
    model.CLEAN_PRODUCTS,
    model.REJECTED_PRODUCT_RECORDS,
    model.PRODUCT_INGESTION_LOG,
)


def assemble_uploads(chunks: DataFrame, folder: str) -> None:
    """Reassemble uploaded chunks into one UTF-8 file per ``file_name`` in a new folder."""
    write_files(reassemble_chunk_text(chunks), folder)


def write_record_table(lines: DataFrame, folder: str) -> DataFrame:
    """Split file or chunk lines into records, write them to a new Parquet folder and read them back."""
    records_df = split_records(lines)
    records_df.write.parquet(folder)
    return lines.sparkSession.read.schema(records_df.schema).parquet(folder)


def rewrite_records(raw_records: DataFrame, folder: str) -> DataFrame:
    """Rewrite the JSON-like fields of complete product records, and write all records to a new folder.

    Malformed records go to separate files so their unclosed quotes cannot corrupt other records.
    """
    result = save(records.rewrite_complete_records(raw_records)).rows
    write_records(
        result.withColumn("broken", F.isnull("field_count")),
        folder,
        apart_by=["broken"],
    )
    return result


def from_files(spark: SparkSession, folder: str, table: Table) -> CsvFeed:
    """Parse a folder of CSV files with headers, splitting large files across tasks.

    Short records are padded with nulls. Each row also includes ``file_name`` and ``field_count``.
    """
    return from_lines(read_lines(spark, folder), table)


def from_lines(lines: DataFrame, table: Table) -> CsvFeed:
    """Parse lines from files or uploaded chunks. See :func:`from_files`."""
    validated = records.validate_record_shape(split_records(lines), table)
    parsed = save(
        records.with_parsed_fields(validated, table).drop(
            "record_id", "record_text", "broken"
        )
    )
    return CsvFeed(
        accepted(parsed.rows),
        get_rejected_rows(parsed.rows, *_SOURCE_COLUMNS),
        parsed.folder,
    )


def from_records(
    raw_records: DataFrame, table: Table, pad_short: bool = True
) -> CsvFeed:
    """Write raw records to a landing folder as CSV files and parse them.

    Only well-formed records are written, so an unclosed quote cannot corrupt adjacent records.
    """
    return _land_records(
        records.validate_record_shape(raw_records, table, pad_short),
        table,
        multiline=True,
    )


def create_external_table(
    raw_records: DataFrame, table: Table, strict: bool = False
) -> DataFrame:
    """Write records matching the schema to CSV and register them as the temp view ``table.name``.

    Records must be single-line so that Spark can split the files. Invalid records are dropped, or
    raise :class:`~reviewmart.operators.screening.RejectedRowsError` if ``strict`` is set.
    """
    validated = records.validate_single_line_records(raw_records, table)
    if strict:
        raise_on_rejects(get_rejected_rows(validated))
    drop_index(
        _land_records(validated, table, multiline=False).rows
    ).createOrReplaceTempView(table.name)
    return raw_records.sparkSession.table(table.name)


def write_clean(load: Load, kind: FeedSpec, feed: CsvFeed) -> None:
    """Overwrite the feed's cleaned output and quarantine tables."""
    load.replace(kind.output, kind.clean(feed.rows))
    load.replace(kind.quarantine, feed.rejects)
    load.discard_afterwards(feed.scratch)


def ingest_folder(
    spark: SparkSession, kind: FeedSpec, input_folder: str, output_folder: str
) -> Snapshot:
    """Ingest a single feed from a folder and log per-file record statistics."""
    feed = from_files(spark, input_folder, kind.files)
    with Warehouse(spark, output_folder).load() as load:
        write_clean(load, kind, feed)
        load.replace(
            kind.log, _ingestion_log(list_files(spark, input_folder), kind, feed)
        )
    return load


def ingest_uploads(chunks: DataFrame, kind: FeedSpec, output_folder: str) -> Snapshot:
    """Ingest a feed directly from its uploaded chunks, so that no task has to write a whole file."""
    feed = from_lines(split_chunks_into_lines(chunks), kind.files)
    with Warehouse(chunks.sparkSession, output_folder).load() as load:
        write_clean(load, kind, feed)
    return load


def _ingestion_log(files: DataFrame, kind: FeedSpec, feed: CsvFeed) -> DataFrame:
    def sum_or_zero(value: Column | str) -> Column:
        return F.zeroifnull(F.sum(value))

    lengths = [
        F.zeroifnull(F.length(name)).cast("long") for name in kind.output.columns
    ]
    row_stats = kind.clean(feed.rows).select(
        "file_name",
        "field_count",
        sum((length == 0).cast("long") for length in lengths).alias("nulls"),
        sum(lengths).alias("chars"),
    )
    counts = {
        "record_count": F.count("reason") + F.count("field_count"),
        "broken_count": F.count_if(F.col("reason") == "broken_record"),
        "overlong_count": F.count_if(F.col("reason") == "too_many_fields"),
        "written_count": F.count("field_count"),
        "padded_count": F.count_if(F.col("field_count") < len(kind.files.fields)),
        "null_values": sum_or_zero("nulls"),
        "written_chars": sum_or_zero("chars"),
    }
    outcomes = union_all([files, row_stats, feed.rejects.select("file_name", "reason")])
    return outcomes.groupBy("file_name").agg(
        *(count.alias(name) for name, count in counts.items())
    )


def _land_records(validated: DataFrame, table: Table, multiline: bool) -> CsvFeed:
    spark = validated.sparkSession
    text = F.col("record_text")
    # The reader strips a BOM at the start of a file but skips empty lines, so a newline preserves it.
    bom_safe_text = F.when(
        text.startswith("\ufeff"), F.concat(F.lit("\n"), text)
    ).otherwise(text)
    landing = new_scratch_folder(spark)
    write_records(
        accepted(validated).withColumn("record_text", bom_safe_text), landing.uri
    )
    rows = read_csv(
        spark, [landing.uri], table.schema, header=False, multiline=multiline
    )
    return CsvFeed(rows, get_rejected_rows(validated, *_SOURCE_COLUMNS), landing)
