"""Read and write CSV in the standard dialect: UTF-8, comma-delimited, quotes escaped by doubling.

Spark's defaults differ: they escape with a backslash and trim values on write.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewmart.functions.text import text_array
from reviewmart.sources.folder import Folder

_DIALECT = {"sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_UPLOAD = "upload"

# Read options for catalog tables over files produced by write_csv.
TABLE_OPTIONS = {"header": "true", "multiLine": "true", "lineSep": "\n", **_DIALECT}

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
RECORDS_PER_FILE = 250_000


def read_csv(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    *,
    header: bool = True,
    multiline: bool = True,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read CSV files with an explicit schema, matching columns by position. Empty fields become null.

    ``multiline`` allows line breaks in quoted fields, but makes files non-splittable.
    ``line_end=None`` detects each file's line separator; an explicit value preserves quoted CRLF pairs.
    """
    reader = spark.read.schema(schema).options(
        header=header, multiLine=multiline, **_DIALECT
    )
    return reader.csv(list(folders), lineSep=line_end)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as lines, in the schema :mod:`reviewmart.operators.splitting` expects."""
    return _scan_text(spark, folder).select(
        _relative_file_name(spark, folder, F.col("_metadata.file_path")),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        F.col("_metadata.file_size").alias("file_bytes"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every file that :func:`read_lines` reads, including empty files."""
    urls_df = spark.range(1).select(
        F.explode(text_array(_scan_text(spark, folder).inputFiles())).alias("url")
    )
    return urls_df.select(_relative_file_name(spark, folder, F.col("url")))


def write_files(lines_df: DataFrame, folder: str) -> None:
    """Write lines to a new folder, one file per ``file_name``. Each file must be written by a single task.

    Spark controls output file names, so ``file_name`` is encoded in the partition directory name.
    """
    escaped_name = F.translate(
        F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    keyed_df = lines_df.select(
        F.concat(escaped_name, F.lit(".d")).alias(_UPLOAD), "line", "text"
    )
    sorted_df = (
        keyed_df.repartition(_UPLOAD).sortWithinPartitions(_UPLOAD, "line").drop("line")
    )
    sorted_df.write.partitionBy(_UPLOAD).option("maxRecordsPerFile", 0).text(
        folder, lineSep="\n"
    )


def _scan_text(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)


def _relative_file_name(spark: SparkSession, folder: str, url: Column) -> Column:
    """Return a file's path relative to the folder, or its original name if :func:`write_files` wrote it."""
    folder_path = urlsplit(Folder(spark, folder).url("")).path
    rel_path = F.regexp_replace(url, rf"\A.*?\Q{folder_path}/\E", "")
    partition_value = F.nullif(
        F.regexp_extract(rel_path, rf"\A{_UPLOAD}=([^/]*\.d)/part-[^/]*\z", 1),
        F.lit(""),
    )
    escaped_name = F.translate(
        F.left(partition_value, F.length(partition_value) - 2), "~", "%"
    )
    return F.url_decode(
        F.coalesce(escaped_name, F.replace(rel_path, F.lit("+"), F.lit("%2B")))
    ).alias("file_name")


def infer_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files for exploration, inferring the schema from the header and values."""
    return spark.read.csv(
        folder, header=True, inferSchema=True, multiLine=True, **_DIALECT
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder, with headers and minimal quoting."""
    df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        folder,
        header=True,
        lineSep="\n",
        emptyValue="",
        timestampFormat=_TIMESTAMP_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT,
    )


def write_records(
    records_df: DataFrame, folder: str, apart_by: Sequence[str] = ()
) -> None:
    """Write ``record_text`` verbatim to a new folder, partitioned by the ``apart_by`` columns.

    Records are not shuffled, so one large source file produces many small output files.
    """
    writer = records_df.select("record_text", *apart_by).write.partitionBy(*apart_by)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, lineSep="\n")
