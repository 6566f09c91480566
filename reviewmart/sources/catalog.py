"""Persistent catalog databases, external tables and views over existing files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reviewmart.sources.csv_files import TABLE_OPTIONS
from reviewmart.sources.folder import Folder
from reviewmart.sources.scratch import new_scratch_folder
from reviewmart.sources.table import Table

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{},]")


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier of one or more parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, name: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}")


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database on scratch storage for an inspection-only run, and return its name."""
    folder = new_scratch_folder(spark).uri
    name = f"reviewmart_{folder.rpartition('/')[2]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION {{folder}}", folder=folder)
    return name


def register_csv_table(
    spark: SparkSession, database: str, table: Table, folder: str
) -> str:
    """Create or replace an external table over CSV files with headers, and return its qualified name.

    No files are copied or modified. Files added to the folder later are also visible; a session
    that has already read the table sees them after ``REFRESH TABLE``.
    """
    name = quote_identifier(database, table.name)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is no external table, and replacing it could delete its data"
            )
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(
        name, Folder(spark, folder).uri, "csv", table.schema, **TABLE_OPTIONS
    )
    return name


def replace_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Create or replace a persistent view, visible to all sessions that share the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_identifier(database, name)} AS {query}")


def build_parquet_query(
    schema: StructType,
    root: str,
    subpaths: Sequence[str],
    external_paths: Sequence[str],
) -> str:
    """Build SQL that unions the Parquet data in ``subpaths`` (relative to ``root``) and ``external_paths``."""

    def build_select_list(value: str | None) -> str:
        column_types = (
            (quote_identifier(field.name), field.dataType.simpleString())
            for field in schema
        )
        return ", ".join(
            f"CAST({value or name} AS {data_type}) AS {name}"
            for name, data_type in column_types
        )

    patterns = [_escape_glob(path) for path in external_paths]
    if subpaths:
        patterns.append(
            f"{_escape_glob(root)}/{{{','.join(map(_escape_glob, subpaths))}}}"
        )
    scans = [
        f"SELECT {build_select_list(None)} FROM parquet.{quote_identifier(pattern)}"
        for pattern in patterns
    ]
    return (
        " UNION ALL ".join(scans) or f"SELECT {build_select_list('NULL')} WHERE false"
    )


def _escape_glob(path: str) -> str:
    return _GLOB_METACHARACTERS.sub(r"\\\g<0>", path)
