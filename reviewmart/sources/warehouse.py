"""Versioned table storage with atomic multi-table commits.

Overwriting a Parquet table deletes it first, so a failure loses the data, and readers could see a
multi-table load partially applied. Instead, every write goes to a new folder, and a load commits
by publishing a small manifest that lists the folders of each table::

    <root>/<table>/<write>/[month=2024-01/]part-*.parquet
    <root>/_versions/00000007.json

Once some files in a folder have been replaced, the manifest lists the remaining files instead.
Readers use the latest manifest. Nothing is overwritten or deleted. Only one job may write at a
time; a concurrent writer that started from the same version fails when it tries to commit.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import date
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewmart.functions.dates import year_month
from reviewmart.functions.text import text_array
from reviewmart.session import setting
from reviewmart.sources.catalog import (
    build_parquet_query,
    quote_identifier,
    replace_view,
)
from reviewmart.sources.csv_files import read_csv, write_csv
from reviewmart.sources.folder import Folder, ManagedFolder
from reviewmart.sources.scratch import ScratchTable, save, new_scratch_folder
from reviewmart.sources.table import Table

# The column that holds each row's source file path.
FILE_PATH_COLUMN = "stored_in"
# When a table consists of more writes than this, its next change compacts the smallest ones.
MAX_WRITES = 16

_MONTH_COLUMN = "month"
_CONCURRENT_WRITES = 8
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# The folders created by one write, keyed by table name.
_NewFolders = dict[str, list[str]]


class TableNotFoundError(LookupError):
    """A job needs a table that the warehouse does not have."""


def _manifest_path(version: int) -> str:
    return f"_versions/{version:08d}.json"


def _find_latest_version(root: Folder) -> int:
    """Find the latest version by exponential search. Versions are consecutive, starting at 1."""

    def is_unused(version: int) -> bool:
        return not root.has(_manifest_path(version))

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_unused)


def _range_partition_by_month(df: DataFrame, table: Table) -> DataFrame:
    """Range-partition and sort rows by month and clustering columns.

    Ranges are balanced by size, so a large month gets many files and a small one gets one. The
    last two keys let a skewed product, or even many identical rows, span multiple files.
    """
    sort_columns = [_MONTH_COLUMN, *table.cluster_by]
    return (
        df.withColumn(_MONTH_COLUMN, year_month(F.col(table.monthly_by)))
        .repartitionByRange(
            *sort_columns, F.xxhash64(*table.columns), F.spark_partition_id()
        )
        .sortWithinPartitions(*sort_columns, table.monthly_by)
    )


def _may_contain_months(folder: str, months: Collection[str]) -> bool:
    """Return whether a path may hold any of ``months``. An unpartitioned path always may."""
    _, partition_marker, month = folder.rpartition(f"/{_MONTH_COLUMN}=")
    return not partition_marker or month.partition("/")[0] in months


def _is_external_path(folder: str) -> bool:
    return ":" in folder


def _get_write_root(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


class Snapshot:
    """All tables as one version of the warehouse left them."""

    def __init__(self, root: Folder) -> None:
        self.spark = root.spark
        self._root = root
        self.version = _find_latest_version(root)
        manifest = (
            json.loads(root.read_text(_manifest_path(self.version)))
            if self.version
            else {}
        )
        self.stream_batches: dict[str, int] = manifest.get("stream_batches", {})
        self._tables: dict[str, list[str]] = manifest.get("tables", {})
        # Schemas of the tables exposed as catalog views, keyed by database and table name.
        self._shown: dict[str, dict[str, dict]] = manifest.get("shown", {})

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._tables

    def require(self, *tables: Table) -> None:
        """Raise :class:`TableNotFoundError` unless all the tables exist."""
        missing = [table.name for table in tables if not self.has(table)]
        if missing:
            raise TableNotFoundError(f"{self._root.uri} has no {', '.join(missing)}")

    def folders(self, table: Table) -> list[str]:
        """Return the URIs of the folders that make up the table."""
        return [self._address(folder) for folder in self._folders(table.name)]

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return self._scan(table, self._folders(table.name))

    def read_months(self, table: Table, months: Collection[str]) -> DataFrame:
        """Read the given ``yyyy-MM`` months, pruning other partitions before file listing."""
        folders = [
            folder
            for folder in self._folders(table.name)
            if _may_contain_months(folder, months)
        ]
        month = year_month(F.col(table.monthly_by))
        return self._scan(table, folders).filter(
            F.array_contains(text_array(months), month)
        )

    def read_located(
        self, table: Table, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read all files, or those that may hold ``months``, adding :data:`FILE_PATH_COLUMN`."""
        folders = [
            folder
            for folder in self._folders(table.name)
            if months is None or _may_contain_months(folder, months)
        ]
        return self._scan(table, folders).withColumn(
            FILE_PATH_COLUMN, F.col("_metadata.file_path") if folders else F.lit("")
        )

    def read_day(self, table: Table, day: date) -> DataFrame:
        """Read one day's rows, scanning only that month's partition."""
        return self.read_months(table, [day.isoformat()[:7]]).filter(
            F.col(table.monthly_by) == day
        )

    def create_views(self, *tables: Table) -> None:
        """Create or replace a temporary view named after each table, for use from SQL."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def superseded(self) -> list[str]:
        """Return the folders written up to this version that are now entirely unreferenced.

        Deletion is left to the storage retention policy, which accounts for long-running readers.
        """
        referenced = {
            _get_write_root(folder)
            for folders in self._tables.values()
            for folder in folders
        }
        candidates = (
            f"{table}/{write_id}"
            for table in self._tables
            for write_id in self._root.names_in(table)
            if write_id < f"{self.version + 1:08d}"
        )
        return [
            self._root.path(folder) for folder in candidates if folder not in referenced
        ]

    def _folders(self, name: str) -> list[str]:
        return self._tables.get(name, [])

    def _address(self, folder: str) -> str:
        return folder if _is_external_path(folder) else self._root.path(folder)

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            # A provably empty relation lets the optimizer eliminate joins on the initial load.
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in table.fields
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        uris = [self._address(folder) for folder in folders]
        if table.format == "csv":
            return read_csv(self.spark, uris, table.schema)
        return self.spark.read.schema(table.schema).parquet(*uris)


class Load(Snapshot):
    """A transaction whose changes are invisible to other readers until committed atomically.

    Writes run concurrently. Reading a table waits for its pending writes and includes them.
    """

    def __init__(
        self, root: Folder, writer_pool: ThreadPoolExecutor, cleanup: ExitStack
    ) -> None:
        super().__init__(root)
        self._writers = writer_pool
        self._cleanup = cleanup
        self._writes: dict[str, list[Future[_NewFolders]]] = defaultdict(list)
        self._changed: dict[str, Table] = {}

    def create(self, *tables: Table) -> None:
        """Create empty tables, replacing any existing ones."""
        for table in tables:
            self._keep_only(table, [])

    def adopt(self, table: Table, *paths: str) -> None:
        """Initialize the table from existing Parquet files without copying or modifying them."""
        self._keep_only(table, [Folder(self.spark, path).uri for path in paths])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        self._start(self._write, df, table)

    def append_screened(
        self, table: Table, quarantine: Table, validated_df: DataFrame
    ) -> None:
        """Quarantine rows that have a ``reason`` and append the rest to the table, in one pass."""
        self._start(self._write_screened, validated_df, table, quarantine)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self.create(table)
        self.append(table, df)

    def rewrite_files(
        self,
        table: Table,
        files: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``files`` (paths from :meth:`read_located`) by applying ``transform`` to them."""
        affected_files = {self._root.address_of(file) for file in files}
        ancestors = {
            file[:index]
            for file in affected_files
            for index, char in enumerate(file)
            if char == "/"
        }
        uris = set(self.folders(table))
        expanded_files = self._scan(table, sorted(uris & ancestors)).inputFiles()
        retained_uris = (uris - ancestors).union(
            map(self._root.address_of, expanded_files)
        ) - affected_files
        self._keep_only(
            table,
            [uri.removeprefix(self._root.path("")) for uri in sorted(retained_uris)],
        )
        self.append(table, transform(self._scan(table, sorted(affected_files))))

    def show_in(self, database: str, *tables: Table) -> None:
        """Expose the tables as views in a catalog database, refreshed by this and later loads."""
        self._shown[database] = {
            table.name: table.schema.jsonValue() for table in tables
        }

    def added(self, table: Table) -> DataFrame:
        """Return only the rows that this load has written to the table."""
        return self._scan(table, self._written(table.name))

    def save(self, df: DataFrame, **metrics: Column) -> ScratchTable:
        """Materialize ``df`` as a scratch table that is deleted when the load ends."""
        scratch_table = save(df, **metrics)
        self.discard_afterwards(scratch_table.folder)
        return scratch_table

    def discard_afterwards(self, scratch_folder: ManagedFolder) -> None:
        """Schedule a scratch folder for deletion after all of this load's writes have finished."""
        self._cleanup.callback(scratch_folder.remove)

    def publish(self) -> None:
        """Wait for all writes, then commit them atomically."""
        for table in list(self._changed.values()):
            self._merge_small_writes(table)
        manifest = {
            "tables": {name: self._folders(name) for name in self._tables},
            "stream_batches": self.stream_batches,
            "shown": self._shown,
        }
        self._root.publish(
            _manifest_path(self.version + 1), json.dumps(manifest).encode()
        )
        for database in self._shown:
            if self.spark.catalog.databaseExists(quote_identifier(database)):
                self._point_views(database)

    def _point_views(self, database: str) -> None:
        for name, schema in self._shown[database].items():
            managed_paths = [
                folder
                for folder in self._folders(name)
                if not _is_external_path(folder)
            ]
            external_paths = [
                folder for folder in self._folders(name) if _is_external_path(folder)
            ]
            query = build_parquet_query(
                StructType.fromJson(schema),
                self._root.uri,
                managed_paths,
                external_paths,
            )
            replace_view(self.spark, database, name, query)

    def _merge_small_writes(self, table: Table) -> None:
        """Compact earlier writes, smallest first, stopping at one far above the running total.

        This avoids rewriting a large write until a comparable amount of data has been added.
        """
        folders_by_write = defaultdict(list)
        for folder in self._tables[table.name]:
            if not _is_external_path(folder):
                folders_by_write[_get_write_root(folder)].append(folder)
        if len(folders_by_write) <= MAX_WRITES:
            return
        to_compact, total_size = set(), 0
        writes_by_size = sorted(
            (sum(map(self._root.size_of, paths)), paths)
            for paths in folders_by_write.values()
        )
        for index, (size, folders) in enumerate(writes_by_size):
            if index > 2 and size > 2 * total_size:
                break
            to_compact, total_size = to_compact.union(folders), total_size + size
        self._tables[table.name] = [
            folder for folder in self._tables[table.name] if folder not in to_compact
        ]
        self.append(table, self._scan(table, sorted(to_compact)).hint("rebalance"))

    def _keep_only(self, table: Table, folders: list[str]) -> None:
        for superseded_write in self._writes.pop(table.name, []):
            superseded_write.result()
        self._tables[table.name] = folders

    def _folders(self, name: str) -> list[str]:
        return super()._folders(name) + self._written(name)

    def _written(self, name: str) -> list[str]:
        return [
            folder for future in self._writes[name] for folder in future.result()[name]
        ]

    def _start(
        self, write_fn: Callable[..., _NewFolders], df: DataFrame, *tables: Table
    ) -> None:
        folder = f"{tables[0].name}/{self.version + 1:08d}-{uuid4().hex[:12]}"
        thread_target = inheritable_thread_target(self.spark)(write_fn)
        future = self._writers.submit(thread_target, df, folder, *tables)
        for table in tables:
            self._tables.setdefault(table.name, [])
            self._writes[table.name].append(future)
            self._changed[table.name] = table

    def _write(self, df: DataFrame, folder: str, table: Table) -> _NewFolders:
        df = table.conform(df)
        uri = self._root.path(folder)
        if table.monthly_by:
            _range_partition_by_month(df, table).write.partitionBy(
                _MONTH_COLUMN
            ).parquet(uri)
            return {table.name: self._subfolders(folder, f"{_MONTH_COLUMN}=")}
        if table.format == "csv":
            write_csv(df, uri)
        else:
            df.write.parquet(uri)
        return {table.name: [folder]}

    def _write_screened(
        self, df: DataFrame, folder: str, table: Table, quarantine: Table
    ) -> _NewFolders:
        table.check(df.schema)
        quarantine.check(df.schema)
        is_valid = F.isnull("reason")
        quarantine_columns = (
            name for name in quarantine.columns if name not in table.columns
        )
        flagged_df = df.select(
            *table.guarded_columns(is_valid),
            *quarantine_columns,
            is_valid.alias("passed"),
        )
        # Concurrent output writers let a task keep both files open and skip sorting its rows.
        with setting(df.sparkSession, _OPEN_FILES_SETTING, "3"):
            flagged_df.write.partitionBy("passed").parquet(self._root.path(folder))
        return {
            table.name: self._subfolders(folder, "passed=true"),
            quarantine.name: self._subfolders(folder, "passed=false"),
        }

    def _subfolders(self, folder: str, prefix: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._root.names_in(folder)
            if name.startswith(prefix)
        ]


class Warehouse:
    """Versioned tables under one root folder, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared scratch storage, for previewing a run's output."""
        return cls(spark, new_scratch_folder(spark).uri)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Read related tables from one snapshot for consistency."""
        return Snapshot(self.root)

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Open a transaction that commits on exit. Nothing is committed if the block raises."""
        with ExitStack() as cleanup, ThreadPoolExecutor(
            _CONCURRENT_WRITES
        ) as writer_pool:
            load = Load(self.root, writer_pool, cleanup)
            yield load
            load.publish()

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a table in its own transaction and read back the result."""
        with self.load() as load:
            load.replace(table, df)
        return load.read(table)

    def compact(self, table: Table) -> None:
        """Rewrite a table that repeated appends have fragmented across many folders."""
        with self.load() as load:
            load.replace(table, load.read(table))
