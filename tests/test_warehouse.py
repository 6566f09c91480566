"""Tests for warehouse table commits, file layout and constraints, and for scratch storage."""

from __future__ import annotations

from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reviewmart import model
from reviewmart.jobs.curate import write_clustered
from reviewmart.model import BIGINT, DATE
from reviewmart.sources import scratch
from reviewmart.sources.inputs import get_table_path, read
from reviewmart.sources.table import SchemaMismatchError, Table, optional, required
from reviewmart.sources.warehouse import FILE_PATH_COLUMN, Warehouse
from tests.compare import assert_same_rows, collect_tuples
from tests.conftest import build_stress_session
from tests.odd_tables import write_table

TABLE_ONE = Table("one", (required("key"), optional("value", BIGINT)))
TABLE_TWO = Table("two", TABLE_ONE.fields)
MONTHLY_TABLE = Table(
    "monthly", (required("day", DATE), required("key")), "parquet", "day", ("key",)
)
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


def test_load_commits_changes_atomically_on_exit(warehouse, frame):
    with warehouse.load() as load:
        load.replace(TABLE_ONE, frame(TABLE_ONE, [("a", 1)]))
        load.replace(TABLE_TWO, load.read(TABLE_ONE))
        assert collect_tuples(load.read(TABLE_TWO)) == [("a", 1)]
        assert not warehouse.snapshot().has(TABLE_ONE)
    assert (
        collect_tuples(warehouse.read(TABLE_ONE))
        == collect_tuples(warehouse.read(TABLE_TWO))
        == [("a", 1)]
    )


def test_snapshot_resolves_latest_version(warehouse):
    for version in range(10):
        assert warehouse.snapshot().version == version
        with warehouse.load() as load:
            load.create(TABLE_ONE)


def test_null_in_required_column_rolls_back_load(warehouse, frame):
    warehouse.store(TABLE_ONE, frame(TABLE_ONE, [("old", 1)]))
    with pytest.raises(SparkRuntimeException, match="two.key must not be null"):
        with warehouse.load() as load:
            load.replace(TABLE_ONE, frame(TABLE_ONE, [("new", 2)]))
            load.replace(
                TABLE_TWO, frame(TABLE_TWO, [("a", None), (None, 3)]).repartition(2)
            )
    assert collect_tuples(warehouse.read(TABLE_ONE)) == [("old", 1)]
    assert not warehouse.snapshot().has(TABLE_TWO)


def test_append_screened_applies_constraints_to_accepted_rows_only(warehouse, frame):
    quarantine = Table("quarantine", (required("reason"), optional("value", BIGINT)))
    schema = "key string, value bigint, reason string"
    rows = [("a", 1, None), (None, 2, "no key")]
    with warehouse.load() as load:
        load.append_screened(TABLE_ONE, quarantine, frame(schema, rows))
    with pytest.raises(
        SparkRuntimeException, match="one.key"
    ), warehouse.load() as load:
        load.append_screened(
            TABLE_ONE, quarantine, frame(schema, [(None, 3, None)]).repartition(2)
        )
    assert collect_tuples(warehouse.read(TABLE_ONE)) == [("a", 1)]
    assert collect_tuples(warehouse.read(quarantine)) == [("no key", 2)]

    warehouse.compact(TABLE_ONE)
    (quarantine_folder,) = warehouse.snapshot().folders(quarantine)
    assert not any(
        quarantine_folder.startswith(folder)
        for folder in warehouse.snapshot().superseded()
    )


def test_store_rejects_schema_mismatch(warehouse, frame):
    with pytest.raises(
        SchemaMismatchError, match="key should be string but is absent; value should be"
    ):
        warehouse.store(TABLE_ONE, frame("value double", [(1.5,)]))


def test_overwriting_table_from_itself_preserves_snapshot_isolation(warehouse, frame):
    before_df = warehouse.store(TABLE_ONE, frame(TABLE_ONE, [("a", 1)]))
    after_df = warehouse.store(
        TABLE_ONE, before_df.withColumn("value", F.col("value") + 1)
    )
    assert (collect_tuples(before_df), collect_tuples(after_df)) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_concurrent_write_conflict_fails_second_commit(warehouse, frame):
    with pytest.raises(FileExistsError), warehouse.load() as slow_load:
        slow_load.replace(TABLE_ONE, frame(TABLE_ONE, [("slow", 1)]))
        warehouse.store(TABLE_ONE, frame(TABLE_ONE, [("fast", 2)]))
    assert collect_tuples(warehouse.read(TABLE_ONE)) == [("fast", 2)]


def test_compaction_preserves_rows_and_lists_superseded_folders(warehouse, frame):
    for key in "ab":
        with warehouse.load() as load:
            load.append(TABLE_ONE, frame(TABLE_ONE, [(key, None)]))
    appended_folders = warehouse.snapshot().folders(TABLE_ONE)
    assert warehouse.snapshot().superseded() == []

    warehouse.compact(TABLE_ONE)
    assert_same_rows(
        collect_tuples(warehouse.read(TABLE_ONE)), [("a", None), ("b", None)]
    )
    assert len(warehouse.snapshot().folders(TABLE_ONE)) == 1
    assert warehouse.snapshot().superseded() == appended_folders


def test_auto_compaction_merges_small_writes_and_skips_large_write(
    spark, warehouse, frame, monkeypatch
):
    monkeypatch.setattr("reviewmart.sources.warehouse.MAX_WRITES", 3)
    warehouse.store(
        TABLE_ONE,
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "id AS value"),
    )
    (large_folder,) = warehouse.snapshot().folders(TABLE_ONE)
    for value in range(9):
        with warehouse.load() as load:
            load.append(TABLE_ONE, frame(TABLE_ONE, [("small", value)]))
        assert (
            large_folder in load.folders(TABLE_ONE)
            and len(load.folders(TABLE_ONE)) <= 4
        )
    assert (
        warehouse.read(TABLE_ONE).distinct().count()
        == warehouse.read(TABLE_ONE).count()
        == 20_009
    )


def list_february_files(load) -> list[str]:
    return [
        row[FILE_PATH_COLUMN]
        for row in load.read_located(MONTHLY_TABLE, ["2024-02"]).collect()
    ]


def test_rewriting_month_leaves_other_partitions_unchanged(warehouse, frame):
    warehouse.store(
        MONTHLY_TABLE, frame(MONTHLY_TABLE, [(JANUARY, "a"), (FEBRUARY, "b")])
    )
    january_folder, february_folder = warehouse.snapshot().folders(MONTHLY_TABLE)
    with warehouse.load() as load:
        load.rewrite_files(
            MONTHLY_TABLE,
            list_february_files(load),
            lambda df: df.withColumn("key", F.lit("c")),
        )
    folders = warehouse.snapshot().folders(MONTHLY_TABLE)
    assert january_folder in folders and february_folder not in folders
    assert_same_rows(
        collect_tuples(warehouse.read(MONTHLY_TABLE)), [(JANUARY, "a"), (FEBRUARY, "c")]
    )


def test_first_rewrite_partitions_external_data_without_modifying_source(
    warehouse, tmp_path
):
    write_table(tmp_path, MONTHLY_TABLE, [(JANUARY, "a"), (FEBRUARY, "b")])
    source_path = Path(get_table_path(tmp_path, MONTHLY_TABLE))
    original_bytes = source_path.read_bytes()
    with warehouse.load() as load:
        load.adopt(MONTHLY_TABLE, str(source_path))
        assert collect_tuples(load.read_months(MONTHLY_TABLE, ["2024-02"])) == [
            (FEBRUARY, "b")
        ]
        load.rewrite_files(MONTHLY_TABLE, list_february_files(load), lambda df: df)
    assert len(warehouse.snapshot().folders(MONTHLY_TABLE)) == 2
    assert_same_rows(
        collect_tuples(warehouse.read(MONTHLY_TABLE)), [(JANUARY, "a"), (FEBRUARY, "b")]
    )
    assert source_path.read_bytes() == original_bytes


def test_rewrite_replaces_only_target_file_in_nested_external_folder(
    warehouse, frame, tmp_path
):
    source_df = frame(MONTHLY_TABLE, [(JANUARY, "a"), (FEBRUARY, "b")])
    source_df.withColumn("part", F.col("key")).write.partitionBy("part").parquet(
        str(tmp_path / "given")
    )
    with warehouse.load() as load:
        load.adopt(MONTHLY_TABLE, str(tmp_path / "given"))
        (file_path,) = (
            load.read_located(MONTHLY_TABLE)
            .filter("key = 'b'")
            .select(FILE_PATH_COLUMN)
            .first()
        )
        load.rewrite_files(
            MONTHLY_TABLE, [file_path], lambda df: df.withColumn("key", F.lit("c"))
        )
    assert_same_rows(
        collect_tuples(warehouse.read(MONTHLY_TABLE)), [(JANUARY, "a"), (FEBRUARY, "c")]
    )


def test_facts_are_clustered_by_product_and_read_day_prunes_partitions(
    spark, odd_dir, tmp_path
):
    session = build_stress_session(spark)
    warehouse = Warehouse(session, str(tmp_path))
    facts_df = read(session, odd_dir, model.STORED_FACTS)
    for _ in range(2):
        table = write_clustered(warehouse, model.STORED_FACTS, facts_df)
    assert_same_rows(collect_tuples(warehouse.read(table)), collect_tuples(facts_df))

    for folder in warehouse.snapshot().folders(table):
        files = sorted(Path(folder.removeprefix("file:")).glob("*.parquet"))
        asins = [
            asin
            for file in files
            for asin in pq.ParquetFile(file).read()["asin"].to_pylist()
        ]
        assert asins and all(
            previous <= current for previous, current in pairwise(asins)
        )

    day_df = warehouse.snapshot().read_day(table, date(2022, 1, 5))
    assert all("month=2022-01" in file for file in day_df.inputFiles())
    assert day_df.count() == facts_df.filter("date_value = '2022-01-05'").count() > 0


def test_skewed_write_of_identical_rows_is_split_across_tasks(spark, tmp_path):
    session = build_stress_session(spark)
    duplicates_df = session.range(3000, numPartitions=6).selectExpr(
        "DATE '2024-01-05' AS day", "'a' AS key"
    )
    written_df = Warehouse(session, str(tmp_path)).store(MONTHLY_TABLE, duplicates_df)
    assert written_df.count() == 3000 and len(written_df.inputFiles()) == 3


def test_load_deletes_scratch_tables_after_writes(spark, warehouse, frame):
    with warehouse.load() as load:
        scratch_table = load.save(frame(TABLE_ONE, [("a", 1)]))
        load.replace(TABLE_ONE, scratch_table.rows)
    assert not Path(scratch_table.folder.uri.removeprefix("file:")).exists()
    assert collect_tuples(warehouse.read(TABLE_ONE)) == [("a", 1)]


def test_write_clustered_rejects_destination_containing_input(spark, tmp_path):
    data_dir = tmp_path / "my data"
    data_dir.mkdir()
    write_table(data_dir, model.STORED_FACTS, [])
    facts_df = read(spark, data_dir, model.STORED_FACTS)
    for destination in (
        tmp_path,
        data_dir,
        get_table_path(data_dir, model.STORED_FACTS),
    ):
        with pytest.raises(ValueError, match="holds the input"):
            write_clustered(Warehouse(spark, destination), model.STORED_FACTS, facts_df)
    write_clustered(Warehouse(spark, tmp_path / "my"), model.STORED_FACTS, facts_df)


def test_scratch_tables_use_checkpoint_dir_and_are_discarded_independently(spark):
    retained_table, discarded_table = (
        scratch.save(spark.range(4), total=F.sum("id")) for _ in range(2)
    )
    assert retained_table.totals == {"total": 6}
    assert spark.conf.get("spark.checkpoint.dir") in retained_table.folder.uri
    discarded_table.discard()
    assert not Path(discarded_table.folder.uri.removeprefix("file:")).exists()
    assert retained_table.rows.count() == 4


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    unconfigured_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(unconfigured_session)
