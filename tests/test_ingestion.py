"""Tests for CSV file I/O, raw record ingestion and staging. Malformed records are synthetic."""

from __future__ import annotations

import csv
import json
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest

from reviewmart import model
from reviewmart.jobs import ingest, stage
from reviewmart.operators import staging
from reviewmart.operators.screening import RejectedRowsError
from reviewmart.operators.splitting import split_records
from reviewmart.sources.csv_files import infer_csv, read_lines
from reviewmart.sources.inputs import read, read_feed
from reviewmart.sources.table import SchemaMismatchError, Table, optional
from tests.compare import assert_same_rows, collect_tuples
from tests.conftest import build_stress_session
from tests.odd_tables import DELIVERIES, write_table

PAIRS = Table("pairs", (optional("left"), optional("right")), "csv")
GOOD_REVIEW = (
    1,
    "U",
    "P",
    None,
    None,
    None,
    4.5,
    None,
    " 7 ",
    "02 3, 2014",
    DELIVERIES[0],
)


def list_csv_files(warehouse, table) -> list[Path]:
    (folder,) = warehouse.snapshot().folders(table)
    return sorted(Path(folder.removeprefix("file:")).glob("*.csv"))


def test_short_special_character_strings_round_trip(warehouse, frame):
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('a",\r\n\\ #', repeat=length)
    ]
    rows = list(zip(texts, reversed(texts)))
    assert_same_rows(
        collect_tuples(warehouse.store(PAIRS, frame(PAIRS, rows).repartition(3))), rows
    )

    csv_reader_rows = []
    for file in list_csv_files(warehouse, PAIRS):
        with file.open(newline="", encoding="utf-8") as lines:
            header, *records = csv.reader(lines)
        assert header == PAIRS.columns
        csv_reader_rows += records
    assert_same_rows(csv_reader_rows, rows)


def test_special_characters_round_trip_across_read_buffer_boundaries(warehouse, frame):
    rng = random.Random(0)
    texts = ["".join(rng.choices('a"",\r\n\\ é', k=40_000)) for _ in range(200)]
    rows = list(zip(texts[::2], texts[1::2]))
    assert (
        collect_tuples(warehouse.store(PAIRS, frame(PAIRS, rows).coalesce(1))) == rows
    )


def test_fields_are_quoted_only_where_needed(warehouse, frame):
    warehouse.store(
        PAIRS, frame(PAIRS, [(" a\\ ", 'b"c'), ("", None), ("d,e", "'")]).coalesce(1)
    )
    (file,) = list_csv_files(warehouse, PAIRS)
    assert file.read_text() == 'left,right\n a\\ ,"b""c"\n,\n"d,e",\'\n'


def test_parses_raw_files_and_rejects_malformed_records(spark, tmp_path):
    (tmp_path / "unix.csv").write_bytes(
        b'l,r\n1,"a\nb"\nshort\n1,2,3\n2,"q""q"\n"cut, off'
    )
    (tmp_path / "windows.csv").write_bytes("l,r\r\n3, é \r\n1,2,\r\n".encode())
    feed = ingest.from_files(spark, str(tmp_path), PAIRS)
    parsed_rows = collect_tuples(feed.rows.select(PAIRS.columns))
    assert_same_rows(
        parsed_rows, [("1", "a\nb"), ("short", None), ("2", 'q"q'), ("3", " é ")]
    )
    assert_same_rows(
        collect_tuples(feed.rejects.select("reason", "record")),
        [
            ("too_many_fields", "1,2,3"),
            ("too_many_fields", "1,2,"),
            ("broken_record", '"cut, off'),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_file_into_records_across_many_partitions(spark, tmp_path, line_end):
    rng = random.Random(line_end)

    def generate_field() -> str:
        value = "".join(rng.choices('aé",\n\n\r', k=rng.choice([0, 1, 2, 3, 8])))
        return rng.choice(["plain", '"' + value.replace('"', '""') + '"'])

    records = [
        ",".join(generate_field() for _ in range(rng.randint(1, 3)))
        for _ in range(1500)
    ]
    records[700] = '"' + "a field that spans several blocks\n" * 100 + '"'
    records[900:1200] = ["a run,without quotes"] * 300
    (tmp_path / "large.csv").write_bytes(line_end.join([*records, ""]).encode())

    session = build_stress_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    lines_df = read_lines(session, str(tmp_path))
    assert lines_df.select("block").distinct().count() > 50
    ids, _, positions, texts, _ = zip(*collect_tuples(split_records(lines_df)))
    assert sorted(zip(positions, texts)) == list(enumerate(records))
    assert len(set(ids)) == len(records)


def test_truncated_record_does_not_consume_next_quoted_record_or_file(spark, tmp_path):
    files = {
        "a.csv": ["h", '1,"cut', '2,"whole"', '3,"cut too'],
        "b.csv": ["h", "4,plain"],
    }
    for name, records in files.items():
        (tmp_path / name).write_text("\n".join(records))
    records_df = split_records(read_lines(spark, str(tmp_path))).orderBy(
        "file_name", "record_pos"
    )
    assert [row[3] for row in collect_tuples(records_df)] == files["a.csv"] + files[
        "b.csv"
    ]


def test_preserves_leading_byte_order_mark_in_raw_record(frame):
    records_df = frame(model.PRODUCT_RECORDS, [(1, "f", 1, "\ufeffa,b")])
    assert collect_tuples(ingest.from_records(records_df, PAIRS).rows) == [
        ("\ufeffa", "b")
    ]


def test_drops_unnamed_index_column_after_schema_inference(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text(',overall,summary\n0,4.5,"a\nb"\n')
    df = ingest.drop_index(infer_csv(spark, str(tmp_path)))
    assert df.dtypes == [("overall", "double"), ("summary", "string")]


@pytest.mark.parametrize(
    ("kind", "records"),
    [(ingest.REVIEWS, model.REVIEW_RECORDS), (ingest.PRODUCTS, model.PRODUCT_RECORDS)],
)
def test_ingestion_writes_or_quarantines_every_record(
    spark, warehouse, odd_dir, kind, records
):
    records_df = read(spark, odd_dir, records)
    with warehouse.load() as load:
        ingest.write_clean(load, kind, ingest.from_records(records_df, kind.files))
    input_counts = Counter(
        collect_tuples(records_df.filter("record_pos <> 0").select("record_text"))
    )
    quarantined_counts = Counter(
        collect_tuples(warehouse.read(kind.quarantine).select("record"))
    )
    assert quarantined_counts and quarantined_counts <= input_counts
    assert (
        warehouse.read(kind.output).count() + quarantined_counts.total()
        == input_counts.total()
    )


def test_external_table_is_queryable_by_name_and_supports_strict_mode(spark, frame):
    valid_record = "0,U,P,,,NA,4.5,,,"
    invalid_record = "1,U,P,,,,five,,,"
    records_df = frame(
        model.REVIEW_RECORDS, [(1, "f", 1, valid_record), (2, "f", 2, invalid_record)]
    )
    with pytest.raises(RejectedRowsError, match="bad_overall"):
        ingest.create_external_table(records_df, model.EXTERNAL_REVIEWS, strict=True)
    ingest.create_external_table(records_df, model.EXTERNAL_REVIEWS)
    assert collect_tuples(
        spark.sql("SELECT reviewtext, overall FROM external_reviews")
    ) == [("NA", 4.5)]


def test_staging_accounts_for_every_row_and_overwrites_tables(
    spark, warehouse, odd_dir
):
    reviews_df, products_df = (
        read(spark, odd_dir, t) for t in (model.RAW_REVIEWS, model.RAW_PRODUCTS)
    )
    for _ in range(2):
        with warehouse.load() as load:
            stage.stage_reviews(load, reviews_df)
            stage.stage_products(load, staging.clean_products(products_df))
    for input_df, *output_tables in (
        (reviews_df, model.STAGED_REVIEWS, model.REJECTED_REVIEWS),
        (products_df, model.STAGED_PRODUCTS, model.REJECTED_PRODUCTS),
    ):
        counts = [warehouse.read(table).count() for table in output_tables]
        assert all(counts) and sum(counts) == input_df.count()


def test_quarantine_preserves_raw_review_values(warehouse, frame):
    invalid_review = (*GOOD_REVIEW[:4], "3 of 4", *GOOD_REVIEW[5:])
    with warehouse.load() as load:
        stage.stage_reviews(load, frame(model.RAW_REVIEWS, [invalid_review]))
    ((reason, delivered_at, record),) = collect_tuples(
        warehouse.read(model.REJECTED_REVIEWS)
    )
    assert (reason, delivered_at) == ("bad_helpful", DELIVERIES[0])
    raw_values = {
        "helpful": "3 of 4",
        "overall": 4.5,
        "unixreviewtime": " 7 ",
        "reviewtime": "02 3, 2014",
    }
    assert raw_values.items() <= json.loads(record).items()


def test_strict_staging_fails_on_invalid_row_and_preserves_existing_table(
    spark, warehouse, frame, odd_dir
):
    with warehouse.load() as load:
        stage.stage_reviews(load, frame(model.RAW_REVIEWS, [GOOD_REVIEW]), strict=True)
    with pytest.raises(RejectedRowsError), warehouse.load() as load:
        stage.stage_reviews(load, read(spark, odd_dir, model.RAW_REVIEWS), strict=True)
    with pytest.raises(RejectedRowsError, match="null_key"), warehouse.load() as load:
        cleaned_df = staging.clean_products(read(spark, odd_dir, model.RAW_PRODUCTS))
        stage.stage_products(load, cleaned_df, strict=True)
    staged_df = warehouse.read(model.STAGED_REVIEWS).select(
        "helpful", "overall", "unixreviewtime"
    )
    assert collect_tuples(staged_df) == [([], 5, 7)]


def test_read_feed_raises_on_missing_column(spark, tmp_path):
    write_table(
        tmp_path,
        Table(model.RAW_REVIEWS.name, model.RAW_REVIEWS.without("summary")),
        [],
    )
    with pytest.raises(SchemaMismatchError, match="summary"):
        read_feed(spark, tmp_path, model.RAW_REVIEWS)
