"""Tests for ingesting chunked CSV uploads into catalog tables. Malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from reviewmart import model
from reviewmart.jobs import ingest
from reviewmart.operators.splitting import split_chunks_into_lines, split_records
from reviewmart.plans.feeds import queries
from reviewmart.sources.catalog import register_csv_table, create_scratch_database
from reviewmart.sources.csv_files import read_lines
from tests.brute_force import split_csv_records
from tests.compare import (
    INPUT_TABLES,
    assert_same_rows,
    expected,
    run_sql,
    collect_tuples,
)
from tests.conftest import build_stress_session
from tests.odd_tables import write_table
from tests.test_ingestion import PAIRS
from tests.test_maintenance import moved_rows

FEEDS = {
    "reviews": (model.REVIEW_CHUNKS, model.REVIEW_RECORDS, "ingest_reviews_csv"),
    "metadata": (model.PRODUCT_CHUNKS, model.PRODUCT_RECORDS, "ingest_metadata_csv"),
}


def enumerate_records(files: dict[str, str]) -> list[tuple]:
    return [
        (name, pos, *record)
        for name, text in files.items()
        for pos, record in enumerate(split_csv_records(text))
    ]


def read_uploaded_files(data_dir, chunk_table) -> dict[str, str]:
    sql = f"SELECT file_name, string_agg(chunk_text, '' ORDER BY chunk_pos, chunk_id) FROM {chunk_table.name} GROUP BY 1"
    return dict(collect_tuples(run_sql(data_dir, sql)))


@pytest.fixture
def as_records(data_dir, tmp_path) -> Path:
    """Return a data directory with record tables populated from the uploaded files."""
    for table in INPUT_TABLES:
        write_table(tmp_path, table, [])
    for chunk_table, record_table, _ in FEEDS.values():
        rows = [
            (n, *record[:3])
            for n, record in enumerate(
                enumerate_records(read_uploaded_files(data_dir, chunk_table))
            )
        ]
        write_table(tmp_path, record_table, rows)
    return tmp_path


def test_record_splitting_matches_across_files_chunks_and_assembled_files(
    spark, frame, tmp_path
):
    rng = random.Random(0)
    tokens = ["a", ",", '"', '"', '",', ',"', "\n", "\n", "\r\n", "\r", "\ufeff"]
    files = {f"f {n}+%.csv": "".join(rng.choices(tokens, k=n % 40)) for n in range(240)}
    (tmp_path / "files").mkdir()
    for name, text in files.items():
        (tmp_path / "files" / name).write_bytes(text.encode())
    session = build_stress_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", "8")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    rows = [
        (0, name, pos, text[pos : pos + 3])
        for name, text in files.items()
        for pos in range(0, len(text) + 1, 3)
    ]
    chunks_df = frame(model.REVIEW_CHUNKS, rows, session)
    ingest.assemble_uploads(chunks_df, str(tmp_path / "assembled"))

    sources = [
        read_lines(session, str(tmp_path / folder)) for folder in ("files", "assembled")
    ]
    for lines_df in [split_chunks_into_lines(chunks_df, lines_per_block=2), *sources]:
        assert sorted(
            collect_tuples(split_records(lines_df).drop("record_id"))
        ) == sorted(enumerate_records(files))


def test_assemble_uploads_shuffles_and_writes_chunks_instead_of_lines(
    spark, frame, tmp_path
):
    num_lines = 5000
    text = "".join(f"{n},é😀\n" if n % 7 else "\n" for n in range(num_lines))
    rows = [
        (-pos, "f.csv", pos, text[pos : pos + 999]) for pos in range(0, len(text), 999)
    ]
    with moved_rows(spark) as row_counts:
        ingest.assemble_uploads(
            frame(model.REVIEW_CHUNKS, rows), str(tmp_path / "assembled")
        )
    (output_file,) = (tmp_path / "assembled").rglob("part-*")
    assert output_file.read_bytes() == text.encode()
    assert 0 < row_counts["shuffled"] + row_counts["written"] < num_lines / 5


def test_malformed_records_do_not_drop_valid_ones_in_files_or_record_tables(
    spark, frame, tmp_path
):
    records = [
        "l,r",
        "1,a",
        '2,"cut in the middle',
        "3,b",
        "4,c",
        '5,a 5" heel',
        '6,"d\ne"',
        '7,"cut at the en',
    ]
    (tmp_path / "f.csv").write_text("\n".join(records))
    records_df = frame(
        model.REVIEW_RECORDS, [(n, "f.csv", n, text) for n, text in enumerate(records)]
    )
    for feed in (
        ingest.from_files(spark, str(tmp_path), PAIRS),
        ingest.from_records(records_df, PAIRS),
    ):
        assert_same_rows(
            collect_tuples(feed.rows.select(PAIRS.columns)),
            [("1", "a"), ("3", "b"), ("4", "c"), ("6", "d\ne")],
        )
        assert_same_rows(
            collect_tuples(feed.rejects),
            [("broken_record", None, records[n], "f.csv", n) for n in (2, 5, 7)],
        )


def test_split_files(spark, data_dir):
    expected_rows = [
        (feed, *row)
        for feed, (chunk_table, *_) in FEEDS.items()
        for row in enumerate_records(read_uploaded_files(data_dir, chunk_table))
    ]
    assert sorted(collect_tuples(queries.split_csv_files(spark, data_dir))) == sorted(
        expected_rows
    )


def test_ingestion_log_reconciles_record_and_value_counts(spark, data_dir, as_records):
    log = queries.ingest_csv_folders(spark, data_dir).collect()
    for feed, (chunk_table, _, ingest_query) in FEEDS.items():
        expected_rows = []
        for name, text in read_uploaded_files(data_dir, chunk_table).items():
            records = split_csv_records(text)[1:]
            field_counts = [
                len(next(csv.reader(io.StringIO(text, newline=""))))
                for text, is_malformed in records
                if not is_malformed
            ]
            outcome_counts = Counter(
                (count > 10) - (count < 10) for count in field_counts
            )
            expected_rows.append(
                (
                    name,
                    len(records),
                    len(records) - len(field_counts),
                    outcome_counts[1],
                    outcome_counts[0] + outcome_counts[-1],
                    outcome_counts[-1],
                )
            )
        feed_log = [row for row in log if row.feed == feed]
        assert sorted(row[1:7] for row in feed_log) == sorted(expected_rows)

        values = [
            value
            for row in collect_tuples(expected(as_records, ingest_query))
            for value in row
        ]
        assert sum(row.null_values for row in feed_log) == values.count(None)
        assert sum(row.written_chars for row in feed_log) == sum(
            len(value or "") for value in values
        )


def test_external_tables_return_cleaned_rows(spark, data_dir, as_records):
    ratings_sql = r"""SELECT asin, if(regexp_full_match(overall, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(overall AS DOUBLE)), TRY_CAST(overall AS DOUBLE), NULL) FROM clean WHERE asin NOT NULL"""
    ratings_by_asin = defaultdict(list)
    for asin, rating in collect_tuples(
        run_sql(
            as_records, ratings_sql, clean=expected(as_records, "ingest_reviews_csv")
        )
    ):
        ratings_by_asin[asin].append(rating)
    expected_rows = []
    for product in collect_tuples(expected(as_records, "ingest_metadata_csv")):
        valid_ratings = [
            rating for rating in ratings_by_asin[product[1]] if rating is not None
        ]
        expected_rows.append(
            (
                *product,
                len(ratings_by_asin[product[1]]),
                len(valid_ratings),
                sum(valid_ratings) / len(valid_ratings) if valid_ratings else None,
            )
        )
    assert_same_rows(
        collect_tuples(queries.external_feed_tables(spark, data_dir)), expected_rows
    )


def test_external_tables_avoid_writing_upload_in_single_task(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(
        ingest,
        "write_files",
        lambda *_: pytest.fail("an upload was landed as one file"),
    )
    assert queries.external_feed_tables(spark, odd_dir).count()


def test_external_table_reads_new_files_and_never_replaces_managed_table(
    spark, tmp_path
):
    database = create_scratch_database(spark)
    (tmp_path / "one.csv").write_text('l,r\n1,"a\nb"\n')
    for _ in range(2):
        table_name = register_csv_table(spark, database, PAIRS, str(tmp_path))
    (tmp_path / "two.csv").write_text("l,r\n2,\n")
    assert_same_rows(
        collect_tuples(spark.newSession().table(table_name)),
        [("1", "a\nb"), ("2", None)],
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["one.csv", "two.csv"]

    spark.range(1).write.saveAsTable(f"{database}.{model.CLEAN_REVIEWS.name}")
    with pytest.raises(ValueError, match="no external table"):
        register_csv_table(spark, database, model.CLEAN_REVIEWS, str(tmp_path))
