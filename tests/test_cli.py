"""End-to-end tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from reviewmart import model
from reviewmart.cli import main
from reviewmart.jobs.reports import metrics_table
from reviewmart.operators.screening import RejectedRowsError
from reviewmart.plans.registry import discover_queries
from reviewmart.sources.warehouse import TableNotFoundError
from reviewmart.streaming.monitors import WAITING_PRODUCTS
from tests.compare import assert_same_table, expected, collect_tuples


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_adopt_check_report_trend_and_stream(spark, run, warehouse, samples, tmp_path):
    data_dir = samples / "sf0.001"
    path_args = ("--data", data_dir, "--warehouse", warehouse.root.uri)
    run("adopt", *path_args)
    run("check", *path_args)
    report_df = warehouse.read(model.QUALITY_REPORT)
    assert_same_table(report_df.toArrow(), expected(data_dir, "data_quality_report"))

    exports = dict(
        line.split(" ", 1) for line in run("report", *path_args[2:]).splitlines()
    )
    run(
        "trend",
        "--export",
        exports["brand"],
        "--label",
        "brand",
        "--output",
        tmp_path / "trend",
    )
    trend_df = spark.read.parquet(str(tmp_path / "trend"))
    assert_same_table(trend_df.toArrow(), expected(data_dir, "top_brand_trend"))

    run("stream", "waiting", *path_args)
    waiting_df = warehouse.read(WAITING_PRODUCTS)
    assert_same_table(
        waiting_df.toArrow(), expected(data_dir, "stream_reviews_awaiting_product")
    )


def test_load_new_warehouse_and_run_named_query(
    spark, run, warehouse, odd_dir, tmp_path
):
    assert "facts_inserted" in run(
        "load", "--data", odd_dir, "--warehouse", warehouse.root.uri
    )
    run(
        "query",
        "join_date_dimension",
        "--data",
        warehouse.root.uri,
        "--output",
        tmp_path / "dated",
    )
    joined_df = spark.read.parquet(str(tmp_path / "dated")).dropna()
    assert joined_df.count() == expected(odd_dir, "build_review_fact").num_rows


def test_split_csv_files_and_run_full_pipeline(run, warehouse, tmp_path):
    files = {
        "reviews": 'header\n0,U,P,,"[1, 1]","two\nlines",4.5,,7,"02 3, 2014"\n',
        "products": "header\n1,P,,,[['Shoes']],Boot,,5,,Acme\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
        run("split", "--files", tmp_path / f"{name}.csv", "--output", tmp_path / name)
    input_args = (
        "--reviews",
        tmp_path / "reviews",
        "--products",
        tmp_path / "products",
        "--records",
    )
    run(
        "csv-project",
        *input_args,
        "--warehouse",
        warehouse.root.uri,
        "--load-time",
        "2024-05-06",
    )
    assert collect_tuples(warehouse.read(metrics_table("brand"))) == [
        ("2014-02", "Acme", 5.0, 1)
    ]
    assert warehouse.read(model.FACTS).first().start_date == date(2024, 5, 6)


def test_strict_full_refresh_commits_nothing_on_invalid_rows(run, warehouse, odd_dir):
    with pytest.raises(RejectedRowsError):
        run(
            "full-refresh",
            "--data",
            odd_dir,
            "--warehouse",
            warehouse.root.uri,
            "--strict",
        )
    assert warehouse.snapshot().version == 0


def test_commands_fail_when_star_schema_is_missing(run, warehouse, odd_dir):
    for command in (
        ["report"],
        ["check", "--data", odd_dir],
        ["repair"],
        ["reload", "--data", odd_dir],
    ):
        with pytest.raises(TableNotFoundError, match="review_facts"):
            run(*command, "--warehouse", warehouse.root.uri)
    assert warehouse.snapshot().version == 0


def test_individual_ingestion_steps_write_to_given_destinations(
    spark, run, warehouse, frame, tmp_path
):
    chunks_dir = str(tmp_path / "chunks")
    files_dir = tmp_path / "files"
    chunk_rows = [
        (1, "p.csv", 0, "header\n1,P,{'a': 1},,,Bo"),
        (2, "p.csv", 1, "ot!,,5,,Acme"),
    ]
    frame(model.PRODUCT_CHUNKS, chunk_rows).write.parquet(chunks_dir)
    run("assemble", "--chunks", chunks_dir, "--to", files_dir)
    run("rewrite", "--files", files_dir, "--to", tmp_path / "rewritten")
    assert '1,P,"{""a"": 1}",,,Boot!,,5,,Acme' in dict(
        collect_tuples(spark.read.text(str(tmp_path / "rewritten")))
    )

    clean_dir = run(
        "ingest",
        "--feed",
        "products",
        "--files",
        files_dir,
        "--warehouse",
        warehouse.root.uri,
    ).splitlines()[-1]
    run("declare", "--feed", "products", "--files", clean_dir, "--database", "shop")
    assert collect_tuples(
        spark.sql("SELECT title, brand FROM shop.clean_products")
    ) == [("Boot", "Acme")]


def test_queries_can_be_listed_and_previewed(run, odd_dir):
    assert len(run("list").splitlines()) == len(discover_queries())
    assert "referential_integrity" in run(
        "query", "data_quality_report", "--data", odd_dir
    )


def test_profiles_files_with_unknown_schema(run, tmp_path):
    (tmp_path / "prices.csv").write_text("item,price.net\na,1.5\nb,\n")
    assert "|price.net|double|2|1|" in run("profile", "--files", tmp_path).replace(
        " ", ""
    )
