"""Compare graph jobs with brute-force references on sample data, edge cases and long chains."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest

from reviewmart import model
from reviewmart.analytics import co_reviews
from reviewmart.analytics.co_reviews import top_co_reviewed
from reviewmart.operators import graphs
from reviewmart.plans.audience.queries import review_five_core
from reviewmart.plans.catalogue.queries import (
    category_from_related,
    related_product_rank,
)
from reviewmart.sources.inputs import read
from reviewmart.sources.scratch import save
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    expected,
    run_sql,
    collect_tuples,
)
from tests.odd_tables import write_table

EDGE_SCHEMA = "src string, dst string"


def get_listed_edges(data_dir, relation=None) -> set[tuple]:
    links = collect_tuples(expected(data_dir, "related_product_links"))
    return {
        (src, dst)
        for src, link_type, dst, is_listed, _ in links
        if is_listed and relation in (None, link_type)
    }


def test_five_core_matches_brute_force(spark, data_dir):
    totals_sql = "SELECT reviewerid, asin, sum(review_count)::BIGINT FROM stored_facts GROUP BY ALL"
    pairs = collect_tuples(run_sql(data_dir, totals_sql))
    core = brute_force.compute_k_core({pair[:2] for pair in pairs}, 5)
    assert 0 < len(core) < len(pairs)
    expected_rows = [pair for pair in pairs if pair[:2] in core]
    assert_same_rows(collect_tuples(review_five_core(spark, data_dir)), expected_rows)


def test_k_core_pruning_cascades_through_chain(frame):
    cycle = [(reviewer, asin) for reviewer in ("A", "B") for asin in ("P0", "X")]
    chain = [(f"U{n}", f"P{n + step}") for n in range(12) for step in (0, 1)]
    core_df = graphs.find_k_core(frame(EDGE_SCHEMA, cycle + chain), "src", "dst", 2)
    assert_same_rows(collect_tuples(core_df), cycle)


def test_later_k_core_iterations_write_only_changed_degrees(frame, monkeypatch):
    saved_tables = []

    def spy_save(df, **totals):
        saved_tables.append(save(df, **totals))
        return saved_tables[-1]

    monkeypatch.setattr(graphs, "save", spy_save)
    dense_edges = [
        (f"A{reviewer}", f"P{-asin}") for reviewer in range(30) for asin in range(30)
    ]
    chain = [(f"U{n}", f"P{n + step}") for n in range(3) for step in (0, 1)]
    assert (
        graphs.find_k_core(
            frame(EDGE_SCHEMA, dense_edges + chain), "src", "dst", 2
        ).count()
        == 900
    )
    assert [table.rows.count() for table in saved_tables[2:]] == [1] * 6


def test_connected_components_handles_long_chains_and_stars(frame):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(600)]
    star = [("star", f"star{n}") for n in range(300)]
    members = collect_tuples(
        graphs.connected_components(
            frame(EDGE_SCHEMA, chain + star + [("pair", "pair2")])
        )
    )
    assert sorted(Counter(component for _, component in members).values()) == [
        2,
        301,
        601,
    ]
    assert all(node[:4] == component[:4] for node, component in members)


def test_page_rank_matches_brute_force_within_tolerance(spark, data_dir):
    nodes = expected(data_dir, "product_records")["asin"].to_pylist()
    edges = get_listed_edges(data_dir, "also_bought")
    result = collect_tuples(related_product_rank(spark, data_dir))
    scores = {asin: score for asin, _, score in result}
    assert scores == pytest.approx(brute_force.page_rank(nodes, edges), rel=1e-3)
    assert +Counter({asin: in_degree for asin, in_degree, _ in result}) == Counter(
        dst for _, dst in edges
    )


def test_page_rank_handles_rank_sink_cycle(frame):
    edges = {("A", "B"), ("B", "A"), *((f"fan{n}", "A") for n in range(40))}
    nodes = [*sorted({src for src, _ in edges}), "alone"]
    scores_df = graphs.page_rank(
        frame("node string", zip(nodes)), frame(EDGE_SCHEMA, edges)
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        brute_force.page_rank(nodes, edges), rel=1e-3
    )


def test_inferred_categories_match_brute_force(spark, data_dir):
    records = collect_tuples(
        expected(data_dir, "product_records").select(["asin", "paths"])
    )
    seeds = {
        asin: paths[0][0]
        for asin, paths in records
        if paths and paths[0] and paths[0][0]
    }
    propagated = brute_force.spread_labels(seeds, get_listed_edges(data_dir))
    expected_rows = [
        (asin, *propagated.get(asin, (None, None)))
        for asin, _ in records
        if asin not in seeds
    ]
    assert_same_rows(
        collect_tuples(category_from_related(spark, data_dir)), expected_rows
    )


def test_label_propagation_breaks_ties_by_smallest_label(frame):
    edges = {(f"N{n}", f"N{n + 1}") for n in range(10)}
    seeds = {"N0": "b", "N10": "a"}
    labels_df = frame("node string, label string", seeds.items())
    propagated = {
        row[0]: row[1:]
        for row in collect_tuples(
            graphs.propagate_labels(labels_df, frame(EDGE_SCHEMA, edges))
        )
    }
    assert propagated == brute_force.spread_labels(seeds, edges) and propagated[
        "N5"
    ] == ("a", 5)


@pytest.mark.parametrize(("busy_people", "busy_above"), [(1, 20), (9, 20), (80, 3)])
def test_co_review_counts_are_exact_for_high_degree_reviewers(
    spark, tmp_path, busy_people, busy_above
):
    rng = random.Random(busy_people)
    asins = [f"P{n}" for n in range(150)]
    degrees = [rng.randint(21, 120) for _ in range(busy_people)] + [1, 2, 3, 4] * 15
    review_date = date(2022, 1, 1)
    rows = [
        (
            "key",
            f"U{reviewer}",
            asin,
            "20220101",
            review_date,
            0,
            5.0,
            1,
            review_date,
            None,
            None,
        )
        for reviewer, degree in enumerate(degrees)
        for asin in rng.sample(asins, degree)
    ]
    write_table(tmp_path, model.STORED_FACTS, rows)
    result_df = top_co_reviewed(
        read(spark, tmp_path, model.STORED_FACTS), busy_above=busy_above
    )
    assert_same_table(result_df.toArrow(), expected(tmp_path, "co_reviewed_products"))


def test_prunes_candidate_pairs_for_overlapping_high_degree_reviewers(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    review_date = date(2022, 1, 1)
    candidate_dfs = []
    rows = [
        (
            "key",
            f"U{reviewer}",
            f"P{asin}",
            "20220101",
            review_date,
            0,
            5.0,
            1,
            review_date,
            None,
            None,
        )
        for reviewer in range(62)
        for asin in rng.sample(range(600), 200)
    ]
    write_table(tmp_path, model.STORED_FACTS, rows)
    original_contenders = co_reviews.contenders

    def spy_contenders(*args):
        candidate_dfs.append(original_contenders(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(co_reviews, "contenders", spy_contenders)
    result_df = top_co_reviewed(
        read(spark, tmp_path, model.STORED_FACTS), busy_above=100
    )
    assert_same_table(result_df.toArrow(), expected(tmp_path, "co_reviewed_products"))
    assert candidate_dfs[0].count() < 0.6 * 62 * 200 * 199 / 2
