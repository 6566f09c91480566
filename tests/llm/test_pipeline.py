"""Tests that each corpus pipeline stage removes only the data it targets."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from reviewmart.llm.tokens import ID_TYPE
from reviewmart.sources.scratch import save
from tests.llm.texts import make_text

DOCUMENT_SCHEMA = "text string, doc_id long, spans string, n_chars long"


def write_tables(frame, data_dir, texts, labels, benchmark_items):
    rows = [(text, doc_id, None, len(text or "")) for doc_id, text in texts]
    frame(DOCUMENT_SCHEMA, rows).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame("doc_id long, quality int", labels).coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame("item_id long, text string", benchmark_items).coalesce(1).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_produces_expected_output(spark, frame, tmp_path, library_ids):
    clean = {doc_id: make_text(100 + 10 * doc_id, doc_id) for doc_id in range(40)} | {
        99: make_text(130_000, "long")
    }
    # Simulate low-quality documents by deliberately corrupting the text.
    noisy = {
        doc_id: make_text(10 * doc_id - 300, doc_id).replace(" ", "!! ")
        for doc_id in range(40, 80)
    }
    eval_text = make_text(25, "item")
    prefix = make_text(200, "opening")
    injected = {
        80: clean[3].replace("k", "K"),
        81: f"{prefix} {clean[4]}",
        82: f"{make_text(200, 82)} {eval_text}",
        83: None,
        84: "",
    }
    texts = [
        *(clean | noisy | injected).items(),
        (5, clean[5]),
        (None, make_text(100, "no id")),
    ]
    write_tables(
        frame,
        tmp_path,
        texts,
        [(doc_id, int(doc_id in clean)) for doc_id in clean | noisy],
        [(1, eval_text)],
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    extra_ids_by_stage = [[5, 80, 81, 82], [81, 82], [81, 82], [81]]
    for (_, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        input_df = docs_df
        docs_df = save(stage(spark, docs_df, str(tmp_path))).rows
        rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        assert sorted(row.doc_id for row in rows) == sorted([*clean, *extra_ids])

    packed_ids = {}
    for row in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .orderBy("piece")
        .collect()
    ):
        packed_ids.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, ID_TYPE).tolist()
        )
    assert packed_ids == {
        doc_id: library_ids(text)
        for doc_id, text in (clean | {81: f"{prefix} "}).items()
    }


def test_near_duplicate_removal_does_not_broadcast_exploded_rows(
    spark, frame, tmp_path, broadcasts
):
    docs_df = save(
        frame(
            "doc_id long, text string",
            [(1, make_text(30, 1)), (2, make_text(30, 2)), (3, make_text(30, 1))],
        )
    ).rows
    deduped_df = save(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, str(tmp_path))
    ).rows
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2]
    assert not [
        plan for plan in broadcasts if "wildcard" in plan and "Join" not in plan
    ]


def test_passage_dedup_does_not_broadcast_hit_lists(spark, frame, tmp_path, broadcasts):
    docs_df = save(
        frame(
            "doc_id long, text string", [(1, make_text(80, 1)), (2, make_text(80, 1))]
        )
    ).rows
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, str(tmp_path))
    assert [row.doc_id for row in deduped_df.collect()] == [1]
    assert not [plan for plan in broadcasts if "hits#" in plan]


def test_empty_tables(spark, frame, tmp_path):
    write_tables(frame, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
