"""Tests for counting tokens by scanning for EOS separators, using files with known document lengths."""

from __future__ import annotations

from itertools import accumulate
from urllib.parse import unquote

import numpy as np
import pytest

from reviewmart.llm.token_counts import count_tokens
from tests.compare import collect_tuples

EOS_TOKEN_ID = 258


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 7), ("<u4", 1), (">u2", 10_000)]
)
def test_counts_tokens_across_block_boundaries(
    session, tmp_path, id_type, block_tokens
):
    """Each file is defined by its complete document lengths and the length of an unterminated final document."""
    files = {
        "mixed.bin": ([3, 1, 1, 2, 7, 100, 6, 1], 0),
        "cut off %20.bin": ([7, 14], 20),
        "one piece.bin": ([], 30),
        "empty.bin": ([], 0),
    }
    expected = []
    for name, (lengths, tail_length) in files.items():
        # Two adjacent filler tokens contain the bytes of the EOS id, but at an unaligned offset.
        ids = [
            token
            for length in lengths
            for token in [513] * (length - 1) + [EOS_TOKEN_ID]
        ] + [513] * tail_length
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x02" * bool(tail_length)
        )
        all_lengths = lengths + [tail_length] * bool(tail_length)
        for position, (length, start) in enumerate(
            zip(all_lengths, accumulate(all_lengths, initial=0))
        ):
            expected.append((name, position, start, length, position < len(lengths)))

    actual = collect_tuples(
        count_tokens(session, str(tmp_path), EOS_TOKEN_ID, id_type, block_tokens)
    )
    assert sorted(
        (unquote(file.rpartition("/")[2]), *rest) for file, *rest in actual
    ) == sorted(expected)


def test_reads_files_through_viewfs_mount_table(spark, tmp_path):
    (tmp_path / "ids").mkdir()
    (tmp_path / "ids" / "one.bin").write_bytes(
        np.array([1, EOS_TOKEN_ID, 2, 3, EOS_TOKEN_ID], "<u2").tobytes()
    )
    viewfs_session = spark.newSession()
    viewfs_session.conf.set("fs.viewfs.mounttable.tokens.link./data", tmp_path.as_uri())
    counts_df = count_tokens(viewfs_session, "viewfs://tokens/data/ids", EOS_TOKEN_ID)
    assert sorted(collect_tuples(counts_df.select("position", "n_tokens"))) == [
        (0, 2),
        (1, 3),
    ]


def test_empty_directory(session, tmp_path):
    assert count_tokens(session, str(tmp_path), EOS_TOKEN_ID).collect() == []
