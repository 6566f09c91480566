"""Synthetic text and edge-case rows for tests."""

from __future__ import annotations

import random

Row = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi né ru sa ti vo ße zu".split()


def words(count: int, seed: object) -> list[str]:
    """Generate pseudo-random words. Sequences from different seeds rarely share a bigram."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def make_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def make_edge_case_rows() -> list[Row]:
    """Return rows with null, empty, blank, tiny, repetitive and very long texts, and extreme, null and duplicate ids."""
    duplicate_text = make_text(70, "twice")
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n"),
        (1004, "x"),
        (1005, "\x00" * 300),
        (1006, "🙂 é\u00a0\u2003漢字 " * 40),
        (1007, "again " * 400),
        (1008, make_text(150_000, "long")),
        (1009, duplicate_text),
        (1009, duplicate_text),
        (None, make_text(70, "no id")),
        (-(2**63), make_text(60, "extreme")),
        (2**63 - 1, make_text(60, "extreme")),
    ]


def normalize_rows(rows: list[Row]) -> list[tuple[int, str]]:
    """Drop rows with a null id, replace null texts with empty strings, and sort by id."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
