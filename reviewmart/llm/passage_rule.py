"""Matching criteria for passage deduplication."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PassageMatchRule:
    """Two passages of ``words`` words match if the Jaccard similarity of their shingle sets is at least
    ``similarity``. The duplicate span runs from the later passage's first shared shingle to its last,
    preserving the surrounding text. Overlapping or adjacent spans are merged, and are reported if they
    are at least one passage long.

    A passage is a candidate for verification if at least ``collisions`` of its ``hashes`` min-hashes also
    occur in another document. With the defaults, candidate recall is 99% for pairs at the threshold.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    collisions: int = 4

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.words
            and 1 <= self.collisions <= self.hashes
        ):
            raise ValueError(
                "a passage must hold a shingle, and collisions must be from 1 to hashes"
            )

    @property
    def shingles(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1
