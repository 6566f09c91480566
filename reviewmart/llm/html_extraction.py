"""Extract the main text of web pages by classifying flat text blocks (Kohlschütter et al., 2010)."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from importlib.resources import files
from itertools import compress, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import lengths_to_offsets
from reviewmart.llm.decision_tree import Tree, fit_tree, predict
from reviewmart.llm.html_blocks import Block, Region, text_blocks
from reviewmart.llm.page_layout import compute_placements
from reviewmart.llm.tasks import make_text_udf

_EMPTY_BLOCK = Block("", 0, 0.0, Region.UNMARKED, -1, -1, 0, 0, "")
_SENTENCE_ENDS = (".", "!", "?", "。")


class Fragment(NamedTuple):
    """A training row: one consecutive fragment of a page's HTML, labelled as content or boilerplate."""

    page: str
    is_content: bool
    html: str


class BlockFeatures(NamedTuple):
    """The decision tree's input features for one block.

    ``standing`` and ``container_weight`` come from its :class:`~reviewmart.llm.page_layout.Placement`.
    """

    standing: int
    link_density: float
    words: int
    previous_link_density: float
    previous_words: int
    next_link_density: float
    next_words: int
    container_weight: float
    is_title: bool
    is_heading: bool
    is_prose: bool
    ends_sentence: bool


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Replace the ``html`` column with ``text`` and ``n_chars``, overwriting those columns if they exist.

    ``text`` contains the blocks that ``tree`` classifies as content, in page order, joined by a single
    space. The default tree is trained on :func:`labelled_fragments`. Null or empty HTML and pages without
    content produce an empty string. All rows are preserved, including duplicates, and there is no shuffle.
    """
    tree = train_block_tree(labelled_fragments()) if tree is None else tree

    def extract_batch(html: pa.Array) -> pa.Array:
        blocks = [text_blocks(page or "") for page in html.to_pylist()]
        is_content = predict(
            tree, _matrix(row for page in blocks for row in block_features(page))
        )
        bounds = pairwise(lengths_to_offsets([len(page) for page in blocks]))
        content_blocks = (
            compress(page, is_content[start:end])
            for page, (start, end) in zip(blocks, bounds)
        )
        return pa.array(
            [" ".join(block.text for block in page) for page in content_blocks],
            pa.string(),
        )

    text = make_text_udf(pages.sparkSession, extract_batch, "string")(
        F.make_valid_utf8("html")
    )
    return (
        pages.withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop("html")
    )


def labelled_fragments() -> list[Fragment]:
    """Load the bundled training set of hand-labelled synthetic pages with common layouts."""
    with files(__package__).joinpath("labelled_pages.csv").open(
        encoding="utf-8", newline=""
    ) as csv_file:
        return [
            Fragment(row["page"], row["is_content"] == "1", row["html"])
            for row in csv.DictReader(csv_file)
        ]


def train_block_tree(fragments: Iterable[Fragment]) -> Tree:
    """Train a decision tree on a small set of fragments, which must be in page order and not split any block."""
    return fit_tree(*labelled_blocks(fragments))


def labelled_blocks(fragments: Iterable[Fragment]) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and content labels for all blocks in the fragments' pages."""
    features, labels = [], []
    for _, page_fragments in groupby(fragments, lambda fragment: fragment.page):
        html = ""
        for fragment in page_fragments:
            html += fragment.html
            labels += [fragment.is_content] * (
                len(features) + len(text_blocks(html)) - len(labels)
            )
        features += block_features(text_blocks(html))
    return _matrix(features), np.array(labels, bool)


def block_features(blocks: Sequence[Block]) -> list[BlockFeatures]:
    """Compute the features of each block in a page."""
    windows = zip([_EMPTY_BLOCK, *blocks], blocks, [*blocks[1:], _EMPTY_BLOCK])
    return [
        BlockFeatures(
            placement.standing,
            block.link_density,
            block.words,
            previous_block.link_density,
            previous_block.words,
            next_block.link_density,
            next_block.words,
            placement.weight,
            block.is_title,
            block.is_heading,
            block.is_prose,
            block.text.endswith(_SENTENCE_ENDS),
        )
        for (previous_block, block, next_block), placement in zip(
            windows, compute_placements(blocks)
        )
    ]


def _matrix(features: Iterable[BlockFeatures]) -> np.ndarray:
    return np.fromiter(features, (np.float64, len(BlockFeatures._fields)))
