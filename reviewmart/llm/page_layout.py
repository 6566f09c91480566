"""Compute two classifier features per block that describe its position relative to the page's main content."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from reviewmart.llm.html_blocks import Block, Region

# Minimum unlinked word count for a block to be body text rather than a byline or caption.
_MIN_BODY_TEXT_WORDS = 12
# Per-word weight of each markup region when scoring candidates for the main content.
_REGION_WEIGHTS = {
    Region.ARTICLE: 4.0,
    Region.UNMARKED: 1.0,
    Region.FRAME: 0.0,
    Region.ASIDE: 0.0,
}
# Weights for a part where the text under a title begins. Such a part can qualify even if marked as a frame.
_TITLED_REGION_WEIGHTS = {
    Region.ARTICLE: 64.0,
    Region.UNMARKED: 4.0,
    Region.FRAME: 0.5,
    Region.ASIDE: 0.0,
}

# A page part, identified by its region and article ID (or container ID outside articles).
_Part = tuple[Region, int]


class Placement(NamedTuple):
    """``standing`` is 1 in the article declared by the markup, -1 in boilerplate or outside the main content,
    and 0 otherwise. ``weight`` is the unlinked word count of the block's part relative to the main content's.
    """

    standing: int
    weight: float


_BESIDE = Placement(-1, 0.0)
_DECLARED = Placement(1, 1.0)


class _ContentStart(NamedTuple):
    """Block indices of a title and the first body text under it. ``text`` falls back to the title's index."""

    title: int
    text: int


def compute_placements(blocks: Sequence[Block]) -> list[Placement]:
    """Return each block's placement relative to the main part, which has the highest weighted word count."""
    word_counts: Counter[_Part] = Counter()
    for block in blocks:
        word_counts[_part_key(block)] += block.unlinked_words
    openings = {
        _part_key(blocks[opening.text]): opening
        for opening in reversed(list(_openings(blocks)))
    }
    scores = {
        part: count
        * (_TITLED_REGION_WEIGHTS if part in openings else _REGION_WEIGHTS)[part[0]]
        for part, count in word_counts.items()
    }
    if not any(scores.values()):
        return [_BESIDE] * len(blocks)
    main_part = max(scores, key=scores.get)
    place_blocks = (
        _place_relative_to_article
        if main_part[0] is Region.ARTICLE
        else _place_relative_to_container
    )
    return list(place_blocks(blocks, word_counts, main_part, openings.get(main_part)))


def _part_key(block: Block) -> _Part:
    return block.region, (
        block.article if block.region is Region.ARTICLE else block.container
    )


def _is_body_text(block: Block) -> bool:
    return block.unlinked_words >= _MIN_BODY_TEXT_WORDS and not block.is_heading


def _openings(blocks: Sequence[Block]) -> Iterator[_ContentStart]:
    """Yield titles that introduce content. A frame title is the site name unless the text shares its container."""
    title_indices = [
        index
        for index, block in enumerate(blocks)
        if block.is_title and block.region is not Region.ASIDE
    ]
    for title_index, end in zip(title_indices, [*title_indices[1:], len(blocks)]):
        title = blocks[title_index]
        if title.region is Region.ARTICLE and title.article:
            yield _ContentStart(title_index, title_index)
            continue
        for text_index in range(title_index + 1, end):
            block = blocks[text_index]
            is_eligible = (
                _part_key(block) == _part_key(title)
                if title.region is Region.FRAME
                else _REGION_WEIGHTS[block.region]
            )
            if is_eligible and _is_body_text(block):
                yield _ContentStart(title_index, text_index)
                break


def _place_relative_to_article(
    blocks: Sequence[Block],
    words: Counter[_Part],
    main_part: _Part,
    opening: _ContentStart | None,
) -> Iterator[Placement]:
    """Yield placements for a main article. If it has its own title, other articles are teasers or comments."""
    has_own_title = opening is not None and opening.title == opening.text
    for index, block in enumerate(blocks):
        if block.region is not Region.ARTICLE:
            yield _BESIDE
        elif _part_key(block) == main_part or (opening and index == opening.title):
            yield _DECLARED
        elif has_own_title or not block.article:
            yield _BESIDE
        else:
            yield Placement(0, min(words[_part_key(block)] / words[main_part], 1.0))


def _place_relative_to_container(
    blocks: Sequence[Block],
    words: Counter[_Part],
    main_part: _Part,
    opening: _ContentStart | None,
) -> Iterator[Placement]:
    """Yield placements for a main container. Content may continue in containers of similar structure or size."""
    family = next(block.family for block in blocks if _part_key(block) == main_part)
    parts = [
        (
            main_part
            if (block.region, block.family) == (main_part[0], family)
            else _part_key(block)
        )
        for block in blocks
    ]
    weights: Counter[_Part] = Counter()
    for block, part in zip(blocks, parts):
        if part == main_part or block.region is Region.UNMARKED:
            weights[part] += block.unlinked_words
    section = range(len(blocks))
    if opening:
        titled_section = _section_range(blocks, opening)
        # A title with a single paragraph may be only the introduction to a larger container.
        if sum(_is_body_text(blocks[index]) for index in titled_section) > 1 or words[
            main_part
        ] >= max(weights.values()):
            section = titled_section
    max_weight = max(weights[parts[index]] for index in section)
    for index, part in enumerate(parts):
        if opening and index == opening.title:
            yield Placement(0, weights[main_part] / max_weight)
        elif index in section and part in weights:
            yield Placement(0, weights[part] / max_weight)
        else:
            yield _BESIDE


def _section_range(blocks: Sequence[Block], opening: _ContentStart) -> range:
    """Return the block range from a title to the end of the smallest container enclosing it and its first text."""
    depth = min(
        blocks[index].shared_depth
        for index in range(opening.title + 1, opening.text + 1)
    )
    following_indices = range(opening.text + 1, len(blocks))
    return range(
        opening.title,
        next(
            (
                index
                for index in following_indices
                if blocks[index].shared_depth < depth
            ),
            len(blocks),
        ),
    )
