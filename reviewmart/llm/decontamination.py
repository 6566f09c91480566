"""Benchmark decontamination: find documents that overlap a benchmark item, allowing reordering and gaps.

A *seed* is the hash of a word n-gram, where n is the minimum tile length. Every tile falls within a
run of seeds that the document shares with the benchmark, so the corpus scan emits only those runs.
They are joined to the benchmark items on the seed, and greedy string tiling is applied to the
candidate pairs that could reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import coverage
from reviewmart.llm.ragged import RaggedArray, nest
from reviewmart.llm.tasks import Columns, select_corpus, map_batches
from reviewmart.llm.tiling import find_greedy_tiles
from reviewmart.llm.words import PUNCTUATION_DROPPED, split_words
from reviewmart.operators.skew import lookup_join
from reviewmart.sources.scratch import save

# Size of the seed filter in bits (8 MiB), independent of the benchmark size.
_FILTER_BITS = 2**26
# Latin-1 symbols, general punctuation and CJK punctuation, which separate words like ASCII punctuation.
_OTHER_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_SEEDS_SCHEMA = "seeds array<struct<seed: long>>"
_MATCH_SCHEMA = (
    "doc_id long, item_id long, coverage double, "
    "tiles array<struct<item_start: long, doc_start: long, length: long>>"
)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
    common: int = 10_000,
) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, tiles)`` where tiles cover at least ``threshold`` of an item's words.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Tiles are matches of at least
    ``min_match`` words, in any order, that do not overlap in either text. Their positions are
    zero-based word offsets. Case and punctuation are ignored. Items and documents that are null or
    shorter than ``min_match`` words never match. Duplicate rows in either input produce one match.
    Seeds that would generate more than ``common`` document-item pairs are excluded from the join
    when doing so cannot change the result.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and threshold above 0 and at most 1"
        )
    distinct_items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    hashed_items = map_batches(
        distinct_items,
        partial(_hash_items, min_match=min_match),
        f"item_id long, pattern binary, {_SEEDS_SCHEMA}",
    )
    items = save(hashed_items.withColumn("item", F.monotonically_increasing_id())).rows
    item_seeds = items.select(
        "item",
        F.expr("length(pattern) div 8 AS words"),
        F.posexplode("seeds.seed").alias("place", "seed"),
    )

    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_filter(item_seeds)
    )
    extract_spans = partial(
        _extract_candidate_spans, seed_filter=seed_filter, min_match=min_match
    )
    spans = save(
        map_batches(
            select_corpus(docs),
            extract_spans,
            f"doc_id long, tokens binary, positions binary, {_SEEDS_SCHEMA}",
        )
    ).rows

    doc_seeds = spans.select(
        "doc_id", F.explode(F.array_distinct("seeds.seed")).alias("seed")
    )
    probes = _probes(item_seeds, doc_seeds, min_match, threshold, common)
    seed_ranges = F.transform(
        F.collect_set("place"), lambda start: F.sequence(start, start + min_match - 1)
    )
    candidates = (
        doc_seeds.join(probes, "seed")
        .groupBy("doc_id", "item", "words", "unprobed")
        .agg(F.size(F.array_distinct(F.flatten(seed_ranges))).alias("seeded"))
        .filter(F.expr("(seeded + unprobed) / words") >= threshold)
    )
    pairs = lookup_join(
        candidates.join(spans.drop("seeds"), "doc_id"),
        items.drop("seeds"),
        "item",
        "inner",
    )
    scored_pairs = map_batches(
        pairs, partial(_compute_tile_coverage, min_match=min_match), _MATCH_SCHEMA
    )
    return scored_pairs.filter(F.col("coverage") >= threshold).distinct()


def _probes(
    item_seeds: DataFrame,
    doc_seeds: DataFrame,
    min_match: int,
    threshold: float,
    common: int,
) -> DataFrame:
    """Select the seeds to use as join keys. ``unprobed`` counts the item's words covered by excluded seeds.

    A template shared by many items and documents would cause a join explosion. Each item's most
    frequent seeds are therefore excluded as long as they cannot reach the threshold on their own,
    so any match must still share one of the remaining seeds.
    """
    doc_counts = doc_seeds.groupBy("seed").agg(F.count("*").alias("docs"))
    pair_counts = (
        item_seeds.groupBy("seed")
        .count()
        .join(doc_counts, "seed")
        .selectExpr("seed", "count * docs AS pairs")
    )
    matched_seeds = save(lookup_join(item_seeds, pair_counts, "seed", "inner")).rows

    covered_words = matched_seeds.withColumn(
        "word", F.explode(F.sequence("place", F.col("place") + min_match - 1))
    )
    pairs_per_word = covered_words.groupBy("item", "words", "word").agg(
        F.max("pairs").alias("pairs")
    )
    sorted_counts = F.sort_array(F.collect_list("pairs"), asc=False)
    min_words = F.greatest(F.floor(F.col("words") * threshold), F.lit(1)).cast("int")
    max_pairs = F.greatest(F.try_element_at(sorted_counts, min_words), F.lit(common))
    unprobed = F.size(F.filter(sorted_counts, lambda count: count > max_pairs))
    limits = pairs_per_word.groupBy("item", "words").agg(
        max_pairs.alias("most_pairs"), unprobed.alias("unprobed")
    )
    return save(
        matched_seeds.join(limits, ["item", "words"]).filter("pairs <= most_pairs")
    ).rows


def _hash_words(text: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(text), _OTHER_PUNCTUATION, " "
    )
    return split_words(RaggedArray.from_arrow(normalized), PUNCTUATION_DROPPED).hashes


def _hash_items(batch: pa.RecordBatch, min_match: int) -> Iterator[Columns]:
    words = _hash_words(batch["text"])
    seeds = words.grams(min_match)
    seed_lists = nest(seeds.lengths, seed=seeds.values.view(np.int64))
    yield {
        "item_id": batch["item_id"],
        "pattern": words.to_arrow(),
        "seeds": seed_lists,
    }


def _build_seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the benchmark's seeds, which allows a few false positives."""
    bits = item_seeds.select(
        F.col("seed").bitwiseAND(_FILTER_BITS - 1).cast("int").alias("bit")
    )
    masks = bits.groupBy(F.expr("bit div 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits")
    )
    masks = masks.toArrow()
    bitset = np.zeros(_FILTER_BITS // 64, np.int64)
    bitset[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bitset


def _extract_candidate_spans(
    batch: pa.RecordBatch, seed_filter: Broadcast, min_match: int
) -> Iterator[Columns]:
    """Yield each document's seeds that pass the filter, with the words they cover and their positions.

    Each span of covered words is followed by a zero sentinel so that tiles cannot cross spans.
    """
    words = _hash_words(batch["text"])
    seeds = words.grams(min_match)
    bits = seeds.values.view(np.int64) & (_FILTER_BITS - 1)
    hits = np.flatnonzero(seed_filter.value[bits >> 6] >> (bits & 63) & 1)
    rows = seeds.rows_at(hits)
    starts = hits - seeds.offsets[rows] + words.offsets[rows]
    in_seed = coverage(len(words.values), starts, starts + min_match) > 0
    word_indices = np.flatnonzero(in_seed | np.roll(in_seed, 1))
    offsets = np.searchsorted(word_indices, words.offsets)
    hit_counts = np.bincount(rows, minlength=len(batch))
    spans = {
        "doc_id": batch["doc_id"],
        "tokens": RaggedArray(
            words.values[word_indices] * in_seed[word_indices], offsets
        ).to_arrow(),
        "positions": RaggedArray(
            word_indices - words.offsets[words.rows_at(word_indices)], offsets
        ).to_arrow(),
        "seeds": nest(hit_counts, seed=seeds.values[hits].view(np.int64)),
    }
    yield {name: column.filter(hit_counts > 0) for name, column in spans.items()}


def _compute_tile_coverage(batch: pa.RecordBatch, min_match: int) -> Iterator[Columns]:
    patterns, texts = (
        RaggedArray.from_arrow(batch[name], np.uint64) for name in ("pattern", "tokens")
    )
    tiles_per_pair = [
        [
            (tile.pattern_start, int(positions[tile.text_start]), tile.length)
            for tile in sorted(find_greedy_tiles(pattern, text, min_match))
        ]
        for pattern, text, positions in zip(
            patterns, texts, RaggedArray.from_arrow(batch["positions"], np.int64)
        )
    ]
    covered_words = np.array(
        [sum(length for *_, length in tiles) for tiles in tiles_per_pair]
    )
    coverage_ratios = covered_words / patterns.lengths
    yield {
        "doc_id": batch["doc_id"],
        "item_id": batch["item_id"],
        "coverage": coverage_ratios,
        "tiles": tiles_per_pair,
    }
