"""Naive reference implementations of the jobs whose results cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from fractions import Fraction
from pathlib import Path

import numpy as np

from reviewmart.functions.dates import OPEN_END
from tests.compare import expected, run_sql, collect_tuples


def apply_scd2_refresh(
    versions: list[tuple], source: dict[str, tuple], as_of: datetime
) -> list[tuple]:
    """Apply one SCD Type 2 refresh to ``(key, *values, start, end, is_current)`` rows, appending new versions."""
    latest_start = {}
    for key, *_, start, _, _ in versions:
        latest_start[key] = max(start, latest_start.get(key, start))
    existing_rows = []
    keys_to_insert = [key for key in source if key not in latest_start]
    for key, *values, start, end, is_current in versions:
        value_pairs = zip(values, source.get(key, ()))
        has_changed = any(
            old != new and None not in (old, new) for old, new in value_pairs
        )
        should_expire = is_current and has_changed
        existing_rows.append(
            (
                key,
                *values,
                start,
                as_of if should_expire else end,
                is_current and not should_expire,
            )
        )
        if has_changed and start == latest_start[key]:
            keys_to_insert.append(key)
    return existing_rows + [
        (key, *source[key], as_of, OPEN_END, True) for key in keys_to_insert
    ]


def _mean(ratings: list[int]) -> float:
    magnitude = int(Fraction(100 * abs(sum(ratings)), len(ratings)) + Fraction(1, 2))
    return (magnitude if sum(ratings) >= 0 else -magnitude) / 100


@dataclass
class ReferenceStarSchema:
    """In-memory star schema that stores tables as lists of rows and loads deliveries in order."""

    dates: list[tuple]
    products: list[tuple]
    facts: list[tuple]
    log: list[tuple] = field(default_factory=list)

    @classmethod
    def after_all_deliveries(cls, data_dir: Path) -> ReferenceStarSchema:
        select_clauses = (
            "* FROM stored_dates",
            "* FROM stored_products",
            "* FROM stored_facts",
        )
        dates, products, facts = (
            collect_tuples(run_sql(data_dir, f"SELECT {sql}")) for sql in select_clauses
        )
        star_schema = cls(dates, products, [fact[:-1] for fact in facts])
        feeds = [
            expected(data_dir, name).to_pylist()
            for name in (
                "parsed_reviews",
                "preprocess_metadata",
                "standardize_products",
            )
        ]
        for as_of in sorted({row["delivered_at"] for feed in feeds for row in feed}):
            star_schema._load(
                as_of,
                *(
                    [row for row in feed if row["delivered_at"] == as_of]
                    for feed in feeds
                ),
            )
        return star_schema

    def _load(
        self,
        as_of: datetime,
        reviews: list,
        product_records: list,
        standardized_products: list,
    ) -> None:
        staged_reviews = [
            review for review in reviews if review["outcome"] == "accepted"
        ]
        reject_counts = len(reviews) - len(staged_reviews), len(product_records) - len(
            standardized_products
        )
        date_count = self._merge_dates(staged_reviews)
        scd2_counts = self._refresh_products(standardized_products, as_of)
        self.log.append(
            (
                as_of,
                *reject_counts,
                date_count,
                *scd2_counts,
                *self._upsert_facts(staged_reviews, as_of),
            )
        )

    def _merge_dates(self, staged_reviews: list) -> int:
        existing_ids = {row[0] for row in self.dates}
        days = {review["review_day"] for review in staged_reviews} - {None}
        rows = [
            (str(day).replace("-", ""), day, day.year, day.month, str(day)[:7])
            for day in days
        ]
        new_rows = [row for row in rows if row[0] not in existing_ids]
        self.dates += new_rows
        return len(new_rows)

    def _refresh_products(
        self, standardized_products: list, as_of: datetime
    ) -> tuple[int, int]:
        tracked_columns = ("title", "price", "image_url", "brand", "category")
        sorted_records = sorted(
            standardized_products, key=lambda record: record["record_id"]
        )
        source = {
            record["asin"]: tuple(record[name] for name in tracked_columns)
            for record in sorted_records
        }
        previous_products, self.products = self.products, apply_scd2_refresh(
            self.products, source, as_of
        )
        expired_count = sum(
            old != new for old, new in zip(previous_products, self.products)
        )
        return expired_count, len(self.products) - len(previous_products)

    def _upsert_facts(self, staged_reviews: list, as_of: datetime) -> tuple[int, int]:
        ratings_by_key = defaultdict(list)
        for review in staged_reviews:
            key = tuple(
                review[name]
                for name in ("reviewerid", "asin", "review_day", "epoch_seconds")
            )
            if None not in (*key, review["stars"]):
                ratings_by_key[key].append(review["stars"])
        current_version_counts = Counter(row[0] for row in self.products if row[-1])
        indices = defaultdict(list)
        for index, fact in enumerate(self.facts):
            indices[fact[1], fact[2], fact[4], fact[5]].append(index)

        for key, ratings in ratings_by_key.items():
            reviewer_id, asin, day, epoch = key
            measures = (
                _mean(ratings),
                len(ratings) * max(1, current_version_counts[asin]),
                as_of.date(),
            )
            for index in indices[key]:
                self.facts[index] = (
                    *self.facts[index][:6],
                    *measures,
                    self.facts[index][9],
                )
            if not indices[key]:
                surrogate_key = hashlib.md5(
                    f"{asin}~{reviewer_id}~{day}~{epoch}".encode()
                ).hexdigest()
                date_id = str(day).replace("-", "")
                self.facts.append(
                    (
                        surrogate_key,
                        reviewer_id,
                        asin,
                        date_id,
                        day,
                        epoch,
                        *measures,
                        as_of,
                    )
                )
        return sum(not indices[key] for key in ratings_by_key), sum(
            len(indices[key]) for key in ratings_by_key
        )


def compute_k_core(edges: set[tuple], k: int) -> set[tuple]:
    while True:
        left_degrees, right_degrees = Counter(a for a, _ in edges), Counter(
            b for _, b in edges
        )
        remaining_edges = {
            (a, b) for a, b in edges if left_degrees[a] >= k and right_degrees[b] >= k
        }
        if remaining_edges == edges:
            return edges
        edges = remaining_edges


def page_rank(
    nodes: list[str], edges: set[tuple], damping: float = 0.85
) -> dict[str, float]:
    """Compute exact PageRank scores by solving the dense linear system."""
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(target), nodes.index(source)] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system_matrix = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system_matrix, np.full(len(nodes), 1 - damping)))
    )


def spread_labels(
    seeds: dict[str, str], edges: set[tuple]
) -> dict[str, tuple[str, int]]:
    edges = edges | {(b, a) for a, b in edges}
    labelled = {node: (label, 0) for node, label in seeds.items()}
    distance = 0
    while True:
        votes = defaultdict(Counter)
        distance = distance + 1
        for a, b in edges:
            if a in labelled and b not in labelled:
                votes[b][labelled[a][0]] += 1
        if not votes:
            return labelled
        for node, label_counts in votes.items():
            labelled[node] = max(sorted(label_counts), key=label_counts.get), distance


def compute_adjusted_ratings(
    ratings: list[tuple], shrinkage: float = 5.0
) -> dict[str, float]:
    """Compute adjusted product ratings from ``(reviewerid, asin, rating)`` rows by exact ridge regression."""
    bias_keys = sorted({(side, row[side]) for row in ratings for side in (0, 1)})
    index_by_key = {bias_key: index for index, bias_key in enumerate(bias_keys)}
    global_mean = np.mean([row[2] for row in ratings])
    system_matrix = shrinkage * np.eye(len(index_by_key))
    residual_sums = np.zeros(len(index_by_key))
    for reviewer_id, asin, rating in ratings:
        indices = [index_by_key[0, reviewer_id], index_by_key[1, asin]]
        system_matrix[np.ix_(indices, indices)] += 1
        residual_sums[indices] += rating - global_mean
    biases = np.linalg.solve(system_matrix, residual_sums)
    return {
        key: global_mean + biases[index]
        for (side, key), index in index_by_key.items()
        if side == 1
    }


_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"\r\n]*+)'
_RECORD = re.compile(rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\Z)")
_LINE = re.compile(r"([^\n]*?)(?:\r?\n|\Z)")


def split_csv_records(text: str) -> list[tuple[str, bool]]:
    """Split CSV text sequentially into ``(record, is_malformed)`` pairs."""
    text = text.removeprefix("\ufeff")
    position = 0
    records = []
    while position < len(text):
        match = _RECORD.match(text, position) or _LINE.match(text, position)
        if match[1]:
            records.append((match[1], match.re is _LINE))
        position = match.end()
    return records
