"""Fixtures for small test corpora. All text is synthetic."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewmart.llm.queries import END_ID, TOKENIZER_FILE
from reviewmart.llm.tokens import Encoder
from tests.conftest import build_stress_session
from tests.llm.texts import Row

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "start",
    "end",
    "spans",
    "count",
    "source",
    "node",
    "score",
    "length",
    "ids",
    "item",
    "hits",
)


@pytest.fixture(scope="session")
def session(spark: SparkSession) -> SparkSession:
    """Return a session without auto-broadcast or partition coalescing, so tiny tables run like large ones."""
    stress_session = build_stress_session(spark)
    stress_session.conf.set("spark.sql.ansi.enabled", "true")
    return stress_session


@pytest.fixture
def documents(frame, session) -> Callable[[Iterable[Row]], DataFrame]:
    """Return a factory for multi-partition ``(doc_id, text)`` DataFrames with extra conflicting columns."""

    def build(rows: Iterable[Row]) -> DataFrame:
        docs_df = frame("doc_id long, text string", rows, session).repartition(
            3, F.hash("doc_id")
        )
        return docs_df.withColumns(
            {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
        )

    return build


@pytest.fixture
def broadcasts(monkeypatch) -> list[str]:
    """Capture the subplans that the test's Parquet writes would broadcast based on planner estimates alone."""
    broadcast_plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        lines = writer._df._jdf.queryExecution().executedPlan().toString().splitlines()
        depths = [len(line) - len(line.lstrip(" :+-")) for line in lines] + [0]
        for start, line in enumerate(lines):
            if "BroadcastExchange" in line:
                end = next(
                    index
                    for index in range(start + 1, len(depths))
                    if depths[index] <= depths[start]
                )
                broadcast_plans.append("\n".join(lines[start:end]))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return broadcast_plans


@pytest.fixture(scope="session")
def sample_rows(samples: Path) -> list[Row]:
    table = pq.read_table(samples / "sf0.001" / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder.load(TOKENIZER_FILE, END_ID)


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the ``tokenizers`` library directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [
        END_ID
    ]
