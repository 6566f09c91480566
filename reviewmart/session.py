"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, prevents filter pushdown, and other tools read it as timezone-naive.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # AQE splits skewed join partitions at runtime; see reviewmart.operators.skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default cache holds, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_settings_lock = Lock()
_changed_settings: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Master, memory, shuffle width and ``spark.checkpoint.dir`` are left to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("reviewmart").config(map=settings).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the actions run inside the context.

    Overrides of the same setting may overlap across threads. The last to exit restores the original value.
    """
    key = (spark, name)
    with _settings_lock:
        ref_count, original_value = _changed_settings.get(key) or (
            0,
            spark.conf.get(name, None),
        )
        _changed_settings[key] = (ref_count + 1, original_value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            ref_count, _ = _changed_settings.pop(key)
            if ref_count > 1:
                _changed_settings[key] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)
