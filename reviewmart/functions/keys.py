"""Surrogate keys, row hashes and fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The columns of the fact surrogate key, in order, each mapped to its default for nulls.
FACT_KEY_PARTS = {
    "asin": "UNKNOWN",
    "reviewerid": "UNKNOWN",
    "date_value": "1970-01-01",
    "unixreviewtime": "0",
}


def surrogate_key(null_defaults: dict[str, str], separator: str = "~") -> Column:
    """Return the hex MD5 of the named columns, concatenated in order with defaults for nulls."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(default))
        for name, default in null_defaults.items()
    ]
    return F.md5(F.concat_ws(separator, *parts))


def row_hash(columns: Sequence[Column]) -> Column:
    """Return the hex MD5 of the columns concatenated as strings, treating null as empty.

    Without a separator ``ab, c`` and ``a, bc`` collide, so no load uses it for change detection.
    """
    return F.md5(F.concat_ws("", *(column.cast("string") for column in columns)))


def fingerprint(columns: Sequence[Column]) -> Column:
    """Return a 32-byte SHA-256 digest for row equality checks; null and empty string differ."""
    strings = [column.cast("string") for column in columns]
    lengths = [F.coalesce(F.octet_length(string), F.lit(-1)) for string in strings]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *strings), 256))


def normalize_negative_zero(number: Column) -> Column:
    """Convert -0.0 to 0.0: they compare equal, but their string forms and hashes differ."""
    return number + 0.0
