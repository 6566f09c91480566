"""Expressions for cleaning and tokenizing free text and labels."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that exporters write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Defaults for a missing product label and for a missing title or description.
NOT_MAPPED = "Not Mapped"
MISSING_TEXT = "nan"

# A brand that contains any of these terms (case-insensitive) is a placeholder.
PLACEHOLDER_TERMS = ("not mapped", "unknown", "generic")

# English words that negate the following word.
NEGATIONS = ("not", "no", "never", "hardly")

# The Unicode White_Space characters and the four ASCII information separators.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPECIAL_CHARACTERS = r"[^a-zA-Z0-9\p{IsWhite_Space}\x1c-\x1f]+"


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array from one JSON literal; ``lit`` makes several calls per value."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace text that exactly matches a missing-value token with null."""
    return F.when(~F.array_contains(text_array(tokens), text), text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def scrub_text(text: Column, null_as: str | None = MISSING_TEXT) -> Column:
    """Keep only ASCII letters, ASCII digits and whitespace, and replace null with ``null_as``."""
    return F.coalesce(F.regexp_replace(text, _SPECIAL_CHARACTERS, ""), F.lit(null_as))


def rewrite_json_like(text: Column) -> Column:
    """Replace single quotes with double quotes, and commas followed by a space with semicolons."""
    return F.replace(F.replace(text, F.lit("'"), F.lit('"')), F.lit(", "), F.lit("; "))


def default_if_blank(text: Column, label: str = NOT_MAPPED) -> Column:
    """Replace null or empty strings with ``label``. Whitespace-only strings are preserved."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(label))


def is_placeholder(label: Column, terms: Sequence[str] = PLACEHOLDER_TERMS) -> Column:
    """Return whether the lowercased label contains any of ``terms``; false for null."""
    pattern = "|".join(re.escape(term) for term in terms)
    return F.coalesce(F.lower(label).rlike(pattern), F.lit(False))


def normalize_label(label: Column) -> Column:
    """Reduce a label to lowercase ASCII letters and digits so that spelling variants match."""
    return F.lower(F.regexp_replace(label, "[^a-zA-Z0-9]+", ""))


def words(*columns: Column) -> Column:
    """Tokenize the columns into lowercase words, in order; an empty array if all are null."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *columns)), F.lit(r"\p{L}++"), 0
    )


def words_with_negation(*columns: Column) -> Column:
    """Tokenize like :func:`words`, but keep a negated word such as ``not good`` as one token."""
    token_pattern = rf"(?:(?:{'|'.join(NEGATIONS)}) )?\p{{L}}++"
    return F.regexp_extract_all(
        F.lower(F.concat_ws("\n", *columns)), F.lit(token_pattern), 0
    )
