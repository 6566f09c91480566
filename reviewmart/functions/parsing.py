"""Strict parsers for the feeds' string values.

Spark's casts and JSON reader are lenient: they accept ``5d`` as a number and ``1`` as a string, and
ignore text after a closing bracket. Each parser therefore validates the whole string with a regex
first and returns null on a mismatch. No parser raises, regardless of ANSI mode. Possessive
quantifiers keep matching linear and avoid stack overflows on input of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_MAX = 2**63 - 1
_LONG_MIN = -(2**63)


def _digits_at_most_pattern(limit: int) -> str:
    """Build a regex for numbers that have as many digits as ``limit`` and do not exceed it."""
    digits = str(limit)
    below_limit_patterns = [
        f"{digits[:i]}[{0 if i else 1}-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([*below_limit_patterns, digits])


_WHITESPACE = r"[ \t\n\r]*+"
_ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
_STRING = (
    rf"""(?:'(?:[^'\\\x00-\x1f]++|{_ESCAPE})*+'|"(?:[^"\\\x00-\x1f]++|{_ESCAPE})*+")"""
)
_LONG = rf"(?:-?(?:0|[1-9][0-9]{{0,17}}+|{_digits_at_most_pattern(_LONG_MAX)})|{_LONG_MIN})(?![0-9])"


def _delimited_list_pattern(opening: str, item: str, closing: str) -> str:
    return rf"{opening}{_WHITESPACE}(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}(?!{closing})|(?={closing})))*+{closing}"


def _array_pattern(item: str) -> str:
    return _delimited_list_pattern(r"\[", item, r"\]")


def _object_pattern(value: str) -> str:
    return _delimited_list_pattern(
        r"\{", f"{_STRING}{_WHITESPACE}:{_WHITESPACE}{value}", r"\}"
    )


def _document_pattern(*alternatives: str) -> str:
    return rf"\A{_WHITESPACE}(?:{'|'.join(alternatives)}){_WHITESPACE}\z"


# Fast paths that cover nearly all lists and match several times faster than the general patterns.
_COMMON_VOTES_FORMAT = r"\[(?:0|[1-9][0-9]?+), (?:0|[1-9][0-9]?+)\]"
_COMMON_CATEGORIES_FORMAT = (
    r"\[\['[^'\\\x00-\x1f]*+(?:'(?:, |\], \[)'[^'\\\x00-\x1f]*+)*+'\]\]"
)

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_REVIEW_DATE = r"\A[0-9]{1,2} [0-9]{1,2}, (?!0000)[0-9]{4}\z"
_YEAR_MONTH = r"\A(?!0000)[0-9]{4}-[0-9]{2}\z"
_VOTE_LIST = _document_pattern(_COMMON_VOTES_FORMAT, _array_pattern(_LONG))
_CATEGORY_LIST = _document_pattern(
    _COMMON_CATEGORIES_FORMAT, _array_pattern(_array_pattern(_STRING))
)
_RANK_MAP = _document_pattern(_object_pattern(_LONG))
_LINK_MAP = _document_pattern(_object_pattern(_array_pattern(_STRING)))
_FIRST_QUOTE = rf"""\A{_WHITESPACE}\[{_WHITESPACE}\[{_WHITESPACE}(['"])"""


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, allowing surrounding spaces. ``12.0`` is rejected."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite number such as ``5``, ``.5`` or ``1.2e2``, allowing surrounding spaces."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def parse_review_date(text: Column) -> Column:
    """Parse a valid calendar date formatted like ``02 3, 2014``."""
    month_and_day = F.replace(F.substring_index(text, ",", 1), F.lit(" "), F.lit("-"))
    iso_date = F.concat_ws("-", F.substring(text, -4, 4), month_and_day)
    return F.when(text.rlike(_REVIEW_DATE), iso_date.try_cast("date"))


def parse_year_month(text: Column) -> Column:
    """Parse a month formatted like ``2014-02`` and return its first day."""
    return F.when(text.rlike(_YEAR_MONTH), text.try_cast("date"))


def is_int_array(text: Column) -> Column:
    """Return whether the text is a JSON array of 64-bit integers."""
    return text.rlike(_VOTE_LIST)


def parse_int_array(text: Column) -> Column:
    """Parse a JSON array of 64-bit integers, such as the helpfulness votes ``[2, 3]``."""
    inner = F.btrim(text, F.lit("[] \t\n\r"))
    items = F.when(inner == "", F.array()).otherwise(F.split(inner, ","))
    return F.when(is_int_array(text), items.try_cast("array<bigint>"))


def parse_category_paths(text: Column) -> Column:
    """Parse a list of category paths such as ``[['Shoes', 'Boots'], ["Men's"]]``."""
    return F.when(text.rlike(_CATEGORY_LIST), F.from_json(text, "array<array<string>>"))


def parse_rank_map(text: Column) -> Column:
    """Parse a map of category to sales rank, such as ``{'Shoes': 12}``."""
    return F.when(text.rlike(_RANK_MAP), F.from_json(text, "map<string,bigint>"))


def parse_link_map(text: Column) -> Column:
    """Parse a map of relation type to related products, such as ``{'also_bought': ['A', 'B']}``."""
    return F.when(text.rlike(_LINK_MAP), F.from_json(text, "map<string,array<string>>"))


def first_category(text: Column) -> Column:
    """Extract the top-level category of a product's first path; null if there is none."""
    # JSON parsing is several times slower than a regex, so use it only to decode escapes.
    decoded = F.get(F.get(F.from_json(text, "array<array<string>>"), 0), 0)
    extracted = F.regexp_extract(text, rf"(?s){_FIRST_QUOTE}(.*?)\1", 2)
    return F.when(
        text.rlike(rf"\A(?={_FIRST_QUOTE}){_CATEGORY_LIST}"),
        F.when(text.contains("\\"), decoded).otherwise(extracted),
    )


def require_parsed(text: Column, parsed: Column, expected_format: str) -> Column:
    """Return ``parsed``, failing the query on the first non-null value that did not parse."""
    error_message = F.concat(F.lit(f"not {expected_format}: "), text)
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(error_message)))
