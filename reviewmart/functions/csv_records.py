"""Expressions for validating and parsing a single CSV record stored as a string.

CSV readers are permissive with malformed input, and an unclosed quote pulls the following records
into one field. These expressions validate each record independently before it reaches a reader.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^,"\r\n]*+)'


def is_record(
    text: Column, min_fields: int = 1, max_fields: int | None = None
) -> Column:
    """Return whether the text is a well-formed, non-empty record with a field count in range."""
    max_commas = "" if max_fields is None else max_fields - 1
    return text.rlike(
        rf"\A(?!\z){_FIELD}(?:,{_FIELD}){{{min_fields - 1},{max_commas}}}+\z"
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return whether the text is a valid record prefix that ends inside a quoted field."""
    return text.rlike(rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z")


def has_line_break(text: Column) -> Column:
    """Return whether the text contains a CR or an LF."""
    return text.contains("\n") | text.contains("\r")


def quoted_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their original quoting."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )


def quoted_field(record: Column, index: int) -> Column:
    """Return the element of :func:`quoted_fields` at a zero-based index."""
    return F.regexp_extract(record, rf"\A(?:{_FIELD},){{{index}}}+({_FIELD})", 1)


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def drop_unnecessary_quotes(field: Column) -> Column:
    """Strip a field's enclosing quotes unless its value requires quoting."""
    has_redundant_quotes = field.startswith('"') & field.rlike(r'\A"[^,"\r\n]*+"\z')
    return F.when(has_redundant_quotes, F.btrim(field, F.lit('"'))).otherwise(field)


def quote_if_needed(value: Column) -> Column:
    """Quote and escape a value only if it contains a comma, a quote or a line break."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value)
