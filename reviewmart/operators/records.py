"""Transformations on unparsed CSV records: ``(file_name, record_pos, record_text)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions import csv_records
from reviewmart.functions.parsing import parse_integer, parse_number
from reviewmart.functions.text import null_if_missing, rewrite_json_like
from reviewmart.model import DOUBLE, JSON_LIKE_FIELDS, PRODUCT_FIELDS
from reviewmart.operators.frames import with_pushdown_barrier
from reviewmart.operators.screening import get_first_error, flag_rejects
from reviewmart.sources.table import Table

# Ordered from narrowest to widest; a column takes the widest type among its values.
_INFERRED_TYPES = ("bigint", "double", "string")


def _drop_headers(records: DataFrame) -> DataFrame:
    return records.filter("record_pos <> 0")


def get_shape_error(text: Column, min_fields: int, max_fields: int) -> Column:
    """Return a record's syntax or field count error, or null if valid. Valid records need only one match."""
    return (
        F.when(csv_records.is_record(text, min_fields, max_fields), None)
        .when(csv_records.is_record(text, max_fields + 1), "too_many_fields")
        .when(csv_records.is_record(text), "too_few_fields")
        .otherwise("broken_record")
    )


def validate_record_shape(
    records: DataFrame, table: Table, pad_short: bool = True
) -> DataFrame:
    """Reject malformed records and those with too many fields, or too few unless ``pad_short`` is set."""
    text = F.col("record_text")
    num_fields = len(table.fields)
    shape_error = get_shape_error(text, 1 if pad_short else num_fields, num_fields)
    return flag_rejects(_drop_headers(records), shape_error, record=text)


def with_parsed_fields(validated: DataFrame, table: Table) -> DataFrame:
    """Add ``field_count`` and parsed fields to accepted records. Empty or missing fields are null."""
    quoted_fields = F.when(
        F.isnull("reason"), csv_records.quoted_fields(F.col("record_text"))
    )
    fields = {
        name: F.nullif(csv_records.unquote(F.get("fields", position)), F.lit(""))
        for position, name in enumerate(table.columns)
    }
    tokenized = with_pushdown_barrier(validated, fields=quoted_fields).withColumn(
        "field_count", F.array_size("fields")
    )
    return tokenized.withColumns(fields).drop("fields")


def validate_single_line_records(records: DataFrame, table: Table) -> DataFrame:
    """Accept only single-line records with the expected field count and valid numeric fields."""
    text = F.col("record_text")
    num_fields = len(table.fields)
    numeric_fields = {
        field.name: csv_records.quoted_field(text, position)
        for position, field in enumerate(table.fields)
        if field.dataType == DOUBLE
    }
    error_conditions = {"line_break": csv_records.has_line_break(text)}
    for name in numeric_fields:
        value = csv_records.unquote(F.col(name))
        error_conditions[f"bad_{name}"] = parse_number(value).isNull() & (value != "")
    shape_error = get_shape_error(text, num_fields, num_fields)
    data_records = with_pushdown_barrier(
        _drop_headers(records), shape=shape_error, **numeric_fields
    )
    return flag_rejects(
        data_records,
        F.coalesce("shape", get_first_error(**error_conditions)),
        record=text,
    )


def infer_field_types(records: DataFrame, num_fields: int) -> DataFrame:
    """Infer the data type and count missing values for each file and field.

    Only records with exactly ``num_fields`` fields are used. Spark's schema inference produces one
    schema for a whole directory, which hides the file that causes a mismatch.
    """
    text, value = F.col("record_text"), F.col("value")
    exploded_fields = F.posexplode(csv_records.quoted_fields(text)).alias(
        "field_pos", "value"
    )
    fields = (
        _drop_headers(records)
        .filter(csv_records.is_record(text, num_fields, num_fields))
        .select("file_name", exploded_fields)
        .withColumn("value", csv_records.unquote(value))
        .withColumn("value", null_if_missing(value))
    )
    type_rank = (
        F.when(parse_integer(value).isNotNull(), 1)
        .when(parse_number(value).isNotNull(), 2)
        .when(value.isNotNull(), 3)
    )
    widest_rank = F.coalesce(F.max(type_rank), F.lit(len(_INFERRED_TYPES)))
    return fields.groupBy("file_name", "field_pos").agg(
        F.elt(widest_rank, *map(F.lit, _INFERRED_TYPES)).alias("inferred_type"),
        F.count("*").alias("record_count"),
        F.count_if(value.isNull()).alias("missing_count"),
    )


def rewrite_complete_records(records: DataFrame) -> DataFrame:
    """Rewrite the JSON-like fields of product records that have exactly the expected field count.

    Field positions are unreliable in shorter or longer records, so their values are unchanged.
    Well-formed records are output with minimal quoting; malformed ones keep their original text.
    """
    text = F.col("record_text")
    fields = F.col("fields")
    json_positions = [PRODUCT_FIELDS.index(name) for name in JSON_LIKE_FIELDS]
    is_complete = F.array_size(fields).eqNullSafe(len(PRODUCT_FIELDS))

    def rewrite_field(field: Column, position: Column) -> Column:
        rewritten = csv_records.quote_if_needed(
            rewrite_json_like(csv_records.unquote(field))
        )
        unchanged = csv_records.drop_unnecessary_quotes(field)
        return F.when(position.isin(json_positions) & is_complete, rewritten).otherwise(
            unchanged
        )

    quoted_fields = F.when(csv_records.is_record(text), csv_records.quoted_fields(text))
    joined_text = F.array_join(F.transform(fields, rewrite_field), ",")
    # An empty string is not a valid record, so a single empty field keeps its quotes.
    output_text = F.nullif(joined_text, F.lit(""))
    return with_pushdown_barrier(records, fields=quoted_fields).select(
        "record_id",
        "file_name",
        F.array_size(fields).alias("field_count"),
        is_complete.alias("rewritten"),
        F.coalesce(output_text, text).alias("record_text"),
    )
