"""Tests for column expressions, using fixed examples and property-based checks against Python's parsers.

All malformed values are synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reviewmart.functions import csv_records, dates, keys, numbers, parsing, text
from reviewmart.plans.values.queries import cast_strict
from tests.compare import collect_tuples
from tests.conftest import build_stress_session

# Each example is a batch of values, because running one Spark job per value would be too slow.
few_large_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def apply(frame):
    def apply_to_values(column_fn, values, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in values])
        return [
            result for (result,) in collect_tuples(df.select(column_fn(F.col("value"))))
        ]

    return apply_to_values


@pytest.fixture
def check(apply):
    def assert_cases(column_fn, cases, data_type="string"):
        assert dict(zip(cases, apply(column_fn, cases, data_type))) == cases

    return assert_cases


def test_missing_value_tokens_require_exact_match(check):
    check(
        text.null_if_missing,
        {"N/A": None, "": None, None: None, " N/A": " N/A", "Nan": "Nan"},
    )


def test_titles_are_stripped_then_scrubbed_then_defaulted(check):
    check(
        lambda title: text.default_if_blank(
            text.scrub_text(text.strip_whitespace(title))
        ),
        {
            "\tCafé #1!\n": "Caf 1",
            "! a": " a",
            "! !": " ",
            None: "nan",
            "***": "Not Mapped",
        },
    )
    check(lambda title: text.scrub_text(title, null_as=None), {None: None, "a-b": "ab"})


def test_whitespace_matches_python_for_every_character(apply):
    characters = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    )
    assert text.WHITE_SPACE == "".join(filter(str.isspace, characters))
    assert apply(text.scrub_text, [characters]) == [
        re.sub(r"[^\sa-zA-Z0-9]", "", characters)
    ]
    assert apply(
        text.strip_whitespace, [f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"]
    ) == ["a b"]


def test_json_like_text_is_rewritten_without_being_parsed(check):
    check(
        text.rewrite_json_like, {"{'x': ['a', 'b']}": '{"x": ["a"; "b"]}', "1,2": "1,2"}
    )


def test_placeholders_match_substrings_case_insensitively(check):
    check(
        text.is_placeholder,
        {"xGENERICx": True, "Not Mapped": True, "Acme": False, None: False},
    )


def test_tokenizer_attaches_negation_to_next_word(check):
    check(
        text.words_with_negation,
        {"NOT good, a knot 2": ["not good", "a", "knot"], None: []},
    )


def test_parse_integer(check):
    valid = {" +12 ": 12, "-007": -7, str(2**63 - 1): 2**63 - 1}
    check(
        parsing.parse_integer,
        valid | dict.fromkeys(["12.0", "\t1", "1\n", "", str(2**63)]),
    )


def test_parse_number(check):
    valid = {"9.5": 9.5, " -5 ": -5.0, "5.": 5.0, ".5": 0.5, "1.2e2": 120.0}
    check(
        parsing.parse_number,
        valid | dict.fromkeys(["", "$5", "5d", "NaN", "1e999", ".", "4,5"]),
    )


def test_parse_review_date(check):
    valid = {
        "02 3, 2014": date(2014, 2, 3),
        "2 29, 2020": date(2020, 2, 29),
        "1 1, 0001": date.min,
    }
    invalid = ["02 30, 2014", "1 1, 0000", "1 1, 14", "2014-02-03", "1 1, 2014 ", None]
    check(parsing.parse_review_date, valid | dict.fromkeys(invalid))


def test_parse_year_month(check):
    invalid = ["2014-13", "2014-2", "2014", "2014-02-03", None]
    check(
        parsing.parse_year_month, {"2014-02": date(2014, 2, 1)} | dict.fromkeys(invalid)
    )


def test_parse_int_array_enforces_int64_bounds(check):
    boundary_values = [
        sign * (2**63 + step * 10**n)
        for sign in (1, -1)
        for step in (-1, 0, 1)
        for n in range(20)
    ]
    check(
        parsing.parse_int_array,
        {f"[{n}]": [n] if -(2**63) <= n < 2**63 else None for n in boundary_values},
    )


@few_large_examples
@given(st.lists(st.text("01-, .\n[]", max_size=7).map("[{}]".format), min_size=150))
def test_parse_int_array_matches_json_parser(apply, texts):
    def parse_with_json(value):
        try:
            items = json.loads(value)
        except ValueError:
            return None
        return items if all(type(item) is int for item in items) else None

    assert apply(parsing.parse_int_array, texts) == [
        parse_with_json(value) for value in texts
    ]


def test_first_category(check):
    valid = {
        "[['A, B', 'C'], ['D']]": "A, B",
        '[["Men\'s"]]': "Men's",
        r"[['a\'b']]": "a'b",
        "[['']]": "",
    }
    invalid = [
        None,
        "[]",
        "junk",
        "[[]]",
        "['Abc']",
        "[[], ['A']]",
        "[['A'], [1]]",
        "[['A']]]",
    ]
    check(parsing.first_category, valid | dict.fromkeys(invalid))


@few_large_examples
@given(
    st.lists(
        st.lists(st.lists(st.text("a'\"\\,[] é", max_size=4), max_size=2), max_size=2),
        min_size=60,
    )
)
def test_category_lists_round_trip_in_both_quoting_styles(apply, category_lists):
    texts = [*map(repr, category_lists), *map(json.dumps, category_lists)]
    first_categories = [
        paths[0][0] if paths and paths[0] else None for paths in category_lists
    ]
    assert apply(parsing.parse_category_paths, texts) == category_lists * 2
    assert apply(parsing.first_category, texts) == first_categories * 2


def test_very_long_values_are_parsed_without_truncation(apply):
    targets = [f"P'{n}" for n in range(50_000)]
    assert apply(parsing.parse_link_map, [repr({"also": targets})]) == [
        [("also", targets)]
    ]
    record = '1,"' + 'a "" b,\n' * 100_000
    assert apply(csv_records.is_record, [record + '"', record]) == [True, False]


def test_strict_parsing_fails_on_malformed_values_but_not_on_null(apply):
    def parse_strict(value):
        return parsing.require_parsed(value, parsing.parse_integer(value), "an integer")

    assert apply(parse_strict, ["12", None]) == [12, None]
    with pytest.raises(SparkRuntimeException, match="not an integer: 12.0"):
        apply(parse_strict, ["12.0"])


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a,"\r\n\\ ', max_size=4), min_size=2, max_size=4), min_size=80
    )
)
def test_field_parsing_and_quoting_match_csv_writer(apply, rows):
    def to_csv_record(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    def parse_fields(record):
        return F.transform(csv_records.quoted_fields(record), csv_records.unquote)

    def reserialize(record):
        return F.array_join(
            F.transform(parse_fields(record), csv_records.quote_if_needed), ","
        )

    records = [to_csv_record(row) for row in rows]
    assert all(apply(csv_records.is_record, records))
    assert apply(parse_fields, records) == rows
    assert apply(reserialize, records) == records


def test_stars_round_half_away_from_zero(check):
    cases = {2.5: 3, -0.5: -1, 5.4: 5, 0.49999999999999994: 0, -(2.0**63): -(2**63)}
    check(
        numbers.whole_stars,
        cases | dict.fromkeys([2.0**63, float("nan"), None]),
        "double",
    )


def test_mean_rounding_is_exact_for_small_sums_and_counts(frame):
    cases = [(total, count) for count in range(1, 41) for total in range(-300, 900, 7)]
    df = frame("total double, count bigint", cases)
    means_df = df.select(numbers.mean_of_hundredths(F.col("total"), F.col("count")))
    for (total, count), (mean,) in zip(cases, collect_tuples(means_df), strict=True):
        magnitude = int(Fraction(abs(total), count) + Fraction(1, 2))
        assert mean == (magnitude if total >= 0 else -magnitude) / 100


def test_clean_and_recover_price(check):
    check(numbers.clean_price, {None: 0.0, -5.0: 5.0, 1e7: 1e7}, "double")
    check(
        numbers.recover_price,
        {"$1,299.50": 1299.5, "1.2e2": 1.22, "1.2.3": 0.0, None: 0.0},
    )


def test_timestamp_functions_use_utc_regardless_of_session_time_zone(frame, spark):
    timestamps = [
        (datetime(2023, 3, 12, 2, 30, tzinfo=UTC),),
        (datetime(2024, 1, 1, tzinfo=UTC),),
    ]
    timestamp_col = F.col("moment")
    result_df = frame(
        "moment timestamp", timestamps, build_stress_session(spark)
    ).select(
        dates.format_utc_timestamp(timestamp_col),
        dates.utc_day(timestamp_col),
        dates.last_day_starting_before(timestamp_col),
        timestamp_col == dates.timestamp_literal(datetime(2024, 1, 1)),
    )
    assert collect_tuples(result_df) == [
        ("2023-03-12 02:30:00", date(2023, 3, 12), date(2023, 3, 12), False),
        ("2024-01-01 00:00:00", date(2024, 1, 1), date(2023, 12, 31), True),
    ]


def test_fact_surrogate_keys(frame):
    schema = "asin string, reviewerid string, date_value date, unixreviewtime bigint"
    df = frame(
        schema, [("P1", "R1", date(2014, 2, 3), 1391385600), (None, None, None, None)]
    )
    assert collect_tuples(df.select(keys.surrogate_key(keys.FACT_KEY_PARTS))) == [
        ("2de5d8bc08e6996f7d5147a062242943",),
        ("055ef89fcc6537e44869375ede7d2084",),
    ]


def test_row_hash_concatenates_values_without_delimiter(spark):
    values = [F.lit(value) for value in ("ab", 1.5, None, "u", "B", "C")]
    assert (
        spark.range(1).select(keys.row_hash(values)).first()[0]
        == "5e05d4b03f64c53668830fe8b5d3ea7f"
    )


def test_fingerprint_avoids_concatenation_collisions(frame):
    values = [None, "", ",", "a", "a,", ",a", "-1", "1,a"]
    df = frame("a string, b string", [(a, b) for a in values for b in values])
    fingerprints = collect_tuples(df.select(keys.fingerprint([F.col("a"), F.col("b")])))
    assert len(set(fingerprints)) == len(values) ** 2


def test_strict_cast_fails_on_non_integer_stored_key(spark, odd_dir):
    with pytest.raises(SparkRuntimeException, match="not an integer: none"):
        cast_strict(spark, odd_dir).collect()
