"""Tests for timestamp, text and missing-value column expressions."""

import unicodedata
from datetime import date, datetime

from pyspark.sql.functions import lit

from shopstrata.functions import times
from shopstrata.functions.ids import pack_ids, unpack_ids
from shopstrata.functions.missing import blanks_as_nulls
from shopstrata.functions.numbers import share_of_total
from shopstrata.functions.text import normalize_unaccented_name, to_sortable_string
from shopstrata.sources.tables import create_local_dataframe
from tests.marketplace import INVALID_TIMES
from tests.support import to_sorted_tuples


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = ["2017-10-15 00:30:00", "2016-02-29 23:59:59", "1582-10-10 00:00:00"]
    # Synthetic malformed timestamps.
    invalid = [
        *INVALID_TIMES,
        "2018-01-01 24:00:00",
        "2018-01-01 10:00:60",
        "2018-01-01T10:00:00",
        "2018-1-1 10:00:00.5",
        " 2018-01-01 10:00:00",
        "2018-01-01 10:00:00\n",
        "2018-01-01 10:00:00Z",
        "２018-01-01 10:00:00",
    ]
    df = create_local_dataframe(
        spark, [(text,) for text in (*valid, *invalid, None)], "text string"
    )
    result_df = df.select(
        "text", times.parse_time("text"), times.is_malformed_time("text")
    )

    assert {
        text: (parsed, is_malformed)
        for text, parsed, is_malformed in to_sorted_tuples(result_df)
    } == {
        **{text: (datetime.fromisoformat(text), False) for text in valid},
        **dict.fromkeys(invalid, (None, True)),
        None: (None, False),
    }


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = times.time_literal(datetime(2017, 10, 14, 23))
    end = times.time_literal(datetime(2017, 10, 16, 1))
    result_df = spark.range(1).select(
        times.seconds_between(start, end),
        times.seconds_between(end, start),
        times.whole_days_between(start, end),
        times.add_seconds(start, lit(5400.5)),
    )
    assert to_sorted_tuples(result_df) == [
        (93_600, -93_600, 1, datetime(2017, 10, 15, 0, 30, 0, 500_000))
    ]


def test_month_arithmetic_crosses_year_boundary(spark):
    timestamp = times.time_literal(datetime(2017, 12, 31, 23, 59, 59))
    columns = times.month_label(timestamp), times.month_start(
        times.month_number(timestamp) + 1
    )
    assert to_sorted_tuples(spark.range(1).select(*columns)) == [
        ("2017-12", date(2018, 1, 1))
    ]


def test_blanks_as_nulls_converts_nan_and_empty_strings_but_not_spaces(spark):
    rows = [("", float("nan"), 0), (" ", 0.0, 1)]
    df = create_local_dataframe(spark, rows, "`a.b` string, c double, d int")
    assert to_sorted_tuples(blanks_as_nulls(df)) == [(" ", 0.0, 1), (None, None, 0)]


def test_name_normalization_lowercases_strips_accents_and_trims(spark):
    spellings = [
        "são tomé",
        " SÃO TOMÉ ",
        unicodedata.normalize("NFD", "São Tomé"),
        "sao, tome",
    ]
    df = create_local_dataframe(
        spark, [(name,) for name in (*spellings, None)], "name string"
    )
    actual = [
        name
        for (name,) in to_sorted_tuples(df.select(normalize_unaccented_name("name")))
    ]
    assert actual == ["sao tome"] * 3 + ["sao, tome", None]


def test_to_sortable_string_preserves_integer_order(spark):
    keys = [(-(2**63),), (-10,), (-9,), (0,), (9,), (10,), (2**63 - 1,)]
    df = create_local_dataframe(spark, keys[::-1], "key long")
    assert df.orderBy(to_sortable_string(df.schema["key"])).collect() == keys


def test_share_of_total_is_null_when_total_is_zero(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("a", 3), ("b", 0)], "name string, amount int"
    )
    result_df = df.select("name", share_of_total("amount", "name"))
    assert to_sorted_tuples(result_df) == [("a", 0.25), ("a", 0.75), ("b", None)]


def test_packed_ids_are_compact_unique_and_round_trip(spark):
    ids = [
        "61" * 16,
        "a" * 16,
        "AB" * 16,
        "61" * 16 + "\n",
        "é" * 8,
        " " * 15,
        " " * 16,
        "",
        None,
    ]
    packed_df = pack_ids(
        create_local_dataframe(spark, enumerate(ids), "place int, order_id string")
    )
    values = [value for _, value in to_sorted_tuples(packed_df)]
    assert len(values[0]) == 16
    assert len(set(values)) == len(ids)
    assert to_sorted_tuples(unpack_ids(packed_df)) == list(enumerate(ids))
