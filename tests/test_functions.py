"""Tests comparing column expressions with plain Python. Malformed inputs are synthetic."""

import csv
import math
import random
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from hashlib import sha256

from pyspark.sql.functions import col, expr, lit, struct, unix_seconds

from tests.support import assert_rows, make_literal_df
from tillstar.functions.csv_text import count_fields, field_at, split_line
from tillstar.functions.dates import next_midnight, next_month_start, utc_midnight
from tillstar.functions.numbers import amount, exact_sum, mean_to_cents, to_cents
from tillstar.functions.parsing import parse_bigint, parse_date, parse_double
from tillstar.functions.text import is_blank, trim_or_empty, token


def evaluate(spark, expression, values, data_type="string") -> dict:
    df = make_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", expression).collect())


def generate_number_strings() -> set[str]:
    rng = random.Random(0)
    parts = [
        "0",
        "1",
        "9",
        "25",
        "9223372036854775807",
        "-",
        "+",
        ".",
        "e",
        "E",
        " ",
        "\t",
        "d",
    ]
    candidates = {"".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(6000)}
    candidates |= {"9223372036854775808", "-9223372036854775808.9", "0." + "9" * 40}
    candidates |= {"NaN", "Infinity", "0x1p3", "٣"}
    return {text for text in candidates if not re.search("[eE][+-]?[0-9]{5}", text)}


def parse_decimal(text: str) -> Decimal | None:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return Decimal(text) if re.fullmatch(pattern, text) else None


def test_parse_bigint_truncates_fractions_and_returns_null_on_overflow(spark):
    integers = {
        text: parse_decimal(text) and int(parse_decimal(text))
        for text in generate_number_strings()
    }
    expected = {
        t: n if n is not None and -(2**63) <= n < 2**63 else None
        for t, n in integers.items()
    }
    assert evaluate(spark, parse_bigint("x"), expected) == expected


def test_parse_double_accepts_only_finite_decimal_strings(spark):
    decimals = {text: parse_decimal(text) for text in generate_number_strings()}
    expected = {
        t: None if n is None or math.isinf(n) else float(n) for t, n in decimals.items()
    }
    assert evaluate(spark, parse_double("x"), expected) == expected


def test_parse_date_accepts_only_valid_dates_in_expected_format(spark):
    expected = {"10/1/2020": date(2020, 10, 1), "02/29/2020": date(2020, 2, 29)}
    expected |= dict.fromkeys(
        ["2/29/2021", "13/1/2020", "1/5/21", " 1/5/2021", "2021-01-05"]
    )
    expected |= dict.fromkeys(
        ["1/5/2021\n", "1/5/02021", "0/1/2020", "1/1/0000", "", None]
    )
    assert evaluate(spark, parse_date("x"), expected) == expected


def test_parse_date_handles_dates_before_gregorian_cutover(spark):
    expected = {
        "2/29/1500": None,
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
    }
    assert evaluate(spark, parse_date("x"), expected) == expected


def test_only_ascii_spaces_are_trimmed_or_treated_as_blank(spark):
    expected = {None: "", "  ": "", " a b ": "a b", "\ta": "\ta", "\xa0": "\xa0"}
    assert evaluate(spark, trim_or_empty("x"), expected) == expected
    assert evaluate(spark, is_blank("x"), expected) == {
        x: not trimmed for x, trimmed in expected.items()
    }


def test_tokens_are_salted_hashes_of_non_empty_values(spark):
    expected = {"é": sha256("salt:é".encode()).hexdigest(), "": None}
    assert evaluate(spark, token(col("x"), "salt:"), expected) == expected


def test_csv_parsing_matches_stdlib_including_truncated_lines(spark):
    rng = random.Random(0)
    fields = [
        "",
        "a",
        " b ",
        "c\\",
        '""',
        '"d,e"',
        '"f ""g"" "',
        '""""',
        '"\\"',
        'h"i',
        "#",
        "📦",
    ]
    fields.append('"j"k')
    full_lines = [
        ",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(300)
    ]
    lines = {line[:end] for line in full_lines for end in range(1, len(line) + 1)}
    expected = {line: next(csv.reader([line])) for line in lines}
    assert evaluate(spark, split_line("x"), lines) == expected
    assert evaluate(spark, count_fields("x"), lines) == {
        x: len(y) for x, y in expected.items()
    }
    first_three = {
        x: tuple(f or None for f in [*y, "", ""][:3]) for x, y in expected.items()
    }
    split_df = make_literal_df(spark, zip(lines), "x string").withColumn(
        "fields", split_line("x")
    )
    fields_struct = struct(*(expr(field_at("fields", index)) for index in range(3)))
    assert dict(split_df.select("x", fields_struct).collect()) == first_three


def test_amounts_are_rounded_once_after_summing(spark):
    amounts_df = make_literal_df(
        spark, [(0.004,), (0.004,), (0.007,), (math.nan,)], "x double"
    )
    assert_rows(amounts_df.agg(to_cents(exact_sum("x"))), [(0.02,)])


def test_mean_to_cents_rounds_to_nearest_with_ties_away_from_zero(spark):
    totals = [
        Decimal(text) for text in ("3.015", "-3.015", "3.01499999", "-3.01499999", "0")
    ]
    cents = {x: math.floor(abs(Fraction(x)) / 3 * 100 + Fraction(1, 2)) for x in totals}
    df = make_literal_df(spark, [(x, 3) for x in totals], "x decimal(38,8), n bigint")
    df = df.withColumn("total", amount(col("x"), lit(0.0)))
    means = dict(df.select("x", mean_to_cents("total", "n")).collect())
    assert means == {x: math.copysign(cents[x], x) / 100 for x in totals}


def test_timestamps_round_up_to_day_and_month_boundaries(spark):
    timestamps = [datetime(2020, 7, 1), datetime(2020, 7, 1, microsecond=1)]
    days = evaluate(spark, next_midnight("x"), timestamps, "timestamp_ntz")
    months = evaluate(spark, next_month_start("x"), timestamps, "timestamp_ntz")
    assert [days[ts] for ts in timestamps] == [date(2020, 7, 1), date(2020, 7, 2)]
    assert [months[ts] for ts in timestamps] == [date(2020, 7, 1), date(2020, 8, 1)]


def test_utc_midnight_ignores_session_time_zone(spark):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    seconds = evaluate(
        tokyo_session, unix_seconds(utc_midnight("x")), [date(1970, 1, 2)], "date"
    )
    assert list(seconds.values()) == [86400]
