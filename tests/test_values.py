"""Tests for parsing exported text. All values are synthetic, and most are deliberately malformed."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocklens.functions import dates, flags, metrics, numbers, text
from stocklens.operators.date_lookup import with_long_date
from stocklens.session import session_options
from stocklens.settings import Period, Settings
from stocklens.sources.delimited import split_fields, split_lines
from tests.support import SETTINGS, assert_same_rows, create_df

MAX_LONG = 2**63 - 1


def read(spark, parser, values):
    df = create_df(spark, "raw string", [(value,) for value in values]).repartition(1)
    return dict(df.select("raw", parser(F.col("raw"))).collect())


def assert_parsed_values(spark, parser, expected):
    assert read(spark, parser, expected) == expected


def test_code_normalization_trims_unicode_whitespace_uppercases_and_keeps_leading_zeros(
    spark,
):
    expected = {
        "\t aç-1\xa0": "AÇ-1",
        "\u3000007\n": "007",
        "a b": "A B",
        "\u200bx": "\u200bX",
    }
    assert_parsed_values(spark, text.normal_code, expected)


def test_blank_detection_and_name_normalization(spark):
    assert_parsed_values(
        spark, text.has_text, {None: False, "": False, " \x85 ": False, " .": True}
    )
    assert_parsed_values(
        spark,
        text.normal_name,
        {" Luva\t\xa0 AZUL ": "luva azul", "\n": None, "É": "é"},
    )


def test_quantities_truncate_toward_zero(spark):
    expected = {
        "12": 12,
        "-3": -3,
        "+4": 4,
        " 7\xa0": 7,
        "11.9": 11,
        "-0.6": 0,
        "1.234": 1,
    }
    expected |= {"5.": 5, ".5": 0, "1e2": 100, "15E-1": 1, "007": 7, "0" * 40 + "5": 5}
    assert_parsed_values(spark, numbers.parse_quantity, expected)


def test_quantities_are_exact_up_to_64_bits(spark):
    expected = {
        str(MAX_LONG): MAX_LONG,
        f"{MAX_LONG}.999": MAX_LONG,
        str(MAX_LONG + 1): None,
        str(-MAX_LONG - 1): -MAX_LONG - 1,
        "0." + "9" * 60: 0,
        "9." + "9" * 60 + "e1": 99,
        "9" * 60 + "e-58": 99,
        "0e999999999999": 0,
        "1e-999999999999": 0,
        "1e999999999999": None,
        "1e9999": None,
        "1e0000000002": 100,
    }
    assert_parsed_values(spark, numbers.parse_quantity, expected)


def test_invalid_quantities_parse_to_null_and_default_to_zero(spark):
    invalid = [
        None,
        "",
        " ",
        "2,5",
        "5d",
        "1_000",
        "0x10",
        "NaN",
        "Infinity",
        "-",
        ".",
        "e5",
        "1e",
    ]
    invalid += ["1 2", "--1", "1.2.3", "٣", "\x005"]
    assert_parsed_values(spark, numbers.parse_quantity, dict.fromkeys(invalid))
    assert_parsed_values(spark, numbers.quantity, dict.fromkeys(invalid, 0))


NUMERIC_TEXT_STRATEGY = st.from_regex(
    r"[+-]?[019]{0,21}(\.[059]{0,25})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMERIC_TEXT_STRATEGY, min_size=30, max_size=60))
def test_quantities_match_exact_arithmetic(spark, values):
    def parse_exact(raw):
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", raw):
            return None
        value = Fraction(Decimal(raw))
        return (
            (int(value), value != int(value))
            if -MAX_LONG - 1 <= int(value) <= MAX_LONG
            else None
        )

    def parse_with_spark(raw):
        integer_part = numbers.parse_quantity(raw)
        return F.when(
            integer_part.isNotNull(), F.struct(integer_part, numbers.has_fraction(raw))
        )

    assert_parsed_values(
        spark, parse_with_spark, {raw: parse_exact(raw) for raw in values}
    )


def test_parses_decimal_comma_quantities(spark):
    expected = {"2,5": 2, "-2,5": -2, "1.234": 1234, " 1.234,50 ": 1234, "3.75": 3}
    expected |= {
        "1234.567": 1234,
        "1e2": 100,
        "1,": None,
        "1.23,4": None,
        "9" * 20 + ",1": None,
    }
    assert_parsed_values(
        spark, partial(numbers.parse_quantity, decimal_comma=True), expected
    )
    expected_has_fraction = {"1.234": False, "2,00": False, "2,05": True, "3.75": True}
    assert_parsed_values(
        spark, partial(numbers.has_fraction, decimal_comma=True), expected_has_fraction
    )


def test_parses_prices(spark):
    valid = {
        " 2.5\t": Decimal("2.50"),
        "999999999.99": Decimal("999999999.99"),
        "0": Decimal(0),
    }
    invalid = dict.fromkeys(
        ["1.005", "1.", ".5", "-1", "2,50", "R$ 1.00", "1" * 10, None]
    )
    assert_parsed_values(spark, numbers.parse_price, valid | invalid)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_parses_dates_with_four_digit_years(spark, zone):
    valid = {"5/3/2024": date(2024, 3, 5), "29/02/2024": date(2024, 2, 29)}
    valid |= {"1/1/1678": date(1678, 1, 1), "31/12/2261": date(2261, 12, 31)}
    valid |= {"04/11/2018": date(2018, 11, 4), "29/2/2000": date(2000, 2, 29)}
    invalid = [
        "31/04/2024",
        "29/02/2023",
        "29/02/1900",
        "0/1/2024",
        "1/0/2024",
        "1/13/2024",
        None,
    ]
    invalid += [
        "05/03/24",
        "2024-03-05",
        " 5/3/2024",
        "5/3/2024\n",
        "005/3/2024",
        "5/3/02024",
        "",
    ]
    invalid += [
        "31/12/1677",
        "1/1/2262",
        "5/3/2024 10:00",
        "+5/3/2024",
        "5/3/2.24",
        "٥/3/2024",
    ]
    with session_options(spark, {"spark.sql.session.timeZone": zone}):
        assert_parsed_values(spark, dates.long_date, valid | dict.fromkeys(invalid))


def test_date_parser_and_lookup_match_calendar_for_all_days_and_months(spark):
    def date_or_none(day, month, year):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = [
        (d, m, y)
        for d in range(34)
        for m in range(15)
        for y in (1900, 2000, 2023, 2024)
    ]
    formats = ("{}/{}/{}", "{:02}/{:02}/{}", "{}/{:02}/{}", "{:02}/{}/{}")
    expected = {
        fmt.format(*parts): date_or_none(*parts)
        for parts in date_parts
        for fmt in formats
    } | {None: None}
    assert_parsed_values(spark, dates.long_date, expected)
    raw_df = create_df(spark, "raw string", [(raw,) for raw in expected])
    parsed_df = with_long_date(raw_df, "day", "raw", SETTINGS.as_of)
    assert_same_rows(parsed_df.collect(), expected.items())


def test_two_digit_years_pivot_between_68_and_69(spark):
    valid = {
        "5/3/68": date(2068, 3, 5),
        "5/3/69": date(1969, 3, 5),
        "29/2/00": date(2000, 2, 29),
    }
    valid |= {"29/02/72": date(1972, 2, 29), "28/02/99": date(1999, 2, 28)}
    invalid = dict.fromkeys(
        ["01/07/2024", "29/02/99", "1/1/4", " 1/1/24", "  /  /  ", None]
    )
    assert_parsed_values(spark, dates.short_date, valid | invalid)


def test_parses_status_flags(spark):
    expected_inactive = {
        " SIM": True,
        "inativo\xa0": True,
        "1": True,
        "1.0": False,
        "S": False,
        None: False,
    }
    assert_parsed_values(spark, flags.is_inactive, expected_inactive)
    expected_in_transit = {
        "Assim que faturar": True,
        " SIM ": True,
        "S": False,
        None: False,
    }
    assert_parsed_values(spark, flags.is_in_transit, expected_in_transit)
    expected_open = {
        "Parcialm. Atend.": True,
        "pendente": False,
        "Pendente ": False,
        None: False,
    }
    assert_parsed_values(spark, flags.is_open, expected_open)


def test_splits_lines_on_line_feed_and_strips_at_most_one_carriage_return(spark):
    contents = [
        "".join(chars) for n in range(6) for chars in product("é\r\n\x85", repeat=n)
    ]
    expected = {
        content: [*filter(None, re.split(r"\r?\n", content))] for content in contents
    }
    assert_parsed_values(spark, split_lines, {**expected, None: None})


def test_quotes_are_literal_unless_they_enclose_the_field(spark):
    expected = {
        "a||c|": ["a", "", "c", ""],
        '"a|b"|"say ""hi"""|3/4" x|""': ["a|b", 'say "hi"', '3/4" x', ""],
        ' "a|b"|a""b|\\|"\\"': [' "a', 'b"', 'a""b', "\\", "\\"],
        '"' + 'x""|' * 5000 + '"|y': ['x"|' * 5000, "y"],
    }
    assert_parsed_values(spark, split_fields, expected)


FIELD_STRATEGY = st.tuples(st.text(alphabet='a"|\\ \r\x85', max_size=5), st.booleans())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(FIELD_STRATEGY, min_size=1, max_size=4), min_size=40, max_size=80)
)
def test_field_quoting_round_trips(spark, rows):
    def serialize_field(field, force_quotes):
        needs_quotes = force_quotes or "|" in field or field.startswith('"')
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    expected = {
        "|".join(serialize_field(*f) for f in row): [field for field, _ in row]
        for row in rows
    }
    assert_parsed_values(spark, split_fields, expected)


def test_cover_rounds_half_to_even_and_flags_one_to_five_months(spark):
    pairs = [(balance, total) for balance in range(-3, 60) for total in range(-2, 80)]
    balance, total = F.col("balance"), F.col("total")
    cover = metrics.months_of_cover(balance, total, SETTINGS)
    metrics_df = create_df(spark, "balance long, total long", pairs).select(
        "*",
        cover,
        metrics.reorder_flag(cover, SETTINGS),
        metrics.purchase_quantity(balance, total),
    )
    for (
        stock_qty,
        sold_qty,
        cover_months,
        needs_reorder,
        purchase_qty,
    ) in metrics_df.collect():
        rounded_cover = round(stock_qty / (sold_qty / 12)) if sold_qty > 0 else 0
        assert cover_months == (rounded_cover if rounded_cover > 0 else None)
        assert needs_reorder == (1 <= rounded_cover <= 5)
        assert purchase_qty == max(sold_qty - stock_qty, 0)


def test_periods_are_derived_from_report_date():
    assert SETTINGS.window == Period(date(2023, 11, 1), 12)
    assert (SETTINGS.window.last_day, SETTINGS.window.days) == (date(2024, 10, 31), 366)
    assert SETTINGS.history.first == date(2021, 11, 1)
    assert Settings(date(2025, 1, 31)).previous_window.months[::11] == [
        date(2024, 1, 1),
        date(2024, 12, 1),
    ]
    with pytest.raises(ValueError):
        Settings(date(2025, 1, 31), window_months=0)
