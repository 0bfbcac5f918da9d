"""Tests for column functions on synthetic edge-case inputs."""

import math
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tablewright.functions import codes, numbers, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, table, configure):
    """Return an assertion helper, ``check(function, {input: expected})``, run with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_outputs(function, expected, data_type="string"):
        df = table([(value,) for value in expected], f"value {data_type}")
        assert dict(df.select("value", function(col("value"))).collect()) == expected

    return assert_outputs


def test_lenient_int_truncates_decimals_and_rejects_invalid_input(check):
    valid_cases = {
        "5000.9": 5000,
        " -12 ": -12,
        "+7": 7,
        "-0.9": 0,
        "2147483647.5": 2**31 - 1,
        "00000000000042": 42,
    }
    invalid_inputs = [
        "2147483648",
        "1e4",
        "5,000",
        "n/a",
        "NaN",
        "",
        "5.",
        ".5",
        "\t5",
        "5\n",
        "٣",
        "9" * 50,
        None,
    ]
    check(numbers.lenient_int, valid_cases | dict.fromkeys(invalid_inputs))


def test_strict_int_and_parse_count_reject_extra_characters(check):
    check(
        numbers.strict_int,
        {"2020": 2020, "-3": -3, "20.0": None, " 1": None, "": None, "9" * 12: None},
    )
    check(
        numbers.parse_count,
        {"007": 7, "999999999": 999_999_999, "1234567890": None, "-1": None, "": None},
    )


def test_parse_figure_strips_formatting_and_rejects_invalid_input(check):
    valid_cases = {
        "6,874.04": 6874.04,
        "\n (-0.75%)\t": -0.75,
        "(2.5)": 2.5,
        "+1\xa0000": 1000.0,
        ".5": 0.5,
    }
    check(
        numbers.parse_figure,
        valid_cases | dict.fromkeys(["--", "", "1e3", "NaN", "1.2.3", "12d", None]),
    )


@pytest.mark.parametrize("digits", [2, 0, -3])
def test_rounded_quotient_is_exact(table, digits):
    dividends = [
        0,
        1,
        5,
        -5,
        1005,
        -1005,
        2500,
        1_499,
        2**63 - 1,
        -(2**63),
        2**62 - 1,
        None,
    ]
    pairs = list(product(dividends, [1, 2, -2, 1000, 3, 2**63 - 1, 0, None]))

    def compute_expected_quotient(dividend, divisor):
        if dividend is None or not divisor:
            return None
        magnitude = math.floor(
            abs(Fraction(dividend, divisor)) * Fraction(10) ** digits + Fraction(1, 2)
        )
        return Decimal(magnitude if dividend * divisor >= 0 else -magnitude).scaleb(
            -digits
        )

    quotients_df = table(pairs, "a bigint, b bigint").select(
        numbers.rounded_quotient(col("a"), col("b"), digits)
    )
    assert [row[0] for row in quotients_df.collect()] == [
        compute_expected_quotient(*pair) for pair in pairs
    ]


def test_bins_include_maximum_and_support_full_integer_range(check):
    low, high = -(2**31), 2**31 - 1
    check(
        lambda v: numbers.equal_width_bin(v, low, high, 50),
        {low: 0, -1: 24, 0: 25, high: 49, None: None},
        "int",
    )
    check(
        lambda v: numbers.equal_width_bin(v, 0, 49, 49),
        {v: min(v, 48) for v in range(50)},
        "int",
    )
    check(lambda v: numbers.equal_width_bin(v, 3, 3, 10), {3: 0, None: None}, "int")


def test_durations_use_utc_dates_and_do_not_overflow(check, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    check(
        lambda v: numbers.utc_days_between(lit(86_399), v),
        {86_400: 1, 0: 0, -1: -1, None: None},
        "int",
    )
    check(
        lambda v: numbers.hours_between(lit(-(2**31)), v),
        {2**31 - 1: (2**32 - 1) / 3600},
        "int",
    )


def test_words_are_split_on_spaces_and_line_breaks_only(check):
    check(
        text.split_words,
        {" a  b,\r\nc\td\xa0e ": ["a", "b,", "c\td\xa0e"], "": [], None: None},
    )
    check(text.split_at_spaces, {"a\nb  c ": ["a\nb", "c"]})


def test_trimming_handles_unicode_whitespace(check):
    check(text.clean_text, {"\n\xa0a\xa0 b\t ": "a  b", " \n": "", None: None})
    check(
        text.first_word, {"\n Dealer (north)": "Dealer", "a\tb c": "a\tb", "\xa0": None}
    )


def test_tokenization_defaults_to_ascii_and_stop_words_are_removed(check):
    check(
        text.tokenize,
        {"Été, WE'RE 3D_print": ["t", "we", "re", "3d_print"], "★": [], None: []},
    )
    check(
        lambda v: text.remove_stop_words(text.tokenize(v)),
        {"The game and the GAME": ["game", "game"]},
    )
    check(
        lambda v: text.remove_stop_words(text.tokenize(v, r"\p{L}+"), ["le"]),
        {"Le Été the": ["été", "the"]},
    )


def test_term_counts_match_python_counter(table):
    token_lists = [[], ["a"], ["b", "a", "b", "c", "b", "a"], ["x"] * 500]
    counts_df = table(
        [(tokens,) for tokens in token_lists], "tokens array<string>"
    ).select(text.term_counts("tokens"))
    assert [dict(row[0]) for row in counts_df.collect()] == [
        Counter(tokens) for tokens in token_lists
    ]


def test_recoding_uses_first_matching_rule_and_replaces_invalid_codes(check):
    check(
        lambda v: codes.recode([(v > 5, "high"), (v > 0, "low")], "none"),
        {9: "high", 1: "low", None: "none"},
        "int",
    )
    check(
        lambda v: codes.find_first_keyword(v, ["life", "zen"]),
        {"zen-life": "life", "zen": "zen", "ZEN": None},
    )
    check(lambda v: codes.map_lookup(v, {"a": 1}), {"a": 1, "b": None, None: None})
    check(
        lambda v: codes.nullify_invalid_code(v, 3),
        {"EUR": "EUR", "€€€": "€€€", "US": None, None: None},
    )
    check(
        lambda v: codes.replace_sentinel(v, "False", lit("US")),
        {"False": "US", "false": "false", None: None},
    )
