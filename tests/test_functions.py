from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import inf, nan

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from priceloom.functions import json_values, money, text, times
from priceloom.functions.distributions import normal_two_sided_p, student_t_critical
from priceloom.functions.rules import all_failed_rules, first_failed_rule
from priceloom.functions.vectors import is_valid_vector
from priceloom.operators.parsing import parse_valid_json, with_parsed_json
from tests.comparison import assert_rows

batch_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@batch_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(-300, 300).filter(bool)),
        min_size=50,
    )
)
def test_rounded_ratio_rounds_half_up_without_double_rounding(frame, pairs):
    def expected_ratio(cents: int, divisor: int) -> Decimal:
        quotient = Fraction(cents, divisor)
        return Decimal(int(quotient + Fraction(1 if quotient > 0 else -1, 2))) / 100

    pairs = [*pairs, (1, 2), (-1, 2), (10**9 - 1, 2 * 10**9)]
    df = frame(
        [(Decimal(cents) / 100, divisor) for cents, divisor in pairs],
        "a decimal(38,2), b bigint",
    )
    assert_rows(
        df.select(money.rounded_ratio(df.a, df.b, 18, 2)),
        [(expected_ratio(*pair),) for pair in pairs],
    )


def test_round_to_cents_uses_decimal_representation(frame):
    amounts = [1.005, 2.675, -0.125]
    expected = [
        (Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP),)
        for amount in amounts
    ]
    df = frame([(amount,) for amount in [*amounts, nan, inf]], "x double")
    assert_rows(df.select(money.round_to_cents(df.x)), [*expected, (None,), (None,)])


@batch_settings
@given(st.lists(st.text(" \t\n 　\u0085aB7é😀-"), min_size=50))
def test_whitespace_handling_matches_python(frame, texts):
    df = frame([(value,) for value in texts], "t string")
    cleaned = df.select(
        "t", text.strip(df.t), text.normalize_whitespace(df.t), text.non_blank(df.t)
    )
    assert_rows(
        cleaned,
        [
            (value, value.strip(), " ".join(value.split()), value.strip() or None)
            for value in texts
        ],
    )


def test_parse_valid_json_accepts_only_single_well_formed_objects(frame):
    # Synthetic input that includes malformed JSON.
    lines = [
        '{"a":1}',
        ' {"a":1} ',
        '{"a":0,"a":1}',
        '{"a":1}x',
        '{"a":1}]',
        '{"a":1},{}',
        "[{}]",
        "{'a':1}",
        "",
        None,
    ]
    records = parse_valid_json(
        frame([(line,) for line in lines], "line string"), "line"
    )
    assert_rows(
        records.select("line", json_values.as_integer(records.record["a"])),
        [(line, 1) for line in lines[:3]],
    )


def test_json_getters_do_not_coerce_types(frame):
    values = ["1", "1.5", '"1"', "true", "null", '{"b":1.0,"a":[]}']
    df = with_parsed_json(
        frame([(f'{{"v":{value}}}',) for value in values], "line string"), "line"
    )
    getters = ("as_integer", "as_number", "as_string", "as_boolean", "as_object_text")
    assert_rows(
        df.select(
            *(
                getattr(json_values, name)(df.record["v"]).alias(name)
                for name in getters
            )
        ),
        [
            (1, 1.0, None, None, None),
            (None, 1.5, None, None, None),
            (None, None, "1", None, None),
            (None, None, None, True, None),
            (None, None, None, None, None),
            (None, None, None, None, '{"a":[],"b":1}'),
        ],
    )


def test_null_condition_fails_rule(frame):
    df = frame([(5,), (-1,), (None,)], "x int")
    rules = {"sign": df.x > 0, "limit": df.x < 9}
    failed_rules = df.select(first_failed_rule(rules), all_failed_rules(rules))
    assert_rows(failed_rules, [(None, ""), ("sign", "sign"), ("sign", "limit,sign")])


def test_calendar_keys_at_year_boundary(frame):
    df = frame([(datetime(2025, 1, 1, 0, 14, 59, 999999),)], "t timestamp_ntz")
    key_fns = (
        times.month_key,
        times.quarter_key,
        times.week_start,
        lambda t: times.window_start(t, timedelta(minutes=15)),
    )
    assert_rows(
        df.select(*(fn(df.t) for fn in key_fns)),
        [("2025-01", "2025-Q1", date(2024, 12, 30), datetime(2025, 1, 1))],
    )


def test_subtract_months_clamps_to_month_end():
    assert times.subtract_months(datetime(2025, 5, 31, 7), 15) == datetime(
        2024, 2, 29, 7
    )


@pytest.mark.parametrize(
    ("degrees", "tabulated"),
    [
        (1, 12.7062047362),
        (2, 4.3026527297),
        (3, 3.1824463053),
        (10, 2.228138852),
        (49, 2.0095752371),
        (1000, 1.9623390808),
    ],
)
def test_t_critical_values_match_published_tables(degrees, tabulated):
    assert student_t_critical(degrees, 0.95) == pytest.approx(tabulated, rel=1e-10)


def test_t_critical_values_are_smooth_across_method_boundary():
    a, b, c, d = (student_t_critical(degrees, 0.95) for degrees in range(998, 1002))
    assert b - c == pytest.approx((a - b + c - d) / 2, abs=1e-10)


def test_normal_tail_probabilities(frame):
    df = frame([(0.0,), (-1.959963984540054,), (37.5,), (None,)], "z double")
    assert_rows(df.select(normal_two_sided_p(df.z)), [(1.0,), (0.05,), (0,), (None,)])


def test_vector_validation(frame):
    vectors = [
        [0.0, -1.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [-inf, 1.0],
        [1.0, inf],
        [1.0],
        None,
    ]
    df = frame([(vector,) for vector in vectors], "v array<float>")
    assert_rows(df.where(is_valid_vector(df.v, 2)), [([0.0, -1.0],)])
