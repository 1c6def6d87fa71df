import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st

from dimkeep.functions import customers, dates, numbers, text
from dimkeep.sources.small import create_small_dataframe
from tests.awkward import NUMERIC_STRINGS

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate a SQL expression on the values as column ``x`` and return the results as a list."""
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return df.selectExpr(expression).toArrow().column(0).to_pylist()


def as_int(value):
    if value is None or not re.fullmatch(r" *[+-]?[0-9]+ *", value):
        return None
    return int(value) if -(2**31) <= int(value) < 2**31 else None


def as_cents(value):
    if value is None or not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", value):
        return None
    with localcontext(prec=200):
        amount = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("0123456789995. +-e", max_size=8), min_size=100, max_size=100))
def test_numeric_strings_are_cast_strictly(spark, generated_values):
    values = [*NUMERIC_STRINGS, *generated_values]
    for data_type, reference_cast in (("int", as_int), ("decimal(18,2)", as_cents)):
        cast_expr = numbers.cast_value("x", "string", data_type)
        assert evaluate(spark, cast_expr, values) == [
            reference_cast(value) for value in values
        ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text("a😀é \t\N{NO-BREAK SPACE}", max_size=6), min_size=100, max_size=100
    )
)
def test_trim_to_width_removes_only_trailing_spaces(spark, values):
    expected = [value[:3] if not value[3:].strip(" ") else value for value in values]
    assert evaluate(spark, text.trim_to_width("x", 3), [*values, None]) == [
        *expected,
        None,
    ]
    overflow_flags = [len(value) > 3 for value in expected]
    for predicate in (
        text.exceeds_width("x", 3),
        text.any_exceeds_width({"x": 3, "'ab   '": 2}),
    ):
        assert evaluate(spark, predicate, [*values, None]) == [*overflow_flags, False]


def test_literal_escapes_special_characters(spark):
    values = [
        "",
        "it's",
        "back\\slash\\",
        "a\nb",
        "${spark.master}",
        "{as_of}",
        "100%_",
        '"',
        "\\u0041",
    ]
    assert evaluate(spark, f"array({', '.join(map(text.literal, values))})", [""]) == [
        values
    ]


def test_lower_case_follows_unicode_and_ascii_lower_case_does_not(spark):
    values = ["ÅBY I", "\N{KELVIN SIGN}"]
    assert evaluate(spark, text.lower_case("x"), values) == ["åby i", "k"]
    assert evaluate(spark, text.ascii_lower_case("x"), values) == [
        "Åby i",
        "\N{KELVIN SIGN}",
    ]


def test_only_narrowing_casts_are_unsafe():
    assert numbers.is_safe_cast("int", "bigint")
    assert numbers.is_safe_cast("decimal(19,4)", "decimal(18,2)")
    assert not numbers.is_safe_cast("bigint", "int")
    assert not numbers.is_safe_cast("decimal(19,3)", "decimal(18,2)")
    assert not numbers.is_safe_cast("string", "int")


def test_timestamp_truncation_uses_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 10, 5, 23, 59, 59, 999_999, timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(spark, dates.utc_hour("x"), timestamps, "timestamp") == hours
    assert evaluate(spark, dates.utc_day("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    week_starts = [date(2025, 9, 29), date(1969, 12, 29)]
    assert evaluate(spark, dates.utc_week("x"), timestamps, "timestamp") == week_starts


def test_normalizes_emails_and_phone_numbers(spark):
    # The emails and phone numbers are synthetic test data.
    emails = [" A@Example.test ", " ", None]
    assert evaluate(spark, text.normalize_text("x"), emails) == [
        "a@example.test",
        None,
        None,
    ]
    assert evaluate(
        spark, customers.normalize_phone("x"), ["(555) 01-00", "555 010", None]
    ) == ["5550100", None, None]


def test_extracts_band_and_amounts_from_income_labels(spark):
    labels = ["C", "C: 24,000 – 32,999", "Cx", "c", "C\n", "9" * 19 + " 5,"]
    assert evaluate(spark, customers.extract_income_band("x"), labels) == [
        "C",
        "C",
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, customers.extract_income_amounts("x"), labels) == [
        [],
        [24000, 32999],
        [],
        [],
        [],
        [5],
    ]
