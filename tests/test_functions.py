import csv
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df, values
from tillhouse.functions.arithmetic import percent, ratio, integer_divide
from tillhouse.functions.calendar import date_attributes_sql, month_index, month_start
from tillhouse.functions.conversion import safe_cast_sql
from tillhouse.functions.text import fold_ascii_case, fold_case
from tillhouse.sources.csv_files import split_lines

OPERAND_SCHEMA = {"a": "decimal(28,4)", "b": "decimal(28,4)"}

amounts = st.one_of(
    st.integers(-(10**5), 10**5), st.integers(-(10**24), 10**24)
).map(lambda unscaled: Decimal(unscaled).scaleb(-4))


def evaluate_expression(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_percent_avoids_double_rounding(spark):
    pairs = [
        ("12344.9996", 100000),
        (12345, 100000),
        (-12345, 100000),
        (1, 0),
        (10**8, 1),
    ]
    assert evaluate_expression(spark, OPERAND_SCHEMA, pairs, percent("a", "b")) == [
        Decimal("12.34"),
        Decimal("12.35"),
        Decimal("-12.35"),
        None,
        None,
    ]


@pytest.mark.parametrize("precision, scale", [(9, 4), (18, 2), (29, 6)])
@settings(max_examples=5, deadline=None, database=None)
@given(
    pairs=st.lists(st.tuples(amounts, amounts.filter(bool)), min_size=60, max_size=60)
)
def test_ratio_matches_exact_arithmetic(spark, precision, scale, pairs):
    def compute_expected_ratio(a, b):
        quotient = Fraction(a) / Fraction(b) * 10**scale
        unscaled = int(abs(quotient) + Fraction(1, 2)) * (-1 if quotient < 0 else 1)
        return Fraction(unscaled, 10**scale) if abs(unscaled) < 10**precision else None

    results = evaluate_expression(
        spark, OPERAND_SCHEMA, pairs, ratio("a", "b", precision, scale)
    )
    assert results == [compute_expected_ratio(a, b) for a, b in pairs]


def test_integer_divide_truncates_toward_zero(spark):
    pairs = [(11, 3), (-11, 3)]
    assert evaluate_expression(
        spark, {"a": "int", "b": "int"}, pairs, integer_divide("a", "b")
    ) == [3, -3]


@pytest.mark.parametrize(
    "sql_type, accepted, refused",
    [
        (
            "int",
            {" 007 ": 7, "+5": 5, "-2147483648": -(2**31), "0" * 40 + "1": 1},
            ["", " ", "1.0", "1 1", "1\t", "1\n", "٣", "2147483648", "1e2", "--1"],
        ),
        (
            "decimal(5,2)",
            {
                "5.": 5,
                ".5": 0.5,
                "-0.245": -0.25,
                "999.004": 999,
                "0.24" + "9" * 60: 0.25,
            },
            [
                ".",
                "1.2.3",
                "1.2E+1",
                "$12.5",
                "20%",
                "1,5",
                "999.995",
                "NaN",
                "9" * 5000,
            ],
        ),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                " 1/2/2023 ": date(2023, 1, 2),
                "10/10/1582": date(1582, 10, 10),
                "0001-01-01": date.min,
            },
            [
                "2016",
                "2023-1-2",
                "2/30/2023",
                "13/1/2023",
                "1/2/23",
                "0000-01-01",
                "2023-01-02 x",
            ],
        ),
    ],
)
def test_safe_cast_accepts_only_supported_formats(spark, sql_type, accepted, refused):
    texts_df = make_df(
        spark, {"text": "string"}, [(text,) for text in [*accepted, *refused]]
    )
    actual = dict(
        texts_df.selectExpr("text", safe_cast_sql("text", sql_type)).collect()
    )
    assert actual == {**accepted, **dict.fromkeys(refused)}


def test_max_length_counts_code_points_including_spaces(spark):
    texts_df = make_df(spark, {"text": "string"}, [("😀😀",), ("ab ",), ("",)])
    result_df = texts_df.selectExpr(safe_cast_sql("text", "string", max_length=2))
    assert [row[0] for row in result_df.collect()] == ["😀😀", None, ""]


def test_safe_cast_rejects_unsupported_type():
    with pytest.raises(ValueError, match="boolean"):
        safe_cast_sql("flag", "boolean")


@settings(max_examples=5, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text('"",, a\\é\t', min_size=1, max_size=9), min_size=150, max_size=150
    )
)
def test_split_lines_matches_strict_csv_parser(spark, texts):
    def parse_csv_line(text):
        try:
            fields = next(csv.reader([text], strict=True))
        except csv.Error:
            return "quoting", None
        return (
            ("width", len(fields))
            if len(fields) != 2
            else tuple(f or None for f in fields)
        )

    lines_df = make_df(spark, {"line_text": "string"}, [(text,) for text in texts])
    for row in split_lines(lines_df, ["a", "b"]).collect():
        actual = (row.reason, row.field_count) if row.reason else (row.a, row.b)
        assert actual == parse_csv_line(row.line_text)


def test_split_lines_handles_very_long_quoted_field(spark):
    lines_df = make_df(
        spark, {"line_text": "string"}, [('1,"' + 'x"",' * 200_000 + '"',)]
    )
    assert split_lines(lines_df, ["a", "b"]).first().b == 'x",' * 200_000


def test_calendar_attributes(spark):
    dates_df = make_df(
        spark, {"d": "date"}, [("2023-01-07",), ("2024-02-04",), ("2024-12-30",)]
    )
    assert values(dates_df.selectExpr(*date_attributes_sql("d")).drop("full_date")) == [
        (20230107, 2023, 1, 1, "January", 7, "Saturday", 1),
        (20240204, 2024, 1, 2, "February", 4, "Sunday", 1),
        (20241230, 2024, 4, 12, "December", 30, "Monday", 0),
    ]
    month_starts_df = dates_df.select(month_start(month_index("d")))
    assert values(month_starts_df) == [
        (date(2023, 1, 1),),
        (date(2024, 2, 1),),
        (date(2024, 12, 1),),
    ]


def test_case_folding(spark):
    names = [("ΟΔΟΣ",), ("ÉVa\t",)]
    schema = {"name": "string"}
    assert evaluate_expression(spark, schema, names, fold_case("name")) == [
        "οδοσ",
        "éva\t",
    ]
    assert evaluate_expression(spark, schema, names, fold_ascii_case("name")) == [
        "ΟΔΟΣ",
        "Éva\t",
    ]
