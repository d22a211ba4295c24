"""Tests for column functions that parse amounts, text, paths and delimited records."""

import csv
import io
import sys
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.functions import amounts, delimited, paths, text
from quarterbook.sources.listings import WHITE_SPACE
from tests import brute_force

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate_column_function(spark, column_fn, values, data_type="string") -> dict:
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def to_decimal_cases(cases: dict) -> dict:
    return {raw_text: value and Decimal(value) for raw_text, value in cases.items()}


def test_parse_point_amount(spark):
    valid = {
        "-0012.30": "-12.30",
        "9999999999999999.99": "9999999999999999.99",
        "00000000000000000001.00": "1.00",
        "12.345": "12.35",
        "-12.345": "-12.35",
        "+.5": "0.50",
        "5.": "5.00",
        "\t 1e3\r\n": "1000.00",
        "5E-3": "0.01",
        "0.004": "0.00",
        "9999999999999999.994": "9999999999999999.99",
        "0e50": "0.00",
        "1e-999999999": "0.00",
    }
    invalid = [
        "12,50",
        "1,234.56",
        "NaN",
        "inf",
        "",
        " ",
        ".",
        "-",
        "1e",
        "1 2",
        "1d",
        "0x10",
        "--1",
        None,
    ]
    non_ascii = ["\N{ARABIC-INDIC DIGIT ONE}", "1\N{NO-BREAK SPACE}", "1\0"]
    out_of_range = [
        "9999999999999999.995",
        f"{10**16}.00",
        "1e16",
        "1e400",
        "1e2147483647",
        "1e99999999999",
        "9" * 50,
    ]
    cases = to_decimal_cases(
        {**valid, **dict.fromkeys(invalid + non_ascii + out_of_range)}
    )
    assert evaluate_column_function(spark, amounts.parse_point_amount, cases) == cases
    assert (
        evaluate_column_function(
            spark, lambda value: amounts.from_cents(amounts.parse_cents(value)), cases
        )
        == cases
    )


@few_large_examples
@given(st.lists(st.text("0123456789..eE+- ,", max_size=8), min_size=100, max_size=200))
def test_parse_amount_matches_python_decimal(spark, values):
    assert evaluate_column_function(spark, amounts.parse_amount, values) == {
        value: brute_force.amount(value) for value in values
    }


@few_large_examples
@example([10**18 - 1] * 50)
@example([1 - 10**18] * 50)
@example([None])
@given(st.lists(st.none() | st.integers(1 - 10**18, 10**18 - 1), min_size=50))
def test_sum_cents_is_exact_beyond_64_bits(spark, cents):
    df = spark.createDataFrame([(value,) for value in cents], "cents bigint")
    assert (
        df.agg(amounts.sum_cents("cents")).first()[0]
        == Decimal(sum(filter(None, cents))) / 100
    )


def test_parse_comma_amount(spark):
    valid = {
        "12,50": "12.50",
        " -1.234,565 ": "-1234.57",
        "1234567,8": "1234567.80",
        "+1.000.000,00": "1000000.00",
    }
    invalid = [
        "1.234",
        "12,",
        ",5",
        "1.23,4",
        "1234.567,8",
        "1,234.56",
        "R$ 1,00",
        "1,0e2",
        "10000000000000000,0",
    ]
    cases = to_decimal_cases({**valid, **dict.fromkeys(invalid)})
    assert evaluate_column_function(spark, amounts.parse_comma_amount, cases) == cases


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {char for char in map(chr, range(sys.maxunicode)) if char.isspace()}
    assert set(WHITE_SPACE) == spaces - set(separators)


def test_strip_and_is_blank(spark):
    spaces = WHITE_SPACE
    zero_width = "\N{ZERO WIDTH SPACE}"
    cases = {
        f"{spaces}à 1{spaces}": "à 1",
        spaces: "",
        zero_width: zero_width,
        "\x1f": "\x1f",
        None: None,
    }
    assert evaluate_column_function(spark, text.strip, cases) == cases
    assert evaluate_column_function(spark, text.is_blank, cases) == {
        value: not cases[value] for value in cases
    }


def test_contains_any_is_literal_case_insensitive_and_accent_sensitive(spark):
    cases = {
        "PRÉ-PAGO": True,
        "pre-pago": False,
        "xA.Bx": True,
        "axb": False,
        None: False,
    }
    assert (
        evaluate_column_function(
            spark, lambda value: text.contains_any(value, ["pré-pago", "a.b"]), cases
        )
        == cases
    )
    assert not any(
        evaluate_column_function(
            spark, lambda value: text.contains_any(value, []), cases
        ).values()
    )


def test_fold_spelling(spark):
    cases = {
        "SAÚDE  ": "saude",
        "Sau\N{COMBINING ACUTE ACCENT}de": "saude",
        " Ação\t": " acao\t",
        "Ø": "ø",
        None: None,
    }
    assert evaluate_column_function(spark, text.fold_spelling, cases) == cases
    assert evaluate_column_function(spark, text.fold_spelling, [None]) == {None: None}


@few_large_examples
@given(
    st.lists(
        st.lists(
            st.sampled_from(["/", "/", "2025", "0", "T", ".csv", ".CSV", "\n"]),
            max_size=9,
        ),
        min_size=60,
    )
)
def test_period_columns_match_reference_parser(spark, path_tokens):
    values = ["".join(tokens) for tokens in path_tokens]
    periods = evaluate_column_function(
        spark, lambda path: F.struct(*paths.period_columns(path).values()), values
    )
    assert periods == {value: brute_force.parse_period(value) for value in values}


def values_in(written):
    def get_first_three_fields(record):
        return F.array(
            *(
                delimited.get_field(delimited.split_fields(record), F.lit(position))
                for position in (1, 2, 3)
            )
        )

    return F.transform(delimited.split_records(written), get_first_three_fields)


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a;"\r\n é\\', max_size=5), min_size=1, max_size=4),
        min_size=50,
    )
)
def test_delimited_parser_round_trips_csv_writer_output(spark, rows):
    csv_texts = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        for line_ending in ("\n", "\r\n"):
            buffer = io.StringIO()
            csv.writer(
                buffer, delimiter=";", quoting=quoting, lineterminator=line_ending
            ).writerows(rows)
            csv_texts.append(buffer.getvalue())
    expected = [
        [brute_force.field(row, position) for position in (1, 2, 3)] for row in rows
    ]
    assert evaluate_column_function(spark, values_in, csv_texts) == dict.fromkeys(
        csv_texts, expected
    )


def test_unbalanced_quotes_do_not_affect_subsequent_records(spark):
    csv_text = 'a;5" pipe;1\nb;"open;2\nc;x;3'
    expected = [["a", '5" pipe', "1"], ["b", '"open', "2"], ["c", "x", "3"]]
    assert evaluate_column_function(spark, values_in, [csv_text]) == {
        csv_text: expected
    }


def test_long_records_are_not_truncated(spark):
    many_quotes = '"' + 'a""' * 200_000 + '";z'
    many_fields = '"q";' * 200_000
    assert list(
        evaluate_column_function(
            spark, values_in, [f"{many_quotes}\n{many_fields}"]
        ).values()
    ) == [[['a"' * 200_000, "z", None], ["q", "q", "q"]]]
