"""Tests for column expressions against hand-computed values."""

import csv
import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillcast.errors import TillcastError
from tillcast.functions.calendar import calendar_columns, parse_sale_date
from tillcast.functions.csv_text import header_names, split_fields
from tillcast.functions.financial import financial_columns
from tillcast.functions.json_text import (
    as_integer,
    as_string,
    get_member,
    parse_object_members,
)
from tillcast.functions.metrics import TRAINING_METRICS, error_metrics
from tillcast.functions.projection import (
    WEEKLY_BASELINE,
    Baseline,
    validate_horizon,
    forecast_points,
)
from tillcast.functions.values import alias_columns, parse_decimal, parse_integer
from tillcast.sources.tables import create_small_df


def evaluate(spark, column_fn, texts):
    return [
        row[0]
        for row in create_small_df(spark, zip(texts), "text string")
        .select(column_fn(F.col("text")))
        .collect()
    ]


def test_parse_sale_date_accepts_only_month_day_year(spark):
    assert (
        evaluate(spark, parse_sale_date, ["2/3/2023", "02/03/2023"])
        == [date(2023, 2, 3)] * 2
    )
    invalid = [
        "2023-02-03",
        "2/30/2023",
        "2/3/23",
        "2/3/2023 0:00",
        " 2/3/2023",
        "2/3/2023\n",
        "\u0662/3/2023",
    ]
    invalid += [
        "13/1/2023",
        "0/1/2023",
        "1/1/0000",
        "002/3/2023",
        "2/29/1900",
        "",
        None,
    ]
    assert evaluate(spark, parse_sale_date, invalid) == [None] * len(invalid)


def test_calendar_features_use_iso_weeks_and_start_on_monday(spark):
    expected = {
        "1/1/2023": (2023, 1, 1, 52, 1, 6, 1, 1, 0, 0),
        "03/24/2023": (2023, 3, 1, 12, 24, 4, 83, 0, 0, 0),
        "3/25/2023": (2023, 3, 1, 12, 25, 5, 84, 1, 1, 1),
        "2/29/2024": (2024, 2, 1, 9, 29, 3, 60, 0, 1, 0),
        "12/30/2024": (2024, 12, 4, 1, 30, 0, 365, 0, 1, 1),
        None: (None,) * 7 + (0, 0, 0),
    }
    actual = evaluate(
        spark,
        lambda text: F.struct(*alias_columns(calendar_columns(parse_sale_date(text)))),
        expected,
    )
    assert actual == list(expected.values())


def test_financial_features_return_null_margin_for_zero_price(spark):
    schema = "sales_amount double, quantity_sold bigint, unit_price double, unit_cost double, discount double"
    df = create_small_df(spark, [(200, 3, 50, 30, 0.1), (200, None, 0, 30, 15)], schema)
    assert df.select(*alias_columns(financial_columns())).collect() == [
        (600, 0.4, 20, 180),
        (None, None, 3000, -2800),
    ]


def test_numeric_parsing_is_strict(spark):
    texts = [
        "+7",
        "007",
        "1.0",
        ".5",
        "1e3",
        " 1",
        "1d",
        "0x1",
        "Infinity",
        "1e999",
        str(2**63),
    ]
    assert evaluate(spark, parse_integer, texts) == [7, 7] + [None] * 9
    assert evaluate(spark, parse_decimal, texts) == [7, 7, 1, 0.5, 1000] + [
        None
    ] * 5 + [2.0**63]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(100, 110), (200, 180), (300, 330), (400, 400)],
            (15, 350, 350**0.5, 0.972, 7.5),
        ),
        ([(0, 1)], (1, 1, 1, None, 1e12)),
        ([(0.1, 0.1)] * 3, (0, 0, 0, 1, 0)),
        ([(5, 6), (5, 4)], (1, 1, 1, 0, 20)),
    ],
)
def test_training_metrics(spark, pairs, expected):
    df = create_small_df(spark, pairs, "actual double, predicted double")
    metrics = df.agg(
        *error_metrics(F.col("actual"), F.col("predicted"), TRAINING_METRICS)
    ).first()
    assert tuple(metrics) == pytest.approx(expected)


def test_weekly_baseline_points_and_summary(spark):
    base, days = F.lit(5000.0), F.lit(7)
    points = forecast_points(
        lambda step: WEEKLY_BASELINE.at(base, step),
        F.lit(date(2024, 2, 28)),
        F.lit(1),
        days,
    )
    row = (
        spark.range(1)
        .select(points, *alias_columns(WEEKLY_BASELINE.summary(base, days)))
        .first()
    )
    expected = [5000, 5831.8315, 6074.9279, 5583.8837, 4766.1163, 4275.0721, 4518.1685]
    assert [point.predicted_sales for point in row[0]] == pytest.approx(expected)
    assert row[0][0] == ("2024-02-29", 5000, 4500, 5500)
    assert row[1:] == pytest.approx((5150, 36050, -9.6366), abs=1e-4)


def test_closed_form_summary_equals_sum_of_steps(spark):
    baseline = Baseline(-0.03, 40.0, 12)
    base = F.lit(321.0)
    days = F.col("id").cast("int")
    steps = forecast_points(
        lambda step: baseline.at(base, step), F.current_date(), F.lit(1), days
    )["predicted_sales"]
    for preds, total in (
        spark.range(1, 40)
        .select(steps, baseline.summary(base, days)["total_prediction"])
        .collect()
    ):
        assert total == pytest.approx(sum(preds))


def test_invalid_forecast_settings_are_rejected():
    with pytest.raises(TillcastError, match="horizon"):
        validate_horizon(0)
    with pytest.raises(TillcastError, match="period"):
        Baseline(period=1)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a", ', max_size=4), min_size=1, max_size=4),
        min_size=40,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, records):
    class EchoBuffer:
        write = str

    styles = (csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
    lines = [
        csv.writer(EchoBuffer, quoting=style, lineterminator="").writerow(row)
        for style in styles
        for row in records
    ]
    assert evaluate(spark, header_names, lines) == records * 2


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert (
        evaluate(spark, split_fields, ['"a', 'a"', 'a"b"c', '"a"b', '"a" ,b', '"""'])
        == [None] * 6
    )


def test_json_members_match_strict_parser(spark):
    # Synthetic request bodies, most deliberately malformed: each seed is fuzzed at every position by truncation, deletion and insertion.
    seeds = [
        '{"a": 30, "b": {"a": "x\\"y"}, "a": "\\u0041\\n$"}',
        ' {"b": [1.5e3, null, true], "a": -12} ',
    ]
    bodies = ['{"a": 1e2}', '{"a": 1.0}', '{"a": -0}', f'{{"a": {2**63}}}']
    bodies += ['{"a": NaN}', "{'a': 1}", '{"A": 1}', "{}{}"]
    bodies += [
        '{"a": 1, "a": null}',
        '{"\\u0061": 4}',
        '{},{"end":0}]',
        '{}, {"',
        "null",
        '"a"',
        "7",
        "[]",
        "[{}]",
    ]
    for seed in seeds:
        for offset in range(len(seed) + 1):
            bodies += [seed[:offset], seed[:offset] + seed[offset + 1 :]]
            bodies += [seed[:offset] + char + seed[offset:] for char in '"\\,]}0\t']

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_with_python(body):
        try:
            parsed = json.loads(body, parse_constant=reject_constant)
            value = parsed.get("a")
        except (ValueError, AttributeError):
            return False, False, None, None
        integer = value if type(value) is int and value < 2**63 else None
        return True, "a" in parsed, integer, value if type(value) is str else None

    def parse_with_spark(text):
        members = parse_object_members(text)
        entry = get_member(members, "a")
        return F.struct(
            members.isNotNull(), entry.isNotNull(), as_integer(entry), as_string(entry)
        )

    results = zip(bodies, evaluate(spark, parse_with_spark, bodies), strict=True)
    assert [
        (body, tuple(result))
        for body, result in results
        if tuple(result) != parse_with_python(body)
    ] == []
