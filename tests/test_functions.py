"""Expressions: number parsing, rounding, correlation, percentiles, keys."""

import pytest
from pyspark.sql import functions as F
from gradelake.functions import (
    exact_percentiles,
    parse_integer,
    parse_number,
    pearson,
    round_half_even,
    round_half_up,
    strip_outer_whitespace,
)
from gradelake.functions.numbers import whole_number


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_number_accepts_decimal_notation_only(spark):
    cases = {
        "15": 15.0, " 15": 15.0, "15\t": 15.0, "15\r": 15.0, "15.0": 15.0, "1e1": 10.0,
        "-1": -1.0, ".5": 0.5, "12.5": 12.5, "+3": 3.0,
        "x": None, "1d": None, "12,5": None, "NaN": None, "NA": None, "null": None,
        "+": None, "": None, "#REF!": None, "Infinity": None, None: None,
    }
    df = one_column(spark, list(cases)).select("v", parse_number(F.col("v")).alias("n"))
    got = {r["v"]: r["n"] for r in df.collect()}
    assert got == cases


def test_parse_number_on_numeric_input_drops_nan(spark):
    df = one_column(spark, [1.5, float("nan"), None], "double")
    got = [r[0] for r in df.select(parse_number(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == [1.5, None, None]


def test_parse_integer(spark):
    df = one_column(spark, ["3", " 4 ", "4.0", "x", None])
    got = [r[0] for r in df.select(parse_integer(F.col("v"))).collect()]
    assert got == [3, 4, None, None, None]


def test_whole_number_raises_on_fraction(spark):
    whole = whole_number(parse_number(F.col("v")), "age")
    assert [r[0] for r in one_column(spark, ["15", "15.0", "x", "NaN"]).select(whole).collect()] == [15, 15, None, None]
    with pytest.raises(Exception):
        one_column(spark, ["15.5"]).select(whole).collect()


def test_strip_outer_whitespace_keeps_case_and_inner_space(spark):
    df = one_column(spark, [" GP\t", "\ta b \r", "MS", None])
    got = [r[0] for r in df.select(strip_outer_whitespace("v")).collect()]
    assert got == ["GP", "a b", "MS", None]


def test_rounding_modes(spark):
    df = one_column(spark, [10.125, 2.675, -2.5, 0.5, 1.5], "double")
    up = [r[0] for r in df.select(round_half_up("v", 2)).collect()]
    even = [r[0] for r in df.select(round_half_even("v", 0)).collect()]
    assert up[0] == 10.13 and up[2] == -2.5
    assert even[2:] == [-2.0, 0.0, 2.0]


def test_pearson_is_null_without_variance_or_pairs(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 5.0), ("a", 2.0, 5.0), ("b", 1.0, 1.0), ("c", 1.0, 2.0), ("c", 2.0, 4.0), ("c", None, 1.0)],
        "g string, x double, y double",
    )
    got = {r["g"]: r["r"] for r in df.groupBy("g").agg(pearson("x", "y").alias("r")).collect()}
    assert got["a"] is None and got["b"] is None
    assert got["c"] == pytest.approx(1.0)


def test_percentile_known_answers(spark):
    high = [(15.0,)] * 355 + [(16.0,)] * 40
    low = [(8.0,)] * 65 + [(9.0,)] * 584
    p90 = spark.createDataFrame(high, "v double").select(exact_percentiles("v", [0.9])[0]).first()[0]
    p10 = spark.createDataFrame(low, "v double").select(exact_percentiles("v", [0.1])[0]).first()[0]
    assert p90 == pytest.approx(15.6, abs=1e-9)
    assert p10 == pytest.approx(8.8, abs=1e-9)


def test_student_key_writes_fractions_in_short_form(spark):
    df = spark.createDataFrame([(12.5,)], "age double")
    text = df.select(F.concat_ws("|", F.lit("x"), F.col("age").cast("string"))).first()[0]
    assert text == "x|12.5"
