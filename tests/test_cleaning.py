"""Edge cases of the text, number and date rules, evaluated on Spark."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from stockpilot.functions.dates import order_date_text, parse_order_date
from stockpilot.functions.numbers import (
    amount,
    js_round,
    quantity,
    round1_exact,
    round1_exact_ties_away,
    round1_half_even_scaled,
    trunc_long,
)
from stockpilot.functions.text import product_key, token_sorted
from stockpilot.sources.sheet import dedupe_names


def _eval(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_product_key(spark):
    decomposed = unicodedata.normalize("NFD", "AÇÃO")
    got = _eval(spark, product_key, ["AÇÃO", decomposed, None, "a ? b", "  Óleo\t de Argan  ",
                                     "¿Shampoo?"])
    assert got == ["acao", "acao", "", "a  b", "oleo de argan", "shampoo"]


def test_token_sorted(spark):
    assert _eval(spark, token_sorted, ["b a  c", "", "x"]) == ["a b c", "", "x"]


@pytest.mark.parametrize("text,expected", [
    ("R$ 1.234,50", 1234.5), ("12.5", 125.0), ("1 000", 1000.0), ("(5)", 0.0), ("10d", 0.0),
    ("#REF!", 0.0), ("nan", 0.0), ("inf", 0.0), (None, 0.0), ("-3", -3.0), ("", 0.0),
])
def test_amount(spark, text, expected):
    assert _eval(spark, amount, [text]) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("120.", 120.0), ("-3", -3.0), ("1 000", 0.0), ("R$ 5", 0.0), ("12,5", 12.5),
    ("1.000", 1000.0), ("#N/A", 0.0), (" 7 ", 7.0), (None, 0.0),
])
def test_quantity(spark, text, expected):
    assert _eval(spark, quantity, [text]) == [expected]


def test_dates(spark):
    values = ["5/3/2024", "2024-3-5", "05-03-2024", "31/02/2024", "05/03/24",
              "2024-03-05 10:00:00", "ontem", None, " 01/05/2024 "]
    assert _eval(spark, parse_order_date, values) == [
        dt.date(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None,
        None, dt.date(2024, 5, 1)]
    assert _eval(spark, order_date_text, values) == [
        "05/03/2024", "05/03/2024", "05/03/2024", "31/02/2024", "05/03/24",
        "2024-03-05 10:00:00", "ontem", "", "01/05/2024"]


def test_rounding_rules(spark):
    vals = [0.35, 0.25, 2.5, 833.3333, -0.35, 1.45]
    assert _eval(spark, round1_exact, vals, "double") == [0.3, 0.2, 2.5, 833.3, -0.3, 1.4]
    assert _eval(spark, round1_half_even_scaled, vals, "double") == [0.4, 0.2, 2.5, 833.3, -0.4,
                                                                      1.4]
    assert _eval(spark, round1_exact_ties_away, [0.25, 0.75, -0.25, 0.35], "double") == [
        0.3, 0.8, -0.3, 0.3]
    assert _eval(spark, js_round, [2.5, -2.5, 96.4], "double") == [3, -2, 96]
    assert _eval(spark, trunc_long, [2.9, -2.9, 0.0], "double") == [2, -2, 0]


def test_python_float_rounding_agrees(spark):
    vals = [i / 40 + j / 7000 for i in range(-40, 400) for j in range(3)]
    got = _eval(spark, round1_exact, vals, "double")
    assert got == [round(v, 1) for v in vals]


def test_dedupe_names():
    assert dedupe_names(["X", " X ", "X", None, ""]) == ["X", "X_1", "X_2", "", "_1"]


def test_composed_and_decomposed_text_give_one_key(spark):
    texts = [chr(cp) for cp in range(0x80, 0x30000)
             if unicodedata.decomposition(chr(cp))[:1] not in ("", "<") or 0xAC00 <= cp <= 0xD7A3]
    rows = [(" ".join(texts[i:i + 40]), unicodedata.normalize("NFD", " ".join(texts[i:i + 40]))) for i in range(0, len(texts), 40)]
    keys = spark.createDataFrame([*rows, ("각 gel Ação", "각 gel Ação")], "a string, b string").select(
        product_key("a").alias("a"), product_key("b").alias("b")).collect()
    assert [r for r in keys if r["a"] != r["b"]] == []
