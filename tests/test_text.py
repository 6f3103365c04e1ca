"""Printed-text expressions on hand-made values, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from packline.functions import text as tx


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "name,clean",
    [("juan d. cruz", "juan cruz"), ("Ana B. C. Cruz", "Ana C. Cruz"), ("Ana Cruz / Shop", "Ana Cruz "), ("jo  ann reyes", "jo ann reyes"), ("\tMadonna \n", "Madonna")],
)
def test_clean_buyer_name(spark, name, clean):
    assert one(spark, tx.clean_buyer_name, name) == clean


@pytest.mark.parametrize(
    "name,greeting",
    [
        ("juan d. cruz", "Hi Juan!"),
        ("MARIA CLARA DELA CRUZ", "Hi Maria Clara!"),
        ("Madonna", "Hi !"),
        ("Wolfeschlegelstein Tan", "Hi !"),
        ("Ana Cruz / Shop", "Hi Ana Cruz!"),
        ("Ana B. C. Cruz", "Hi Ana C.!"),
        ("mary-jane lee", "Hi Mary-Jane!"),
        (None, "Hi !"),
    ],
)
def test_greeting(spark, name, greeting):
    assert one(spark, tx.greeting, name) == greeting


@pytest.mark.parametrize(
    "title,lines",
    [
        ("aaaaaaaaaa bbbbbbbbbb cccc long-sleeve", ["aaaaaaaaaa bbbbbbbbbb cccc long-", "sleeve"]),
        ("ab " + "x" * 40, ["ab " + "x" * 29, "x" * 11]),
        ("Mug//promo//x", ["Mug"]),
        ("  Mug  with lid  ", ["Mug  with lid"]),
        ("a" * 31 + "   b ", ["a" * 31, "b"]),
        ("x" * 30 + " T-Shirt", ["x" * 30, "T-Shirt"]),
        ("x" * 29 + " T-Shirt", ["x" * 29 + " T-", "Shirt"]),
        ("No 1234567890-1234567890-1234567890-123", ["No 1234567890-1234567890-1234567", "890-123"]),
        ("   ", []),
        (None, []),
    ],
)
def test_title_wrap(spark, title, lines):
    assert one(spark, tx.title_wrap, title) == lines


@pytest.mark.parametrize(
    "variation,sku,values",
    [
        ("Color:Red,Size: M", "S", ["Red", " M", "S"]),
        (",A:B:C,,D,E:F", "S", ["C", "D", "S"]),
        ("", "S", ["S"]),
        (None, None, [""]),
        ("Color:", "S", ["", "S"]),
        ("a", "X" * 40, ["a", "X" * 33]),
    ],
)
def test_variation_values(spark, variation, sku, values):
    df = spark.createDataFrame([(variation, sku)], "v string, s string")
    assert df.select(tx.variation_values("v", "s").alias("r")).first()["r"] == values


@pytest.mark.parametrize("qty,text", [(2.9, "2"), (0.5, "0"), (12.0, "12"), (-2.5, "-2"), (-0.5, "0"), (None, ""), (1e15 + 0.5, "1000000000000000")])
def test_qty_text(spark, qty, text):
    assert one(spark, tx.qty_text, qty, "double") == text


def test_print_date_label(spark):
    ts = dt.datetime(2021, 8, 5, 23, 30, tzinfo=dt.timezone.utc)
    assert one(spark, tx.print_date_label, ts, "timestamp") == "Print Date: Thursday, Aug 05 2021"


@pytest.mark.parametrize(
    "text,token", [("42AB_1-x", "42AB_1"), ("#123", None), ("2603ABC (COD)", "2603ABC"), ("Ñeléqui 9", "Ñeléqui"), (None, None), ("", None)]
)
def test_leading_order_token(spark, text, token):
    assert one(spark, tx.leading_order_token, text) == token


@pytest.mark.parametrize(
    "raw,kind",
    [("READY TO SHIP", "command"), (" PRINT \n", "command"), ("READY TO SHI", "order"), ("print", "partial"), ("", "empty"), (None, "empty"), ("\t", "empty"), ("rts&p", "partial")],
)
def test_scan_kind(spark, raw, kind):
    assert one(spark, lambda c: tx.scan_kind(tx.scan_text(c)), raw) == kind


def test_count_occurrences_is_non_overlapping(spark):
    df = spark.createDataFrame([("aaaa", "aa"), ("1234 123", "123"), ("x", "y")], "t string, k string")
    assert [r[0] for r in df.select(tx.count_occurrences(F.col("t"), F.col("k"))).collect()] == [2, 2, 0]


from hypothesis import given, settings
from hypothesis import strategies as st

PIECES = st.sampled_from(["a", "b", "é", "Z", "1", "-", " ", "  ", "x" * 12, "long-sleeve", "--", "_", "A1", "\t", "\n", "é-è", "a.b", "ß"])


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, max_size=30).map("".join), st.sampled_from([5, 10, 32]))
def test_wrapped_lines_keep_the_text_and_the_width(text, width):
    lines = tx.wrap_lines(text, width)
    assert "".join("".join(lines).split()) == "".join(text.split())
    assert all(0 < len(line) <= width and line == line.strip() for line in lines)


def test_greeting_fallback_for_one_word_names(spark):
    df = spark.createDataFrame([("Madonna",), ("juan d. cruz",)], "v string")
    got = [r[0] for r in df.select(tx.greeting(F.col("v"), fallback="there")).collect()]
    assert got == ["Hi there!", "Hi Juan!"]
