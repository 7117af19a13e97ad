"""Property checks of the code and text expressions against plain Python versions of the rules."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from arflow.functions import codes
from arflow.functions.text import amount_text

CODES = st.lists(st.text(alphabet="CJNLOAS0123456789 ", max_size=14), min_size=1, max_size=40)
AMOUNTS = st.lists(
    st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                allow_nan=False, allow_infinity=False),
    min_size=1, max_size=40,
)


def python_customer_id(code: str) -> str:
    if code.startswith("CJN"):
        return code
    if code[9:12] == "000":
        return code[3:9]
    return code[3:12]


def python_parent_id(code: str) -> str | None:
    if code.startswith("CJN") or code[9:12] == "000":
        return None
    return code[3:9]


def python_amount(value: Decimal, leading_zero: bool) -> str:
    text = f"{value:.2f}".rstrip("0").rstrip(".")
    if text in ("-0", ""):
        text = "0"
    if not leading_zero:
        text = text.replace("-0.", "-.") if text.startswith("-0.") else (text[1:] if text.startswith("0.") else text)
    return text


@settings(max_examples=15, deadline=None)
@given(CODES)
def test_customer_ids_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "code string")
    got = df.select("code", codes.customer_id("code").alias("c"), codes.parent_id("code").alias("p")).collect()
    for r in got:
        assert (r.c, r.p) == (python_customer_id(r.code), python_parent_id(r.code)), r.code


@settings(max_examples=15, deadline=None)
@given(AMOUNTS)
def test_amount_text_follows_the_masks(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(20,2)")
    rows = df.select("v", amount_text("v").alias("a"), amount_text("v", leading_zero=False).alias("b")).collect()
    for r in rows:
        assert r.a == python_amount(r.v, True) and r.b == python_amount(r.v, False), r.v
        assert Decimal(r.a) == r.v
