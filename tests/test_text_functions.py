from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricebook.functions import text as X


def _eval(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [tuple(r) for r in df.select(*fn(F.col("v"))).collect()]


def test_filename_date(spark):
    paths = ["20260601.xlsx", "19990101/price list 20260601.xlsx", "p_2026060112.xlsx",
             "202604_LTO.xlsx", "20261340.xlsx", "landing/PL_2019100801_rev2.xlsx", "a/20210229.xlsx"]
    got = _eval(spark, paths, lambda c: [X.filename_date(c)])
    assert [g[0] for g in got] == [date(2026, 6, 1), date(2026, 6, 1), date(2026, 6, 1), None, None,
                                    date(2019, 10, 8), None]


@pytest.mark.parametrize("value,group,category", [
    (None, "", ""), ("", "", ""), ("   ", "", ""),
    ("Wine", "Wine", ""), ("Wine - Red - Dry", "Wine", "Red - Dry"),
    ("Ready To Drink - Cider", "Ready To Drink", "Cider"), ("Wine-Red", "Wine-Red", ""),
    ("Wine - ", "Wine -", ""), (" - Red", "- Red", ""), ("\tWine  -  Red ", "Wine", "Red"),
    (" Beer - Lager", "Beer - Lager", ""), ("\x1cSpirits\x1f", "Spirits", ""),
])
def test_split_hierarchy(spark, value, group, category):
    got = _eval(spark, [value], lambda c: list(X.split_hierarchy(c)))
    assert got == [(group, category)]


def test_strip_matches_python_strip(spark):
    chars = [chr(i) for i in range(0x3100)]
    df = spark.createDataFrame([(c + "a" + c,) for c in chars], "v string")
    for r in df.select("v", X.strip_space(F.col("v")).alias("s")).collect():
        assert r.s == r.v.strip(), hex(ord(r.v[0]))


def test_parse_int(spark):
    cells = ["750", "750.0", "+3", "-12", "750.", "1e3", "750 mL", "", " ", "99999999999", "12x1", "750\n", None]
    got = _eval(spark, cells, lambda c: list(X.parse_int(c)))
    assert got == [(750, False), (750, False), (3, False), (-12, False), (None, True), (None, True),
                   (None, True), (None, True), (None, True), (None, True), (None, True), (None, True),
                   (None, False)]


def test_parse_money_rounds_half_away_from_zero(spark):
    cells = ["12.345675", "-12.345675", "12.345665", "0.1", "9999999.999994", "9999999.999995",
             "13,5%", "N/A", ".5", "5.", " 1", None]
    got = _eval(spark, cells, lambda c: list(X.parse_money(c)))
    assert got == [(Decimal("12.34568"), False), (Decimal("-12.34568"), False), (Decimal("12.34567"), False),
                   (Decimal("0.10000"), False), (Decimal("9999999.99999"), False), (None, True),
                   (None, True), (None, True), (None, True), (None, True), (None, True), (None, False)]


def test_parse_iso_date(spark):
    cells = ["2020-01-05", "2020-01-05 00:00:00", "2020-02-30", "2021-02-29", "2020-1-05", "TBD", "",
             "2020-01-05T00:00:00", None]
    got = _eval(spark, cells, lambda c: list(X.parse_iso_date(c)))
    assert got == [(date(2020, 1, 5), False), (date(2020, 1, 5), False), (None, True), (None, True),
                   (None, True), (None, True), (None, True), (None, True), (None, False)]


def test_parse_code_length(spark):
    got = _eval(spark, ["a" * 32, "a" * 33, None], lambda c: list(X.parse_code(c)))
    assert got == [("a" * 32, False), (None, True), (None, False)]
