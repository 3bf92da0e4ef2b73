import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelspark.functions import (month_label, month_start, month_year_label, parse_month_code,
                                  round_half_even, safe_ratio, split_period, strict_cast)


def test_split_period_accepts_padding_and_month_13(spark):
    df = spark.createDataFrame([("2023-9",), ("2023-09",), ("2019-13",), (None,), ("bad",)], "p string")
    got = [(r[0], r[1]) for r in df.select(split_period("p", 1), split_period("p", 2)).collect()]
    assert got == [(2023, 9), (2023, 9), (2019, 13), (None, None), (None, None)]


def test_parse_month_code(spark):
    df = spark.createDataFrame([("M07",), ("M12",), ("M13",)], "m string")
    assert [r[0] for r in df.select(parse_month_code("m")).collect()] == [7, 12, 13]


def test_safe_ratio_rounds_half_away_from_zero_and_guards_zero(spark):
    df = spark.createDataFrame([(Decimal("201"), Decimal("200")), (Decimal("10"), Decimal("0")),
                                (None, Decimal("3"))], "n decimal(18,4), d decimal(18,4)")
    got = [r[0] for r in df.select(safe_ratio("n", "d")).collect()]
    assert got == [Decimal("1.01"), None, None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(Decimal("12.25"),), (Decimal("12.35"),), (Decimal("-0.05"),)], "v decimal(10,4)")
    assert [float(r[0]) for r in df.select(round_half_even("v", 1)).collect()] == [12.2, 12.4, -0.0]


def test_labels_and_month_start(spark):
    df = spark.createDataFrame([(2020, 3)], "y int, m int")
    r = df.select(month_label("m"), month_year_label(month_start("y", "m")), month_start("y", "m")).first()
    assert tuple(r) == ("Mar", "Mar 2020", dt.date(2020, 3, 1))


def test_strict_cast_fails_on_text_that_is_not_a_number(spark):
    ok = spark.createDataFrame([("-3.4",), (None,)], "v string")
    assert [r[0] for r in ok.select(strict_cast(F.col("v"), "decimal(18,4)", "v")).collect()] == [Decimal("-3.4000"), None]
    bad = spark.createDataFrame([("Ip",)], "v string")
    with pytest.raises(Exception, match="not a number"):
        bad.select(strict_cast(F.col("v"), "decimal(18,4)", "v")).collect()
