"""Column functions on small hand-made values, odd values included (all made up for the tests)."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridmargin.functions.columns import (
    band_index,
    coerce_number,
    coerce_timestamp,
    decimal_comma_number,
    margin_ratio,
    null_as_zero,
    require_columns,
    safe_divide,
    trim_zone,
    zone_from_name,
    zone_list,
)


def values(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_safe_divide_signs_and_nan(spark):
    got = values(spark, safe_divide("a", "b"),
                 [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (1.0, 2.0), (None, 1.0), (float("nan"), 1.0),
                  (1.0, float("nan")), (float("nan"), 0.0)],
                 "a double, b double")
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] == 0.5
    assert got[4:] == [None, None, None, None]


def test_margin_ratio_missing_operands(spark):
    got = values(spark, margin_ratio(), [(40.0, 10.0, 100.0), (None, 10.0, 100.0),
                                         (40.0, float("nan"), 100.0), (50.0, 0.0, 0.0)],
                 "ram double, aac double, fmax double")
    assert got == [0.5, None, None, math.inf]


def test_numbers_need_plain_decimal_text(spark):
    texts = ["1.5", " 2 ", "1d", "1e5", "-3.25", "+4", "", "n/e", "-", "NaN", "1.", "\t7 "]
    got = values(spark, coerce_number("t"), [(t,) for t in texts], "t string")
    assert got == [1.5, 2.0, None, None, -3.25, 4.0, None, None, None, None, None, 7.0]


def test_decimal_comma(spark):
    got = values(spark, decimal_comma_number("t"), [("50,5",), ("1.520,00",), ("1520,00",), (None,)],
                 "t string")
    assert got == [50.5, None, 1520.0, None]


def test_timestamps_in_every_layout(spark):
    texts = ["2025-01-01 01:00:00", "2025-01-01 01:00:00.125", "2025-01-01T01:00:00Z",
             "2025-01-01T03:00:00+02:00", "2025-01-01T01:00Z", "2025-01-01T01:00",
             " 2025-01-01 01:00:00 ", "01/01/2025 01:00", "garbage", None]
    got = values(spark, coerce_timestamp("t"), [(t,) for t in texts], "t string")
    one = datetime(2025, 1, 1, 1)
    assert got[0] == one and got[2] == one and got[3] == one and got[4] == one
    assert got[5] == one and got[6] == one
    assert got[1] == datetime(2025, 1, 1, 1, 0, 0, 125000)
    assert got[7:] == [None, None, None]


def test_zone_trim_unicode_space(spark):
    texts = [" DK1", "DK1\t", " DK2 ", "dk1", "   ", None, "D K1"]
    got = values(spark, trim_zone("z"), [(t,) for t in texts], "z string")
    assert got == ["DK1", "DK1", "DK2", "dk1", None, None, "D K1"]


def test_zone_from_name_whole_words(spark):
    names = ["X DK1", "DK1_GB_EXP", "A DK2-DK1 B", "Ulvdal DK1Ø", "X_Y_DK1", "DK2", "(DK1)", None]
    got = values(spark, zone_from_name("n"), [(n,) for n in names], "n string")
    assert got == ["DK1", None, "DK2", None, None, "DK2", "DK1", None]


def test_band_edges_are_left_closed(spark):
    got = values(spark, band_index("r"), [(x,) for x in (-1.0, 0.2, 0.4999, 0.5, 0.7, 5.0,
                                                        math.inf, None)], "r double")
    assert got == [0, 1, 1, 2, 3, 3, None, None]


def test_null_as_zero_and_zone_lists(spark):
    assert values(spark, null_as_zero("x"), [(None,), (float("nan"),), (2.0,)], "x double") == [0.0, 0.0, 2.0]
    assert zone_list(" DK1, DK2 ,,") == ["DK1", "DK2"]
    assert zone_list(None) is None


def test_required_columns_are_named(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(KeyError, match="'b', 'c'"):
        require_columns(df, ["a", "b", "c"])
    assert df.select(F.lit(1)).count() == 1
