"""Column functions on small hand-built rows: name keys, tiers, bands, caps, rounding and formatting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.functions import (
    capped_scale,
    decimal_text,
    name_key,
    name_key_loose,
    percent_text,
    percentile_band,
    rating_band,
    round_half_even,
    star_label,
    star_stars,
)
from prospectlens.sources.feeds import whole_number

NAME_CASES = [
    ("Sam Rivers Jr.", "sam rivers"),
    ("D'Arcy  O’Neil III", "darcy oneil"),
    ("Lee Park-Hale", "lee parkhale"),
    ("Junior Vale", "vale"),
    ("Max Stone Jr. ", "max stone jr"),
    ("Max Stone Jr. II", "max stone jr"),
    ("Ann Roe,Jr.", "ann roejr"),
    ("Levi", "levi"),
    ("Kai V", "kai"),
    ("Jr.", ""),
    ("José Peña", "josé peña"),
    ("Ca$h Dunk", "ca$h dunk"),
    ("Noëi", "noëi"),
    ("  Tab\tSpaced Name  ", "tab spaced name"),
    ("Ray Senior Smith", "ray smith"),
    (None, None),
]


def _one_col(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))


def test_name_key_cases(spark):
    df = _one_col(spark, [n for n, _ in NAME_CASES])
    got = dict((r["x"], r["k"]) for r in df.select("x", name_key("x").alias("k")).collect())
    for name, key in NAME_CASES:
        assert got[name] == key, name


def test_name_key_loose_cases(spark):
    cases = [("Sam Rivers Jr.", "sam rivers"), ("Ii Vale Iv", "vale"), ("Kai V", "kai v"), ("Junior Vale", "junior vale")]
    df = _one_col(spark, [n for n, _ in cases])
    got = dict((r["x"], r["k"]) for r in df.select("x", name_key_loose("x").alias("k")).collect())
    for name, key in cases:
        assert got[name] == key, name


def test_whole_number(spark):
    cases = [("12", 12), ("12.7", 12), (" 2025", 2025), ("", None), ("N/A", None), ("12.0", 12), ("-3.9", -3), (None, None), ("Infinity", None)]
    df = _one_col(spark, [c for c, _ in cases])
    got = [r["v"] for r in df.select(whole_number("x").alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_star_tiers_lower_bounds_inclusive(spark):
    values = [99.5, 99.49, 99.3, 85.0, 84.99, None]
    df = _one_col(spark, values, T.DoubleType())
    got = [r["s"] for r in df.select(star_stars("x").alias("s")).collect()]
    assert got == [5.0, 4.5, 4.5, 1.5, 1.0, None]
    labels = [r["l"] for r in df.select(star_label("x").alias("l")).collect()]
    assert labels[0] == "Elite / Lottery Lock" and labels[4] == "Unlikely" and labels[5] is None


def test_bands(spark):
    df = _one_col(spark, [5.0, 4.0, 3.5, 3.0, 2.5, None], T.DoubleType())
    assert [r["b"] for r in df.select(rating_band("x").alias("b")).collect()] == ["high", "high", "mid", "mid", "low", None]
    df = _one_col(spark, [90.0, 89.9, 70.0, 50.0, 49.9, None], T.DoubleType())
    got = [r["b"] for r in df.select(percentile_band("x").alias("b")).collect()]
    assert got == ["top", "high", "high", "mid", "low", None]


def test_capped_scale_keeps_null(spark):
    df = _one_col(spark, [15.0, 45.0, None, -3.0], T.DoubleType())
    got = [r["c"] for r in df.select(capped_scale("x", 30.0).alias("c")).collect()]
    assert got == [50.0, 100.0, None, -10.0]


def test_round_half_even_on_scaled_binary_value(spark):
    df = _one_col(spark, [12.25, 12.75, 0.15, float("inf"), None], T.DoubleType())
    got = [r["r"] for r in df.select(round_half_even("x", 1).alias("r")).collect()]
    assert got[:2] == [12.2, 12.8]
    assert got[3] == float("inf") and got[4] is None


def test_decimal_and_percent_text(spark):
    df = _one_col(spark, [15.0, 15.5, 12.35, 0.0, float("inf"), None, -0.04], T.DoubleType())
    got = [r["t"] for r in df.select(decimal_text(round_half_even("x", 2)).alias("t")).collect()]
    assert got == ["15", "15.5", "12.35", "0", "Inf", None, "-0.04"]
    df = _one_col(spark, [0.5, 0.4523, float("inf"), None], T.DoubleType())
    got = [r["t"] for r in df.select(percent_text("x").alias("t")).collect()]
    assert got == ["50%", "45.2%", "Inf%", "N/A"]


@pytest.mark.parametrize("text", [".*", "a+b", "(x)"])
def test_regex_like_text_is_literal(spark, text):
    df = _one_col(spark, [f"pre{text}post", "prepost"])
    got = df.where(F.lower("x").contains(text.lower())).count()
    assert got == 1
