"""Readers of landed files: number text, missing columns, several files, tables that cannot be read, exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens import schemas
from prospectlens.sources import feeds, tables
from prospectlens.streaming.changelog import read_log

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("name", T.StringType())])


def test_whole_number_takes_decimal_text_only(spark):
    texts = ["12", " 12.7 ", "-3.", ".5", "1e2", "12d", "0x1p3", "", "N/A", "NaN", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(feeds.whole_number("t").alias("n")).collect()
    assert [r.n for r in rows] == [12, 12, -3, 0, 100, None, None, None, None, None, None]


def test_column_that_one_file_lacks_is_null_and_one_that_all_lack_is_an_error(spark, tmp_path):
    whole, part = str(tmp_path / "whole"), str(tmp_path / "part")
    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(whole)
    spark.createDataFrame([(2,)], "k long").write.parquet(part)
    rows = feeds.read_table(spark, [part, whole], SCHEMA).orderBy("k").collect()
    assert [tuple(r) for r in rows] == [(1, "a"), (2, None)]
    with pytest.raises(feeds.MissingColumnError, match="name"):
        feeds.read_table(spark, part, SCHEMA)


def test_feed_without_minutes_is_an_error(spark, sf0001, tmp_path):
    path = str(tmp_path / "renamed")
    spark.read.parquet(f"{sf0001}/box_scores.parquet").withColumnRenamed("minutes", "mins").write.parquet(path)
    with pytest.raises(feeds.MissingColumnError, match="minutes"):
        feeds.load_box_scores(spark, path, schemas.SEASONS)


def test_missing_log_is_empty_and_unreadable_log_is_an_error(spark, tmp_path):
    assert read_log(spark, str(tmp_path / "none"), SCHEMA).count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not a Parquet file, made up for this test")
    with pytest.raises(Exception, match="."):
        read_log(spark, str(broken), SCHEMA).count()


def test_export_keeps_a_line_break_in_a_name(spark, tmp_path):
    path = tables.export_csv(spark.createDataFrame([(1, "a\nb"), (2, "c")], SCHEMA), str(tmp_path), dt.date(2025, 1, 1))
    rows = tables.read_csv_export(spark, path, SCHEMA).orderBy(F.col("k")).collect()
    assert [tuple(r) for r in rows] == [(1, "a\nb"), (2, "c")]
