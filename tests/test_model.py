"""The logistic fit: a closed-form case, agreement with MLlib, failure modes and laws of the scored table."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.operators import evaluation
from prospectlens.operators.logistic import FitError, fit_logistic, normal_two_sided_p, training_rows
from prospectlens.plans.scored import scored_players
from prospectlens.schemas import FEATURES

SCHEMA = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("drafted", T.IntegerType())])


def closed_form_rows(spark):
    # 2 of 10 positive at x = 0 and 6 of 10 at x = 1, so the fit has a closed form.
    rows = [(0.0, 1)] * 2 + [(0.0, 0)] * 8 + [(1.0, 1)] * 6 + [(1.0, 0)] * 4
    return spark.createDataFrame(rows, SCHEMA)


def test_closed_form_fit(spark):
    fit = fit_logistic(closed_form_rows(spark), features=["x"])
    assert fit.coefficients[0] == pytest.approx(math.log(0.25), abs=1e-9)
    assert fit.coefficients[1] == pytest.approx(math.log(6.0), abs=1e-9)
    assert fit.std_errors[1] == pytest.approx(math.sqrt(1 / 2 + 1 / 8 + 1 / 6 + 1 / 4), abs=1e-6)
    z = fit.coefficients[1] / fit.std_errors[1]
    assert normal_two_sided_p(z) == pytest.approx(0.0792, abs=1e-4)


def test_closed_form_scores_auc_accuracy(spark):
    df = closed_form_rows(spark)
    fit = fit_logistic(df, features=["x"])
    scored = df.withColumn("pred_prob", fit.probability())
    probs = sorted({round(r["pred_prob"], 9) for r in scored.collect()})
    assert probs == [0.2, 0.6]
    assert evaluation.roc_auc(scored).first()["auc"] == pytest.approx(68 / 96)
    assert evaluation.accuracy(scored).first()["accuracy"] == pytest.approx(0.7)


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0)], T.StructType([T.StructField("pred_prob", T.DoubleType()), T.StructField("drafted", T.IntegerType())]))
    assert evaluation.accuracy(df).first()["accuracy"] == pytest.approx(0.5)


def test_one_class_fails(spark):
    df = spark.createDataFrame([(float(i), 0) for i in range(10)], SCHEMA)
    with pytest.raises(FitError, match="one class"):
        fit_logistic(df, features=["x"])


def test_separation_fails(spark):
    df = spark.createDataFrame([(float(i), int(i >= 5)) for i in range(10)], SCHEMA)
    with pytest.raises(FitError):
        fit_logistic(df, features=["x"])


def test_extreme_row_does_not_stop_the_fit(spark):
    rows = [(float(i % 5), int((i * 7) % 11 < 2 + i % 5)) for i in range(4000)]
    fit = fit_logistic(spark.createDataFrame([*rows, (100.0, 1)], SCHEMA), features=["x"])
    usual = fit_logistic(spark.createDataFrame(rows, SCHEMA), features=["x"])
    assert fit.coefficients[1] == pytest.approx(usual.coefficients[1], rel=0.01)


def test_approximate_auc_of_tied_scores(spark):
    rows = [(0.5, int(i % 100 == 0)) for i in range(4000)] + [(0.5 + 1e-6 * i, 1) for i in range(1, 60)]
    scored = spark.createDataFrame(rows, "pred_prob double, drafted int")
    exact = evaluation.roc_auc(scored).first()["auc"]
    assert abs(evaluation.approx_roc_auc(scored).first()["auc"] - exact) <= 0.001


def test_collinear_features_fail(spark):
    rows = [(float(i % 7), float(2 * (i % 7)), int(i % 3 == 0)) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, drafted int")
    with pytest.raises(FitError, match="collinear"):
        fit_logistic(df, features=["a", "b"])


def test_tail_p_values_stay_positive():
    assert normal_two_sided_p(36.9) > 0
    assert normal_two_sided_p(8.0) == pytest.approx(1.2442e-15, rel=1e-3)


@pytest.fixture(scope="module")
def built(spark, sf001):
    return scored_players(spark, sf001)


def test_fit_matches_mllib(spark, built):
    train = training_rows(built.unscored)
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="drafted", maxIter=50, tol=1e-12, regParam=0.0)
    model = glr.fit(assembled.withColumn("drafted", F.col("drafted").cast("double")))
    assert model.intercept == pytest.approx(built.fit.coefficients[0], rel=1e-6, abs=1e-8)
    for got, want in zip(built.fit.coefficients[1:], model.coefficients):
        assert got == pytest.approx(want, rel=1e-6, abs=1e-8)
    errors = model.summary.coefficientStandardErrors
    for got, want in zip(built.fit.std_errors[1:], errors[:-1]):
        assert got == pytest.approx(want, rel=1e-5)
    assert built.fit.std_errors[0] == pytest.approx(errors[-1], rel=1e-5)


def test_mean_probability_equals_base_rate(built):
    row = built.training.agg(F.avg("pred_prob").alias("p"), F.avg(F.col("drafted").cast("double")).alias("y")).first()
    assert row["p"] == pytest.approx(row["y"], abs=1e-8)


def test_no_row_lost_and_null_features_score_null(built):
    assert built.players.count() == built.unscored.count()
    missing = built.players.where(F.col("rpg").isNull())
    assert missing.where(F.col("pred_prob").isNotNull()).count() == 0


def test_roc_curve_area_equals_auc(built):
    curve = evaluation.roc_curve(built.training).orderBy(F.desc("threshold")).collect()
    points = [(0.0, 0.0)] + [(r["fpr"], r["tpr"]) for r in curve]
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(points, points[1:]))
    auc = evaluation.roc_auc(built.training).first()["auc"]
    assert area == pytest.approx(auc, abs=1e-12)


def test_auc_against_pairs(built):
    rows = [(r["pred_prob"], r["drafted"]) for r in built.training.select("pred_prob", "drafted").collect()]
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = evaluation.roc_auc(built.training).first()
    assert auc["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    assert (auc["n_pos"], auc["n_neg"]) == (len(pos), len(neg))
    approx = evaluation.approx_roc_auc(built.training).first()["auc"]
    assert abs(approx - auc["auc"]) <= 0.001
