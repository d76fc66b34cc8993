"""Unpenalised logistic regression with Wald tests, fitted by Newton-Raphson on Spark.

Each Newton step is one aggregation over the training rows: every task sums its rows' share of the
information matrix X'WX, the score X'(y - p) and the deviance, and only those (k+1)(k+2)/2 + k + 3 numbers
reach the driver, where a (k+1) x (k+1) system is solved. The cost per step is one scan of the label and the
features, whatever their number.

Failure modes are reported instead of returning meaningless numbers: one class, collinear features,
separated classes (fitted probabilities numerically 0 or 1), and no convergence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.functions.ratings import feature_label
from prospectlens.schemas import FEATURES

# Largest part of the largest coefficient by which the last step may change any: for separated classes, steps never
# fall below a few hundredths of it.
STEP_RATIO = 1e-6
# Deviance per row below which the model fits all labels perfectly, so the classes are separated.
SEPARATED_DEVIANCE = 1e-9
# Eigenvalue ratio of the scaled information matrix below which features count as collinear.
COLLINEAR_RATIO = 1e-12


class FitError(RuntimeError):
    """The maximum-likelihood estimate does not exist or could not be found."""


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model: terms (intercept first), estimates, standard errors and fit diagnostics."""

    terms: tuple[str, ...]
    coefficients: tuple[float, ...]
    std_errors: tuple[float, ...]
    iterations: int
    deviance: float
    n_rows: int
    n_pos: int

    @property
    def features(self) -> tuple[str, ...]:
        return self.terms[1:]

    def linear_predictor(self, columns: dict[str, Column] | None = None) -> Column:
        """intercept + sum of coefficient x feature, reading each feature from ``columns`` or by name."""
        columns = columns or {}
        eta = F.lit(self.coefficients[0])
        for name, b in zip(self.features, self.coefficients[1:]):
            eta = eta + F.lit(b) * columns.get(name, F.col(name)).cast("double")
        return eta

    def probability(self, columns: dict[str, Column] | None = None) -> Column:
        """1 / (1 + e^-eta), evaluated as written (e^-eta overflows to infinity, giving 0); NULL as soon as
        any feature is NULL."""
        return 1.0 / (1.0 + F.exp(-self.linear_predictor(columns)))


def logistic(eta: Column) -> Column:
    """The logistic function, evaluated without overflow for large |eta|."""
    e = F.exp(-F.abs(eta))
    return F.when(eta >= 0, 1.0 / (1.0 + e)).otherwise(e / (1.0 + e))


def softplus(eta: Column) -> Column:
    """log(1 + e^eta) without overflow."""
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def training_rows(players: DataFrame, features: Sequence[str] = FEATURES, label: str = "drafted") -> DataFrame:
    """Rows with a label and every feature present; each weighs 1, repeats included."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return players.where(cond)


def _newton_terms(train: DataFrame, beta: np.ndarray, features: Sequence[str], label: str):
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    eta = F.lit(float(beta[0]))
    for b, x in zip(beta[1:], xs[1:]):
        eta = eta + F.lit(float(b)) * x
    frame = train.select(
        *[x.alias(f"x{i}") for i, x in enumerate(xs)], F.col(label).cast("double").alias("y"), eta.alias("eta")
    ).select("*", logistic(F.col("eta")).alias("p"))
    k = len(xs)
    w = F.col("p") * (1.0 - F.col("p"))
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(w * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"h{i}_{j}"))
    for i in range(k):
        aggs.append(F.sum((F.col("y") - F.col("p")) * F.col(f"x{i}")).alias(f"g{i}"))
    aggs.append(F.sum(2.0 * (softplus(F.col("eta")) - F.col("y") * F.col("eta"))).alias("dev"))
    row = frame.agg(*aggs).collect()[0]
    h = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            h[i, j] = h[j, i] = row[f"h{i}_{j}"]
    g = np.array([row[f"g{i}"] for i in range(k)])
    return h, g, float(row["dev"])


def _least_squares_start(train: DataFrame, features: Sequence[str], label: str) -> tuple[np.ndarray, int, int]:
    """The first iteratively reweighted least-squares step from fitted means (y + 1/2) / 2, with the row
    and positive counts.

    Those means give every row the same weight 3/16 and a working response of +-(ln 3 + 4/3), so the
    step is an ordinary least-squares fit of that response: one aggregation of X'X and X'z.
    """
    z = math.log(3.0) + 4.0 / 3.0
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    frame = train.select(
        *[x.alias(f"x{i}") for i, x in enumerate(xs)],
        F.when(F.col(label) == 1, z).otherwise(-z).alias("z"),
        F.col(label).cast("long").alias("y"),
    )
    k = len(xs)
    aggs = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(F.col(f"x{i}") * F.col("z")).alias(f"g{i}") for i in range(k)]
    aggs += [F.count(F.lit(1)).alias("n"), F.sum("y").alias("n_pos")]
    row = frame.agg(*aggs).collect()[0]
    n, n_pos = int(row["n"]), int(row["n_pos"] or 0)
    if n == 0:
        raise FitError("no training rows: every row lacks a label or a feature")
    if n_pos == 0 or n_pos == n:
        raise FitError(f"only one class among {n} training rows: the model cannot be fitted")
    h = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            h[i, j] = h[j, i] = row[f"h{i}_{j}"]
    _check_rank(h, ("intercept", *features))
    return np.linalg.solve(h, np.array([row[f"g{i}"] for i in range(k)])), n, n_pos


def _check_rank(h: np.ndarray, terms: Sequence[str]) -> None:
    d = np.sqrt(np.clip(np.diag(h), 0.0, None))
    if np.any(d == 0):
        raise FitError(f"the information matrix is singular: {terms[int(np.argmin(d))]} carries no information")
    eig = np.linalg.eigvalsh(h / np.outer(d, d))
    if eig[0] <= COLLINEAR_RATIO * eig[-1]:
        raise FitError("the features are collinear: the information matrix is singular")


def fit_logistic(
    players: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = "drafted",
    max_iter: int = 25,
    tol: float = 1e-8,
) -> LogisticFit:
    """Fit P(label = 1) = 1 / (1 + e^-(b0 + sum b_j x_j)) by maximum likelihood on complete rows.

    ``players`` is scanned once a step, so it should be a stored table; only its label and features are read.
    Converged when the relative change in deviance falls below ``tol`` and the Newton step is negligible, which it
    never becomes for separated classes; an extreme row does not disturb that. Standard errors are the square
    roots of the diagonal of the inverse information matrix at the estimate.
    """
    terms = ("intercept", *features)
    train = training_rows(players, features, label).select(*features, label)
    beta, n, n_pos = _least_squares_start(train, features, label)
    dev_prev = None
    for it in range(1, max_iter + 1):
        h, g, dev = _newton_terms(train, beta, features, label)
        beta, settled = newton_step(beta, h, g, dev, n, terms)
        if settled and dev_prev is not None and abs(dev - dev_prev) / (abs(dev) + 0.1) < tol:
            # The step taken after convergence leaves an error of the order of the previous step squared,
            # so the estimate is exact to rounding; the information matrix is taken at that estimate.
            h, g, dev = _newton_terms(train, beta, features, label)
            _check_rank(h, terms)
            se = np.sqrt(np.diag(np.linalg.inv(h)))
            return LogisticFit(terms, tuple(map(float, beta)), tuple(map(float, se)), it, dev, n, n_pos)
        dev_prev = dev
    raise FitError(f"no convergence within {max_iter} iterations: the classes may be separated")


def newton_step(
    beta: np.ndarray, h: np.ndarray, g: np.ndarray, deviance: float, n: int, terms: Sequence[str]
) -> tuple[np.ndarray, bool]:
    """The next estimate, and whether it hardly differs from ``beta``; raises where no estimate can exist."""
    if deviance < SEPARATED_DEVIANCE * n:
        raise FitError("the classes are separated: the maximum-likelihood estimate does not exist")
    _check_rank(h, terms)
    step = np.linalg.solve(h, g)
    if not np.all(np.isfinite(step)):
        raise FitError("the Newton step diverged: the classes are separated")
    beta = beta + step
    return beta, bool(np.max(np.abs(step)) <= STEP_RATIO * max(1.0, float(np.max(np.abs(beta)))))


def normal_two_sided_p(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z, accurate in relative terms far into the tail."""
    a = abs(z)
    if a < 37.0:
        return math.erfc(a / math.sqrt(2.0))
    return math.exp(log_normal_two_sided_p(z))


def log_normal_two_sided_p(z: float) -> float:
    """Natural log of the two-sided normal tail; an asymptotic series beyond |z| = 37."""
    a = abs(z)
    if a < 37.0:
        return math.log(math.erfc(a / math.sqrt(2.0)))
    series = 1.0 - 1.0 / a**2 + 3.0 / a**4 - 15.0 / a**6 + 105.0 / a**8
    return math.log(2.0) - a * a / 2.0 - 0.5 * math.log(2.0 * math.pi) - math.log(a) + math.log(series)


WALD_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("z_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("neg_log10_p", T.DoubleType()),
        T.StructField("feature_index", T.IntegerType()),
    ]
)

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
    ]
)


def coefficient_table(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    """Seven rows: the intercept, then each feature, with estimate and standard error."""
    rows = list(zip(fit.terms, fit.coefficients, fit.std_errors))
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def fit_from_coefficients(coefficients: DataFrame) -> LogisticFit:
    """Rebuild a model from a published coefficient table (intercept first, then features in order)."""
    rows = {r["term"]: r for r in coefficients.collect()}
    features = [t for t in FEATURES if t in rows] + sorted(t for t in rows if t not in FEATURES and t != "intercept")
    terms = ("intercept", *features)
    return LogisticFit(
        terms,
        tuple(float(rows[t]["coefficient"]) for t in terms),
        tuple(float(rows[t]["std_error"]) for t in terms),
        0,
        float("nan"),
        0,
        0,
    )


def wald_table(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    """One row per feature (intercept left out): z = estimate / error and its two-sided normal p."""
    rows = []
    for idx, (name, b, se) in enumerate(zip(fit.terms[1:], fit.coefficients[1:], fit.std_errors[1:]), start=1):
        z = b / se
        rows.append((name, b, se, z, normal_two_sided_p(z), -log_normal_two_sided_p(z) / math.log(10.0), idx))
    return spark.createDataFrame(rows, WALD_SCHEMA)


def wald_tests(wald: DataFrame) -> DataFrame:
    return wald.select("feature", "coefficient", "std_error", "z_value", "p_value")


def significance_code(p: Column) -> Column:
    return F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").otherwise("ns")


def significance_label(p: Column) -> Column:
    return (
        F.when(p < 0.001, "Highly Significant (p < 0.001)")
        .when(p < 0.01, "Very Significant (p < 0.01)")
        .when(p < 0.05, "Significant (p < 0.05)")
        .otherwise("Not Significant")
    )


def ranked(df: DataFrame, by: str, out: str = "position") -> DataFrame:
    """Position 1..n by ``by`` descending, ties in feature order; for the six-row model tables only."""
    from pyspark.sql import Window

    w = Window.orderBy(F.col(by).desc_nulls_last(), F.col("feature_index"))
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def feature_importance(wald: DataFrame) -> DataFrame:
    """Wald tests plus label, |coefficient|, odds ratio, whether it raises the odds, stars and rank."""
    df = wald.select(
        "feature",
        "coefficient",
        "std_error",
        "z_value",
        "p_value",
        feature_label("feature").alias("feature_label"),
        F.abs("coefficient").alias("abs_coefficient"),
        F.exp("coefficient").alias("odds_ratio"),
        "feature_index",
    )
    df = df.withColumn("raises_odds", F.col("odds_ratio") > 1).withColumn(
        "significance", significance_code(F.col("p_value"))
    )
    return ranked(df, "abs_coefficient").drop("feature_index")


def significance_report(wald: DataFrame) -> DataFrame:
    """Code, label and -log10 p of each feature's Wald test."""
    p = F.col("p_value")
    return wald.select("feature", "p_value", significance_code(p).alias("code"), significance_label(p).alias("label"), "neg_log10_p")


def feature_ranking(wald: DataFrame) -> DataFrame:
    """The six features ranked by |coefficient|, by -log10 p and by odds ratio."""
    base = wald.select(
        "feature",
        "feature_index",
        F.abs("coefficient").alias("abs_coefficient"),
        "neg_log10_p",
        F.exp("coefficient").alias("odds_ratio"),
    )
    parts = []
    for by in ("abs_coefficient", "neg_log10_p", "odds_ratio"):
        parts.append(
            ranked(base.select("feature", "feature_index", F.col(by).alias("value")), "value").select(
                F.lit(by).alias("order_by"), "position", "feature", "value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
