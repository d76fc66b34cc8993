"""Backtest of the draft model: fitted on earlier seasons, evaluated on the next one, for several seasons at once.

Every Newton step takes the sums of all training sets in one scan: a row goes once to each set that it belongs to, with
that set's coefficients, and the sums are grouped by set. A set without an optimum drops out and leaves the others alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectlens.operators.cumulative import cumulative_counts
from prospectlens.operators.logistic import FitError, LogisticFit, logistic, newton_step, softplus, training_rows
from prospectlens.schemas import FEATURES


class Sums(NamedTuple):
    """What one scan finds out about a training set at its coefficients."""

    information: np.ndarray
    score: np.ndarray
    deviance: float
    n: int
    n_pos: int


class SetFit(NamedTuple):
    """The estimate of one training set; features that it does not use have coefficient 0."""

    beta: np.ndarray
    sums: Sums
    steps: int


def sums_by_set(rows: DataFrame, betas: Mapping, features: Sequence[str], label: str, before: str | None = None) -> dict:
    """The sums of every training set, by its name. With ``before``, a set holds the rows whose column of that name is
    less than the set's own name; otherwise each set holds all rows."""
    k = len(features) + 1
    sets = F.array(*[F.struct(F.lit(t).alias("name"), F.array(*map(F.lit, map(float, b))).alias("b")) for t, b in betas.items()])
    xs = [F.lit(1.0), *[F.col(f).cast("double") for f in features]]
    order = [F.col(before).alias("order")] if before else []
    frame = rows.select(*order, *[x.alias(f"x{i}") for i, x in enumerate(xs)], F.col(label).cast("double").alias("y"), F.explode(sets).alias("s"))
    eta = sum((F.col("s.b")[i] * F.col(f"x{i}") for i in range(1, k)), F.col("s.b")[0])
    frame = frame.where(F.col("order") < F.col("s.name")) if before else frame
    frame = frame.withColumn("eta", eta).withColumn("p", logistic(F.col("eta")))
    weight, pairs = F.col("p") * (1.0 - F.col("p")), [(i, j) for i in range(k) for j in range(i, k)]
    sums = [F.sum(weight * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"h{i}_{j}") for i, j in pairs]
    sums += [F.sum((F.col("y") - F.col("p")) * F.col(f"x{i}")).alias(f"g{i}") for i in range(k)]
    sums += [F.sum(2.0 * (softplus(F.col("eta")) - F.col("y") * F.col("eta"))).alias("deviance"), F.count("*").alias("n"), F.sum("y").alias("n_pos")]
    found = {}
    for row in frame.groupBy("s.name").agg(*sums).collect():
        h = np.zeros((k, k))
        for i, j in pairs:
            h[i, j] = h[j, i] = row[f"h{i}_{j}"]
        found[row["name"]] = Sums(h, np.array([row[f"g{i}"] for i in range(k)]), row["deviance"], row["n"], int(row["n_pos"]))
    return found


def fit_sets(
    rows: DataFrame,
    sets: Mapping[object, Sequence[str]],
    features: Sequence[str],
    label: str,
    before: str | None = None,
    max_iter: int = 25,
    tol: float = 1e-8,
) -> tuple[dict[object, SetFit], dict[object, int]]:
    """Fit one model per training set, each with the features that ``sets`` names for it, and count the sets' rows.

    Sets without a unique finite optimum get no model. ``rows`` is scanned once a step.
    """
    active = {name: np.zeros(len(features) + 1) for name in sets}
    last: dict[object, float] = {}
    fits, sizes = {}, dict.fromkeys(sets, 0)
    for turn in range(1, max_iter + 1):
        sums = sums_by_set(rows, active, features, label, before)
        for name in list(active):
            if name not in sums:  # no rows
                del active[name]
                continue
            found, used = sums[name], [0, *[features.index(f) + 1 for f in sets[name]]]
            sizes[name] = found.n
            try:
                if found.n_pos in (0, found.n):
                    raise FitError("only one class")
                h = found.information[np.ix_(used, used)]
                step, settled = newton_step(active[name][used], h, found.score[used], found.deviance, found.n, ("intercept", *sets[name]))
            except FitError:
                del active[name]
                continue
            active[name][used] = step
            if settled and name in last and abs(found.deviance - last[name]) / (abs(found.deviance) + 0.1) < tol:
                fits[name] = SetFit(active.pop(name), found, turn)
            last[name] = found.deviance
        if not active:
            break
    return fits, sizes


def fit_earlier_seasons(
    players: DataFrame, seasons: Sequence[int], features: Sequence[str] = FEATURES, label: str = "drafted"
) -> tuple[dict[int, LogisticFit], dict[int, int]]:
    """For each of ``seasons`` the model fitted on all rows of earlier seasons, and how many rows those are.

    Seasons whose training rows have no unique finite optimum get no model. ``players`` is scanned once a step.
    """
    found, sizes = fit_sets(training_rows(players, features, label), dict.fromkeys(seasons, features), features, label, "season")
    fits = {}
    for season, (beta, sums, steps) in found.items():
        errors = np.sqrt(np.diag(np.linalg.inv(sums.information)))
        fits[season] = LogisticFit(
            ("intercept", *features), tuple(map(float, beta)), tuple(map(float, errors)), steps, sums.deviance, sums.n, sums.n_pos
        )
    return fits, sizes


def score_by_season(fits: Mapping[int, LogisticFit]) -> Column:
    """The probability that the model of a row's own season gives it, or null without one."""
    score = F.lit(None).cast("double")
    for season, fit in fits.items():
        score = F.when(F.col("season") == season, fit.probability()).otherwise(score)
    return score


def backtest(players: DataFrame, seasons: Sequence[int], label: str = "drafted") -> DataFrame:
    """One row per season: sizes, and AUC and accuracy on it of the model fitted on all earlier seasons.

    Both are null where that model does not exist; the AUC also where the season has only one class.
    """
    fits, sizes = fit_earlier_seasons(players, seasons, label=label)
    tested = training_rows(players, label=label).where(F.col("season").isin(list(seasons)))
    tested = tested.select(F.col("season").alias("test_season"), (F.col(label) == 1).cast("long").alias("pos"), score_by_season(fits).alias("score"))
    hits = ((F.col("score") > 0.5) == (F.col("pos") == 1)).cast("double")
    counts = tested.groupBy("test_season").agg(F.count("*").alias("n_test"), F.sum("pos").alias("n_drafted"), F.avg(hits).alias("accuracy"))
    placed = cumulative_counts(tested.withColumn("neg", 1 - F.col("pos")), "score", weights=["pos", "neg"], groups=["test_season"])
    wins = F.sum(F.col("pos") * (F.col("neg_cum") - F.col("neg") / 2.0))
    pairs = F.max("pos_total").cast("double") * F.max("neg_total")
    areas = placed.groupBy("test_season").agg(F.when(pairs > 0, wins / pairs).alias("auc"))
    asked = players.sparkSession.createDataFrame([(t, sizes[t]) for t in seasons], "test_season int, n_train long")
    found = asked.join(counts, "test_season", "left").join(areas, "test_season", "left")
    zero = F.lit(0).cast("long")
    return found.select(
        "test_season", "n_train", F.coalesce("n_test", zero).alias("n_test"), F.coalesce("n_drafted", zero).alias("n_drafted"), "auc", "accuracy"
    )
