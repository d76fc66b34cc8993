"""Which features does the model need? Every combination is fitted, and all are ranked by Akaike's criterion."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.operators.backtest import fit_sets, sums_by_set
from prospectlens.operators.logistic import training_rows
from prospectlens.schemas import FEATURES


def rank_feature_subsets(players: DataFrame, features: Sequence[str] = FEATURES, label: str = "drafted") -> DataFrame:
    """One row per non-empty subset of ``features`` with its log-likelihood, AIC and position.

    All models are fitted on the same rows, those with every feature, and take their sums in one scan a step. A subset
    without a unique finite optimum has no figures and no position.
    """
    subsets = {",".join(used): used for n in range(1, len(features) + 1) for used in combinations(features, n)}
    rows = training_rows(players, features, label)
    betas, _ = fit_sets(rows, subsets, features, label)
    # the deviance of the last step belongs to the estimate before it
    final = sums_by_set(rows, {name: found.beta for name, found in betas.items()}, features, label) if betas else {}
    table = [(name, len(used), -final[name].deviance / 2 if name in final else None) for name, used in subsets.items()]
    found = players.sparkSession.createDataFrame(table, "features string, n_features int, log_likelihood double")
    found = found.withColumn("aic", 2.0 * (F.col("n_features") + 1) - 2.0 * F.col("log_likelihood"))
    # at most one row per subset of the features
    place = F.row_number().over(Window.orderBy(F.col("aic").asc_nulls_last(), "features"))
    return found.withColumn("position", F.when(F.col("aic").isNotNull(), place))
