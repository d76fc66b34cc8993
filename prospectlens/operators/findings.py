"""The findings page: what the draft model says, in sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectlens.functions.numeric import decimal_text, exponent_text, percent_text, round_half_even, thousands_text
from prospectlens.operators.logistic import significance_label
from prospectlens.schemas import FEATURES


def findings(players: DataFrame, importance: DataFrame, accuracy: DataFrame, auc: DataFrame) -> DataFrame:
    """``item`` and ``text``: seven headline findings, then a line for each feature.

    ``importance`` is the feature importance table; ``accuracy`` and ``auc`` have a row each.
    """
    share = F.avg((F.col("drafted") == 1).cast("double"))
    headline = players.agg(thousands_text(F.count("*")).alias("players"), percent_text(share, 2).alias("draft_rate"))
    scores = accuracy.select(percent_text("accuracy", 1).alias("accuracy")).crossJoin(
        auc.select(decimal_text(round_half_even("auc", 3)).alias("auc"))
    )
    leads = F.col("position") == 1
    raises = F.concat(
        F.lit("Each +1 "), F.upper("feature"), F.lit(" = "), decimal_text(round_half_even("odds_ratio", 2)), F.lit("x draft odds")
    )
    significant = F.concat(
        F.count_if(F.col("p_value") < 0.05).cast("string"), F.lit(" of "), F.count("*").cast("string"), F.lit(" metrics statistically significant")
    )
    line = F.concat(
        F.lit("Coefficient: "), decimal_text(round_half_even("coefficient", 4)),
        F.lit("; Odds Ratio: "), decimal_text(round_half_even("odds_ratio", 3)),
        F.lit("; P-value: "), exponent_text("p_value"),
        F.lit("; Status: "), significance_label(F.col("p_value")),
    )
    model = importance.agg(
        F.max(F.when(leads, F.col("feature_label"))).alias("most_important"),
        significant.alias("significant"),
        F.max(F.when(leads, raises)).alias("leader_odds"),
        *[F.max(F.when(F.col("feature") == f, line)).alias(f) for f in FEATURES],
    )
    # each side has one row
    page = headline.crossJoin(scores).crossJoin(model)
    items = ["players", "accuracy", "auc", "draft_rate", "most_important", "significant", "leader_odds", *FEATURES]
    return page.unpivot([], items, "item", "text")
