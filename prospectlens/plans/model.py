"""Queries over the draft model: the publishing job, the fit, its tests, scores and evaluation."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectlens.functions.numeric import decimal_text, round_half_even
from prospectlens.operators import evaluation, logistic, timeline
from prospectlens.operators.backtest import backtest
from prospectlens.operators.board_blocks import board_blocks
from prospectlens.operators.findings import findings
from prospectlens.operators.games import played_games
from prospectlens.operators.names_search import distinct_names as _distinct_names
from prospectlens.operators.names_search import sorted_names as _sorted_names
from prospectlens.operators.pages import page_index
from prospectlens.plans.scored import scored_players, table_path
from prospectlens.schemas import SEASONS
from prospectlens.sources.feeds import box_scores_all_columns
from prospectlens.sources.tables import Bundle, bundle_root, latest_run, load_bundle, publish_bundle


def _bundle_name(data_dir: str) -> str:
    # a URI names the same folder wherever the job is started
    path = data_dir if re.match(r"[A-Za-z][\w+.-]*:", data_dir) else os.path.abspath(data_dir)
    return os.path.basename(path.rstrip("/")) + "-" + hashlib.sha1(path.encode()).hexdigest()[:10]


def fit_draft_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and six coefficients with standard errors."""
    return logistic.coefficient_table(spark, scored_players(spark, data_dir).fit)


def _wald(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic.wald_table(spark, scored_players(spark, data_dir).fit)


def wald_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """z and two-sided p for each feature."""
    return logistic.wald_tests(_wald(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wald tests with labels, |coefficient|, odds ratios, significance stars and rank."""
    return logistic.feature_importance(_wald(spark, data_dir))


def significance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significance tier and -log10 p per feature."""
    return logistic.significance_report(_wald(spark, data_dir))


def feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features ranked by |coefficient|, -log10 p and odds ratio."""
    return logistic.feature_ranking(_wald(spark, data_dir))


def score_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest-season row with its draft probability."""
    return scored_players(spark, data_dir).players


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact in-sample AUC."""
    return evaluation.roc_auc(scored_players(spark, data_dir).training)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates at every distinct score."""
    return evaluation.roc_curve(scored_players(spark, data_dir).training)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC from quantile-binned scores, within 0.001 of the exact value."""
    return evaluation.approx_roc_auc(scored_players(spark, data_dir).training)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample accuracy at threshold 0.5."""
    return evaluation.accuracy(scored_players(spark, data_dir).training)


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the player table and the percentage labelled drafted."""
    players = scored_players(spark, data_dir).players
    return players.agg(
        F.count(F.lit(1)).alias("n_players"),
        round_half_even(F.avg(F.col("drafted").cast("double")) * 100.0, 2).alias("drafted_pct"),
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row headline: size, top three features, the leader's odds ratio, coefficient and p, the number
    of significant features, accuracy and AUC."""
    b = scored_players(spark, data_dir)
    imp = logistic.feature_importance(_wald(spark, data_dir))
    head = imp.agg(
        F.max(F.when(F.col("position") == 1, F.col("feature"))).alias("top1"),
        F.max(F.when(F.col("position") == 2, F.col("feature"))).alias("top2"),
        F.max(F.when(F.col("position") == 3, F.col("feature"))).alias("top3"),
        F.max(F.when(F.col("position") == 1, F.col("odds_ratio"))).alias("_or"),
        F.max(F.when(F.col("position") == 1, F.col("coefficient"))).alias("_coef"),
        F.max(F.when(F.col("position") == 1, F.col("p_value"))).alias("_p"),
        F.count_if(F.col("p_value") < 0.05).alias("n_significant"),
    )
    size = b.players.agg(F.count(F.lit(1)).alias("n_players"))
    acc = evaluation.accuracy(b.training).select("accuracy")
    auc = evaluation.roc_auc(b.training).select(F.col("auc").alias("_auc"))
    # Four one-row aggregates side by side.
    row = size.crossJoin(head).crossJoin(acc).crossJoin(auc)
    leader_p = F.when(F.col("_p") < 0.001, F.lit("< 0.001")).otherwise(decimal_text(round_half_even("_p", 4)))
    return row.select(
        "n_players",
        "top1",
        "top2",
        "top3",
        round_half_even("_or", 2).alias("leader_odds_ratio"),
        round_half_even("_coef", 3).alias("leader_coefficient"),
        leader_p.alias("leader_p"),
        F.col("n_significant").cast("long").alias("n_significant"),
        round_half_even(F.col("accuracy") * 100.0, 1).alias("accuracy_pct"),
        round_half_even("_auc", 3).alias("auc"),
    )


def publish(spark: SparkSession, data_dir: str) -> Bundle:
    """Build (or reuse) the scored table and publish players, model and metrics as one new run."""
    b = scored_players(spark, data_dir)
    wald = logistic.wald_table(spark, b.fit)
    tables = {
        "players": b.players,
        "coefficients": logistic.coefficient_table(spark, b.fit),
        "importance": logistic.feature_importance(wald),
        "auc": evaluation.roc_auc(b.training),
        "accuracy": evaluation.accuracy(b.training),
        "names": _sorted_names(_distinct_names(b.players)),
        "pages": page_index(b.players),
        "boards": board_blocks(b.players),
    }
    root = bundle_root(spark, _bundle_name(data_dir))
    run_id = publish_bundle(root, tables)
    return load_bundle(spark, root, run_id)


def build_scored_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job: build, fit, score and publish; returns the published player table."""
    return publish(spark, data_dir).players


def published(spark: SparkSession, data_dir: str) -> Bundle:
    """The tables of the newest published run, publishing a first one if there is none yet."""
    root = bundle_root(spark, _bundle_name(data_dir))
    run_id = latest_run(spark, root)
    return load_bundle(spark, root, run_id) if run_id else publish(spark, data_dir)


def load_published_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest published player table."""
    return published(spark, data_dir).players


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The findings page of the newest published run as text."""
    bundle = published(spark, data_dir)
    return findings(bundle.players, bundle.importance, bundle.accuracy, bundle.auc)


def backtest_draft_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model fitted on the seasons before each test season, evaluated on that season."""
    return backtest(scored_players(spark, data_dir).unscored, SEASONS[1:])


def probability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averages and draft probability of every player after each game day of a season."""
    fit = logistic.fit_from_coefficients(published(spark, data_dir).coefficients)
    games = box_scores_all_columns(spark, table_path(data_dir, "box_scores"))
    return timeline.probability_timeline(played_games(games), fit)
