"""Queries that review the draft model and the data behind it: cleaner input, surer links, earlier seasons' models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectlens.operators import draft_links, feature_subsets, progress, restatement, track_record
from prospectlens.operators.corrections import MERGE_KEYS, merge_latest
from prospectlens.operators.games import played_games
from prospectlens.operators.linkage import typed_college_picks
from prospectlens.operators.logistic import LogisticFit, fit_from_coefficients
from prospectlens.operators.rollup import season_stats
from prospectlens.plans.model import published
from prospectlens.plans.scored import scored_players, table_path
from prospectlens.schemas import BOX_SCORES, FEATURE_SOURCE, ROLLUP_COLUMNS, SEASONS
from prospectlens.sources import feeds


def _fit(spark: SparkSession, data_dir: str) -> LogisticFit:
    return fit_from_coefficients(published(spark, data_dir).coefficients)


def _corrected_games(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("team_id", *ROLLUP_COLUMNS)) -> DataFrame:
    """Played games of the covered seasons, each player-game in its latest delivery only.

    ``columns`` are those that the caller reads. The others only tell whether two rows are repeats, so they travel as one
    hash.
    """
    landed = feeds.read_table(spark, table_path(data_dir, "box_scores"), BOX_SCORES)
    used = list(dict.fromkeys([*MERGE_KEYS, "ingested_at", "season", "minutes", "points", *columns]))
    others = [F.col(c) for c in landed.columns if c not in used]
    # the hash skips nulls, so it also gets where they are
    narrow = landed.select(*used, F.xxhash64(*others, *[c.isNull() for c in others]).alias("others"))
    return played_games(merge_latest(None, narrow).where(F.col("season").isin(list(SEASONS))))


def resolve_draft_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one athlete behind every college pick, by name, school and year."""
    landed = feeds.load_draft_history(spark, table_path(data_dir, "draft_history"))
    return draft_links.resolve_draft_links(typed_college_picks(landed, also=["PERSON_ID"]), scored_players(spark, data_dir).stats)


def restate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-seasons that lose games once repeated and superseded box scores no longer count."""
    restated = season_stats(_corrected_games(spark, data_dir))
    return restatement.restated_players(scored_players(spark, data_dir).stats, restated, _fit(spark, data_dir))


def recheck_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published odds ratios beside those from corrected games and resolved picks."""
    # athletes are told apart by id alone and only their averages count, so neither names nor shots need to be shuffled
    seasons = progress.athlete_seasons(_corrected_games(spark, data_dir, ["team_id", *FEATURE_SOURCE.values()]))
    return restatement.recheck_findings(published(spark, data_dir).importance, seasons, resolve_draft_links(spark, data_dir))


def season_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returning player's season beside the one before."""
    games = feeds.box_scores_all_columns(spark, table_path(data_dir, "box_scores"))
    return progress.season_progress(progress.athlete_seasons(played_games(games)), _fit(spark, data_dir))


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All combinations of the model's features, ranked by AIC."""
    return feature_subsets.rank_feature_subsets(scored_players(spark, data_dir).unscored)


def mock_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixty players of each season whom a model of earlier seasons rates most likely to be picked."""
    return track_record.mock_draft(track_record.rated_by_earlier_seasons(scored_players(spark, data_dir).unscored, SEASONS[1:]))


def rating_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of the players of each star tier, as rated by a model of earlier seasons."""
    rated = track_record.rated_by_earlier_seasons(scored_players(spark, data_dir).unscored, SEASONS[1:])
    return track_record.rating_track_record(rated, SEASONS[1:])
