"""Queries over the stages of the batch pipeline: feeds, games, player-seasons, the name link and its audits.

Each function takes a session and the folder holding the landed tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectlens.functions.names import name_key, name_key_loose
from prospectlens.operators import linkage, selection
from prospectlens.operators.games import played_games as _played
from prospectlens.operators.games import split_played
from prospectlens.operators.rollup import season_stats as _season_stats
from prospectlens.plans.scored import scored_players, table_path
from prospectlens.schemas import LINKED_COLUMNS
from prospectlens.sources import feeds


def load_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score rows of seasons 2021-2025, sixteen rollup columns, declared schema; fails when empty."""
    return feeds.load_box_scores(spark, table_path(data_dir, "box_scores"))


def load_draft_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft picks of draft years 2021-2025, every field as text."""
    return feeds.load_draft_history(spark, table_path(data_dir, "draft_history"))


def played_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score rows of games actually played."""
    return _played(load_box_scores(spark, data_dir))


def typed_college_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """College picks with parsed numbers and the name key."""
    return linkage.typed_college_picks(load_draft_history(spark, data_dir))


def season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game means and shooting ratios per season, athlete, display name and team."""
    return scored_players(spark, data_dir).stats


def _all_names(spark: SparkSession, data_dir: str) -> DataFrame:
    box = feeds.read_table(spark, table_path(data_dir, "box_scores"), feeds.S.BOX_SCORES).select(
        F.col("athlete_display_name").alias("name")
    )
    draft = feeds.read_table(spark, table_path(data_dir, "draft_history"), feeds.S.DRAFT_HISTORY).select(
        F.col("PLAYER_NAME").alias("name")
    )
    return box.unionByName(draft).where(F.col("name").isNotNull()).distinct()


def name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join key of every distinct name in either feed."""
    return _all_names(spark, data_dir).select("name", name_key("name").alias("key"))


def name_keys_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier, looser key of every distinct name in either feed."""
    return _all_names(spark, data_dir).select("name", name_key_loose("name").alias("key"))


def link_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-seasons left-joined to college picks on the name key, with the drafted label."""
    return scored_players(spark, data_dir).linked


def match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked rows with a pick, college picks, and picks matched by any player-season."""
    b = scored_players(spark, data_dir)
    return linkage.match_audit(b.linked, b.picks, b.stats)


def ambiguous_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name keys shared by several athletes or several picks."""
    b = scored_players(spark, data_dir)
    return linkage.ambiguous_name_keys(b.stats, b.picks, b.linked)


def unmatched_college_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """College picks whose key matches no player-season."""
    b = scored_players(spark, data_dir)
    picks = linkage.typed_college_picks(load_draft_history(spark, data_dir), keep_player_name=True)
    return linkage.unmatched_college_picks(picks, b.stats)


def latest_season_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every linked row in its athlete's latest season: the unscored training table."""
    return scored_players(spark, data_dir).unscored


def dedupe_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One college pick per name key and draft year."""
    return selection.dedupe_picks(typed_college_picks(spark, data_dir))


def dedupe_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One linked row per athlete and season."""
    return selection.dedupe_player_seasons(scored_players(spark, data_dir).linked).select(*LINKED_COLUMNS)


def quarantine_unplayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score rows the rollup ignores, with the reason; played and rejected rows are written apart."""
    from prospectlens.sources.tables import write_quarantine

    rows = feeds.box_scores_all_columns(spark, table_path(data_dir, "box_scores"))
    played, rejected = split_played(rows)
    _, rejected_path = write_quarantine(played, rejected)
    return spark.read.parquet(rejected_path)


EARLIER_COLUMNS = (
    "athlete_id",
    "athlete_display_name",
    "team_display_name",
    "season",
    "games",
    "mpg",
    "ppg",
    "rpg",
    "apg",
    "spg",
    "bpg",
    "fg_pct",
    "three_pct",
    "ft_pct",
    "drafted",
    "overall_pick",
    "draft_season",
    "draft_team",
    "college",
)


def earlier_rules_players(games: DataFrame, draft: DataFrame) -> DataFrame:
    """The earlier design of the player table: strict means, loose key, one pick per key and year, then
    one row per athlete-season and each athlete's latest season. No model."""
    stats = _season_stats(_played(games), strict_means=True, zero_fill_ratios=False)
    stats = stats.withColumn("clean_name", name_key_loose("athlete_display_name"))
    picks = selection.dedupe_picks(linkage.typed_college_picks(draft, key=name_key_loose))
    linked = linkage.link_by_name(stats, picks)
    one_per_season = selection.dedupe_player_seasons(linked)
    return selection.latest_season(one_per_season).select(*EARLIER_COLUMNS)


def build_players_earlier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the earlier-design player table; returns it as written."""
    from prospectlens.session import run_folder

    table = earlier_rules_players(load_box_scores(spark, data_dir), load_draft_history(spark, data_dir))
    path = run_folder(spark, "earlier_rules") + "/players"
    table.write.parquet(path)
    return spark.read.parquet(path)


def upsert_box_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed box-score row into a new curated table keyed by game and athlete."""
    from prospectlens.operators.corrections import upsert
    from prospectlens.session import run_folder

    rows = feeds.read_table(spark, table_path(data_dir, "box_scores"), feeds.S.BOX_SCORES)
    path = upsert(None, rows, run_folder(spark, "curated_box_scores") + "/table")
    return spark.read.schema(feeds.S.BOX_SCORES).parquet(path)


def approx_distinct_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season of played games: sketch counts of distinct athletes and names (1% error), exact rows."""
    games = played_games(spark, data_dir)
    return games.groupBy("season").agg(
        F.approx_count_distinct("athlete_id", 0.01).alias("athletes"),
        F.approx_count_distinct("athlete_display_name", 0.01).alias("names"),
        F.count(F.lit(1)).alias("rows"),
    )
