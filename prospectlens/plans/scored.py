"""The batch job that builds the scored player table, and a per-session handle that reuses it.

Plan: scan box scores (season filter and 16 columns pushed into the scan) -> keep played games -> roll up
to player-seasons (partial + final hash aggregate) -> name key per group -> left-join college picks on the
key -> keep each athlete's latest season -> checkpoint -> fit -> score as a projection.

The player-season table and the unscored player table are written once as Parquet tables in the shared
folder, so the fit's Newton steps and every later query read them (only the columns they use) instead of
re-running the rollup, and a lost executor costs a re-read, not a recomputation from the raw feed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectlens.operators.games import played_games
from prospectlens.operators.linkage import link_by_name, typed_college_picks
from prospectlens.operators.logistic import LogisticFit, fit_logistic, training_rows
from prospectlens.operators.rollup import season_stats
from prospectlens.operators.selection import latest_season
from prospectlens.schemas import PLAYER_COLUMNS
from prospectlens.session import materialize
from prospectlens.sources.feeds import load_box_scores, load_draft_history


class ScoredPlayers:
    """The stages of one build; each is computed when it is first asked for, with those that it needs."""

    def __init__(self, spark: SparkSession, box_scores_path: str, draft_history_path: str):
        self._spark, self._box_scores, self._draft_history = spark, box_scores_path, draft_history_path

    @cached_property
    def picks(self) -> DataFrame:
        return typed_college_picks(load_draft_history(self._spark, self._draft_history))

    @cached_property
    def stats(self) -> DataFrame:
        """Player-seasons; raises if the box-score feed is empty."""
        return materialize(season_stats(played_games(load_box_scores(self._spark, self._box_scores))), "season_stats")

    @cached_property
    def linked(self) -> DataFrame:
        return link_by_name(self.stats, self.picks)

    @cached_property
    def unscored(self) -> DataFrame:
        return materialize(latest_season(self.linked), "latest_season_players")

    @cached_property
    def fit(self) -> LogisticFit:
        return fit_logistic(self.unscored)

    @cached_property
    def players(self) -> DataFrame:
        return score(self.unscored, self.fit).select(*PLAYER_COLUMNS)

    @property
    def training(self) -> DataFrame:
        """Rows the model was fitted on, with their probability."""
        return training_rows(self.players)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def score(players: DataFrame, fit: LogisticFit) -> DataFrame:
    """Add ``pred_prob``: the model's probability, NULL when any feature is NULL; no row is lost."""
    return players.withColumn("pred_prob", fit.probability())


_BUILDS: dict[tuple, ScoredPlayers] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Number, size and latest change of the files under ``path``, as Spark lists them; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime").cast("double")).first())


def scored_players(spark: SparkSession, data_dir: str) -> ScoredPlayers:
    """The build for ``data_dir`` in this session, reused until its input files change."""
    paths = table_path(data_dir, "box_scores"), table_path(data_dir, "draft_history")
    key = (spark.sparkContext.applicationId, paths, *(_fingerprint(spark, path) for path in paths))
    if key not in _BUILDS:
        _BUILDS[key] = ScoredPlayers(spark, *paths)
    return _BUILDS[key]
