"""Queries that serve the scored player table: ratings, distributions, what-if curves, comparisons,
names and the data explorer. Each answers for every player or request at once.

They read the tables of the newest published run, so none of them rolls up or fits anything once a build was
published, and a changed feed or model shows after the next publication.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectlens.operators import board_blocks, cards, compare, distribution, evaluation, explorer, names_search, scenarios, similar
from prospectlens.functions.numeric import round_half_even
from prospectlens.operators.cumulative import percentile_of_probes
from prospectlens.operators.logistic import LogisticFit, fit_from_coefficients
from prospectlens.operators.pages import look_up_pages
from prospectlens.operators.selection import first_of_names
from prospectlens.operators.selection import first_per_name as _first_per_name
from prospectlens.plans.model import published
from prospectlens.plans.scored import table_path
from prospectlens.schemas import FEATURES, IDENTITY, PLAYER_COLUMNS
from prospectlens.session import materialize, run_folder
from prospectlens.sources import feeds
from prospectlens.sources.tables import export_csv, export_each, read_csv_export, read_each_export


def _players(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(spark, data_dir).players


def _model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, LogisticFit]:
    """Published players and the model that rated them."""
    bundle = published(spark, data_dir)
    return bundle.players, fit_from_coefficients(bundle.coefficients)


def _scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.load_scenarios(spark, table_path(data_dir, "scenarios"))


# Ratings of real players.


def probability_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's probability percentile among all scored rows."""
    return cards.probability_percentiles(_players(spark, data_dir))


def approx_probability_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability percentile from a quantile sketch: within 0.2 points, monotone, no shuffle."""
    rows = _players(spark, data_dir).select(*IDENTITY, "pred_prob")
    return evaluation.approx_percentile_of_rows(rows, "pred_prob")


def stat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's percentile in each of the six stats, with a four-way band."""
    return cards.stat_percentiles(_players(spark, data_dir))


def rank_player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's six stats ordered by percentile."""
    return cards.rank_player_strengths(_players(spark, data_dir))


def star_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star tier, label and band of every row."""
    return cards.star_ratings(_players(spark, data_dir))


def player_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rating card for every row."""
    return cards.player_cards(_players(spark, data_dir))


def radar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's six stats scaled to a capped 0-100 profile."""
    return cards.radar_profile(_players(spark, data_dir), IDENTITY)


def stat_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten text lines per row."""
    return cards.stat_sheet(_players(spark, data_dir), IDENTITY)


# Distributions.


def min_games_cohort(spark: SparkSession, data_dir: str, min_games: int = 10) -> DataFrame:
    """Rows with at least ``min_games`` games, labelled Drafted or Undrafted."""
    return distribution.min_games_cohort(_players(spark, data_dir), min_games)


def class_box_stats(spark: SparkSession, data_dir: str, min_games: int = 10) -> DataFrame:
    """Box-plot statistics per feature for drafted and undrafted rows."""
    return distribution.class_box_stats(_players(spark, data_dir), min_games)


def approx_stat_quartiles(spark: SparkSession, data_dir: str, min_games: int = 10) -> DataFrame:
    """Sketch-based quartiles per feature and draft status."""
    return distribution.approx_stat_quartiles(_players(spark, data_dir), min_games)


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points-per-game histogram of drafted and undrafted rows on shared bins."""
    return distribution.class_histogram(_players(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of draft probabilities."""
    return distribution.probability_histogram(_players(spark, data_dir))


def feature_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population maximum of each feature."""
    return distribution.feature_max(_players(spark, data_dir))


def value_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty what-if values per feature."""
    return scenarios.value_grid(spark, scenarios.feature_maxima(_players(spark, data_dir)))


def sensitivity_sweep(spark: SparkSession, data_dir: str, feature: str = "ppg") -> DataFrame:
    """What-if curve of every row as ``feature`` sweeps its grid."""
    players, fit = _model(spark, data_dir)
    maxima = scenarios.feature_maxima(players)
    # each row becomes 50, so the few files of players are dealt to all tasks first
    swept = scenarios.sweep(players.repartition(*IDENTITY), IDENTITY, fit, maxima, [feature])
    return swept.drop("feature")


# Hypothetical stat lines.


def scenario_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stat lines as player-shaped rows."""
    return scenarios.scenario_rows(_scenarios(spark, data_dir))


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every stat line."""
    return scenarios.score_scenarios(_scenarios(spark, data_dir), _model(spark, data_dir)[1])


def scenario_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, percentile among real rows, stars, label and band of every stat line."""
    scored = score_scenarios(spark, data_dir)
    pct = percentile_of_probes(_players(spark, data_dir), scored, "pred_prob")
    rated = cards.with_stars(pct)
    return rated.select(
        "scenario_id",
        "pred_prob",
        "percentile",
        round_half_even("percentile", 1).alias("percentile_1dp"),
        "stars",
        "label",
        "band",
    )


def probe_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile of each stat line's probability and six stats among real rows."""
    players, fit = _model(spark, data_dir)
    scen = _scenarios(spark, data_dir)
    cols = ["pred_prob", *FEATURES]
    probes = scen.select("scenario_id", fit.probability().alias("pred_prob"), *[F.col(f).cast("double") for f in FEATURES])
    probes = probes.unpivot(["scenario_id"], cols, "stat", "value")
    population = players.select(*[F.col(c).cast("double") for c in cols]).unpivot([], cols, "stat", "value")
    return percentile_of_probes(population, probes, "value", groups=["stat"]).select("scenario_id", "stat", "value", "percentile")


def scenario_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped 0-100 profile of every stat line."""
    return cards.radar_profile(_scenarios(spark, data_dir), ["scenario_id"])


def scenario_stat_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten text lines per stat line; shooting and games are N/A."""
    return cards.scenario_stat_sheet(scenario_rows(spark, data_dir), ["scenario_id"])


def scenario_sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if curves of every stat line, each feature in turn."""
    players, fit = _model(spark, data_dir)
    maxima = scenarios.feature_maxima(players)
    # each stat line becomes 300 rows, so the few files of lines are dealt to all tasks first
    lines = _scenarios(spark, data_dir).repartition("scenario_id")
    return scenarios.sweep(lines, ["scenario_id"], fit, maxima, list(FEATURES))


# Names and lookups.


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct display names of the player table."""
    return names_search.distinct_names(_players(spark, data_dir))


def sorted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct display names with their position in code-point order."""
    return names_search.sorted_names(distinct_names(spark, data_dir))


def search_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 matching names per search request."""
    q = feeds.load_name_queries(spark, table_path(data_dir, "name_queries"))
    return names_search.search_names(distinct_names(spark, data_dir), q)


def suggest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest player names for every lookup or comparison whose name does not exist."""
    lookups = feeds.load_name_queries(spark, table_path(data_dir, "name_queries")).where("kind = 'lookup'").select("query_text")
    pairs = feeds.load_player_pairs(spark, table_path(data_dir, "player_pairs"))
    requested = lookups.union(pairs.select("player1")).union(pairs.select("player2")).toDF("requested_name")
    return names_search.suggest_names(requested, distinct_names(spark, data_dir))


def lookup_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-name lookups resolved to one scored row each."""
    q = feeds.load_name_queries(spark, table_path(data_dir, "name_queries"))
    return names_search.lookup_players(_players(spark, data_dir), q)


def serve_player_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full page of the player that each exact-name lookup asks for."""
    q = feeds.load_name_queries(spark, table_path(data_dir, "name_queries"))
    return look_up_pages(published(spark, data_dir).pages, q.where(F.col("kind") == "lookup"))


def first_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative row per display name."""
    return _first_per_name(_players(spark, data_dir)).select(*PLAYER_COLUMNS)


def similar_drafted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five drafted players most like each undrafted one."""
    return similar.similar_drafted_players(_players(spark, data_dir))


# Comparisons.


def pair_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides of every comparison request."""
    players, fit = _model(spark, data_dir)
    pairs = feeds.load_player_pairs(spark, table_path(data_dir, "player_pairs"))
    scen = scenarios.scenario_rows(_scenarios(spark, data_dir)).withColumn("pred_prob", fit.probability())
    # one row per requested name, used for both sides
    firsts = materialize(first_of_names(players, compare.requested_names(pairs)), "requested_players")
    return compare.pair_players(pairs, firsts, scen)


def compare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star ratings of both sides of every request."""
    paired = materialize(pair_players(spark, data_dir), "pairs")  # used for both probes and for the names
    return compare.compare_ratings(paired, _players(spark, data_dir))


def compare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' six features in long form."""
    return compare.compare_stats(pair_players(spark, data_dir))


def compare_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' capped 0-100 profiles."""
    return compare.compare_stats(pair_players(spark, data_dir), scale=True)


def compare_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-line comparison table per request."""
    return compare.compare_differences(pair_players(spark, data_dir))


# Data explorer.


def explorer_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default drafted view."""
    return explorer.filtered(_players(spark, data_dir), explorer.DRAFTED_VIEW)


def drafted_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default drafted board, ordered by pick."""
    return explorer.drafted_board(explorer_filter(spark, data_dir))


def prospect_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default all-players board, ordered by probability."""
    return explorer.prospect_board(explorer.filtered(_players(spark, data_dir), explorer.ALL_VIEW))


def explorer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the default drafted view."""
    return explorer.kpis(explorer_filter(spark, data_dir))


def request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every saved explorer setting."""
    req = feeds.load_board_requests(spark, table_path(data_dir, "board_requests"))
    return explorer.request_kpis(_players(spark, data_dir), req)


def export_drafted_csv(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Write the default drafted view as CSV and read it back."""
    rows = explorer.drafted_export_rows(explorer_filter(spark, data_dir))
    path = export_csv(rows, run_folder(spark, "exports", "drafted"), as_of)
    return read_csv_export(spark, path, explorer.DRAFTED_EXPORT)


def export_all_csv(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Write the default all-players view as CSV and read it back."""
    rows = explorer.all_export_rows(explorer.filtered(_players(spark, data_dir), explorer.ALL_VIEW))
    path = export_csv(rows, run_folder(spark, "exports", "all"), as_of)
    return read_csv_export(spark, path, explorer.ALL_EXPORT)


def board_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page of a board that every saved setting asks for."""
    req = feeds.load_board_requests(spark, table_path(data_dir, "board_requests"))
    return board_blocks.board_pages(published(spark, data_dir).boards, req)


def export_board_requests(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Write the complete selection of every saved setting as a CSV dataset, and read all of them back."""
    req = feeds.load_board_requests(spark, table_path(data_dir, "board_requests"))
    chosen = board_blocks.selections(published(spark, data_dir).boards, req)
    folder, parts = run_folder(spark, "exports", "requests"), []
    views = {
        "drafted": (explorer.drafted_export_rows, explorer.DRAFTED_EXPORT),
        "all": (explorer.all_export_rows, explorer.ALL_EXPORT),
    }
    for view, (columns, schema) in views.items():
        # rows of one request that lie far apart are written by different tasks
        mine = chosen.where(F.col("view") == view)
        rows = materialize(columns(mine, "request_id", F.floor(F.col("block") / 100).alias("part")), "selections")
        rows = rows.repartition("request_id", "part").drop("part")
        path = export_each(rows, req.where(F.col("view") == view).select("request_id"), "request_id", f"{folder}/{view}", as_of)
        parts.append(read_each_export(spark, path, schema, "request_id"))
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.select("request_id", "Player", "College", "Season", "Drafted", *[c for c in parts[0].columns[4:]])
