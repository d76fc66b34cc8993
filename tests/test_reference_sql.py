"""Spark queries against their DuckDB reference SQL, on the regular tables and on the odd ones (NULLs,
repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from table_comparison import assert_same_rows, duck
from prospectlens.plans import model, pipeline, reference_sql, serving

CASES = {
    "load_box_scores": (pipeline.load_box_scores, reference_sql.LOAD_BOX_SCORES_SQL),
    "load_draft_history": (pipeline.load_draft_history, reference_sql.LOAD_DRAFT_HISTORY_SQL),
    "played_games": (pipeline.played_games, reference_sql.PLAYED_GAMES_SQL),
    "typed_college_picks": (pipeline.typed_college_picks, reference_sql.TYPED_COLLEGE_PICKS_SQL),
    "season_stats": (pipeline.season_stats, reference_sql.SEASON_STATS_SQL),
    "name_keys": (pipeline.name_keys, reference_sql.NAME_KEYS_SQL),
    "name_keys_loose": (pipeline.name_keys_loose, reference_sql.NAME_KEYS_LOOSE_SQL),
    "link_by_name": (pipeline.link_by_name, reference_sql.LINK_BY_NAME_SQL),
    "match_audit": (pipeline.match_audit, reference_sql.MATCH_AUDIT_SQL),
    "ambiguous_name_keys": (pipeline.ambiguous_name_keys, reference_sql.AMBIGUOUS_NAME_KEYS_SQL),
    "unmatched_college_picks": (pipeline.unmatched_college_picks, reference_sql.UNMATCHED_COLLEGE_PICKS_SQL),
    "latest_season_players": (pipeline.latest_season_players, reference_sql.LATEST_SEASON_PLAYERS_SQL),
    "dedupe_picks": (pipeline.dedupe_picks, reference_sql.DEDUPE_PICKS_SQL),
    "dedupe_player_seasons": (pipeline.dedupe_player_seasons, reference_sql.DEDUPE_PLAYER_SEASONS_SQL),
    "quarantine_unplayed_rows": (pipeline.quarantine_unplayed_rows, reference_sql.QUARANTINE_UNPLAYED_ROWS_SQL),
    "build_players_earlier_rules": (pipeline.build_players_earlier_rules, reference_sql.BUILD_PLAYERS_EARLIER_RULES_SQL),
    "upsert_box_score_corrections": (pipeline.upsert_box_score_corrections, reference_sql.UPSERT_BOX_SCORE_CORRECTIONS_SQL),
    "scenario_rows": (serving.scenario_rows, reference_sql.SCENARIO_ROWS_SQL),
    "scenario_radar": (serving.scenario_radar, reference_sql.SCENARIO_RADAR_SQL),
    "scenario_stat_sheet": (serving.scenario_stat_sheet, reference_sql.SCENARIO_STAT_SHEET_SQL),
    "distinct_names": (serving.distinct_names, reference_sql.DISTINCT_NAMES_SQL),
    "sorted_names": (serving.sorted_names, reference_sql.SORTED_NAMES_SQL),
    "feature_max": (serving.feature_max, reference_sql.FEATURE_MAX_SQL),
    "value_grid": (serving.value_grid, reference_sql.VALUE_GRID_SQL),
    "radar_profile": (serving.radar_profile, reference_sql.RADAR_PROFILE_SQL),
    "stat_sheet": (serving.stat_sheet, reference_sql.STAT_SHEET_SQL),
    "stat_percentiles": (serving.stat_percentiles, reference_sql.STAT_PERCENTILES_SQL),
    "class_histogram": (serving.class_histogram, reference_sql.CLASS_HISTOGRAM_SQL),
    "drafted_board": (serving.drafted_board, reference_sql.DRAFTED_BOARD_SQL),
    "compare_stats": (serving.compare_stats, reference_sql.COMPARE_STATS_SQL),
    "compare_radar": (serving.compare_radar, reference_sql.COMPARE_RADAR_SQL),
    "search_names": (serving.search_names, reference_sql.SEARCH_NAMES_SQL),
    "class_box_stats": (serving.class_box_stats, reference_sql.CLASS_BOX_STATS_SQL),
    "fit_draft_model": (model.fit_draft_model, reference_sql.FIT_DRAFT_MODEL_SQL),
    "score_players": (model.score_players, reference_sql.SCORE_PLAYERS_SQL),
    "score_scenarios": (serving.score_scenarios, reference_sql.SCORE_SCENARIOS_SQL),
    "probability_percentiles": (serving.probability_percentiles, reference_sql.PROBABILITY_PERCENTILES_SQL),
    "star_ratings": (serving.star_ratings, reference_sql.STAR_RATINGS_SQL),
    "player_cards": (serving.player_cards, reference_sql.PLAYER_CARDS_SQL),
    "explorer_filter": (serving.explorer_filter, reference_sql.EXPLORER_FILTER_SQL),
    "explorer_kpis": (serving.explorer_kpis, reference_sql.EXPLORER_KPIS_SQL),
    "base_rate": (model.base_rate, reference_sql.BASE_RATE_SQL),
    "accuracy": (model.accuracy, reference_sql.ACCURACY_SQL),
    "roc_auc": (model.roc_auc, reference_sql.ROC_AUC_SQL),
    "min_games_cohort": (serving.min_games_cohort, reference_sql.MIN_GAMES_COHORT_SQL),
    "first_per_name": (serving.first_per_name, reference_sql.FIRST_PER_NAME_SQL),
    "prospect_board": (serving.prospect_board, reference_sql.PROSPECT_BOARD_SQL),
    "lookup_players": (serving.lookup_players, reference_sql.LOOKUP_PLAYERS_SQL),
    "request_kpis": (serving.request_kpis, reference_sql.REQUEST_KPIS_SQL),
    "scenario_cards": (serving.scenario_cards, reference_sql.SCENARIO_CARDS_SQL),
    "probe_percentiles": (serving.probe_percentiles, reference_sql.PROBE_PERCENTILES_SQL),
    "pair_players": (serving.pair_players, reference_sql.PAIR_PLAYERS_SQL),
    "sensitivity_sweep": (serving.sensitivity_sweep, reference_sql.SENSITIVITY_SWEEP_SQL),
    "scenario_sensitivity_sweep": (serving.scenario_sensitivity_sweep, reference_sql.SCENARIO_SENSITIVITY_SWEEP_SQL),
    "compare_ratings": (serving.compare_ratings, reference_sql.COMPARE_RATINGS_SQL),
    "compare_differences": (serving.compare_differences, reference_sql.COMPARE_DIFFERENCES_SQL),
    "export_drafted_csv": (serving.export_drafted_csv, reference_sql.EXPORT_DRAFTED_CSV_SQL),
    "export_all_csv": (serving.export_all_csv, reference_sql.EXPORT_ALL_CSV_SQL),
    "probability_histogram": (serving.probability_histogram, reference_sql.PROBABILITY_HISTOGRAM_SQL),
    "roc_curve": (model.roc_curve, reference_sql.ROC_CURVE_SQL),
    "rank_player_strengths": (serving.rank_player_strengths, reference_sql.RANK_PLAYER_STRENGTHS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, data_dir), duck(data_dir), sql)
