"""Physical plans stay on the JVM: no Python UDF evaluation in the batch queries, and the scan of the
box-score feed reads only the columns the rollup uses, with the season filter pushed down."""

from __future__ import annotations

import pytest

from prospectlens.plans import model, pipeline, serving

QUERIES = [
    pipeline.season_stats,
    pipeline.link_by_name,
    model.score_players,
    model.roc_auc,
    serving.player_cards,
    serving.stat_percentiles,
    serving.rank_player_strengths,
    serving.class_box_stats,
    serving.prospect_board,
    serving.search_names,
    serving.request_kpis,
    serving.compare_differences,
    serving.scenario_sensitivity_sweep,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_box_score_scan_is_pruned_and_filtered(spark, sf0001):
    plan = pipeline.played_games(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "season" in plan
    assert "ingested_at" not in plan and "game_date_time" not in plan
