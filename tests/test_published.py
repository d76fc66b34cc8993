"""Queries over the published tables against plain Python over the same player rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from prospectlens.functions.numeric import exponent_text, thousands_text
from prospectlens.operators import backtest as backtests
from prospectlens.operators import board_blocks, similar
from prospectlens.operators.logistic import fit_logistic
from prospectlens.plans import model, scored, serving
from prospectlens.schemas import CANONICAL_ORDER, FEATURE_CAPS, FEATURES
from prospectlens.session import materialize


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark):
    return request.getfixturevalue({"sf0.01": "sf001", "odd": "odd"}[request.param])


@pytest.fixture(scope="module")
def players(spark, folder):
    return [row.asDict() for row in model.published(spark, folder).players.collect()]


def nulls_last(*values):
    return tuple((v is None, v if v is not None else 0) for v in values)


def canonical(row):
    return nulls_last(*(row[c] for c in CANONICAL_ORDER))


def rounded(value, digits=1):
    return None if value is None else round(value * 10**digits) / 10**digits


def table(rows) -> Counter:
    """Rows as a multiset, doubles to ten significant digits."""
    return Counter(tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row) for row in rows)


def test_serving_neither_rolls_up_nor_fits(spark, folder, players, monkeypatch):
    def fail(*args, **kwargs):
        raise AssertionError("a published build was computed again")

    monkeypatch.setattr(scored, "fit_logistic", fail)
    monkeypatch.setattr(scored, "season_stats", fail)
    monkeypatch.setattr(scored, "_BUILDS", {})
    assert serving.serve_player_pages(spark, folder).count() > 0
    assert serving.player_cards(spark, folder).count() == len(players)


def test_player_pages(spark, folder, players):
    first = {}
    for row in sorted(players, key=canonical):
        if row["athlete_display_name"] is not None:
            first.setdefault(row["athlete_display_name"], row)

    def percentile(column, value):
        known = [row[column] for row in players if row[column] is not None]
        return None if value is None else 100.0 * sum(v <= value for v in known) / len(known)

    lookups = spark.read.parquet(f"{folder}/name_queries.parquet").where("kind = 'lookup'").collect()
    pages = {row.query_id: row for row in serving.serve_player_pages(spark, folder).collect()}
    assert len(pages) == len(lookups)
    for lookup in lookups:
        page, row = pages[lookup.query_id], first.get(lookup.query_text)
        assert page.found == (row is not None)
        if row is None:
            assert all(v is None for v in page[2:])
            continue
        assert page.percentile == pytest.approx(percentile("pred_prob", row["pred_prob"]))
        for f in FEATURES:
            assert page[f"{f}_percentile"] == pytest.approx(percentile(f, row[f]))
            scaled = None if row[f] is None else min(100.0, row[f] / FEATURE_CAPS[f] * 100.0)
            assert page[f"{f}_scaled"] == pytest.approx(scaled)
        pick, number, team = ("NA" if row[c] is None else row[c] for c in ("overall_pick", "draft_round", "draft_team"))
        drafted = f"✓ DRAFTED - Pick #{pick} (Round {number}) by {team}"
        assert page.badge == (drafted if row["drafted"] else "Not Drafted")


def chosen(row, request) -> bool:
    if row["ppg"] is None or not request.ppg_min <= row["ppg"] <= request.ppg_max or row["games"] < request.min_games:
        return False
    year = request.draft_year
    if request.view == "all":
        return year is None or row["season"] == year
    fits = row["drafted"] == 1 and request.pick_min <= row["overall_pick"] <= request.pick_max
    return fits and request.draft_round in (None, row["draft_round"]) and year in (None, row["draft_season"])


def shown(row, view) -> list:
    drafted = view == "drafted"
    features = [rounded(row[f]) for f in FEATURES]
    pick = [row[c] if drafted else None for c in ("overall_pick", "draft_round", "draft_team")]
    label = None if drafted else ("Yes" if row["drafted"] else "No")
    return [row["athlete_display_name"], row["team_display_name"], row["season"], label, *pick, *features, row["games"]]


def board_order(row, view):
    lead = row["overall_pick"] if view == "drafted" else None if row["pred_prob"] is None else -row["pred_prob"]
    return nulls_last(lead) + canonical(row)


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_board_pages(spark, folder, players, monkeypatch, block_rows):
    monkeypatch.setattr(board_blocks, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(board_blocks, "BLOCKS_TO_SEND", 4)
    requests = spark.read.parquet(f"{folder}/board_requests.parquet")
    expected = []
    for request in requests.collect():
        rows = [row for row in sorted(players, key=lambda row: board_order(row, request.view)) if chosen(row, request)]
        text, position = (request.search_text or "").lower(), 0
        for row in rows:
            values = shown(row, request.view)
            texts = [f"{v:g}" if isinstance(v, float) else str(v) for v in values if v is not None]
            if text and not any(text in v.lower() for v in texts):
                continue
            position += 1
            if 20 * request.page < position <= 20 * request.page + 20:
                expected.append((request.request_id, position, *values))
    board = board_blocks.materialize(board_blocks.board_blocks(model.published(spark, folder).players), "test-board")
    assert table(board_blocks.board_pages(board, requests).collect()) == table(expected)


def test_exports_of_requests(spark, folder, players):
    requests = spark.read.parquet(f"{folder}/board_requests.parquet").collect()
    expected = []
    for request in requests:
        for row in players:
            if chosen(row, request):
                drafted = request.view == "drafted"
                pick = [row[c] if drafted else None for c in ("overall_pick", "draft_round", "draft_team")]
                label = None if drafted else row["drafted"]
                values = [row[f] for f in FEATURES]
                names = row["athlete_display_name"], row["team_display_name"], row["season"]
                expected.append((request.request_id, *names, label, *pick, *values, row["games"], row["pred_prob"]))
    assert table(serving.export_board_requests(spark, folder).collect()) == table(expected)


def test_every_request_has_a_dataset(spark, tmp_path):
    from prospectlens.sources.tables import export_each, read_each_export

    rows = spark.createDataFrame([(1, 'O"Neil, A.', 2), (1, "two\nlines", None), (-3, None, 4)], "id long, Player string, Pick int")
    keys = spark.createDataFrame([(1,), (2,), (-3,)], "id long")
    path = export_each(rows, keys, "id", str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("dataset=*.csv"))) == 3
    found = read_each_export(spark, path, rows.drop("id").schema, "id")
    assert table(found.collect()) == table(rows.collect())


@pytest.mark.parametrize("per_box", [2, 64])
def test_similar_drafted_players(spark, folder, players, per_box):
    first = {}
    for row in sorted(players, key=canonical):
        if row["athlete_display_name"] is not None:
            first.setdefault(row["athlete_display_name"], row)
    profiles = {
        name: [min(100.0, row[f] / FEATURE_CAPS[f] * 100.0) for f in FEATURES]
        for name, row in first.items()
        if all(row[f] is not None for f in FEATURES)
    }
    drafted = [name for name in profiles if first[name]["drafted"]]
    expected = {}
    for name in profiles:
        if not first[name]["drafted"]:
            near = sorted((math.dist(profiles[name], profiles[other]), other) for other in drafted)[:5]
            expected |= {(name, i): pair for i, pair in enumerate(near, 1)}
    found = similar.similar_drafted_players(model.published(spark, folder).players, per_box=per_box).collect()
    assert {(row.athlete_display_name, row.position) for row in found} == set(expected)
    for row in found:
        distance, other = expected[row.athlete_display_name, row.position]
        assert row.distance == pytest.approx(distance)
        assert row.similar_name == other or math.isclose(math.dist(profiles[row.athlete_display_name], profiles[row.similar_name]), distance)
        assert (row.similar_season, row.similar_pick) == (first[row.similar_name]["season"], first[row.similar_name]["overall_pick"])


def test_similar_players_store_no_lists_of_boxes(spark, folder, monkeypatch):
    stored = []
    monkeypatch.setattr(similar, "materialize", lambda df, name: stored.append(df.dtypes) or materialize(df, name))
    similar.similar_drafted_players(model.published(spark, folder).players, per_box=2)
    assert stored and not [kind for columns in stored for _, kind in columns if kind.startswith("array")]


def test_what_if_curves_are_dealt_to_all_tasks(spark, folder):
    plan = serving.sensitivity_sweep(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("REPARTITION_BY_COL")


def test_timeline(spark, folder, players):
    found = defaultdict(list)
    for row in model.probability_timeline(spark, folder).collect():
        found[row[:4]].append(row)
    stats = {row[:4]: row for row in scored.scored_players(spark, folder).stats.collect()}
    assert set(found) == set(stats)
    chances = {tuple(row[c] for c in CANONICAL_ORDER[:4]): row["pred_prob"] for row in players}
    for key, rows in found.items():
        rows.sort(key=lambda row: row.game_date)
        assert [row.games for row in rows] == sorted(row.games for row in rows)
        assert rows[-1].games == stats[key].games
        for f in FEATURES:
            assert rows[-1][f] == pytest.approx(stats[key][f])
        if key in chances:
            assert rows[-1].pred_prob == pytest.approx(chances[key])


def made_up_players(spark):
    """Four seasons: one class only, then both, with features that tell little about the label."""
    chance = np.random.default_rng(4)
    rows = []
    for season, n in ((2021, 30), (2022, 200), (2023, 200), (2025, 150)):
        for _ in range(n):
            x = chance.gamma(2.0, 2.0, 6)
            drafted = int(season > 2021 and chance.random() < 1 / (1 + math.exp(3 - 0.4 * x[0])))
            rows.append((season, *map(float, x), drafted))
    rows.append((2023, None, *[1.0] * 5, 1))
    return spark.createDataFrame(rows, ["season", *FEATURES, "drafted"]).withColumns({c: F.col(c).cast("int") for c in ("season", "drafted")})


def test_backtest_equals_separate_fits(spark):
    rows = made_up_players(spark)
    found = {row.test_season: row for row in backtests.backtest(rows, (2022, 2023, 2024, 2025)).collect()}
    assert list(found[2022][1:3]) == [30, 200] and found[2022].auc is None and found[2022].accuracy is None
    assert tuple(found[2024][1:]) == (430, 0, 0, None, None)
    for season in (2023, 2025):
        fit = fit_logistic(rows.where(F.col("season") < season))
        tested = rows.where(F.col("season") == season).dropna().select(fit.probability().alias("p"), "drafted").collect()
        pos, neg = ([row.p for row in tested if row.drafted == label] for label in (1, 0))
        wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
        assert found[season].n_train == fit.n_rows and found[season].n_test == len(tested) and found[season].n_drafted == len(pos)
        assert found[season].auc == pytest.approx(wins / len(pos) / len(neg))
        assert found[season].accuracy == pytest.approx(sum((row.p > 0.5) == row.drafted for row in tested) / len(tested))


def test_findings(spark, folder, players):
    found = {row.item: row.text for row in model.findings_report(spark, folder).collect()}
    assert len(found) == 13
    assert found["players"] == f"{len(players):,}"
    share = 100 * sum(row["drafted"] for row in players) / len(players)
    assert found["draft_rate"] == f"{rounded(share, 2):g}%"
    for row in model.feature_importance(spark, folder).collect():
        parts = dict(part.split(": ", 1) for part in found[row.feature].split("; "))
        assert float(parts["Coefficient"]) == pytest.approx(row.coefficient, abs=5.1e-5)
        assert parts["P-value"] == f"{row.p_value:.2e}"


def test_number_texts(spark):
    values = [0.0, 1.0, 0.00999999, 9.995e-8, 1.2e-8, 4.94e-300, 5e-324, 0.05, 123456.0, 1e-10]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", exponent_text("x").alias("text")).collect()
    for row in rows:
        assert float(row.text) == pytest.approx(row.x, rel=0.006) and len(row.text.split("e")[0]) == 4
    assert [row.text for row in rows[:5]] == ["0.00e+00", "1.00e+00", "1.00e-02", rows[3].text, "1.20e-08"]
    assert spark.range(1).select(thousands_text(F.lit(27123)), thousands_text(F.lit(7))).first()[:] == ("27,123", "7")
