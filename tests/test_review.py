"""Reviews of the model and its data, and name suggestions, against plain Python over the same rows."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from prospectlens.functions.edits import near_texts
from prospectlens.functions.ratings import BOTTOM_TIER, STAR_TIERS
from prospectlens.operators import draft_links, feature_subsets, names_search, progress, restatement, track_record
from prospectlens.operators.logistic import fit_logistic
from prospectlens.plans import model, pipeline, review, scored, serving
from prospectlens.schemas import BOX_SCORES, CANONICAL_ORDER, FEATURE_SOURCE, FEATURES, SEASONS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark):
    return request.getfixturevalue({"sf0.01": "sf001", "odd": "odd"}[request.param])


@pytest.fixture(scope="module")
def rated(spark, folder):
    return track_record.rated_by_earlier_seasons(scored.scored_players(spark, folder).unscored, SEASONS[1:])


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a: str, b: str) -> int | None:
    """The edits between two texts if they are at most two."""
    if not a or not b or abs(len(a) - len(b)) > 2:
        return None
    edits = edit_distance(a, b)
    return edits if edits <= 2 else None


def mean(values) -> float | None:
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def same(a, b) -> bool:
    return a is b is None or (a is not None and b is not None and a == pytest.approx(b, rel=1e-9, abs=1e-12))


def test_near_texts_finds_every_pair(spark):
    chance = random.Random(5)
    texts = {"".join(chance.choice("abé") for _ in range(chance.randint(0, 9))) for _ in range(500)}
    texts |= {"a" * 3000, "a" * 3002, "a" * 3003, "b" + "a" * 2999}
    texts = sorted(texts)
    left, right = texts[::2], texts[1::2]
    asked = spark.createDataFrame([(t,) for t in [*left, None, left[-1]]], "asked string")
    known = spark.createDataFrame([(t,) for t in [*right, None]], "known string")
    found = Counter(map(tuple, near_texts(asked, known, "asked", "known").collect()))
    want = {(a, b, near(a, b)) for a in left for b in right if len(a) < 100 and near(a, b) is not None}
    assert {row for row in found if len(row[0]) < 100} == want and set(found.values()) == {1}
    long = {t for t in texts if len(t) > 100}
    assert {row for row in found if len(row[0]) > 100} == {(a, b, near(a, b)) for a in long & set(left) for b in long & set(right) if near(a, b) is not None}


def test_draft_links_on_the_tables(spark, folder):
    stats = [r for r in scored.scored_players(spark, folder).stats.collect() if r.athlete_id]
    found = review.resolve_draft_links(spark, folder).collect()
    assert len({row[:5] for row in found}) == len(found) > 0
    for pick in found:
        fits = []
        for row in stats:
            team, college = row.team_display_name, pick.college
            if team and college and row.season <= (pick.draft_season or 0) and (team == college or team.startswith(college + " ")):
                edits = near(row.clean_name, pick.draft_clean_name)
                if edits is not None:
                    fits.append((edits, -row.season, row.athlete_id))
        best = {f for f in fits if f[:2] == min(fits)[:2]}
        assert pick.n_best == len(best)
        edits, recency, athlete = best.pop() if len(best) == 1 else (None, None, None)
        assert (pick.athlete_id, pick.edits, pick.last_season) == (athlete, edits, recency and -recency)


def test_draft_links_leave_namesakes_open(spark):
    picks = [(1, 2023, 5, "Duke", "jon smith"), (1, 2023, 5, "Duke", "jon smith"), (2, 2023, None, "Duke", "al roy"), (3, 2023, 9, None, "al roy"), (4, 2021, 1, "York", "al roy")]
    stats = [
        (7, 2022, "jon smith", "Duke Devils"),  # an exact name beats a later season
        (8, 2023, "john smith", "Duke"),
        (9, 2023, "al roy", "Duke Devils"),
        (10, 2023, "al roy", "Duke Devils"),
        (11, 2023, "al roy", "Dukes"),
        (0, 2021, "al roy", "York"),
        (12, 2022, "al roy", "York"),
    ]
    picks = spark.createDataFrame(picks, "PERSON_ID long, draft_season int, overall_pick int, college string, draft_clean_name string")
    stats = spark.createDataFrame(stats, "athlete_id long, season int, clean_name string, team_display_name string")
    found = {row.PERSON_ID: tuple(row[5:]) for row in draft_links.resolve_draft_links(picks, stats).collect()}
    assert found == {1: (1, 7, 0, 2022), 2: (2, None, None, None), 3: (0, None, None, None), 4: (0, None, None, None)}


def test_season_progress(spark, folder):
    groups = defaultdict(list)
    games = spark.read.parquet(f"{folder}/box_scores.parquet").where("points IS NOT NULL AND minutes > 0 AND athlete_id != 0")
    for row in games.collect():
        groups[row.athlete_id, row.season].append(row)
    seasons = defaultdict(list)
    for athlete, season in sorted(groups):
        seasons[athlete].append(season)
    found = {row[:2]: row for row in review.season_progress(spark, folder).collect()}
    assert set(found) == {(a, s) for a, played in seasons.items() for s in played[1:]}
    for (athlete, season), row in found.items():
        before = max(s for s in seasons[athlete] if s < season)
        now, then = groups[athlete, season], groups[athlete, before]
        assert row[2:5] == (before, len(now), len(then))
        for f in FEATURES:
            new, old = (mean(g[FEATURE_SOURCE[f]] for g in part) for part in (now, then))
            assert same(row[f"{f}_change"], None if new is None or old is None else new - old)
        assert row.new_team == {g.team_id for g in now}.isdisjoint({g.team_id for g in then})


def test_restated_players(spark, folder):
    groups = defaultdict(list)
    for row in pipeline.upsert_box_score_corrections(spark, folder).where("points IS NOT NULL AND minutes > 0").collect():
        groups[row.season, row.athlete_id, row.athlete_display_name, row.team_display_name].append(row)
    stats = {row[:4]: row for row in scored.scored_players(spark, folder).stats.collect()}
    found = {row[:4]: row for row in review.restate_players(spark, folder).collect()}
    assert set(found) == {key for key, row in stats.items() if row.games != len(groups.get(key, ()))}
    for key, row in found.items():
        assert row.restated_games == len(groups.get(key, ())) < row.games == stats[key].games
        for f in FEATURES:
            assert same(row[f], stats[key][f]) and same(row[f"restated_{f}"], mean(g[FEATURE_SOURCE[f]] for g in groups.get(key, ())))


def test_recheck_uses_one_row_per_athlete(spark, folder):
    found = review.recheck_findings(spark, folder).collect()
    published = {row.feature: row for row in model.feature_importance(spark, folder).collect()}
    latest = {}
    for row in progress.athlete_seasons(pipeline.upsert_box_score_corrections(spark, folder).where("points IS NOT NULL AND minutes > 0")).collect():
        latest[row.athlete_id] = max(latest.get(row.athlete_id, row), row, key=lambda r: r.season)
    picked = {row.athlete_id for row in review.resolve_draft_links(spark, folder).collect() if row.overall_pick is not None}
    rows = [(*[row[f] for f in FEATURES], int(a in picked)) for a, row in latest.items() if all(row[f] is not None for f in FEATURES)]
    fit = fit_logistic(spark.createDataFrame(rows, [*FEATURES, "drafted"]))
    assert {row.feature for row in found} == set(FEATURES) and len(found) == 6
    for row in found:
        assert (row.n_players, row.n_drafted) == (len(rows), sum(r[-1] for r in rows))
        assert row.odds_ratio == pytest.approx(published[row.feature].odds_ratio)
        assert row.new_odds_ratio == pytest.approx(math.exp(fit.coefficients[1 + FEATURES.index(row.feature)]), rel=1e-6)


def test_recheck_without_a_new_model(spark):
    importance = spark.createDataFrame([(f, 1.5, 0.01) for f in FEATURES], "feature string, odds_ratio double, p_value double")
    seasons = spark.createDataFrame([(1, 2023, *[1.0] * 6), (2, 2023, *[2.0] * 5, None)], ["athlete_id", "season", *FEATURES])
    links = spark.createDataFrame([(1, None), (None, 4)], "athlete_id long, overall_pick int")
    found = restatement.recheck_findings(importance, seasons, links).collect()
    assert len(found) == 6 and {tuple(row[1:]) for row in found} == {(1.5, 0.01, None, None, 1, 0)}


def test_feature_subsets(spark):
    chance = random.Random(8)
    rows = []
    for _ in range(400):
        x = [chance.gammavariate(2, 2) for _ in range(2)]
        # the third feature repeats the first, so no model can hold both
        rows.append((*x, x[0], int(chance.random() < 1 / (1 + math.exp(2 - 0.5 * x[0])))))
    rows.append((1.0, None, 1.0, 1))
    players = spark.createDataFrame(rows, "a double, b double, c double, drafted int")
    found = {row.features: row for row in feature_subsets.rank_feature_subsets(players, ("a", "b", "c")).collect()}
    assert set(found) == {"a", "b", "c", "a,b", "a,c", "b,c", "a,b,c"}
    for name in ("a,c", "a,b,c"):
        assert tuple(found[name][2:]) == (None, None, None)
    complete = players.dropna()
    for name in ("a", "b", "a,b"):
        fit = fit_logistic(complete, name.split(","))
        total = 0.0
        for row in complete.collect():
            eta = fit.coefficients[0] + sum(b * row[f] for b, f in zip(fit.coefficients[1:], name.split(",")))
            total += math.log(1 / (1 + math.exp(-eta if row.drafted else eta)))
        assert found[name].log_likelihood == pytest.approx(total, rel=1e-9)
        assert found[name].aic == pytest.approx(2 * (found[name].n_features + 1) - 2 * total)
    ranked = sorted((row for row in found.values() if row.aic is not None), key=lambda row: (row.aic, row.features))
    assert [row.position for row in ranked] == [1, 2, 3, 4, 5]


def test_mock_draft(spark, rated):
    def order(row):
        return (-row.pred_prob, *[(row[c] is None, row[c] if row[c] is not None else 0) for c in CANONICAL_ORDER])

    want = []
    for season in SEASONS[1:]:
        seen = set()
        for row in sorted((r for r in rated.collect() if r.season == season and r.athlete_id), key=order):
            if row.athlete_id not in seen and len(seen) < 60:
                seen.add(row.athlete_id)
                want.append((season, len(seen), row.athlete_id, row.athlete_display_name, row.overall_pick))
    found = track_record.mock_draft(rated).orderBy("test_season", "position").collect()
    assert [(*row[:4], row.overall_pick) for row in found] == want and want


def test_rating_track_record(spark, folder, rated):
    found = {(row.test_season, row.stars): row for row in track_record.rating_track_record(rated, SEASONS[1:]).collect()}
    tiers = [*STAR_TIERS, (-1.0, *BOTTOM_TIER)]
    rows = defaultdict(list)
    for row in rated.where(F.col("season") > SEASONS[0]).collect():
        rows[row.season].append(row)
    assert set(found) == {(season, tier[1]) for season in rows for tier in tiers}
    for season, players in rows.items():
        members = defaultdict(list)
        for row in players:
            share = 100 * sum(other.pred_prob <= row.pred_prob for other in players) / len(players)
            members[next(tier[1] for tier in tiers if share >= tier[0])].append(row)
        for _, stars, label in tiers:
            row, drafted = found[season, stars], [r for r in members[stars] if r.drafted == 1]
            assert (row.label, row.n_players, row.n_drafted) == (label, len(members[stars]), len(drafted))
            assert (row.n_round1, row.n_round2) == tuple(sum(r.draft_round == n for r in drafted) for n in (1, 2))
            assert row.expected_drafted == pytest.approx(sum(r.pred_prob for r in members[stars]))


def test_suggested_names(spark, folder):
    keys = {row.name: row.key for row in pipeline.name_keys(spark, folder).collect()}
    names = {row[0] for row in serving.distinct_names(spark, folder).collect()}
    found = defaultdict(list)
    for row in serving.suggest_names(spark, folder).orderBy("requested_name", "position").collect():
        found[row.requested_name].append((row.edits, row.athlete_display_name))
        assert row.position == len(found[row.requested_name])
    lookups = spark.read.parquet(f"{folder}/name_queries.parquet").where("kind = 'lookup'").collect()
    asked = {row.query_text for row in lookups}
    for row in spark.read.parquet(f"{folder}/player_pairs.parquet").collect():
        asked |= {row.player1, row.player2}
    asked = asked - names - {None}
    assert found and set(found) <= asked
    requested = spark.createDataFrame([(name,) for name in asked], "name string").select("name", names_search.name_key("name").alias("key"))
    for name, key in requested.collect():
        close = [(near(key, keys[other]), other) for other in names]
        assert found[name] == sorted(pair for pair in close if pair[0] is not None)[:5]


def test_only_needed_columns_of_games_are_compared_one_by_one(spark, tmp_path):
    # made-up deliveries of one game: an exact repeat, and a row that differs only in which kind of rebound it lists
    names = [field.name for field in BOX_SCORES.fields]
    game = dict.fromkeys(names) | {"game_id": 1, "season": 2024, "athlete_id": 7, "team_id": 3, "minutes": 9.0, "points": 4}
    game["ingested_at"] = datetime.datetime(2025, 1, 1)
    games = [game | {"offensive_rebounds": 2}, game | {"offensive_rebounds": 2}, game | {"defensive_rebounds": 2}]
    spark.createDataFrame([tuple(g[n] for n in names) for g in games], BOX_SCORES).write.parquet(f"{tmp_path}/box_scores.parquet")
    found = review._corrected_games(spark, str(tmp_path))
    assert found.count() == 2 and "home_away" not in found.columns


def test_recheck_shuffles_only_what_averages_need(spark, tmp_path, monkeypatch):
    # made-up deliveries of one game at the same time: an exact repeat, and a row that differs only in the player's name
    names = [field.name for field in BOX_SCORES.fields]
    game = dict.fromkeys(names) | {"game_id": 1, "season": 2024, "athlete_id": 7, "team_id": 3, "minutes": 9.0, "points": 4}
    game["ingested_at"] = datetime.datetime(2025, 1, 1)
    games = [game | {"athlete_display_name": name} for name in ("Ann", "Ann", "Anne")]
    spark.createDataFrame([tuple(g[n] for n in names) for g in games], BOX_SCORES).write.parquet(f"{tmp_path}/box_scores.parquet")
    monkeypatch.setattr(review.progress, "athlete_seasons", lambda played: played)
    monkeypatch.setattr(review, "published", lambda *_: SimpleNamespace(importance=None))
    monkeypatch.setattr(review, "resolve_draft_links", lambda *_: None)
    monkeypatch.setattr(review.restatement, "recheck_findings", lambda importance, seasons, links: seasons)
    found = review.recheck_findings(spark, str(tmp_path))
    assert found.count() == 2
    assert not {"athlete_display_name", "team_display_name", "field_goals_made"} & set(found.columns)
