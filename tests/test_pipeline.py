"""The batch pipeline on a hand-sized case, and laws of its sinks and serving queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prospectlens.operators.corrections import merge_latest
from prospectlens.operators.games import played_games, split_played
from prospectlens.operators.linkage import link_by_name, match_audit, typed_college_picks
from prospectlens.operators.rollup import season_stats
from prospectlens.operators.selection import latest_season
from prospectlens.plans import model, serving
from prospectlens.plans.scored import scored_players
from prospectlens.schemas import BOX_SCORES, CANONICAL_ORDER, DRAFT_HISTORY, PLAYER_COLUMNS
from prospectlens.sources import feeds


def _box(spark, rows):
    # Every player, team and number here is made up for the test.
    names = [f.name for f in BOX_SCORES.fields]
    full = []
    for season, aid, name, team, minutes, points, rebounds, made, att in rows:
        r = dict.fromkeys(names)
        r.update(season=season, athlete_id=aid, athlete_display_name=name, team_display_name=team, minutes=minutes,
                 points=points, rebounds=rebounds, field_goals_made=made, field_goals_attempted=att, assists=0,
                 steals=0, blocks=0, three_point_field_goals_made=0, three_point_field_goals_attempted=0,
                 free_throws_made=0, free_throws_attempted=0)
        full.append(tuple(r[n] for n in names))
    return spark.createDataFrame(full, BOX_SCORES)


def _draft(spark, rows):
    names = [f.name for f in DRAFT_HISTORY.fields]
    full = []
    for player, season, pick, rnd, org_type in rows:
        r = dict.fromkeys(names)
        r.update(PLAYER_NAME=player, SEASON=season, OVERALL_PICK=pick, ROUND_NUMBER=rnd, ORGANIZATION_TYPE=org_type,
                 TEAM_NAME="Team", ORGANIZATION="School")
        full.append(tuple(r[n] for n in names))
    return spark.createDataFrame(full, DRAFT_HISTORY)


BOX = [
    (2023, 1, "Sam Rivers Jr.", "North", 30.0, 10, 4, 4, 10),
    (2024, 1, "Sam Rivers Jr.", "North", 30.0, 20, 6, 1, 2),
    (2024, 1, "Sam Rivers Jr.", "North", 20.0, 10, None, 9, 10),
    (2024, 1, "Sam Rivers Jr.", "North", 0.0, 0, 0, 0, 0),
    (2024, 1, "Sam Rivers Jr.", "North", 5.0, None, 1, 0, 1),
    (2022, 2, "Sam Rivers", "South", 10.0, 2, 1, 0, 0),
    (2025, 3, "Lee Park-Hale", "East", 25.0, 12, 3, 5, 10),
    (2025, 3, "Lee Park-Hale", "West", 15.0, 6, 2, 2, 8),
    (2025, 4, "José Peña", "East", 12.0, 4, None, 2, 0),
    (2025, 5, "Kai Stone", "West", None, 3, 1, 1, 1),
    (2024, 6, "Max Vale", "South", 32.0, 18, 7, 7, 14),
]
DRAFT = [
    ("Sam Rivers", "2024", "5", "1", "College/University"),
    ("Lee Park Hale", "2025", "40", "2", "College/University"),
    ("Jose Pena", "2025", "55", "2", "College/University"),
    ("Max Vale", "2021", "33", "2", "College/University"),
    ("Max Vale II", "2024", "12", "1", "College/University"),
    ("Kai Stone", "2025", "20", "1", "Other Team/Club"),
]


def test_hand_sized_pipeline(spark):
    games = _box(spark, BOX)
    picks = typed_college_picks(_draft(spark, DRAFT))
    played = played_games(games)
    stats = season_stats(played)
    linked = link_by_name(stats, picks)
    assert (played.count(), stats.count(), linked.count()) == (8, 7, 8)
    audit = match_audit(linked, picks, stats).first()
    assert (audit["matched_count"], audit["total_draft"], audit["matched_picks"]) == (5, 5, 3)
    players = latest_season(linked).orderBy(*[F.col(c).asc_nulls_last() for c in CANONICAL_ORDER])
    got = [(r["season"], r["athlete_id"], r["team_display_name"], r["games"], r["ppg"], r["rpg"], r["fg_pct"], r["overall_pick"], r["drafted"]) for r in players.collect()]
    want = [
        (2022, 2, "South", 1, 2.0, 1.0, 0.0, 5, 1),
        (2024, 1, "North", 2, 15.0, 6.0, 10 / 12, 5, 1),
        (2024, 6, "South", 1, 18.0, 7.0, 0.5, 33, 1),
        (2024, 6, "South", 1, 18.0, 7.0, 0.5, 12, 1),
        (2025, 3, "East", 1, 12.0, 3.0, 0.5, None, 0),
        (2025, 3, "West", 1, 6.0, 2.0, 0.25, None, 0),
        (2025, 4, "East", 1, 4.0, None, float("inf"), None, 0),
    ]
    assert got == want


def test_empty_feed_stops_the_job(spark, tmp_path):
    path = str(tmp_path / "empty")
    spark.createDataFrame([], BOX_SCORES).write.parquet(path)
    with pytest.raises(feeds.EmptyFeedError):
        feeds.load_box_scores(spark, path)


def test_quarantine_split_is_exact(spark, sf001):
    rows = feeds.box_scores_all_columns(spark, f"{sf001}/box_scores.parquet")
    played, rejected = split_played(rows)
    assert played.count() + rejected.count() == rows.count()
    back = played.unionByName(rejected.drop("reason"))
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_points", "null_minutes", "no_minutes"}


def test_merge_in_batches_equals_one_batch_and_is_idempotent(spark, odd):
    rows = spark.read.schema(BOX_SCORES).parquet(f"{odd}/box_scores.parquet")
    cut = rows.approxQuantile("game_id", [0.5], 0.0)[0]
    first, second = rows.where(F.col("game_id") <= cut), rows.where(F.col("game_id") > cut)
    one = merge_latest(None, rows)
    step = merge_latest(merge_latest(None, first), second)
    again = merge_latest(step, second)
    for other in (step, again):
        assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_latest_delivery_wins(spark):
    import datetime as dt

    names = [f.name for f in BOX_SCORES.fields]

    def row(game, athlete, points, hour):
        r = dict.fromkeys(names)
        r.update(game_id=game, athlete_id=athlete, points=points, ingested_at=dt.datetime(2025, 1, 1, hour))
        return tuple(r[n] for n in names)

    df = spark.createDataFrame([row(1, 7, 10, 1), row(1, 7, 12, 2), row(1, 7, 12, 2), row(1, 0, 3, 1), row(1, 0, 4, 1)], BOX_SCORES)
    got = sorted((r["athlete_id"], r["points"]) for r in merge_latest(None, df).collect())
    assert got == [(0, 3), (0, 4), (7, 12)]


def test_merge_shuffles_rows_once(spark, odd):
    rows = spark.read.schema(BOX_SCORES).parquet(f"{odd}/box_scores.parquet")
    plan = merge_latest(None, rows)._jdf.queryExecution().executedPlan().toString()
    # one shuffle of the merged rows, one of those that are not merged
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 2


def test_bundle_round_trip(spark, sf001):
    bundle = model.publish(spark, sf001)
    players = scored_players(spark, sf001).players
    assert players.exceptAll(bundle.players.select(*PLAYER_COLUMNS)).count() == 0
    assert bundle.players.select(*PLAYER_COLUMNS).exceptAll(players).count() == 0
    assert bundle.coefficients.count() == 7 and bundle.importance.count() == 6
    assert model.load_published_bundle(spark, sf001).count() == players.count()


def test_export_round_trip(spark, sf001):
    back = serving.export_all_csv(spark, sf001)
    rows = serving.explorer.all_export_rows(serving.explorer.filtered(scored_players(spark, sf001).players, serving.explorer.ALL_VIEW))
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_sweep_is_monotone_in_coefficient_sign(spark, sf001):
    b = scored_players(spark, sf001)
    sign = 1 if b.fit.coefficients[1] > 0 else -1
    curves = serving.sensitivity_sweep(spark, sf001).where(F.col("prob_pct").isNotNull())
    from pyspark.sql import Window

    w = Window.partitionBy(*[c for c in ("season", "athlete_id", "athlete_display_name", "team_display_name", "draft_season", "overall_pick")]).orderBy("step")
    steps = curves.withColumn("_prev", F.lag("prob_pct").over(w)).where(F.col("_prev").isNotNull())
    assert steps.where(sign * (F.col("prob_pct") - F.col("_prev")) < -1e-12).count() == 0


def test_swapping_pair_sides_negates_differences(spark, sf001):
    paired = serving.pair_players(spark, sf001).where(F.col("player1_name") != "Custom Player")
    sides = [c for c in paired.columns if c.startswith("player1_")]
    swapped = paired.select(
        "pair_id",
        *[F.col(c.replace("player1_", "player2_")).alias(c) for c in sides],
        *[F.col(c).alias(c.replace("player1_", "player2_")) for c in sides],
    )
    a = serving.compare.compare_stats(paired).withColumn("d", F.col("player1") - F.col("player2"))
    b = serving.compare.compare_stats(swapped).withColumn("d", F.col("player2") - F.col("player1"))
    assert a.select("pair_id", "stat", "d").exceptAll(b.select("pair_id", "stat", "d")).count() == 0


def test_prospect_board_positions_match_a_sorted_list(spark, sf001):
    board = serving.prospect_board(spark, sf001).orderBy("position").collect()
    assert [r["position"] for r in board] == list(range(1, len(board) + 1))
    rows = serving.explorer.filtered(scored_players(spark, sf001).players, serving.explorer.ALL_VIEW).collect()

    def key(r):
        k = [(r["pred_prob"] is None, -(r["pred_prob"] or 0.0))]
        for c in CANONICAL_ORDER:
            k.append((r[c] is None, r[c] if r[c] is not None else 0))
        return k

    want = [r["athlete_display_name"] for r in sorted(rows, key=key)]
    assert [r["Player"] for r in board] == want


def test_sorted_names_are_in_code_point_order(spark, sf001):
    got = serving.sorted_names(spark, sf001).orderBy("position").collect()
    names = [r["athlete_display_name"] for r in got]
    assert names == sorted(names) and [r["position"] for r in got] == list(range(1, len(names) + 1))


def test_class_histogram_against_python(spark, sf001):
    import math

    rows = [(r["drafted"], r["ppg"]) for r in scored_players(spark, sf001).players.select("drafted", "ppg").collect() if r["ppg"] is not None]
    spread = max(v for _, v in rows) - min(v for _, v in rows)
    r = spread / 30
    width = min(m * 10.0**k for k in range(-6, 7) for m in (1, 2, 5) if m * 10.0**k >= r)
    want = {}
    for d, v in rows:
        cls = "Drafted" if d == 1 else "Not Drafted"
        b = math.floor(v / width)
        want[(cls, b)] = want.get((cls, b), 0) + 1
    got = {(x["class"], round(x["bin_start"] / width)): x["count"] for x in serving.class_histogram(spark, sf001).collect()}
    assert got == want


def test_approximate_queries_stay_within_their_bounds(spark, sf001):
    from prospectlens.plans import pipeline

    approx = {r["season"]: r for r in pipeline.approx_distinct_athletes(spark, sf001).collect()}
    exact = pipeline.played_games(spark, sf001).groupBy("season").agg(
        F.countDistinct("athlete_id").alias("a"), F.countDistinct("athlete_display_name").alias("n"), F.count(F.lit(1)).alias("r")
    )
    for e in exact.collect():
        a = approx[e["season"]]
        assert a["rows"] == e["r"]
        assert abs(a["athletes"] - e["a"]) <= 0.05 * e["a"] and abs(a["names"] - e["n"]) <= 0.05 * e["n"]

    exact_pct = {tuple(r[:6]): r["percentile"] for r in serving.probability_percentiles(spark, sf001).collect()}
    for r in serving.approx_probability_percentiles(spark, sf001).collect():
        e = exact_pct[tuple(r[:6])]
        assert (e is None and r["percentile"] is None) or abs(e - r["percentile"]) <= 1.0

    players = scored_players(spark, sf001).players.where(F.col("games") >= 10)
    for q in serving.approx_stat_quartiles(spark, sf001).collect():
        status = F.col("drafted") == 1 if q["draft_status"] == "Drafted" else F.col("drafted") != 1
        vals = sorted(r[0] for r in players.where(status & F.col(q["feature"]).isNotNull()).select(q["feature"]).collect())
        n = len(vals)
        assert q["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q[name]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_lookup_and_pair_semantics(spark, sf001):
    looks = serving.lookup_players(spark, sf001).collect()
    names = {r["athlete_display_name"] for r in serving.distinct_names(spark, sf001).collect()}
    queries = {r["query_id"]: r["query_text"] for r in spark.read.parquet(f"{sf001}/name_queries.parquet").where("kind = 'lookup'").collect()}
    assert len(looks) == len(queries)
    for r in looks:
        assert r["found"] == (queries[r["query_id"]] in names)
        if not r["found"]:
            assert r["pred_prob"] == 0.0 and r["athlete_id"] is None
    pairs = {r["pair_id"]: r for r in spark.read.parquet(f"{sf001}/player_pairs.parquet").collect()}
    scen = {r["scenario_id"] for r in spark.read.parquet(f"{sf001}/scenarios.parquet").collect()}
    got = {r["pair_id"] for r in serving.pair_players(spark, sf001).collect()}
    for pid, p in pairs.items():
        left = (p["scenario_id"] in scen) if p["scenario_id"] is not None else (p["player1"] in names)
        assert (pid in got) == (left and p["player2"] in names)


def test_scenario_percentiles_against_the_population(spark, sf001):
    probs = sorted(r[0] for r in scored_players(spark, sf001).players.select("pred_prob").collect() if r[0] is not None)
    import bisect

    for r in serving.scenario_cards(spark, sf001).collect():
        if r["pred_prob"] is None:
            assert r["percentile"] is None and r["stars"] is None
        else:
            want = 100.0 * bisect.bisect_right(probs, r["pred_prob"]) / len(probs)
            assert r["percentile"] == pytest.approx(want, abs=1e-9)
