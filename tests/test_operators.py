"""Operators against hand-computed values and brute-force versions on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.functions.ratings import star_stars
from prospectlens.operators import names_search
from prospectlens.operators.compare import compare_differences
from prospectlens.operators.cumulative import global_positions, percentile_of_probes, percentile_of_rows
from prospectlens.operators.distribution import class_box_stats, nice_width
from prospectlens.operators.evaluation import approx_percentile_of_rows
from prospectlens.operators.names_search import search_names
from prospectlens.operators.scenarios import grid_values
from prospectlens.operators.selection import first_per_name, latest_season
from prospectlens.schemas import CANONICAL_ORDER, PLAYER_COLUMNS
from prospectlens.session import materialize


def _values(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")


def test_percentile_counts_ties_and_skips_null(spark):
    df = _values(spark, [0.1, 0.2, 0.2, 0.9, None])
    got = {r["id"]: r["percentile"] for r in percentile_of_rows(df, "v").collect()}
    assert got == {0: 25.0, 1: 75.0, 2: 75.0, 3: 100.0, 4: None}


def test_probes_do_not_join_population(spark):
    pop = _values(spark, [0.1, 0.2, 0.2, 0.9, None])
    probes = _values(spark, [0.05, 0.2, 0.5, 1.0, None])
    got = {r["id"]: r["percentile"] for r in percentile_of_probes(pop, probes, "v").collect()}
    assert got == {0: 0.0, 1: 75.0, 2: 75.0, 3: 100.0, 4: None}


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_percentile_equals_cume_dist_under_any_partitioning(spark, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        values = [float((i * 37) % 101) / 7 for i in range(500)] + [3.0] * 200
        df = _values(spark, values).repartition(5)
        got = {r["id"]: r["percentile"] for r in percentile_of_rows(df, "v").collect()}
        brute = df.withColumn("c", F.cume_dist().over(Window.orderBy("v")) * 100)
        want = {r["id"]: r["c"] for r in brute.collect()}
        assert got.keys() == want.keys()
        for k in got:
            assert got[k] == pytest.approx(want[k], abs=1e-9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_grouped_percentiles(spark):
    rows = [("a", 1.0), ("a", 2.0), ("b", 2.0), ("b", 2.0), ("b", 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted((r["g"], r["v"] or -1.0, r["percentile"] or -1.0) for r in percentile_of_rows(df, "v", groups=["g"]).collect())
    want = [("a", 1.0, 50.0), ("a", 2.0, 100.0), ("b", -1.0, -1.0), ("b", 2.0, 200 / 3), ("b", 2.0, 200 / 3), ("b", 5.0, 100.0)]
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_thousand_distinct_scores_fill_tiers(spark):
    df = _values(spark, [float(i) for i in range(1000)])
    pct = percentile_of_rows(df, "v").withColumn("stars", star_stars("percentile"))
    counts = {r["stars"]: r["count"] for r in pct.groupBy("stars").count().collect()}
    assert [counts[s] for s in (5.0, 4.5, 4.0, 3.5, 3.0, 2.5, 2.0, 1.5, 1.0)] == [6, 2, 3, 5, 10, 15, 30, 80, 849]


def test_approx_percentiles_bounded_and_monotone(spark):
    values = [float((i * 7919) % 10007) / 10007 for i in range(5000)] + [0.5] * 1000
    df = _values(spark, values)
    exact = {r["id"]: r["percentile"] for r in percentile_of_rows(df, "v").collect()}
    approx = approx_percentile_of_rows(df, "v").collect()
    for r in approx:
        assert abs(r["percentile"] - exact[r["id"]]) <= 1.0
    ordered = sorted((r["v"], r["percentile"]) for r in approx)
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))


def test_global_positions_with_repeats(spark):
    rows = [("b", 2), ("a", 1), ("b", 2), ("c", 3), ("a", 1), ("a", 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = sorted((r["position"], r["k"]) for r in global_positions(df, [F.col("k")]).collect())
    assert got == [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "b"), (6, "c")]


def test_box_stats_hand_case(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 100]
    rows = [(float(v), 1, 20) for v in values]
    schema = "ppg double, drafted int, games long"
    df = spark.createDataFrame(rows, schema)
    for f in ("rpg", "apg", "spg", "bpg", "mpg"):
        df = df.withColumn(f, F.lit(None).cast("double"))
    out = class_box_stats(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["feature"], r["draft_status"], r["n"]) == ("ppg", "Drafted", 8)
    assert (r["q1"], r["median"], r["q3"]) == (2.5, 4.5, 6.5)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1.0, 7.0, 1)


def test_nice_width(spark):
    df = spark.createDataFrame([(35.0,), (0.0,), (1000.0,), (0.3,)], "s double")
    got = [r["w"] for r in df.select(nice_width(F.col("s"), 30).alias("w")).collect()]
    assert got == pytest.approx([2.0, 1.0, 50.0, 0.01])


def test_grid_values():
    g = grid_values(49.0)
    assert len(g) == 50 and g[0] == 0.0 and g[-1] == pytest.approx(58.8) and g[1] == pytest.approx(1.2)
    assert grid_values(None) == [None] * 50


def test_compare_differences_subtracts_before_rounding(spark):
    cols = ["pair_id", "player1_prob", "player2_prob", "player1_season", "player2_season", "player1_team", "player2_team"]
    feats = [f"player{s}_{f}" for s in (1, 2) for f in ("ppg", "rpg", "apg", "spg", "bpg", "mpg")]
    row = (1, 0.5, 0.25, 2024, None, "North", "South") + (10.26, 1.0, 1.0, 1.0, 1.0, 1.0, 10.14, 1.0, 1.0, 1.0, 1.0, 1.0)
    types = ["long", "double", "double", "int", "int", "string", "string"] + ["double"] * 12
    df = spark.createDataFrame([row], ", ".join(f"{c} {t}" for c, t in zip(cols + feats, types)))
    got = {r["metric"]: r for r in compare_differences(df).collect()}
    assert (got["Points Per Game"]["player1"], got["Points Per Game"]["player2"], got["Points Per Game"]["difference"]) == ("10.3", "10.1", "0.1")
    assert (got["Draft Probability"]["player1"], got["Draft Probability"]["difference"]) == ("50%", "25 pp")
    assert (got["Season"]["player1"], got["Season"]["player2"], got["Season"]["difference"]) == ("2024", None, "-")


def test_search_names_against_brute_force(spark):
    names = ["Sam Rivers", "sam rivers jr", "José Peña", "Lee Park-Hale", "A.J. Cole", "Bo", "Max .* Vale"]
    ndf = spark.createDataFrame([(n,) for n in names], "athlete_display_name string")
    queries = ["riv", "SAM", "", "é", "e p", ".*", "zz", "o", None, " sam"]
    qdf = spark.createDataFrame([(i, q, "search") for i, q in enumerate(queries)] + [(99, "Bo", "lookup")], "query_id long, query_text string, kind string")
    got = sorted((r["query_id"], r["position"], r["athlete_display_name"]) for r in search_names(ndf, qdf).collect())
    want = []
    for i, q in enumerate(queries):
        if q is None:
            continue
        hits = sorted(n for n in names if q.lower() in n.lower())[:100]
        want += [(i, p + 1, n) for p, n in enumerate(hits)]
    assert got == sorted(want)


def _players(spark, rows):
    schema = T.StructType(
        [
            T.StructField(c, t)
            for c, t in zip(
                PLAYER_COLUMNS,
                [T.IntegerType(), T.LongType(), T.StringType(), T.StringType(), T.LongType()]
                + [T.DoubleType()] * 9
                + [T.StringType(), T.IntegerType(), T.IntegerType(), T.IntegerType(), T.StringType(), T.StringType(), T.IntegerType(), T.DoubleType()],
            )
        ]
    )
    return spark.createDataFrame(rows, schema)


def _row(season, aid, name, team, games, ppg, pick=None, rnd=None, dseason=None, prob=0.1):
    return (season, aid, name, team, games, 20.0, ppg, 3.0, 2.0, 1.0, 0.5, 0.4, 0.3, 0.7, name.lower() if name else None,
            dseason, pick, rnd, "Team" if pick else None, "U" if pick else None, 1 if pick else 0, prob)


def test_first_per_name_against_window(spark):
    rows = [
        _row(2024, 1, "Sam", "North", 10, 12.0),
        _row(2023, 2, "Sam", "South", 5, 8.0, pick=5, rnd=1, dseason=2024),
        _row(2023, 2, "Sam", "South", 5, 8.0, pick=3, rnd=1, dseason=2022),
        _row(2025, 3, "Lee", "East", 3, 4.0),
        _row(2025, 4, None, "East", 3, 4.0),
    ]
    df = _players(spark, rows)
    got = sorted(tuple(r) for r in first_per_name(df).collect())
    w = Window.partitionBy("athlete_display_name").orderBy(*[F.col(c).asc_nulls_last() for c in CANONICAL_ORDER])
    brute = df.where(F.col("athlete_display_name").isNotNull()).withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    assert got == sorted(tuple(r) for r in brute.collect())
    assert {r["athlete_display_name"]: r["overall_pick"] for r in first_per_name(df).collect()}["Sam"] == 3


def test_latest_season_keeps_ties_and_null_ids(spark):
    rows = [
        _row(2024, 1, "Sam", "North", 10, 12.0),
        _row(2024, 1, "Sam", "West", 10, 12.0),
        _row(2023, 1, "Sam", "North", 10, 12.0),
        _row(2022, None, "X", "North", 10, 12.0),
        _row(2021, None, "Y", "North", 10, 12.0),
        _row(2021, 0, "Unrostered Player", "East", 10, 12.0),
        _row(2020, 0, "Unrostered Player", "East", 10, 12.0),
    ]
    got = sorted((r["season"], r["team_display_name"]) for r in latest_season(_players(spark, rows)).collect())
    assert got == [(2021, "East"), (2022, "North"), (2024, "North"), (2024, "West")]


def test_values_that_most_rows_share_keep_every_row(spark):
    # Made-up values: zero fills two thirds of one group, the other group is small, and some rows have no value.
    rows = [(i, "big", 0.0 if i % 3 else float(i)) for i in range(900)] + [(i, None, float(i % 4)) for i in range(900, 920)]
    rows += [(i, "big", None) for i in range(920, 1000)]
    table = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["id"]: r["percentile"] for r in percentile_of_rows(table, "v", groups=["g"]).collect()}
    assert len(got) == 1000
    for i, g, v in rows:
        values = [w for _, h, w in rows if h == g and w is not None]
        assert got[i] is None if v is None else got[i] == pytest.approx(100 * sum(w <= v for w in values) / len(values))


def test_short_searches_find_the_first_names(spark):
    names = spark.createDataFrame([(f"Al {i:03d}",) for i in range(150)] + [("Bo",)], "athlete_display_name string")  # made up
    asked = [(1, "a"), (2, "AL"), (3, "bo"), (4, "zz"), (5, "l 14"), (6, "a")]
    queries = spark.createDataFrame([(i, q, "search") for i, q in asked], "query_id long, query_text string, kind string")
    found = {}
    for row in search_names(names, queries).orderBy("query_id", "position").collect():
        found.setdefault(row.query_id, []).append(row.athlete_display_name)
    first = [f"Al {i:03d}" for i in range(100)]
    assert found == {1: first, 2: first, 3: ["Bo"], 5: [f"Al {i}" for i in range(140, 150)], 6: first}


def test_searches_stop_once_they_have_enough_names(spark, monkeypatch):
    names = spark.range(5000).selectExpr("format_string('Mill %04d', id) AS athlete_display_name")  # made up
    queries = spark.createDataFrame([(1, "mill", "search"), (2, "mill 4999", "search")], "query_id long, query_text string, kind string")
    stored = []

    def counted(df, name):
        table = materialize(df, name)
        stored.append((name, table.count()))
        return table

    monkeypatch.setattr(names_search, "materialize", counted)
    found = search_names(names, queries).groupBy("query_id").count().collect()
    assert {row["query_id"]: row["count"] for row in found} == {1: 100, 2: 1}
    assert sum(n for name, n in stored if name == "found_names") <= 1001


def test_grouped_percentiles_equal_grouped_cume_dist(spark):
    rows = [(f"g{i % 5}", float((i * 31) % 17) if i % 23 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v double").withColumn("id", F.monotonically_increasing_id())
    got = {r["id"]: r["percentile"] for r in percentile_of_rows(df, "v", groups=["g"]).collect()}
    w = Window.partitionBy("g").orderBy("v")
    brute = df.where(F.col("v").isNotNull()).withColumn("c", F.cume_dist().over(w) * 100)
    want = {r["id"]: r["c"] for r in brute.collect()}
    for k, v in got.items():
        if k in want:
            assert v == pytest.approx(want[k], abs=1e-9)
        else:
            assert v is None
