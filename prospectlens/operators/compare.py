"""Head-to-head comparisons for a table of pair requests.

Each side is resolved by an equi-join on the exact display name (or on the scenario id), so the work grows
with the number of requests; no pair of players is formed unless a request names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectlens.functions.numeric import decimal_text, percent_text, round_half_even
from prospectlens.functions.ratings import capped_scale, rating_band, star_label, star_stars
from prospectlens.operators.cumulative import percentile_of_probes
from prospectlens.schemas import FEATURE_CAPS, FEATURE_LABELS, FEATURES

SIDE_FIELDS = ("name", "team", "season", *FEATURES, "prob")


def side_table(rows: DataFrame, key: str) -> DataFrame:
    """(key, name, team, season, six features, prob) from player-shaped rows with ``pred_prob``."""
    return rows.select(
        F.col(key).alias("_key"),
        F.col("athlete_display_name").alias("name"),
        F.col("team_display_name").alias("team"),
        F.col("season").cast("int").alias("season"),
        *[F.col(f).cast("double").alias(f) for f in FEATURES],
        F.col("pred_prob").alias("prob"),
    )


def _prefixed(side: DataFrame, prefix: str) -> DataFrame:
    return side.select(F.col("_key").alias(f"_{prefix}_key"), *[F.col(c).alias(f"{prefix}_{c}") for c in SIDE_FIELDS])


def requested_names(pairs: DataFrame) -> DataFrame:
    """The display names that the requests ask for, in one column; a left side with a scenario asks for none."""
    left = F.when(F.col("scenario_id").isNull(), F.col("player1"))
    return pairs.select(F.explode(F.array(left, F.col("player2"))).alias("name")).where(F.col("name").isNotNull()).distinct()


def pair_players(pairs: DataFrame, firsts: DataFrame, scenarios_scored: DataFrame) -> DataFrame:
    """Two stat lines and probabilities per request; a request with a missing side gives no row.

    ``firsts`` is one row per display name; ``scenarios_scored`` is scenario rows with their probability.
    The left side is the scenario when ``scenario_id`` is set, else the row of ``player1``.
    """
    real = side_table(firsts, "athlete_display_name")
    scen = side_table(scenarios_scored, "scenario_id")
    left_real = pairs.where(F.col("scenario_id").isNull()).join(
        _prefixed(real, "player1"), F.col("player1") == F.col("_player1_key")
    )
    left_scen = pairs.where(F.col("scenario_id").isNotNull()).join(
        _prefixed(scen, "player1"), F.col("scenario_id") == F.col("_player1_key")
    )
    cols = ["pair_id", "player2"] + [f"player1_{c}" for c in SIDE_FIELDS]
    left = left_real.select(*cols).unionByName(left_scen.select(*cols))
    both = left.join(_prefixed(real, "player2"), F.col("player2") == F.col("_player2_key"))
    return both.select("pair_id", *[f"player1_{c}" for c in SIDE_FIELDS], *[f"player2_{c}" for c in SIDE_FIELDS])


def compare_ratings(paired: DataFrame, players: DataFrame) -> DataFrame:
    """Both sides' probability percentile among all scored rows, with stars, label and band."""
    probes = paired.select("pair_id", F.lit(1).alias("side"), F.col("player1_prob").alias("prob")).unionByName(
        paired.select("pair_id", F.lit(2).alias("side"), F.col("player2_prob").alias("prob"))
    )
    rated = percentile_of_probes(players.select(F.col("pred_prob").alias("prob")), probes, "prob")
    rated = rated.withColumn("stars", star_stars("percentile")).withColumn("label", star_label("percentile"))
    rated = rated.withColumn("band", rating_band("stars"))
    fields = ("percentile", "stars", "label", "band")
    wide = rated.groupBy("pair_id").agg(
        *[F.max(F.when(F.col("side") == s, F.col(f))).alias(f"player{s}_{f}") for s in (1, 2) for f in fields]
    )
    names = paired.select("pair_id", "player1_name", "player1_team", "player2_name", "player2_team")
    out = names.join(wide, "pair_id")
    return out.select(
        "pair_id",
        "player1_name",
        "player1_team",
        *[f"player1_{f}" for f in fields],
        "player2_name",
        "player2_team",
        *[f"player2_{f}" for f in fields],
    )


def compare_stats(paired: DataFrame, scale: bool = False) -> DataFrame:
    """Six rows per request: stat label and both sides' value (capped to 0-100 when ``scale``)."""

    def v(side: int, f: str):
        x = F.col(f"player{side}_{f}")
        return capped_scale(x, FEATURE_CAPS[f]) if scale else x

    entries = [
        F.struct(F.lit(f.upper()).alias("stat"), v(1, f).alias("player1"), v(2, f).alias("player2")) for f in FEATURES
    ]
    return paired.select("pair_id", F.inline(F.array(*entries)))


def compare_differences(paired: DataFrame) -> DataFrame:
    """Nine text rows per request: probability, six features, season and team, with differences.

    Differences are taken before rounding, first side minus second.
    """
    p1, p2 = F.col("player1_prob"), F.col("player2_prob")
    entries = [
        F.struct(
            F.lit("Draft Probability").alias("metric"),
            percent_text(p1, 1, None).alias("player1"),
            percent_text(p2, 1, None).alias("player2"),
            F.concat(decimal_text(round_half_even((p1 - p2) * 100.0, 1)), F.lit(" pp")).alias("difference"),
        )
    ]
    for f in FEATURES:
        a, b = F.col(f"player1_{f}"), F.col(f"player2_{f}")
        entries.append(
            F.struct(
                F.lit(FEATURE_LABELS[f]).alias("metric"),
                decimal_text(round_half_even(a, 1)).alias("player1"),
                decimal_text(round_half_even(b, 1)).alias("player2"),
                decimal_text(round_half_even(a - b, 1)).alias("difference"),
            )
        )
    entries.append(
        F.struct(
            F.lit("Season").alias("metric"),
            F.col("player1_season").cast("string").alias("player1"),
            F.col("player2_season").cast("string").alias("player2"),
            F.lit("-").alias("difference"),
        )
    )
    entries.append(
        F.struct(
            F.lit("Team").alias("metric"),
            F.col("player1_team").alias("player1"),
            F.col("player2_team").alias("player2"),
            F.lit("-").alias("difference"),
        )
    )
    return paired.select("pair_id", F.inline(F.array(*entries)))
