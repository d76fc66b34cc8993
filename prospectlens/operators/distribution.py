"""Distribution summaries: class cohorts, box-plot statistics, histograms and approximate quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectlens.operators.cumulative import cumulative_counts, order_statistics
from prospectlens.schemas import FEATURES
from prospectlens.session import reliable_checkpoint

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def draft_status(drafted: Column | str = "drafted") -> Column:
    d = F.col(drafted) if isinstance(drafted, str) else drafted
    return F.when(d == 1, F.lit("Drafted")).otherwise(F.lit("Undrafted"))


def min_games_cohort(players: DataFrame, min_games: int = 10) -> DataFrame:
    """Rows with at least ``min_games`` games (NULL games drop), labelled Drafted or Undrafted."""
    return players.where(F.col("games") >= min_games).withColumn("draft_status", draft_status())


def long_features(df: DataFrame, ids: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per input row and feature: ids, ``feature``, ``value`` (NULL values kept)."""
    return df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        list(ids), list(features), "feature", "value"
    )


def class_box_stats(players: DataFrame, min_games: int = 10, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature and draft status over non-NULL values: n, quartiles, whiskers and outlier count.

    Quartile p sits at 1-based position p x n + 0.5 of the sorted values, clamped to 1..n and interpolated
    between neighbours. Whiskers are the furthest values within 1.5 IQR of the quartiles. The order
    statistics come from exact distributed cumulative counts, never from sorting a group in one task.
    """
    groups = ["feature", "draft_status"]
    values = long_features(min_games_cohort(players, min_games), ["draft_status"], features).where(
        F.col("value").isNotNull()
    )
    cum = cumulative_counts(values, "value", groups=groups)
    sizes = cum.select(*groups, F.col("n_total").alias("n")).distinct()
    pos = []
    for name, p in QUARTILES:
        h = F.least(F.greatest(F.lit(p) * F.col("n") + 0.5, F.lit(1.0)), F.col("n").cast("double"))
        lo = F.floor(h)
        pos += [
            F.struct(F.lit(name).alias("q"), F.lit("lo").alias("side"), lo.cast("long").alias("rank"), (h - lo).alias("frac")),
            F.struct(
                F.lit(name).alias("q"),
                F.lit("hi").alias("side"),
                F.least(lo + 1, F.col("n")).cast("long").alias("rank"),
                (h - lo).alias("frac"),
            ),
        ]
    targets = sizes.select(*groups, "n", F.inline(F.array(*pos)))
    picked = order_statistics(cum, targets, "value", groups)
    quart = picked.groupBy(*groups, "n", "q").agg(
        F.max(F.when(F.col("side") == "lo", F.col("rank_value"))).alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("rank_value"))).alias("_hi"),
        F.max("frac").alias("_frac"),
    )
    quart = quart.withColumn("_v", F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
    stats = quart.groupBy(*groups, "n").agg(
        *[F.max(F.when(F.col("q") == name, F.col("_v"))).alias(name) for name, _ in QUARTILES]
    )
    iqr = F.col("q3") - F.col("q1")
    stats = stats.withColumn("_lf", F.col("q1") - 1.5 * iqr).withColumn("_uf", F.col("q3") + 1.5 * iqr)
    # One row per feature and status, twelve at most: they go to the player rows, which stay where they are.
    stats = reliable_checkpoint(stats)
    fenced = values.join(F.broadcast(stats), groups)
    v = F.col("value")
    whiskers = fenced.groupBy(*groups).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).alias("n_outliers"),
    )
    return stats.join(whiskers, groups).select(
        *groups,
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def approx_stat_quartiles(players: DataFrame, min_games: int = 10, accuracy: int = 10000) -> DataFrame:
    """Quartiles per feature and draft status from a mergeable quantile sketch: rank error 1/``accuracy``."""
    values = long_features(min_games_cohort(players, min_games), ["draft_status"]).where(F.col("value").isNotNull())
    q = values.groupBy("feature", "draft_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "feature",
        "draft_status",
        F.col("n").cast("long"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def nice_width(spread: Column, bins: int) -> Column:
    """The smallest 1, 2 or 5 x 10^k at least ``spread / bins``; 1 when the spread is 0."""
    r = spread / F.lit(float(bins))
    k = F.floor(F.log10(r))
    candidates = []
    for shift in (-1, 0, 1):
        for m in (1.0, 2.0, 5.0):
            c = F.lit(m) * F.pow(F.lit(10.0), k + shift)
            candidates.append(F.when(c >= r, c))
    return F.when(spread > 0, F.least(*candidates)).otherwise(F.lit(1.0))


def histogram(values: DataFrame, value: str, bins: int, classes: str | None = None) -> DataFrame:
    """Counts in left-closed bins of a shared 'nice' width anchored at 0; only non-empty bins appear."""
    v = values.where(F.col(value).isNotNull())
    width = v.agg(nice_width(F.max(value) - F.min(value), bins).alias("_width"))
    # ``width`` is a one-row aggregate.
    binned = v.crossJoin(width).withColumn("_bin", F.floor(F.col(value) / F.col("_width")))
    keys = [classes] if classes else []
    counts = binned.groupBy(*keys, "_bin", "_width").agg(F.count(F.lit(1)).alias("count"))
    start = F.col("_bin") * F.col("_width")
    return counts.select(*keys, start.alias("bin_start"), (start + F.col("_width")).alias("bin_end"), F.col("count").cast("long"))


def class_histogram(players: DataFrame, feature: str = "ppg", bins: int = 30) -> DataFrame:
    """Histogram of ``feature`` for Drafted and Not Drafted rows on shared bins."""
    cls = F.when(F.col("drafted") == 1, "Drafted").when(F.col("drafted") == 0, "Not Drafted")
    v = players.select(cls.alias("class"), F.col(feature).cast("double").alias("_x")).where(F.col("class").isNotNull())
    return histogram(v, "_x", bins, "class")


def probability_histogram(players: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of draft probabilities over all scored rows."""
    return histogram(players.select("pred_prob"), "pred_prob", bins)


def feature_max(players: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Population maximum of each feature (NULL when it has no value)."""
    m = players.agg(*[F.max(F.col(f).cast("double")).alias(f) for f in features])
    return m.unpivot([], list(features), "feature", "max_value")
