"""In-sample evaluation of the draft model: accuracy, exact ROC curve and AUC, and binned approximations."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.operators.cumulative import cumulative_counts


def _labelled(scored_train: DataFrame, score: str, label: str) -> DataFrame:
    return scored_train.select(
        F.col(score).alias("score"),
        (F.col(label) == 1).cast("long").alias("pos"),
        (F.col(label) == 0).cast("long").alias("neg"),
    )


def accuracy(scored_train: DataFrame, threshold: float = 0.5, score: str = "pred_prob", label: str = "drafted") -> DataFrame:
    """Share of rows where (score strictly above ``threshold``) equals the label; exactly 0.5 predicts 0."""
    hit = ((F.col(score) > threshold).cast("int") == F.col(label)).cast("double")
    return scored_train.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("n_rows"))


def roc_counts(scored_train: DataFrame, score: str = "pred_prob", label: str = "drafted") -> DataFrame:
    """Per distinct score: positives and negatives at it, cumulative counts at or below it, and totals."""
    return cumulative_counts(_labelled(scored_train, score, label), "score", weights=["pos", "neg"])


def roc_auc(scored_train: DataFrame, score: str = "pred_prob", label: str = "drafted") -> DataFrame:
    """Exact AUC: over all (positive, negative) pairs the share where the positive scores higher, ties 1/2.

    Higher scores always mean the positive class; the direction is never flipped.
    """
    c = roc_counts(scored_train, score, label)
    below = F.col("neg_cum") - F.col("neg")
    wins = F.sum(F.col("pos").cast("double") * (below.cast("double") + F.col("neg").cast("double") / 2.0))
    totals = _labelled(scored_train, score, label).where(F.col("score").isNotNull()).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    )
    area = c.agg(wins.alias("_wins"))
    # Both sides are one-row aggregates.
    return area.crossJoin(totals).select(
        (F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
    )


def roc_curve(scored_train: DataFrame, score: str = "pred_prob", label: str = "drafted") -> DataFrame:
    """True and false positive rates at every distinct score t (share of each class scoring >= t)."""
    c = roc_counts(scored_train, score, label)
    tpr = (F.col("pos_total") - (F.col("pos_cum") - F.col("pos"))).cast("double") / F.col("pos_total").cast("double")
    fpr = (F.col("neg_total") - (F.col("neg_cum") - F.col("neg"))).cast("double") / F.col("neg_total").cast("double")
    return c.select(
        F.col("score").alias("threshold"),
        F.when(F.col("pos_total") > 0, tpr).alias("tpr"),
        F.when(F.col("neg_total") > 0, fpr).alias("fpr"),
        F.col("pos").alias("n_pos_at"),
        F.col("neg").alias("n_neg_at"),
    )


def quantile_cuts(df: DataFrame, column: str, bins: int, relative_error: float) -> list[tuple[float, float]]:
    """Distinct approximate quantile cut points of ``column`` with the highest level each one stands for.

    One streaming sketch pass; only ``bins`` numbers reach the driver.
    """
    levels = [i / bins for i in range(1, bins)]
    cuts = df.approxQuantile(column, levels, relative_error)
    best: dict[float, float] = {}
    for level, cut in zip(levels, cuts):
        best[cut] = max(level, best.get(cut, 0.0))
    return sorted(best.items())


def _bucketed(df: DataFrame, column: str, cuts: list[tuple[float, float]], out: str) -> DataFrame:
    splits = [float("-inf")] + [c for c, _ in cuts] + [float("inf")]
    b = Bucketizer(splits=splits, inputCol=column, outputCol=out, handleInvalid="keep")
    return b.transform(df)


def approx_roc_auc(
    scored_train: DataFrame, score: str = "pred_prob", label: str = "drafted", bins: int = 4000, relative_error: float = 1e-4
) -> DataFrame:
    """AUC from counts in approximate-quantile score bins; pairs inside one bin count one half.

    Only pairs that share a bin but not a score are misjudged, and each bin holds about 1/``bins`` of the
    rows, so the error stays below 1/(2 x bins) plus the sketch error. Class totals are exact.
    """
    lab = _labelled(scored_train, score, label).where(F.col("score").isNotNull())
    cuts = quantile_cuts(lab, "score", bins, relative_error)
    # Each cut value has a bin of its own, so rows tied on it never share one with the scores just above.
    after = {math.nextafter(cut, math.inf): level for cut, level in cuts}
    cuts = sorted({**after, **dict(cuts)}.items())
    binned = _bucketed(lab, "score", cuts, "_bin").groupBy("_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # At most ``bins`` rows, so a single ordered window over them is bounded.
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    acc = binned.withColumn("_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return acc.agg(
        (
            F.sum(F.col("pos").cast("double") * (F.col("_below") + F.col("neg") / 2.0))
            / (F.sum("pos").cast("double") * F.sum("neg").cast("double"))
        ).alias("auc"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"),
    )


def approx_percentile_of_rows(
    rows: DataFrame, value: str, out: str = "percentile", bins: int = 1000, relative_error: float = 1e-4
) -> DataFrame:
    """Each row plus an approximate share (x 100) of rows at or below its value.

    The estimate is the highest quantile level whose cut point is at or below the value, so it never
    decreases as the value grows and is off by at most 100/``bins`` points plus the sketch error. No
    shuffle: one sketch pass, then a map-side bucket lookup.
    """
    cuts = quantile_cuts(rows.where(F.col(value).isNotNull()), value, bins, relative_error)
    levels = F.array(*[F.lit(0.0)] + [F.lit(level * 100.0) for _, level in cuts])
    b = _bucketed(rows, value, cuts, "_bucket")
    est = F.when(F.col(value).isNotNull(), F.element_at(levels, F.col("_bucket").cast("int") + 1))
    return b.withColumn(out, est).drop("_bucket")
