"""Grading documents by ordinal regression with cumulative links.

One weight per hashed word (or trait of the text) serves all grades; ordered thresholds part them:
``P(grade > k) = sigmoid(weights . features - threshold[k])``. The fit uses a bounded sample of rated documents; the
grades are predicted for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectlens.llm.samples import bounded_sample
from prospectlens.session import materialize

SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
CAPITALS = bytes(range(65, 91))
#: Steps of the traits: shares of signs and capitals, and distinct words by words.
STEPS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7)


def features(text: str) -> set[int]:
    """Hashes of the words of a text, in lower case and without signs, and of its traits."""
    written = text.encode()
    plain = written.translate(None, SIGNS)
    words = plain.lower().split()
    distinct = set(words)
    traits = (
        ("signs", 1 - len(plain) / max(1, len(written))),
        ("capitals", 1 - len(plain.translate(None, CAPITALS)) / max(1, len(plain))),
        ("bars", written.count(b"|") / max(1, len(words))),
    )
    found = {crc32(word) for word in distinct}
    found.update(crc32(f" {name} {sum(value > s for s in STEPS)}".encode()) for name, value in traits)
    size = min(12, len(words).bit_length())
    found.add(crc32(f" words {size}".encode()))
    found.add(crc32(f" distinct {size} {round(10 * len(distinct) / max(1, len(words)))}".encode()))
    return found


@dataclass
class GradeModel:
    """Weights by feature and the ordered thresholds between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def tails(self, text: str) -> np.ndarray:
        """The probability that a text's grade is above each threshold."""
        score = sum(self.weights[f] for f in features(text) & self.weights.keys())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))

    def predict(self, text: Column) -> Column:
        """``expected`` grade and ``top`` (probability of the highest grade) of a text column; null counts as empty."""

        @F.pandas_udf("expected double, top double")
        def grade(texts: pd.Series) -> pd.DataFrame:
            tails = np.array([self.tails(t or "") for t in texts]).reshape(len(texts), len(self.thresholds))
            return pd.DataFrame({"expected": tails.sum(axis=1), "top": tails[:, -1]})

        return grade(text)


def fit_cumulative(rows: np.ndarray, columns: np.ndarray, n_columns: int, grades: np.ndarray, n_grades: int, penalty: float = 1.0, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds for binary features, given as the row and column of each 1.

    Maximises the likelihood of the grades less ``penalty / 2`` times the squared weights, by Adam steps.
    """
    n = max(1, len(grades))
    above = np.array([(grades > k).mean() for k in range(n_grades - 1)]) if len(grades) else np.full(n_grades - 1, 0.5)
    above = np.clip(above, 0.5 / n, 1 - 0.5 / n)
    start = np.log(1 - above) - np.log(above)
    # the first threshold, then the logarithms of the gaps, which keeps the thresholds in order
    params = np.concatenate([np.zeros(n_columns), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    at = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, gaps = params[:n_columns], np.exp(params[n_columns + 1 :])
        thresholds = params[n_columns] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns], minlength=len(grades))
        tails = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -500, 500)))
        edges = np.hstack([np.ones((len(grades), 1)), tails, np.zeros((len(grades), 1))])
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-12)
        slope = edges * (1 - edges)
        by_score = (slope[at, grades + 1] - slope[at, grades]) / chance  # of the negative log-likelihood
        by_edge = np.zeros((len(grades), n_grades + 1))
        by_edge[at, grades] += slope[at, grades] / chance
        by_edge[at, grades + 1] -= slope[at, grades + 1] / chance
        by_threshold = by_edge[:, 1:-1].sum(axis=0)
        from_gap = np.cumsum(by_threshold[::-1])[::-1]
        slopes = np.bincount(columns, by_score[rows], minlength=n_columns) + penalty * weights
        slopes = np.concatenate([slopes, from_gap[:1], from_gap[1:] * gaps]) / n
        first, second = 0.9 * first + 0.1 * slopes, 0.999 * second + 0.001 * slopes**2
        params = params - 0.1 * (1 - step / steps) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(params[n_columns + 1 :])
    return params[:n_columns], params[n_columns] + np.concatenate([[0.0], np.cumsum(gaps)])


def train_grades(
    rated: DataFrame, n_grades: int, size: int = 12_000, n_features: int = 3000, id_column: str = "doc_id", text_column: str = "text", grade_column: str = "grade"
) -> GradeModel:
    """Fit on at most ``size`` rated documents and the ``n_features`` features that tell the grades apart best.

    ``grade_column`` holds 0 to ``n_grades - 1``; rows with a null grade are left out. Of documents that share their
    six smallest features, which copies do, only one is used.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(features(t or "")) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["grade", "features"])

    known = rated.where(F.col(grade_column).isNotNull()).select(id_column, text_column, grade_column)
    sample = bounded_sample(known, size, id_column).select(text_column, F.col(grade_column).cast("int"))
    extracted = sample.mapInArrow(extract, "grade int, features array<long>")
    extracted = extracted.dropDuplicates(["features"]).withColumn("smallest", F.slice("features", 1, 6))
    distinct = materialize(extracted.groupBy("smallest").agg(F.min_by(F.struct("grade", "features"), F.hash("features")).alias("one")).select("one.*"), "rated-sample")
    sizes = {row["grade"]: row["count"] for row in distinct.groupBy("grade").count().collect()}
    total = max(1, sum(sizes.values()))
    in_grade = [F.count_if(F.col("grade") == g).alias(f"g{g}") for g in range(n_grades)]
    counted = distinct.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), *in_grade)
    # chi-squared distance between how often the feature occurs in each grade and overall
    distance = sum(
        F.pow(F.col(f"g{g}") - F.col("n") * (sizes.get(g, 0) / total), 2) / (F.col("n") * max(sizes.get(g, 0), 1) / total)
        for g in range(n_grades)
    )
    best = counted.where("n >= 5").withColumn("distance", distance).orderBy(F.desc("distance"), "feature").limit(n_features)
    chosen = sorted(row["feature"] for row in best.collect())
    kept = F.array_intersect("features", F.array(*map(F.lit, chosen)) if chosen else F.array().cast("array<long>"))
    examples = distinct.select("grade", kept.alias("features")).collect()
    place = {feature: i for i, feature in enumerate(chosen)}
    rows = np.repeat(np.arange(len(examples)), [len(e["features"]) for e in examples]).astype("i8")
    columns = np.array([place[f] for e in examples for f in e["features"]], dtype="i8")
    grades = np.array([e["grade"] for e in examples], dtype="i8")
    weights, thresholds = fit_cumulative(rows, columns, len(chosen), grades, n_grades)
    return GradeModel({f: float(w) for f, w in zip(chosen, weights, strict=True)}, thresholds)


def grade_of_labels(quality: Column, toxic: Column) -> Column:
    """0: low quality, 1: good but toxic, 2: good. Null where quality is null; a null ``toxic`` counts as not toxic."""
    return F.when(quality == 0, 0).when((quality == 1) & (toxic == 1), 1).when(quality == 1, 2)
