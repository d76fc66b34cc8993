"""Star tiers, bands, capped profiles and feature labels, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prospectlens.schemas import FEATURE_CAPS, FEATURE_LABELS

# Star tiers: (lowest probability percentile, inclusive; stars; label), best tier first.
STAR_TIERS = (
    (99.5, 5.0, "Elite / Lottery Lock"),
    (99.3, 4.5, "Lottery Range"),
    (99.0, 4.0, "First Round"),
    (98.5, 3.5, "Late First / Early Second"),
    (97.5, 3.0, "Second Round"),
    (96.0, 2.5, "Fringe Draftable"),
    (93.0, 2.0, "On the Radar"),
    (85.0, 1.5, "Long Shot"),
)
# Tier of every percentile below the lowest bound above.
BOTTOM_TIER = (1.0, "Unlikely")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tiered(percentile: Column, pick: int, bottom) -> Column:
    expr = F.when(percentile.isNull(), F.lit(None))
    for tier in STAR_TIERS:
        expr = expr.when(percentile >= tier[0], F.lit(tier[pick]))
    return expr.otherwise(F.lit(bottom))


def star_stars(percentile: Column | str) -> Column:
    """Stars (1 to 5 in halves) of an unrounded probability percentile; NULL stays NULL."""
    return _tiered(_col(percentile), 1, BOTTOM_TIER[0]).cast("double")


def star_label(percentile: Column | str) -> Column:
    """Tier label of an unrounded probability percentile; NULL stays NULL."""
    return _tiered(_col(percentile), 2, BOTTOM_TIER[1]).cast("string")


def rating_band(stars: Column | str) -> Column:
    """'high' for 4 stars or more, 'mid' for 3 or more, else 'low'; NULL stays NULL."""
    s = _col(stars)
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s >= 4, "high").when(s >= 3, "mid").otherwise("low")


def percentile_band(percentile: Column | str) -> Column:
    """'top' at 90 or more, 'high' at 70, 'mid' at 50, else 'low'; NULL stays NULL."""
    p = _col(percentile)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p >= 90, "top")
        .when(p >= 70, "high")
        .when(p >= 50, "mid")
        .otherwise("low")
    )


def capped_scale(value: Column | str, cap: Column | float) -> Column:
    """value / cap * 100, at most 100 and without a lower bound; NULL stays NULL (never 100)."""
    v = _col(value).cast("double")
    return F.when(v.isNotNull(), F.least(v / (cap if isinstance(cap, Column) else F.lit(cap)) * 100.0, F.lit(100.0)))


def feature_cap(feature: Column | str) -> Column:
    """Cap of a feature name, from a literal map; unknown names give NULL."""
    pairs = []
    for k, v in FEATURE_CAPS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(feature))


def feature_label(feature: Column | str) -> Column:
    """Display label of a feature name, from a literal map; unknown names give NULL."""
    pairs = []
    for k, v in FEATURE_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(feature))
