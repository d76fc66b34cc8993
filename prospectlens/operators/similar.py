"""For every undrafted player, the drafted players whose statistical profile is most alike.

The profiles of drafted players are split into boxes at their medians, one feature after another. A player first meets
the nearest boxes that hold enough of them, which bounds the distance of the last one to be listed. After that only boxes
that begin within this distance can matter, so few pairs are ever compared and the result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.functions.ratings import capped_scale
from prospectlens.operators.selection import first_per_name
from prospectlens.schemas import FEATURE_CAPS, FEATURES
from prospectlens.session import materialize

PROFILES_PER_BOX = 64
#: Halvings at most, so that the list of boxes, which every player is held against, stays short.
MOST_HALVINGS = 12
#: Covers the rounding of distances and of the bounds of boxes.
SLACK = 1e-9


def _profiles(players: DataFrame) -> DataFrame:
    """The first row of each name with its six values against their caps, without rows that lack one."""
    scaled = {f"at_{f}": capped_scale(f, FEATURE_CAPS[f]) for f in FEATURES}
    return first_per_name(players).dropna(subset=list(FEATURES)).withColumns(scaled)


def boxed(drafted: DataFrame, per_box: int = PROFILES_PER_BOX) -> DataFrame:
    """``drafted`` profiles with the number of their ``box``; boxes hold about ``per_box`` of them."""
    found = materialize(drafted.withColumn("box", F.lit(0)), "boxes")
    halvings = min(MOST_HALVINGS, math.ceil(math.log2(max(1, found.count() / per_box))))
    for turn in range(halvings):
        value = F.col(f"at_{FEATURES[turn % len(FEATURES)]}")
        medians = found.groupBy("box").agg(F.percentile_approx(value, 0.5).alias("median"))  # at most 2 ** turn rows
        halved = found.join(F.broadcast(medians), "box").withColumn("box", 2 * F.col("box") + (value > F.col("median")).cast("int"))
        found = materialize(halved.drop("median"), "boxes")
    return found


def _distance_to_box() -> Column:
    """Distance from a profile to the nearest corner, edge or side of a box; 0 within it."""
    gaps = [F.greatest(F.col(f"least_{f}") - F.col(f"at_{f}"), F.col(f"at_{f}") - F.col(f"most_{f}"), F.lit(0.0)) for f in FEATURES]
    return F.sqrt(sum((gap * gap for gap in gaps), F.lit(0.0)))


def _distance(theirs: Column, axes: list[str]) -> Column:
    squares = [F.pow(F.col(axis) - theirs[axis], 2) for axis in axes]
    return F.sqrt(sum(squares[1:], squares[0]))


def similar_drafted_players(players: DataFrame, k: int = 5, per_box: int = PROFILES_PER_BOX) -> DataFrame:
    """The ``k`` nearest drafted players of each undrafted one, by the distance of their capped profiles.

    Ties go to the name that comes first. Players with equal profiles are compared once. Only pairs within the distance
    that the first box bounds are kept, so what is sorted and shuffled grows with the players and not with the boxes.
    """
    axes = [f"at_{f}" for f in FEATURES]
    profiles = materialize(_profiles(players).select("athlete_display_name", "season", "overall_pick", "drafted", *axes), "profiles")
    # of drafted players with equal profiles only the first k names can be listed
    place = F.row_number().over(Window.partitionBy(*axes).orderBy("athlete_display_name"))
    drafted = profiles.where("drafted = 1").withColumn("place", place).where(F.col("place") <= k)
    drafted = boxed(drafted.drop("place", "drafted"), per_box)
    undrafted = profiles.where("drafted = 0").select("athlete_display_name", *axes)

    bounds = [f(f"at_{name}").alias(f"{end}_{name}") for name in FEATURES for end, f in (("least", F.min), ("most", F.max))]
    boxes = F.broadcast(drafted.groupBy("box").agg(F.count("*").alias("n"), *bounds))  # at most 2 ** MOST_HALVINGS rows
    held = drafted.groupBy("box").agg(F.collect_list(F.struct(*axes)).alias("held"))

    asked = undrafted.select(*axes).distinct().crossJoin(boxes)
    first = asked.groupBy(*axes).agg(F.min_by("box", F.when(F.col("n") >= k, _distance_to_box())).alias("box"))
    distances = F.array_sort(F.transform("held", lambda theirs: _distance(theirs, axes)))
    # without a box that holds enough, all boxes are visited
    reach = F.coalesce(F.get(distances, F.lit(k - 1)), F.lit(float("inf"))) + SLACK
    reached = materialize(first.join(held, "box", "left").select(*axes, reach.alias("reach")), "reaches")

    theirs = drafted.select("box", F.struct(*axes).alias("theirs"), F.col("athlete_display_name").alias("similar_name"), "season", "overall_pick")
    visits = reached.crossJoin(boxes).where(_distance_to_box() <= F.col("reach")).select(*axes, "reach", "box")
    met = visits.join(theirs, "box").withColumn("distance", _distance(F.col("theirs"), axes)).where("distance <= reach")
    best = Window.partitionBy(*axes).orderBy("distance", "similar_name")
    found = met.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    found = found.select(*axes, "position", "similar_name", F.col("season").alias("similar_season"), F.col("overall_pick").alias("similar_pick"), "distance")
    return undrafted.join(found, axes).drop(*axes)
