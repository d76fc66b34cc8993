"""Finds the one athlete behind a college pick by name, school and year.

The link by name alone labels every namesake of a drafted player. This one also asks for the school and a season before
the draft, allows two misspelt characters, and leaves a pick open when several athletes fit equally well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectlens.functions.edits import near_texts
from prospectlens.operators.selection import CATCH_ALL_ATHLETE

PICK_KEYS = ("PERSON_ID", "draft_season", "overall_pick", "college", "draft_clean_name")


def possible_schools(team: Column) -> Column:
    """What a school can be called whose team has this name: the name itself, or its part before any space."""
    words = F.split(team, " ", -1)
    return F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))


def resolve_draft_links(picks: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per distinct pick with the athlete that fits it best, if there is exactly one.

    ``picks`` has the columns PICK_KEYS, ``stats`` those of player-seasons. The fewest edits between the name keys win,
    then the latest season. ``n_best`` counts the athletes that are left; unless it is 1, the link stays null.
    """
    distinct_picks = picks.select(*PICK_KEYS).distinct()
    athletes = stats.where(F.col("athlete_id") != CATCH_ALL_ATHLETE)
    athletes = athletes.select("athlete_id", "season", "clean_name", F.explode(possible_schools(F.col("team_display_name"))).alias("college"))
    athletes = athletes.where("college != ''").distinct()
    fitting = near_texts(distinct_picks, athletes, "draft_clean_name", "clean_name", on=["college"]).where("season <= draft_season")
    # athletes are counted per number of edits and season first, so that the best such group is a plain minimum
    groups = fitting.groupBy(*PICK_KEYS, "edits", "season").agg(F.countDistinct("athlete_id").alias("n"), F.min("athlete_id").alias("athlete_id"))
    fit = F.struct("edits", (-F.col("season")).alias("recency"), "n", "athlete_id")
    found = groups.select(*PICK_KEYS, fit.alias("fit"))
    open_picks = distinct_picks.withColumn("fit", F.lit(None).cast(found.schema["fit"].dataType))
    best = found.unionByName(open_picks).groupBy(*PICK_KEYS).agg(F.min("fit").alias("best"))
    one = F.col("best.n") == 1
    return best.select(
        *PICK_KEYS,
        F.coalesce("best.n", F.lit(0)).cast("long").alias("n_best"),
        F.when(one, F.col("best.athlete_id")).alias("athlete_id"),
        F.when(one, F.col("best.edits")).alias("edits"),
        F.when(one, -F.col("best.recency")).alias("last_season"),
    )
