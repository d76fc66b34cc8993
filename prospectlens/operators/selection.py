"""Row selection per group: latest season per athlete, first row per name, and one-row-per-key rules.

All of them are aggregations rather than windows over the raw groups. A window puts each whole group into
one task, and the feed's catch-all athlete (a tenth of all rows) would become one straggler task. An
aggregate folds each group map-side first, so a hot group ships one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectlens.schemas import CANONICAL_ORDER

#: The id under which the feed lists everybody whom it cannot name.
CATCH_ALL_ATHLETE = 0


def latest_season(linked: DataFrame) -> DataFrame:
    """Every row whose season is the latest of its athlete_id (NULL ids form one group); ties all survive.

    The catch-all athlete and the rows without an id can be a large part of the table. They are compared with their
    latest seasons, two numbers, so that only the rows of real athletes are joined on their id.
    """
    catch_all, missing = F.col("athlete_id") == CATCH_ALL_ATHLETE, F.col("athlete_id").isNull()
    ends = linked.agg(*[F.max(F.when(group, F.col("season"))) for group in (catch_all, missing)]).first()
    crowds = [linked.where(group & (F.col("season") == F.lit(end).cast("int"))) for group, end in zip((catch_all, missing), ends)]
    athletes = linked.where(F.col("athlete_id") != CATCH_ALL_ATHLETE)
    latest = athletes.groupBy("athlete_id").agg(F.max("season").alias("season"))
    kept = athletes.join(latest, ["athlete_id", "season"], "left_semi")
    return kept.select(*linked.columns).unionByName(crowds[0]).unionByName(crowds[1])


def nulls_last_key(cols: Sequence[str]) -> list[Column]:
    """Struct fields that sort like ``col ASC NULLS LAST`` for each column, for use in min()."""
    out = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c)]
    return out


def first_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str] = CANONICAL_ORDER) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a value): the first in ``order`` ascending, NULLs last.

    Computed as ``min`` of a struct led by the ordering columns, which aggregates partially on each task.
    Rows still tied on every ordering column are chosen by the remaining columns, so the choice is
    deterministic.
    """
    rest = [c for c in df.columns if c not in order]
    packed = F.struct(*nulls_last_key(order), *[F.col(c) for c in rest]).alias("_first")
    firsts = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.min(packed).alias("_first"))
    return firsts.select(*[F.col(f"_first.{c}").alias(c) for c in df.columns])


def first_per_name(players: DataFrame) -> DataFrame:
    """One representative row per non-NULL display name: the earliest in canonical order."""
    return first_in_order(players.where(F.col("athlete_display_name").isNotNull()), ["athlete_display_name"])


def first_of_names(players: DataFrame, names: DataFrame) -> DataFrame:
    """``first_per_name`` of the names in the only column of ``names``; other players are not aggregated."""
    wanted = names.toDF("athlete_display_name").distinct()
    return first_per_name(players.join(wanted, "athlete_display_name", "left_semi").select(*players.columns))


def dedupe_picks(picks: DataFrame) -> DataFrame:
    """One college pick per (name key, draft year): the lowest pick, then round, team and school."""
    order = ["overall_pick", "draft_round", "draft_team", "college"]
    return first_in_order(picks, ["draft_clean_name", "draft_season"], order)


def dedupe_player_seasons(linked: DataFrame) -> DataFrame:
    """One linked row per (athlete_id, season): the first in canonical order."""
    return first_in_order(linked, ["athlete_id", "season"])
