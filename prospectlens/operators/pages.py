"""Player pages: everything that is shown about one player, looked up by exact display name.

The pages of all names are an index: a table in buckets by the hash of the name, in order of names. A batch of lookups
reads only the buckets that its names fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectlens.functions.ratings import capped_scale, star_label, star_stars
from prospectlens.operators.cumulative import percentile_of_probes
from prospectlens.operators.selection import first_per_name
from prospectlens.schemas import FEATURE_CAPS, FEATURES

NAMES_PER_BUCKET = 200_000

PAGE_COLUMNS = (
    "athlete_display_name",
    "team_display_name",
    "season",
    "badge",
    "pred_prob",
    "percentile",
    "stars",
    "label",
    "games",
    *FEATURES,
    *(f"{f}_percentile" for f in FEATURES),
    *(f"{f}_scaled" for f in FEATURES),
)


def draft_badge() -> Column:
    """The draft status in words; parts of a pick that are not known read NA."""
    pick, draft_round, team = (F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in ("overall_pick", "draft_round", "draft_team"))
    drafted = F.concat(F.lit("✓ DRAFTED - Pick #"), pick, F.lit(" (Round "), draft_round, F.lit(") by "), team)
    return F.when(F.col("drafted") == 1, drafted).otherwise("Not Drafted")


def player_pages(players: DataFrame) -> DataFrame:
    """One page per display name, for the first row of that name; percentiles compare it with all rows."""
    measures = ["pred_prob", *FEATURES]
    firsts = first_per_name(players)
    probes = firsts.select("athlete_display_name", *[F.col(m).cast("double") for m in measures])
    probes = probes.unpivot(["athlete_display_name"], measures, "measure", "value")
    population = players.select(*[F.col(m).cast("double") for m in measures]).unpivot([], measures, "measure", "value")
    placed = percentile_of_probes(population, probes, "value", groups=["measure"])
    names = {"pred_prob": "percentile"} | {f: f"{f}_percentile" for f in FEATURES}
    percentiles = placed.groupBy("athlete_display_name").agg(
        *[F.max(F.when(F.col("measure") == measure, F.col("percentile"))).alias(name) for measure, name in names.items()]
    )
    pages = firsts.join(percentiles, "athlete_display_name").withColumns(
        {
            "badge": draft_badge(),
            "stars": star_stars("percentile"),
            "label": star_label("percentile"),
            **{f"{f}_scaled": capped_scale(f, FEATURE_CAPS[f]) for f in FEATURES},
        }
    )
    return pages.select(*PAGE_COLUMNS)


def _bucket(name: Column | str, buckets: Column | int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(buckets)).cast("int")


def page_index(players: DataFrame) -> DataFrame:
    """The pages with their ``bucket`` and the number of ``buckets``, dealt and ordered for writing."""
    buckets = 1 + players.count() // NAMES_PER_BUCKET
    pages = player_pages(players).withColumns({"buckets": F.lit(buckets), "bucket": _bucket("athlete_display_name", buckets)})
    return pages.repartition("bucket").sortWithinPartitions("bucket", "athlete_display_name")


def look_up_pages(index: DataFrame, lookups: DataFrame) -> DataFrame:
    """A row per lookup with ``found`` and the page whose name equals its ``query_text``; nulls where there is none."""
    known = index.select("buckets").first()
    wanted = lookups.select(F.col("query_text").alias("athlete_display_name")).where("athlete_display_name is not null").distinct()
    wanted = wanted.withColumn("bucket", _bucket("athlete_display_name", known.buckets if known else 1))
    # few buckets at most, so their numbers prune the partitions before anything is read
    buckets = [row.bucket for row in wanted.select("bucket").distinct().collect()]
    hits = index.where(F.col("bucket").isin(buckets)).join(wanted, ["bucket", "athlete_display_name"]).select(*PAGE_COLUMNS)
    pages = lookups.join(hits, lookups["query_text"] == hits["athlete_display_name"], "left")
    return pages.select("query_id", F.col("athlete_display_name").isNotNull().alias("found"), *PAGE_COLUMNS)
