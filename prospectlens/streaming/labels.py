"""Keep every player's draft label current while draft picks and their corrections land.

The current pick of a person is the latest delivery. A correction can change the name that a pick is linked by, so both
the players whom the old delivery labelled and those whom the new one does are labelled anew: an old label is taken back
as a new one is given. The rows of a micro-batch replace those of the names that it touches and no others.

Picks and labels are logs of batches with a full copy now and then, so a batch reads the last copy and the few batches
behind it, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from prospectlens.operators.linkage import link_by_name, typed_college_picks
from prospectlens.schemas import DRAFT_FEED, DRAFT_YEARS, LINKED_COLUMNS, PICK_COLUMNS
from prospectlens.sources.feeds import draft_year
from prospectlens.streaming.changelog import CompactedLog
from prospectlens.streaming.ingest import landed_stream
from prospectlens.streaming.rescore import PLAYERS_SCHEMA

PICKS_SCHEMA = T.StructType(
    [
        T.StructField("person", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("draft_clean_name", T.StringType()),
        T.StructField("labels", T.BooleanType()),
        T.StructField("draft_season", T.IntegerType()),
        T.StructField("overall_pick", T.IntegerType()),
        T.StructField("draft_round", T.IntegerType()),
        T.StructField("draft_team", T.StringType()),
        T.StructField("college", T.StringType()),
        # what the delivery before it labelled
        T.StructField("old_name", T.StringType()),
        T.StructField("old_labels", T.BooleanType()),
    ]
)

LABELLED_SCHEMA = T.StructType([field for field in PLAYERS_SCHEMA if field.name in LINKED_COLUMNS])


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The latest delivery of each person as a typed pick; ``labels`` is false where it is no pick to link."""
    order = ["landed_at", "delivery_id"]
    newest = F.max(F.struct(*order, *[c for c in DRAFT_FEED.names if c not in order])).alias("newest")
    newest = deliveries.groupBy("PERSON_ID").agg(newest).select("newest.*")
    kept = typed_college_picks(newest.where(draft_year("SEASON").isin(list(DRAFT_YEARS))), also=["PERSON_ID", "landed_at", "delivery_id"])
    kept = kept.withColumnRenamed("PERSON_ID", "person").withColumn("labels", F.lit(True))
    rest = newest.select(F.col("PERSON_ID").alias("person"), "landed_at", "delivery_id").join(kept.select("person"), "person", "left_anti")
    return kept.unionByName(rest.withColumn("labels", F.lit(False)), allowMissingColumns=True)


def start_draft_labels(
    spark: SparkSession,
    landing: str,
    players: DataFrame,
    picks: CompactedLog,
    labelled: CompactedLog,
    checkpoint: str,
    max_files: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed deliveries into the labels of ``players``, a stored table of latest-season player rows.

    ``picks`` holds the current picks and ``labelled`` the labelled rows, both by batch; a batch that is replayed after a
    failure writes the same rows again.
    """

    def on_batch(deliveries: DataFrame, batch_id: int) -> None:
        order = F.struct("landed_at", "delivery_id")
        known = picks.current(before=batch_id).select(
            "person", order.alias("known"), F.col("draft_clean_name").alias("old_name"), F.col("labels").alias("old_labels")
        )
        newer = latest_deliveries(deliveries).join(known, "person", "left").where(F.col("known").isNull() | (order > F.col("known")))
        picks.write(newer.select(*PICKS_SCHEMA.names), batch_id)
        changed = picks.batch(batch_id)
        names = changed.where("labels").select("draft_clean_name"), changed.where("old_labels").select("old_name")
        touched = names[0].union(names[1]).distinct()
        mine = players.join(touched, players["clean_name"].eqNullSafe(touched["draft_clean_name"]), "left_semi")
        labelled.write(link_by_name(mine, picks.current(before=batch_id + 1).where("labels")), batch_id)

    writer = landed_stream(spark, landing, DRAFT_FEED, max_files).writeStream.foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_labels(players: DataFrame, labelled: CompactedLog) -> DataFrame:
    """All rows of ``players`` with the labels of the last batch; names that no pick ever touched have none."""
    known = labelled.current()
    names = known.select(F.col("clean_name").alias("_name")).distinct()
    untouched = players.join(names, players["clean_name"].eqNullSafe(names["_name"]), "left_anti")
    none = known.select(*PICK_COLUMNS, F.col("clean_name").alias("draft_clean_name")).limit(0)
    return known.unionByName(link_by_name(untouched, none)).select(*LINKED_COLUMNS)
