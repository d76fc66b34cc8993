"""Name pickers, type-ahead search and exact lookups over the player table.

Substring search for a batch of queries is an equi-join, not a product of queries and names. A query of one or two
characters is answered by the first 100 names that contain it, found once for each such text. A longer query is looked
up by its rarest trigram in an index of names (every name containing the query contains that trigram), and candidates
are then checked in order with a literal ``contains`` until enough are found. The top 100 names per query come from
``row_number() <= 100``, which Spark limits per task before the shuffle, so a query matching most names
ships at most 100 rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.functions.edits import near_texts
from prospectlens.functions.names import name_key
from prospectlens.operators.cumulative import global_positions
from prospectlens.operators.selection import first_of_names
from prospectlens.session import materialize

SEARCH_LIMIT = 100
#: Names with a trigram that every search for it looks through first.
FIRST_SLICE = 1000


def distinct_names(players: DataFrame) -> DataFrame:
    """Distinct non-NULL display names, compared exactly."""
    return players.select("athlete_display_name").where(F.col("athlete_display_name").isNotNull()).distinct()


def sorted_names(names: DataFrame) -> DataFrame:
    """Names with position 1..n in code-point order of the name."""
    return global_positions(names, [F.col("athlete_display_name").asc()]).select(
        F.col("position").cast("long"), "athlete_display_name"
    )


def _grams(text, size: int):
    n = F.char_length(text)
    starts = F.when(n >= size, F.sequence(F.lit(1), n - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(text, i, size))


def gram_index(names: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """(athlete_display_name, lower-case name, gram) for every distinct gram of so many characters."""
    low = names.select("athlete_display_name", F.lower("athlete_display_name").alias("_low"))
    grams = F.array_distinct(F.concat(*[_grams(F.col("_low"), size) for size in sizes]))
    return low.select("athlete_display_name", "_low", F.explode(grams).alias("gram"))


def _first_names(hits: DataFrame, key: str) -> DataFrame:
    """The first ``SEARCH_LIMIT`` names of every ``key``, with their position."""
    place = F.row_number().over(Window.partitionBy(key).orderBy("athlete_display_name"))
    return hits.withColumn("position", place).where(F.col("position") <= SEARCH_LIMIT)


def search_names(names: DataFrame, queries: DataFrame) -> DataFrame:
    """Up to 100 names per 'search' query containing its text after lower-casing both, by name order.

    The text is matched literally (no trimming; '.*' is plain text); an empty text matches every name, so
    its answer is the first 100 names overall, generated inside each such query's row.
    """
    q = queries.where((F.col("kind") == "search") & F.col("query_text").isNotNull()).select(
        "query_id", F.lower("query_text").alias("_q")
    )
    names = materialize(names, "names")
    texts = q.where(F.char_length("_q") > 0).select("_q").distinct()
    short = texts.where(F.char_length("_q") <= 2)
    of_short = gram_index(names, (1, 2)).withColumnRenamed("gram", "_q").join(short, "_q", "left_semi")
    answers = _first_names(of_short.select("_q", "athlete_display_name").unionByName(_names_with(names, texts)), "_q")
    answered = q.join(answers, "_q").select("query_id", "position", "athlete_display_name")

    # At most SEARCH_LIMIT names reach the driver.
    first = [r["athlete_display_name"] for r in names.orderBy("athlete_display_name").limit(SEARCH_LIMIT).collect()]
    listed = F.posexplode(F.array(*[F.lit(n) for n in first]).cast("array<string>")).alias("position", "athlete_display_name")
    every = q.where(F.char_length("_q") == 0).select("query_id", listed).withColumn("position", F.col("position") + 1)
    return answered.unionByName(every)


def _names_with(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Names that contain each text ``_q`` of three characters or more: all, or at least the first ``SEARCH_LIMIT``.

    The names with the text's rarest trigram are read in order, in slices that double in size, and only by texts that
    have not found enough. So a text costs no more as ever more names contain it.
    """
    index = gram_index(names, (3,)).select("gram", "athlete_display_name")
    grams = texts.select("_q", F.explode(F.array_distinct(_grams(F.col("_q"), 3))).alias("gram"))
    counts = index.groupBy("gram").agg(F.count("*").alias("n"))
    # a trigram that no name has rules the text out
    rarest = grams.join(counts, "gram", "left").groupBy("_q").agg(
        F.min_by("gram", F.coalesce("n", F.lit(0))).alias("gram"), F.min(F.coalesce("n", F.lit(0))).alias("n")
    )
    waiting = materialize(rarest.where("n > 0"), "searches")
    place = F.row_number().over(Window.partitionBy("gram").orderBy("athlete_display_name"))
    listed = materialize(index.join(waiting.select("gram").distinct(), "gram", "left_semi").withColumn("place", place), "name_grams")

    found, begin, size = None, 0, FIRST_SLICE
    while found is None or not waiting.isEmpty():
        here = listed.where(F.col("place").between(begin + 1, begin + size)).drop("place")
        hits = waiting.join(here, "gram").where(F.lower("athlete_display_name").contains(F.col("_q")))
        hits = materialize(hits.select("_q", "athlete_display_name"), "found_names")
        found = hits if found is None else found.unionByName(hits)
        begin, size = begin + size, size * 2
        enough = found.groupBy("_q").count().where(F.col("count") >= SEARCH_LIMIT)
        waiting = waiting.where(F.col("n") > begin).join(enough, "_q", "left_anti")
    return found


def lookup_players(players: DataFrame, queries: DataFrame) -> DataFrame:
    """Each 'lookup' query resolved by exact display name to the name's first row, with its probability.

    Unknown names (and NULL texts) give found = false, NULL identity columns and probability 0.
    """
    look = queries.where(F.col("kind") == "lookup").select("query_id", "query_text")
    firsts = first_of_names(players, look.select("query_text")).select(
        "season", "athlete_id", "athlete_display_name", "team_display_name", "draft_season", "overall_pick", "pred_prob"
    )
    j = look.join(firsts, look["query_text"] == firsts["athlete_display_name"], "left")
    found = firsts["athlete_display_name"].isNotNull()
    return j.select(
        "query_id",
        found.alias("found"),
        "season",
        "athlete_id",
        firsts["athlete_display_name"],
        "team_display_name",
        "draft_season",
        "overall_pick",
        F.when(found, F.col("pred_prob")).otherwise(F.lit(0.0)).alias("pred_prob"),
    )


def suggest_names(requested: DataFrame, names: DataFrame, limit: int = 5) -> DataFrame:
    """The closest player names for every requested name that does not exist, at most ``limit`` each.

    ``requested`` has a column ``requested_name``, ``names`` the distinct ``athlete_display_name``. Names are compared by
    their keys, at most two edits apart; ties go by code-point order. Names that share a key are equally close to any
    request, so the first few of each key are enough, and each requested key is answered once.
    """
    wanted = requested.where("requested_name IS NOT NULL").distinct()
    wanted = wanted.join(names.select(F.col("athlete_display_name").alias("requested_name")), "requested_name", "left_anti")
    wanted = wanted.withColumn("asked", name_key("requested_name"))

    def first_few(rows: DataFrame, key: str, *order: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
        return rows.withColumn("position", place).where(F.col("position") <= limit)

    known = first_few(names.withColumn("known", name_key("athlete_display_name")), "known", "athlete_display_name").drop("position")
    close = near_texts(wanted.select("asked").distinct(), known, "asked", "known")
    answers = first_few(close, "asked", "edits", "athlete_display_name")
    return wanted.join(answers, "asked").select("requested_name", "position", "athlete_display_name", "edits")
