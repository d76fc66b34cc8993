"""Declared schemas of the landed feeds, the request tables and the published tables.

Every input is read with a declared schema rather than an inferred one, so a feed that changes shape fails
loudly at the scan instead of silently producing a different player table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six model features, in the order the model, the charts and every tie-break use.
FEATURES = ("ppg", "rpg", "apg", "spg", "bpg", "mpg")

# Per-game mean of each box-score measure that becomes a feature.
FEATURE_SOURCE = {
    "mpg": "minutes",
    "ppg": "points",
    "rpg": "rebounds",
    "apg": "assists",
    "spg": "steals",
    "bpg": "blocks",
}

# Display labels of the six features.
FEATURE_LABELS = {
    "ppg": "Points Per Game",
    "rpg": "Rebounds Per Game",
    "apg": "Assists Per Game",
    "spg": "Steals Per Game",
    "bpg": "Blocks Per Game",
    "mpg": "Minutes Per Game",
}

# Caps that scale each feature to a 0-100 profile.
FEATURE_CAPS = {"ppg": 30.0, "rpg": 12.0, "apg": 10.0, "spg": 3.0, "bpg": 4.0, "mpg": 38.0}

# Seasons of the box-score feed and draft years of the draft feed that the job covers.
SEASONS = (2021, 2022, 2023, 2024, 2025)
DRAFT_YEARS = (2021, 2022, 2023, 2024, 2025)

# Keys of a player-season, in grouping order.
SEASON_KEYS = ("season", "athlete_id", "athlete_display_name", "team_display_name")

# Columns that fix the order of player rows wherever ties must be broken.
CANONICAL_ORDER = (
    "season",
    "athlete_id",
    "athlete_display_name",
    "team_display_name",
    "draft_season",
    "overall_pick",
    "draft_round",
    "draft_team",
    "college",
)

# Columns that identify a player row in per-player outputs.
IDENTITY = ("season", "athlete_id", "athlete_display_name", "team_display_name", "draft_season", "overall_pick")

BOX_SCORES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("season_type", T.IntegerType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("game_date_time", T.TimestampType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("athlete_display_name", T.StringType()),
        T.StructField("athlete_position_abbreviation", T.StringType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_display_name", T.StringType()),
        T.StructField("home_away", T.StringType()),
        T.StructField("starter", T.BooleanType()),
        T.StructField("did_not_play", T.BooleanType()),
        T.StructField("minutes", T.DoubleType()),
        T.StructField("field_goals_made", T.IntegerType()),
        T.StructField("field_goals_attempted", T.IntegerType()),
        T.StructField("three_point_field_goals_made", T.IntegerType()),
        T.StructField("three_point_field_goals_attempted", T.IntegerType()),
        T.StructField("free_throws_made", T.IntegerType()),
        T.StructField("free_throws_attempted", T.IntegerType()),
        T.StructField("offensive_rebounds", T.IntegerType()),
        T.StructField("defensive_rebounds", T.IntegerType()),
        T.StructField("rebounds", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("steals", T.IntegerType()),
        T.StructField("blocks", T.IntegerType()),
        T.StructField("turnovers", T.IntegerType()),
        T.StructField("fouls", T.IntegerType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The sixteen box-score columns the season rollup uses.
ROLLUP_COLUMNS = (
    "season",
    "athlete_id",
    "athlete_display_name",
    "team_display_name",
    "minutes",
    "points",
    "rebounds",
    "assists",
    "steals",
    "blocks",
    "field_goals_made",
    "field_goals_attempted",
    "three_point_field_goals_made",
    "three_point_field_goals_attempted",
    "free_throws_made",
    "free_throws_attempted",
)

DRAFT_HISTORY = T.StructType(
    [
        T.StructField("PERSON_ID", T.LongType()),
        T.StructField("PLAYER_NAME", T.StringType()),
        T.StructField("SEASON", T.StringType()),
        T.StructField("ROUND_NUMBER", T.StringType()),
        T.StructField("ROUND_PICK", T.StringType()),
        T.StructField("OVERALL_PICK", T.StringType()),
        T.StructField("DRAFT_TYPE", T.StringType()),
        T.StructField("TEAM_ID", T.LongType()),
        T.StructField("TEAM_CITY", T.StringType()),
        T.StructField("TEAM_NAME", T.StringType()),
        T.StructField("TEAM_ABBREVIATION", T.StringType()),
        T.StructField("ORGANIZATION", T.StringType()),
        T.StructField("ORGANIZATION_TYPE", T.StringType()),
        T.StructField("PLAYER_PROFILE_FLAG", T.IntegerType()),
    ]
)

# Picks as they are delivered and corrected.
DRAFT_FEED = T.StructType(
    [T.StructField("delivery_id", T.LongType()), *DRAFT_HISTORY.fields, T.StructField("landed_at", T.TimestampType())]
)

SCENARIOS = T.StructType(
    [T.StructField("scenario_id", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("requested_at", T.TimestampType())]
)

PLAYER_PAIRS = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("scenario_id", T.LongType()),
        T.StructField("player1", T.StringType()),
        T.StructField("player2", T.StringType()),
    ]
)

NAME_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

BOARD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("view", T.StringType()),
        T.StructField("draft_year", T.IntegerType()),
        T.StructField("pick_min", T.IntegerType()),
        T.StructField("pick_max", T.IntegerType()),
        T.StructField("draft_round", T.IntegerType()),
        T.StructField("ppg_min", T.DoubleType()),
        T.StructField("ppg_max", T.DoubleType()),
        T.StructField("min_games", T.IntegerType()),
        T.StructField("search_text", T.StringType()),
        T.StructField("page", T.IntegerType()),
    ]
)

SEASON_STATS_COLUMNS = SEASON_KEYS + (
    "games",
    "mpg",
    "ppg",
    "rpg",
    "apg",
    "spg",
    "bpg",
    "fg_pct",
    "three_pct",
    "ft_pct",
    "clean_name",
)

PICK_COLUMNS = ("draft_season", "overall_pick", "draft_round", "draft_team", "college")

LINKED_COLUMNS = SEASON_STATS_COLUMNS + PICK_COLUMNS + ("drafted",)

PLAYER_COLUMNS = LINKED_COLUMNS + ("pred_prob",)
