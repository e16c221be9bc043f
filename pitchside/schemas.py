"""Explicit schemas of the landed feed tables.

Landed data is always read with these schemas: unknown fields are ignored and
a missing field reads as NULL, so a feed change never silently changes a type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


#: Landing manifest: one row per delivery of a snapshot file.
SNAPSHOTS = _schema(
    ("snapshot_id", LongType),
    ("league_code", StringType),
    ("season", StringType),
    ("taken_at", TimestampType),
    ("landed_at", TimestampType),
    ("source_file", StringType),
    ("current_gameweek", LongType),
)

#: Positions; a fixed dimension of five rows.
ELEMENT_TYPES = _schema(
    ("id", LongType),
    ("singular_name", StringType),
    ("singular_name_short", StringType),
    ("plural_name", StringType),
    ("squad_select", LongType),
    ("squad_min_play", LongType),
    ("squad_max_play", LongType),
)

#: Clubs, one row per club per snapshot.
TEAMS = _schema(
    ("snapshot_id", LongType),
    ("id", LongType),
    ("code", LongType),
    ("name", StringType),
    ("short_name", StringType),
    ("strength", LongType),
)

#: The eight counters the feed sends as text.
NUMERIC_TEXT_COLUMNS = (
    "selected_by_percent",
    "form",
    "points_per_game",
    "value_season",
    "influence",
    "creativity",
    "threat",
    "ict_index",
)

#: Players, one row per player per snapshot, as landed.
ELEMENTS = _schema(
    ("snapshot_id", LongType),
    ("src_pos", LongType),
    ("id", LongType),
    ("first_name", StringType),
    ("second_name", StringType),
    ("web_name", StringType),
    ("team", LongType),
    ("element_type", LongType),
    ("status", StringType),
    ("news", StringType),
    ("news_added", TimestampType),
    ("chance_of_playing_next_round", LongType),
    ("now_cost", LongType),
    ("cost_change_start", LongType),
    ("minutes", LongType),
    ("goals_scored", LongType),
    ("assists", LongType),
    ("clean_sheets", LongType),
    ("goals_conceded", LongType),
    ("yellow_cards", LongType),
    ("red_cards", LongType),
    ("saves", LongType),
    ("bonus", LongType),
    ("transfers_in", LongType),
    ("transfers_out", LongType),
    ("starts", LongType),
    ("total_points", LongType),
    ("in_dreamteam", BooleanType),
    *((name, StringType) for name in NUMERIC_TEXT_COLUMNS),
)

#: Matches, one row per match per snapshot, as landed.
FIXTURES = _schema(
    ("snapshot_id", LongType),
    ("id", LongType),
    ("code", LongType),
    ("event", LongType),
    ("finished", BooleanType),
    ("finished_provisional", BooleanType),
    ("started", BooleanType),
    ("kickoff_time", StringType),
    ("team_h", LongType),
    ("team_a", LongType),
    ("team_h_score", LongType),
    ("team_a_score", LongType),
    ("team_h_difficulty", LongType),
    ("team_a_difficulty", LongType),
)

TABLE_SCHEMAS = {
    "snapshots": SNAPSHOTS,
    "element_types": ELEMENT_TYPES,
    "teams": TEAMS,
    "elements": ELEMENTS,
    "fixtures": FIXTURES,
}
