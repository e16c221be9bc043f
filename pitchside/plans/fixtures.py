"""The fixtures table, each player's next matches, and schedule reports.

Matches land once per snapshot as the league's full season list. They are
de-duplicated, their kickoff text is parsed, both clubs are named, and every
match is seen from both sides. "Next" means unfinished: the clock is never
consulted, so a rerun over the same snapshot gives the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import is_kickoff_text, parse_kickoff
from pitchside.operators.ranking import top_n_per_group
from pitchside.plans.players import (
    ELIGIBLE_PLAYERS_SQL,
    VALID_PLAYERS_SQL,
    clubs_by_id,
    distinct_clubs,
    eligible,
    players_frame,
)
from pitchside.sources.landed import LandedTables
from pitchside.sources.sinks import publish_snapshots, published_path

POOL = "snapshot_id"

FIXTURE_COLUMNS = (
    "snapshot_id", "match_id", "gameweek", "finished", "kickoff_time", "away_team_id", "team_a_score",
    "home_team_id", "team_h_score", "team_h_difficulty", "team_a_difficulty", "home_team", "away_team",
)

PLAYER_FIXTURE_COLUMNS = (
    "snapshot_id", "id", "name", "fixture_home_away", "opponent", "kickoff_time", "gameweek",
    "fixture_difficulty_rating", "fixture_rank", "match_id",
)

NEXT_FIXTURES = 5


# ---------------------------------------------------------------------------
# DataFrame-level building blocks
# ---------------------------------------------------------------------------


def distinct_fixture_rows(fixtures: DataFrame) -> DataFrame:
    """One row per (snapshot_id, id); re-delivered rows are exact copies."""
    return fixtures.dropDuplicates([POOL, "id"])


def fixture_lists(fixtures: DataFrame) -> DataFrame:
    """Distinct matches with kickoff text parsed to a UTC timestamp; unparseable rows are dropped."""
    # Copies of a row parse alike, so filtering first de-duplicates fewer rows.
    rows = distinct_fixture_rows(fixtures.where(is_kickoff_text(F.col("kickoff_time"))))
    return rows.withColumn(
        "kickoff_time", parse_kickoff(F.col("kickoff_time"))
    )


def invalid_fixture_rows(fixtures: DataFrame) -> DataFrame:
    """Distinct matches whose kickoff text is neither empty nor a UTC instant."""
    return (
        distinct_fixture_rows(fixtures.where(~is_kickoff_text(F.col("kickoff_time"))))
        .select(POOL, "id", "event", "team_h", "team_a", F.col("kickoff_time").alias("raw_kickoff_time"))
    )


def named_clubs(teams: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return distinct_clubs(teams).select(POOL, F.col("id").alias(id_col), F.col("name").alias(name_col))


def named_fixtures(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Matches with renamed columns and both club names; an unknown club gives a NULL name."""
    matches = fixture_lists(fixtures).select(
        POOL,
        F.col("id").alias("match_id"),
        F.col("event").alias("gameweek"),
        "finished",
        "kickoff_time",
        F.col("team_a").alias("away_team_id"),
        "team_a_score",
        F.col("team_h").alias("home_team_id"),
        "team_h_score",
        "team_h_difficulty",
        "team_a_difficulty",
    )

    def club_name(id_col: str) -> Column:
        return F.col("clubs")[F.col(id_col)]["name"]

    names = {"home_team": club_name("home_team_id"), "away_team": club_name("away_team_id")}
    return matches.join(clubs_by_id(teams), POOL, "left").withColumns(names).select(*FIXTURE_COLUMNS)


def open_fixtures(tables: LandedTables) -> DataFrame:
    """The matches still to be played, with both club names.

    Copies of a row agree on ``finished``, so the others are left out as they are
    read, before any rows move.
    """
    return named_fixtures(tables.fixtures.where(F.col("finished") == F.lit(False)), tables.teams)


def sides(named: DataFrame) -> DataFrame:
    """Each match twice, once from each club's side, in a single pass over the matches."""

    def side(label: str, team_id: str, team: str, opp_id: str, opp: str, diff: str, gf: str, ga: str) -> Column:
        return F.struct(
            F.lit(label).alias("side"),
            F.col(team_id).alias("team_id"),
            F.col(team).alias("team"),
            F.col(opp_id).alias("opponent_id"),
            F.col(opp).alias("opponent"),
            F.col(diff).alias("difficulty"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
        )

    both = F.array(
        side("Home", "home_team_id", "home_team", "away_team_id", "away_team", "team_h_difficulty",
             "team_h_score", "team_a_score"),
        side("Away", "away_team_id", "away_team", "home_team_id", "home_team", "team_a_difficulty",
             "team_a_score", "team_h_score"),
    )
    return named.select(POOL, "match_id", "kickoff_time", "gameweek", "finished", F.inline(both)).select(
        POOL, "match_id", "side", "team_id", "team", "opponent_id", "opponent", "difficulty", "kickoff_time",
        "gameweek", "finished", "goals_for", "goals_against",
    )


def _kickoff_order(nulls_first: bool) -> list[Column]:
    kickoff = F.asc_nulls_first("kickoff_time") if nulls_first else F.asc_nulls_last("kickoff_time")
    return [kickoff, F.asc("match_id"), F.asc("side")]


def upcoming(side_rows: DataFrame, by: list[str], n: int = NEXT_FIXTURES, nulls_first: bool = False) -> DataFrame:
    """The first ``n`` unfinished side rows per ``by`` group, dated ones only, with ``fixture_rank``.

    Undated matches are ranked before being dropped: with NULL last they cost
    nothing, with NULL first they use up ranks.
    """
    open_rows = side_rows.where(F.col("finished") == F.lit(False))
    ranked = top_n_per_group(open_rows, by, _kickoff_order(nulls_first), n, "fixture_rank")
    return ranked.where(F.col("kickoff_time").isNotNull()).withColumn(
        "fixture_rank", F.col("fixture_rank").cast("int")
    )


def player_fixtures(
    players: DataFrame, named: DataFrame, nulls_first: bool = False, carried: Sequence[str] = ()
) -> DataFrame:
    """Each player's next dated unfinished matches, found by club name, with the ``carried`` player columns.

    A player's candidates depend only on (snapshot, club name), so matches are
    ranked once per club name and then joined to the players; no per-player
    sort is needed and the ranked side holds at most five rows per club. That side
    grows with the snapshots, so it is never broadcast.
    """
    by_name = upcoming(sides(named).where(F.col("team").isNotNull()), [POOL, "team"], nulls_first=nulls_first)
    club_rows = by_name.select(
        POOL,
        F.col("team").alias("team_name"),
        F.col("side").alias("fixture_home_away"),
        "opponent",
        "kickoff_time",
        "gameweek",
        F.col("difficulty").alias("fixture_difficulty_rating"),
        "fixture_rank",
        "match_id",
    )
    squad = players.where(F.col("team_name").isNotNull()).select(POOL, "id", "name", "team_name", *carried)
    return squad.join(club_rows.hint("merge"), [POOL, "team_name"], "inner").select(*PLAYER_FIXTURE_COLUMNS, *carried)


# ---------------------------------------------------------------------------
# Queries over a directory of landed tables
# ---------------------------------------------------------------------------


def _named(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = LandedTables(spark, data_dir)
    return named_fixtures(tables.fixtures, tables.teams)


def read_fixture_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed matches, one per (snapshot_id, id), with kickoff text parsed."""
    return fixture_lists(LandedTables(spark, data_dir).fixtures)


def fixtures_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published fixtures table: renamed columns, parsed kickoff and both club names."""
    return _named(spark, data_dir)


def fixture_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match from each club's side, finished or not."""
    return sides(_named(spark, data_dir))


def next_fixtures_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's next five dated unfinished matches per snapshot."""
    ranked = upcoming(sides(open_fixtures(LandedTables(spark, data_dir))), [POOL, "team_id"])
    return ranked.select(
        POOL, "team_id", "team", "fixture_rank", "match_id", "side", "opponent", "kickoff_time", "gameweek",
        "difficulty",
    )


def _player_fixtures(spark: SparkSession, data_dir: str, nulls_first: bool) -> DataFrame:
    tables = LandedTables(spark, data_dir)
    players = players_frame(tables, percentiles=False)
    return player_fixtures(players, open_fixtures(tables), nulls_first)


def publish_invalid_fixtures(spark: SparkSession, tables: LandedTables) -> DataFrame:
    """Publish the report of unreadable kickoff text beside the fixtures table; returns its rows."""
    path = published_path(spark, "fixtures_quarantine", tables.data_dir)
    return publish_snapshots(invalid_fixture_rows(tables.fixtures), tables.fixtures, path)


def quarantine_invalid_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows whose kickoff text cannot be read, with that text, to be fixed or reloaded."""
    return publish_invalid_fixtures(spark, LandedTables(spark, data_dir))


def publish_fixture_tables(spark: SparkSession, tables: LandedTables, players: DataFrame) -> DataFrame:
    """Replace the published fixtures and player-fixtures tables for the snapshots in ``tables``.

    Returns the published player-fixtures rows of those snapshots, read back.
    """
    def publish(rows: DataFrame, name: str) -> DataFrame:
        return publish_snapshots(rows, tables.fixtures, published_path(spark, name, tables.data_dir))

    publish_invalid_fixtures(spark, tables)
    named = publish(named_fixtures(tables.fixtures, tables.teams), "fixtures")
    return publish(player_fixtures(players, named).select(*PLAYER_FIXTURE_COLUMNS), "player_fixtures")


def build_fixture_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fixtures table and each player's next five unfinished matches."""
    tables = LandedTables(spark, data_dir)
    return publish_fixture_tables(spark, tables, players_frame(tables, percentiles=False))


def player_next_fixtures_nulls_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player fixtures where undated matches sort first and use up ranks."""
    return _player_fixtures(spark, data_dir, nulls_first=True)


def earliest_open_fixtures(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per snapshot, the ``n`` earliest dated matches still to be played."""
    open_dated = open_fixtures(LandedTables(spark, data_dir)).where(F.col("kickoff_time").isNotNull())
    ranked = top_n_per_group(open_dated, [POOL], [F.asc("kickoff_time"), F.asc("match_id")], n, "position")
    return ranked.select(
        POOL, F.col("position").cast("int"), "match_id", "kickoff_time", "gameweek", "home_team", "away_team"
    )


def fixture_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished matches with both club names, the score and the outcome (H, A or D)."""
    h, a = F.col("team_h_score"), F.col("team_a_score")
    outcome = F.when(h.isNull() | a.isNull(), None).when(h > a, "H").when(h < a, "A").otherwise("D")
    return (
        _named(spark, data_dir)
        .where(F.col("finished") == F.lit(True))
        .select(POOL, "match_id", "gameweek", "kickoff_time", "home_team", "away_team", "team_h_score",
                "team_a_score", outcome.alias("outcome"))
    )


def undated_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches not yet finished that have no kickoff time, such as postponed games."""
    return (
        _named(spark, data_dir)
        .where(~F.coalesce(F.col("finished"), F.lit(False)) & F.col("kickoff_time").isNull())
        .select(POOL, "match_id", "gameweek", "finished", "home_team", "away_team")
    )


def fixture_difficulty_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and club: count, total and mean difficulty of the next matches, opponents in order."""
    nxt = next_fixtures_by_team(spark, data_dir)
    ordered = F.array_sort(F.collect_list(F.struct("fixture_rank", "opponent")))
    return (
        nxt.groupBy(POOL, "team_id")
        .agg(
            F.first("team").alias("team"),
            F.count(F.lit(1)).cast("int").alias("n_fixtures"),
            F.sum("difficulty").cast("long").alias("total_difficulty"),
            ordered.alias("_ordered"),
        )
        .select(
            POOL, "team_id", "team", "n_fixtures", "total_difficulty",
            (F.col("total_difficulty") / F.col("n_fixtures")).alias("mean_difficulty"),
            F.transform("_ordered", lambda x: x["opponent"]).alias("opponents"),
        )
    )


def gameweek_fixture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, club and open gameweek, the club's unfinished matches (0 blank, 2+ double)."""
    tables = LandedTables(spark, data_dir)
    open_rows = open_fixtures(tables)
    gameweeks = open_rows.where(F.col("gameweek").isNotNull()).select(POOL, "gameweek").distinct().hint("merge")
    clubs = named_clubs(tables.teams, "team_id", "team")
    counts = (
        sides(open_rows)
        .where(F.col("gameweek").isNotNull())
        .groupBy(POOL, "team_id", "gameweek")
        .agg(F.count(F.lit(1)).cast("int").alias("n_matches"))
        .hint("merge")
    )
    # One row per club and open gameweek of the same snapshot: the output grid itself.
    return (
        clubs.join(gameweeks, POOL, "inner")
        .join(counts, [POOL, "team_id", "gameweek"], "left")
        .select(POOL, "team_id", "team", "gameweek", F.coalesce("n_matches", F.lit(0)).alias("n_matches"))
    )


def player_schedule_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, every available player's next matches summed up beside price and points.

    Shows who is worth buying for the coming weeks: count, total and mean
    difficulty of the club's next five dated unfinished matches, next to the
    player's cost, total points and points per money unit. Matches are ranked
    and summed once per (snapshot, club name), a few rows per club, and that
    small table is joined to the players; a player whose club has no upcoming
    match gets a count of 0 and NULL difficulty.
    """
    tables = LandedTables(spark, data_dir)
    by_club = (
        upcoming(sides(open_fixtures(tables)).where(F.col("team").isNotNull()), [POOL, "team"])
        .groupBy(POOL, F.col("team").alias("team_name"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("_n"),
            F.sum("difficulty").cast("long").alias("total_difficulty"),
        )
    )
    players = eligible(players_frame(tables, percentiles=False))
    return players.join(by_club.hint("merge"), [POOL, "team_name"], "left").select(
        POOL, "id", "name", "team_name", "position", "actual_cost", "total_points", "points_per_million",
        F.coalesce("_n", F.lit(0)).alias("n_fixtures"),
        "total_difficulty",
        (F.col("total_difficulty") / F.col("_n")).alias("mean_difficulty"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables as views), used by the tests
# ---------------------------------------------------------------------------

_KICKOFF_SQL = (
    "CASE WHEN regexp_full_match(kickoff_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') "
    "THEN try_strptime(kickoff_time, '%Y-%m-%dT%H:%M:%SZ') END"
)

#: Distinct matches with kickoff text parsed; rows with unparseable text are dropped.
INVALID_FIXTURES_SQL = f"""
SELECT DISTINCT snapshot_id, id, event, team_h, team_a, kickoff_time AS raw_kickoff_time FROM fixtures
WHERE kickoff_time <> '' AND ({_KICKOFF_SQL}) IS NULL
"""

READ_FIXTURE_LISTS_SQL = f"""
SELECT snapshot_id, id, code, event, finished, finished_provisional, started, {_KICKOFF_SQL} AS kickoff_time,
  team_h, team_a, team_h_score, team_a_score, team_h_difficulty, team_a_difficulty
FROM (SELECT DISTINCT * FROM fixtures)
WHERE kickoff_time IS NULL OR kickoff_time = '' OR ({_KICKOFF_SQL}) IS NOT NULL
"""

#: The published fixtures table.
FIXTURES_NAMED_SQL = f"""
SELECT f.snapshot_id, f.id AS match_id, f.event AS gameweek, f.finished, f.kickoff_time, f.team_a AS away_team_id,
  f.team_a_score, f.team_h AS home_team_id, f.team_h_score, f.team_h_difficulty, f.team_a_difficulty,
  h.name AS home_team, a.name AS away_team
FROM ({READ_FIXTURE_LISTS_SQL}) f
LEFT JOIN (SELECT DISTINCT snapshot_id, id, name FROM teams) h ON h.snapshot_id = f.snapshot_id AND h.id = f.team_h
LEFT JOIN (SELECT DISTINCT snapshot_id, id, name FROM teams) a ON a.snapshot_id = f.snapshot_id AND a.id = f.team_a
"""

FIXTURE_SIDES_SQL = f"""
SELECT snapshot_id, match_id, 'Home' AS side, home_team_id AS team_id, home_team AS team, away_team_id AS opponent_id,
  away_team AS opponent, team_h_difficulty AS difficulty, kickoff_time, gameweek, finished,
  team_h_score AS goals_for, team_a_score AS goals_against
FROM ({FIXTURES_NAMED_SQL})
UNION ALL
SELECT snapshot_id, match_id, 'Away', away_team_id, away_team, home_team_id, home_team, team_a_difficulty,
  kickoff_time, gameweek, finished, team_a_score, team_h_score
FROM ({FIXTURES_NAMED_SQL})
"""

NEXT_FIXTURES_BY_TEAM_SQL = f"""
SELECT snapshot_id, team_id, team, fixture_rank::INTEGER AS fixture_rank, match_id, side, opponent, kickoff_time,
  gameweek, difficulty FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, team_id
                               ORDER BY kickoff_time ASC NULLS LAST, match_id, side) AS fixture_rank
  FROM ({FIXTURE_SIDES_SQL}) WHERE finished = false
) WHERE fixture_rank <= 5 AND kickoff_time IS NOT NULL
"""

def _player_fixtures_sql(nulls: str) -> str:
    return f"""
SELECT e.snapshot_id, e.id, e.web_name AS name, s.side AS fixture_home_away, s.opponent, s.kickoff_time, s.gameweek,
  s.difficulty AS fixture_difficulty_rating,
  row_number() OVER (PARTITION BY e.snapshot_id, e.id ORDER BY s.kickoff_time {nulls}, s.match_id, s.side)::INTEGER AS fixture_rank,
  s.match_id
FROM ({FIXTURE_SIDES_SQL}) s
JOIN (SELECT DISTINCT snapshot_id, id AS team, name FROM teams) t ON (t.snapshot_id, t.name) = (s.snapshot_id, s.team)
JOIN ({VALID_PLAYERS_SQL}) e ON (e.snapshot_id, e.team) = (t.snapshot_id, t.team)
WHERE NOT s.finished
QUALIFY fixture_rank <= {NEXT_FIXTURES} AND s.kickoff_time IS NOT NULL
"""


#: Each player's next five unfinished dated matches, ranked per player.
PLAYER_FIXTURES_SQL = _player_fixtures_sql("NULLS LAST")
PLAYER_FIXTURES_NULLS_FIRST_SQL = _player_fixtures_sql("NULLS FIRST")

EARLIEST_OPEN_FIXTURES_SQL = f"""
SELECT snapshot_id, position::INTEGER AS position, match_id, kickoff_time, gameweek, home_team, away_team FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY kickoff_time, match_id) AS position
  FROM ({FIXTURES_NAMED_SQL}) WHERE finished = false AND kickoff_time IS NOT NULL
) WHERE position <= 10
"""

FIXTURE_RESULTS_SQL = f"""
SELECT snapshot_id, match_id, gameweek, kickoff_time, home_team, away_team, team_h_score, team_a_score,
  CASE WHEN team_h_score IS NULL OR team_a_score IS NULL THEN NULL WHEN team_h_score > team_a_score THEN 'H'
       WHEN team_h_score < team_a_score THEN 'A' ELSE 'D' END AS outcome
FROM ({FIXTURES_NAMED_SQL}) WHERE finished = true
"""

UNDATED_FIXTURES_SQL = f"""
SELECT snapshot_id, match_id, gameweek, finished, home_team, away_team
FROM ({FIXTURES_NAMED_SQL}) WHERE finished IS NOT TRUE AND kickoff_time IS NULL
"""

FIXTURE_DIFFICULTY_TICKER_SQL = f"""
SELECT snapshot_id, team_id, min(team) AS team, count(*)::INTEGER AS n_fixtures, sum(difficulty)::BIGINT AS total_difficulty,
  sum(difficulty) / count(*) AS mean_difficulty, list(opponent ORDER BY fixture_rank) AS opponents
FROM ({NEXT_FIXTURES_BY_TEAM_SQL}) GROUP BY snapshot_id, team_id
"""

GAMEWEEK_FIXTURE_COUNTS_SQL = f"""
WITH named AS ({FIXTURES_NAMED_SQL}),
gw AS (SELECT DISTINCT snapshot_id, gameweek FROM named WHERE finished = false AND gameweek IS NOT NULL),
clubs AS (SELECT DISTINCT snapshot_id, id AS team_id, name AS team FROM teams),
sides AS (SELECT * FROM ({FIXTURE_SIDES_SQL}) WHERE finished = false)
SELECT c.snapshot_id, c.team_id, c.team, g.gameweek,
  (SELECT count(*) FROM sides s WHERE s.snapshot_id = c.snapshot_id AND s.team_id = c.team_id
     AND s.gameweek = g.gameweek)::INTEGER AS n_matches
FROM clubs c JOIN gw g ON g.snapshot_id = c.snapshot_id
"""

#: Available players with the summed difficulty of their next five matches.
PLAYER_SCHEDULE_DIFFICULTY_SQL = f"""
WITH f AS (
  SELECT snapshot_id, id, count(*)::INTEGER AS n, sum(fixture_difficulty_rating)::BIGINT AS total
  FROM ({PLAYER_FIXTURES_SQL}) GROUP BY snapshot_id, id
)
SELECT p.snapshot_id, p.id, p.name, p.team_name, p.position, p.actual_cost, p.total_points, p.points_per_million,
       coalesce(f.n, 0)::INTEGER AS n_fixtures, f.total AS total_difficulty, f.total / f.n AS mean_difficulty
FROM ({ELIGIBLE_PLAYERS_SQL}) p LEFT JOIN f ON f.snapshot_id = p.snapshot_id AND f.id = p.id
"""
