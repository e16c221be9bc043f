"""Season history: how players and matches change from one snapshot of a league to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.history import merge_latest, with_previous
from pitchside.operators.ranking import top_n_per_group
from pitchside.plans.fixtures import FIXTURES_NAMED_SQL, named_fixtures
from pitchside.plans.manifest import SNAPSHOT_MANIFEST_SQL, snapshot_manifest
from pitchside.plans.players import PLAYERS_TABLE_SQL, players_frame
from pitchside.sources.landed import LandedTables
from pitchside.sources.sinks import published_path, upsert_snapshots

POOL = "snapshot_id"


def _league_players(tables: LandedTables) -> DataFrame:
    """Players of every snapshot with the snapshot's league and time taken."""
    manifest = snapshot_manifest(tables.snapshots).select(POOL, "league_code", "taken_at")
    return players_frame(tables, percentiles=False).join(manifest, POOL, "inner")


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price rise and fall of every player between consecutive snapshots of a league."""
    rows = with_previous(
        _league_players(LandedTables(spark, data_dir)).select("league_code", "id", POOL, "taken_at", "now_cost"),
        ["league_code", "id"],
        ["now_cost"],
    )
    old, new = F.col("previous_now_cost"), F.col("now_cost")
    return rows.where(old.isNotNull() & new.isNotNull() & (old != new)).select(
        "league_code", "id", POOL, "previous_snapshot_id", "taken_at", old.alias("old_cost"),
        new.alias("new_cost"), (new - old).alias("change"),
    )


def ownership_movers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per snapshot, the ``n`` players whose ownership rose most since their previous snapshot."""
    rows = with_previous(
        _league_players(LandedTables(spark, data_dir)).select(
            "league_code", "id", POOL, "taken_at", "name", "selected_by_percent"
        ),
        ["league_code", "id"],
        ["selected_by_percent"],
    )
    prev, cur = F.col("previous_selected_by_percent"), F.col("selected_by_percent")
    moves = rows.where(F.col("previous_snapshot_id").isNotNull() & prev.isNotNull() & cur.isNotNull()).select(
        POOL, "id", "name", prev.alias("previous"), cur.alias("current"), (cur - prev).alias("change")
    )
    ranked = top_n_per_group(moves, [POOL], [F.desc("change"), F.asc("id")], n)
    return ranked.select(POOL, F.col("rank").cast("int"), "id", "name", "previous", "current", "change")


def availability_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose availability flipped since their previous snapshot, with the new news."""
    rows = _league_players(LandedTables(spark, data_dir)).select(
        "league_code", "id", POOL, "taken_at", "news",
        F.coalesce(F.col("news") == F.lit(""), F.lit(False)).alias("available"),
    )
    rows = with_previous(rows, ["league_code", "id"], ["available"])
    flipped = F.col("previous_snapshot_id").isNotNull() & (F.col("available") != F.col("previous_available"))
    return rows.where(flipped).select(
        "league_code", "id", POOL, "previous_snapshot_id",
        F.when(F.col("available"), "available").otherwise("unavailable").alias("change"), "news",
    )


CURRENT_PLAYER_COLUMNS = (
    "league_code", "id", "snapshot_id", "taken_at", "name", "team_name", "position", "news", "now_cost",
    "total_points", "selected_by_percent",
)


def current_players(players: DataFrame, manifest: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert a batch of snapshots' players into a current-players table, newest information winning."""
    incoming = players.join(manifest.select(POOL, "league_code", "taken_at"), POOL, "inner").select(
        *CURRENT_PLAYER_COLUMNS
    )
    return merge_latest(current, incoming, ["league_code", "id"])


def current_players_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept table of each league's current players, after merging the snapshots that are new to it."""
    tables = LandedTables(spark, data_dir)

    def merge(kept: DataFrame | None, new: DataFrame) -> DataFrame:
        return current_players(players_frame(tables.restricted_to(new), percentiles=False), new, kept)

    path = published_path(spark, "current_players", data_dir)
    return upsert_snapshots(spark, snapshot_manifest(tables.snapshots), path, merge)


CURRENT_FIXTURE_COLUMNS = (
    "league_code", "match_id", "snapshot_id", "taken_at", "gameweek", "finished", "kickoff_time", "home_team",
    "away_team", "team_h_score", "team_a_score",
)


def current_fixtures(named: DataFrame, manifest: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert a batch of snapshots' fixture lists into a current-fixtures table, newest winning."""
    incoming = named.join(manifest.select(POOL, "league_code", "taken_at"), POOL, "inner").select(
        *CURRENT_FIXTURE_COLUMNS
    )
    return merge_latest(current, incoming, ["league_code", "match_id"])


def fixture_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept table of each league's current fixtures, after merging the snapshots that are new to it."""
    tables = LandedTables(spark, data_dir)

    def merge(kept: DataFrame | None, new: DataFrame) -> DataFrame:
        scoped = tables.restricted_to(new)
        return current_fixtures(named_fixtures(scoped.fixtures, scoped.teams), new, kept)

    path = published_path(spark, "current_fixtures", data_dir)
    return upsert_snapshots(spark, snapshot_manifest(tables.snapshots), path, merge)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables as views), used by the tests
# ---------------------------------------------------------------------------

_LEAGUE_PLAYERS_SQL = f"""
SELECT p.*, m.league_code, m.taken_at FROM ({PLAYERS_TABLE_SQL}) p JOIN ({SNAPSHOT_MANIFEST_SQL}) m USING (snapshot_id)
"""

_PREVIOUS = "OVER (PARTITION BY league_code, id ORDER BY taken_at, snapshot_id)"

PRICE_CHANGES_SQL = f"""
SELECT league_code, id, snapshot_id, previous_snapshot_id, taken_at, old_cost, new_cost, new_cost - old_cost AS change
FROM (
  SELECT league_code, id, snapshot_id, taken_at, now_cost AS new_cost,
    lag(snapshot_id) {_PREVIOUS} AS previous_snapshot_id, lag(now_cost) {_PREVIOUS} AS old_cost
  FROM ({_LEAGUE_PLAYERS_SQL})
) WHERE old_cost IS NOT NULL AND new_cost IS NOT NULL AND old_cost <> new_cost
"""

OWNERSHIP_MOVERS_SQL = f"""
SELECT snapshot_id, rank::INTEGER AS rank, id, name, previous, current, change FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY change DESC, id) AS rank FROM (
    SELECT snapshot_id, id, name, previous, current, current - previous AS change FROM (
      SELECT snapshot_id, id, name, selected_by_percent AS current,
        lag(snapshot_id) {_PREVIOUS} AS prev_id, lag(selected_by_percent) {_PREVIOUS} AS previous
      FROM ({_LEAGUE_PLAYERS_SQL})
    ) WHERE prev_id IS NOT NULL AND previous IS NOT NULL AND current IS NOT NULL
  )
) WHERE rank <= 10
"""

AVAILABILITY_CHANGES_SQL = f"""
SELECT league_code, id, snapshot_id, previous_snapshot_id,
  CASE WHEN available THEN 'available' ELSE 'unavailable' END AS change, news
FROM (
  SELECT league_code, id, snapshot_id, news, coalesce(news = '', false) AS available,
    lag(snapshot_id) {_PREVIOUS} AS previous_snapshot_id, lag(coalesce(news = '', false)) {_PREVIOUS} AS prev_available
  FROM ({_LEAGUE_PLAYERS_SQL})
) WHERE previous_snapshot_id IS NOT NULL AND available <> prev_available
"""

CURRENT_PLAYERS_SQL = f"""
SELECT {', '.join(CURRENT_PLAYER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY league_code, id ORDER BY taken_at DESC, snapshot_id DESC) AS r
  FROM ({_LEAGUE_PLAYERS_SQL})
) WHERE r = 1
"""

FIXTURE_UPSERT_SQL = f"""
SELECT {', '.join(CURRENT_FIXTURE_COLUMNS)} FROM (
  SELECT f.*, m.league_code, m.taken_at,
    row_number() OVER (PARTITION BY m.league_code, f.match_id ORDER BY m.taken_at DESC, f.snapshot_id DESC) AS r
  FROM ({FIXTURES_NAMED_SQL}) f JOIN ({SNAPSHOT_MANIFEST_SQL}) m USING (snapshot_id)
) WHERE r = 1
"""
