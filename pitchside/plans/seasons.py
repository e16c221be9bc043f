"""A league's season rebuilt from its snapshots: dated versions of each player, and what they did per gameweek."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.history import latest_per_key, snapshot_order
from pitchside.plans.manifest import SNAPSHOT_MANIFEST_SQL, snapshot_manifest
from pitchside.plans.players import PLAYERS_TABLE_SQL, landed_players, players_frame
from pitchside.sources.landed import LandedTables
from pitchside.sources.sinks import published_path, upsert_snapshots

POOL = "snapshot_id"

#: What makes a new version of a player when it changes.
TRACKED = ("name", "team_name", "position", "now_cost", "news")
VERSION_COLUMNS = ("league_code", "id", "first_snapshot_id", "last_snapshot_id", "valid_from", "valid_to", *TRACKED)


# ---------------------------------------------------------------------------
# Versions of players
# ---------------------------------------------------------------------------


def numbered_snapshots(manifest: DataFrame) -> DataFrame:
    """``(league_code, snapshot_id, taken_at, place)``: places count a league's snapshots in the order they were taken."""
    place = F.row_number().over(Window.partitionBy("league_code").orderBy(*snapshot_order()))
    return manifest.select("league_code", POOL, "taken_at", place.alias("place"))


def _placed_versions(versions: DataFrame, snapshots: DataFrame, new: DataFrame) -> DataFrame:
    """Kept versions by first and last place, cut where new snapshots came between."""
    ends = [
        snapshots.select("league_code", F.col(POOL).alias(f"{end}_snapshot_id"), F.col("place").alias(end)) for end in ("first", "last")
    ]
    between = new.groupBy("league_code").agg(F.sort_array(F.collect_list("place")).alias("added"))
    placed = versions.join(ends[0], ["league_code", "first_snapshot_id"]).join(ends[1], ["league_code", "last_snapshot_id"])
    cuts = F.filter("added", lambda p: (p > F.col("first")) & (p < F.col("last")))
    starts = F.concat(F.array("first"), F.transform("cuts", lambda p: p + 1))
    stops = F.concat(F.transform("cuts", lambda p: p - 1), F.array("last"))
    return (
        placed.join(between, "league_code")
        .withColumn("cuts", cuts)
        .select("league_code", "id", *TRACKED, F.inline(F.arrays_zip(starts.alias("first"), stops.alias("last"))))
        .where(F.col("first") <= F.col("last"))
    )


def merged_versions(kept: DataFrame | None, players: DataFrame, manifest: DataFrame, new: DataFrame) -> DataFrame:
    """The table of versions after the snapshots of ``new``, in whatever order they land.

    ``players`` has the players of the new snapshots; ``manifest`` lists these and
    all that were merged before. A kept version is one piece, and so is a player's
    row in a new snapshot. A new snapshot in the middle of a version cuts it in
    two; pieces that follow each other without a gap or a change are then joined.
    Only leagues with new snapshots are worked on.
    """
    snapshots = numbered_snapshots(manifest)
    added = snapshots.join(new.select(POOL).distinct(), POOL, "left_semi")
    rows = players.join(added, POOL).select(
        "league_code", "id", *TRACKED, F.col("place").alias("first"), F.col("place").alias("last")
    )
    untouched = None
    if kept is not None:
        leagues = added.select("league_code").distinct()
        untouched = kept.join(leagues, "league_code", "left_anti")
        rows = rows.unionByName(_placed_versions(kept.join(leagues, "league_code", "left_semi"), snapshots, added))
    in_order = Window.partitionBy("league_code", "id").orderBy("first")
    same = F.lag("last").over(in_order) + 1 == F.col("first")
    for c in TRACKED:
        same = same & F.lag(c).over(in_order).eqNullSafe(F.col(c))
    numbered = rows.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(in_order))
    versions = numbered.groupBy("league_code", "id", "version", *TRACKED).agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def at(place: str, **names: str) -> DataFrame:
        return snapshots.select("league_code", F.col("place").alias(place), *[F.col(c).alias(n) for c, n in names.items()])

    dated = (
        versions.withColumn("next", F.col("last") + 1)
        .join(at("first", snapshot_id="first_snapshot_id", taken_at="valid_from"), ["league_code", "first"])
        .join(at("last", snapshot_id="last_snapshot_id"), ["league_code", "last"])
        .join(at("next", taken_at="valid_to"), ["league_code", "next"], "left")
        .select(*VERSION_COLUMNS)
    )
    return dated if untouched is None else dated.unionByName(untouched.select(*VERSION_COLUMNS))


def build_player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept table of each player's dated versions, after merging the snapshots that are new to it.

    ``valid_to`` is when the league's next snapshot was taken; a version without
    one still holds. To see the players of a past moment, take the versions with
    ``valid_from <= moment`` and ``valid_to`` later or null.
    """
    tables = LandedTables(spark, data_dir)
    manifest = snapshot_manifest(tables.snapshots)

    def merge(kept: DataFrame | None, new: DataFrame) -> DataFrame:
        return merged_versions(kept, players_frame(tables.restricted_to(new), percentiles=False), manifest, new)

    return upsert_snapshots(spark, manifest, published_path(spark, "player_history", data_dir), merge, "league_code")


# ---------------------------------------------------------------------------
# Gameweeks
# ---------------------------------------------------------------------------


def build_gameweek_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, minutes, goals and assists of each player per gameweek, as differences of season totals.

    A gameweek counts up to its league's latest snapshot with the player. Where
    gameweeks have no snapshot of the player, the next one covers them too.
    """
    tables = LandedTables(spark, data_dir)
    weeks = snapshot_manifest(tables.snapshots).select(
        POOL, "league_code", "taken_at", F.coalesce("current_gameweek", F.lit(0)).alias("gameweek")
    )
    totals = ("total_points", "minutes", "goals_scored", "assists")
    rows = landed_players(tables).select(POOL, "id", F.col("web_name").alias("name"), *totals)
    closing = latest_per_key(rows.join(weeks, POOL), ["league_code", "id", "gameweek"])
    before = Window.partitionBy("league_code", "id").orderBy("gameweek")

    def gained(c: str) -> Column:
        return F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))

    return closing.select(
        "league_code", "id", "gameweek", POOL, "name", gained("total_points").alias("points"), gained("minutes").alias("minutes"),
        gained("goals_scored").alias("goals_scored"), gained("assists").alias("assists"), F.col("total_points").alias("season_points"),
        (F.col("gameweek") - F.lag("gameweek").over(before)).alias("gameweeks_covered"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables as views), used by the tests
# ---------------------------------------------------------------------------

_SAME = " AND ".join(f"lag({c}) OVER own IS NOT DISTINCT FROM {c}" for c in TRACKED)

#: Stretches of a league's snapshots in which a player has a row and nothing tracked changes.
PLAYER_HISTORY_SQL = f"""
WITH places AS (
  SELECT league_code, snapshot_id, taken_at, row_number() OVER league AS place, lead(taken_at) OVER league AS next_taken
  FROM ({SNAPSHOT_MANIFEST_SQL}) WINDOW league AS (PARTITION BY league_code ORDER BY taken_at, snapshot_id)
), marked AS (
  SELECT *, CASE WHEN lag(place) OVER own = place - 1 AND {_SAME} THEN 0 ELSE 1 END AS begins
  FROM ({PLAYERS_TABLE_SQL}) JOIN places USING (snapshot_id)
  WINDOW own AS (PARTITION BY league_code, id ORDER BY place)
), versions AS (
  SELECT *, sum(begins) OVER (PARTITION BY league_code, id ORDER BY place) AS version FROM marked
)
SELECT league_code, id, arg_min(snapshot_id, place) AS first_snapshot_id, arg_max(snapshot_id, place) AS last_snapshot_id,
  min(taken_at) AS valid_from, CASE WHEN count(*) = count(next_taken) THEN max(next_taken) END AS valid_to, {', '.join(TRACKED)}
FROM versions GROUP BY league_code, id, version, {', '.join(TRACKED)}
"""

#: Season totals at the end of each gameweek less those of the one before.
GAMEWEEK_HISTORY_SQL = f"""
WITH closing AS (
  SELECT league_code, id, coalesce(current_gameweek, 0) AS gameweek, snapshot_id, name, total_points, minutes, goals_scored, assists
  FROM ({PLAYERS_TABLE_SQL}) JOIN ({SNAPSHOT_MANIFEST_SQL}) USING (snapshot_id)
  QUALIFY row_number() OVER (PARTITION BY league_code, id, gameweek ORDER BY taken_at DESC, snapshot_id DESC) = 1
)
SELECT league_code, id, gameweek, snapshot_id, name,
  {', '.join(f"{c} - coalesce(lag({c}) OVER own, 0) AS {n}" for c, n in (
      ("total_points", "points"), ("minutes", "minutes"), ("goals_scored", "goals_scored"), ("assists", "assists")))},
  total_points AS season_points, gameweek - lag(gameweek) OVER own AS gameweeks_covered
FROM closing WINDOW own AS (PARTITION BY league_code, id ORDER BY gameweek)
"""
