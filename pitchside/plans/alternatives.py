"""Who plays like a player but costs less, and which clubs' matches go well together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.similarity import CELL_ROWS, nearest_cheaper
from pitchside.plans.fixtures import FIXTURE_SIDES_SQL, named_clubs, named_fixtures, sides
from pitchside.plans.players import PLAYERS_TABLE_SQL, players_frame
from pitchside.sources.landed import LandedTables

POOL = "snapshot_id"
#: What a player is compared by, each per full game played.
PLAYING_STYLE = ("goals_scored", "assists", "clean_sheets", "saves", "bonus", "influence", "creativity", "threat")


# ---------------------------------------------------------------------------
# Players
# ---------------------------------------------------------------------------


def playing_profiles(players: DataFrame) -> DataFrame:
    """Players with a full game, a position and a price, with ``profile``: rates in standard deviations from their position's mean."""
    position = [POOL, "position"]
    known = players.where((F.col("games_completed") >= 1) & F.col("position").isNotNull() & F.col("now_cost").isNotNull())
    rated = known.select(*position, "id", "name", "news", "now_cost", *[(F.col(c) / F.col("games_completed")).alias(c) for c in PLAYING_STYLE])
    usual = rated.groupBy(*position).agg(
        *[F.avg(c).alias(f"{c}_mean") for c in PLAYING_STYLE], *[F.stddev_pop(c).alias(f"{c}_spread") for c in PLAYING_STYLE]
    )

    def standard(c: str) -> Column:
        spread = F.col(f"{c}_spread")
        return F.coalesce(F.when(spread > 0, (F.col(c) - F.col(f"{c}_mean")) / spread), F.lit(0.0))

    profile = F.array(*[standard(c) for c in PLAYING_STYLE]).alias("profile")
    return rated.join(usual, position).select(*position, "id", "name", "news", "now_cost", profile)


def cheaper_alternatives(players: DataFrame, n: int = 5, cell_rows: int = CELL_ROWS) -> DataFrame:
    """For each player, the ``n`` available players of the position who play most alike and cost less."""
    available = F.coalesce(F.col("news") == "", F.lit(False))
    profiles = playing_profiles(players).withColumns({"cost": F.col("now_cost"), "candidate": available})
    found = nearest_cheaper(profiles, [POOL, "position"], n, cell_rows)
    names = players.select(POOL, F.col("id").alias("alternative_id"), F.col("name").alias("alternative_name"))
    return found.join(names, [POOL, "alternative_id"]).select(
        POOL, "id", F.col("rank").cast("int").alias("rank"), "alternative_id", "alternative_name", "saving", "distance"
    )


def find_cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cheaper players most like each player, in every snapshot."""
    return cheaper_alternatives(players_frame(LandedTables(spark, data_dir), percentiles=False))


# ---------------------------------------------------------------------------
# Clubs
# ---------------------------------------------------------------------------


def club_pairs(side_rows: DataFrame, club_names: DataFrame) -> DataFrame:
    """Every two clubs of a snapshot, ranked by the easier of their matches in each open gameweek.

    A club's difficulties become one array over the snapshot's open gameweeks, so
    two clubs are compared in one expression; there are as many pairs as result rows.
    All sides of the joins grow with the snapshots, so none is broadcast.
    """
    open_rows = side_rows.where((F.col("finished") == F.lit(False)) & F.col("gameweek").isNotNull())
    gameweeks = open_rows.groupBy(POOL).agg(F.sort_array(F.collect_set("gameweek")).alias("gameweeks"))
    easiest = open_rows.groupBy(POOL, "team_id", "gameweek").agg(F.min("difficulty").alias("difficulty"))
    by_club = easiest.groupBy(POOL, "team_id").agg(F.map_from_entries(F.collect_list(F.struct("gameweek", "difficulty"))).alias("by_week"))
    known = club_names.join(gameweeks.hint("merge"), POOL).join(by_club.hint("merge"), [POOL, "team_id"], "left")
    known = known.select(POOL, "team_id", "team", F.transform("gameweeks", lambda week: F.col("by_week")[week]).alias("own"))
    partner = known.select(POOL, F.col("team_id").alias("partner_id"), F.col("team").alias("partner"), F.col("own").alias("other"))
    eased = F.filter(F.zip_with("own", "other", lambda x, y: F.least(x, y)), lambda d: d.isNotNull())
    pairs = known.join(partner.hint("merge"), POOL).where(F.col("team_id") < F.col("partner_id")).withColumn("eased", eased)
    pairs = pairs.withColumns({
        "n_gameweeks": F.size("eased"), "total_difficulty": F.aggregate("eased", F.lit(0).cast("long"), lambda total, d: total + d),
    })
    best = Window.partitionBy(POOL).orderBy(F.desc("n_gameweeks"), "total_difficulty", "team_id", "partner_id")
    mean = F.when(F.col("n_gameweeks") > 0, F.col("total_difficulty") / F.col("n_gameweeks"))
    return pairs.select(
        POOL, "team_id", "partner_id", "team", "partner", "n_gameweeks", "total_difficulty", mean.alias("mean_difficulty"),
        F.row_number().over(best).alias("rank"),
    )


def plan_club_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which two clubs fit together, so that one of them always has an easy match."""
    tables = LandedTables(spark, data_dir)
    return club_pairs(sides(named_fixtures(tables.fixtures, tables.teams)), named_clubs(tables.teams, "team_id", "team"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables as views), used by the tests
# ---------------------------------------------------------------------------

_RATES = ", ".join(f"{c} / games_completed AS {c}" for c in PLAYING_STYLE)
_STANDARD = ", ".join(
    f"coalesce(({c} - avg({c}) OVER pool) / nullif(stddev_pop({c}) OVER pool, 0), 0) AS {c}" for c in PLAYING_STYLE
)
_DISTANCE = " + ".join(f"(p.{c} - a.{c}) ** 2" for c in PLAYING_STYLE)

CHEAPER_ALTERNATIVES_SQL = f"""
WITH rated AS (
  SELECT snapshot_id, position, id, name, news, now_cost, {_RATES} FROM ({PLAYERS_TABLE_SQL})
  WHERE games_completed >= 1 AND position IS NOT NULL AND now_cost IS NOT NULL
), profiles AS (
  SELECT snapshot_id, position, id, name, news, now_cost, {_STANDARD} FROM rated WINDOW pool AS (PARTITION BY snapshot_id, position)
), pairs AS (
  SELECT p.snapshot_id, p.id, a.id AS alternative_id, a.name AS alternative_name, p.now_cost - a.now_cost AS saving,
    sqrt({_DISTANCE}) AS distance
  FROM profiles p JOIN profiles a USING (snapshot_id, position) WHERE a.now_cost < p.now_cost AND a.news = ''
)
SELECT snapshot_id, id, row_number() OVER (PARTITION BY snapshot_id, id ORDER BY round(distance, 9), alternative_id)::INTEGER AS rank,
  alternative_id, alternative_name, saving, distance
FROM pairs QUALIFY rank <= 5
"""

CLUB_ROTATION_SQL = f"""
WITH matches AS (
  SELECT snapshot_id, team_id, gameweek, difficulty FROM ({FIXTURE_SIDES_SQL}) WHERE finished = false AND gameweek IS NOT NULL
), clubs AS (
  SELECT DISTINCT snapshot_id, id, name FROM teams WHERE snapshot_id IN (SELECT snapshot_id FROM matches)
), eased AS (
  SELECT a.snapshot_id, a.id AS team_id, b.id AS partner_id, m.gameweek, min(m.difficulty) AS difficulty
  FROM clubs a JOIN clubs b ON a.snapshot_id = b.snapshot_id AND a.id < b.id
  JOIN matches m ON m.snapshot_id = a.snapshot_id AND m.team_id IN (a.id, b.id) GROUP BY ALL
), summed AS (
  SELECT a.snapshot_id, a.id AS team_id, b.id AS partner_id, a.name AS team, b.name AS partner,
    count(difficulty)::INTEGER AS n_gameweeks, coalesce(sum(difficulty), 0)::BIGINT AS total_difficulty
  FROM clubs a JOIN clubs b ON a.snapshot_id = b.snapshot_id AND a.id < b.id
  LEFT JOIN eased e ON e.snapshot_id = a.snapshot_id AND e.team_id = a.id AND e.partner_id = b.id GROUP BY ALL
)
SELECT *, total_difficulty / nullif(n_gameweeks, 0) AS mean_difficulty, row_number() OVER (
  PARTITION BY snapshot_id ORDER BY n_gameweeks DESC, total_difficulty, team_id, partner_id)::INTEGER AS rank
FROM summed
"""
