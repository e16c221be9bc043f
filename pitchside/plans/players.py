"""The players table and the reports read straight off it.

Landed player rows are de-duplicated (a re-delivered snapshot lands its rows
twice), validated (eight counters arrive as text), typed, joined to club and
position names, extended with rate metrics and ranked within their position.
Every report in this module is one lazy plan over that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import image_path, is_decimal_text, numeric_text, ratio
from pitchside.operators.percentiles import counted_percentiles, percentile_columns, unpivoted_percentiles
from pitchside.operators.ranking import top_n_per_group
from pitchside.schemas import ELEMENTS, NUMERIC_TEXT_COLUMNS
from pitchside.sources.landed import LandedTables
from pitchside.sources.sinks import publish_snapshots, published_path

POOL = "snapshot_id"

#: Metrics ranked within position in the players table, in column order.
PERCENTILE_METRICS = (
    "bonus",
    "form",
    "ict_index",
    "points_per_game",
    "points_per_million",
    "total_points",
    "goals_scored",
    "assists",
    "clean_sheets",
    "ga_per_90_mins",
)

#: Columns of the published players table, in order.
PLAYER_COLUMNS = (
    "snapshot_id", "src_pos", "id", "first_name", "second_name", "name", "team_name", "team_short_name",
    "position", "news", "selected_by_percent", "in_dreamteam", "now_cost", "form", "points_per_game",
    "minutes", "goals_scored", "assists", "clean_sheets", "goals_conceded", "yellow_cards", "red_cards",
    "saves", "bonus", "transfers_in", "starts", "value_season", "total_points", "influence", "creativity",
    "threat", "ict_index", "actual_cost", "games_completed", "points_per_90_mins", "ga_per_90_mins",
    "goal_contributions", "points_per_million", "image_path",
    *(f"{m}_percentile" for m in PERCENTILE_METRICS),
)

#: Columns of the slimmer players table written by the scheduled job.
SLIM_PLAYER_COLUMNS = tuple(
    c
    for c in PLAYER_COLUMNS
    if c not in ("starts", "goal_contributions", "image_path", "team_short_name") and not c.endswith("_percentile")
)

# Position names of the four lines a squad is built from, in squad order.
SQUAD_POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Forward")


# ---------------------------------------------------------------------------
# DataFrame-level building blocks
# ---------------------------------------------------------------------------


def distinct_player_rows(elements: DataFrame) -> DataFrame:
    """One row per (snapshot_id, id): re-delivered rows are exact copies, so any one is kept."""
    return elements.dropDuplicates([POOL, "id"])


def _row_is_valid() -> Column:
    return reduce(lambda a, b: a & b, [is_decimal_text(F.col(c)) for c in NUMERIC_TEXT_COLUMNS])


def valid_players(elements: DataFrame) -> DataFrame:
    """Distinct player rows whose numeric text validates, with the eight counters as DOUBLE."""
    # Copies of a row validate alike, so filtering first de-duplicates fewer rows.
    rows = distinct_player_rows(elements.where(_row_is_valid()))
    # try_cast only ever sees validated text; it keeps the cast safe if the
    # optimizer evaluates an inferred predicate before the validity filter.
    typed = {c: F.nullif(F.trim(F.col(c)), F.lit("")).try_cast("double") for c in NUMERIC_TEXT_COLUMNS}
    return rows.withColumns(typed).select(*ELEMENTS.fieldNames())


def player_pools(elements: DataFrame) -> DataFrame:
    """The snapshot ids that have at least one valid player row.

    The same set as the snapshot ids of :func:`valid_players`, without
    de-duplicating the rows first: a partial aggregation on the id alone.
    """
    return elements.where(_row_is_valid()).select(POOL).distinct()


def invalid_players(elements: DataFrame) -> DataFrame:
    """Distinct player rows that fail validation, naming the offending fields and their raw text."""
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("field"), F.col(c).alias("raw"), is_decimal_text(F.col(c)).alias("ok"))
            for c in NUMERIC_TEXT_COLUMNS
        ]
    )
    bad = F.filter(checks, lambda x: ~x["ok"])
    return (
        distinct_player_rows(elements.where(~_row_is_valid()))
        .select(
            POOL,
            "id",
            "src_pos",
            F.transform(bad, lambda x: x["field"]).alias("bad_fields"),
            F.transform(bad, lambda x: x["raw"]).alias("raw_values"),
        )
    )


def position_names(element_types: DataFrame) -> DataFrame:
    """Position id to name.

    A small dimension: Spark broadcasts it when its measured size is under the
    session's broadcast threshold and falls back to a shuffle join otherwise.
    """
    return element_types.select(F.col("id").alias("element_type"), F.col("singular_name").alias("position"))


def distinct_clubs(teams: DataFrame) -> DataFrame:
    """One row per (snapshot_id, id); repeated club rows count once."""
    return teams.dropDuplicates([POOL, "id"])


def clubs_by_id(teams: DataFrame, large: bool | None = None) -> DataFrame:
    """One row per snapshot: ``clubs`` maps the id of each of its clubs to ``name`` and ``short_name``.

    Clubs grow with the snapshots, though their files are small, so they are not
    broadcast: they meet rows that are partitioned by snapshot like themselves.
    Only the clubs of ``large`` snapshots are, since these are few and their
    players are in many partitions.
    """
    club = F.struct("id", F.struct("name", "short_name"))
    known = distinct_clubs(teams).where(F.col("id").isNotNull())
    return known.groupBy(POOL).agg(F.map_from_entries(F.collect_list(club)).alias("clubs")).hint("broadcast" if large else "merge")


def with_names(players: DataFrame, teams: DataFrame, element_types: DataFrame, large: bool | None = None) -> DataFrame:
    """Attach position and club names; an unknown id gives NULL names and keeps the row."""
    club = F.col("clubs")[F.col("team")]
    return (
        players.join(position_names(element_types), "element_type", "left")
        .join(clubs_by_id(teams, large), POOL, "left")
        .withColumns({"team_name": club["name"], "team_short_name": club["short_name"]})
        .drop("clubs")
    )


def with_rates(players: DataFrame) -> DataFrame:
    """Cost in money units, full games played and the rate metrics derived from them."""
    return (
        players.withColumn("name", F.col("web_name"))
        .withColumn("actual_cost", F.col("now_cost") / F.lit(10))
        .withColumn("games_completed", F.col("minutes") / F.lit(90))
        .withColumn("goal_contributions", F.col("goals_scored") + F.col("assists"))
        .withColumn("points_per_90_mins", ratio(F.col("total_points"), F.col("games_completed")))
        .withColumn("ga_per_90_mins", ratio(F.col("goal_contributions"), F.col("games_completed")))
        .withColumn("points_per_million", ratio(F.col("total_points"), F.col("actual_cost")))
        .withColumn("image_path", image_path(F.col("team_name")))
    )


def landed_players(tables: LandedTables) -> DataFrame:
    """The valid players of all landed snapshots."""
    return tables.for_each_size(lambda part: valid_players(part.elements))


def rated_players(part: LandedTables) -> DataFrame:
    """Valid players with names and rates, of ordinary or of large snapshots."""
    return with_rates(with_names(valid_players(part.elements), part.teams, part.element_types, part.large))


def players_frame(tables: LandedTables, percentiles: bool | Sequence[str] = True) -> DataFrame:
    """The players table as a lazy plan: valid players, names, rates and percentiles.

    ``percentiles`` may name just the metrics that a report needs.
    """
    metrics = PERCENTILE_METRICS if percentiles is True else percentiles or ()
    unranked = [c for c in PLAYER_COLUMNS if not c.endswith("_percentile")]

    def rows(part: LandedTables) -> DataFrame:
        base = rated_players(part)
        return with_position_percentiles(base.select(*unranked), metrics, part.large) if metrics else base

    return tables.for_each_size(rows)


def with_position_percentiles(players: DataFrame, metrics: Sequence[str], large: bool | None = None) -> DataFrame:
    """Add ``<metric>_percentile`` within (snapshot, position); players of ``large`` snapshots are ranked by many tasks."""
    if large:
        return counted_percentiles(players, metrics, [POOL, "position"], [POOL, "id"])
    return percentile_columns(players, metrics, [POOL, "position"], nullable_group_col="position")


def eligible(players: DataFrame) -> DataFrame:
    """Players available for selection: news is exactly the empty string (NULL is not)."""
    return players.where(F.col("news") == F.lit(""))


def differentials(players: DataFrame, max_ownership: float = 20.0) -> DataFrame:
    """Available players owned by at most ``max_ownership`` percent of managers (inclusive)."""
    return eligible(players).where(F.col("selected_by_percent") <= F.lit(max_ownership))


# ---------------------------------------------------------------------------
# Queries over a directory of landed tables
# ---------------------------------------------------------------------------


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed player rows, one per (snapshot_id, id), validated and typed."""
    return landed_players(LandedTables(spark, data_dir))


def quarantine_invalid_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player rows that fail numeric-text validation, with the offending fields."""
    return invalid_players(LandedTables(spark, data_dir).elements)


def publish_players(spark: SparkSession, tables: LandedTables, name: str = "players") -> DataFrame:
    """Replace the published players and quarantine tables for the snapshots in ``tables``.

    Only the snapshots present in the input are replaced, so a rerun over the
    same input changes nothing and other snapshots stay as they are. Returns the
    published rows of those snapshots, read back from storage.
    """
    quarantine = published_path(spark, f"{name}_quarantine", tables.data_dir)
    publish_snapshots(invalid_players(tables.elements), tables.elements, quarantine)
    return publish_snapshots(players_frame(tables), tables.elements, published_path(spark, name, tables.data_dir))


def build_players_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the players table; returns the published rows."""
    return publish_players(spark, LandedTables(spark, data_dir))


def eligible_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose news is empty, with percentiles computed before the filter."""
    return eligible(players_frame(LandedTables(spark, data_dir)))


def differential_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available players owned by at most a fifth of managers."""
    return differentials(players_frame(LandedTables(spark, data_dir)))


def top_players(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per snapshot, the ``n`` players with the most total points, available or not."""
    players = players_frame(LandedTables(spark, data_dir), percentiles=False)
    ranked = top_n_per_group(players, [POOL], [F.desc_nulls_last("total_points"), F.asc("id")], n)
    return ranked.select(POOL, F.col("rank").cast("int"), "id", "name", "team_name", "position", "total_points")


def top_players_per_position(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per snapshot and position, the ``n`` available players with the most total points."""
    ranked_in_position = players_frame(LandedTables(spark, data_dir), percentiles=["total_points"])
    players = eligible(ranked_in_position).where(F.col("position").isNotNull())
    ranked = top_n_per_group(players, [POOL, "position"], [F.desc_nulls_last("total_points"), F.asc("id")], n)
    return ranked.select(
        POOL, "position", F.col("rank").cast("int"), "id", "name", "team_name", "actual_cost", "total_points",
        "total_points_percentile",
    )


def best_value_available(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per snapshot, the ``n`` best-value available players and their value percentile in position."""
    ranked_in_position = players_frame(LandedTables(spark, data_dir), percentiles=["points_per_million"])
    players = eligible(ranked_in_position)
    ranked = top_n_per_group(players, [POOL], [F.desc_nulls_last("points_per_million"), F.asc("id")], n)
    return ranked.select(
        POOL, F.col("rank").cast("int"), "id", "name", "position", "team_name", "actual_cost", "total_points",
        "points_per_million", "points_per_million_percentile",
    )


def namesakes_in_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pairs held by two or more players of one snapshot: these break matching by name."""
    players = landed_players(LandedTables(spark, data_dir))
    return (
        players.groupBy(POOL, "first_name", "second_name")
        .agg(F.count("id").cast("int").alias("n_players"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n_players") >= 2)
    )


def unresolved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid players whose club or position id does not resolve in the same snapshot."""
    tables = LandedTables(spark, data_dir)
    players = landed_players(tables).select(POOL, "id", "team", "element_type")
    positions = position_names(tables.element_types).select("element_type", F.lit(True).alias("_pos_ok"))
    joined = players.join(positions, "element_type", "left").join(clubs_by_id(tables.teams), POOL, "left")
    team_missing = F.col("clubs")[F.col("team")].isNull()
    pos_missing = F.col("_pos_ok").isNull()
    return joined.where(team_missing | pos_missing).select(
        POOL,
        "id",
        "team",
        "element_type",
        F.when(team_missing & pos_missing, "both").when(team_missing, "team").otherwise("position").alias("missing"),
    )


def snapshot_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: players landed, valid, invalid, available, and valid players per position."""
    tables = LandedTables(spark, data_dir)
    rows = distinct_player_rows(tables.elements)
    rows = rows.withColumn("_valid", _row_is_valid()).join(
        position_names(tables.element_types), "element_type", "left"
    )
    valid = F.col("_valid")

    def count_if(cond: Column) -> Column:
        return F.count_if(cond).cast("long")

    def position_count(name: str) -> Column:
        return count_if(valid & (F.col("position") == F.lit(name)))

    return rows.groupBy(POOL).agg(
        F.count(F.lit(1)).alias("players"),
        count_if(valid).alias("valid"),
        count_if(~valid).alias("invalid"),
        count_if(valid & (F.col("news") == F.lit(""))).alias("eligible"),
        position_count("Goalkeeper").alias("goalkeepers"),
        position_count("Defender").alias("defenders"),
        position_count("Midfielder").alias("midfielders"),
        position_count("Forward").alias("forwards"),
        position_count("Manager").alias("managers"),
        count_if(valid & F.col("position").isNull()).alias("unknown_position"),
    )


def position_percentiles_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-position percentile of every player, one row per player and metric."""
    keys = [POOL, "id", "position"]

    def rows(part: LandedTables) -> DataFrame:
        return with_position_percentiles(rated_players(part).select(*keys, *PERCENTILE_METRICS), PERCENTILE_METRICS, part.large)

    ranked = LandedTables(spark, data_dir).for_each_size(rows)
    return unpivoted_percentiles(ranked, PERCENTILE_METRICS, keys).select(POOL, "id", "position", "metric", "value", "percentile")


def team_image_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The badge image path of each club per snapshot."""
    teams = distinct_clubs(LandedTables(spark, data_dir).teams)
    return teams.select(POOL, F.col("id").alias("team_id"), "name", image_path(F.col("name")).alias("image_path"))


def club_ownership_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and club: players, total points, and points weighted by ownership.

    ``owned_points`` is the sum over the club's players of total points times
    the share of managers owning the player, i.e. the points an average
    manager holds from that club; ``owned_share`` is that as a share of the
    club's points. One partial aggregation per club, combined map-side.
    """
    players = players_frame(LandedTables(spark, data_dir), percentiles=False).where(F.col("team_name").isNotNull())
    owned = F.col("total_points") * F.col("selected_by_percent") / F.lit(100.0)
    return (
        players.groupBy(POOL, "team_name")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_players"),
            F.sum("total_points").cast("long").alias("total_points"),
            F.sum(owned).alias("owned_points"),
        )
        .withColumn("owned_share", ratio(F.col("owned_points"), F.col("total_points")))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables as views), used by the tests
# ---------------------------------------------------------------------------


def _sql_valid(c: str) -> str:
    return (
        f"({c} IS NULL OR trim({c}) = '' OR regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?'))"
    )


def _sql_ratio(a: str, b: str) -> str:
    return (
        f"CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL WHEN ({b}) = 0 THEN "
        f"CASE WHEN ({a}) = 0 THEN NULL ELSE sign({a}) * 'inf'::DOUBLE END ELSE ({a}) / ({b}) END"
    )


def _sql_percentile(m: str) -> str:
    g = "PARTITION BY snapshot_id, position"
    eq = f"count({m}) OVER (PARTITION BY snapshot_id, position, {m})"
    le = f"count({m}) OVER ({g} ORDER BY {m} ASC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    n = f"count({m}) OVER ({g})"
    return (
        f"CASE WHEN position IS NOT NULL AND {m} IS NOT NULL "
        f"THEN (({le} - {eq}) + ({eq} + 1) / 2.0) / {n} END AS {m}_percentile"
    )


_ALL_VALID = " AND ".join(_sql_valid(c) for c in NUMERIC_TEXT_COLUMNS)
_TYPED = ", ".join(f"CAST(NULLIF(trim({c}), '') AS DOUBLE) AS {c}" for c in NUMERIC_TEXT_COLUMNS)
_RAW = ", ".join(c for c in ELEMENTS.fieldNames() if c not in NUMERIC_TEXT_COLUMNS)

#: Valid, typed player rows (one per snapshot and id).
VALID_PLAYERS_SQL = f"""
SELECT {', '.join(ELEMENTS.fieldNames())} FROM (
  SELECT {_RAW}, {_TYPED}
  FROM (SELECT DISTINCT * FROM elements)
  WHERE {_ALL_VALID}
)
"""

#: Invalid player rows with the names and raw text of the failing fields.
INVALID_PLAYERS_SQL = f"""
SELECT snapshot_id, id, src_pos,
  list_filter([{', '.join(f"CASE WHEN NOT {_sql_valid(c)} THEN '{c}' END" for c in NUMERIC_TEXT_COLUMNS)}],
              lambda x: x IS NOT NULL) AS bad_fields,
  list_transform(list_filter([{', '.join(f"{{'ok': {_sql_valid(c)}, 'raw': {c}}}" for c in NUMERIC_TEXT_COLUMNS)}],
              lambda x: NOT x.ok), lambda x: x.raw) AS raw_values
FROM (SELECT DISTINCT * FROM elements)
WHERE NOT ({_ALL_VALID})
"""

#: The published players table.
PLAYERS_TABLE_SQL = f"""
WITH v AS ({VALID_PLAYERS_SQL}),
named AS (
  SELECT v.*, v.web_name AS name, p.singular_name AS position, t.name AS team_name, t.short_name AS team_short_name
  FROM v
  LEFT JOIN element_types p ON p.id = v.element_type
  LEFT JOIN (SELECT DISTINCT snapshot_id, id, name, short_name FROM teams) t
    ON t.snapshot_id = v.snapshot_id AND t.id = v.team
),
r1 AS (
  SELECT *, now_cost / 10 AS actual_cost, minutes / 90 AS games_completed,
    goals_scored + assists AS goal_contributions,
    '/' || replace(lower(team_name), ' ', '_') || '.svg' AS image_path
  FROM named
),
r2 AS (
  SELECT *,
    {_sql_ratio('total_points', 'games_completed')} AS points_per_90_mins,
    {_sql_ratio('goal_contributions', 'games_completed')} AS ga_per_90_mins,
    {_sql_ratio('total_points', 'actual_cost')} AS points_per_million
  FROM r1
)
SELECT {', '.join(c for c in PLAYER_COLUMNS if not c.endswith('_percentile'))},
  {', '.join(_sql_percentile(m) for m in PERCENTILE_METRICS)}
FROM r2
"""

ELIGIBLE_PLAYERS_SQL = f"SELECT * FROM ({PLAYERS_TABLE_SQL}) WHERE news = ''"

DIFFERENTIAL_PLAYERS_SQL = f"SELECT * FROM ({ELIGIBLE_PLAYERS_SQL}) WHERE selected_by_percent <= 20"

TOP_PLAYERS_SQL = f"""
SELECT snapshot_id, rank::INTEGER AS rank, id, name, team_name, position, total_points FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY total_points DESC NULLS LAST, id) AS rank
  FROM ({PLAYERS_TABLE_SQL})
) WHERE rank <= 10
"""

TOP_PLAYERS_PER_POSITION_SQL = f"""
SELECT snapshot_id, position, rank::INTEGER AS rank, id, name, team_name, actual_cost, total_points,
  total_points_percentile FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, position ORDER BY total_points DESC NULLS LAST, id) AS rank
  FROM ({ELIGIBLE_PLAYERS_SQL}) WHERE position IS NOT NULL
) WHERE rank <= 10
"""

BEST_VALUE_AVAILABLE_SQL = f"""
SELECT snapshot_id, rank::INTEGER AS rank, id, name, position, team_name, actual_cost, total_points,
  points_per_million, points_per_million_percentile FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY points_per_million DESC NULLS LAST, id) AS rank
  FROM ({ELIGIBLE_PLAYERS_SQL})
) WHERE rank <= 10
"""

NAMESAKES_SQL = f"""
SELECT snapshot_id, first_name, second_name, count(id)::INTEGER AS n_players, list_sort(list(id)) AS ids
FROM ({VALID_PLAYERS_SQL})
GROUP BY snapshot_id, first_name, second_name
HAVING count(id) >= 2
"""

UNRESOLVED_LOOKUPS_SQL = f"""
SELECT v.snapshot_id, v.id, v.team, v.element_type,
  CASE WHEN t.id IS NULL AND p.id IS NULL THEN 'both' WHEN t.id IS NULL THEN 'team' ELSE 'position' END AS missing
FROM ({VALID_PLAYERS_SQL}) v
LEFT JOIN element_types p ON p.id = v.element_type
LEFT JOIN (SELECT DISTINCT snapshot_id, id FROM teams) t ON t.snapshot_id = v.snapshot_id AND t.id = v.team
WHERE t.id IS NULL OR p.id IS NULL
"""

SNAPSHOT_PLAYER_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM elements),
f AS (
  SELECT d.snapshot_id, d.news, p.singular_name AS position, ({_ALL_VALID}) AS ok
  FROM d LEFT JOIN element_types p ON p.id = d.element_type
)
SELECT snapshot_id, count(*) AS players, count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS invalid,
  count(*) FILTER (WHERE ok AND news = '') AS eligible,
  count(*) FILTER (WHERE ok AND position = 'Goalkeeper') AS goalkeepers,
  count(*) FILTER (WHERE ok AND position = 'Defender') AS defenders,
  count(*) FILTER (WHERE ok AND position = 'Midfielder') AS midfielders,
  count(*) FILTER (WHERE ok AND position = 'Forward') AS forwards,
  count(*) FILTER (WHERE ok AND position = 'Manager') AS managers,
  count(*) FILTER (WHERE ok AND position IS NULL) AS unknown_position
FROM f GROUP BY snapshot_id
"""

TEAM_IMAGE_PATHS_SQL = """
SELECT DISTINCT snapshot_id, id AS team_id, name, '/' || replace(lower(name), ' ', '_') || '.svg' AS image_path
FROM teams
"""

POSITION_PERCENTILES_LONG_SQL = f"""
SELECT snapshot_id, id, position, u.metric, u.value, u.percentile FROM ({PLAYERS_TABLE_SQL}) p,
  unnest([{', '.join(f"{{'metric': '{m}', 'value': {m}::DOUBLE, 'percentile': {m}_percentile}}" for m in PERCENTILE_METRICS)}]) AS t(u)
"""

#: Per snapshot and club, total points and ownership-weighted points.
CLUB_OWNERSHIP_POINTS_SQL = f"""
SELECT snapshot_id, team_name, n_players, total_points, owned_points,
       CASE WHEN owned_points IS NULL OR total_points IS NULL THEN NULL
            WHEN total_points = 0 THEN CASE WHEN owned_points = 0 THEN NULL ELSE sign(owned_points) * 'Infinity'::DOUBLE END
            ELSE owned_points / total_points END AS owned_share
FROM (
  SELECT snapshot_id, team_name, count(*)::INTEGER AS n_players, sum(total_points)::BIGINT AS total_points,
         sum(total_points * selected_by_percent / 100.0) AS owned_points
  FROM ({PLAYERS_TABLE_SQL}) WHERE team_name IS NOT NULL
  GROUP BY snapshot_id, team_name
)
"""
