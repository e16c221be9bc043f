"""Players table and its reports against DuckDB reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest
from landed import write_landed
from oracle import assert_same_rows, duckdb_frame

from pitchside.plans import players as P

CASES = [
    ("read_snapshots", P.read_snapshots, P.VALID_PLAYERS_SQL, ["snapshot_id", "id"]),
    ("quarantine", P.quarantine_invalid_players, P.INVALID_PLAYERS_SQL, ["snapshot_id", "id"]),
    ("eligible", P.eligible_players, P.ELIGIBLE_PLAYERS_SQL, ["snapshot_id", "id"]),
    ("differential", P.differential_players, P.DIFFERENTIAL_PLAYERS_SQL, ["snapshot_id", "id"]),
    ("top", P.top_players, P.TOP_PLAYERS_SQL, ["snapshot_id", "rank"]),
    ("top_position", P.top_players_per_position, P.TOP_PLAYERS_PER_POSITION_SQL, ["snapshot_id", "position", "rank"]),
    ("best_value", P.best_value_available, P.BEST_VALUE_AVAILABLE_SQL, ["snapshot_id", "rank"]),
    ("namesakes", P.namesakes_in_pool, P.NAMESAKES_SQL, ["snapshot_id", "first_name", "second_name"]),
    ("unresolved", P.unresolved_lookups, P.UNRESOLVED_LOOKUPS_SQL, ["snapshot_id", "id"]),
    ("counts", P.snapshot_player_counts, P.SNAPSHOT_PLAYER_COUNTS_SQL, ["snapshot_id"]),
    ("images", P.team_image_paths, P.TEAM_IMAGE_PATHS_SQL, ["snapshot_id", "team_id"]),
    ("long", P.position_percentiles_long, P.POSITION_PERCENTILES_LONG_SQL, ["snapshot_id", "id", "metric"]),
    ("club_ownership", P.club_ownership_points, P.CLUB_OWNERSHIP_POINTS_SQL, ["snapshot_id", "team_name"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, query, sql, key):
    d = data_dir / folder
    assert_same_rows(query(spark, str(d)), duckdb_frame(d, sql), key)


def test_players_table_published_and_rerun_changes_nothing(spark, data_dir, publish_root):
    d = str(data_dir / "sf0.001")
    rows = sorted(P.build_players_table(spark, d).collect())
    again = P.build_players_table(spark, d)
    assert rows == sorted(again.collect())
    expected = duckdb_frame(data_dir / "sf0.001", P.PLAYERS_TABLE_SQL)
    assert_same_rows(again, expected, ["snapshot_id", "id"])


def test_every_landed_row_is_valid_or_quarantined(spark, data_dir):
    d = str(data_dir / "odd")
    valid = P.read_snapshots(spark, d).select("snapshot_id", "id")
    bad = P.quarantine_invalid_players(spark, d).select("snapshot_id", "id")
    landed = spark.read.parquet(f"{d}/elements.parquet").select("snapshot_id", "id").distinct()
    assert valid.intersect(bad).count() == 0
    assert valid.union(bad).distinct().count() == landed.count()


@pytest.mark.parametrize("query", [P.eligible_players])
def test_players_move_between_tasks_once(spark, tmp_path, query):
    plan = query(spark, str(write_landed(spark, tmp_path / "landed")))._jdf.queryExecution().executedPlan().toString()
    # One exchange deals out the players, the other the clubs that they are joined to.
    assert plan.count("Exchange hashpartitioning") == 2
