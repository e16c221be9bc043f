"""Fixtures, manifest and history queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duckdb_frame

from pitchside.plans import fixtures as FX
from pitchside.plans import history as H
from pitchside.plans import manifest as M
from pitchside.sources.sinks import read_published

CASES = [
    ("read_fixture_lists", FX.read_fixture_lists, FX.READ_FIXTURE_LISTS_SQL, ["snapshot_id", "id"]),
    ("invalid_fixtures", FX.quarantine_invalid_fixtures, FX.INVALID_FIXTURES_SQL, ["snapshot_id", "id"]),
    ("missed_fetches", M.missed_scheduled_fetches, M.MISSED_FETCHES_SQL, ["league_code", "first_missed"]),
    ("fixtures_named", FX.fixtures_named, FX.FIXTURES_NAMED_SQL, ["snapshot_id", "match_id"]),
    ("fixture_sides", FX.fixture_sides, FX.FIXTURE_SIDES_SQL, ["snapshot_id", "match_id", "side"]),
    ("next_by_team", FX.next_fixtures_by_team, FX.NEXT_FIXTURES_BY_TEAM_SQL, ["snapshot_id", "team_id", "fixture_rank"]),
    ("nulls_first", FX.player_next_fixtures_nulls_first, FX.PLAYER_FIXTURES_NULLS_FIRST_SQL,
     ["snapshot_id", "id", "fixture_rank"]),
    ("earliest", FX.earliest_open_fixtures, FX.EARLIEST_OPEN_FIXTURES_SQL, ["snapshot_id", "position"]),
    ("results", FX.fixture_results, FX.FIXTURE_RESULTS_SQL, ["snapshot_id", "match_id"]),
    ("undated", FX.undated_fixtures, FX.UNDATED_FIXTURES_SQL, ["snapshot_id", "match_id"]),
    ("ticker", FX.fixture_difficulty_ticker, FX.FIXTURE_DIFFICULTY_TICKER_SQL, ["snapshot_id", "team_id"]),
    ("gameweeks", FX.gameweek_fixture_counts, FX.GAMEWEEK_FIXTURE_COUNTS_SQL, ["snapshot_id", "team_id", "gameweek"]),
    ("schedule", FX.player_schedule_difficulty, FX.PLAYER_SCHEDULE_DIFFICULTY_SQL, ["snapshot_id", "id"]),
    ("manifest", M.landed_snapshot_manifest, M.SNAPSHOT_MANIFEST_SQL, ["snapshot_id"]),
    ("latest", M.latest_snapshot_per_league, M.LATEST_SNAPSHOT_SQL, ["league_code"]),
    ("prices", H.price_changes, H.PRICE_CHANGES_SQL, ["snapshot_id", "id"]),
    ("ownership", H.ownership_movers, H.OWNERSHIP_MOVERS_SQL, ["snapshot_id", "rank"]),
    ("availability", H.availability_changes, H.AVAILABILITY_CHANGES_SQL, ["snapshot_id", "id"]),
    ("current_players", H.current_players_by_league, H.CURRENT_PLAYERS_SQL, ["league_code", "id"]),
    ("current_fixtures", H.fixture_upsert_latest, H.FIXTURE_UPSERT_SQL, ["league_code", "match_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, query, sql, key):
    d = data_dir / folder
    assert_same_rows(query(spark, str(d)), duckdb_frame(d, sql), key)


def test_player_fixtures_published(spark, data_dir, publish_root):
    d = data_dir / "sf0.001"
    got = FX.build_fixture_tables(spark, str(d))
    assert_same_rows(got, duckdb_frame(d, FX.PLAYER_FIXTURES_SQL), ["snapshot_id", "id", "fixture_rank"])
    named = read_published(spark, "fixtures", str(d)).select(*FX.FIXTURE_COLUMNS)
    assert_same_rows(named, duckdb_frame(d, FX.FIXTURES_NAMED_SQL), ["snapshot_id", "match_id"])


def test_kickoff_parse_does_not_depend_on_session_zone(spark, data_dir):
    d = str(data_dir / "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = FX.read_fixture_lists(spark, d).selectExpr("unix_seconds(kickoff_time) AS s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = FX.read_fixture_lists(spark, d).selectExpr("unix_seconds(kickoff_time) AS s").collect()
    assert sorted(r.s for r in instants if r.s is not None) == sorted(r.s for r in utc if r.s is not None)
