"""Rare input that jobs must take: large ids, other quotas, seasons that are over, pools nobody can be picked from."""

from __future__ import annotations

import pytest
from landed import write_landed
from pyspark.sql import functions as F

from pitchside.functions.numeric import is_decimal_text
from pitchside.plans import fixtures, players, squads
from pitchside.sources.sinks import read_published

TABLES = ("snapshots", "elements", "teams", "element_types", "fixtures")


@pytest.fixture(scope="module")
def landed(spark, scratch):
    return write_landed(spark, scratch / "edge-landed", snapshot_ids=(1, 2))


def changed(spark, landed, name, **tables):
    """A copy of the landed folder with some tables replaced."""
    folder = landed.parent / name
    for table in TABLES:
        rows = spark.read.parquet(f"{landed}/{table}.parquet")
        tables.get(table, lambda df: df)(rows).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_ids_stay_exact_beyond_double_precision(spark, landed):
    large = changed(spark, landed, "large-ids", elements=lambda df: df.withColumn("id", F.col("id") + (1 << 60) + 1))
    known = {r.id for r in spark.read.parquet(f"{large}/elements.parquet").select("id").collect()}
    picked = {i for r in squads.best_lines(spark, large).collect() for i in r.player_ids or []}
    assert picked and picked <= known


def test_quota_comes_from_the_positions(spark, landed):
    six = changed(
        spark,
        landed,
        "quota-six",
        element_types=lambda df: df.withColumn("squad_select", F.when(F.col("id") == 2, 6).otherwise(F.col("squad_select")).cast("long")),
        elements=lambda df: df.withColumn("now_cost", F.when(F.col("id") < 100, 40).otherwise(F.col("now_cost")).cast("long"))
        .withColumn("total_points", F.greatest("total_points", F.lit(1).cast("long"))),
    )
    rows = squads.select_within_budget(spark, six).where("position = 'Defender'").collect()
    assert rows and {r.n_players for r in rows} == {6}


def test_nobody_available_publishes_no_squad(spark, landed, publish_root):
    out = changed(spark, landed, "all-out", elements=lambda df: df.withColumn("news", F.lit("Injured")))
    found = squads.publish_optimal_squads(spark, out)
    assert found.count() == 0 and dict(found.dtypes)["snapshot_id"] == "bigint"


def test_published_rows_follow_repaired_and_emptied_snapshots(spark, landed, publish_root):
    folder = changed(spark, landed, "first-delivery", elements=lambda df: df.withColumn(
        "form", F.when((F.col("snapshot_id") == 1) & (F.col("id") < 5), "n/a").otherwise(F.col("form"))))
    squads.publish_optimal_squads(spark, folder)
    assert read_published(spark, "players_quarantine", folder).filter(F.array_contains("bad_fields", "form")).count() >= 4
    before = {r.snapshot_id for r in read_published(spark, "squads", folder).select("snapshot_id").collect()}
    # The next delivery repairs the rows, but all players of snapshot 1 are injured.
    rows = spark.read.parquet(f"{landed}/elements.parquet")
    injured = rows.withColumn("news", F.when(F.col("snapshot_id") == 1, "Injured").otherwise(F.col("news")))
    injured.write.mode("overwrite").parquet(f"{folder}/elements.parquet")
    squads.publish_optimal_squads(spark, folder)
    quarantine = read_published(spark, "players_quarantine", folder)
    assert sorted(quarantine.collect()) == sorted(players.quarantine_invalid_players(spark, folder).collect())
    after = {r.snapshot_id for r in read_published(spark, "squads", folder).select("snapshot_id").collect()}
    assert before == {1, 2} and after == {2}


def test_finished_season_publishes_no_next_match(spark, landed, publish_root):
    over = changed(spark, landed, "season-over", fixtures=lambda df: df.withColumn("finished", F.lit(True)))
    assert fixtures.build_fixture_tables(spark, over).count() == 0


def test_number_text_must_end_with_its_digits(spark):
    rows = spark.createDataFrame([("4.5",), (" 4.5 ",), ("4.5\n",), ("4.5\t",), (None,), ("",)], "s string")
    assert [r[0] for r in rows.select(is_decimal_text(F.col("s"))).collect()] == [True, True, False, False, True, True]
