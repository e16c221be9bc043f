"""Approximate rankings and counts for pools too large to rank exactly.

Exact percentiles sort each (snapshot, position) group; a pool with a large
share of all rows then sorts in one task. These queries use mergeable sketches
instead (``percentile_approx`` and ``approx_count_distinct``), which combine
map-side, so no group ever gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans.manifest import snapshot_manifest
from pitchside.plans.players import players_frame
from pitchside.sources.landed import LandedTables

POOL = "snapshot_id"

#: Rank error of the quantile sketch is about 1 / SKETCH_ACCURACY of the group size.
SKETCH_ACCURACY = 10_000
#: Grid of quantile points per group used to place a value; the placement error is at most 1 / GRID.
GRID = 200
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.005


def quantile_grid(df: DataFrame, group_cols: list[str], value_col: str, grid: int = GRID) -> DataFrame:
    """Per group, the approximate quantiles at 1/grid, 2/grid, ..., 1 as an array."""
    points = [i / grid for i in range(1, grid + 1)]
    return df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(value_col).cast("double"), points, SKETCH_ACCURACY).alias("_grid"),
        F.count(F.col(value_col)).alias("_n"),
    )


def approx_percentiles(
    df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "approx_percentile", grid: int = GRID
) -> DataFrame:
    """Add an approximate averaged-ties percentile of ``value_col`` within ``group_cols``.

    With q_j the quantile at j/grid, the number of grid points below a value v
    estimates the share of smaller values and the number at or below v the
    share of smaller-or-equal values. Their mean estimates (L + E / 2) / n, and
    the exact group count n supplies the remaining 1 / (2n), so the result lies
    within 1/grid (plus the sketch error) of the exact averaged-ties
    percentile. NULL values and NULL group keys give NULL.
    """
    valid = F.col(value_col).isNotNull()
    for c in group_cols:
        valid = valid & F.col(c).isNotNull()
    rows = df.where(valid)
    grids = quantile_grid(rows, group_cols, value_col, grid)
    # Each distinct value of a group is placed once, then joined back on
    # (group, value): a large group spreads over its values, not one task.
    v = F.col(value_col).cast("double")
    below = F.size(F.filter("_grid", lambda q: q < v))
    at_or_below = F.size(F.filter("_grid", lambda q: q <= v))
    est = (below + at_or_below) / F.lit(2.0 * grid) + F.lit(0.5) / F.col("_n")
    placed = (
        rows.select(*group_cols, value_col).distinct()
        .join(grids, group_cols)
        .select(*group_cols, value_col, est.alias(out_col))
    )
    return df.join(placed, [*group_cols, value_col], "left")


def approx_position_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position total-points percentiles of every player, from a quantile sketch."""
    players = players_frame(LandedTables(spark, data_dir), percentiles=False).select(
        POOL, "id", "position", "total_points"
    )
    return approx_percentiles(players, [POOL, "position"], "total_points").select(
        POOL, "id", "position", "total_points", "approx_percentile"
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of total points per snapshot and position, as shortlist thresholds."""
    players = players_frame(LandedTables(spark, data_dir), percentiles=False).where(F.col("position").isNotNull())
    deciles = [round(i / 10, 1) for i in range(1, 10)]
    q = players.groupBy(POOL, "position").agg(
        F.percentile_approx("total_points", deciles, SKETCH_ACCURACY).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(d) for d in deciles]).alias("quantile"), F.col("_values").alias("value"))
    return q.select(POOL, "position", F.inline(pairs)).select(
        POOL, "position", F.col("quantile").cast("double"), F.col("value").cast("long")
    )


def approx_league_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, about how many distinct players appeared over the season, and its snapshot count."""
    tables = LandedTables(spark, data_dir)
    manifest = snapshot_manifest(tables.snapshots).select(POOL, "league_code")
    snapshots = manifest.groupBy("league_code").agg(F.count(F.lit(1)).alias("n_snapshots"))
    players = tables.elements.select(POOL, "id").join(manifest, POOL, "inner")
    distinct = players.groupBy("league_code").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).cast("long").alias("distinct_players")
    )
    return snapshots.join(distinct, "league_code", "left").select(
        "league_code", F.coalesce("distinct_players", F.lit(0)).cast("long").alias("distinct_players"), "n_snapshots"
    )
