"""From solved lines to squads: score every budget split, and list a squad's players."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.splits import SPLIT_COLUMNS

SQUAD_COLUMNS = (
    "snapshot_id", "metric", "slot", "id", "first_name", "second_name", "name", "team_name", "position",
    "selected_by_percent", "actual_cost", "total_points", "metric_value",
)


def score_splits(lines: DataFrame, splits_long: DataFrame, pool_cols: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Per (pool, metric, squad budget, split): total value, cost and players of its four lines.

    An empty line adds nothing. The split table depends on parameters alone, never
    on the data, so it is broadcast.
    """
    keys = [*pool_cols, "metric", "squad_budget", *SPLIT_COLUMNS]
    slim = lines.select(*pool_cols, "metric", "position", "budget", "line_value", "line_cost", "n_players")
    return (
        slim.join(F.broadcast(splits_long), ["position", "budget"], "inner")
        .groupBy(*keys)
        .agg(
            (F.sum("line_cost") / F.lit(10)).alias("total_cost"),
            F.sum("line_value").alias("total_value"),
            F.sum("n_players").cast("int").alias("n_players"),
        )
    )


def squad_slots(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One row per picked player: ``slot`` numbers the squad from 0, line by line in candidate order."""
    pairs = F.arrays_zip(F.col("player_ids").alias("id"), F.col("player_values").alias("value"))
    return lines.select(*group_cols, "first_slot", F.posexplode(pairs).alias("_i", "_p")).select(
        *group_cols,
        (F.col("first_slot") + F.col("_i")).alias("slot"),
        F.col("_p.id").alias("id"),
        F.col("_p.value").alias("metric_value"),
    )


def with_player_columns(slots: DataFrame, players: DataFrame, pool_cols: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Attach the published player columns to squad rows by (pool, id).

    A pool's squads hold few players, so they travel as one row and meet the
    pool's players where these are; the players move no further.
    """
    keys = [*pool_cols, "id"]
    attrs = players.select(
        *keys, "first_name", "second_name", "name", "team_name", "position", "selected_by_percent", "actual_cost",
        "total_points",
    )
    picks = F.collect_list(F.struct(*[c for c in slots.columns if c not in keys])).alias("picks")
    by_id = F.map_from_entries(F.collect_list(F.struct("id", "picks"))).alias("_picked")
    picked = slots.groupBy(*keys).agg(picks).groupBy(*pool_cols).agg(by_id)
    return attrs.join(picked.hint("merge"), list(pool_cols)).select(*attrs.columns, F.inline(F.col("_picked")[F.col("id")]))
