"""A manager's weekly decisions: whom to swap, whom to field, and which metric to trust."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions import micro_units
from pitchside.operators.knapsack import COST_SCALE
from pitchside.operators.ranking import top_n_per_group
from pitchside.operators.splits import DEFAULT_BUDGET, LINE_POSITIONS
from pitchside.operators.transfers import CANDIDATE, HELD, SQUAD, transfer_planner
from pitchside.plans.manifest import snapshot_manifest, snapshot_pairs
from pitchside.plans.players import eligible, landed_players, players_frame
from pitchside.plans.squads import SQUAD_METRICS, optimal_squad, optimal_squads_by_metric
from pitchside.sources.landed import LandedTables

POOL = "snapshot_id"
LINEUP_SIZE = 11


# ---------------------------------------------------------------------------
# Transfers
# ---------------------------------------------------------------------------


def planned_transfers(pairs: DataFrame, held: DataFrame, players: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """The best transfers of every squad of ``pairs`` (league, snapshot and the one before).

    ``held`` has the squads picked at the earlier snapshots: ``snapshot_id``, ``id``,
    ``position`` and ``old_price``. ``players`` are those of the snapshots to plan
    for. A group reaches its task as its squad and, for each position and price,
    the two best players that could come in, whatever the size of the snapshot.
    """
    keys = ["league_code", POOL, "previous_snapshot_id"]
    available = F.coalesce(F.col("news") == "", F.lit(False)) & F.col("position").isin(*LINE_POSITIONS)
    now = players.select(
        POOL, "id", F.col("position").alias("now_position"), F.col("now_cost").cast("long").alias("now_cost"),
        F.col("total_points").alias("points"),
        (available & F.col("now_cost").isNotNull() & (F.col("total_points") > 0)).alias("can_come"),
    )
    squads = held.withColumnRenamed(POOL, "previous_snapshot_id").join(pairs, "previous_snapshot_id")
    in_squad = squads.join(now, [POOL, "id"], "left").select(
        *keys, F.lit(HELD).alias("kind"), "id", "position", F.coalesce("now_cost", "old_price").alias("price"),
        F.when(F.col("can_come"), F.col("points")).otherwise(0).alias("worth"), "old_price",
    )
    others = now.where("can_come").join(squads.select(POOL, "id"), [POOL, "id"], "left_anti")
    best = top_n_per_group(others, [POOL, "now_position", "now_cost"], [F.desc("points"), F.asc("id")], 2)
    could_come = best.join(pairs, POOL).select(
        *keys, F.lit(CANDIDATE).alias("kind"), "id", F.col("now_position").alias("position"),
        F.col("now_cost").alias("price"), F.col("points").alias("worth"), F.lit(0).cast("long").alias("old_price"),
    )
    zero = F.lit(0).cast("long")
    every = pairs.select(
        *keys, F.lit(SQUAD).alias("kind"), zero.alias("id"), F.lit("").alias("position"), zero.alias("price"),
        zero.alias("worth"), zero.alias("old_price"),
    )
    schema = (
        "league_code string, snapshot_id long, previous_snapshot_id long, n_transfers int, players_out array<long>, "
        "players_in array<long>, gain long, money_left long"
    )
    rows = every.unionByName(in_squad).unionByName(could_come)
    return rows.groupBy(*keys).applyInPandas(transfer_planner(keys, budget * COST_SCALE), schema)


def plan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, the best one or two transfers for whoever holds the squad picked at the league's previous one."""
    tables = LandedTables(spark, data_dir)
    pairs = snapshot_pairs(snapshot_manifest(tables.snapshots)).select("league_code", POOL, "previous_snapshot_id")
    held = optimal_squad(spark, data_dir).select(
        POOL, "id", "position", F.round(F.col("actual_cost") * COST_SCALE).cast("long").alias("old_price")
    )
    return planned_transfers(pairs, held, players_frame(tables, percentiles=False))


# ---------------------------------------------------------------------------
# Lineups
# ---------------------------------------------------------------------------


def formations(element_types: DataFrame, size: int = LINEUP_SIZE) -> list[dict[str, int]]:
    """Every allowed number of players per line; none if a position outside the lines must play."""
    # One row per position of the game.
    rows = element_types.select("singular_name", "squad_min_play", "squad_max_play").collect()
    limits = {r[0]: (r[1] or 0, size if r[2] is None else r[2]) for r in rows}
    if any(least > 0 for position, (least, _) in limits.items() if position not in LINE_POSITIONS):
        return []
    ranges = [range(limits[p][0], limits[p][1] + 1) if p in limits else range(1) for p in LINE_POSITIONS]
    return [dict(zip(LINE_POSITIONS, counts, strict=True)) for counts in product(*ranges) if sum(counts) == size]


def lineups(squads: DataFrame, allowed: list[dict[str, int]], size: int = LINEUP_SIZE) -> DataFrame:
    """The rows of ``squads`` with the ``role`` of each player in the squad's best lineup.

    Once it is fixed how many of each position play, the best of each position
    play. So each formation is scored by sums over the squad, and the lineup is
    known by the bits of its slots. Squads that fit no formation have no rows.
    """
    best_first = Window.partitionBy(POOL, "metric", "position").orderBy(
        F.desc(micro_units(F.col("metric_value"))), F.asc("actual_cost"), F.asc("slot")
    )
    ranked = squads.withColumn("_rank", F.row_number().over(best_first))
    bit = F.expr("shiftleft(1L, slot)")
    cost = F.round(F.col("actual_cost") * COST_SCALE).cast("long")
    scores = []
    for counts in allowed:
        plays = F.lit(False)
        for position, count in counts.items():
            plays = plays | ((F.col("position") == position) & (F.col("_rank") <= count))

        def total(x: Column, plays: Column = plays) -> Column:
            return F.sum(F.when(plays, x).otherwise(0))

        score = F.struct((-total(micro_units(F.col("metric_value")))).alias("value"), total(cost).alias("cost"), total(bit).alias("slots"))
        scores.append(F.when(F.count_if(plays) == size, score))
    if not scores:
        return squads.withColumn("role", F.lit("")).where(F.lit(False))
    squad = F.collect_list(F.struct(*squads.columns)).alias("squad")
    # Nulls, for formations that the squad can't fill, don't count.
    chosen = ranked.groupBy(F.col(POOL).alias("_pool"), F.col("metric").alias("_metric")).agg(squad, F.array_min(F.array(*scores)).alias("best"))
    playing = F.filter("squad", lambda p: F.expr("best.slots").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), p["slot"])) != 0)
    captain = F.array_min(F.transform(playing, lambda p: F.struct((-p["metric_value"]).alias("v"), p["slot"].alias("slot"))))["slot"]
    role = (
        F.when(F.col("slot") == F.col("_captain"), "captain")
        .when(F.col("_slots").bitwiseAND(bit) != 0, "starter")
        .otherwise("bench")
    )
    return (
        chosen.where(F.col("best").isNotNull())
        .select(captain.alias("_captain"), F.col("best.slots").alias("_slots"), F.inline("squad"))
        .select(*squads.columns, role.alias("role"))
    )


def starting_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each optimal squad, which eleven start, who is captain and who stays on the bench."""
    squads = optimal_squads_by_metric(spark, data_dir)
    found = lineups(squads, formations(LandedTables(spark, data_dir).element_types))
    return found.select(POOL, "metric", "slot", "id", "name", "position", "metric_value", "role")


# ---------------------------------------------------------------------------
# Which metric to trust
# ---------------------------------------------------------------------------


def backtest_squad_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and metric, the points that the metric's squads gained until the next snapshot, over the season."""
    tables = LandedTables(spark, data_dir)
    periods = snapshot_pairs(snapshot_manifest(tables.snapshots)).select(
        "league_code", F.col("previous_snapshot_id").alias(POOL), F.col(POOL).alias("next_snapshot_id")
    )
    later = landed_players(tables).select(
        F.col(POOL).alias("next_snapshot_id"), "id", F.col("total_points").alias("later_points")
    )
    picked = optimal_squads_by_metric(spark, data_dir).select(POOL, "metric", "id", "total_points")
    gains = picked.join(periods, POOL).join(later.hint("merge"), ["next_snapshot_id", "id"]).select(
        "league_code", POOL, "metric", (F.col("later_points") - F.col("total_points")).alias("gain")
    )
    # An empty squad gains 0, so every period has a row for each metric.
    nothing = periods.select("league_code", POOL, F.explode(F.array(*map(F.lit, SQUAD_METRICS))).alias("metric"), F.lit(0).cast("long").alias("gain"))
    by_period = gains.unionByName(nothing).groupBy("league_code", POOL, "metric").agg(F.sum("gain").alias("gain"))
    most = F.max("gain").over(Window.partitionBy("league_code", POOL))
    totals = (
        by_period.withColumn("won", F.col("gain") == most)
        .groupBy("league_code", "metric")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_periods"),
            F.sum("gain").alias("points_gained"),
            F.count_if("won").cast("int").alias("periods_won"),
        )
    )
    order = Window.partitionBy("league_code").orderBy(F.desc("points_gained"), F.asc("metric"))
    return totals.select(
        "league_code", "metric", "n_periods", "points_gained", (F.col("points_gained") / F.col("n_periods")).alias("mean_gain"),
        "periods_won", F.row_number().over(order).alias("rank"),
    )
