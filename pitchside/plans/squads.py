"""Optimal squads: the best group of players under a budget and position quotas, for any metric.

A squad has up to 2 goalkeepers, 5 defenders, 5 midfielders and 3 forwards.
The budget (100 money units by default) is first split over the four lines;
each line is then the best affordable group for its share, and the squad is
the split whose four lines are worth most. Every snapshot and every metric is
solved in the same Spark job (see :mod:`pitchside.operators.knapsack`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.history import snapshot_order
from pitchside.operators.knapsack import (
    COST_SCALE,
    DEFAULT_QUOTAS,
    group_markers,
    prune_candidates,
    selection_candidates,
    solve_lines,
    solve_splits,
    solve_squads,
)
from pitchside.operators.splits import (
    DEFAULT_BUDGET,
    DEFAULT_MINIMUMS,
    LINE_POSITIONS,
    SPLIT_COLUMNS,
    enumerate_splits,
    line_budgets,
    splits_long,
)
from pitchside.operators.squads import (
    SQUAD_COLUMNS,
    score_splits,
    squad_slots,
    with_player_columns,
)
from pitchside.plans.fixtures import open_fixtures, player_fixtures
from pitchside.plans.manifest import latest_snapshots, snapshot_manifest
from pitchside.plans.players import (
    SLIM_PLAYER_COLUMNS,
    differentials,
    eligible,
    landed_players,
    player_pools,
    players_frame,
    publish_players,
)
from pitchside.sources.landed import LandedTables
from pitchside.sources.sinks import publish_snapshots, published_path

POOL = "snapshot_id"
POOL_COLS = (POOL,)

#: Metrics the published squads are optimised for.
SQUAD_METRICS = ("points_per_game", "bonus", "total_points", "ict_index", "points_per_million", "form")
#: Metrics of the scheduled variant (no form).
SCHEDULED_METRICS = ("points_per_game", "bonus", "total_points", "ict_index", "points_per_million")

LINE_COLUMNS = (
    "snapshot_id", "metric", "position", "budget", "line_value", "line_cost", "n_players", "player_ids",
)
SPLIT_SCORE_COLUMNS = (
    "snapshot_id", "metric", *SPLIT_COLUMNS, "total_cost", "total_value", "n_players",
)


@dataclass
class SquadPlan:
    """One squad selection: who may be picked, the groups that get a result, and the allowed splits by squad budget."""

    candidates: DataFrame
    markers: DataFrame
    splits: dict[int, list[tuple[int, int, int, int]]]
    players: DataFrame

    def lines(self) -> DataFrame:
        budgets = line_budgets(s for parts in self.splits.values() for s in parts)
        return solve_lines(self.candidates, self.markers, budgets, POOL_COLS)

    def winners(self) -> DataFrame:
        """The four lines of each group's best split."""
        return solve_splits(self.candidates, self.markers, self.splits, POOL_COLS)

    def best_splits(self) -> DataFrame:
        """One row per group: its best split and the totals of that."""
        total_cost = (F.col("total_cost_tenths") / F.lit(10)).alias("total_cost")
        return self.winners().where(F.col("position_order") == 0).select(
            POOL, "metric", "squad_budget", *SPLIT_COLUMNS, total_cost, "total_value",
            F.col("squad_players").alias("n_players"),
        )

    def scores(self) -> DataFrame:
        return score_splits(self.lines(), splits_long(self.players.sparkSession, self.splits), POOL_COLS)

    def squads(self) -> DataFrame:
        slots = squad_slots(self.winners(), [POOL, "metric", "squad_budget"])
        return with_player_columns(slots, self.players, POOL_COLS)


def plan_squads(
    candidates_from: DataFrame,
    pools_from: DataFrame,
    metrics: Sequence[str],
    squad_budgets: Sequence[int] = (DEFAULT_BUDGET,),
    minimums: Sequence[int] = DEFAULT_MINIMUMS,
    ordered: bool = True,
    players: DataFrame | None = None,
) -> SquadPlan:
    """Plan best lines and squads for every pool and metric.

    ``candidates_from`` holds the players that may be picked; ``pools_from``
    the players whose pools must get a result even when nobody can be picked.
    """
    splits = {b: enumerate_splits(b, minimums, ordered) for b in squad_budgets}
    budgets = line_budgets(s for parts in splits.values() for s in parts)
    if not any(budgets.values()):
        raise ValueError("no budget split meets the minimums")
    cands = selection_candidates(candidates_from, metrics, {p: max(b) for p, b in budgets.items()}, POOL_COLS)
    pruned = prune_candidates(cands, POOL_COLS, max(DEFAULT_QUOTAS.values()))
    markers = group_markers(pools_from, metrics, POOL_COLS)
    return SquadPlan(pruned, markers, splits, players if players is not None else candidates_from)


def squad_rows(plan: SquadPlan) -> DataFrame:
    return plan.squads().select(*SQUAD_COLUMNS)


def _eligible_plan(spark: SparkSession, data_dir: str, metrics: Sequence[str], **kw) -> SquadPlan:
    return _eligible_plan_for(LandedTables(spark, data_dir), metrics, **kw)


def _eligible_plan_for(tables: LandedTables, metrics: Sequence[str], **kw) -> SquadPlan:
    players = players_frame(tables, percentiles=False)
    return plan_squads(eligible(players), player_pools(tables.elements), metrics, players=players, **kw)


# ---------------------------------------------------------------------------
# Lines and splits
# ---------------------------------------------------------------------------


def best_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, position and allowed line budget: the best affordable group by total points."""
    return _eligible_plan(spark, data_dir, ["total_points"]).lines().select(*LINE_COLUMNS)


def select_within_budget(spark: SparkSession, data_dir: str, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Per snapshot and position, the best group of at most the position's quota within the whole budget."""
    tables = LandedTables(spark, data_dir)
    players = players_frame(tables, percentiles=False)
    quotas = tables.element_types.select(F.col("singular_name").alias("position"), F.col("squad_select").alias("_quota"))
    cands_from = eligible(players).join(quotas, "position", "left")
    cands = selection_candidates(
        cands_from, ["total_points"], {p: budget for p in LINE_POSITIONS}, POOL_COLS, quotas=F.col("_quota")
    )
    largest = tables.element_types.agg(F.max("squad_select")).first()[0] or 0
    pruned = prune_candidates(cands, POOL_COLS, largest)
    lines = solve_lines(
        pruned, group_markers(players, ["total_points"], POOL_COLS), {p: [budget] for p in LINE_POSITIONS}, POOL_COLS
    )
    return lines.select(POOL, "position", "line_value", "line_cost", "n_players", "player_ids")


def split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every allowed budget split of each snapshot, scored by its four best lines."""
    return _eligible_plan(spark, data_dir, ["total_points"]).scores().select(*SPLIT_SCORE_COLUMNS)


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, the budget split whose four best lines give the most total points."""
    return _eligible_plan(spark, data_dir, ["total_points"]).best_splits().select(*SPLIT_SCORE_COLUMNS)


# ---------------------------------------------------------------------------
# Squads
# ---------------------------------------------------------------------------


def optimal_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, the best total-points squad of available players under budget 100."""
    return squad_rows(_eligible_plan(spark, data_dir, ["total_points"]))


def optimal_squads_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The optimal squad of every snapshot for each of six metrics, keyed by metric."""
    return squad_rows(_eligible_plan(spark, data_dir, SQUAD_METRICS))


def differential_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best total-points squad using only players owned by at most a fifth of managers."""
    tables = LandedTables(spark, data_dir)
    players = players_frame(tables, percentiles=False)
    pools = player_pools(tables.elements)
    return squad_rows(plan_squads(differentials(players), pools, ["total_points"], players=players))


def optimal_squad_all_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best total-points squad when every split meeting the minimums is allowed, in any order."""
    return squad_rows(_eligible_plan(spark, data_dir, ["total_points"], ordered=False))


def optimal_squad_global(spark: SparkSession, data_dir: str, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """The best total-points squad under one overall budget, with no budget fixed per line."""
    tables = LandedTables(spark, data_dir)
    players = players_frame(tables, percentiles=False)
    cands = selection_candidates(eligible(players), ["total_points"], {p: budget for p in LINE_POSITIONS}, POOL_COLS)
    pruned = prune_candidates(cands, POOL_COLS, max(DEFAULT_QUOTAS.values()))
    markers = group_markers(player_pools(tables.elements), ["total_points"], POOL_COLS)
    lines = solve_squads(pruned, markers, budget, LINE_POSITIONS, POOL_COLS)
    slots = squad_slots(lines, [POOL, "metric"])
    return with_player_columns(slots, players, POOL_COLS).select(*SQUAD_COLUMNS)


def squad_value_by_budget(spark: SparkSession, data_dir: str, budgets: Sequence[int] = range(93, 111)) -> DataFrame:
    """How the best total-points squad changes with the budget: winning split and value per budget."""
    budgets = list(budgets)
    plan = _eligible_plan(spark, data_dir, ["total_points"], squad_budgets=budgets)
    n_splits = F.create_map(*[x for b in budgets for x in (F.lit(b), F.lit(len(enumerate_splits(b))))])
    return plan.best_splits().select(
        POOL,
        F.col("squad_budget").alias("budget"),
        n_splits[F.col("squad_budget")].cast("int").alias("n_splits"),
        *SPLIT_COLUMNS,
        "total_value",
        "total_cost",
        "n_players",
    )


def squad_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per snapshot and metric: winning split, squad size, cost, metric total and total points."""
    plan = _eligible_plan(spark, data_dir, SQUAD_METRICS)
    keys = [POOL, "metric"]
    totals = [*SPLIT_COLUMNS, "squad_players", "total_cost_tenths", "total_value"]
    picks = plan.winners().select(*keys, *totals, F.explode_outer("player_ids").alias("id"))
    points = plan.players.select(POOL, "id", "total_points")
    # The totals are the same on all rows of a squad; one without players has a row without an id.
    summary = picks.join(points.hint("merge"), [POOL, "id"], "left").groupBy(*keys, *totals).agg(F.sum("total_points").alias("_points"))
    return summary.select(
        *keys, *SPLIT_COLUMNS,
        F.col("squad_players").alias("n_players"),
        (F.col("total_cost_tenths") / F.lit(10)).alias("total_cost"),
        "total_value",
        F.coalesce("_points", F.lit(0)).cast("long").alias("squad_total_points"),
    )


# ---------------------------------------------------------------------------
# Reports over squads
# ---------------------------------------------------------------------------


def attach_identity_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover squad players' ids by first and second name, as name-matched squads are assembled.

    A picked player who shares both names with another player of the snapshot
    yields one row per namesake; NULL names match NULL names.
    """
    players = players_frame(LandedTables(spark, data_dir), percentiles=False)
    squad = plan_squads(eligible(players), players, ["total_points"], players=players).squads()
    rows = squad.select(POOL, "slot", "first_name", "second_name")
    names = players.select(
        F.col(POOL).alias("_s"), F.col("first_name").alias("_f"), F.col("second_name").alias("_n"), "id"
    )
    cond = (
        (F.col(POOL) == F.col("_s"))
        & F.col("first_name").eqNullSafe(F.col("_f"))
        & F.col("second_name").eqNullSafe(F.col("_n"))
    )
    return rows.join(names, cond, "left").select(POOL, "slot", "first_name", "second_name", "id")


def squad_overlap_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players picked by several metrics' optimal squads in the same snapshot."""
    squads = optimal_squads_by_metric(spark, data_dir)
    return squads.groupBy(POOL, "id").agg(
        F.count(F.lit(1)).cast("int").alias("n_metrics"), F.sort_array(F.collect_list("metric")).alias("metrics")
    )


def team_squad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many players of each club the optimal total-points squad takes, per snapshot."""
    return optimal_squad(spark, data_dir).groupBy(POOL, "team_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_players")
    )


def squad_changes_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, the players entering and leaving the optimal squad from one snapshot to the next."""
    tables = LandedTables(spark, data_dir)
    manifest = snapshot_manifest(tables.snapshots).select(POOL, "league_code", "taken_at")
    ids = optimal_squad(spark, data_dir).groupBy(POOL).agg(F.collect_list("id").alias("_ids"))
    seq = manifest.join(ids, POOL, "left").withColumn(
        "_ids", F.coalesce(F.col("_ids"), F.array().cast("array<bigint>"))
    )
    w = Window.partitionBy("league_code").orderBy(*snapshot_order())
    seq = seq.withColumn("previous_snapshot_id", F.lag(POOL).over(w)).withColumn("_prev", F.lag("_ids").over(w))
    players_in = F.sort_array(F.array_except("_ids", "_prev"))
    players_out = F.sort_array(F.array_except("_prev", "_ids"))
    return (
        seq.where(F.col("previous_snapshot_id").isNotNull())
        .select("league_code", POOL, "previous_snapshot_id", players_in.alias("players_in"),
                players_out.alias("players_out"))
        .withColumn("n_changes", (F.size("players_in") + F.size("players_out")).cast("int"))
    )


def squad_price_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of the squad picked at the league's previous snapshot whose price has changed since.

    Each row also says what the whole squad cost then and costs now, and whether
    that is over the budget. Players without a price now count with their old one.
    """
    tables = LandedTables(spark, data_dir)
    w = Window.partitionBy("league_code").orderBy(*snapshot_order())
    pairs = (
        snapshot_manifest(tables.snapshots)
        .select("league_code", POOL, F.lag(POOL).over(w).alias("previous_snapshot_id"))
        .where(F.col("previous_snapshot_id").isNotNull())
    )
    held = optimal_squad(spark, data_dir).select(
        F.col(POOL).alias("previous_snapshot_id"), "slot", "id", "name",
        F.round(F.col("actual_cost") * 10).cast("long").alias("old_cost"),
    )
    prices = landed_players(tables).select(POOL, "id", F.col("now_cost").alias("new_cost"))
    squad = Window.partitionBy(POOL)
    new, old = F.col("new_cost"), F.col("old_cost")
    rows = held.join(pairs, "previous_snapshot_id").join(prices, [POOL, "id"], "left").withColumns(
        {"squad_old_cost": F.sum(old).over(squad), "squad_new_cost": F.sum(F.coalesce(new, old)).over(squad)}
    )
    return rows.where(new != old).select(
        "league_code", POOL, "previous_snapshot_id", "slot", "id", "name", "old_cost", "new_cost",
        (new - old).alias("change"), "squad_old_cost", "squad_new_cost",
        (F.col("squad_new_cost") > DEFAULT_BUDGET * COST_SCALE).alias("over_budget"),
    )


def current_squads_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six optimal squads of each league's newest snapshot.

    Only the newest snapshots are solved: the landed tables are restricted to
    them first (a filter that reaches the scan), since a snapshot's squads
    depend on that snapshot alone.
    """
    tables = LandedTables(spark, data_dir)
    latest = latest_snapshots(snapshot_manifest(tables.snapshots)).select("league_code", POOL)
    squads = squad_rows(_eligible_plan_for(tables.restricted_to(latest), SQUAD_METRICS))
    return squads.join(latest, POOL, "inner").select("league_code", *SQUAD_COLUMNS)


def squad_next_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upcoming matches of every player in each snapshot's optimal total-points squad."""
    tables = LandedTables(spark, data_dir)
    squad = optimal_squad(spark, data_dir)
    upcoming = player_fixtures(squad, open_fixtures(tables), carried=["slot"])
    return upcoming.select(
        POOL, "slot", "id", "fixture_rank", "fixture_home_away", "opponent", "kickoff_time",
        "fixture_difficulty_rating",
    )


# ---------------------------------------------------------------------------
# Publishing jobs
# ---------------------------------------------------------------------------


def publish_squads(spark: SparkSession, tables: LandedTables, metrics: Sequence[str] = SQUAD_METRICS,
                   name: str = "squads") -> DataFrame:
    """Publish players, then the squads of every metric from the published available players.

    All metrics are written by one job into one table, so nothing is replaced
    before everything is computed. A snapshot nobody can be picked from any more
    loses the squads it had.
    """
    published = publish_players(spark, tables)
    squads = squad_rows(plan_squads(eligible(published), published, metrics, players=published))
    return publish_snapshots(squads.select(*SQUAD_COLUMNS), tables.elements, published_path(spark, name, tables.data_dir))


def publish_optimal_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six-metric optimal squads of every snapshot; returns the published rows."""
    return publish_squads(spark, LandedTables(spark, data_dir))


def publish_scheduled_squads(spark: SparkSession, tables: LandedTables) -> DataFrame:
    """Publish a slim players table, then squads for five metrics picked from all its players, available or not."""
    players = players_frame(tables, percentiles=False).select(*SLIM_PLAYER_COLUMNS)
    slim = publish_snapshots(players, tables.elements, published_path(spark, "players_slim", tables.data_dir))
    squads = squad_rows(plan_squads(slim, slim, SCHEDULED_METRICS, players=slim))
    return publish_snapshots(squads, tables.elements, published_path(spark, "squads_scheduled", tables.data_dir))


def scheduled_squads_all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled variant over every landed snapshot; returns the published squads.

    ``refresh_scheduled_squads`` runs it for just the snapshots that have landed since.
    """
    return publish_scheduled_squads(spark, LandedTables(spark, data_dir))
