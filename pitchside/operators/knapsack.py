"""Budgeted selection as Spark jobs: the best group of at most k players within a cost limit.

The plan for any number of pools, metrics and budgets is:

1. **Candidates.** Unpivot the metrics into rows ``(pool, metric, position,
   id, src_pos, cost, value)`` and keep finite, positive values whose cost fits
   the line's largest budget.
2. **Prune in the JVM.** Keep the best ``k`` rows per ``(pool, metric,
   position, cost)`` by value, then input order. This is exact: a dropped row
   has ``k`` better rows of equal cost, and one of them is always free to
   replace it. The partial group limit runs before the shuffle, so a pool of
   any size arrives with at most ``k * (limit + 1)`` rows per line.
3. **Solve once per pool.** ``applyInArrow`` grouped by pool fills one
   selection table per metric and line, reads every budget off it and weighs
   the budget splits. A call costs more than a small table, so all metrics of a
   pool share one.

Nothing is collected to the driver, and no Spark job is run per pool, metric or
budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pitchside.functions import micro_units
from pitchside.operators import solver
from pitchside.operators.ranking import top_n_per_group
from pitchside.operators.splits import LINE_POSITIONS, SPLIT_COLUMNS

#: Squad quota of each line, in squad order.
DEFAULT_QUOTAS = {"Goalkeeper": 2, "Defender": 5, "Midfielder": 5, "Forward": 3}
#: Prices are stored in tenths of a money unit.
COST_SCALE = 10
#: Largest cost limit (in stored units) of a group's table unless the caller allows more.
MAX_COST_LIMIT = 20_000


def _lookup(mapping: Mapping[str, object], key: Column) -> Column:
    pairs = [item for k, v in mapping.items() for item in (F.lit(k), F.lit(v))]
    return F.create_map(*pairs)[key]


def selection_candidates(
    players: DataFrame,
    metrics: Sequence[str],
    max_budget: Mapping[str, int],
    pool_cols: Sequence[str] = ("snapshot_id",),
    quotas: Mapping[str, int] | Column = DEFAULT_QUOTAS,
    cost_col: str = "now_cost",
    max_cost_limit: int = MAX_COST_LIMIT,
) -> DataFrame:
    """Candidate rows ``(pool, metric, position, position_order, quota, src_pos, id, cost, value, value_micro)``.

    ``max_budget`` maps each line to its largest budget in money units; other
    positions never reach a squad. ``quotas`` is a mapping or a column of the
    players (for quotas that come from the position table). A group's table grows
    with its budget, so one above ``max_cost_limit`` stored units is an error.
    """
    positions = [p for p in LINE_POSITIONS if p in max_budget]
    order = {p: i for i, p in enumerate(positions)}
    max_cost = {p: int(max_budget[p]) * COST_SCALE for p in positions}
    if max(max_cost.values()) > max_cost_limit:
        raise ValueError(f"a budget exceeds {max_cost_limit} stored units; raise max_cost_limit if tasks have the memory")
    quota = _lookup(quotas, F.col("position")) if isinstance(quotas, Mapping) else quotas
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    rows = players.select(
        *pool_cols,
        "position",
        _lookup(order, F.col("position")).cast("int").alias("position_order"),
        quota.cast("int").alias("quota"),
        "src_pos",
        "id",
        F.col(cost_col).cast("long").alias("cost"),
        _lookup(max_cost, F.col("position")).alias("_max_cost"),
        F.inline(values),
    )
    keep = (
        F.col("position_order").isNotNull()
        & F.col("cost").isNotNull()
        & (F.col("cost") >= 0)
        & (F.col("cost") <= F.col("_max_cost"))
        & (F.col("value") > 0.0)
        & (F.col("value") < float("inf"))
        & (F.col("quota") > 0)
    )
    return rows.where(keep).drop("_max_cost").withColumn("value_micro", micro_units(F.col("value")))


def prune_candidates(candidates: DataFrame, pool_cols: Sequence[str], max_quota: int) -> DataFrame:
    """Keep the best ``quota`` rows per (pool, metric, position, cost); exact for the selection."""
    ranked = top_n_per_group(
        candidates,
        [*pool_cols, "metric", "position", "cost"],
        [F.desc("value_micro"), F.asc("src_pos"), F.asc("id")],
        max_quota,
        "_cost_rank",
    )
    return ranked.where(F.col("_cost_rank") <= F.col("quota")).drop("_cost_rank")


def group_markers(pools: DataFrame, metrics: Sequence[str], pool_cols: Sequence[str]) -> DataFrame:
    """One row per (pool, metric) with a NULL position, so empty groups still get lines.

    Whole numbers are 0, not NULL: NumPy would turn a column with a NULL into
    floats, which cannot hold every 64-bit id.
    """
    marked = pools.select(*pool_cols).distinct().select(
        *pool_cols, F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric")
    )
    return marked.select(
        *pool_cols,
        "metric",
        F.lit(None).cast("string").alias("position"),
        F.lit(0).cast("int").alias("position_order"),
        F.lit(0).cast("int").alias("quota"),
        F.lit(0).cast("long").alias("src_pos"),
        F.lit(0).cast("long").alias("id"),
        F.lit(0).cast("long").alias("cost"),
        F.lit(None).cast("double").alias("value"),
        F.lit(0).cast("long").alias("value_micro"),
    )


def _key_fields(df: DataFrame, key_cols: Sequence[str]) -> list[StructField]:
    return [df.schema[c] for c in key_cols]


def line_schema(df: DataFrame, key_cols: Sequence[str]) -> StructType:
    return StructType(
        _key_fields(df, key_cols)
        + [
            StructField("position", StringType()),
            StructField("position_order", IntegerType()),
            StructField("budget", IntegerType()),
            StructField("line_value", DoubleType()),
            StructField("line_value_micro", LongType()),
            StructField("line_cost", LongType()),
            StructField("n_players", IntegerType()),
            StructField("player_ids", ArrayType(LongType())),
            StructField("player_values", ArrayType(DoubleType())),
        ]
    )


def solve_lines(
    candidates: DataFrame,
    markers: DataFrame,
    budgets: Mapping[str, Sequence[int]],
    pool_cols: Sequence[str] = ("snapshot_id",),
) -> DataFrame:
    """Best line per (pool, metric, position, budget) from pruned candidates.

    ``budgets`` maps each line to its budgets in money units.
    """
    key_cols = [*pool_cols, "metric"]
    positions = [p for p in LINE_POSITIONS if p in budgets]
    rows = candidates.unionByName(markers.select(*candidates.columns))
    schema = line_schema(rows, key_cols)
    limits = {p: list(budgets[p]) for p in positions}
    fn = solver.line_solver(list(pool_cols), positions, limits, COST_SCALE, to_arrow_schema(schema))
    return rows.groupBy(*pool_cols).applyInArrow(fn, schema)


def split_schema(df: DataFrame, key_cols: Sequence[str]) -> StructType:
    return StructType(
        _key_fields(df, key_cols)
        + [
            StructField("squad_budget", IntegerType()),
            StructField("position", StringType()),
            StructField("position_order", IntegerType()),
            StructField("first_slot", IntegerType()),
            StructField("player_ids", ArrayType(LongType())),
            StructField("player_values", ArrayType(DoubleType())),
            StructField("split", ArrayType(IntegerType())),
            StructField("total_value", DoubleType()),
            StructField("total_cost_tenths", LongType()),
            StructField("squad_players", IntegerType()),
        ]
    )


def solve_splits(
    candidates: DataFrame,
    markers: DataFrame,
    splits: Mapping[int, Sequence[tuple[int, int, int, int]]],
    pool_cols: Sequence[str] = ("snapshot_id",),
) -> DataFrame:
    """The lines of the best split per (pool, metric, squad budget), one row per line.

    ``splits`` maps each squad budget to its splits. All lines and splits of a
    (pool, metric) are weighed in the call that solves it, so only the lines of
    the winning splits leave it. The split preference is most value, then least
    cost, then smallest budgets in line order.
    """
    key_cols = [*pool_cols, "metric"]
    rows = candidates.unionByName(markers.select(*candidates.columns))
    schema = split_schema(rows, key_cols)
    possible = {b: s for b, s in splits.items() if s}
    fn = solver.split_solver(list(pool_cols), list(LINE_POSITIONS), COST_SCALE, possible, to_arrow_schema(schema))
    solved = rows.groupBy(*pool_cols).applyInArrow(fn, schema)
    return solved.withColumns({c: F.col("split")[i] for i, c in enumerate(SPLIT_COLUMNS)}).drop("split")


def squad_schema(df: DataFrame, key_cols: Sequence[str]) -> StructType:
    return StructType(
        _key_fields(df, key_cols)
        + [
            StructField("position", StringType()),
            StructField("position_order", IntegerType()),
            StructField("first_slot", IntegerType()),
            StructField("player_ids", ArrayType(LongType())),
            StructField("player_values", ArrayType(DoubleType())),
            StructField("line_cost", LongType()),
            StructField("line_value", DoubleType()),
        ]
    )


def solve_squads(
    candidates: DataFrame,
    markers: DataFrame,
    squad_budget: int,
    positions: Sequence[str] = LINE_POSITIONS,
    pool_cols: Sequence[str] = ("snapshot_id",),
) -> DataFrame:
    """The best selection of every (pool, metric) under one overall budget, one row per line."""
    key_cols = [*pool_cols, "metric"]
    rows = candidates.unionByName(markers.select(*candidates.columns))
    schema = squad_schema(rows, key_cols)
    fn = solver.squad_solver(list(pool_cols), list(positions), int(squad_budget) * COST_SCALE, to_arrow_schema(schema))
    return rows.groupBy(*pool_cols).applyInArrow(fn, schema)
