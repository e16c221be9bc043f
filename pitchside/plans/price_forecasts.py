"""Chances that a player's price will rise or fall, learned from past snapshots."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans.forecasts import asked_and_past, keep_model, kept_model
from pitchside.plans.manifest import snapshot_manifest
from pitchside.plans.players import players_frame
from pitchside.sources.landed import LandedTables

POOL = "snapshot_id"
MODELS = "price_models"
#: Places of the outcomes in the model's chances.
OUTCOMES = ("same", "rise", "fall")
#: Rises and falls since the season's start, what they come to if they go on until the target, and who the player is.
PRICE_FEATURES = ("weeks", "risen", "fallen", "coming_rise", "coming_fall", "price", "ownership", "average")


def price_features(players: DataFrame) -> DataFrame:
    """Adds the features to player rows that have the columns of ``horizon_pairs``; none is null or infinite."""
    weeks = (F.unix_micros("target_taken_at") - F.unix_micros("origin_taken_at")) / F.lit(7 * 86_400_000_000)
    pace = weeks / F.greatest("gameweek", F.lit(1))

    def known(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    risen, fallen = (F.greatest(sign * known("cost_change_start"), F.lit(0.0)) for sign in (1, -1))
    measures = (weeks, risen, fallen, risen * pace, fallen * pace, known("now_cost"), known("selected_by_percent"), known("points_per_game"))
    return players.withColumns(dict(zip(PRICE_FEATURES, measures)))


def train_price_model(known: DataFrame) -> PipelineModel:
    """A logistic model of ``outcome_place``, the outcome's place in ``OUTCOMES``; the order of rows doesn't matter to it."""
    assembler = VectorAssembler(inputCols=list(PRICE_FEATURES), outputCol="features")
    regression = LogisticRegression(labelCol="outcome_place", family="multinomial", regParam=0.001, maxIter=100)
    return PipelineModel([assembler, regression.fit(assembler.transform(known))])


def price_chances(model: PipelineModel | None, players: DataFrame) -> DataFrame:
    """``players`` with ``rise_chance`` and ``fall_chance``; without a model all outcomes are equally likely."""
    rows = price_features(players)
    if model is None:
        return rows.withColumns({f"{o}_chance": F.lit(1.0) / len(OUTCOMES) for o in OUTCOMES[1:]})
    chances = vector_to_array("probability")
    # An outcome that the model never met has no place in its chances.
    return model.transform(rows).withColumns(
        {f"{o}_chance": F.coalesce(F.get(chances, F.lit(i)), F.lit(0.0)) for i, o in enumerate(OUTCOMES) if i > 0}
    )


def forecast_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of a rise and a fall over each league's last four weeks, beside what happened; the learned model is kept.

    As with points, the model learns only from pairs of snapshots that were both
    taken by the league's origin.
    """
    tables = LandedTables(spark, data_dir)
    asked, past = asked_and_past(snapshot_manifest(tables.snapshots))
    players = players_frame(tables, percentiles=False).where(F.col("now_cost").isNotNull())
    later = players.select(F.col(POOL).alias("target_snapshot_id"), "id", F.col("now_cost").alias("new_cost"))
    move = F.when(F.col("new_cost") > F.col("now_cost"), 1).when(F.col("new_cost") < F.col("now_cost"), 2).otherwise(0)

    def with_outcome(chosen: DataFrame) -> DataFrame:
        rows = players.withColumnRenamed(POOL, "origin_snapshot_id").join(chosen, "origin_snapshot_id")
        return rows.join(later, ["target_snapshot_id", "id"]).withColumn("outcome_place", move)

    model = None
    # Read once for each step of the fit.
    known = price_features(with_outcome(past)).select("outcome_place", *PRICE_FEATURES).persist()
    if not known.isEmpty():
        model = train_price_model(known)
        keep_model(model, spark, data_dir, MODELS)
    known.unpersist()
    outcome = F.element_at(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("outcome_place") + 1)
    return price_chances(model, with_outcome(asked)).select(
        "league_code", "id", "origin_snapshot_id", "target_snapshot_id", F.col("now_cost").alias("old_cost"), "new_cost",
        outcome.alias("outcome"), "rise_chance", "fall_chance",
    )


def kept_price_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The newest price model learned from ``data_dir``, to be used with :func:`price_chances` on newer snapshots."""
    return kept_model(spark, data_dir, MODELS)
