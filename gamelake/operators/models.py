"""Statistical models fitted over whole game tables.

* :func:`strength_estimates` fits a Bradley-Terry paired-comparison model
  (the logistic model behind Elo ratings) to every game, with a small ridge
  penalty that makes the maximiser unique even for players who never lost.
  Strengths stay a table: each pass joins them with the totals per pairing.
* :func:`win_probability_model` fits an unpenalised logistic regression of
  winning on rating gap, colour and time class with MLlib, over games counted
  by those values.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gamelake.operators.merge import keep_first
from gamelake.session import new_job_dir

ELO_SCALE = 400.0 / math.log(10.0)


def paired_games(games: DataFrame) -> DataFrame:
    """One row per (game_id, username) with a named opponent: ``a, b, result``."""
    rows = games.where(
        (F.col("game_id") != "") & F.col("opponent").isNotNull() & (F.col("opponent") != "")
    )
    rows = keep_first(rows, ["game_id", "username"], [F.col("end_time").desc(), F.col("result").asc_nulls_last()])
    return rows.select(
        F.lower("username").alias("a"), F.lower("opponent").alias("b"), "result"
    )


def _score():
    return F.when(F.col("result") == "win", 1.0).when(F.col("result") == "draw", 0.5).otherwise(0.0)


def strength_estimates(
    games: DataFrame, penalty: float = 0.01, max_passes: int = 300, memory: int = 6, tolerance: float = 1e-5
) -> DataFrame:
    """Bradley-Terry strengths on the Elo scale, with ``n_games`` per player.

    Maximises  sum log P(result) - penalty * sum s^2  where
    P(a beats b) = 1 / (1 + exp(s_b - s_a)); a draw is half a win each way.

    Each pass finds every player's own Newton step against the others' present
    strengths and mixes it with the last ``memory`` steps (Anderson mixing), so
    that some tens of passes suffice.  Only the sums that weigh those steps reach
    the driver: a broadcast would send it all strengths in each pass.  The fit ends when no step exceeds ``tolerance`` Elo points;
    otherwise it raises RuntimeError after ``max_passes``.
    """
    spark = games.sparkSession
    folder = new_job_dir(spark, "strengths")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    seen = paired_games(games).where("a IS NOT NULL").groupBy("a", "b").agg(F.sum(_score()).alias("points"), F.count("*").alias("n"))
    mirrored = seen.select(F.col("b").alias("a"), F.col("a").alias("b"), (F.col("n") - F.col("points")).alias("points"), "n")
    pairs = stored(seen.unionByName(mirrored).groupBy("a", "b").agg(F.sum("points").alias("points"), F.sum("n").alias("n")), "pairs")
    none = F.array().cast("array<double>")
    players = pairs.groupBy(F.col("a").alias("player")).agg(F.sum("n").alias("n_games"))
    players = stored(players.select("player", "n_games", F.lit(0.0).alias("s"), none.alias("places"), none.alias("steps")), "start")

    for nth in range(max_passes):
        chance = 1 / (1 + F.exp(F.col("theirs") - F.col("mine")))
        pulls = (
            pairs.join(players.select(F.col("player").alias("b"), F.col("s").alias("theirs")).hint("shuffle_hash"), "b")
            .join(players.select(F.col("player").alias("a"), F.col("s").alias("mine")).hint("shuffle_hash"), "a")
            .groupBy("a")
            .agg(F.sum(F.col("points") - F.col("n") * chance).alias("slope"), F.sum(F.col("n") * chance * (1 - chance)).alias("bend"))
            .withColumnRenamed("a", "player")
        )
        bend = F.col("bend") + 2 * penalty
        step = (F.col("slope") - 2 * penalty * F.col("s")) / bend
        step = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step))
        moved = stored(
            players.join(pulls.hint("shuffle_hash"), "player").select(
                "player",
                "n_games",
                "s",
                step.alias("step"),
                bend.alias("bend"),
                F.slice(F.array_append("places", F.col("s")), -min(nth, memory) - 1, memory + 1).alias("places"),
                F.slice(F.array_append("steps", step), -min(nth, memory) - 1, memory + 1).alias("steps"),
            ),
            f"pass{nth}",
        )
        known = range(min(nth, memory))
        change = [F.col("steps")[i + 1] - F.col("steps")[i] for i in known]
        cells = list(combinations_with_replacement(known, 2))
        sums = moved.agg(
            F.max(F.abs("step")),
            *[F.sum(F.col("bend") * change[i] * F.col("step")) for i in known],
            *[F.sum(F.col("bend") * change[i] * change[j]) for i, j in cells],
        ).first()
        if sums[0] is None or sums[0] * ELO_SCALE <= tolerance:
            return moved.select("player", (F.col("s") * ELO_SCALE).alias("strength"), "n_games")
        place = F.col("s") + F.col("step") * (1.0 if nth else 0.5)
        if nth:
            gram = np.zeros((len(known), len(known)))
            for (i, j), value in zip(cells, sums[1 + len(known) :], strict=True):
                gram[i, j] = gram[j, i] = value
            gram += np.eye(len(known)) * (1e-12 * np.trace(gram))
            weights = np.linalg.lstsq(gram, np.array(sums[1 : 1 + len(known)]), rcond=None)[0]
            for i in known:
                place -= float(weights[i]) * (change[i] + F.col("places")[i + 1] - F.col("places")[i])
        players = moved.select("player", "n_games", place.alias("s"), "places", "steps")
    raise RuntimeError(f"strengths still move by {sums[0] * ELO_SCALE:.3g} Elo points after {max_passes} passes")


def win_probability_model(games: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Coefficients of P(win) = sigmoid(intercept + gap + colour + class terms).

    Games are counted by those values first, so the fit passes over some
    thousands of weighted rows at any scale.  Raises RuntimeError if it has not
    converged after ``max_iter`` steps.
    """
    spark = games.sparkSession
    rows = games.where((F.col("my_rating") != 0) & (F.col("opponent_rating") != 0))
    counted = (
        rows.groupBy(
            (F.col("opponent_rating") - F.col("my_rating")).alias("points"),
            F.col("color").eqNullSafe("white").alias("white"),
            "time_class",
            F.col("result").eqNullSafe("win").cast("double").alias("label"),
        )
        .agg(F.count("*").cast("double").alias("n"))
        .persist()
    )
    classes = sorted(r[0] for r in counted.select("time_class").distinct().collect() if r[0] is not None)
    dummies = classes[1:]
    data = counted.select(
        (F.col("points") / 100.0).alias("gap"),
        F.col("white").cast("double").alias("is_white"),
        *[F.col("time_class").eqNullSafe(c).cast("double").alias(f"class_{c}") for c in dummies],
        "label",
        "n",
    )
    features = ["gap", "is_white"] + [f"class_{c}" for c in dummies]
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="n",
        fitIntercept=True,
        standardization=False,
        regParam=0.0,
        maxIter=max_iter,
        tol=1e-12,
    ).fit(VectorAssembler(inputCols=features, outputCol="features").transform(data))
    counted.unpersist()
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the fit has not converged after {max_iter} steps")
    terms = [("intercept", float(model.intercept))] + [
        (name, float(w)) for name, w in zip(features, model.coefficients.toArray())
    ]
    schema = StructType([StructField("term", StringType()), StructField("weight", DoubleType())])
    return spark.createDataFrame(terms, schema)


def results_vs_strength(games: DataFrame, strengths: DataFrame | None = None, band_width: int = 100) -> DataFrame:
    """Results grouped by the estimated strength gap to the opponent.

    For every game of :func:`paired_games`, ``gap`` is the opponent's minus
    the player's strength (Elo scale) and ``band`` its lower
    ``band_width``-point edge.  ``expected_score`` is the mean model
    probability of winning, so comparing it with ``score`` shows how well
    the fitted strengths predict results.
    """
    if strengths is None:
        strengths = strength_estimates(games)
    pairs = paired_games(games)
    mine = strengths.select(F.col("player").alias("a"), F.col("strength").alias("sa")).hint("shuffle_hash")
    theirs = strengths.select(F.col("player").alias("b"), F.col("strength").alias("sb")).hint("shuffle_hash")
    gap = F.col("sb") - F.col("sa")
    rows = pairs.join(mine, "a", "inner").join(theirs, "b", "inner").select(
        (F.floor(gap / band_width) * band_width).cast("int").alias("band"),
        (F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), gap / 400.0))).alias("p"),
        "result",
    )
    return rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result") == "draw").alias("draws"),
        F.count_if(F.col("result") == "loss").alias("losses"),
        F.avg(_score()).alias("score"),
        F.avg("p").alias("expected_score"),
    )
