"""Every version of a game that was ever landed, and when it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.operators import flatten as FL
from gamelake.operators.landings import landed_rows
from gamelake.operators.merge import keep_last

VALUES = ["end_time", "result", "my_rating", "opponent_rating", "my_accuracy", "opponent_accuracy"]


def game_versions(games: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per version of each player's game: its values from ``valid_from`` until ``valid_to``.

    A version begins with the first landing, and with each whose values differ from those
    of the landing before that has the game.  A game has as many rows here as landings.
    """
    landed = landed_rows(games.where("url IS NOT NULL"), fetches)
    rows = FL.flatten(landed, classes=None, carry=["fetch_id", "position", "landed_at"])
    rows = rows.select("username", "game_id", "fetch_id", "position", "landed_at", F.struct(*VALUES).alias("values"))
    rows = keep_last(rows, ["username", "game_id", "fetch_id"], ["position"])
    order = Window.partitionBy("username", "game_id").orderBy("landed_at", "fetch_id")
    changed = (F.row_number().over(order) == 1) | ~F.col("values").eqNullSafe(F.lag("values").over(order))
    rows = rows.withColumn("changed", changed).where("changed")
    return rows.select(
        "username",
        "game_id",
        F.row_number().over(order).alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(order).alias("valid_to"),
        "values.*",
    )
