"""Who beat whom: chains of wins between players."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.operators.players import materialize


def wins(games: DataFrame) -> DataFrame:
    """Distinct pairs ``winner, loser``, in lower case, tracked players and opponents alike."""
    player, opponent = F.lower("username"), F.lower("opponent")
    won = games.where("opponent != '' AND result IN ('win', 'loss')").select(
        F.when(F.col("result") == "win", player).otherwise(opponent).alias("winner"),
        F.when(F.col("result") == "win", opponent).otherwise(player).alias("loser"),
    )
    return won.distinct()


def win_chains(games: DataFrame, target: str) -> DataFrame:
    """Every player from whom a chain of wins leads to ``target``, with its length and the first player beaten.

    The search goes outwards from the target.  Each pass joins the players found last with
    those who beat them, so a pair of players is looked at once.
    """
    target = target.lower()
    pairs = materialize(wins(games))
    named = games.where("opponent != ''").select(F.explode(F.array(F.lower("username"), F.lower("opponent"))).alias("player"))
    found = [named.where(F.col("player") == target).distinct().select("player", F.lit(0).alias("wins_away"), F.lit(None).cast("string").alias("next_player"))]
    found[0] = materialize(found[0])
    while not found[-1].isEmpty():
        last = found[-1].select(F.col("player").alias("loser"))
        beat = pairs.join(last, "loser").groupBy(F.col("winner").alias("player")).agg(F.min("loser").alias("next_player"))
        # Who beat one of the last players but is no farther from the target was found before.
        known = reduce(DataFrame.unionByName, found).select("player")
        beat = beat.join(known, "player", "left_anti").select("player", F.lit(len(found)).alias("wins_away"), "next_player")
        found.append(materialize(beat))
    return reduce(DataFrame.unionByName, found)
