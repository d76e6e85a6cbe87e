"""The tree of move sequences that several games share.

The tree grows by a few plies at a time.  Every game adds its next lines, lines
of a single game are dropped, and only games whose line others share go on.
So the work follows the shared part of the games, not their length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.functions import columns as C
from gamelake.operators.players import materialize

#: Plies added in one pass over the games that are left.
STEP = 4
#: Words of a game text that are results, not moves.
RESULTS = ("1-0", "0-1", "1/2-1/2", "*")


def _outside_brackets(text: Column) -> Column:
    """The text with every round bracket and what it holds, nested ones too, as one space. One left open holds the rest."""
    parts = F.regexp_extract_all(text, F.lit(r"[()]|[^()]+"), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))

    def step(seen: Column, part: Column) -> Column:
        depth = F.when(part == "(", seen["depth"] + 1).when(part == ")", F.greatest(seen["depth"] - 1, F.lit(0))).otherwise(seen["depth"])
        kept = F.when(part.isin("(", ")"), F.concat(seen["text"], F.lit(" "))).when(seen["depth"] == 0, F.concat(seen["text"], part))
        return F.struct(depth.alias("depth"), kept.otherwise(seen["text"]).alias("text"))

    return F.when(F.contains(text, F.lit("(")), F.aggregate(parts, start, step)["text"]).otherwise(text)


def moves(pgn: str | Column) -> Column:
    """The moves of a game text as written, without headers, comments, variations, numbers and result."""
    text = F.regexp_replace(F.regexp_replace(pgn, r"\[[^\]]*\]", " "), r"\{[^}]*\}", " ")
    words = F.filter(F.split(_outside_brackets(text), r"\s+"), lambda w: ~w.isin(*RESULTS) & ~w.startswith("$"))
    return F.filter(F.transform(words, lambda w: F.regexp_replace(w, r"^[0-9]*\.+", "")), lambda w: w != "")


def opening_tree(games: DataFrame, min_games: int = 2) -> DataFrame:
    """Games and the players' score after each line that at least ``min_games`` games share, per colour.

    A line is a game's first moves, up to any ply.  Games count by id; those
    without an id are left out.
    """
    rows = games.where("game_id != ''").select(
        "color",
        "game_id",
        moves("pgn").alias("moves"),
        (F.col("result") == "win").cast("int").alias("win"),
        (F.col("result") == "draw").cast("int").alias("draw"),
    )
    rows = materialize(rows.groupBy("color", "game_id", "moves").agg(F.max("win").alias("win"), F.max("draw").alias("draw")))
    levels, upto = [], 0
    while True:
        first = lambda k: F.array_join(F.slice("moves", 1, k), " ")
        plies = F.explode(F.sequence(F.lit(upto + 1), F.least(F.size("moves"), F.lit(upto + STEP))))
        lines = rows.where(F.size("moves") > upto).withColumn("ply", plies).withColumn("line", first(F.col("ply")))
        once = lines.groupBy("color", "line", "ply", "game_id").agg(F.max("win").alias("win"), F.max("draw").alias("draw"))
        shared = once.groupBy("color", "line", "ply").agg(F.count("*").alias("n_games"), F.sum("win").alias("wins"), F.sum("draw").alias("draws"))
        levels.append(materialize(shared.where(F.col("n_games") >= min_games)))
        upto += STEP
        ends = levels[-1].where(F.col("ply") == upto).select("color", "line")
        if ends.isEmpty():
            break
        on = [rows["color"] == ends["color"], first(upto) == ends["line"]]
        rows = materialize(rows.where(F.size("moves") > upto).join(ends, on, "left_semi"))
    found = reduce(DataFrame.unionByName, levels)
    return found.select("color", "line", "ply", "n_games", "wins", "draws", C.score("wins", "draws", "n_games").alias("score"))
