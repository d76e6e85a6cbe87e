"""Results by the pieces left on the board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.functions import columns as C

#: What each piece counts; kings count nothing.
PIECES = {"P": 1, "N": 3, "B": 3, "R": 5, "Q": 9}


def white_lead(fen: str | Column) -> Column:
    """White's pieces minus Black's in a position, by their values."""
    board = F.substring_index(fen, " ", 1)
    count = lambda piece: F.regexp_count(board, F.lit(piece))
    return sum((value * (count(piece) - count(piece.lower())) for piece, value in PIECES.items()), F.lit(0))


def results_by_final_material(games: DataFrame) -> DataFrame:
    """Outcomes per time class and material balance of the final position, seen from the player's side."""
    lead = white_lead("fen")
    balance = F.when(F.col("color") == "white", lead).otherwise(-lead).cast("int").alias("balance")
    return games.where("fen != ''").groupBy("time_class", balance).agg(
        *C.outcome_counts(),
        F.count_if(F.col("result_detail") == "timeout").alias("lost_on_time"),
        F.count_if(F.col("result_detail") == "resigned").alias("resigned"),
    )
