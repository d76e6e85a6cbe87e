"""Results by how little time the player had left, from the clock comments in game texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bracketed spans, and the signs that open or close comments and variations.
_MARKS = r"\[[^\]]*\]|[(){}]"
#: A clock comment with hours, minutes and seconds.
_CLOCK = r"^\[%clk (\d+):(\d\d):(\d\d(?:\.\d+)?)\]$"


def main_line_clocks(pgn: str | Column) -> Column:
    """Seconds on the clock after each move of the game itself, White's first.

    Clocks in variations (round brackets, nested ones too) are left out; round
    brackets inside a comment are plain text.
    """
    marks = F.regexp_extract_all(pgn, F.lit(_MARKS), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("comment"), F.array().cast("array<string>").alias("clocks"))

    def step(seen: Column, mark: Column) -> Column:
        depth, comment, clocks = (seen[name] for name in ("depth", "comment", "clocks"))
        moved = (
            F.when(~comment & (mark == "("), depth + 1)
            .when(~comment & (mark == ")"), F.greatest(depth - 1, F.lit(0)))
            .otherwise(depth)
        )
        taken = F.when((depth == 0) & mark.rlike(_CLOCK), F.concat(clocks, F.array(mark))).otherwise(clocks)
        inside = F.when(mark == "{", True).when(mark == "}", False).otherwise(comment)
        return F.struct(moved.alias("depth"), inside.alias("comment"), taken.alias("clocks"))

    def seconds(clock: Column) -> Column:
        part = [F.regexp_extract(clock, _CLOCK, i).cast("double") for i in (1, 2, 3)]
        return part[0] * 3600 + part[1] * 60 + part[2]

    return F.transform(F.aggregate(marks, start, step)["clocks"], seconds)


def time_pressure(games: DataFrame) -> DataFrame:
    """Outcomes per time class and band of ten seconds of the player's least time left.

    Games without a clock of the player's own are left out.
    """
    own = F.when(F.col("color") == "white", 0).otherwise(1)
    least = F.array_min(F.filter(main_line_clocks("pgn"), lambda _, i: i % 2 == own))
    rows = games.select("time_class", "result", "result_detail", least.alias("least")).where("least IS NOT NULL")
    wins = F.count_if(F.col("result") == "win")
    return rows.groupBy("time_class", (F.floor(F.col("least") / 10) * 10).cast("long").alias("band")).agg(
        F.count("*").alias("n_games"),
        wins.alias("wins"),
        (wins / F.count("*")).alias("win_rate"),
        F.count_if(F.col("result_detail") == "timeout").alias("lost_on_time"),
    )
