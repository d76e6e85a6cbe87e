"""A query handle over the store: the six everyday questions with their defaults.

The handle is lazy: it holds a DataFrame over the table's current version,
not a copy in memory.  After a write, call :meth:`GameDB.reload` to see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gamelake.operators import reports as R
from gamelake.sources.store import GameStore, months_between


class GameDB:
    """Read-only handle on the games table of a :class:`GameStore`."""

    def __init__(self, store: GameStore):
        self.store = store
        self.reload()

    def reload(self) -> "GameDB":
        """Point the handle at the table's latest committed version."""
        table = self.store.games
        self._parts = table.parts()
        self._df = table.read_parts(self._parts)
        return self

    @property
    def df(self) -> DataFrame:
        return self._df

    def games(self, *, username=None, time_class=None, color=None, result=None,
              start_date=None, end_date=None, include_pgn=False) -> DataFrame:
        df = self._df
        if start_date is not None or end_date is not None:
            # Only months that can hold a match are read (partition pruning).
            upper = None if end_date is None else f"{end_date}Z"
            keep = months_between(self._parts, start_date, upper)
            df = self.store.games.read_parts({m: self._parts[m] for m in keep})
        return R.search_games(
            df,
            username=username,
            time_class=time_class,
            color=color,
            result=result,
            start_date=start_date,
            end_date=end_date,
            include_pgn=include_pgn,
        )

    def rating_history(self, time_class="rapid") -> DataFrame:
        return R.rating_history(self._df, time_class)

    def performance_by_hour(self, time_class=None) -> DataFrame:
        return R.performance_by_hour(self._df, time_class)

    def performance_by_day(self, time_class=None) -> DataFrame:
        return R.performance_by_day(self._df, time_class)

    def opening_stats(self, min_games: int = 5, time_class=None) -> DataFrame:
        return R.opening_stats(self._df, min_games, time_class)

    def summary(self) -> DataFrame:
        return R.summary(self._df)

    def summary_dict(self) -> dict:
        return R.summary_dict(self._df)
