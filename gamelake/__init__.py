"""gamelake: chess game histories on Spark.

Landed monthly archives become one flat, typed games table seen from each
tracked player's side; incremental runs keep it and a fetch log current; and
reports answer questions about play (rating over time, results by hour and
weekday, openings, streaks, sessions, health correlations) as Spark jobs.
"""

from gamelake.gamedb import GameDB
from gamelake.plans.ingest import full_reload, ingest
from gamelake.sources.store import GameStore

__all__ = ["GameDB", "GameStore", "full_reload", "ingest"]
