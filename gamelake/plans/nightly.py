"""Command-line ingest run, for ``spark-submit``.

    spark-submit gamelake/plans/nightly.py --json /landing --store /store
    python -m gamelake.plans.nightly --tables /landed --store /store --closed-rule

Reads either raw JSON landings (``--json``) or landed Parquet tables
(``--tables``: ``player_archives``, ``archive_fetches``, ``archive_games``),
brings the store up to date and prints one line per month status with its
count of months and games.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gamelake.operators.flatten import ALL_CLASSES, DEFAULT_CLASSES
from gamelake.plans.ingest import ingest, ingest_files
from gamelake.sources import tables as T
from gamelake.sources.store import GameStore


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Bring a gamelake store up to date with landed archives")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--json", help="folder of raw JSON landings (index/ and games/)")
    src.add_argument("--tables", help="folder of landed Parquet tables")
    p.add_argument("--store", required=True, help="store folder (games table and fetch log)")
    p.add_argument("--classes", nargs="+", default=list(DEFAULT_CLASSES), choices=list(ALL_CLASSES))
    p.add_argument("--as-of", help="UTC time of the landings, ISO format (default: now)")
    p.add_argument("--player", help="take only this player's months, spelled as in the archives (default: all players)")
    p.add_argument("--closed-rule", action="store_true", help="re-read months logged while still open")
    p.add_argument("--per-player-key", action="store_true", help="key games by (username, game_id)")
    return p.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> list[dict]:
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    store = GameStore(spark, args.store)
    options = {
        "classes": args.classes,
        "key": ("username", "game_id") if args.per_player_key else ("game_id",),
        "closed_rule": args.closed_rule,
        "username": args.player,
    }
    if args.json:
        # Without --as-of each landing is timed by its file's modification time.
        result = ingest_files(store, args.json, as_of, landed_at=as_of if args.as_of else None, **options)
    else:
        tables = (read(spark, args.tables) for read in (T.player_archives, T.archive_fetches, T.archive_games))
        result = ingest(store, *tables, as_of, **options)
    summary = result.report.groupBy("status").agg(
        F.count(F.lit(1)).alias("months"), F.sum("n_games").alias("games")
    )
    return [r.asDict() for r in summary.orderBy("status").collect()]


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("gamelake-ingest").getOrCreate()
    for line in run(spark, args):
        print(json.dumps(line))


if __name__ == "__main__":
    main()
