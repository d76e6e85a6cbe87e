"""Ready-to-run jobs: each reads the landed tables under ``base`` and returns
its result as a lazy DataFrame.

``base`` is a folder with one ``<table>.parquet`` per landed table.  Jobs
that write (ingest, reload, round trips, quarantine) put their tables in a
fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and return a DataFrame read back from what they
wrote.  Parameters default to the values a nightly run uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake import schemas
from gamelake.operators import activity, clocks, factors, network, openings, positions, trends, versions
from gamelake.operators import flatten as FL
from gamelake.operators import landings as L
from gamelake.operators import months as M
from gamelake.operators import players as P
from gamelake.operators import quality as Q
from gamelake.operators import reports as R
from gamelake.operators import wellness as W
from gamelake.operators.merge import keep_last
from gamelake.plans import ingest as I
from gamelake.plans import monthly
from gamelake.gamedb import GameDB
from gamelake.session import new_job_dir
from gamelake.sources import tables as T
from gamelake.sources.store import GameStore, Table

AS_OF = dt.datetime(2025, 2, 25, tzinfo=dt.timezone.utc)


# ---- raw archive rows --------------------------------------------------------
def valid_games(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw rows with both players and an end time (the rows that can be flattened)."""
    return FL.valid_game_keys(T.archive_games(spark, base))


def player_perspective(spark: SparkSession, base: str) -> DataFrame:
    """Which colour the tracked player had in each raw game, with the opponent and own result code."""
    return FL.player_perspective(T.archive_games(spark, base))


def flatten_games(spark: SparkSession, base: str) -> DataFrame:
    """All twenty columns for every valid raw row of every class, with its key."""
    flat = FL.flatten(T.archive_games(spark, base), classes=None, carry=["fetch_id", "position"])
    return FL.distinct_rows(flat)


def time_class_filter(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw rows per kept time class (rapid and blitz by default)."""
    return FL.time_class_counts(T.archive_games(spark, base))


def result_classes(spark: SparkSession, base: str) -> DataFrame:
    """How each own result code maps to win, draw or loss, with its number of games."""
    return FL.result_classes(T.archive_games(spark, base))


def eco_codes(spark: SparkSession, base: str) -> DataFrame:
    """Opening code of every raw row, read from its opening page URL."""
    return FL.eco_codes(T.archive_games(spark, base))


def move_counts(spark: SparkSession, base: str) -> DataFrame:
    """Move-number count of every raw row's game text."""
    return FL.move_counts(T.archive_games(spark, base))


def game_ids(spark: SparkSession, base: str) -> DataFrame:
    """Game id of every raw row, the last segment of its URL."""
    return FL.game_ids(T.archive_games(spark, base))


def time_parts(spark: SparkSession, base: str) -> DataFrame:
    """UTC end timestamp text, hour and Monday-based weekday of every raw row."""
    return FL.time_parts(T.archive_games(spark, base))


def rating_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Own and opposing rating and accuracy of every raw row, with defaults for unknown values."""
    return FL.rating_defaults(T.archive_games(spark, base))


# ---- landings and months -------------------------------------------------------
def archive_months(spark: SparkSession, base: str) -> DataFrame:
    """Every player-month listed by every archive index landing."""
    return M.archive_months(T.player_archives(spark, base))


def pending_months(spark: SparkSession, base: str) -> DataFrame:
    """Player-months the next ingest must read: listed, not logged, plus the current month."""
    return M.pending_months(T.player_archives(spark, base), T.fetch_log(spark, base), AS_OF)


def pending_months_closed(spark: SparkSession, base: str) -> DataFrame:
    """Pending months when a log row only counts if written after its month ended."""
    return M.pending_months_closed(T.player_archives(spark, base), T.fetch_log(spark, base), AS_OF)


def fetched_months(spark: SparkSession, base: str, username: str | None = None) -> DataFrame:
    """Months logged for one player (exact name; default the first name in the log)."""
    log = T.fetch_log(spark, base)
    if username is None:
        first = log.agg(F.min("username")).first()[0]
        username = first if first is not None else ""
    return M.fetched_months(log, username)


def failed_months(spark: SparkSession, base: str) -> DataFrame:
    """Failed player-months; their attempts are written to a quarantine folder."""
    fetches = T.archive_fetches(spark, base)
    out = new_job_dir(spark, "failed_months")
    L.failed_attempts(fetches).write.parquet(f"{out}/quarantine")
    return L.failed_months(fetches)


def month_archive_scan(spark: SparkSession, base: str) -> DataFrame:
    """Per landed player-month: successful and failed landings, games and distinct URLs."""
    return L.month_archive_scan(T.archive_fetches(spark, base), T.archive_games(spark, base))


def late_landings(spark: SparkSession, base: str) -> DataFrame:
    """Raw games that landed late: missed by an earlier landing, or ending outside their month."""
    return L.late_landings(T.archive_fetches(spark, base), T.archive_games(spark, base))


def shared_games(spark: SparkSession, base: str) -> DataFrame:
    """Game ids landed under two or more tracked players."""
    return L.shared_games(T.archive_games(spark, base))


def upsert_fetch_log(spark: SparkSession, base: str) -> DataFrame:
    """Merge this run's loaded months into the log, written as a new version."""
    store = GameStore(spark, new_job_dir(spark, "upsert_fetch_log"))
    store.save_fetch_log(T.fetch_log(spark, base))
    loaded = L.successful_landings(T.archive_fetches(spark, base), AS_OF)
    store.save_fetch_log(M.upsert_fetch_log(store.load_fetch_log(), loaded, I.epoch_seconds(AS_OF)))
    return store.load_fetch_log()


# ---- ingest --------------------------------------------------------------------
def _seeded_store(spark: SparkSession, base: str, name: str) -> GameStore:
    store = GameStore(spark, new_job_dir(spark, name))
    I.seed_games(store, T.stored_games(spark, base))
    store.save_fetch_log(T.fetch_log(spark, base))
    return store


def _run_ingest(spark: SparkSession, base: str, store: GameStore, **kw) -> I.IngestRun:
    return I.ingest(
        store,
        T.player_archives(spark, base),
        T.archive_fetches(spark, base),
        T.archive_games(spark, base),
        AS_OF,
        **kw,
    )


def incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One incremental ingest run into a store seeded from the stored games and log."""
    store = _seeded_store(spark, base, "incremental_ingest")
    run = _run_ingest(spark, base, store)
    return I.merge_sources(store, run.incoming)


def player_ingest(spark: SparkSession, base: str, username: str = "queenside_castler") -> DataFrame:
    """One ingest run for one player; the pending months of all others are left for later."""
    store = _seeded_store(spark, base, "player_ingest")
    run = _run_ingest(spark, base, store, username=username)
    return I.merge_sources(store, run.incoming)


def ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """Per pending player-month: loaded or failed, and how many games it brings."""
    pending = M.pending_months(T.player_archives(spark, base), T.fetch_log(spark, base), AS_OF)
    rows = I.valid_class_rows(T.archive_games(spark, base))
    return I.month_report(pending, T.archive_fetches(spark, base), rows, AS_OF)


def ingest_replay(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingest twice; report after which run each final row last changed."""
    store = _seeded_store(spark, base, "ingest_replay")
    _run_ingest(spark, base, store)
    after_first = store.load_games()
    _run_ingest(spark, base, store)
    after_second = store.load_games()
    first = after_first.select("game_id", F.struct(*schemas.GAME_COLUMNS).alias("r1"))
    second = after_second.select("game_id", F.struct(*schemas.GAME_COLUMNS).alias("r2"))
    return second.join(first, "game_id", "left").select(
        "game_id",
        F.when(F.col("r2").eqNullSafe(F.col("r1")), F.lit(1)).otherwise(F.lit(2)).alias("last_changed_run"),
    )


def full_reload(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the games table and log from every successful landing."""
    store = GameStore(spark, new_job_dir(spark, "full_reload"))
    return I.full_reload(store, T.archive_fetches(spark, base), T.archive_games(spark, base))


def upsert_games(spark: SparkSession, base: str) -> DataFrame:
    """Merge every valid landed game into the stored games; report replacements."""
    store = _seeded_store(spark, base, "upsert_games")
    stored_ids = store.load_games().select("game_id").distinct().withColumn("_old", F.lit(True))
    incoming = L.valid_landed_games(T.archive_games(spark, base), T.archive_fetches(spark, base))
    incoming = incoming.select(*schemas.GAME_COLUMNS, "position", "landed_at")
    staged = f"{store.root}/_incoming/all"
    incoming.write.parquet(staged)
    incoming = spark.read.parquet(staged)
    I.upsert_rows(store.games, incoming)
    merged = I.merge_sources(store, incoming)
    return merged.join(stored_ids, "game_id", "left").select(
        "game_id",
        "username",
        "end_time",
        ((F.col("source") == "new") & F.coalesce(F.col("_old"), F.lit(False))).alias("replaced"),
    )


# ---- store ---------------------------------------------------------------------
def games_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the stored games as a table (keeping every row) and read it back."""
    table = Table(spark, f"{new_job_dir(spark, 'games_roundtrip')}/games", schemas.GAMES, partitioned=True)
    table.overwrite(T.stored_games(spark, base))
    return table.read()


def fetch_log_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the fetch log as a table and read it back."""
    store = GameStore(spark, new_job_dir(spark, "fetch_log_roundtrip"))
    store.save_fetch_log(T.fetch_log(spark, base))
    return store.load_fetch_log()


def store_reload(spark: SparkSession, base: str) -> DataFrame:
    """Open a handle, write through the store, reload: the handle sees the write."""
    store = GameStore(spark, new_job_dir(spark, "store_reload"))
    db = GameDB(store)
    store.save_games(T.stored_games(spark, base))
    db.reload()
    return db.summary()


# ---- reports on stored games ---------------------------------------------------
def _games(spark: SparkSession, base: str) -> DataFrame:
    return T.stored_games(spark, base)


def games_filtered(spark: SparkSession, base: str) -> DataFrame:
    """Rapid games won with white by one player, without game texts."""
    return R.search_games(
        _games(spark, base), username="queenside_castler", time_class="rapid", color="white", result="win"
    )


def games_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Games whose end timestamp text lies in February 2024."""
    return R.games_date_range(_games(spark, base), "2024-02-01", "2024-02-29")


def games_with_pgn(spark: SparkSession, base: str) -> DataFrame:
    """Blitz games with their full game text."""
    return R.games_with_pgn(_games(spark, base), "blitz")


def rating_history(spark: SparkSession, base: str) -> DataFrame:
    """Rapid rating series in time order."""
    return R.rating_history(_games(spark, base), "rapid")


def performance_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Games, outcomes and win rate per UTC hour."""
    return R.performance_by_hour(_games(spark, base))


def performance_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Games, outcomes and win rate per weekday, Monday first."""
    return R.performance_by_day(_games(spark, base))


def performance_by_hour_and_class(spark: SparkSession, base: str) -> DataFrame:
    """Games, outcomes and win rate per time class and UTC hour."""
    return R.performance_by_hour_and_class(_games(spark, base))


def activity_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Games and win rate per weekday and UTC hour."""
    return R.activity_heatmap(_games(spark, base))


def opening_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per opening played at least five times: games, wins, accuracy, length, win rate."""
    return R.opening_stats(_games(spark, base), min_games=5)


def most_played_openings(spark: SparkSession, base: str) -> DataFrame:
    """The ten most played openings with at least five games."""
    return R.most_played_openings(_games(spark, base))


def best_openings(spark: SparkSession, base: str) -> DataFrame:
    """The five openings with the highest win rate among those played ten times."""
    return R.best_openings(_games(spark, base))


def worst_openings(spark: SparkSession, base: str) -> DataFrame:
    """The five openings with the lowest win rate among those played ten times."""
    return R.worst_openings(_games(spark, base))


def earliest_games(spark: SparkSession, base: str) -> DataFrame:
    """The first five games by end time."""
    return R.earliest_games(_games(spark, base), 5)


def first_last_game(spark: SparkSession, base: str) -> DataFrame:
    """End timestamps of the earliest and latest game."""
    return R.first_last_game(_games(spark, base))


def summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row overview of all games."""
    return R.summary(_games(spark, base))


def games_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Games per time class, largest first."""
    return R.games_by_type(_games(spark, base))


def tracked_players(spark: SparkSession, base: str) -> DataFrame:
    """Distinct tracked players."""
    return R.tracked_players(_games(spark, base))


# ---- per-player analytics ------------------------------------------------------
def win_rate_by_color(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes, win rate and score per player, time class and colour."""
    return P.win_rate_by_color(_games(spark, base))


def results_by_detail(spark: SparkSession, base: str) -> DataFrame:
    """How games end: each raw result code's count and share per time class."""
    return P.results_by_detail(_games(spark, base))


def performance_by_rating_gap(spark: SparkSession, base: str) -> DataFrame:
    """Win, draw and loss rates per 100-point band of rating difference."""
    return P.performance_by_rating_gap(_games(spark, base))


def rating_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Rating change from each player's previous game of the same class."""
    return P.rating_deltas(_games(spark, base))


def monthly_rating_close(spark: SparkSession, base: str) -> DataFrame:
    """Each player's closing, highest and lowest rating per class and month."""
    return P.monthly_rating_close(_games(spark, base))


def longest_win_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Each player's longest and current run of wins."""
    return P.longest_win_streaks(_games(spark, base))


def win_rate_after_result(spark: SparkSession, base: str) -> DataFrame:
    """Win rate by the result of the player's previous game."""
    return P.win_rate_after_result(_games(spark, base))


def player_summary(spark: SparkSession, base: str) -> DataFrame:
    """The overview computed per player."""
    return P.player_summary(_games(spark, base))


def frequent_opponents(spark: SparkSession, base: str) -> DataFrame:
    """Each player's three most frequent opponents and the record against them."""
    return P.frequent_opponents(_games(spark, base))


def head_to_head(spark: SparkSession, base: str) -> DataFrame:
    """Each player's record against every opponent."""
    return P.head_to_head(_games(spark, base))


def opening_repertoire(spark: SparkSession, base: str) -> DataFrame:
    """Each player's most played opening with white and with black."""
    return P.opening_repertoire(_games(spark, base))


def peak_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each player's peak rating per class, when first reached, and the latest rating."""
    return P.peak_ratings(_games(spark, base))


def monthly_game_counts(spark: SparkSession, base: str) -> DataFrame:
    """Games and outcomes per player and UTC month."""
    return P.monthly_game_counts(_games(spark, base))


def approx_distinct_opponents(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct opponents per player."""
    return P.approx_distinct_opponents(_games(spark, base))


def rating_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th rating percentiles per class."""
    return P.rating_percentiles(_games(spark, base))


def accuracy_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Mean own and opposing accuracy per player and month."""
    return P.accuracy_by_month(_games(spark, base))


def game_length_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, lower median and longest game length per class and result."""
    return P.game_length_stats(_games(spark, base))


def play_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each player's playing sessions, split at pauses over 30 minutes."""
    return P.play_sessions(_games(spark, base))


# ---- quality -------------------------------------------------------------------
def validate_stored_games(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts; rows breaking a rule are written to a quarantine table."""
    games = _games(spark, base)
    out = new_job_dir(spark, "validate_stored_games")
    Q.quarantine_rows(games).write.parquet(f"{out}/quarantine")
    return Q.rule_counts(spark.read.parquet(f"{out}/quarantine"))


def store_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stored games against the latest landed copies: missing, only stored, same or changed."""
    return Q.store_reconciliation(_games(spark, base), T.archive_games(spark, base), T.archive_fetches(spark, base))


# ---- health and time zones -----------------------------------------------------
def clean_wellness(spark: SparkSession, base: str) -> DataFrame:
    """Clean daily records; out-of-range values are written to quarantine."""
    reports = T.daily_wellness(spark, base)
    out = new_job_dir(spark, "clean_wellness")
    W.wellness_quarantine(reports).write.parquet(f"{out}/quarantine")
    return W.clean_wellness(reports)


def daily_results(spark: SparkSession, base: str) -> DataFrame:
    """Games and outcomes per player and UTC day."""
    return W.daily_results(_games(spark, base))


def performance_by_sleep(spark: SparkSession, base: str) -> DataFrame:
    """Win rate by hours slept, joining games with health reports."""
    return W.performance_by_sleep(_games(spark, base), T.daily_wellness(spark, base))


def sleep_win_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Per player, correlation of sleep with that day's score."""
    return W.sleep_win_correlation(_games(spark, base), T.daily_wellness(spark, base))


def performance_by_local_hour(spark: SparkSession, base: str) -> DataFrame:
    """Win rate by hour of day in each player's own time zone."""
    return W.performance_by_local_hour(_games(spark, base), T.player_profiles(spark, base))


# ---- models --------------------------------------------------------------------
def strength_estimates(spark: SparkSession, base: str) -> DataFrame:
    """Playing strength of every player from all results (Bradley-Terry)."""
    from gamelake.operators import models

    return models.strength_estimates(_games(spark, base))


def win_probability_model(spark: SparkSession, base: str) -> DataFrame:
    """Logistic model of winning from rating gap, colour and class."""
    from gamelake.operators import models

    return models.win_probability_model(_games(spark, base))


# ---- streaming -----------------------------------------------------------------
def streaming_hourly_performance(spark: SparkSession, base: str) -> DataFrame:
    """Running outcome counts per UTC hour over the stored games read as a stream."""
    from gamelake.streaming import pipelines as S

    out = new_job_dir(spark, "streaming_hourly_performance")
    source = f"{base.rstrip('/')}/stored_games.parquet"
    q = S.start_hourly_performance(spark, source, f"{out}/out", f"{out}/checkpoint", files_per_batch=None)
    q.awaitTermination()
    return S.read_hourly_performance(spark, f"{out}/out")


def streaming_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct games per UTC day and class from landed rows read as a stream."""
    from gamelake.streaming import pipelines as S

    out = new_job_dir(spark, "streaming_daily_counts")
    source = f"{base.rstrip('/')}/archive_games.parquet"
    q = S.start_daily_counts(spark, source, f"{out}/out", f"{out}/checkpoint", files_per_batch=None)
    q.awaitTermination()
    return S.read_daily_counts(spark, f"{out}/out")


def streaming_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Keep a games table current from landed rows read as a stream."""
    from gamelake.streaming import pipelines as S

    out = new_job_dir(spark, "streaming_ingest")
    q = S.start_ingest(
        spark,
        f"{base.rstrip('/')}/archive_games.parquet",
        lambda: T.archive_fetches(spark, base),
        f"{out}/games",
        f"{out}/checkpoint",
        files_per_batch=None,
    )
    q.awaitTermination()
    return S.read_stream_games(spark, f"{out}/games").select("game_id", "username", "end_time")


# ---- further analytics -----------------------------------------------------------
def incremental_ingest_closed(spark: SparkSession, base: str) -> DataFrame:
    """Incremental ingest where a month logged while still open is read again."""
    store = _seeded_store(spark, base, "incremental_ingest_closed")
    run = _run_ingest(spark, base, store, closed_rule=True)
    return I.merge_sources(store, run.incoming)


def time_control_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Games and win rate per parsed time control."""
    return P.time_control_breakdown(_games(spark, base))


def rating_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Spread of rating changes per player, class and month."""
    return P.rating_volatility(_games(spark, base))


def opening_by_rating_band(spark: SparkSession, base: str) -> DataFrame:
    """Opening results per band of the player's own rating."""
    return P.opening_by_rating_band(_games(spark, base))


def rating_change_by_sleep(spark: SparkSession, base: str) -> DataFrame:
    """Daily rating change by hours slept."""
    return W.rating_change_by_sleep(_games(spark, base), T.daily_wellness(spark, base))


def results_vs_strength(spark: SparkSession, base: str) -> DataFrame:
    """Results and model-expected score by estimated strength gap."""
    from gamelake.operators import models

    return models.results_vs_strength(_games(spark, base))


def time_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes by the least time the player had left on the clock."""
    return clocks.time_pressure(_games(spark, base))


def opening_tree(spark: SparkSession, base: str) -> DataFrame:
    """Lines that two or more games share, with the players' score after each."""
    return openings.opening_tree(_games(spark, base))


def performance_factors(spark: SparkSession, base: str) -> DataFrame:
    """Weights of sleep, heart rate, steps, time of day and rating gap; the joined rows are written as a table."""
    path = f"{new_job_dir(spark, 'performance_factors')}/games"
    factors.factor_rows(_games(spark, base), T.daily_wellness(spark, base)).write.parquet(path)
    return factors.performance_factors(spark.read.parquet(path))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a table and read it back."""
    path = f"{new_job_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def games_with_health(spark: SparkSession, base: str) -> DataFrame:
    """Every game with the newest health report its player had sent by then, written as a table."""
    return _stored(W.games_with_health(_games(spark, base), T.daily_wellness(spark, base)), "games_with_health")


def busiest_moments(spark: SparkSession, base: str) -> DataFrame:
    """Per date, when most players were playing at once."""
    return activity.busiest_moments(P.play_sessions(_games(spark, base)))


def rating_turning_points(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of steady rating per player and class."""
    return trends.rating_turning_points(_games(spark, base))


def win_chains(spark: SparkSession, base: str, target: str = "queenside_castler") -> DataFrame:
    """The shortest chain of wins from every player to one."""
    return network.win_chains(_games(spark, base), target)


def game_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every landed version of each game with the time it held, written as a table."""
    return _stored(versions.game_versions(T.archive_games(spark, base), T.archive_fetches(spark, base)), "game_versions")


def results_by_final_material(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes by who was ahead in the final position."""
    return positions.results_by_final_material(_games(spark, base))


def refresh_monthly_report(spark: SparkSession, base: str) -> DataFrame:
    """The monthly report after an ingest, with only the changed months counted again."""
    store = GameStore(spark, new_job_dir(spark, "refresh_monthly_report"))
    store.save_games(keep_last(_games(spark, base), ["game_id"], ["end_time", "username", "result"]))
    store.save_fetch_log(T.fetch_log(spark, base))
    before = store.load_games()
    report = _stored(monthly.monthly_report(before), "report")
    run = _run_ingest(spark, base, store)
    if run.incoming is None:
        return report.withColumn("refreshed", F.lit(False))
    after = store.load_games()
    return _stored(monthly.refresh_report(report, after, monthly.changed_months(before, run.incoming, after)), "report")
