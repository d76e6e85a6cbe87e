"""Scalar column expressions used across the library.

Every helper returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation and never in a Python worker.  Time helpers
work on epoch seconds with integer arithmetic or ``TIMESTAMP_NTZ`` values, so
results never depend on the session time zone or on daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Own-side result codes that count as a draw; "win" is the only win and
# every other code, including null, empty and other letter cases, is a loss.
DRAW_CODES = (
    "agreed",
    "repetition",
    "stalemate",
    "insufficient",
    "50move",
    "timevsinsufficient",
    "draw",
)

# Short weekday names, Monday first (index 0).
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Opening code inside an opening page URL: capital A-E then Unicode digits.
ECO_PATTERN = r"(?U)/openings/([A-E]\d+)"
# Bracketed spans (headers, clock comments) and the white space after them.
PGN_BRACKETS = r"(?sU)\[.*?\]\s*"
# A move number: word boundary, digits, period.
MOVE_NUMBER = r"(?U)\b\d+\."

SECONDS_PER_DAY = 86400


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def result_class(code: str | Column) -> Column:
    """Map a raw own-side result code to ``win``, ``draw`` or ``loss``."""
    code = _c(code)
    return (
        F.when(code == "win", F.lit("win"))
        .when(code.isin(*DRAW_CODES), F.lit("draw"))
        .otherwise(F.lit("loss"))
    )


def eco_code(eco_url: str | Column) -> Column:
    """Opening code from an opening page URL; null when absent or unmatched."""
    return F.nullif(F.regexp_extract(_c(eco_url), ECO_PATTERN, 1), F.lit(""))


def move_count(pgn: str | Column) -> Column:
    """Count move numbers in a game text after dropping bracketed spans.

    ``1... e5`` counts again, as do numbers inside comments and variations.
    A null or empty text gives 0.
    """
    body = F.regexp_replace(_c(pgn), PGN_BRACKETS, "")
    return F.coalesce(F.regexp_count(body, F.lit(MOVE_NUMBER)), F.lit(0)).cast("int")


def game_id(url: str | Column) -> Column:
    """Last segment of a game URL after trailing slashes; ``''`` for null."""
    trimmed = F.regexp_replace(F.coalesce(_c(url), F.lit("")), r"/+\z", "")
    return F.substring_index(trimmed, "/", -1)


def side_present(side: str | Column) -> Column:
    """A player side is present unless null or all four of its fields are null."""
    s = _c(side)
    return s.isNotNull() & (
        s["username"].isNotNull()
        | s["rating"].isNotNull()
        | s["result"].isNotNull()
        | s["uuid"].isNotNull()
    )


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def rating_value(text: str | Column) -> Column:
    """Rating text to int, truncated toward zero; 0 when null or not a number."""
    # The cast alone would also read Java's number suffixes, as in 1500d.
    num = F.when(_c(text).rlike(NUMBER), _c(text).try_cast("double"))
    return F.coalesce(num.try_cast("int"), F.lit(0))


# Epoch seconds of 0001-01-01 and 9999-12-31T23:59:59: the range a timestamp holds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _in_range(seconds: Column) -> Column:
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_ntz(seconds: str | Column) -> Column:
    """Epoch seconds as a zone-free ``TIMESTAMP_NTZ`` wall clock in UTC.

    Values outside years 1-9999 give null instead of an overflow error.
    """
    s = _c(seconds)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(_in_range(s), F.timestamp_add("SECOND", s, epoch))


def utc_datetime_string(seconds: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS+00:00`` for epoch seconds, independent of session zone."""
    text = epoch_ntz(seconds).cast("string")
    return F.concat(F.regexp_replace(text, " ", "T"), F.lit("+00:00"))


def utc_hour(seconds: str | Column) -> Column:
    """Hour of day (0-23) in UTC, as tinyint."""
    return F.pmod(F.floor(_c(seconds) / 3600), F.lit(24)).cast("tinyint")


def utc_weekday(seconds: str | Column) -> Column:
    """Day of week in UTC, 0 = Monday, as tinyint (1970-01-01 was a Thursday)."""
    days = F.floor(_c(seconds) / SECONDS_PER_DAY)
    return F.pmod(days + 3, F.lit(7)).cast("tinyint")


def utc_date(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds."""
    s = _c(seconds)
    return F.when(_in_range(s), F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int")))


def utc_month(seconds: str | Column) -> Column:
    """UTC month of epoch seconds as ``YYYY-MM``."""
    return F.substring(utc_date(seconds).cast("string"), 1, 7)


def month_start_epoch(year: str | Column, month: str | Column) -> Column:
    """Epoch seconds of the first second of (year, month), UTC."""
    d = F.make_date(_c(year), _c(month), F.lit(1))
    valid = _c(month).between(1, 12)
    return F.when(valid, F.unix_date(d).cast("long") * SECONDS_PER_DAY)


def next_month_start_epoch(year: str | Column, month: str | Column) -> Column:
    """Epoch seconds of the first second of the month after (year, month), UTC."""
    d = F.add_months(F.make_date(_c(year), _c(month), F.lit(1)), 1)
    valid = _c(month).between(1, 12)
    return F.when(valid, F.unix_date(d).cast("long") * SECONDS_PER_DAY)


def win_rate(wins: str | Column, games: str | Column) -> Column:
    """Wins over games as a double; null for zero games (no ANSI error)."""
    return F.try_divide(_c(wins).cast("double"), _c(games))


def score(wins: str | Column, draws: str | Column, games: str | Column) -> Column:
    """(wins + half the draws) over games."""
    return F.try_divide(_c(wins) + F.lit(0.5) * _c(draws), _c(games))


def outcome_counts(result: str = "result") -> list[Column]:
    """``n_games, wins, losses, draws`` aggregates in one pass."""
    r = F.col(result)
    return [
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(r == "win").alias("wins"),
        F.count_if(r == "loss").alias("losses"),
        F.count_if(r == "draw").alias("draws"),
    ]
