"""Readers for raw JSON landings of the public archive API.

Landing layout, one JSON document per file::

    index/username=<name>/archives.json                   {"archives": [url, ...]}
    games/username=<name>/year=<yyyy>/month=<m>/games.json  {"games": [game, ...]}

A month or an index that was landed more than once has a folder for each landing,
``landed=<microseconds since 1970>``, around its file.

Both readers use declared schemas (the folder columns have types too, so a player named
``007`` stays a string) and turn the files into the same shapes as the landed
tables ``player_archives``, ``archive_fetches`` and ``archive_games``, so every
downstream operator works on either source.  A monthly file that does not
parse keeps its whole text in ``corrupt_record`` and lands no games, so the month
is reported as failed and retried rather than silently logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake import schemas
from gamelake.operators.months import MONTH_KEY
from gamelake.session import many_files, new_job_dir

#: Spark's name for the folder of a missing value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _decoded(text: Column) -> Column:
    """``text`` with its %XX codes replaced; a percent sign that begins none stays."""
    return F.url_decode(F.regexp_replace(F.replace(text, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25"))


def _folder_columns(file: Column, names: list[str]) -> list[Column]:
    """What the folders around a file say of it.

    Taken from the file's address, since the time that Spark needs to turn folders
    into partition columns grows with the square of their number.  The address
    encodes names that the folders themselves encode.
    """
    types = {"username": "string", "year": "int", "month": "int"}
    found = {name: _decoded(_decoded(F.nullif(F.regexp_extract(file, f"^.*/{name}=([^/]*)/", 1), F.lit("")))) for name in names}
    return [F.nullif(value, F.lit(_NO_VALUE)).cast(types[name]).alias(name) for name, value in found.items()]


def _landing_time(fetched_at) -> Column:
    """When a file was landed: as its folder says, or at ``fetched_at``, or when it was last changed."""
    own = F.timestamp_micros(F.regexp_extract("_file", "/landed=([0-9]+)/", 1).try_cast("long"))
    return F.coalesce(own, F.col("_mtime") if fetched_at is None else F.lit(fetched_at).cast("timestamp"))


def read_archive_indexes(spark: SparkSession, path: str, fetched_at=None) -> DataFrame:
    """Archive indexes under ``path`` as ``player_archives`` rows.

    ``index_id`` is a hash of the file name; ``fetched_at`` stands for the time
    of landings whose folder names none (default: the file's modification time).
    Files are parsed once, into a table in the shared folder.
    """
    staged = f"{new_job_dir(spark, 'landing')}/indexes"
    with many_files(spark):
        df = (
            spark.read.schema(schemas.ARCHIVE_INDEX_JSON)
            .option("recursiveFileLookup", True)
            .option("multiLine", True)
            .option("mode", "PERMISSIVE")
            .json(f"{path.rstrip('/')}/index")
            .select(
                *_folder_columns(F.col("_metadata.file_path"), ["username"]),
                "archives",
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_modification_time").alias("_mtime"),
            )
        )
        rows = df.select(
            F.xxhash64("_file").alias("index_id"),
            "username",
            _landing_time(fetched_at).alias("fetched_at"),
            "archives",
        )
        rows.write.parquet(staged)
    return spark.read.schema(rows.schema).parquet(staged)


def month_files(spark: SparkSession, path: str, months: DataFrame) -> list[str]:
    """Files under ``path`` of the given ``months`` (username, year, month), found without opening any.

    The list goes to the driver, which keeps one of all files it reads in any case.
    """
    with many_files(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{path.rstrip('/')}/games")
        files = files.select("path", *_folder_columns(F.col("_metadata.file_path"), MONTH_KEY))
        return [r["path"] for r in files.join(months, MONTH_KEY, "left_semi").collect()]


def read_monthly_archives(
    spark: SparkSession, path: str, fetched_at=None, months: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Monthly archives under ``path`` as ``(archive_fetches, archive_games)``.

    Each file is one landing.  Its status is taken before the games list is
    exploded, so a month with an empty list is still a successful landing.
    With ``months`` (username, year, month), only files of those months are opened.
    Files are parsed once, into a table in the shared folder that both results read.
    """
    root = f"{path.rstrip('/')}/games"
    files = [root] if months is None else month_files(spark, path, months)
    staged = f"{new_job_dir(spark, 'landing')}/parsed"
    with many_files(spark):
        parsed = (
            spark.read.schema(schemas.MONTHLY_ARCHIVE_JSON)
            .option("recursiveFileLookup", True)
            .option("multiLine", True)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .json(files or [root])
            # Without any file to read, the scan is dropped from the plan.
            .where(F.lit(bool(files)))
            .select(
                "*",
                *_folder_columns(F.col("_metadata.file_path"), MONTH_KEY),
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_size").alias("_size"),
                F.col("_metadata.file_modification_time").alias("_mtime"),
            )
            .withColumn("fetch_id", F.xxhash64("_file"))
        )
        parsed.write.parquet(staged)
    raw = spark.read.schema(parsed.schema).parquet(staged)
    fetches = raw.select(
        "fetch_id",
        "username",
        "year",
        "month",
        _landing_time(fetched_at).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("_size").alias("body_bytes"),
        F.col("_corrupt_record").alias("corrupt_record"),
    )
    game_fields = [f.name for f in schemas.RAW_GAME_JSON.fields]
    games = (
        raw.where(F.col("_corrupt_record").isNull())
        .select("fetch_id", "username", "year", "month", F.posexplode("games").alias("position", "g"))
        .select(
            "fetch_id",
            F.col("position").cast("int"),
            "username",
            "year",
            "month",
            *[F.col("g")[f].alias(f) for f in game_fields],
        )
        .select(*[f.name for f in schemas.ARCHIVE_GAMES.fields])
    )
    return fetches, games
