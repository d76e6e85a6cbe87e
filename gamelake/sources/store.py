"""The game store: the games table and the fetch log as Parquet tables.

Each table is a folder of immutable Parquet write folders plus a small
manifest that names which of them make up the current content::

    <table>/_manifests/0000000003.json   {"parts": {"2024-01": "w-ab12/end_month=2024-01", ...}}
    <table>/w-ab12/end_month=2024-01/part-*.parquet

A write never touches files that are being read: it writes a new folder and
then commits by adding the next manifest, a single small file.  Readers see
either the old or the new content.  The games table is partitioned by the
month of its ``end_datetime`` text (a hidden column; for every row the library
builds this is the UTC month of ``end_time``), so an upsert rewrites only the
months that gain or lose rows, a month whose rows all moved away simply
leaves the manifest, and a date search reads only the months its text bounds
allow.  Rows without a usable time lie in a partition of their own.
Replaced folders are kept for rollback; nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamelake import schemas
from gamelake.session import FileSystem

PARTITION_COL = "end_month"
UNPARTITIONED = ""
#: Partition of the rows that have no ``end_datetime``.
UNDATED = "undated"


def partition_month():
    """The games table's partition value: the month text of ``end_datetime``.

    It equals the UTC month of ``end_time`` for every row the library builds,
    and, being a prefix of the stored text, lets a text range on
    ``end_datetime`` prune months exactly (see :func:`months_between`).
    """
    return F.coalesce(F.nullif(F.substring(F.col("end_datetime"), 1, 7), F.lit("")), F.lit(UNDATED))


def months_between(months, start: str | None, end_inclusive: str | None) -> list[str]:
    """Months whose rows can satisfy ``start <= end_datetime <= end_inclusive``.

    For text, ``a <= b`` implies ``a[:7] <= b[:7]``, so a month outside
    ``[start[:7], end_inclusive[:7]]`` holds no matching row.
    """
    out = []
    for m in months:
        if start is not None and m < start[:7]:
            continue
        if end_inclusive is not None and m > end_inclusive[:7]:
            continue
        out.append(m)
    return out


class Table:
    """A manifest-committed Parquet table at ``path`` with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partitioned: bool):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partitioned = partitioned
        self.fs = FileSystem(spark, self.path)

    # ---- manifest -------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.path}/_manifests"

    def version(self) -> int:
        names = [n for n in self.fs.list_names(self._manifest_dir()) if n.endswith(".json")]
        return int(names[-1][:-5]) if names else 0

    def _manifest(self, version: int) -> dict:
        if not version:
            return {"parts": {}}
        text = self.fs.read_text(f"{self._manifest_dir()}/{version:010d}.json")
        return json.loads(text)

    def parts(self) -> dict[str, str]:
        """Current partition value -> folder, relative to the table path."""
        return self.parts_at(self.version())

    def parts_at(self, version: int) -> dict[str, str]:
        """Partition folders of a committed version."""
        return self._manifest(version)["parts"]

    def rollback(self, version: int) -> int:
        """Make an earlier version current again (as a new version)."""
        old = self._manifest(version)
        return self._commit(old["parts"], self.version())

    def _commit(self, parts: dict[str, str], base_version: int) -> int:
        new_version = base_version + 1
        tmp = f"{self._manifest_dir()}/.pending-{uuid.uuid4().hex}"
        self.fs.mkdirs(self._manifest_dir())
        body = {"version": new_version, "parts": parts}
        self.fs.write_text(tmp, json.dumps(body, sort_keys=True))
        target = f"{self._manifest_dir()}/{new_version:010d}.json"
        if self.fs.exists(target) or not self.fs.rename(tmp, target):
            raise RuntimeError(f"concurrent write to {self.path}: version {new_version} exists")
        return new_version

    # ---- reads ------------------------------------------------------------
    def exists(self) -> bool:
        return self.version() > 0

    def read(self, months: list[str] | None = None, schema: StructType | None = None, version: int | None = None) -> DataFrame:
        """Current content; a table never written reads as empty, typed rows.

        ``months`` limits a partitioned table to those UTC months before any
        file is opened (partition pruning at the manifest).  ``schema`` may
        add columns that a write kept beside the table's own (see
        :meth:`overwrite`); rows written without them read them as null.
        ``version`` reads that version instead of the current one.
        """
        parts = self.parts_at(self.version() if version is None else version)
        if months is not None:
            wanted = set(months)
            parts = {k: v for k, v in parts.items() if k in wanted}
        return self.read_parts(parts, schema)

    def read_parts(self, parts: dict[str, str], schema: StructType | None = None) -> DataFrame:
        """Read the given partitions of a version (a snapshot of :meth:`parts`)."""
        schema = schema or self.schema
        if not parts:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/{rel}" for rel in sorted(parts.values())]
        return self.spark.read.schema(schema).parquet(*paths)

    # ---- writes -----------------------------------------------------------
    def _write_folder(self, df: DataFrame, keep: tuple[str, ...] = ()) -> dict[str, str]:
        """Write ``df`` to a new folder; map each partition value written to
        its folder, relative to the table path."""
        folder = f"w-{uuid.uuid4().hex[:16]}"
        target = f"{self.path}/{folder}"
        cols = [f.name for f in self.schema.fields] + list(keep)
        if not self.partitioned:
            df.select(*cols).write.mode("errorifexists").parquet(target)
            return {UNPARTITIONED: folder}
        out = df.select(*cols, partition_month().alias(PARTITION_COL))
        # Rebalance by month: adaptive execution sizes the write tasks,
        # splitting a busy month over several tasks and packing quiet
        # months together, so each month gets a few well-sized files
        # instead of one small file per upstream task.
        out = out.hint("rebalance", PARTITION_COL).sortWithinPartitions(PARTITION_COL)
        out.write.partitionBy(PARTITION_COL).mode("errorifexists").parquet(target)
        prefix = f"{PARTITION_COL}="
        return {
            unquote(name[len(prefix):]): f"{folder}/{name}"
            for name in self.fs.list_names(target)
            if name.startswith(prefix)
        }

    def overwrite(self, df: DataFrame, keep: tuple[str, ...] = (), base: int | None = None) -> None:
        """Replace the whole content with ``df`` (write new folder, then commit).

        ``keep`` names extra columns of ``df`` to store beside the table's own,
        for a report of the same run; normal reads do not see them.  ``base`` is
        the version that ``df`` was made from: if another write came in between,
        this one fails instead of undoing it.
        """
        base = self.version() if base is None else base
        self._commit(self._write_folder(df, tuple(keep)), base)

    def replace_partitions(self, df: DataFrame, touched: list[str], base: int | None = None) -> None:
        """Replace the months in ``touched`` by the rows of ``df``.

        ``df`` must hold the full new content of exactly those months.  A
        touched month with no rows in ``df`` leaves the table.  ``base`` is as
        in :meth:`overwrite`.
        """
        base = self.version() if base is None else base
        parts = {k: v for k, v in self.parts_at(base).items() if k not in touched}
        self._commit(parts | self._write_folder(df), base)


@dataclass
class GameStore:
    """The games table and fetch log under one folder."""

    spark: SparkSession
    root: str

    @property
    def games(self) -> Table:
        return Table(self.spark, f"{self.root}/games", schemas.GAMES, partitioned=True)

    @property
    def fetch_log(self) -> Table:
        return Table(self.spark, f"{self.root}/fetch_log", schemas.FETCH_LOG, partitioned=False)

    def load_games(self, months: list[str] | None = None) -> DataFrame:
        return self.games.read(months)

    def load_fetch_log(self) -> DataFrame:
        return self.fetch_log.read()

    def save_games(self, df: DataFrame) -> None:
        self.games.overwrite(df)

    def save_fetch_log(self, df: DataFrame, base: int | None = None) -> None:
        self.fetch_log.overwrite(df, base=base)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a plain Parquet table with a declared schema; missing path -> empty."""
    if not FileSystem(spark, path).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
