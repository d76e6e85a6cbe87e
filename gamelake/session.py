"""Session helpers: the shared work folder and Hadoop file-system access.

Jobs that write tables or cut lineage put their output under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so files written there survive the loss of any one executor.  Only
a ``local[...]`` session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
#: What opening a small file costs, as bytes read in the same time.
OPEN_COST_BYTES = 64 << 10


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    A local session without the setting gets a fresh folder of its own; on a
    cluster the setting is required, since a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if value:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors"
        )
    value = tempfile.mkdtemp(prefix="gamelake-")
    spark.conf.set(CHECKPOINT_CONF, value)
    sc.setCheckpointDir(value)
    return value


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/gamelake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """Spark's settings for folders of many small files, while their readers are made and run.

    By default Spark starts a task for each folder that it lists, up to 10,000,
    and one for every few files that it reads, so that starting tasks takes most of the time.
    """
    few = {LISTING_CONF: 4 * spark.sparkContext.defaultParallelism, OPEN_COST_CONF: OPEN_COST_BYTES}
    before = {key: spark.conf.get(key) for key in few}
    try:
        for key, value in few.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


class FileSystem:
    """Thin access to the Hadoop file system behind a path (local, HDFS, S3...)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(path).getFileSystem(conf)

    def _p(self, path: str):
        return self._path_cls(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_dir(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs.getFileStatus(self._p(path)).isDirectory())

    def size(self, path: str) -> int:
        """Bytes of a file, or of all files under a folder."""
        return int(self._fs.getContentSummary(self._p(path)).getLength())

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._p(path)))

    def delete(self, path: str) -> None:
        """Remove a folder that the caller made in the same run."""
        self._fs.delete(self._p(path), True)

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._p(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        reader = self._jvm.java.io.BufferedReader(
            self._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()
