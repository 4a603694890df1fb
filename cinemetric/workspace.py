"""Shared storage for intermediate tables.

Long jobs cut their lineage by writing intermediate tables and reading them
back.  The tables go under the folder the cluster names in
``spark.checkpoint.dir`` so that they are visible to every executor and
survive the loss of any of them.  Only a local session without that setting
gets a private temporary folder.

Tables written within one Spark application are remembered by a key, so a
job that needs, say, the holdout split of a data folder reuses the one that
an earlier job of the same application wrote instead of recomputing it.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_lock = threading.RLock()
_roots: dict[str, str] = {}
_memo: dict[tuple, object] = {}
_written: WeakKeyDictionary = WeakKeyDictionary()

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Path, length and modification time in a printed file status.
_FILE = re.compile(r"path=(.*?); isDirectory=.*?; length=(\d+);.*?; modification_time=(\d+)", re.S)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def root(spark: SparkSession) -> str:
    """Folder of this application's intermediate tables."""
    app = spark.sparkContext.applicationId
    with _lock:
        if app in _roots:
            return _roots[app]
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            base = spark.sparkContext.getCheckpointDir()
        if not base:
            if not _is_local(spark):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a folder shared by all executors"
                )
            base = tempfile.mkdtemp(prefix="cinemetric-")
            spark.sparkContext.setCheckpointDir(base)
        path = f"{base.rstrip('/')}/cinemetric-{app}-{uuid.uuid4().hex[:8]}"
        _roots[app] = path
        # The tables serve this application only and go when it ends.
        folder, files = _hadoop_path(spark, path)
        files.mkdirs(folder)
        files.deleteOnExit(folder)
        return path


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark sees them."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(df: DataFrame, target: str) -> None:
    """Put ``df`` in the place of the table at ``target``.

    The rows are written beside it first and then renamed, so a failed write
    leaves the old table.  The old version stays beside the new one, with
    ``.before-`` and an id after its name.
    """
    _swap(df.sparkSession, target.rstrip("/"), df.write.parquet)


def publish_together(tables: dict[str, DataFrame], target: str) -> None:
    """Put several tables, by name, in the place of the folder ``target``.

    All are written before the folder is renamed, so readers never find some
    new and some old.  The old folder stays as with :func:`publish`.
    """

    def write(folder: str) -> None:
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")

    _swap(next(iter(tables.values())).sparkSession, target.rstrip("/"), write)


def _swap(spark: SparkSession, target: str, write) -> None:
    run = uuid.uuid4().hex[:10]
    write(f"{target}.new-{run}")
    place, files = _hadoop_path(spark, target)
    if files.exists(place) and not files.rename(place, _hadoop_path(spark, f"{target}.before-{run}")[0]):
        raise OSError(f"{target} can't be renamed")
    if not files.rename(_hadoop_path(spark, f"{target}.new-{run}")[0], place):
        raise OSError(f"{target}.new-{run} can't be renamed")


def table_path(spark: SparkSession, name: str) -> str:
    """A fresh location for a named intermediate table."""
    return f"{root(spark)}/{name}-{uuid.uuid4().hex[:10]}"


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that ends inside."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`materialize` wrote in this run; nothing may read them later."""
    for table in tables:
        folder, files = _hadoop_path(table.sparkSession, _written.pop(table))
        files.delete(folder, True)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and return a reader of it.

    This cuts the lineage (later stages read files instead of recomputing the
    plan) and makes the result survive executor loss.  The shuffle files behind
    it go at once, not only when the JVM happens to collect their owners.
    """
    spark = df.sparkSession
    path = table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffle_files_dropped(spark):
        writer.parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def materialize_by_key(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` like :func:`materialize`, in buckets by ``key``.

    Spark then groups the table by the key, and joins it to others written with
    as many buckets, without another shuffle.
    """
    path = table_path(df.sparkSession, name)
    table = re.sub(r"\W", "_", path.rsplit("/", 1)[1])
    with shuffle_files_dropped(df.sparkSession):
        df.write.option("path", path).bucketBy(buckets, key).saveAsTable(table, format="parquet")
    written = df.sparkSession.table(table)
    # The reader knows the buckets by now; a lasting catalogue needn't keep the name.
    df.sparkSession.sql(f"DROP TABLE `{table}`")
    _written[written] = path
    return written


def input_signature(paths: list[str]) -> str:
    """Identity of input tables: path, size and modification time of every file.

    Files are listed by the file system that Spark reads them from, all in one
    call, as a call from Python for each of a million files takes minutes.  Where a
    path can't be listed the signature is a new one each time, so that no
    remembered result is taken for it.
    """
    spark = SparkSession.active()
    jvm = spark.sparkContext._jvm
    parts = []
    for p in paths:
        try:
            path, system = _hadoop_path(spark, p)
            files = jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(system.listFiles(path, True)).toString()
            parts += map(":".join, _FILE.findall(files))
        except Py4JJavaError:
            parts.append(uuid.uuid4().hex)
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()


def remembered(spark: SparkSession, key: tuple, build):
    """Return the value built for ``key`` in this application, building it once."""
    full = (spark.sparkContext.applicationId,) + key
    with _lock:
        if full in _memo:
            return _memo[full]
    value = build()
    with _lock:
        _memo.setdefault(full, value)
        return _memo[full]
