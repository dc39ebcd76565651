"""Named tables in a folder, and writes that readers never see half done.

A table is a Parquet folder. Jobs that replace a table write a new version
folder and then a new, higher numbered pointer file, so a reader sees either the old or
the new version, and a job stopped midway leaves the previous version current.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fxlake.session import new_work_dir

_POINTER = "_CURRENT"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` by its logical name."""
    return spread(read_versioned(spark, table_path(folder, name)))


# Largest scan (estimated bytes) that ``spread`` may redistribute.
SPREAD_MAX_BYTES = 256 * 1024 * 1024


def spread(df: DataFrame, min_partitions: int | None = None,
           max_bytes: int = SPREAD_MAX_BYTES) -> DataFrame:
    """Spread a small scan with fewer splits than cores over all cores.

    A small table stored as one row group is read by a single task, which
    then also parses every record. Only scans estimated under ``max_bytes``
    are redistributed, where the extra shuffle is cheap; larger tables are
    returned unchanged and keep their own splits.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size > max_bytes:
        return df
    return df.repartition(want)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath, _ = _fs(spark, path)
    fs.mkdirs(hpath)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if only Spark reaches its file system."""
    fs, hpath, _ = _fs(spark, path)
    uri = fs.makeQualified(hpath).toUri()
    return str(uri.getPath()) if uri.getScheme() == "file" else None


def move_files(spark: SparkSession, pattern: str, target: Callable[[str], str], threads: int = 16) -> None:
    """Move every file that matches ``pattern`` to ``target(path)``, replacing what is there.

    A plain rename is tried first. It costs much less on some file systems, but others
    refuse it where a file is in the way.
    """
    fs, hpath, jvm = _fs(spark, pattern)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    new_path = jvm.org.apache.hadoop.fs.Path  # looked up once, not for each file

    def move(path) -> None:
        place = new_path(target(path.toString()))
        if not fs.rename(path, place):
            context.rename(path, place, options)

    with ThreadPoolExecutor(threads) as pool:
        list(pool.map(move, [status.getPath() for status in fs.globStatus(hpath) or []]))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller has made itself in this run."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


@contextmanager
def stored_once(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` written to a scratch table and read back, for steps that read it several times.

    The table is removed when the block ends.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own_folder(spark, path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _versions_of(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions of a small text file, ``<path>.<number>``, in order."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath.getParent()):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath.getParent())]
    tails = [n.removeprefix(f"{hpath.getName()}.") for n in names if n.startswith(f"{hpath.getName()}.")]
    return sorted(int(t) for t in tails if t.isdigit())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Newest version of a small text file, or None when there is none."""
    versions = _versions_of(spark, path)
    if not versions:
        return None
    fs, hpath, jvm = _fs(spark, f"{path}.{versions[-1]}")
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write the next version of a small text file.

    The version is complete before one rename gives it its number, and earlier
    versions stay, so a stop at any point leaves a readable file.
    """
    number = (_versions_of(spark, path) or [0])[-1] + 1
    fs, hpath, jvm = _fs(spark, f"{path}.{number}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise IOError(f"could not move {tmp} to {hpath}")


def current_version(spark: SparkSession, path: str) -> str | None:
    """Version folder a versioned table points at, or None for a plain folder."""
    pointer = read_text_file(spark, f"{path.rstrip('/')}/{_POINTER}") if is_folder(spark, path) else None
    return pointer.strip() if pointer else None


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that may be versioned; plain Parquet folders and files also work."""
    version = current_version(spark, path)
    target = f"{path.rstrip('/')}/{version}" if version else path
    return spark.read.parquet(target)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new version of the table at ``path``.

    The data goes to a fresh version folder first; only after that write has
    succeeded does the pointer move. A rerun after a stop writes another fresh
    version, so no partial data ever becomes current.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    if partition_by:  # one file per partition value, several for a large one
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{version}")
    write_text_file(spark, f"{path.rstrip('/')}/{_POINTER}", version)
    return version


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name`` and return it.

    Readers then query the model by name (``spark.table(name)`` or SQL); to
    publish a materialized copy, write it with ``replace_table``.
    """
    df.createOrReplaceTempView(name)
    return df
