"""Table storage: layered Parquet tables published as immutable versions.

A table lives at ``<root>/<layer>/<name>``. Each refresh writes a folder of its
own there, an ordinary Parquet folder that never changes again, and then
publishes it by creating the next numbered file in ``_published``, which holds
the folder's name. Readers look up the newest such file once and keep reading
that version, whatever is published meanwhile.

A run that stops at any step leaves the previous version in place, and of two
runs that refresh a table at once, each publishes a complete version. Older
versions are never deleted here; remove them by a lifecycle rule of the storage
once no reader can still be using them. The newest version is also registered
in the session catalog as ``<root's folder name>_<layer>.<name>``.

The root is an argument; by default it is the session's warehouse directory,
which on a cluster must be shared storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "staging", "core", "serving")


def lake_root(spark: SparkSession) -> str:
    """Default table root: the session's warehouse directory.

    On a cluster all machines must share it. That may be a ``file:`` folder
    that each of them mounts, as well as an object store or HDFS.
    """
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_path(root: str, layer: str, name: str) -> str:
    """The folder that holds a table's versions."""
    return f"{root.rstrip('/')}/{layer}/{name}"


class FileSystem:
    """Directory operations on the table root through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def names(self, path: str) -> list[str]:
        """Names in a folder; none if it does not exist."""
        return [f.getPath().getName() for f in self._fs.listStatus(self._Path(path))] if self.exists(path) else []

    def read(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Write a small new file; fails if the path exists already."""
        stream = self._fs.create(self._Path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


@dataclass(frozen=True)
class Published:
    layer: str
    name: str
    path: str
    row_count: int


def database_name(root: str, layer: str) -> str:
    """The SQL database of a layer: the root's last folder name and the layer, so that table roots keep apart."""
    return re.sub(r"\W+", "_", root.rstrip("/").rsplit("/", 1)[-1]).lower() + f"_{layer}"


def register_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Make ``database.name`` resolvable in SQL as an external table over the table folder.

    An existing registration is re-pointed to ``path``; a managed table or
    view of the same name is left alone and reported, never dropped.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        existing = spark.catalog.getTable(f"{database}.{name}")
        if existing.tableType != "EXTERNAL":
            raise ValueError(f"{database}.{name} exists as a {existing.tableType} table; not replacing it")
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")


class Overtaken(RuntimeError):
    """Another run published a version since this one read the table."""


def numbered_records(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Number and text of the records in a folder, newest first; a record whose writer stopped half-way has no text."""
    files = FileSystem(spark, folder)
    return [(int(name), files.read(f"{folder}/{name}")) for name in sorted(files.names(folder), reverse=True)]


def add_record(spark: SparkSession, folder: str, text: str, after: int | None = None) -> None:
    """Add the next numbered record, which readers see as a whole or not at all.

    With ``after``, the number of the newest record that the caller knows of,
    it fails with :class:`Overtaken` if there is a newer one. Otherwise, if
    another run takes the number first, it takes the next.
    """
    files = FileSystem(spark, folder)
    while True:
        number = (max(map(int, files.names(folder)), default=0) if after is None else after) + 1
        path = f"{folder}/{number:012d}"
        try:
            return files.create(path, text)
        except Exception as exc:
            if not files.exists(path):
                raise
            if after is not None:
                raise Overtaken(f"{path} exists already") from exc


def newest_version(spark: SparkSession, root: str, layer: str, name: str) -> tuple[int, str | None]:
    """Number of a table's newest record, and the folder of its newest published version."""
    home = table_path(root, layer, name)
    files, newest = FileSystem(spark, home), 0
    for number in sorted(files.names(f"{home}/_published"), reverse=True):
        newest = newest or int(number)
        if version := files.read(f"{home}/_published/{number}"):  # empty if its writer stopped half-way
            return newest, f"{home}/{version}"
    return newest, None


def current_path(spark: SparkSession, root: str, layer: str, name: str) -> str | None:
    """The newest published version's folder, or None if the table was never published."""
    return newest_version(spark, root, layer, name)[1]


def write_version(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Write ``df`` as a version of ``layer.name`` that no reader sees yet; returns its folder."""
    path = f"{table_path(root, layer, name)}/version-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def publish_version(spark: SparkSession, path: str, root: str, layer: str, name: str, register: bool = True, after: int | None = None) -> None:
    """Make a written version the newest one of its table; ``after`` is that of :func:`add_record`."""
    add_record(spark, f"{table_path(root, layer, name)}/_published", path.rsplit("/", 1)[-1], after)
    if register:
        register_table(spark, database_name(root, layer), name, path)


def replace_table(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    sort_within_partitions: list | None = None,
    register: bool = True,
    after: int | None = None,
) -> Published:
    """Write ``df`` as a new version of ``layer.name``, then publish it.

    ``sort_within_partitions`` stores rows ordered inside each file (cheap,
    no global sort), which helps later range filters skip row groups. With
    ``after``, the number that :func:`newest_version` gave, nothing is
    published if another run has published since (:class:`Overtaken`).
    """
    spark = df.sparkSession
    out = df.sortWithinPartitions(*sort_within_partitions) if sort_within_partitions else df
    path = write_version(out, root, layer, name)
    row_count = spark.read.parquet(path).count()
    publish_version(spark, path, root, layer, name, register, after)
    return Published(layer, name, path, row_count)


def update_table(
    spark: SparkSession, root: str, layer: str, name: str, change: Callable[[DataFrame | None], DataFrame], attempts: int = 10
) -> Published:
    """Publish what ``change`` makes of the stored table (None if it was never published).

    If another run publishes in the meantime, the change is made again to the
    newer version, so neither run's rows are lost.
    """
    for attempt in range(1, attempts + 1):
        number, path = newest_version(spark, root, layer, name)
        try:
            return replace_table(change(spark.read.parquet(path) if path else None), root, layer, name, after=number)
        except Overtaken:
            if attempt == attempts:
                raise


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Scan the newest version of a stored table by layer and name."""
    path = current_path(spark, root, layer, name)
    if path is None:
        raise FileNotFoundError(f"{layer}.{name} was never published under {root}")
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, root: str, layer: str, name: str) -> bool:
    return current_path(spark, root, layer, name) is not None


def materialize(df: DataFrame, root: str, layer: str, name: str, kind: str = "table") -> DataFrame:
    """Store a model as a table (written) or a view (a named query, nothing written)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table":
        raise ValueError(f"unknown materialization {kind!r}")
    published = replace_table(df, root, layer, name)
    return df.sparkSession.read.parquet(published.path)
