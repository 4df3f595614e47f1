"""Layered tables on a shared filesystem.

Each published table lives under ``<root>/<layer>/<name>/`` as a series of
immutable version folders.  ``replace_table`` writes a complete new version
and only then makes it current, so a failed write leaves the previous version
in place (Spark's ``mode("overwrite")`` deletes the old files first and loses
the table on failure).  A version is committed when Spark's job commit has
written its ``_SUCCESS`` marker; the current version is the newest committed
one.

The root is an argument or, when omitted, a folder below the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "shoplake"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/") if value else None


def workspace(spark: SparkSession, root: str | None = None) -> str:
    """Folder for published tables, quarantines and stream progress."""
    if root:
        return root.rstrip("/")
    shared = checkpoint_root(spark)
    if not shared:
        raise RuntimeError(
            "no warehouse root: pass one, or set spark.checkpoint.dir to a shared folder"
        )
    return f"{shared}/{_SUBDIR}"


def new_run_folder(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A fresh, unique folder below the workspace for one run's own files."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{workspace(spark, root)}/runs/{purpose}-{stamp}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its filesystem."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder with its parents where it is missing."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it is missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def table_location(root: str, layer: str, name: str) -> str:
    """Folder holding every version of a published table."""
    return f"{root}/{layer}/{name}"


def current_version(spark: SparkSession, root: str, layer: str, name: str) -> str | None:
    """Path of the newest committed version of a table, or None."""
    location = table_location(root, layer, name)
    for version in reversed(list_children(spark, location)):
        if version.startswith("v=") and path_exists(spark, f"{location}/{version}/_SUCCESS"):
            return f"{location}/{version}"
    return None


def replace_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Replace a table as a whole with ``df``; keep the old version if this fails.

    Returns the new version read back, registered as the temporary view
    ``<layer>_<name>``.
    """
    spark = df.sparkSession
    version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_location(root, layer, name)}/{version}"
    df.write.mode("errorifexists").parquet(target)
    published = spark.read.parquet(target)
    published.createOrReplaceTempView(re.sub(r"\W", "_", f"{layer}_{name}"))
    return published


def read_current(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame | None:
    """The current version of a published table, or None when there is none."""
    path = current_version(spark, root, layer, name)
    return spark.read.parquet(path) if path else None


def register_layers(spark: SparkSession, root: str, layers: tuple[str, ...] = ("silver", "gold")) -> list[str]:
    """Register the current version of every published table of ``layers`` as
    the temporary view ``<layer>_<name>``; returns the view names."""
    views = []
    for layer in layers:
        for name in list_children(spark, f"{root}/{layer}"):
            path = current_version(spark, root, layer, name)
            if path:
                view = re.sub(r"\W", "_", f"{layer}_{name}")
                spark.read.parquet(path).createOrReplaceTempView(view)
                views.append(view)
    return views


class Scratch:
    """Intermediate tables of one job: Parquet files in a new folder, which goes at the end of the ``with`` block."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, f"{root}/scratch/{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *failure) -> None:
        remove_folders(self.spark, [self.folder])

    def keep(self, df: DataFrame) -> DataFrame:
        """Work out ``df`` once and read it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def remove_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders with all they hold; only for those that the caller wrote itself."""
    for path in paths:
        fs, hpath = _fs(spark, path)
        fs.delete(hpath, True)


class StoredVersions:
    """The versions of one published table that this object stored, oldest first.

    Only these can be removed again: whatever else lies in the table's folder
    belongs to others.
    """

    def __init__(self, spark: SparkSession, root: str, layer: str, name: str):
        self.spark, self.root, self.layer, self.name = spark, root, layer, name
        self.paths: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the newest version and read it back."""
        published = replace_table(df, self.root, self.layer, self.name)
        self.paths.append(current_version(self.spark, self.root, self.layer, self.name))
        return published

    def keep_newest(self, keep: int) -> None:
        """Remove the files of all but the ``keep`` newest versions; the newest one always stays."""
        while len(self.paths) > max(keep, 1):
            remove_folders(self.spark, self.paths[:1])
            del self.paths[0]
