"""Where jobs write: versioned tables, snapshots and streaming state.

All output lives under one *workspace* folder, in a part of its own for each
folder of source tables. The workspace must be visible to
every executor (HDFS, an object store, a shared mount). It is the session
setting ``larder.workspace`` if given, else ``<spark.checkpoint.dir>/larder``
because the checkpoint folder is by definition shared by the cluster.

Tables are never overwritten in place. Each write goes to a new version
folder ``tables/<name>/v=<version>``; Spark's output committer makes the
files visible only when the write job commits. A version becomes *current*
when it is recorded in the catalog (``catalog/``, an append-only Parquet
table of ``table, version, published_at``). Publishing several tables in one
catalog append makes them current together, so a failed multi-table load
leaves the previous versions in place.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_SETTING = "larder.workspace"


def workspace(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_SETTING, None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    checkpoints = context.getConf().get("spark.checkpoint.dir", None)
    if not checkpoints and context.getCheckpointDir():
        # Set with setCheckpointDir: Spark adds one sub-folder per context.
        checkpoints = context.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not checkpoints:
        raise RuntimeError(
            f"set {WORKSPACE_SETTING} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    return checkpoints.rstrip("/") + "/larder"


def new_version() -> str:
    """A version label that sorts in creation order and is unique."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table. An existing folder is refused, as
    Spark would delete it before reading it, and ``df`` may come from there."""
    df.write.mode("errorifexists").parquet(path)


def source_key(folder: str) -> str:
    """A short name for a table folder, so that results of several stay apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]


class TableStore:
    """Versioned Parquet tables under a workspace folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or workspace(spark)).rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> TableStore:
        """The store of the tables that jobs over ``folder`` publish."""
        return cls(spark, f"{workspace(spark)}/sources/{source_key(folder)}")

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/tables/{table}/v={version}"

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/catalog"

    def write(self, df: DataFrame, table: str) -> str:
        """Write ``df`` as a new, not yet current, version of ``table``."""
        version = new_version()
        path = self.version_path(table, version)
        write_table(df, path)
        return version

    def publish(self, versions: dict[str, str]) -> None:
        """Make the given versions current, all in one catalog commit."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(table, version, now) for table, version in versions.items()]
        (
            self.spark.createDataFrame(
                rows, "table string, version string, published_at timestamp"
            )
            .coalesce(1)
            .write.mode("append")
            .parquet(self.catalog_path)
        )

    def save(self, df: DataFrame, table: str) -> DataFrame:
        """Write and publish one table; returns the written version."""
        version = self.write(df, table)
        self.publish({table: version})
        return self.spark.read.parquet(self.version_path(table, version))

    def save_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables (as concurrent Spark jobs), then publish them
        together; nothing is published if any write fails."""
        names = list(tables)
        with ThreadPoolExecutor(max_workers=min(4, len(names)) or 1) as pool:
            written = list(pool.map(lambda name: self.write(tables[name], name), names))
        versions = dict(zip(names, written))
        self.publish(versions)
        return {
            name: self.spark.read.parquet(self.version_path(name, v))
            for name, v in versions.items()
        }

    def current_version(self, table: str) -> str | None:
        try:
            catalog = self.spark.read.parquet(self.catalog_path)
        except AnalysisException:  # no catalog yet: nothing published
            return None
        latest = (
            catalog.filter(F.col("table") == table)
            .agg(F.max(F.struct("published_at", "version")).alias("v"))
            .first()
        )
        return latest["v"]["version"] if latest and latest["v"] else None

    def current(self, table: str) -> DataFrame | None:
        version = self.current_version(table)
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(table, version))
