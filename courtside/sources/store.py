"""A versioned Parquet table store.

Parquet cannot be updated in place and a plain Spark overwrite of a table that
is also being read fails, so every write goes to a new version folder
``<root>/<table>/v=<n>``. A version becomes current only once Spark has
committed it (its ``_SUCCESS`` marker exists), so a reader never sees a
half-written table, and a job stopped mid-write leaves the previous version in
place. Append-only tables (check logs, snapshots) live in one folder that
grows by committed Spark appends.

Paths go through the Hadoop FileSystem API, so the same code runs against a
local folder in tests and a shared file system on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "v="


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- paths -----------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str, committed: bool = True) -> list[int]:
        d = self._Path(self._table_dir(name))
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            leaf = st.getPath().getName()
            if leaf.startswith(_VERSION_PREFIX) and (not committed or self._fs.exists(self._Path(st.getPath(), "_SUCCESS"))):
                out.append(int(leaf[len(_VERSION_PREFIX):]))
        return sorted(out)

    def current_version(self, name: str) -> int | None:
        v = self._versions(name)
        return v[-1] if v else None

    def version_path(self, name: str, version: int) -> str:
        return f"{self._table_dir(name)}/{_VERSION_PREFIX}{version:06d}"

    # -- versioned tables -------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        v = self.current_version(name)
        if v is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(name, v))

    def read_or(self, name: str, default: DataFrame) -> DataFrame:
        """The current version, or ``default`` (typically the seed table) when none exists."""
        return self.read(name) if self.exists(name) else default

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the committed table.

        The number follows the highest folder present, so what a stopped write
        left behind does not block this one.
        """
        return self.spark.read.parquet(self._next_version(name, df, partition_by))

    def _next_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = self.version_path(name, max(self._versions(name, committed=False), default=-1) + 1)
        df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(path)
        return path

    def up_to_date(self, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
        """The current version of ``name`` if it was built from the input files as they are, else a new one.

        The files count as changed when a path, size or modification time has.
        """
        files = []
        for path in inputs:
            found = self._Path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listFiles(self._Path(path), True)
            while found.hasNext():
                f = found.next()
                files.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        state = hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()
        if self.exists(name) and self.is_done(f"{name}-{self.current_version(name)}-{state}"):
            return self.read(name)
        table = self.write(name, build())
        self.mark_done(f"{name}-{self.current_version(name)}-{state}")
        return table

    def merge(
        self,
        name: str,
        batch: DataFrame,
        keys: list[str],
        keep_on_match: list[str] | tuple = (),
        seed: DataFrame | None = None,
        columns: list[str] | None = None,
    ) -> DataFrame:
        """Upsert ``batch`` into ``seed``, or else into the current version of ``name``, as a new version.

        The batch is landed first under ``batches/<name>`` and the merge reads it
        back, so a batch decoded from payloads is computed once although the
        merge uses it three times, and its lineage is cut before the join.
        """
        from courtside.operators.merge import upsert

        staged = self.write(f"batches/{name}", batch)
        if seed is not None:
            stored = seed
        elif self.exists(name):
            stored = self.read(name)
        else:
            return self.write(name, staged.select(*(columns or staged.columns)))
        return self.write(name, upsert(stored, staged, keys, keep_on_match, columns))

    def merge_seasons(self, name: str, batch: DataFrame, keys: list[str], keep_on_match: Sequence[str] = (), *, seed: DataFrame) -> DataFrame:
        """Upsert ``batch`` into ``seed``, reading and writing only the seasons that it touches.

        The new version holds these seasons; all others stay where ``seed`` has them. Returns the
        whole table, as :meth:`read_seasons` does later.
        """
        from courtside.operators.merge import upsert

        staged = self.write(f"batches/{name}", batch)
        seasons = staged.select("season")
        if "season" not in keys:
            # A stored row keeps its season, whatever the batch says.
            seasons = seasons.union(seed.join(staged.select(*keys), keys, "left_semi").select("season"))
        touched = [r.season for r in seasons.distinct().collect()]
        self._next_version(name, upsert(seed.where(F.col("season").isin(touched)), staged, keys, keep_on_match), ["season"])
        return self.read_seasons(name, seed)

    def read_seasons(self, name: str, seed: DataFrame) -> DataFrame:
        """The seasons of the current version, and the others from ``seed``."""
        path = self.version_path(name, self.current_version(name))
        folders = [f.getPath().getName() for f in self._fs.listStatus(self._Path(path))]
        touched = [f.removeprefix("season=") for f in folders if f.startswith("season=")]
        return seed.where(~F.col("season").isin(touched)).unionByName(self.spark.read.schema(seed.schema).parquet(path).select(*seed.columns))

    def write_snapshot(self, tables: dict[str, DataFrame]) -> str:
        """Write the tables as ``<name>.parquet`` into a new folder and return its path.

        The folder holds these rows and no others, so it reads like any data
        folder. It counts as the current snapshot once all tables are written.
        """
        nxt = max(self._versions("snapshot", committed=False), default=-1) + 1
        folder = self.version_path("snapshot", nxt)
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        self._fs.create(self._Path(f"{folder}/_SUCCESS"), True).close()
        return folder

    # -- append-only tables -----------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self._table_dir(name)}/log")

    def read_log(self, name: str) -> DataFrame | None:
        p = f"{self._table_dir(name)}/log"
        if not self._fs.exists(self._Path(p)):
            return None
        return self.spark.read.parquet(p)

    # -- step markers (restartable multi-step runs) ----------------------------
    def _marker(self, step: str):
        return self._Path(f"{self.root}/_steps/{step}")

    def is_done(self, step: str) -> bool:
        return bool(self._fs.exists(self._marker(step)))

    def mark_done(self, step: str) -> None:
        self._fs.create(self._marker(step), True).close()


def shared_root(spark: SparkSession) -> str:
    """The shared working folder for job outputs.

    Taken from ``courtside.store.root`` when set, else from the session's
    checkpoint folder (``spark.checkpoint.dir``). Only a local session with
    neither setting gets a fresh private folder, which then also becomes its
    checkpoint folder; a cluster session without one is an error.
    """
    root = spark.conf.get("courtside.store.root", None)
    if root:
        return root
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return f"{ckpt.rstrip('/')}/courtside"
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or courtside.store.root) to a shared folder")
    local = tempfile.mkdtemp(prefix="courtside-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    spark.conf.set("courtside.store.root", local)
    return local


def job_store(spark: SparkSession, job: str, data_dir: str) -> TableStore:
    """The store of one job over one data folder; reruns of that job reuse it."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_root(spark)}/{job}/{tag}")
