"""Session-level helpers: the shared work folder, reliable checkpoints and stage markers.

Iterative jobs cut their lineage and store resumable stages under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage (HDFS, object store) so that a lost
executor, or a restarted driver, can still read what earlier rounds wrote. Only when the setting is
absent *and* Spark runs in local mode do we create a private temporary folder, which is what tests
and single-machine runs need.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Private folders made for local sessions that name no checkpoint folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for stages and checkpoints, registering it as checkpoint dir.

    The folder is ``spark.checkpoint.dir``, else the checkpoint folder already set on the
    SparkContext. Only a local session with neither gets a private temporary folder.
    """
    sc = spark.sparkContext
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or _LOCAL_ROOTS.get(sc.applicationId)
        or sc.getCheckpointDir()
    )
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; iterative jobs need a shared folder for their "
                "stages and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="edgewise-work-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared work root, unique to this call."""
    return f"{work_root(spark)}/edgewise/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a new small file to any storage that Spark knows, from the driver's memory."""
    files, target = _file_system(spark, path)
    out = files.create(target, False)
    try:
        out.write(data)
    finally:
        out.close()


class Stages:
    """Tables that one call stores for itself, in a new folder of the shared work folder.

    ``drop`` deletes a table as soon as its last reader is done. Leaving the ``with`` block deletes all
    that are left, except those handed to ``keep`` because the call's result reads them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, new_work_dir(spark, name)
        self.tables: list[tuple[DataFrame, str]] = []
        self.folders: list[str] = []
        self.n_saved = self.n_kept = 0

    def __enter__(self) -> Stages:
        return self

    def save_counted(self, df: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
        """``save``, with the number of rows that meet the condition, counted while they are written."""
        seen = Observation()
        stored = self.save(df.observe(seen, F.count_if(F.expr(condition)).alias("n")))
        return stored, seen.get["n"]

    def save(self, df: DataFrame, **options: str) -> DataFrame:
        """Store ``df`` and return the stored table, which no longer depends on what it was made from.

        ``options`` are those of Spark's Parquet writer.
        """
        path = f"{self.root}/{self.n_saved}"
        self.n_saved += 1
        df.write.options(**options).parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((stored, path))
        return stored

    def path(self, table: DataFrame) -> str:
        """Where a table that ``save`` returned is stored."""
        return next(p for t, p in self.tables if t is table)

    def folder(self, name: str) -> str:
        """The path of a folder for stages that a job stores itself, deleted with the others."""
        path = f"{self.root}/{name}"
        self.folders.append(path)
        return path

    def _forget(self, table: DataFrame) -> list[str]:
        paths = [p for t, p in self.tables if t is table]
        self.tables = [(t, p) for t, p in self.tables if t is not table]
        return paths

    def _delete(self, path: str) -> None:
        files, target = _file_system(self.spark, path)
        files.delete(target, True)

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``save`` returned. Nothing may read them afterwards."""
        for table in tables:
            for path in self._forget(table):
                self._delete(path)

    def keep(self, table: DataFrame) -> DataFrame:
        """Leave a stored table to whoever reads the result."""
        self.n_kept += len(self._forget(table))
        return table

    def result(self, df: DataFrame, *order: Column) -> DataFrame:
        """Store the call's result, which no longer needs the other tables, and leave it to the reader."""
        stored = self.keep(self.save(df))
        return stored.orderBy(*order) if order else stored

    def __exit__(self, *_) -> None:
        self.drop(*(t for t, _ in self.tables))
        for path in self.folders if self.n_kept else [self.root]:
            self._delete(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its job-commit marker file exists."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder (survives executor loss)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints that nothing refers to any more.

    Spark deletes them when the driver collects garbage, which may be long after a step of a large job
    has ended. Call this between such steps. What one collection frees may hold on to more, and
    Spark deletes in the background, so there are three with a pause after each.
    """
    for _ in range(3):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)
