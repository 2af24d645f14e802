"""Shared storage helpers for job directories and intermediate results that survive executor loss."""

import copy
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROW_LIMIT = 20_000

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


class Location:
    """A file or directory on any file system supported by the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(str(path))
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._new_path(self._path, self._new_path(None, None, name))
        return child

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file rather than a directory."""
        return self._system.isFile(self._path)

    def changed_at(self) -> int:
        """Return the last modification time in epoch microseconds."""
        return self._system.getFileStatus(self._path).getModificationTime() * 1000

    def names(self) -> list[str]:
        """List the names of this directory's direct children, or return an empty list if it doesn't exist."""
        return (
            [
                status.getPath().getName()
                for status in self._system.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._system.mkdirs(self._path)

    def write_text(self, text: str = "") -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing to a hidden temporary file and renaming it."""
        temp_file = self / f"../.draft-{uuid.uuid4().hex}"
        temp_file.write_text(text)
        temp_file.rename(self)

    def discard(self) -> None:
        """Delete this path recursively. Only use on paths that the caller created in the current run."""
        self._system.delete(self._path, True)

    def rename(self, target: "Location") -> None:
        """Move to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def rename_inside(self, source: str, target: str) -> None:
        """Rename a file relative to this directory. Cheaper than ``rename``, as it assumes ``target`` doesn't exist."""
        if not self._system.rename(
            self._new_path(self._path, source), self._new_path(self._path, target)
        ):
            raise OSError(f"could not rename {source} to {target} in {self}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="metricwatch-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(output).rstrip("/")
        if output
        else f"{get_checkpoint_dir(spark).rstrip('/')}/metricwatch-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that downstream steps can reuse it without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    _materialized.add(checkpointed_df)
    return checkpointed_df


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` came from ``materialize`` and therefore has stable partitioning across reads."""
    return rows in _materialized


def exceeds_row_limit(rows: DataFrame, limit: int) -> bool:
    """Return whether there are more than ``limit`` rows, scanning only as many partitions as needed."""
    return bool(rows.select().offset(limit).take(1))


def _is_small_by_plan(rows: DataFrame) -> bool:
    """Return whether the logical plan guarantees a small row count, e.g. through a limit or a global aggregate."""
    max_rows = rows._jdf.queryExecution().analyzed().maxRows()
    return max_rows.isDefined() and max_rows.get() <= BROADCAST_ROW_LIMIT


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Eagerly compute a summary once, as a local relation if it is small or as a checkpoint otherwise."""
    if summary.isLocal():
        return summary
    if summary not in _materialized and not _is_small_by_plan(summary):
        summary = materialize(summary)
    arrow_table = summary.limit(BROADCAST_ROW_LIMIT + 1).toArrow()
    if arrow_table.num_rows > BROADCAST_ROW_LIMIT:
        return summary
    return summary.sparkSession.createDataFrame(arrow_table, summary.schema)


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize a summary and add a broadcast hint if it is small. Larger ones are left to a shuffle join."""
    materialized_df = materialize_summary(summary)
    return (
        F.broadcast(materialized_df) if materialized_df.isLocal() else materialized_df
    )


def create_empty_df(spark: SparkSession, schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
