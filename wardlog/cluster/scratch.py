"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from wardlog.cluster import files
from wardlog.cluster.files import ManagedDirectory

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_run_dirs: dict[str, ManagedDirectory] = {}
_run_dirs_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlog-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """Create a scratch directory under this Spark application's run directory."""
    app_id = spark.sparkContext.applicationId
    with _run_dirs_lock:
        if app_id not in _run_dirs:
            _run_dirs[app_id] = ManagedDirectory(
                spark, get_checkpoint_dir(spark), "wardlog"
            )
        return ManagedDirectory(spark, _run_dirs[app_id].path, prefix)


def clear_scratch_dirs(spark: SparkSession) -> None:
    """Delete this application's scratch directories. DataFrames that read from them become unusable."""
    with _run_dirs_lock:
        run_dir = _run_dirs.pop(spark.sparkContext.applicationId, None)
    if run_dir:
        run_dir.remove()


@dataclass(frozen=True)
class Staged:
    """A DataFrame materialized in a scratch directory. As a context manager, it deletes the files on exit."""

    rows: DataFrame
    folder: ManagedDirectory

    def size_in_bytes(self) -> int:
        """Return the total size of the staged files."""
        return files.size_in_bytes(self.rows.sparkSession, self.folder.path)

    def select(self, *columns: Column | str) -> "Staged":
        """Return a projection backed by the same staged files."""
        return Staged(self.rows.select(*columns), self.folder)

    def where(self, condition: Column) -> "Staged":
        """Return a filtered view backed by the same staged files."""
        return Staged(self.rows.where(condition), self.folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.folder.remove()


def stage(df: DataFrame, read_session: SparkSession | None = None) -> Staged:
    """Materialize ``df`` as Parquet to truncate its lineage, reading it back with ``read_session`` if given."""
    spark = read_session or df.sparkSession
    staging_dir = create_scratch_dir(spark, "staged")
    df.write.mode("append").options(**_NO_SUCCESS_MARKER).parquet(staging_dir.path)
    return Staged(spark.read.schema(df.schema).parquet(staging_dir.path), staging_dir)
