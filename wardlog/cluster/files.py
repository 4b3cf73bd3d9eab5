"""Directory operations built on the Hadoop FileSystem API, so they support any URI Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden; empty if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


class ManagedDirectory:
    """A new, uniquely named directory. The library only moves or deletes files within managed directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid4().hex}"
        make_directory(spark, self.path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, both relative to this directory."""
        self._rename(self._inside(source), self._inside(target))

    def publish(self, target: str) -> None:
        """Rename the directory to ``target``, which must not exist. It is no longer managed afterwards."""
        self._rename(self.path, target)

    def remove(self, relative_path: str = "") -> None:
        """Recursively delete ``relative_path``, or the whole directory by default."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._inside(relative_path))
        fs.delete(hadoop_path, True)

    def _rename(self, source: str, target: str) -> None:
        (fs, src), (_, dst) = _resolve_hadoop_path(
            self._spark, source
        ), _resolve_hadoop_path(self._spark, target)
        if fs.exists(dst) or not fs.rename(src, dst):
            raise OSError(f"cannot move {source} to {target}")

    def _inside(self, relative_path: str) -> str:
        if ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path} lies outside {self.path}")
        return f"{self.path}/{relative_path}"
