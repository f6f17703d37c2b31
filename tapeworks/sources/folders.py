"""Directory and file utilities for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def create_for_session(self, name: str) -> None:
        """Create a new subdirectory ``name`` that is deleted when the Spark application exits."""
        if self.holds(name):
            raise FileExistsError(f"{self._child(name)} already exists")
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._child(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        if not self.holds(subdir):
            return []
        statuses = self._files.listStatus(self._child(subdir))
        return sorted(status.getPath().getName() for status in statuses)

    def rename(self, src: str, dst: str) -> None:
        """Rename the file or subdirectory ``src`` to ``dst``."""
        if not self._files.rename(self._child(src), self._child(dst)):
            raise OSError(f"could not rename {self._child(src)} to {dst}")

    def read(self, name: str) -> str:
        """Read the text file ``name`` into memory. Intended for small files."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_new(self, name: str, text: str) -> None:
        """Atomically write ``text`` to the file ``name``, which must not already exist."""
        if self.holds(name):
            raise FileExistsError(f"{self._child(name)} already exists")
        staging_name = f"{name}.incoming-{uuid.uuid4().hex}"
        with closing(self._files.create(self._child(staging_name), False)) as stream:
            stream.write(text.encode())
        self.rename(staging_name, name)

    def _child(self, name: str):
        return self._to_path(self._path, name)


def read_files(
    spark: SparkSession, path: str, schema: str, format: str = "parquet"
) -> DataFrame:
    """Read a single file, or recursively read all files under ``path``."""
    return spark.read.load(path, format, schema, recursiveFileLookup=True)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and new files under ``path``, oldest first."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The streaming file source rejects a single-file path, but accepts a glob that matches it.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.load(path, format, schema)


def append_once(df: DataFrame, path: str, batch_name: str) -> None:
    """Append ``df`` to the Parquet directory ``path``, unless ``batch_name`` already exists.

    Rows are written to a staging directory that Spark readers ignore, which is then renamed. This
    makes the append atomic and idempotent, so it is safe to retry after a failure.
    """
    folder = Folder(df.sparkSession, path)
    if folder.holds(batch_name):
        return
    staging_name = f"_incoming-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{staging_name}")
    folder.rename(staging_name, batch_name)
