"""List and rename files on any Hadoop-compatible file system."""

import re
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parallel_map(func: Callable, items: Collection, max_threads: int = 32) -> list:
    """Apply ``func`` to each item, using threads if there are enough items to justify the cost."""
    n_threads = min(max_threads, len(items) // 16)
    if n_threads < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(n_threads) as pool:
        return list(pool.map(func, items))


@cache
def _java_helpers(jvm: JVMView) -> tuple[Callable, Callable, Callable]:
    return (
        jvm.org.apache.hadoop.fs.Path,
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths,
        jvm.scala.Predef.genericWrapArray,
    )


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.path, self._paths_of, self._as_sequence = _java_helpers(spark._jvm)
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self.hadoop = self.path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self.hadoop.exists(self.path(path))

    def depth(self, path: str) -> int:
        """Return the number of components in ``path``, counted from the file system root."""
        return self.hadoop.makeQualified(self.path(path)).depth()

    def names(self, folder: str) -> list[str]:
        """List the entries in ``folder``, excluding hidden names that Spark's readers skip."""
        return self._visible(self.hadoop.listStatus(self.path(folder)), depth=1)

    def leaves(self, folder: str) -> list[str]:
        """List entries like ``names``, expanding non-empty subfolders to ``subfolder/name``."""
        nested = self._visible(
            self.hadoop.globStatus(self.path(f"{literal_path(folder)}/*/*")), 2
        )
        parents = {name.partition("/")[0] for name in nested}
        return sorted([*nested, *set(self.names(folder)).difference(parents)])

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self.hadoop.getContentSummary(self.path(path)).getLength()

    def count_rows(self, parquet_file: str) -> int:
        """Read the row count from the Parquet footer without running a Spark job."""
        reader_class = self._jvm.org.apache.parquet.hadoop.ParquetFileReader
        reader = reader_class.open(self._settings, self.path(parquet_file))
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def delete(self, path: str) -> None:
        """Delete ``path`` recursively. Use only on files and folders created by this run."""
        self.hadoop.delete(self.path(path), True)

    def make_folder(self, folder: str) -> None:
        if not self.hadoop.mkdirs(self.path(folder)):
            raise OSError(f"cannot create {folder}")

    def move(self, source: str, target: str) -> None:
        if not self.hadoop.rename(self.path(source), self.path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small file; fail if it exists."""
        stream = self.hadoop.create(self.path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self.hadoop.open(self.path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _visible(self, statuses: JavaObject, depth: int) -> list[str]:
        # Fetching the listing as one string avoids several Py4J calls per entry.
        listing = self._as_sequence(self._paths_of(statuses)).mkString("\0")
        entries = (path.split("/")[-depth:] for path in listing.split("\0") if path)
        return sorted(
            "/".join(parts) for parts in entries if all(p[0] not in "_." for p in parts)
        )
