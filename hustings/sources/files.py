"""File system helpers built on the Hadoop FileSystem API, so stores work on any cluster file system."""

import posixpath

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def beside(self, name: str) -> "Location":
        """Return the sibling location called ``name``."""
        return Location(self.spark, posixpath.join(posixpath.dirname(self.path), name))

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            entries
        )
        # Join the paths in the JVM: one Py4J call per entry would take minutes for a large directory.
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(posixpath.basename(path) for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def file_sizes(self, at_most: int) -> list[int]:
        """Return the sizes of up to ``at_most`` data files, stopping early to avoid fully listing a large table."""
        sizes: list[int] = []
        pending = [self._hadoop_path]
        while pending and len(sizes) < at_most:
            entries = self._file_system.listStatusIterator(pending.pop())
            while len(sizes) < at_most and entries.hasNext():
                entry = entries.next()
                if entry.getPath().getName().startswith(("_", ".")):
                    continue
                if entry.isFile():
                    sizes.append(entry.getLen())
                else:
                    pending.append(entry.getPath())
        return sizes

    def rename_to(self, target: "Location") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
