"""Basic file and directory operations for any Hadoop-compatible file system."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Skip the _SUCCESS marker when completion is tracked elsewhere, saving one file per write.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self.resolve()
        return file_system.isFile(path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        statuses = file_system.listStatus(path)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not paths:
            return []
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        _, *names = f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")
        return sorted(names)

    def make_folder(self) -> None:
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def create(self, text: str = "") -> None:
        """Create a small file, failing if it exists."""
        file_system, path = self.resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def text(self) -> str:
        """Read a small file as text."""
        file_system, path = self.resolve()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def qualified(self) -> "Location":
        """Return the fully qualified location, with a file system scheme and absolute path."""
        file_system, path = self.resolve()
        return Location(self.spark, file_system.makeQualified(path).toString())

    def uri(self) -> str:
        """Return the path as a percent-encoded URI."""
        return self.resolve()[1].toUri().toASCIIString()

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, failing if it already exists."""
        file_system, path = self.resolve()
        if target.exists() or not file_system.rename(path, target.resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def resolve(self):
        """Return the Hadoop `FileSystem` and `Path` objects for this location."""
        path = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)
