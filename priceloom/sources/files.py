"""Lightweight file operations on any file system that Spark can access (local, HDFS or an object store)."""

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a fully qualified, percent-encoded Hadoop URI to an Arrow URI."""
    scheme, _, rest = hadoop_uri.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest if rest.startswith('//') else '//' + rest}"


def arrow_location(hadoop_uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, for tasks that open files directly."""
    return FileSystem.from_uri(to_arrow_uri(hadoop_uri))


class Folder:
    """A directory on a Hadoop file system. Intended for listings and small metadata files, not for data."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self.location = location
        self._spark = spark
        self._jvm = sc._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def split(self) -> tuple["Folder", str]:
        """Return the parent directory and this directory's base name."""
        path = self._system.makeQualified(self._path)
        return Folder(self._spark, path.getParent().toString()), path.getName()

    def names(self, subdir: str = ".", hidden: bool = False) -> list[str]:
        """Return the sorted entry names of this directory or ``subdir``, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._new_path(self._path, subdir))
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def size_bytes(self, subdir: str = ".") -> int:
        return self._system.getContentSummary(
            self._new_path(self._path, subdir)
        ).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._new_path(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent directories as needed. Fails if the target already exists."""
        source = self._new_path(self._path, name)
        target = self._new_path(self._path, new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise FileExistsError(f"cannot publish {self.location}/{new_name}")

    def merge(self, name: str, new_name: str) -> None:
        """Rename a directory or, if the target exists, recursively move the entries missing from the target."""
        if not self.has(new_name):
            self.rename(name, new_name)
        elif self._system.getFileStatus(self._new_path(self._path, name)).isDirectory():
            for entry in self.names(name, hidden=True):
                self.merge(f"{name}/{entry}", f"{new_name}/{entry}")

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
