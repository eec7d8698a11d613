"""Small-file operations on whichever Hadoop file system a path belongs to."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file system path resolved with the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def file_sizes(self) -> Iterator[tuple[str, str, int]]:
        """Yield the URI, relative path and size in bytes of every file at or under this path,
        including hidden files. The path may be a glob."""
        for match in self._file_system.globStatus(self._path) or ():
            base_dir = (
                match.getPath() if match.isDirectory() else match.getPath().getParent()
            )
            prefix = base_dir.toUri().toString()
            files = self._file_system.listFiles(match.getPath(), True)
            while files.hasNext():
                file = files.next()
                uri = file.getPath().toUri().toString()
                yield uri, uri.removeprefix(prefix).lstrip("/"), file.getLen()

    def make_folder(self) -> str:
        """Create the directory and return its fully qualified URI."""
        self._file_system.mkdirs(self._path)
        return self._file_system.makeQualified(self._path).toUri().toString()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> bool:
        self._file_system.mkdirs(target._path.getParent())
        return self._file_system.rename(self._path, target._path)

    def delete(self) -> None:
        self._file_system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
