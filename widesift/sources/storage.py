"""Read and write small control files on any Hadoop file system configured for the cluster."""

import json
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


class HadoopPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, as resolved by the cluster."""
        return self._fs.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._fs.isFile(self._path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if this is not a directory."""
        if not self.is_folder():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith("."))

    def read_record(self) -> dict | None:
        """Read a JSON object, or return ``None`` if the file is missing, truncated or corrupt."""
        if not self.is_file():
            return None
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        except Py4JJavaError as error:
            # Checksummed file systems detect a truncated record before the JSON parser does.
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return None
        finally:
            stream.close()

    def write_record(self, record: dict) -> None:
        """Write a JSON object. A partial write fails to parse, so readers treat it as missing."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(json.dumps(record).encode()))
        finally:
            stream.close()

    def publish_record(self, record: dict) -> None:
        """Write JSON to a new path by renaming a temp file, so partial writes are never visible."""
        temp_path = join(
            self._path.getParent().toString(), f".{self._path.getName()}.draft"
        )
        temp_file = HadoopPath(self._spark, temp_path)
        temp_file.write_record(record)
        if not self._fs.rename(temp_file._path, self._path):
            raise OSError(f"Could not publish {self.uri()}")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the caller just wrote."""
        self._fs.delete(self._path, True)


def count_sequential_files(
    path_for_index: Callable[[int], HadoopPath], min_count: int = 0
) -> int:
    """Count files numbered consecutively from 0, using exponential search."""
    count, step = min_count, 1
    while step:
        if path_for_index(count + step - 1).is_file():
            count, step = count + step, step * 2
        else:
            step //= 2
    return count
