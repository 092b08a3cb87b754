"""Basic file operations on the cluster's configured Hadoop file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._new_path(self.path).getFileSystem(hadoop_conf)

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._resolve(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._resolve(name))
            if self.exists(name)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def greatest_number(self, name: str, suffix: str = "") -> int:
        """Return the highest eight-digit file number in a subfolder, or 0 if there is none."""
        matcher = re.compile(rf"(\d{{8}}){re.escape(suffix)}").fullmatch
        return max(
            (int(match[1]) for match in map(matcher, self.names(name)) if match),
            default=0,
        )

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        with closing(self._file_system.create(self._resolve(name), False)) as stream:
            stream.write(text.encode())

    def publish(self, staged_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, failing if the target exists."""
        source = self._resolve(staged_name)
        target = self._resolve(name)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise FileExistsError(f"{self.path}/{name} was taken by another writer")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._resolve(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._file_system.delete(self._resolve(name), True)
