"""Small-file I/O and directory listings on any Hadoop file system: local, HDFS or cloud."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the given relative path exists, or the folder itself by default."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or [] if it is missing."""
        if not self.exists(subfolder):
            return []
        return sorted(
            s.getPath().getName() for s in self._files.listStatus(self._at(subfolder))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last sorted name matching a glob, or None, without fetching the others."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._at(name))
        try:
            io_utils = getattr(self._jvm, "org.apache.commons.io.IOUtils")
            return json.loads(io_utils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Write a new JSON file."""
        self.create(name, json.dumps(content, indent=1).encode())

    def create(self, name: str, content: bytes) -> None:
        """Write a new file to a hidden path and rename it, so readers never see a partial write."""
        temp_path = self._at(f".pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._at(name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def stamp(self) -> str:
        """Return a fingerprint of the path, size and modification time for detecting rewrites."""
        if not self.exists():
            return self.path
        root = self._at("")
        size = self._files.getContentSummary(root).getLength()
        return f"{self.path} {size} {self._files.getFileStatus(root).getModificationTime()}"

    def remove_at_exit(self) -> None:
        """Mark a scratch folder created by this application for deletion on exit."""
        self._files.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Recursively delete a scratch folder created by this application."""
        self._files.delete(self._at(""), True)
        self._files.cancelDeleteOnExit(self._at(""))
