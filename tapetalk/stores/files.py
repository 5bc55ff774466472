"""File operations used by the stores, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory identified by a path or a URI such as ``s3a://bucket/prefix``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._system.mkdirs(self._child(""))

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """List the direct children of a subdirectory in sorted order, excluding hidden entries."""
        if not self.has(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._child(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        staging_name = f"_draft-{uuid4().hex}"
        stream = self._system.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._reveal(staging_name, name)

    def create_parquet(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to a new subdirectory that is hidden from readers until the write completes."""
        staging_name = f"_draft-{uuid4().hex}"
        df.write.parquet(f"{self.path}/{staging_name}")
        self._reveal(staging_name, name)

    def _reveal(self, staging_name: str, name: str) -> None:
        target = self._child(name)
        self._system.mkdirs(target.getParent())
        if self.has(name) or not self._system.rename(self._child(staging_name), target):
            raise FileExistsError(f"{self.path}/{name}")
