"""Versioned output directories that become visible to readers only once committed."""

import json
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

MANIFEST = "_manifest.json"


class Versions:
    """Manage the version directories of one output on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._path(self._root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _numbers(self) -> list[int]:
        root = self._path(self._root)
        entries = self._files.listStatus(root) if self._files.exists(root) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            (int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name)),
            reverse=True,
        )

    def folder(self, version: int) -> str:
        """Return the directory path for a version."""
        return f"{self._root}/v{version:06d}"

    def next_number(self) -> int:
        """Return the next version number, skipping those used by both committed and uncommitted writes."""
        return max(self._numbers(), default=0) + 1

    def commit(self, version: int, manifest: Mapping) -> None:
        """Commit a version by writing its manifest to a temporary file and renaming it into place."""
        temp_path, manifest_path = (
            self._path(f"{self.folder(version)}/{MANIFEST}{suffix}")
            for suffix in (".draft", "")
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps({**manifest, "version": version}).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, manifest_path):
            raise OSError(f"Could not commit {self.folder(version)}.")

    def latest(self) -> dict | None:
        """Return the manifest of the latest committed version, or None if nothing has been committed."""
        for version in self._numbers():
            manifest_path = self._path(f"{self.folder(version)}/{MANIFEST}")
            if self._files.exists(manifest_path):
                stream = self._files.open(manifest_path)
                try:
                    return json.loads(stream.readAllBytes())
                finally:
                    stream.close()
        return None
