"""Folders on any file system that Spark can reach, and removing what nobody needs any more.

Files are removed only if this process has written them, nobody has read them as current for a
while, and no reader holds them. What other processes have left is reported instead, for whoever
looks after the storage.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import path_join, run_id


class Folder:
    """A folder with helpers for small files, stored DataFrames and clean-up."""

    _written: set[str] = set()  # every DataFrame folder that this process has written

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path_join(self.root, name))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, name: str) -> list[str]:
        """What the subfolder ``name`` holds, in order; nothing if it doesn't exist."""
        path, fs = self._path(name)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def modified(self, name: str) -> float:
        """Seconds since 1970 at which ``name`` was last written."""
        path, fs = self._path(name)
        return fs.getFileStatus(path).getModificationTime() / 1000

    def exists(self, name: str) -> bool:
        path, fs = self._path(name)
        return bool(fs.exists(path))

    def read_text(self, name: str) -> str:
        path, fs = self._path(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small file that appears whole; False if there is one of that name already."""
        draft, fs = self._path(f"{name}.{run_id()}.draft")
        stream = fs.create(draft)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        path, _ = self._path(name)
        published = not fs.exists(path) and fs.rename(draft, path)
        if not published:
            fs.delete(draft, False)
        return bool(published)

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        """Store ``df`` as Parquet in the new subfolder ``name`` and return its path."""
        path = path_join(self.root, name)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        self._written.add(path)
        return path

    @contextmanager
    def hold(self, paths: Iterable[str], hours: float = 24) -> Iterator[None]:
        """Keep ``paths`` from being removed while the block runs, for ``hours`` at most."""
        name = f"holds/{run_id()}.json"
        self.publish_text(name, json.dumps({"paths": list(paths), "until": time.time() + 3600 * hours}))
        try:
            yield
        finally:
            path, fs = self._path(name)
            fs.delete(path, False)

    def remove(self, paths: Iterable[str]) -> list[str]:
        """Remove the ``paths`` that this process has written and nobody holds; return the others."""
        holds = [json.loads(self.read_text(f"holds/{n}")) for n in self.names("holds") if n.endswith(".json")]
        held = {p for h in holds if h["until"] > time.time() for p in h["paths"]}
        left = []
        for path in paths:
            if path in self._written and path not in held:
                where, fs = self._path(path[len(self.root) + 1 :])
                fs.delete(where, True)
                self._written.discard(path)
            else:
                left.append(path)
        return left
