"""Current tables that are replaced as a whole, all behind one pointer.

Every version of a table is a folder of its own that is never changed. A small state file names the current
folder of each table; a commit writes the next state file, numbered one higher, in a single step that fails if
another writer took that number. Readers thus see all of a change or none of it, and an interrupted job leaves
the tables as they were. Works on any storage that Spark can write.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class PublishedTables:
    """The published tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _latest(self) -> int:
        """Number of the current state; 0 if nothing was ever published."""
        folder = self._path(f"{self.root}/state")
        if not self._files.exists(folder):
            return 0
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return max((int(name[:-5]) for name in names if name.endswith(".json")), default=0)

    def state(self) -> dict[str, dict]:
        """For each current table its ``folder`` and what was noted about it."""
        number = self._latest()
        if not number:
            return {}
        return json.loads(self.spark.read.text(f"{self.root}/state/{number:010d}.json", wholetext=True).first()[0])

    def read(self, name: str) -> DataFrame:
        """The current version of table ``name``."""
        return self.spark.read.parquet(f"{self.root}/{self.state()[name]['folder']}")

    def write(self, name: str, rows: DataFrame, **notes) -> dict[str, dict]:
        """Write a new version of a table without making it current; pass the result to ``commit``."""
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        return {name: {"folder": folder, **notes}}

    def commit(self, written: dict[str, dict], drop: tuple[str, ...] = ()) -> None:
        """Make written versions current and forget the tables in ``drop``, all at once.

        Raises FileExistsError if another job commits at the same time; the tables are then as that job left them.
        """
        number = self._latest()
        current = self.state() if number else {}
        following = {name: entry for name, entry in current.items() if name not in drop} | written
        draft = self._path(f"{self.root}/drafts/{uuid.uuid4().hex}.json")
        final = self._path(f"{self.root}/state/{number + 1:010d}.json")
        self._files.mkdirs(final.getParent())
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps(following), "utf-8"))
        stream.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise FileExistsError(f"{final} was committed by another job")
