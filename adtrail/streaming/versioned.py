"""Tables published as numbered, complete versions.

Version ``n`` is written to its own attempt folder ``<root>/<n>-<attempt>``
and counts as published once Spark's commit protocol has written the
folder's ``_SUCCESS`` marker, so a reader choosing the highest published
version never sees a partly written table.  Publishing a version that is
already published (a replayed batch) keeps the published copy; an attempt
that died half-way is left untouched and a new attempt is written beside
it.  By default nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class AttemptFolders:
    """Numbered folders ``<root>/<n>-<attempt>``, each complete once it has
    a ``_SUCCESS`` marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: list[str] = []

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def complete(self) -> dict[int, str]:
        """Number -> path of one complete attempt, for every complete number."""
        jvm, path, fs = self._fs()
        found: dict[int, str] = {}
        if not fs.exists(path):
            return found
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            number, _, _ = name.partition("-")
            if not number.isdigit():
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.setdefault(int(number), f"{self.root}/{name}")
        return found

    def write(self, df: DataFrame, number: int) -> str:
        """Write ``df`` as ``number`` unless a complete attempt exists; return
        the path of the complete attempt."""
        existing = self.complete().get(number)
        if existing:
            return existing
        target = f"{self.root}/{number:012d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(target)
        self.written.append(target)
        return target

    def forget(self, keep: int) -> None:
        """Delete the files of the attempts that this instance wrote, but for the newest ``keep``.

        The ``_SUCCESS`` markers stay, so the numbers still count as complete.
        """
        jvm, _, fs = self._fs()
        while len(self.written) > keep:
            for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(self.written.pop(0))):
                if status.getPath().getName() != "_SUCCESS":
                    fs.delete(status.getPath(), True)


class VersionedTable:
    """A table under ``root`` whose versions are numbered by batch id.

    With ``keep`` (at least 2, as a version is built from the one before), a
    version that this instance wrote goes once ``keep`` newer ones are
    published.  Readers that may take longer than that need a larger number.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None, keep: int | None = None):
        if keep is not None and keep < 2:
            raise ValueError(f"keep must be at least 2, got {keep}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.folders = AttemptFolders(spark, root)
        self.keep = keep

    def versions(self) -> list[int]:
        """Published version numbers, ascending."""
        return sorted(self.folders.complete())

    def latest_version(self, before: int | None = None) -> int | None:
        """The highest published version, or the highest below ``before``."""
        candidates = [v for v in self.versions() if before is None or v < before]
        return candidates[-1] if candidates else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.folders.complete()[version])

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The highest published version (below ``before``), or an empty
        frame of the table's schema, or None without a schema."""
        version = self.latest_version(before)
        if version is not None:
            return self.read(version)
        if self.schema is not None:
            return self.spark.createDataFrame([], self.schema)
        return None

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Publish ``df`` as ``version`` and return the published table."""
        published = self.folders.write(df, version)
        if self.keep is not None:
            self.folders.forget(self.keep)
        return self.spark.read.parquet(published)
