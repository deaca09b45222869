"""A table that a stream adds to, one committed part per micro-batch.

A micro-batch that is run again after a stop finds its commit record and adds
nothing.  Every ``MERGED`` parts are put together, so that the table stays a few
parts however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import table_exists, write_once

MERGED = 64


class BatchTable:
    """The table under ``folder``; ``merge`` puts the rows of several parts together."""

    def __init__(self, spark: SparkSession, folder: str, schema: str,
                 merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.schema, self.merge = spark, folder, schema, merge

    def _name(self, kind: str, number: int) -> str:
        return f"{kind}-{number:09d}"

    def add(self, number: int, build: Callable[[], DataFrame]) -> DataFrame:
        """The rows of micro-batch ``number``, built and written unless an earlier run did so."""
        path = write_once(f"{self.folder}/{self._name('batch', number)}", self.spark,
                          lambda attempt: build().write.parquet(attempt))
        if (number + 1) % MERGED == 0:
            parts = self._parts()
            last = [parts[self._name("batch", k)] for k in range(number + 1 - MERGED, number + 1)]
            write_once(f"{self.folder}/{self._name('merged', number // MERGED)}", self.spark,
                       lambda attempt: self.merge(self._read(last)).write.parquet(attempt))
        return self._read([path])

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _parts(self) -> dict[str, str]:
        """Where each committed part lies; one short record per micro-batch is read."""
        if not table_exists(self.spark, f"{self.folder}/{self._name('batch', 0)}/_commit"):
            return {}
        records = self.spark.read.schema("attempt string").parquet(f"{self.folder}/*/_commit").collect()
        # Should a part have two records, the smaller name counts, as it does for whoever wrote it.
        return {r.attempt.split("/")[-2]: r.attempt for r in sorted(records, reverse=True)}

    def rows(self) -> DataFrame:
        """All rows added so far."""
        parts = self._parts()
        merged = [path for name, path in parts.items() if name.startswith("merged")]
        single = [path for name, path in parts.items() if name >= self._name("batch", len(merged) * MERGED)
                  and name.startswith("batch")]
        paths = merged + single
        return self._read(paths) if paths else self.spark.createDataFrame([], self.schema)
