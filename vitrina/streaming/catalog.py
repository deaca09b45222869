"""Keep the product catalog current from the change feed read as a stream.

Each micro-batch is handled in ``foreachBatch``:

1. requests already seen (equal ``seq``) are dropped by an anti join against
   the requests committed so far, so a repeated delivery, in a later
   micro-batch or after a restart, is applied once;
2. the articles the new requests touch are replayed from the starting
   catalog with all their requests, by batch id and seq, so late rows
   (earlier batches arriving after later ones) land where they belong and
   nothing is dropped for lateness; articles never interact, so the rest of
   the catalog is carried over as it is;
3. the new catalog, the new requests, the audit entries of changes not
   logged before and the current verdicts of the touched requests are
   written under a fresh attempt folder, and a commit record naming that
   attempt is written last.

A micro-batch whose commit record exists is skipped, so a batch re-run after
a failure changes nothing twice; an attempt without a commit record is never
read.  Once the whole feed has been processed the catalog equals the batch
replay of the same feed.  Parquet has no MERGE, so each micro-batch writes a
complete catalog version; a table format with MERGE would write only the
touched rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import changes
from ..session import table_exists
from ..sources.schemas import TYPED
from ..sources.tables import typed
from .feeds import read_feed


class CatalogStream:
    """The state folder of one catalog stream and its micro-batch handler."""

    def __init__(self, spark: SparkSession, state_dir: str, base_products: DataFrame,
                 product_logs: DataFrame | None = None):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.base_products = base_products
        self.product_logs = product_logs
        self.commits_dir = f"{self.state_dir}/commits"

    def _commits(self) -> list:
        """Committed micro-batches as (epoch, attempt) rows, one per micro-batch."""
        if not table_exists(self.spark, self.commits_dir):
            return []
        return sorted(self.spark.read.parquet(self.commits_dir).collect(),
                      key=lambda r: r["epoch"])

    def _union(self, attempts: list[str], name: str, schema=None) -> DataFrame | None:
        frames = []
        for attempt in attempts:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            frames.append(reader.parquet(f"{attempt}/{name}"))
        return reduce(DataFrame.unionByName, frames) if frames else None

    def catalog(self) -> DataFrame:
        """The catalog as of the last committed micro-batch."""
        commits = self._commits()
        if not commits:
            return self.base_products
        return self.spark.read.schema(TYPED["products"]).parquet(
            f"{commits[-1]['attempt']}/catalog")

    def audit(self) -> DataFrame | None:
        return self._union([c["attempt"] for c in self._commits()], "audit")

    def rejected(self) -> DataFrame | None:
        """The latest verdict of each refused request."""
        verdicts = self._union([c["attempt"] for c in self._commits()], "verdicts")
        if verdicts is None:
            return None
        latest = verdicts.groupBy("seq").agg(
            F.max_by(F.struct(*changes.REJECT_COLUMNS), F.col("epoch")).alias("v"))
        return latest.select("v.*").where(F.col("reason").isNotNull())

    def process(self, batch: DataFrame, epoch: int) -> None:
        commits = self._commits()
        if any(c["epoch"] == epoch for c in commits):
            return
        attempts = [c["attempt"] for c in commits]
        attempt = f"{self.state_dir}/epochs/epoch-{epoch:09d}/attempt-{uuid.uuid4().hex[:12]}"
        seen = self._union(attempts, "requests", TYPED["product_changes"])
        incoming = typed(batch, "product_changes").dropDuplicates(["seq"])
        if seen is not None:
            incoming = incoming.join(seen.select("seq"), "seq", "left_anti")
        incoming.write.parquet(f"{attempt}/requests")
        new = self.spark.read.schema(TYPED["product_changes"]).parquet(f"{attempt}/requests")
        every = new if seen is None else seen.unionByName(new)

        touched = new.select("article").distinct()
        history = every.join(touched, every["article"].eqNullSafe(touched["article"]),
                             "left_semi")
        start = self.base_products.join(touched, "article", "left_semi")
        result = changes.replay(start, history, self.product_logs)

        previous = self.catalog()
        current = previous.join(touched, "article", "left_anti").unionByName(result.snapshot)
        current.write.parquet(f"{attempt}/catalog")
        entries = result.audit_entries()
        logged = self.audit()
        if logged is not None:
            entries = entries.join(logged.select("log_id"), "log_id", "left_anti")
        entries.write.parquet(f"{attempt}/audit")
        verdicts = result.requests.select(
            *[F.col(c) for c in changes.REJECT_COLUMNS], F.lit(epoch).alias("epoch"))
        verdicts.write.parquet(f"{attempt}/verdicts")
        result.release()
        self.spark.createDataFrame([(epoch, attempt)], "epoch long, attempt string") \
            .write.mode("append").parquet(self.commits_dir)


def start_catalog_stream(spark: SparkSession, stream: CatalogStream, source_dir: str,
                         checkpoint_dir: str, file_filter: str | None = None,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         processing_time: str = "30 seconds") -> StreamingQuery:
    feed = read_feed(spark, "product_changes", source_dir, file_filter, max_files_per_trigger)
    writer = (feed.writeStream.foreachBatch(stream.process)
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()
