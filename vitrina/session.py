"""Spark session defaults and the shared work folder.

Jobs that must write tables (typed copies, new catalog snapshots, audit logs,
CSV exports, stream sinks) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so written
tables survive the loss of any executor.  Only when the setting is absent, as
in a local test run, do we create a folder of our own and register it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Settings every vitrina job relies on.  AQE re-plans joins from runtime sizes
# (broadcast when a side turns out small, split skewed partitions otherwise);
# forcing skew handling keeps the split even when it costs an extra shuffle,
# because a hot article or client may hold a large share of all order lines.
DEFAULT_CONF = {
    # A join side is broadcast only when its size is known to be small: from
    # file statistics at planning time, or from the measured size of its
    # finished shuffle stage under AQE.  Larger sides use sort-merge joins.
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark remove the checkpoint files of intermediates nothing refers to
    # any more, so repeated replays do not fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "vitrina", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``.

    When the session has no checkpoint folder (a local run), a fresh one is
    made under the system temp folder and registered with the session.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="vitrina-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name that no earlier run used, under the shared root."""
    return f"{shared_root(spark)}/vitrina/{label}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the write of a table to ``path`` has finished.

    Spark leaves a ``_SUCCESS`` file when it commits a write.  Data files
    without it come from a write that was stopped half-way.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marker = hadoop.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def written_once(folder: str, spark: SparkSession) -> str | None:
    """Where the finished result under ``folder`` is, or None if there is none yet."""
    record = f"{folder}/_commit"
    if not table_exists(spark, record):
        return None
    return spark.read.schema("attempt string").parquet(record).agg({"attempt": "min"}).first()[0]


def write_once(folder: str, spark: SparkSession, build: Callable[[str], None]) -> str:
    """The finished result under ``folder``; built now unless an earlier run has done so.

    ``build`` writes to the new attempt folder it is given.  A commit record
    then names the attempt, so what a stopped run left behind, of the result
    or of the record, is neither read nor in the way.
    """
    if done := written_once(folder, spark):
        return done
    attempt = f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
    build(attempt)
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1) \
        .write.mode("append").parquet(f"{folder}/_commit")
    return written_once(folder, spark)
