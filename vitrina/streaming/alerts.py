"""Alerts on guessed passwords, raised while login attempts arrive.

A login's third rejection in a row gives one alert, however long the run gets.
Whether an attempt is the third of its run depends on the three attempts before
it, none more than ``pause_days`` before the next.  So an attempt that arrives,
late or not, can only change alerts of its login within the following three
pauses.  Each micro-batch looks at those alone, in the part of the history that
lies around them.

The log of alerts is only ever added to.  A row raises an alert (``change`` 1) or
withdraws one that a late attempt has disproved (-1); the alerts that stand are
those whose changes sum to 1.  Passwords are compared and then dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.access import rejection_runs, resolve_attempts
from .batches import BatchTable
from .feeds import read_feed

ALERT = "attempt_id bigint, login string, attempt_time timestamp_ntz, run_start timestamp_ntz"
ALERT_COLUMNS = ["attempt_id", "login", "attempt_time", "run_start"]


def _standing(log: DataFrame) -> DataFrame:
    """The log with one row per alert whose changes do not cancel out."""
    return log.groupBy(ALERT_COLUMNS).agg(F.sum("change").alias("change")).where(F.col("change") != 0)


class LoginAlerts:
    """Attempts seen and alerts raised so far, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame, roles: DataFrame,
                 run: int = 3, pause_days: int = 30):
        self.users, self.roles, self.run, self.pause_days = users, roles, run, pause_days
        self.attempts = BatchTable(
            spark, f"{folder}/attempts",
            "attempt_id bigint, attempt_time timestamp_ntz, login string, rejected boolean, period bigint",
            lambda rows: rows.repartitionByRange("period").sortWithinPartitions("period"))
        self.log = BatchTable(spark, f"{folder}/alerts", f"{ALERT}, change bigint", _standing)

    def _with_period(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the number of the pause-long period that their attempt falls in."""
        day = F.datediff(F.col("attempt_time").cast("date"), F.lit("1970-01-01").cast("date"))
        return rows.withColumn("period", F.floor(day / F.lit(self.pause_days)).cast("bigint"))

    def process(self, arrived: DataFrame, epoch: int) -> None:
        """Add a micro-batch of attempts, and what it changes about the alerts."""
        def resolved() -> DataFrame:
            rows = resolve_attempts(arrived, self.users, self.roles, "login")
            return self._with_period(rows.withColumn("rejected", ~F.col("accepted"))) \
                .select("attempt_id", "attempt_time", "login", "rejected", "period")

        new = self.attempts.add(epoch, resolved)
        self.log.add(epoch, lambda: self._changes(new))

    def _changes(self, new: DataFrame) -> DataFrame:
        first, last = new.agg(F.min("period"), F.max("period")).first()
        around = F.sequence(F.col("period") - self.run, F.col("period") + self.run)
        near = (new.select("login", "period", F.explode(around).alias("near")).distinct()
                .groupBy("login", F.col("near").alias("period"))
                .agg(F.max(F.col("near") >= F.col("period")).alias("open")))
        history = self.attempts.rows() if first is None else self.attempts.rows().where(
            F.col("period").between(first - self.run, last + self.run))
        found = rejection_runs(history.join(near, ["login", "period"], "left_semi"), self.run, self.pause_days)
        known = self.log.rows().withColumn("change", -F.col("change"))
        both = self._with_period(found.withColumn("change", F.lit(1).cast("bigint")).unionByName(known))
        return _standing(both.join(near.where("open"), ["login", "period"], "left_semi"))

    def alerts(self) -> DataFrame:
        """``(attempt_id, login, attempt_time, run_start)`` of the alerts that stand."""
        return _standing(self.log.rows()).select(ALERT_COLUMNS)


def watch_logins(spark: SparkSession, alerts: LoginAlerts, source_dir: str, checkpoint_dir: str,
                 file_filter: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Take in all attempts that have arrived in ``source_dir`` since the last call."""
    attempts = read_feed(spark, "login_attempts", source_dir, file_filter, max_files_per_trigger)
    typed = attempts.where(~F.coalesce("as_guest", F.lit(False)) & F.col("login").isNotNull())
    (typed.dropDuplicates(["attempt_id"]).writeStream.foreachBatch(alerts.process)
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())
