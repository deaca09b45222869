"""Per-key "latest earlier value" scans that stay parallel for hot keys.

A window partitioned by the key alone would put every row of a hot key (one
article may carry a large share of all change requests) into a single task.
Instead the scan runs in levels:

1. rows are cut into buckets of ``bucket_width`` consecutive order values,
   and a window over ``(key, bucket)`` finds the latest earlier value inside
   each bucket; such a partition holds at most ``bucket_width`` rows when the
   order values are unique per key;
2. each ``(key, bucket)`` is summarised by its last value (a map-side
   combined aggregation), and the same scan over those summaries carries the
   last value of all earlier buckets forward.  Buckets are bucketed in turn,
   so only the last level puts all of a key in one window, with one row per
   ``bucket_width ** LEVELS`` order values (16 million by default).

The two results are joined back on ``(key, bucket)``: one summary row per
bucket, so the join cannot multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_folder

DEFAULT_BUCKET_WIDTH = 4096
LEVELS = 2


def in_ranges(frame: DataFrame, *order: str) -> DataFrame:
    """``frame`` sorted into ascending ranges of ``order``, with each row's range in column ``range``.

    A key with very many rows spans several ranges, so windows over the range
    and the key stay small.  The bounds are sampled anew wherever the plan runs
    this twice: derive everything that must agree from one use of the result.
    """
    return frame.repartitionByRange(*order).withColumn("range", F.spark_partition_id())


def numbered(frame: DataFrame, group: str, *order: str) -> DataFrame:
    """``frame`` plus ``place``, each row's number from 0 within its ``group``, and ``size``, that group's rows.

    Rows are sorted into ranges over all groups, so a large group spans many
    tasks, and written to the shared folder with their number in the range.
    Only the counts per range and group are summed up in order.  ``frame`` is
    read twice (once to find the ranges); rows equal in ``order`` get
    different places, in no fixed order.  A NULL group is a group too.
    """
    spark = frame.sparkSession
    folder = new_run_folder(spark, "numbered")
    (frame.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    rows = spark.read.parquet(folder).withColumn("range", F.shiftright("row", 33))
    parts = rows.groupBy("range", F.col(group).alias("own")).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy("own")
    earlier = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("range").alias("part"), "own", F.sum("n").over(every).alias("size"),
                         (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.join(parts, (F.col("range") == F.col("part")) & F.col(group).eqNullSafe(F.col("own")))
            .withColumn("place", F.col("row") + F.col("shift"))
            .select(*frame.columns, "place", "size"))


def last_before(frame: DataFrame, keys: list[str], order: str, payload: Column,
                out: str, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                levels: int = LEVELS) -> DataFrame:
    """``frame`` plus column ``out``: the payload of the nearest earlier row.

    Earlier means a smaller ``order`` value within the same ``keys``; rows
    whose payload is NULL are skipped.  ``order`` must be a non-negative
    integer column, unique within each key, and the keys must not be NULL.
    """
    bucket, local, summary, carry = (f"_{out}_bucket", f"_{out}_local",
                                     f"_{out}_last", f"_{out}_carry")
    value = f"_{out}_value"
    staged = frame.withColumns({
        bucket: F.floor(F.col(order) / F.lit(bucket_width)).cast("bigint"),
        value: payload,
    })
    within = (Window.partitionBy(*keys, bucket).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    staged = staged.withColumn(local, F.last(F.col(value), ignorenulls=True).over(within))
    summaries = staged.groupBy(*keys, bucket).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias(summary))
    if levels > 1:
        summaries = last_before(summaries, keys, bucket, F.col(summary), carry,
                                bucket_width, levels - 1)
    else:
        across = (Window.partitionBy(*keys).orderBy(bucket)
                  .rowsBetween(Window.unboundedPreceding, -1))
        summaries = summaries.withColumn(
            carry, F.last(F.col(summary), ignorenulls=True).over(across))
    summaries = summaries.drop(summary)
    return (staged.join(summaries, [*keys, bucket])
            .withColumn(out, F.coalesce(F.col(local), F.col(carry)))
            .drop(bucket, local, carry, value))
