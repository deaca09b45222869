"""Intermediate tables in the shared folder, a filter that spares large rows a join, and connected components over a table of links."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import new_run_folder

#: Bits of the map that ``likely_in`` looks keys up in: 1 MB. Spark builds it in buckets of 2**15 bits.
MAP_BITS = 1 << 23


def settled(frame: DataFrame, label: str) -> DataFrame:
    """``frame``, written as Parquet to the shared folder and read back.

    That cuts the lineage: a lost executor costs the reading of some files, not the work before them.
    """
    spark = frame.sparkSession
    folder = new_run_folder(spark, label)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def likely_in(keys: DataFrame, column: str) -> Column:
    """Whether a row's ``column`` may be among that of ``keys``: true for all that are, and for few others while ``keys`` has fewer rows than the map has bits.

    Large rows that it rules out needn't be shuffled to be joined with ``keys``. The map's size doesn't depend on ``keys``.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(MAP_BITS)) + 1
    buckets = keys.groupBy(F.bitmap_bucket_number(slot).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros((MAP_BITS >> 15, 1 << 12), np.uint8)
    for bucket in buckets:
        bits[bucket.n - 1] = np.frombuffer(bucket.bits, np.uint8)
    held = keys.sparkSession.sparkContext.broadcast(bits.ravel())

    def look(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy() - 1
        return pd.Series((held.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return F.pandas_udf(look, "boolean")(slot)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the two-column table ``links``; a component is named by its least node.

    Rounds of large-star and small-star steps hang every node on its least known neighbour until nothing
    changes; their number grows with the logarithm of the longest chain. Only links move, and a node with very
    many links is a skewed join key that Spark splits. Null ends and links of a node to itself are left out.
    """
    a, b = (links[c] for c in links.columns)
    edges = settled(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("m")).select("high", F.least("high", "m").alias("m"))
        large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low")).union(least).distinct()
        edges = settled(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low")).distinct()
