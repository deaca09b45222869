"""Product names that differ by a few typos, to find products entered twice.

``k`` typos touch at most ``k`` of the parts that a name is cut into.  So every name is
listed under what is left when any ``k`` of its ``k + 2`` parts are taken out, and looks
for names listed under the same text at about the same places.  No pair is missed.

In a catalog where thousands of names share all but the model, many unlike names meet so.
A typo changes few letters and few pairs of neighbouring letters, so two 64-bit marks per
name tell nearly all of these apart while they are joined.  The names themselves decide
about the rest.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_space


@cache
def places(length: int, longer: int, most: int) -> list[tuple[str, list[tuple[int, int]]]]:
    """Where what is left of a name of ``length`` characters can stand in one ``longer`` by so many.

    Each entry has a label for the parts taken out, and the places of the others.  Up to
    ``most`` typos in the parts taken out move the parts behind them.
    """
    parts = most + 2
    cuts = [length * k // parts for k in range(parts + 1)]
    found = []
    for out in itertools.combinations(range(parts), most):
        for moves in itertools.product(range(-most, most + 1), repeat=most):
            if sum(moves) != longer or sum(map(abs, moves)) > most:
                continue
            shifts = [sum(move for part, move in zip(out, moves, strict=True) if part < k) for k in range(parts)]
            kept = [(cuts[k] + shifts[k], cuts[k + 1] + shifts[k]) for k in range(parts) if k not in out]
            if all(start >= 0 and end <= length + longer for start, end in kept) and (entry := (f"{length} {out} ", kept)) not in found:
                found.append(entry)
    return found


def listed_under(name: str, most: int) -> set[str]:
    """What is left of ``name`` without ``most`` of its parts."""
    size = most + 2
    cuts = [len(name) * k // size for k in range(size + 1)]
    parts = [name[a:b] for a, b in itertools.pairwise(cuts)]
    return {f"{len(name)} {out} " + "".join(p for k, p in enumerate(parts) if k not in out)
            for out in itertools.combinations(range(size), most)}


def looked_up(name: str, most: int) -> set[str]:
    """What names within ``most`` typos that are no longer than ``name`` can be listed under."""
    return {label + "".join([name[start:end] for start, end in kept])
            for longer in range(min(most, len(name)) + 1)
            for label, kept in places(len(name) - longer, longer, most)}


@cache
def bit(text: str) -> int:
    return 1 << hashlib.blake2b(text.encode(), digest_size=1).digest()[0] % 64


def mark(texts: Iterable[str]) -> int:
    """64 bits, each telling whether an odd number of the texts fall on it."""
    bits = 0
    for text in texts:
        bits ^= bit(text)
    return bits - (1 << 64) if bits >> 63 else bits


def keyed(names: DataFrame, max_typos: int, listed: bool) -> DataFrame:
    """``(key, one, letters, pairs)``: what each name is listed under or looks up, with its hash and marks."""
    keys_of = listed_under if listed else looked_up

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = []
                for one, name in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns), strict=True):
                    padded = f"\0{name}\0"
                    own = one, mark(name), mark(map("".join, itertools.pairwise(padded)))
                    rows += [(int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest(), "little", signed=True), *own)
                             for key in keys_of(name, max_typos)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                 ["key", "one", "letters", "pairs"])

    # A few names give a lot of work, so they are spread whatever their size.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (names.select(F.xxhash64("name").alias("one"), "name").repartition(tasks, "name")
            .mapInArrow(over, "key bigint, one bigint, letters bigint, pairs bigint"))


def similar_product_names(products: DataFrame, max_typos: int = 2) -> DataFrame:
    """``(name, articles, similar_names)`` for each name that several products share or that is like another.

    Names are compared without surrounding white space and regardless of case.  A
    typo is one character (code point) too many, missing or other.
    """
    named = products.where(F.col("product_name").isNotNull() & F.col("article").isNotNull()) \
        .select(F.lower(strip_space(F.col("product_name"))).alias("name"), "article")
    names = named.groupBy("name").agg(F.array_sort(F.collect_list("article")).alias("articles"))
    plain = named.select("name").distinct()

    def differing(column: str) -> Column:
        return F.bit_count(F.col(f"a.{column}").bitwiseXOR(F.col(f"b.{column}")))

    # A typo changes two letters at most, and four pairs of neighbours.
    alike = (differing("letters") <= 2 * max_typos) & (differing("pairs") <= 4 * max_typos)
    a, b = (keyed(plain, max_typos, listed).alias(side) for side, listed in (("a", False), ("b", True)))
    met = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.one") != F.col("b.one")) & alike)
           .select(F.least("a.one", "b.one").alias("one"), F.greatest("a.one", "b.one").alias("two")).distinct())
    one, two = (plain.select(F.xxhash64("name").alias(c), F.col("name").alias(f"{c}_name")) for c in ("one", "two"))
    typos = F.levenshtein("one_name", "two_name", max_typos)
    pairs = met.join(one, "one").join(two, "two").withColumn("typos", typos).where("typos >= 0")
    both = pairs.select(F.explode(F.array(F.struct(F.col("one_name").alias("name"), F.col("two_name").alias("other"), "typos"),
                                          F.struct(F.col("two_name").alias("name"), F.col("one_name").alias("other"), "typos"))).alias("p")).select("p.*")
    similar = both.groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("typos", F.col("other").alias("name")))).alias("found"))
    listed = F.transform("found", lambda s: F.struct(s["name"].alias("name"), s["typos"].alias("typos")))
    none = F.array().cast("array<struct<name:string,typos:int>>")
    return (names.join(similar, "name", "left").where(F.col("found").isNotNull() | (F.size("articles") > 1))
            .select("name", "articles", F.coalesce(listed, none).alias("similar_names")))
