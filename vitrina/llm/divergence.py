"""How a source's vocabulary differs from the other sources of its language, and from the language as a whole.

1. Tasks count terms per language and source for themselves, and Spark sums up what they found. A language keeps the
   terms that enough of its documents hold.
2. Each source is a column with its count of every kept term, 0 included. Terms are put in an order in which equal
   counts lie together, so a column is a few runs. Terms whose counts are equal in every source are one row from the
   start, and the rows of a large language are dealt out to many tasks.
3. Where the runs of two columns are cut at each other's bounds, both counts are the same all along a piece. A pair's
   divergence is the sum over these pieces: the divergence of one term times the terms in the piece.

A term's share in a group is p = 1 + floor(SCALE * (count + 1) / (N + V)), with N counts in all and V kept terms. Its
divergence from a share q is floor((p - q)**2 / q). All of it is exact, on integers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.tables import settled
from vitrina.llm.textbytes import LOWER

SCALE = 1_000_000_000
#: Terms are runs of letters: A to Z, taken as a to z, and everything outside ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Counts that a task holds before it hands them on; cells of the table of counts that a task turns into runs.
HELD_COUNTS, CELLS = 500_000, 400_000


class Vocabulary(NamedTuple):
    """terms: (lang, term, counts), one row per kept term; groups: (lang, source, n, v), each source with its N and its language's V."""

    terms: DataFrame
    groups: DataFrame


def counted(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often the term occurs, and in how many documents; a term can have several rows."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = LOWER.tobytes()
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, docs) in found.items():
                columns = [pa.repeat(lang, len(uses)), pa.repeat(source, len(uses)), pa.array(list(uses), pa.binary()).cast(pa.string()), pa.array(uses.values()), pa.array(map(docs.get, uses))]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
            found.clear()

        new = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
                terms = TERM.findall(text.as_py().encode().translate(lower))
                uses, docs = found[lang.as_py(), source.as_py()]
                new -= len(uses)
                uses.update(terms)
                docs.update(set(terms))
                new += len(uses)
                if new > HELD_COUNTS:
                    yield from held()
                    new = 0
        yield from held()

    return docs.select("lang", "source", "text").mapInArrow(over, "lang string, source string, term string, n bigint, docs bigint")


def vocabulary(docs: DataFrame, least_docs: int = 3) -> Vocabulary:
    """The terms that at least ``least_docs`` documents of a language hold, and all sources, also those without terms.

    ``docs`` has lang, source and text; null is an empty string in each. Repeated rows count as documents of their own.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    per_source = counted(docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = settled(per_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
                    .where(F.col("docs") >= least_docs).select("lang", "term", "counts"), "terms")
    totals = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("v"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0, ["n", "v"])
    return Vocabulary(terms, settled(groups, "sources"))


def shares(counts: np.ndarray, n: int, v: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether a run of equal counts ends at a row, and each row's share; a share is worked out once per run."""
    last = np.append(counts[1:] != counts[:-1], True)
    ends = np.flatnonzero(last)
    per_run = [1 + SCALE * (count + 1) // (n + v) for count in counts[ends].tolist()]
    return last, np.repeat(np.array(per_run, np.int64), np.diff(ends, prepend=-1))


def compared(rows: pa.Table, groups: pa.Table) -> pa.Table:
    """(lang, source, item, value) for every two sources: what these rows (counts, terms) add to their divergence; without rows, 0."""
    groups = groups.sort_by("source")
    names, sizes = groups.column("source").to_pylist(), list(zip(groups.column("n").to_pylist(), groups.column("v").to_pylist(), strict=True))
    number = {name: k for k, name in enumerate(names)}
    table, terms = np.zeros((len(names), max(rows.num_rows, 1)), np.int64), np.zeros(1, np.int64)
    if rows.num_rows:
        for k, counts in enumerate(rows.column("counts").to_pylist()):
            for own in counts:
                table[number[own["source"]], k] = own["n"]
        order = np.lexsort(table)
        table, terms = table[:, order], rows.column("terms").to_numpy()[order]
    reach = np.cumsum(terms)
    columns = [shares(row, n, max(v, 1)) for row, (n, v) in zip(table, sizes, strict=True)]
    out = []
    for a, (last_a, shares_a) in enumerate(columns):
        for b, (last_b, shares_b) in enumerate(columns[:a]):
            ends = np.flatnonzero(last_a | last_b)
            p, q, length = shares_a[ends], shares_b[ends], np.diff(reach[ends], prepend=0)
            square = (p - q) ** 2
            out += [(names[a], names[b], int((square // q * length).sum())), (names[b], names[a], int((square // p * length).sum()))]
    columns = [pa.array([row[k] for row in out], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))]
    return pa.table([pa.repeat(groups.column("lang")[0], len(out)), *columns], ["lang", "source", "item", "value"])


def source_pairs(found: Vocabulary) -> DataFrame:
    """(lang, source, item, value): how much ``source`` diverges from ``item``, every other source of its language."""
    parts = F.greatest(F.lit(1), F.ceil(F.max("v") * F.count("*") / CELLS)).cast("int")
    dealt = found.groups.groupBy("lang").agg(parts.alias("parts"))
    rows = (found.terms.groupBy("lang", "counts").agg(F.count("*").alias("terms")).join(dealt, "lang")
            .select("lang", F.pmod(F.xxhash64("counts"), "parts").cast("int").alias("part"), "counts", "terms"))
    groups = found.groups.join(dealt, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "source", "n", "v")
    return (rows.groupBy("lang", "part").cogroup(groups.groupBy("lang", "part")).applyInArrow(compared, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def leading_terms(found: Vocabulary, top: int = 200) -> DataFrame:
    """(lang, source, item, value, rank): the ``top`` terms that a source uses more than its language as a whole, most divergent first.

    Terms that diverge equally are ranked by their UTF-8 bytes.
    """
    whole = found.groups.groupBy("lang").agg(F.sum("n").alias("lang_n"))
    rows = found.terms.select("lang", "term", F.expr("aggregate(counts, 0L, (total, c) -> total + c.n)").alias("lang_count"), F.inline("counts"))
    rows = rows.withColumnRenamed("n", "count").join(found.groups, ["lang", "source"]).join(whole, "lang")
    share = f"1 + {SCALE} * cast({{0}} + 1 as decimal(20, 0)) div ({{1}} + v)"
    rows = rows.withColumns({"p": F.expr(share.format("count", "n")), "q": F.expr(share.format("lang_count", "lang_n"))}).where("p > q")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (rows.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
