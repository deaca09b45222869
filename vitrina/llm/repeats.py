"""Exact removal of long byte strings that occur more than once in a corpus.

A byte goes if a string of 200 bytes covers it that also starts anywhere else. Comparing all suffixes of a
corpus would cost far more than reading it, so suffix arrays are built only where they can tell something:

1. In each string of 200 bytes, the 32-byte gram with the least hash is an anchor. Equal strings have equal
   anchors, so an anchor that occurs once proves all strings around it unique; that settles most of a text.
2. The context of an anchor spans all such strings. If an equal context occurs elsewhere, all of it goes.
3. What is left are the edges of repeated passages, where contexts share an anchor but differ. One context of
   each kind is dealt to a shard by its anchor. The shard's suffix array, refined as Larsson and Sadakane do
   (only suffixes that still tie are sorted again, by the ranks of their next part), shows which strings recur.
4. An anchor with very many contexts is dealt to several shards, whose strings then meet by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tables import settled
from vitrina.llm.textbytes import BASE, blocks, distinct, mix, span_hashes, utf8

LENGTH, GRAM = 200, 32
#: Contexts in a shard, about (small ones sort within a processor's cache); contexts of one anchor that a shard takes at most, about.
SHARD_CONTEXTS, ANCHOR_CONTEXTS = 512, 4096
POSITION_BITS = np.uint64(31)


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, in the order of the bytes; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position on."""
    total, width = eights(np.concatenate((data, np.zeros(GRAM, np.uint8)))), 8
    while width < GRAM:
        total = total[:-width] * (BASE + np.uint64(2 * width)) + total[width:]
        width *= 2
    return mix(total[: len(data)])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the first gram with the least hash in each string of ``length`` bytes within a text."""
    sizes = np.diff(offsets)
    if not len(data) or sizes.max() < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = gram_hashes(data)
    low = (hashes >> POSITION_BITS << POSITION_BITS) | np.arange(len(data), dtype=np.uint64)
    width, reach = length - GRAM + 1, 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: len(low) - width + reach], low[width - reach :])
    change = np.zeros(len(data) + 1, np.int8)
    long = sizes >= length
    change[offsets[:-1][long]] += 1
    change[offsets[1:][long] - length + 1] -= 1
    low = low[np.cumsum(change[: len(low)], dtype=np.int8) > 0]
    at = distinct((low & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64))
    return at, hashes[at]


def found_anchors(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, anchor, context, place) per anchor: hashes of the gram and its context; the context's start * 1024 + length."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            at, hashes = anchors(data, offsets, length)
            owner = np.searchsorted(offsets, at, "right") - 1
            starts, ends = np.maximum(at - length + GRAM, offsets[owner]), np.minimum(at + length, offsets[owner + 1])
            contexts = mix(span_hashes(data, starts, ends) + (at - starts).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(owner)), pa.array(hashes.view(np.int64)), pa.array(contexts.view(np.int64)),
                                              pa.array((starts - offsets[owner]) * 1024 + ends - starts)], ["doc_id", "anchor", "context", "place"])

    return docs.select("doc_id", "text").mapInArrow(over, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, anchor bigint, context bigint, place bigint")


def tied_suffixes(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """For each of the positions ``valid``, a number that equals another's just if the next ``length`` bytes are equal.

    ``length`` bytes from each of them lie within ``data``. The number is the rank in the suffix array.
    """
    first = eights(data)
    order = np.argsort(first)
    fresh = np.concatenate(([True], first[order][1:] != first[order][:-1]))
    rank = np.empty(len(data), np.int64)
    rank[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    tied = order[~(fresh & np.append(fresh[1:], True))]
    width = 8
    while width < length:
        step = min(width, length - width)
        tied = tied[tied + step < len(data)]
        key = rank[tied] * (len(data) + 1) + rank[tied + step]
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        fresh = np.concatenate(([True], key[1:] != key[:-1]))[: len(key)]
        old = rank[tied]
        group = np.flatnonzero(np.concatenate(([True], old[1:] != old[:-1]))[: len(old)])
        before = np.arange(len(tied)) - np.repeat(group, np.diff(np.append(group, len(tied))))
        rank[tied] = old + before[np.flatnonzero(fresh)][np.cumsum(fresh) - 1] if len(tied) else old
        tied = tied[~(fresh & np.append(fresh[1:], True)[: len(fresh)])]
        width += step
    return rank[valid]


def compare(rows: list[tuple[int, int, bool, bytes]], length: int) -> list[tuple[int, int, int, int | None]]:
    """Repeats among the contexts (document, start, whether other shards have more of its anchor, bytes) of one shard.

    Gives (document, start, end, None) for each repeated stretch, and (document, start, end, hash) for one occurrence
    of each string that may recur in another shard.
    """
    sizes = np.array([len(r[3]) for r in rows])
    first = np.cumsum(sizes) - sizes
    room = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(rows)), room)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(room) - room, room)
    valid = first[owner] + inner
    if not len(valid):
        return []
    data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
    rank = tied_suffixes(data, valid, length)
    _, names = np.unique(np.array([r[0] for r in rows]), return_inverse=True)
    place = (names[owner].astype(np.int64) << 40) + np.array([r[1] for r in rows])[owner] + inner
    order = np.argsort(rank)
    start = np.flatnonzero(np.concatenate(([True], rank[order][1:] != rank[order][:-1])))
    ordered = place[order]
    several = np.minimum.reduceat(ordered, start) != np.maximum.reduceat(ordered, start)
    repeated = np.empty(len(order), bool)
    repeated[order] = np.repeat(several, np.diff(np.append(start, len(order))))
    out: list[tuple[int, int, int, int | None]] = []
    hits = np.flatnonzero(repeated)
    if len(hits):
        breaks = np.flatnonzero((np.diff(hits) > 1) | (np.diff(owner[hits]) > 0)) + 1
        for a, b in zip(hits[np.append(0, breaks)].tolist(), hits[np.append(breaks, len(hits)) - 1].tolist(), strict=True):
            name, begin = rows[owner[a]][:2]
            out.append((name, begin + int(inner[a]), begin + int(inner[b]) + length, None))
    single = order[start[np.maximum.reduceat(np.array([r[2] for r in rows])[owner][order], start)]]
    for i, h in zip(single.tolist(), span_hashes(data, valid[single], valid[single] + length).view(np.int64).tolist(), strict=True):
        name, begin = rows[owner[i]][:2]
        out.append((name, begin + int(inner[i]), begin + int(inner[i]) + length, h))
    return out


def edge_repeats(touched: DataFrame, contexts: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end) of the repeats among contexts that share an anchor but differ."""
    kinds = contexts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    shards = max(1, -(-(kinds.agg(F.sum("kinds")).first()[0] or 0) // SHARD_CONTEXTS))
    parts = F.ceil(F.col("kinds") / F.lit(ANCHOR_CONTEXTS))
    dealt = (contexts.join(kinds, "anchor").withColumn("shard", F.pmod(F.xxhash64("anchor", F.pmod("context", parts)), F.lit(shards)))
             .groupBy("doc_id").agg(F.collect_list(F.struct("place", "shard", (parts > 1).alias("split"))).alias("wanted")))
    rows = touched.select("doc_id", F.col("text").cast("binary").alias("text")).join(dealt, "doc_id").select("doc_id", "text", F.explode("wanted").alias("w"))
    start, size = F.floor(F.col("w.place") / 1024).cast("int"), (F.col("w.place") % 1024).cast("int")
    cut = rows.select("w.shard", F.col("doc_id").cast("bigint").alias("doc_id"), start.cast("bigint").alias("start"), "w.split", F.substring("text", start + 1, size).alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("string", pa.int64())])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, []

        def done() -> pa.RecordBatch:
            found = compare(held, length) if held else []
            return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(4)], schema=schema)

        for batch in batches:
            for name, *row in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc_id", "start", "split", "text")), strict=True):
                if name != shard:
                    yield done()
                    shard, held = name, []
                held.append(row)
        yield done()

    found = settled(cut.repartition("shard").sortWithinPartitions("shard").mapInArrow(over, "doc_id bigint, start bigint, end bigint, string bigint"), "edges")
    single = found.where("string is not null")
    place = F.struct("doc_id", "start")
    across = single.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("string")
    return found.where("string is null").drop("string").union(single.join(across, "string").drop("string"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, spans, kept, kept_sha256) per row of ``docs`` (doc_id, text, ...), texts taken as UTF-8 bytes.

    spans: the maximal stretches (start, end) of bytes covered by a string of ``length`` bytes that starts anywhere
    else too; kept: the other bytes, joined, or null if nothing was removed, as the text then stands; kept_sha256 is
    set either way. ``length`` is at most 511. A null text is empty. Rows without a doc_id are left out, and doc_id is
    a unique integer.
    """
    if length > 511:  # a context of up to twice that shares a number with its place
        raise ValueError(f"length is {length}, but strings of at most 511 bytes can be compared")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    found = found_anchors(docs, length)
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    occurrences = settled(found.join(again, "anchor"), "anchors")
    contexts = settled(occurrences.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("one")).select("anchor", "context", "n", "one.*"), "contexts")
    near = occurrences.select("doc_id").distinct().withColumn("near", F.lit(True))
    marked = settled(docs.join(near, "doc_id", "left").select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.when(F.col("near"), F.col("text")).alias("text"), F.sha2(F.col("text").cast("binary"), 256).alias("whole")), "marked")
    touched = marked.where("text is not null")

    start = F.floor(F.col("place") / 1024)
    equal = occurrences.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"]).where(F.col("place") % 1024 >= length)
    spans = equal.select(F.col("doc_id").cast("bigint").alias("doc_id"), start.alias("start"), (start + F.col("place") % 1024).alias("end")).union(edge_repeats(touched, contexts, length))
    spans = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            merged, kept = [], []
            for text, own in zip(block.column("text").to_pylist(), block.column("spans").to_pylist(), strict=True):
                runs: list[dict[str, int]] = []
                for s in own:
                    if runs and s["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                    else:
                        runs.append(dict(s))
                merged.append(runs)
                kept.append(b"".join(text[a:b] for a, b in zip([0, *(r["end"] for r in runs)], [*(r["start"] for r in runs), len(text)], strict=True)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("n_bytes"), pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                              pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept])], ["doc_id", "n_bytes", "spans", "kept", "kept_sha256"])

    schema = f"doc_id {kind}, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary, kept_sha256 string"
    joined = settled(marked.join(spans, "doc_id", "left"), "spans")
    cut = joined.where("spans is not null").select("doc_id", "n_bytes", F.col("text").cast("binary").alias("text"), "spans").mapInArrow(over, schema)
    whole = joined.where("spans is null").select("doc_id", "n_bytes", F.array().cast("array<struct<start bigint, end bigint>>").alias("spans"), F.lit(None).cast("binary").alias("kept"), F.col("whole").alias("kept_sha256"))
    return cut.union(whole)
