"""Near-duplicate documents by MinHash: one permutation, optimal densification, banded buckets.

1. Each text becomes its set of word shingles, hashed. One pass over the set gives the whole signature: the
   hash range is cut into bins, and a bin keeps its least hash. An empty bin borrows from the first filled
   one in a random order of its own, which keeps signatures of short texts as telling as those of long ones.
2. Six bins make a band, and texts that agree in a band share a bucket. With 48 bands, a pair at the
   threshold of 0.8 misses every bucket once in two million times. Texts with equal sets are one entry here.
3. In a bucket, every entry is linked to the least one only, a star, so a bucket of n gives n - 1 links, not
   n * n / 2. Groups connected by such links hold every pair that shares a bucket.
4. Within a group, full shingle sets decide. Every member is compared with one of them, the centre. Those that are
   like it are linked already; only the others must be compared with the rest of the group. So a large group of
   near copies costs in proportion to its size. All of this is done in tasks of bounded size, and each task reports
   only as many links as join its members.
5. Links connect the final components, each named by its least document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tables import components, likely_in, settled
from vitrina.llm.textbytes import BASE, LOWER, WHITE_SPACE, blocks, distinct, mix, shingle_hashes, span_hashes, utf8, word_spans

BANDS, ROWS = 48, 6
BINS = BANDS * ROWS
#: Sets with fewer filled bins are short texts.
FEW_BINS = 17
#: Shingles compared in one task of a group, about.
TASK_SHINGLES = 1 << 18


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; A-Z count as a-z."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, first = word_spans(~WHITE_SPACE[data], offsets)
    hashes, first = shingle_hashes(span_hashes(data, starts, ends), first, size)
    return [distinct(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS least hashes per set; sets aren't empty."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    every = np.concatenate(sets)
    bins = ((every >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    cell = owner * BINS + bins  # ascends, as the sets do
    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    out, filled = np.zeros(len(sets) * BINS, np.uint64), np.zeros(len(sets) * BINS, bool)
    out[cell[first]], filled[cell[first]] = every[first], True
    order = np.random.default_rng(1).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)  # in which each bin looks for a donor
    empty, step = np.flatnonzero(~filled), 0
    few = (filled.reshape(-1, BINS).sum(1) < FEW_BINS)[empty // BINS]
    borrow_from_few(out, cell[first], empty[few], np.argsort(order, axis=1))
    empty = empty[~few]
    while len(empty):
        donor = empty - empty % BINS + order[empty % BINS, step]
        found = filled[donor]
        out[empty[found]] = out[donor[found]]
        empty, step = empty[~found], step + 1
    return out.reshape(-1, BINS)


def borrow_from_few(out: np.ndarray, full: np.ndarray, empty: np.ndarray, turn: np.ndarray) -> None:
    """Fill ``empty`` cells of sets with few ``full`` ones: going through the full cells is shorter than looking for one at random."""
    begin, end = (np.searchsorted(full, empty - empty % BINS + k) for k in (0, BINS))
    best, donor = np.full(len(empty), BINS), np.zeros(len(empty), np.int64)
    for k in range(int((end - begin).max(initial=0))):
        own = full[np.minimum(begin + k, end - 1)]
        now = turn[empty % BINS, own % BINS]
        sooner = now < best
        best[sooner], donor[sooner] = now[sooner], own[sooner]
    out[empty] = out[donor]


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One hash per band; bands at different places never agree."""
    parts = signature.reshape(-1, BANDS, ROWS)
    total = np.tile(np.arange(BANDS, dtype=np.uint64), (len(parts), 1))
    for k in range(ROWS):
        total = total * BASE + parts[:, :, k]
    return mix(total)


def sketched(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands) per row; bands is empty where the text has no words."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, set_id bigint, bands array<bigint>"

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = shingle_sets(block.column("text"), size)
            counts = np.array([len(s) for s in sets])
            ids = np.array([int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets])
            full = [s for s in sets if len(s)]
            bands = band_hashes(signatures(full)).view(np.int64).ravel() if full else np.empty(0, np.int64)
            offsets = np.concatenate(([0], np.cumsum((counts > 0) * BANDS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(counts), pa.array(ids), pa.ListArray.from_arrays(offsets, bands)], ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select("doc_id", "text").mapInArrow(over, schema)


def alike(members: list[tuple[int, bool, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links that connect the members (id, to be compared with all, set) exactly as all pairs at or over the threshold would."""
    sizes = np.array([len(m[2]) for m in members])
    every, owner = np.concatenate([m[2] for m in members]), np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
    uses = np.diff(np.append(first, len(every)))
    keys, first, uses = every[first[uses > 1]], first[uses > 1], uses[uses > 1]
    joined, out = np.arange(len(members)), []
    for i, (name, compared, own) in enumerate(members):
        if not compared or not len(keys):
            continue
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        at = at[keys[at] == own]
        if 100 * len(at) < percent * len(own):
            continue  # too few of its shingles occur elsewhere
        n = uses[at]
        places = np.arange(int(n.sum())) + np.repeat(first[at] - np.cumsum(n) + n, n)
        common = np.bincount(owner[places], minlength=len(members))
        for j in np.flatnonzero((100 * common >= percent * (sizes[i] + sizes - common)) & (joined != joined[i])):
            if joined[j] != joined[i]:
                out.append((name, members[j][0]))
                joined[joined == joined[j]] = joined[i]
    return out


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text, ...).

    Two texts are linked if their sets of ``shingle_words``-word shingles have at least ``percent`` percent
    of their union in common. A shorter text has its whole word sequence as its one shingle. component_id is
    the least doc_id that links lead to. A text without words, or null, is linked with nothing. Rows without a
    doc_id can't be named and are left out; repeated rows of a doc_id each get their row. doc_id is an integer.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = settled(sketched(docs, shingle_words), "sketches")
    entries = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    bands = sketches.select(F.explode("bands").alias("band"), "set_id")
    buckets = bands.groupBy("band").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most")
    stars = bands.join(buckets.select("band", "least"), "band").where("set_id != least").select("least", "set_id").distinct()
    groups = components(stars).select(F.col("node").alias("set_id"), F.col("component").alias("group_id"))
    members = settled(sketches.select("set_id", "doc_id", "n_shingles").join(groups, "set_id").join(entries, "set_id")
                      .where("doc_id = first_id").select("doc_id", "group_id", "n_shingles").dropDuplicates(["doc_id"]), "members")
    links = linked(docs.where(likely_in(members, "doc_id")), members, shingle_words, percent)
    named = components(links).select(F.col("node").alias("first_id"), "component")
    return (sketches.select("doc_id", "n_shingles", "set_id").join(entries.join(named, "first_id", "left"), "set_id", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def linked(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between members (doc_id, group_id, n_shingles) of a group whose full sets are alike.

    A large group is dealt into parts by a hash. The centre meets every part in a task of its own, and so does,
    later, each part of the members that aren't like the centre. No task holds more than about twice TASK_SHINGLES.
    """
    parts = lambda chosen: F.ceil(F.sum(F.when(chosen, F.col("n_shingles"))) / F.lit(TASK_SHINGLES)).cast("int")
    hashed, every = F.xxhash64("doc_id"), lambda n: F.sequence(F.lit(0), n - 1)
    groups = members.groupBy("group_id").agg(F.min("doc_id").alias("centre"), parts(F.lit(True)).alias("parts"))
    members, centre = members.join(groups, "group_id"), F.col("doc_id") == F.col("centre")
    own = F.when(centre, every(F.col("parts"))).otherwise(F.array(F.pmod(hashed, "parts").cast("int")))
    dealt = members.select("doc_id", "group_id", F.explode(own).alias("part"), centre.alias("compared"))
    near = settled(compared(docs, dealt.withColumn("task", F.xxhash64("group_id", "part")), shingle_words, percent), "links")

    like_centre = near.select(F.col("b").alias("doc_id"), F.lit(False).alias("far"))
    others = members.where(~centre).join(like_centre, "doc_id", "left").withColumn("far", F.coalesce("far", F.lit(True)))
    counts = others.groupBy("group_id").agg(parts(F.col("far")).alias("far_parts"), F.coalesce(parts(~F.col("far")), F.lit(0)).alias("near_parts"))
    others = others.join(counts.where("far_parts > 0"), "group_id")
    own = F.when(F.col("far"), F.pmod(hashed, "far_parts")).otherwise(F.col("far_parts") + F.pmod(hashed, F.greatest("near_parts", F.lit(1)))).cast("int")
    met = F.when(F.col("far"), every(F.col("far_parts") + F.col("near_parts"))).otherwise(every(F.col("far_parts")))
    dealt = (others.withColumn("own", own).select("doc_id", "group_id", "own", F.explode(met).alias("other"))
             .select("doc_id", F.xxhash64("group_id", F.least("own", "other"), F.greatest("own", "other")).alias("task"), (F.col("own") <= F.col("other")).alias("compared")))
    return near.union(compared(docs, dealt, shingle_words, percent))


def compared(docs: DataFrame, dealt: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) found in each task of ``dealt`` (doc_id, task, compared), in which the rows ``compared`` meet all others."""
    rows = docs.join(dealt, "doc_id").select("task", "doc_id", "compared", "text").repartition("task").sortWithinPartitions("task", "doc_id")
    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, {}

        def done() -> pa.RecordBatch:
            links = alike(list(held.values()), percent) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], schema=arrow)

        for block in blocks(batches):
            for row_task, doc_id, compared, own in zip(*(block.column(c).to_pylist() for c in ("task", "doc_id", "compared")), shingle_sets(block.column("text"), shingle_words), strict=True):
                if row_task != task:
                    yield done()
                    task, held = row_task, {}
                held[doc_id] = (doc_id, compared, own)
        yield done()

    return rows.mapInArrow(over, "a bigint, b bigint")
