"""Benchmark decontamination that also catches re-parameterised questions.

A leaked question often comes with other numbers and names. So texts are compared as templates: numbers,
names and units become typed placeholders, and every window of five template words is hashed. Windows of
the benchmark and of the corpus meet in a hash join. A document holds an item if it has nearly all of the
item's words around windows that both have, or many in a row, and if it fills the slots consistently: where the item repeats a value, so
must the document. Templates repeat within texts, so slots are compared only where item and document are aligned.
Items that differ in their values alone are found as one.

A capital at the beginning of a sentence may belong to a name or to any word. So texts are read twice, with
these words as they are and as names, and a document that holds an item by either reading holds it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tables import settled
from vitrina.llm.textbytes import LOWER, blocks, distinct, shingle_hashes, span_hashes, utf8, word_spans

WINDOW_WORDS, LEAST_COVER, LEAST_CONSISTENCY = 5, 0.8, 0.8
#: Words in a row that are enough, whatever their share of the item.
LEAST_RUN = 30
#: Slots of the table that tells a task which windows may belong to the benchmark.
FILTER_SLOTS = 1 << 24

#: What a template word stands for: itself, a number, a unit after a number, a name (a capitalised word).
WORD, NUMBER, UNIT, NAME = range(4)
UNITS = "km cm mm m kg mg g lb lbs oz ml l ms s min h hour hours minute minutes second seconds day days week weeks month months year years mile miles foot feet inch inches meter meters metre metres dollar dollars euro euros cent cents percent".split()

BYTES = np.arange(256)
DIGIT = (BYTES >= 48) & (BYTES < 58)
CAPITAL = (BYTES >= 65) & (BYTES < 91)
#: Letters, digits and every byte of a character beyond ASCII.
INSIDE = DIGIT | CAPITAL | (BYTES >= 97) & (BYTES < 123) | (BYTES >= 128)


@dataclass
class Template:
    """The words of some texts: hashes of the words themselves and, by reading, of what they stand for; which fill slots by both
    readings, and which by the second only; and each text's first word."""

    values: np.ndarray
    hashes: tuple[np.ndarray, np.ndarray]
    slots: np.ndarray
    openers: np.ndarray
    first: np.ndarray


def template(column: pa.Array) -> Template:
    """Cut texts into template words. Case and punctuation don't count, but for points and commas in a number."""
    data, offsets = utf8(column)
    digit, inside = DIGIT[data], INSIDE[data]
    point = np.flatnonzero(((data == 44) | (data == 46))[1:-1] & digit[:-2] & digit[2:]) + 1
    numeric = digit.copy()
    numeric[point] = inside[point] = True
    cuts = np.flatnonzero(numeric[1:] != numeric[:-1]) + 1
    starts, ends, first = word_spans(inside, offsets, cuts)
    after_c3 = np.concatenate(([False], data[:-1] == 0xC3))[: len(data)]
    accented = after_c3 & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)  # the capitals from A with grave to thorn
    capital = CAPITAL[data[starts]] | np.append(accented, False)[starts + 1]
    lowered = LOWER[data] + accented.astype(np.uint8) * np.uint8(32)
    hashes = span_hashes(lowered, starts, ends)
    follows = np.zeros(len(starts), bool)  # one space after the word before
    follows[1:] = (starts[1:] - ends[:-1] == 1) & (data[ends[:-1].clip(max=max(len(data) - 1, 0))] == 32)
    follows[first[:-1][first[:-1] < len(starts)]] = False
    number = digit[starts]
    near_number = np.concatenate(([False], number[:-1]))[: len(starts)] & (follows | np.concatenate(([False], starts[1:] == ends[:-1]))[: len(starts)])
    unit_data, unit_offsets = utf8(pa.array(UNITS))
    unit = near_number & np.isin(hashes, span_hashes(unit_data, unit_offsets[:-1], unit_offsets[1:]))
    kinds = np.select([number, unit, capital & follows], [NUMBER, UNIT, NAME], WORD)
    openers = capital & (kinds == WORD)
    inner = np.where(kinds > WORD, kinds.astype(np.uint64), hashes)
    return Template(hashes, (inner, np.where(openers, np.uint64(NAME), inner)), kinds > WORD, openers, first)


def windowed(rows: DataFrame, key: str, size: int, wanted: np.ndarray | None) -> DataFrame:
    """(key, reading, hash) for every window of the texts, or every one whose bit in ``wanted`` is set."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = template(block.column("text"))
            for reading, own in enumerate(words.hashes):
                hashes, first = shingle_hashes(own, words.first, size)
                found = np.arange(len(hashes))
                if wanted is not None:
                    slot = hashes % np.uint64(FILTER_SLOTS)
                    found = np.flatnonzero(wanted[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & np.uint8(1))
                owner = np.searchsorted(first, found, "right") - 1
                yield pa.RecordBatch.from_arrays([block.column(key).take(pa.array(owner)), pa.array(np.full(len(found), reading, np.int32)), pa.array(hashes[found].view(np.int64))], [key, "reading", "hash"])

    return rows.select(key, "text").mapInArrow(over, f"{key} {rows.schema[key].dataType.simpleString()}, reading int, hash bigint")


@dataclass
class Text:
    """One text by one reading: its words' values and what they stand for, which of them fill slots, which only may, and the hashes of its windows."""

    values: np.ndarray
    words: np.ndarray
    slots: np.ndarray
    openers: np.ndarray
    windows: np.ndarray


def readings(column: pa.Array, size: int) -> list[tuple[Text, ...]]:
    """Each text by both readings."""
    words, out = template(column), []
    for own, openers in zip(words.hashes, (np.zeros_like(words.openers), words.openers), strict=True):
        windows, first = shingle_hashes(own, words.first, size)
        out.append([Text(words.values[a:b], own[a:b], words.slots[a:b], openers[a:b], windows[c:d])
                    for a, b, c, d in zip(words.first[:-1], words.first[1:], first[:-1], first[1:], strict=True)])
    return list(zip(*out, strict=True))


def covered(item: Text, doc: Text, seen: np.ndarray, place: np.ndarray) -> tuple[float, int]:
    """The share of an item's words that the document has in the same order, and the most of them in a row.

    ``seen`` are windows that both have, and ``place`` where the document has them. A word between two such windows
    counts if it stands at its distance from either.
    """
    word, same = np.arange(len(item.words)), np.zeros(len(item.words), bool)
    before = np.searchsorted(seen, word, "right") - 1
    for side in (before, before + 1):
        window = side.clip(0, len(seen) - 1)
        at = (place[window] + word - seen[window]).clip(0, len(doc.words) - 1)
        same |= (side == window) & (doc.words[at] == item.words)
    breaks = np.flatnonzero(~np.concatenate(([False], same, [False])))
    return float(same.mean()), int(np.diff(breaks).max()) - 1


def best_occurrence(item: Text, doc: Text, size: int) -> tuple[float, int, float]:
    """(cover, run, consistency) of an item in a document.

    Each offset at which a window of the item stands in the document may be an occurrence. There, each window of the
    item meets its equal nearest to that offset, so words put in or left out don't break the occurrence. The most
    consistent one counts. A word that only may be a name says nothing where it just meets itself.
    """
    order = np.argsort(doc.windows, kind="stable")
    ranked = doc.windows[order]
    low, high = np.searchsorted(ranked, item.windows), np.searchsorted(ranked, item.windows, "right")
    seen = np.flatnonzero(high > low)
    if not len(seen):
        return 0.0, 0, 0.0
    counts = (high - low)[seen]
    ends = np.cumsum(counts)
    starts = ends - counts
    own = np.repeat(seen, counts)
    met = order[np.arange(ends[-1]) + np.repeat(low[seen] - starts, counts)]
    keys = own * len(doc.windows) + met  # ascending
    inside = np.arange(min(size, len(item.values)))
    offsets, often = np.unique(met - own, return_counts=True)

    def placed(offset: int) -> np.ndarray:
        aim = seen + offset
        after = np.searchsorted(keys, seen * len(doc.windows) + aim.clip(0, len(doc.windows) - 1))
        before, after = np.maximum(after - 1, starts), np.minimum(after, ends - 1)
        return met[np.where(np.abs(met[before] - aim) < np.abs(met[after] - aim), before, after)]

    cover, run = covered(item, doc, seen, placed(offsets[np.argmax(often)]))
    words = seen[:, None] + inside
    slots = (item.slots | item.openers)[words]
    if not slots.any():
        return cover, run, 1.0
    own_values, wanted = np.unique(item.values, return_inverse=True)
    sure = np.isin(np.arange(len(own_values)), wanted[item.slots])
    wanted = wanted[words][slots]
    doc_values, values = np.unique(doc.values, return_inverse=True)
    best = 0.0
    for offset in offsets[np.argsort(-often, kind="stable")]:
        pairs = distinct(wanted * len(doc_values) + values[placed(offset)[:, None] + inside][slots])
        value, first, partners = np.unique(pairs // len(doc_values), return_index=True, return_counts=True)
        telling = sure[value] | (partners > 1) | (doc_values[pairs[first] % len(doc_values)] != own_values[value])
        best = max(best, float(np.mean(partners[telling] == 1)) if telling.any() else 1.0)
        if best == 1:
            break
    return cover, run, best


def compared(pairs: DataFrame, size: int) -> DataFrame:
    """(doc_id, item_id, cover, run, consistency) by each reading for each row of (doc_id, item_id, text, item_text)."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            both = zip(readings(block.column("item_text"), size), readings(block.column("text"), size), strict=True)
            found = [[best_occurrence(i, d, size) for i, d in zip(item, doc, strict=True)] for item, doc in both]
            for own in zip(*found, strict=True):
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("item_id"), *(pa.array(v, t) for v, t in zip(zip(*own, strict=True), (pa.float64(), pa.int32(), pa.float64()), strict=True))], ["doc_id", "item_id", "cover", "run", "consistency"])

    kinds = ", ".join(f"{k} {pairs.schema[k].dataType.simpleString()}" for k in ("doc_id", "item_id"))
    return pairs.select("doc_id", "item_id", "text", "item_text").mapInArrow(over, f"{kinds}, cover double, run int, consistency double")


def item_groups(benchmark: DataFrame) -> DataFrame:
    """(item_id, text, group_id) of every item; those with equal templates that repeat their values alike share a group."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, groups = template(block.column("text")), []
            for a, b in itertools.pairwise(words.first):
                _, at, number = np.unique(words.values[a:b], return_index=True, return_inverse=True)
                own = hashlib.blake2b(words.hashes[0][a:b].tobytes() + at[number].tobytes(), digest_size=8)
                groups.append(int.from_bytes(own.digest(), "little", signed=True))
            yield pa.RecordBatch.from_arrays([block.column("item_id"), block.column("text"), pa.array(groups, pa.int64())], ["item_id", "text", "group_id"])

    return benchmark.select("item_id", "text").mapInArrow(over, f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, text string, group_id bigint")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, cover: float = LEAST_COVER, consistency: float = LEAST_CONSISTENCY) -> DataFrame:
    """(doc_id, item_id, cover, run, consistency, item_ids) for each document that holds a benchmark item.

    cover: share of the item's words that the document has in the same order; run: the most of them in a row;
    consistency: share of the item's slot values that always meet one and the same value in the best occurrence (1
    without slots). item_id stands for all items of its group (see ``item_groups``), which item_ids lists; it's the least of them. An item or a document of
    fewer than ``size`` words has its whole template as one window. Null and empty texts hold nothing. Rows without
    an id are left out; repeated rows count once.

    Every document that shares a window with an item is compared with it: where changed words are spread evenly,
    a single window may be all that an item and its copy have in common. Which windows the benchmark has is sent to the tasks as a bitmap of fixed size, so only windows that may
    match are shuffled; the hash join then tells which texts to compare.
    """
    docs, benchmark = docs.where("doc_id is not null"), benchmark.where("item_id is not null")
    benchmark = settled(item_groups(benchmark).groupBy("group_id").agg(F.min(F.struct("item_id", "text")).alias("item"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
                        .select("item.*", "item_ids"), "items")
    items = windowed(benchmark, "item_id", size, None).distinct().cache()
    slots = items.select(F.pmod("hash", F.lit(FILTER_SLOTS)).alias("slot")).distinct().toArrow().column("slot").to_numpy()
    wanted = np.zeros(FILTER_SLOTS // 8, np.uint8)
    np.bitwise_or.at(wanted, slots >> 3, (1 << (slots & 7)).astype(np.uint8))
    found = windowed(docs, "doc_id", size, wanted).distinct()
    near = settled(found.join(items, ["reading", "hash"]).select("doc_id", "item_id").distinct(), "pairs")
    pairs = docs.select("doc_id", "text").join(near, "doc_id").join(benchmark.select("item_id", F.col("text").alias("item_text")), "item_id")
    held = compared(pairs, size).where(((F.col("cover") >= cover) | (F.col("run") >= LEAST_RUN)) & (F.col("consistency") >= consistency))
    best = held.groupBy("doc_id", "item_id").agg(F.max(F.struct("cover", "run", "consistency")).alias("best")).select("doc_id", "item_id", "best.*")
    return best.join(benchmark.select("item_id", "item_ids"), "item_id").select("doc_id", *best.columns[1:], "item_ids")
