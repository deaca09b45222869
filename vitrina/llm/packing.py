"""Packing tokenised documents into training sequences, neighbours in content next to each other.

A document's tokens, hashed to random vectors and averaged, place it in a space of three dimensions. The
Hilbert curve through that space visits alike documents one after the other. Documents are dealt out by
ranges of the curve, sorted along it, and laid end to end; a sequence is full when the next token wouldn't
fit, so only the last one of a range is short. It is cut into powers of two, which need no padding.

Tokenising is most of the work. The tokenizer drops white space and never joins across it, so a text's
tokens are those of its words, and each Python process tokenises a word only once, also over several tasks.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrina.llm.textbytes import LOWER, WHITE_SPACE, blocks, distinct, mix, span_hashes, utf8, word_spans

SEQUENCE_TOKENS, END_OF_TEXT = 4096, 2
DIMENSIONS, BITS = 3, 12
#: Documents per range that show where to cut the curve, about; words a task remembers at most.
SAMPLE_ROWS, KNOWN_WORDS = 100, 500_000
WORDS_AT_ONCE = 2_000

ALNUM = np.zeros(256, bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
#: ASCII marks at which a word may be cut after a letter or digit: all but the apostrophe, which begins endings like 's.
MARK = ~ALNUM & ~WHITE_SPACE & (np.arange(256) > 32) & (np.arange(256) < 127) & (np.arange(256) != 39)


class WordTokenizer:
    """Token ids of whole texts, from a tokenizer whose tokens never reach across white space."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint16)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text starts in it (one more entry ends the last)."""
        data, offsets = utf8(column)
        data = LOWER[data]
        cuts = np.flatnonzero(MARK[data[1:]] & ALNUM[data[:-1]]) + 1
        starts, ends, first = word_spans(~WHITE_SPACE[data], offsets, cuts)
        hashes = span_hashes(data, starts, ends)
        self.learn(data, starts, ends, hashes)
        at = np.searchsorted(self.keys, hashes)
        counts = self.counts[at]
        sums = np.concatenate(([0], np.cumsum(counts)))
        places = np.arange(sums[-1]) + np.repeat(self.starts[at] - sums[:-1], counts)
        ids, first = self.ids[places], sums[first]
        special = sorted({i for token in self.special for i in pc.indices_nonzero(pc.match_substring(column, token)).to_pylist()})
        return self.whole(column, special, ids, first) if special else (ids, first)

    def whole(self, column: pa.Array, rows: list[int], ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``encode``'s result with these rows tokenised as whole texts: the strings of special tokens in them reach across words."""
        self.tokenizer.encode_special_tokens = False
        texts = np.split(ids, first[1:-1])
        for row, encoded in zip(rows, self.tokenizer.encode_batch_fast(column.take(pa.array(rows)).to_pylist(), add_special_tokens=False), strict=True):
            texts[row] = np.array(encoded.ids, ids.dtype)
        return np.concatenate(texts), np.cumsum([0, *map(len, texts)])

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Tokenise the words that aren't known yet."""
        order = np.argsort(hashes)
        order = order[np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))[: len(order)]]
        if len(self.keys) + len(order) > KNOWN_WORDS:
            self.forget()
        near = np.minimum(np.searchsorted(self.keys, hashes[order]), len(self.keys) - 1)
        new = order[self.keys[near] != hashes[order]] if len(self.keys) else order
        if not len(new):
            return
        raw, self.tokenizer.encode_special_tokens = data.tobytes(), True
        words, ids = list(zip(starts[new].tolist(), ends[new].tolist(), strict=True)), []
        for k in range(0, len(words), WORDS_AT_ONCE):  # what the tokenizer says about a word takes much more room than its ids
            encoded = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in words[k : k + WORDS_AT_ONCE]], add_special_tokens=False)
            ids += [e.ids for e in encoded]
        counts = np.array([len(i) for i in ids])
        keys = np.concatenate((self.keys, hashes[new]))
        places = np.concatenate((self.starts, len(self.ids) + np.cumsum(counts) - counts))
        counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, np.array([i for own in ids for i in own], np.uint16)))
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.counts = keys[order], places[order], counts[order]


@functools.lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer, with the words it has learned; Spark runs many tasks in one Python process."""
    return WordTokenizer(path)


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points with one column of ``bits``-bit coordinates per dimension.

    Level by level, from the coarsest: the cell's Gray code rank is the next digit of the key, and the rest of
    the coordinates is reflected or swapped into the frame of that cell.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] & bit, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def tokenised(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, place, ids) per row: where on the curve it lies, with ties spread by id, and its 16-bit token ids."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        vectors = np.random.default_rng(1).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
        for block in blocks(batches):
            ids, first = words.encode(block.column("text"))
            ids = np.insert(ids, first[1:], END_OF_TEXT)
            first = first + np.arange(len(first))
            means = np.add.reduceat(vectors[ids], first[:-1]) / np.diff(first)[:, None]
            cells = ((np.clip(means, -1, 1) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
            names = block.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy()
            place = hilbert_keys(cells) << 20 | (mix(names.view(np.uint64)) >> np.uint64(44)).astype(np.int64)
            data = pa.Array.from_buffers(pa.binary(), block.num_rows, [None, pa.py_buffer((first * 2).astype(np.int32)), pa.py_buffer(ids.astype("<u2"))])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(place), data], ["doc_id", "place", "ids"])

    return docs.select("doc_id", "text").mapInArrow(over, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, place bigint, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) per piece of a document of ``docs`` (doc_id, text, ...).

    ``tokenizer`` is the path of a tokenizer file, the same on every machine. A document is its tokens and the
    end-of-text token, so null and empty texts are that one token. Sequences hold ``length`` tokens, or a smaller
    power of two at the end of a range; none needs padding. Strings of the tokenizer's special tokens get their ids. ids are 32-bit little-endian. Repeated rows are packed
    like any others, and so are rows without a doc_id. ``length`` is a power of two.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLE_ROWS * partitions / max(docs.count(), 1))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    weighed = tokenised(sample, tokenizer).select("place", F.length("ids").alias("bytes")).toArrow().sort_by("place")
    reach = np.cumsum(weighed.column("bytes").to_numpy())
    cuts = distinct(weighed.column("place").to_numpy()[np.searchsorted(reach, reach[-1] * np.arange(1, partitions) / partitions)]) if len(reach) else np.empty(0, np.int64)

    part = F.size(F.filter(F.lit(cuts.tolist()).cast("array<bigint>"), lambda c: c <= F.col("place")))  # each range is a task of its own
    rows = tokenised(docs, tokenizer).withColumn("part", part)
    rows = rows.repartitionById(partitions, "part").sortWithinPartitions("part", "place", "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used = TaskContext.get().partitionId() << 33, 0
        open_pieces: list[tuple] = []  # of the sequence that isn't full yet
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3

        def batch(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pieces], t) for k, t in enumerate(types)], names)

        for block in blocks(batches, "ids"):
            done: list[tuple] = []
            for name, own in zip(block.column("doc_id").to_pylist(), block.column("ids"), strict=True):
                ids, start = np.frombuffer(own.as_buffer(), "<u2"), 0
                while start < len(ids):
                    taken = min(length - used, len(ids) - start)
                    open_pieces.append((name, start, taken, ids[start : start + taken].astype("<u4").tobytes(), len(ids), sequence, used))
                    start, used = start + taken, used + taken
                    if used == length:
                        done += open_pieces
                        open_pieces, sequence, used = [], sequence + 1, 0
            yield batch(done)
        yield batch(in_powers_of_two(open_pieces, used, sequence))

    return rows.select("doc_id", "ids").mapInArrow(over, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def in_powers_of_two(pieces: list[tuple], total: int, sequence: int) -> list[tuple]:
    """The pieces of one short sequence, cut anew into sequences whose lengths are the powers of two in ``total``."""
    out, room, offset = [], 1 << total.bit_length() >> 1, 0
    for name, start, size, ids, tokens, _, _ in pieces:
        at = 0
        while at < size:
            taken = min(room - offset, size - at)
            out.append((name, start + at, taken, ids[4 * at : 4 * (at + taken)], tokens, sequence, offset))
            at, offset = at + taken, offset + taken
            if offset == room:
                total -= room
                sequence, room, offset = sequence + 1, 1 << total.bit_length() >> 1, 0
    return out
