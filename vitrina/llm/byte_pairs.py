"""Byte-level BPE: texts to token ids and back, with every merge replayed over many words at once.

1. The tokenizer's pattern splits texts into words. No merge reaches across, so a text's ids are those of its
   words, and a process works out each word only once, also over several tasks.
2. The new words of a slice of the corpus are laid end to end, one token per byte. An index leads from each
   pair of neighbouring tokens to all its places; pairs that merge into the same token share an entry.
3. Merges are applied in rank order, each at all its places from left to right. A merge changes only the pairs
   with its two neighbours, and only those are entered into the index anew.
"""

from __future__ import annotations

import base64
import functools
import itertools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vitrina.llm.textbytes import blocks

#: How texts split into words: English contractions, then runs of letters, of numbers, of other marks, and white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a process remembers at most; rows that it decodes at a time.
KNOWN_WORDS, DECODED_ROWS = 400_000, 500


@functools.lru_cache(1)
def tokens_of(path: str) -> dict[int, bytes]:
    """The bytes of each token id."""
    with open(path, "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


class Merges:
    """The tokens of a rank file (a token in Base64 and its id on each line) and the pairs that merge into them."""

    def __init__(self, path: str) -> None:
        self.ids = {token: i for i, token in tokens_of(path).items()}
        self.end = max(self.ids.values()) + 1  # stands between words, and for what a merge has used up
        self.joined: list[dict[int, int]] = [{} for _ in range(self.end + 1)]  # by first token, then by second
        for token, i in self.ids.items():
            for k in range(1, len(token)):
                if (a := self.ids.get(token[:k])) is not None and (b := self.ids.get(token[k:])) is not None:
                    self.joined[a][b] = i

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word."""
        end, joined, byte = self.end, [pairs.get for pairs in self.joined], [self.ids[bytes((k,))] for k in range(256)]
        tokens = [end]
        for word in words:
            tokens += [byte[k] for k in word]
            tokens.append(end)
        before, after = list(range(-1, len(tokens) - 1)), list(range(1, len(tokens) + 1))
        places: list[list[int]] = [[] for _ in range(end)]
        for i, (a, b) in enumerate(itertools.pairwise(tokens)):
            if (merged := joined[a](b)) is not None:
                places[merged].append(i)
        for merged, found in enumerate(places):
            follows = joined[merged]
            for i in sorted(found):
                j = after[i]
                if joined[tokens[i]](tokens[j]) != merged:
                    continue  # an earlier merge has taken one of the two
                h, k = before[i], after[j]
                tokens[i], tokens[j], after[i], before[k] = merged, end, k, i
                if (left := joined[tokens[h]](merged)) is not None:
                    places[left].append(h)
                if (right := follows(tokens[k])) is not None:
                    places[right].append(i)
        out, at = [], 1
        for word in words:
            i, own = at, []
            at += len(word) + 1
            while i < at - 1:
                own.append(tokens[i])
                i = after[i]
            out.append(own)
        return out


class Known(dict):
    """A number for each word; words asked for the first time are also listed in ``new``."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class ByteTokenizer:
    """Token ids of whole texts."""

    def __init__(self, path: str, pattern: str) -> None:
        self.merges, self.split = Merges(path), regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.starts = Known(), array("i"), array("q", [0])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text starts in it (one more entry ends the last)."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        words = [self.split(text) for text in texts]
        first = np.cumsum([0, *map(len, words)])
        at = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(words)), np.int64, first[-1])
        for own in self.merges.replay([word.encode() for word in self.known.new]):
            self.ids.extend(own)
            self.starts.append(len(self.ids))
        self.known.new = []
        starts = np.array(self.starts)
        counts = np.diff(starts)[at]
        sums = np.concatenate(([0], np.cumsum(counts)))
        places = np.arange(sums[-1]) + np.repeat(starts[at] - sums[:-1], counts)
        return np.array(self.ids)[places] if len(places) else np.empty(0, np.int32), sums[first]


@functools.lru_cache(1)
def byte_tokenizer(path: str, pattern: str) -> ByteTokenizer:
    """The process's tokenizer, with the words it has worked out; Spark runs many tasks in one Python process."""
    return ByteTokenizer(path, pattern)


def encode(docs: DataFrame, ranks: str, pattern: str = WORDS) -> DataFrame:
    """(doc_id, ids array<int>) for every row of ``docs`` (doc_id, text, ...); null and empty texts have no ids.

    ``ranks`` is the path of a rank file, the same on every machine. It must list the tokens in the order in which
    they were learned, as trained vocabularies do: a merge never makes way for one of lower rank. Text that reads
    like a special token is ordinary text. Repeated rows, and rows without a doc_id, each get their row.
    """
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks, pattern)
        for block in blocks(batches):
            ids, first = tokenizer.encode([text or "" for text in block.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.ListArray.from_arrays(first.astype(np.int32), ids)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(over, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``bytes``, what its token ids stand for, in place of ``ids``. Null ids give no bytes; an id without a token is an error."""
    others = [c for c in encoded.columns if c != "ids"]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens_of(ranks).__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                rows = batch.slice(at, DECODED_ROWS)
                texts = [b"".join(map(token, ids.values.to_numpy().tolist() if ids.is_valid else ())) for ids in rows.column("ids")]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(texts, pa.binary())], [*others, "bytes"])

    kinds = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in [*others])
    return encoded.select(*others, "ids").mapInArrow(over, f"{kinds}, bytes binary")
