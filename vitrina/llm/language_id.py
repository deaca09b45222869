"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training scores by its log frequency in each language. An unseen word backs off: at each
of its letters the longest known n-gram that begins there scores instead, from four letters down to one.
Only letters count; case doesn't. The model is small and bounded, so every task gets a copy, and a slice
of texts is scored with a few numpy passes over its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.rows import map_texts
from vitrina.llm.textbytes import BASE, mix, span_hashes

#: Labelled texts to learn from, about; the fewest uses of a known word; the most known words; the longest n-gram.
SAMPLE_ROWS, FEWEST_USES, MOST_WORDS, LONGEST_GRAM = 10_000, 3, 100_000, 4
UNKNOWN = "und"

LETTER = np.zeros(0x110000, bool)
LETTER[: 0x32000] = [chr(c).isalpha() for c in range(0x32000)]


@dataclass
class Table:
    """Log frequency per language of each key; keys ascend."""

    keys: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, langs: np.ndarray, counts: np.ndarray, n_langs: int) -> Table:
        every, at = np.unique(keys, return_inverse=True)
        table = np.full((len(every), n_langs), 0.1)
        np.add.at(table, (at, langs), counts)
        return cls(every, np.log(table / table.sum(0)).astype(np.float32))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key; -1: none."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


@dataclass
class LanguageModel:
    languages: list[str]
    words: Table
    grams: list[Table]  # by length, from one letter up


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lowered texts, non-letters as 0, one 0 between texts; and where each text starts."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "replace"), np.uint32)
    return np.where(LETTER[points], points, 0).astype(np.uint32), np.cumsum([1, *(len(t) + 1 for t in lowered)])


def words_of(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each run of letters."""
    edges = np.flatnonzero(np.diff((points > 0).astype(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    return starts, ends, span_hashes(points.view(np.uint8), starts * 4, ends * 4)


def gram_hashes(points: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    total = np.full(len(at), size, np.uint64)
    for k in range(size):
        total = total * BASE + points[at + k]
    return mix(total)


def positions(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the given spans, and the span it belongs to."""
    span = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(span)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[span], span


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from at most about ``sample_rows`` of the rows that have a text and a language, drawn by a hash of the text."""
    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang")).where("text is not null and lang is not null")
    share = min(1.0, sample_rows / max(rows.count(), 1))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
              .groupBy("lang", "word").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST_USES)
              .orderBy(F.desc("n"), "lang", "word").limit(MOST_WORDS).collect())
    languages = sorted({r["lang"] for r in counts})
    points, _ = letters([r["word"] for r in counts])
    starts, ends, hashes = words_of(points)
    langs = np.array([languages.index(r["lang"]) for r in counts], int)
    words = Table.of(hashes, langs, np.array([r["n"] for r in counts], float), len(languages))
    grams = []
    for size in range(1, LONGEST_GRAM + 1):
        at, word = positions(starts, np.maximum(ends - starts - size + 1, 0))
        grams.append(Table.of(gram_hashes(points, at, size), langs[word], np.ones(len(at)), len(languages)))
    return LanguageModel(languages, words, grams)


def classify(texts: list[str], model: LanguageModel) -> Iterator[tuple[str, float]]:
    """The language of each text and how likely it is among the model's languages."""
    points, first = letters(texts)
    starts, ends, hashes = words_of(points)
    row = model.words.find(hashes)
    scores = model.words.scores[row] if len(model.words.keys) else np.zeros((len(row), len(model.languages)), np.float32)
    unseen = np.flatnonzero(row < 0)
    lengths = (ends - starts)[unseen]
    at, word = positions(starts[unseen], lengths)
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(at))
    backed, left = np.zeros((len(at), len(model.languages)), np.float32), np.arange(len(at))
    for size in range(LONGEST_GRAM, 0, -1):
        fits = left[room[left] >= size]
        found = model.grams[size - 1].find(gram_hashes(points, at[fits], size))
        backed[fits[found >= 0]] = model.grams[size - 1].scores[found[found >= 0]]
        known = np.zeros(len(at), bool)
        known[fits[found >= 0]] = True
        left = left[~known[left]]
    if len(unseen):
        scores[unseen] = np.add.reduceat(backed, np.cumsum(lengths) - lengths) / lengths[:, None]
    bounds = np.searchsorted(starts, first)
    sums = np.concatenate((np.zeros((1, len(model.languages))), np.cumsum(scores, 0, dtype=float)))
    for total, n in zip(sums[bounds[1:]] - sums[bounds[:-1]], np.diff(bounds), strict=True):
        if not n or not model.languages:
            yield UNKNOWN, 0.0
            continue
        mean = total / n * min(n, 20)
        best = int(np.argmax(mean))
        yield model.languages[best], float(1 / np.exp(mean - mean[best]).sum())


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for every row of ``docs``.

    A null text, one without letters, and any text under an empty model get ``und`` and 0. Repeated rows
    and null keys are kept as they are; equally likely languages resolve to the first by name.
    """
    key_type = docs.schema[key].dataType.simpleString()
    return map_texts(docs, key, text, f"key {key_type}, lang_pred string, score double", lambda _, texts: classify(texts, model)).withColumnRenamed("key", key)
