"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Writers disguise insults with look-alike letters and digits, so texts are folded first: case, accents of
look-alikes, Greek and Cyrillic twins of Latin letters, and digits or signs that stand for letters. The
lexicon holds whole words and word beginnings (which carry the inflected and compounded forms of other
languages), each weighted by how much oftener toxic texts hold it than clean ones. Hits inside an
exception phrase don't count. A logistic curve over the summed weights, normalised by the length of the
text, makes the score a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.rows import map_texts, text_column

#: Look-alikes of Latin letters, and digits and signs used for them.
LOOK_ALIKES = {
    **dict(zip("авеікмнорстухѕјԁո", "abeikmhopctyxsjdn", strict=True)),
    **dict(zip("αβεικνορτυχ", "abeiknoptux", strict=True)),
    **dict(zip("03457@$", "oeastas", strict=True)),
    **dict.fromkeys("l1", "i"),  # 1 stands for i as well as for l, so these count as one letter
}
#: Signs that stand for i or l, but also end sentences and part words.
STROKES = "!|"
NOT_LETTERS = re.compile(r"[\W\d_]+")

#: Phrases in which a word of the lexicon is meant harmlessly.
EXCEPTIONS = ("trash can", "trash bag", "trash collection", "clown fish", "pond scum", "soap scum", "sore loser", "idiot proof", "class clown")

#: Labelled texts the lexicon is learned from, about; the shortest and longest word beginnings; the least weight of an entry and the least likelihood ratio (G squared) that rules out chance; the most entries.
#: Words longer than RARE_LETTERS tell texts apart.
SAMPLE_ROWS, STEMS, LEAST_WEIGHT, LEAST_RATIO, MOST_ENTRIES, RARE_LETTERS = 20_000, (4, 10), 1.5, 32.0, 5_000, 9


def unmask(text: str) -> str:
    """The text in lower case, with letters for their look-alikes."""
    text = text.lower()
    for sign, letter in LOOK_ALIKES.items():  # nearly all are absent, which a search finds faster than a table
        text = text.replace(sign, letter)
    return text


def fold(text: str) -> str:
    """The text's words without disguise, with one space before, between and after them."""
    return f" {NOT_LETTERS.sub(' ', unmask(text))} "


@dataclass
class Toxicity:
    """Weights of words (``' word '``) and word beginnings (``' begin'``), and the curve over what they sum to."""

    lexicon: dict[str, float]
    curve: list[float]


#: The curve of a model that has seen no toxic or no clean text.
NEVER = [-20.0, 0.0, 0.0, 0.0]


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Toxicity:
    """Learn the lexicon and the curve from texts labelled 1 or 0.

    At most about ``sample_rows`` labelled texts are used, drawn by a hash of the text. Equal texts with equal labels
    count once. Near copies of one text must not make its rare words look toxic, so support counts families of
    texts, told apart by the smallest hash of a long word, not texts. Rows without a label are left out. Without
    toxic or clean texts the lexicon is empty and nothing scores.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[label].cast("int").alias("label")).where("text is not null and label in (0, 1)")
    total = rows.select(F.xxhash64("text"), "label").distinct().count()
    share = min(1.0, sample_rows / max(total, 1))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct()
    folded = map_texts(sample, "label", "text", "key int, words array<string>", lambda _, texts: ((sorted(set(fold(t).split())),) for t in texts))
    words = (folded.withColumn("family", F.array_min(F.transform(F.filter("words", lambda w: F.length(w) > RARE_LETTERS), lambda w: F.xxhash64(w))))
             .select(F.coalesce("family", F.xxhash64("words")).alias("family"), F.col("key").alias("label"), F.explode("words").alias("word")).distinct())
    counted = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    low, high = STEMS
    stems = F.transform(F.sequence(F.lit(low), F.lit(high)), lambda n: F.when(F.length("word") >= n, F.concat(F.lit(" "), F.substring("word", F.lit(1), n))))
    terms = counted.select(F.explode(F.concat(F.array(F.concat(F.lit(" "), "word", F.lit(" "))), stems)).alias("term"), "toxic", "clean").where("term is not null")
    texts = folded.where("size(words) > 0").agg(F.sum("key").alias("toxic"), F.sum(1 - F.col("key")).alias("clean")).first()
    if not texts["toxic"] or not texts["clean"]:
        return Toxicity({}, NEVER)
    toxic, clean, share = F.col("toxic"), F.col("clean"), texts["toxic"] / (texts["toxic"] + texts["clean"])
    weight = F.log((toxic + 0.5) / texts["toxic"]) - F.log((clean + 0.5) / texts["clean"])
    ratio = 2 * (toxic * F.log(toxic / ((toxic + clean) * share)) + F.when(clean > 0, clean * F.log(clean / ((toxic + clean) * (1 - share)))).otherwise(0))
    best = (terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).withColumn("weight", weight)
            .where((toxic > 0) & (F.col("weight") >= LEAST_WEIGHT) & (ratio >= LEAST_RATIO)).orderBy(ratio.desc(), F.length("term"), "term").limit(MOST_ENTRIES).collect())
    lexicon: dict[str, float] = {}
    for r in best:  # of entries that begin alike, the most telling counts for all
        term = r["term"].rstrip()
        if not any(kept.rstrip().startswith(term) or term.startswith(kept.rstrip()) for kept in lexicon):
            lexicon[r["term"]] = r["weight"]
    return Toxicity(lexicon, fit_curve(sample, lexicon))


def matcher(lexicon: dict[str, float], exceptions: Sequence[str]) -> ahocorasick.Automaton:
    """An automaton that gives (weight, length, whether the word must end there); exceptions have no weight."""
    automaton = ahocorasick.Automaton()
    for term, weight in [*lexicon.items(), *((fold(e), None) for e in exceptions)]:
        automaton.add_word(term.strip(), (weight, len(term.strip()), term.endswith(" ")))
    automaton.make_automaton()
    return automaton


def measures(text: str, automaton: ahocorasick.Automaton) -> list[float]:
    """What the curve weighs: a constant, the sum of the hits' weights, the same by length, and the length."""
    text = unmask(text)
    struck = text
    for sign in STROKES:
        struck = struck.replace(sign, "i")
    hits, safe = set(), set()
    for own in ((text,) if struck == text else (text, struck)) if len(automaton) else ():
        for end, (weight, size, whole) in automaton.iter(own):
            start = end - size + 1
            if not (start and own[start - 1].isalpha()) and not (whole and own[end + 1 : end + 2].isalpha()):
                (safe if weight is None else hits).add((start, end, weight))
    total = sum(w for start, end, w in hits if not any(a <= start and end <= b for a, b, _ in safe))
    hundreds = 1 + text.count(" ") / 100
    return [1.0, math.log1p(total), math.log1p(total / hundreds), math.log(hundreds) * (total > 0)]


def fit_curve(sample: DataFrame, lexicon: dict[str, float]) -> list[float]:
    """Logistic regression by Newton's steps, over four numbers per sampled text."""
    def results(_: list, texts: list[str]) -> Iterator[tuple]:
        automaton = matcher(lexicon, EXCEPTIONS)
        return ((measures(t, automaton),) for t in texts)

    rows = map_texts(sample, "label", "text", "key int, measures array<double>", results).toArrow()
    x, y = np.array(rows.column("measures").to_pylist()), rows.column("key").to_numpy()
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - y) + 0.1 * w)
    return w.tolist()


def toxicity_score(text: str | Column, model: Toxicity, exceptions: Sequence[str] = EXCEPTIONS) -> Column:
    """The score of each text, from 0 to 1; a null text counts as empty."""
    def prepared() -> Callable[[str], float]:
        automaton = matcher(model.lexicon, exceptions)
        return lambda t: 1 / (1 + math.exp(-max(-30.0, min(30.0, math.sumprod(model.curve, measures(t, automaton))))))

    return text_column(text, "double", prepared)
