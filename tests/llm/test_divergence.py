"""Divergence of sources against a plain count of every term. The texts are made up."""

import os
import re
from collections import Counter, defaultdict

import pytest

from vitrina.llm import divergence
from vitrina.llm.queries import divergence_job, table

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs):
    """All rows that the audit of ``docs`` (lang, source, text) returns."""
    counts, holders, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in docs:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= 3]

        def shares(own, kept=kept):
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (own[t] + 1) // total for t in kept}

        own = {s: c for (a, s), c in counts.items() if a == lang}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in own if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, s, part, name, -value, rank) for rank, (value, _, name) in enumerate(rows, 1)}
    return out


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_audit_of_a_corpus(spark, data, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 5000)  # so that a language takes several tasks
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    found = [tuple(r) for r in divergence_job(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(table(spark, root, "documents").select("lang", "source", "text").collect())


def test_sources_without_terms_nulls_and_clashing_columns(spark):
    docs = [("x", "a", "Wort wort İ", 1), ("x", "a", "wort", 2), ("x", "b", "WORT é é", 3), ("x", None, None, 4), ("y", "a", "", 5), ("y", "b", "123", 6), (None, "c", "solo", 7), ("x", "a", "wort", 2)]
    frame = spark.createDataFrame(docs, "lang string, source string, text string, n bigint").withColumnRenamed("n", "term")
    found = divergence.vocabulary(frame)
    rows = {(r.lang, r.source, r.item): r.value for r in divergence.source_pairs(found).collect()}
    want = {r[:2] + r[3:5] for r in plain([d[:3] for d in docs])}
    assert {(*k, v) for k, v in rows.items()} == {r for r in want if r[2] != "wort"} and rows["y", "a", "b"] == 0
    none = divergence.vocabulary(frame.where("false"))
    assert divergence.source_pairs(none).collect() == divergence.leading_terms(none).collect() == []
