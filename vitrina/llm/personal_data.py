"""Personal data: exact patterns, and a semi-Markov conditional random field for what they miss.

Texts hold personal data in more shapes than a pattern foresees: a phone number without its country code,
a card number dotted instead of spaced. Around digits and at-signs, a semi-Markov model cuts the text into
segments and labels each as a whole, so its features can be those of a whole span: how many digits, whether
they pass the Luhn test, how they are grouped. Entities are at most ``LONGEST`` tokens, which keeps the
dynamic program over boundaries and types linear in the length of the text.

The model is trained here, on contexts in which the exact patterns have found something or nothing, with
some of the found spans rewritten into shapes that the patterns don't cover.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.rows import map_texts, text_column

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)
SEED = re.compile(r"[0-9@]+")

#: Tokens of an entity at most; characters around a digit that belong to its context; contexts to learn from, about.
LONGEST, MARGIN, SAMPLE_CONTEXTS = 14, 24, 400
ROUNDS, STEP, DECAY = 12, 0.3, 1e-3


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def small_parts(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))


def exact_spans(text: str) -> list[Span]:
    """Spans that match the exact patterns, by kind, then start. A match that fails its test uses up its place."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", m.start(), m.end()) for m in IP.finditer(text) if small_parts(m[0])]
    found += [("card", m.start(), m.end()) for m in CARD.finditer(text) if 13 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def contexts(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and at-signs, apart from each other."""
    start = end = None
    for m in SEED.finditer(text):
        if end is not None and m.start() <= end + 3:
            end = m.end()
            continue
        if end is not None:
            yield start, edge(text, end)
        start, end = max(m.start() - MARGIN, 0 if end is None else edge(text, end)), m.end()
        start = max(start, text.rfind(" ", start, m.start() - 2) + 1)
    if end is not None:
        yield start, edge(text, end)


def edge(text: str, end: int) -> int:
    """Where the word at ``end`` stops, within the margin."""
    return next((i for i in range(end, min(end + MARGIN, len(text))) if text[i].isspace()), min(end + MARGIN, len(text)))


def features(span: str, before: str, after: str) -> list[str]:
    """What a segment looks like as a whole."""
    digits = digits_of(span)
    n = len(digits)
    out = ["any", f"digits {n if n < 20 else 20}", "separators " + "".join(sorted({c for c in span if not c.isalnum()}))]
    if n >= 13 and luhn(digits):
        out.append("luhn")
    if span.count(".") == 3 and re.fullmatch(r"[0-9.]+", span) and IP.fullmatch(span) and small_parts(span):
        out.append("four small parts")
    if span.count("@") == 1 and set(span[: span.index("@")]) <= LOCAL and DOMAIN.fullmatch(span, span.index("@") + 1):
        out.append("address")
    if any(c.isalpha() for c in span):
        out.append("letters")
    if span[0] == "+":
        out.append("plus")
    if re.fullmatch(r"(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", span):
        out.append("phone groups")
    if before.isalnum() or after.isalnum() or before in "@+-." and before or after in "@-" and after:
        out.append("cut short")
    return out


def segments(text: str) -> tuple[list[tuple[int, int]], list[list[tuple[int, list[str]]]]]:
    """The tokens of a context; and per last token, (first token, features) of every segment that could be an entity."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    out: list[list[tuple[int, list[str]]]] = []
    for j, (last, end) in enumerate(tokens):
        out.append([])
        if text[last].isalnum():
            for i in range(max(0, j - LONGEST + 1), j + 1):
                start = tokens[i][0]
                if (text[start].isalnum() or text[start] in "+(") and any("0" <= c <= "9" or c == "@" for c in text[start:end]):
                    out[-1].append((i, features(text[start:end], text[start - 1 : start], text[end : end + 1])))
    return tokens, out


def best_spans(text: str, weights: dict[tuple[str, str], float]) -> list[Span]:
    """The likeliest cut of a context into entities and single tokens outside."""
    tokens, ending = segments(text)
    best, back = [0.0], [None]
    for j, candidates in enumerate(ending):
        top, how = best[j], None
        for i, seen in candidates:
            for kind in KINDS:
                if (s := best[i] + sum(weights.get((kind, f), 0.0) for f in seen)) > top:
                    top, how = s, (i, kind)
        best.append(top)
        back.append(how)
    out, j = [], len(tokens)
    while j:
        if how := back[j]:
            out.append((how[1], tokens[how[0]][0], tokens[j - 1][1]))
            j = how[0]
        else:
            j -= 1
    return out[::-1]


def rewrite(text: str, spans: list[Span], draw: random.Random) -> tuple[str, list[Span]]:
    """The context with its phone and card numbers in shapes that the exact patterns miss."""
    out, new, at = "", [], 0
    for kind, start, end in spans:
        part = text[start:end]
        if kind == "phone":
            digits = digits_of(part)[-10:]
            part = draw.choice(("({}) {}-{}", "{}-{}-{}", "{}.{}.{}")).format(digits[:3], digits[3:6], digits[6:]) if len(digits) == 10 else part
        elif kind == "card" and len(part) == 16:
            part = ".".join(part[i : i + 4] for i in range(0, 16, 4))
        out += text[at:start]
        new.append((kind, len(out), len(out) + len(part)))
        out, at = out + part, end
    return out + text[at:], new


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def train(examples: Iterable[tuple[str, list[Span]]]) -> dict[tuple[str, str], float]:
    """Weights that make the given spans likely, by gradient steps on their log likelihood (forward, then backward)."""
    prepared = []
    for text, spans in examples:
        tokens, ending = segments(text)
        right = {(kind, start, end) for kind, start, end in spans}
        prepared.append((tokens, ending, right))
    weights: dict[tuple[str, str], float] = defaultdict(float)
    for _ in range(ROUNDS):
        for tokens, ending, right in prepared:
            n = len(tokens)
            scored = [(i, j + 1, kind, seen, sum(weights[kind, f] for f in seen)) for j, c in enumerate(ending) for i, seen in c for kind in KINDS]
            into, out_of = defaultdict(list), defaultdict(list)
            for s in scored:
                into[s[1]].append(s)
                out_of[s[0]].append(s)
            forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                forward[j] = log_sum([forward[j - 1], *(forward[s[0]] + s[4] for s in into[j])])
            for j in range(n - 1, -1, -1):
                backward[j] = log_sum([backward[j + 1], *(backward[s[1]] + s[4] for s in out_of[j])])
            for i, j, kind, seen, s in scored:
                off = ((kind, tokens[i][0], tokens[j - 1][1]) in right) - math.exp(min(0.0, forward[i] + s + backward[j] - forward[n]))
                if abs(off) > 1e-4:
                    for f in seen:
                        weights[kind, f] += STEP * (off - DECAY * weights[kind, f])
    return dict(weights)


def fit_personal_data(docs: DataFrame, text: str = "text", sample_contexts: int = SAMPLE_CONTEXTS) -> dict[tuple[str, str], float]:
    """Train on at most about ``sample_contexts`` contexts of ``docs``, drawn by a hash; no contexts: no weights."""
    def results(_: list, texts: list[str]) -> Iterator[tuple]:
        for t in texts:
            found = sorted(exact_spans(t), key=lambda s: s[1])
            own = []
            for start, end in contexts(t):
                if end - start <= 400:
                    own.append({"text": t[start:end], "spans": [{"kind": k, "start": a - start, "end": b - start} for k, a, b in found if start <= a and b <= end]})
            yield (own,)

    spotted = docs.select(docs[text].alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, 4 * sample_contexts / max(spotted.count(), 1))
    sample = map_texts(spotted.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)), "text", "text",
                       "key string, contexts array<struct<text string, spans array<struct<kind string, start int, end int>>>>", results)
    rows = sample.select(F.explode("contexts").alias("c")).select("c.*").distinct().orderBy(F.xxhash64("text"), "text").limit(sample_contexts).collect()
    draw, examples = random.Random(0), []
    for r in rows:
        spans: list[Span] = []
        for s in r["spans"]:
            if not spans or s["start"] >= spans[-1][2]:
                spans.append((s["kind"], s["start"], s["end"]))
        examples.append((r["text"], spans))
        if any(k in ("phone", "card") for k, _, _ in spans):
            examples.append(rewrite(r["text"], spans, draw))
    return train(examples)


def spans_in(text: str, weights: dict[tuple[str, str], float]) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, exact) of every exact match, and of what the model adds without overlapping one; by kind, then start."""
    exact = exact_spans(text)
    spans = [(*s, True) for s in exact]
    for start, end in contexts(text):
        for kind, a, b in best_spans(text[start:end], weights):
            if all(b + start <= s[1] or s[2] <= a + start for s in exact):
                spans.append((kind, a + start, b + start, False))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, weights: dict[tuple[str, str], float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for every row of ``docs``; spans: array of (kind, start, end, exact), code points, end exclusive.

    Null and empty texts have no spans. Repeated rows and null keys are kept as they are.
    """
    def results(_: list, texts: list[str]) -> Iterator[tuple]:
        return (([dict(zip(("kind", "start", "end", "exact"), s, strict=True)) for s in spans_in(t, weights)],) for t in texts)

    key_type = docs.schema[key].dataType.simpleString()
    return map_texts(docs, key, text, f"key {key_type}, spans array<struct<kind string, start bigint, end bigint, exact boolean>>", results).withColumnRenamed("key", key)


def masked(text: str | Column, weights: dict[tuple[str, str], float]) -> Column:
    """Each text with its personal data masked; a null text becomes an empty one."""
    return text_column(text, "string", lambda: lambda t: mask(t, [s[:3] for s in spans_in(t, weights)]))


def mask(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """The text with each span, overlapping ones together, replaced by the kind of the first, as in ``[EMAIL]``."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
