"""Document fingerprints by I-Match, in DataFrame functions only.

A fingerprint keeps the terms whose inverse document frequency lies in a band: neither the words that all
texts share nor one-off noise. Its distinct terms, sorted, are hashed once per random subset of the lexicon.
A changed passage disturbs only the subsets that hold its terms, so the share of equal hashes tells how alike
two texts are. A subset must hold about one term of a text for that, so there are subsets at every scale: each
level of the lexicon is a random quarter of the one before, and a text uses the first that leaves it few terms.

Document frequencies are counted over distinct texts, so a text doesn't lose its terms by being copied, and per
slot of a fixed-size table that terms are hashed to. The lexicon is then two bitmaps of some kilobytes, whatever
the size of the corpus or of its vocabulary. The second has a wider band, for texts without terms in the first;
texts without terms in either keep all of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.tables import settled

#: Slots of the lexicon; the least and greatest share of distinct texts that a kept term occurs in; how much further the wider band reaches.
SLOTS, RAREST, COMMONEST, WIDER = 1 << 18, 0.00001, 0.02, 8
#: Subsets per level, and so the most terms, about, that a text has at its level; hexadecimal digits per subset.
SUBSETS, DIGITS = 32, 4
NOTHING = "-" * DIGITS


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 40).bitwiseAND(F.lit(SLOTS - 1))


def lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> list[int]:
    """A bit per slot, 64 to a number: whether the share of distinct texts with a term in it lies in the band; then the same for the wider band."""
    texts = docs.select(F.xxhash64("text").alias("same"), F.array_distinct(F.transform(terms(F.col("text")), slot)).alias("slots"))
    copied = settled(docs.groupBy(F.xxhash64("text").alias("same")).agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    total = docs.count() - (copied.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    shares = texts.join(copied, "same", "left").select(F.explode("slots").alias("slot"), F.coalesce(1 / F.col("copies"), F.lit(1.0)).alias("part"))
    counted = shares.groupBy("slot").agg(F.round(F.sum("part"), 3).alias("n"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("slot").bitwiseAND(F.lit(63)).cast("int"))
    within = lambda most: F.coalesce(F.bit_or(F.when(F.col("n").between(rarest * total, max(most * total, 1)), bit)), F.lit(0))
    bits = counted.groupBy(F.shiftright("slot", 6).alias("at")).agg(within(commonest).alias("band"), within(WIDER * commonest).alias("wider"))
    found = {r["at"]: r for r in bits.collect()}  # SLOTS / 64 rows at most
    return [found[i][band] if i in found else 0 for band in ("band", "wider") for i in range(SLOTS // 64)]


def with_fingerprint(frame: DataFrame, text: str, out: str, kept: list[int]) -> DataFrame:
    """``frame`` plus column ``out``: the level, then the hashes of the subsets at that level and at the next."""
    bitmap = F.lit(kept).cast("array<bigint>")
    in_band = lambda band: lambda t: F.get(bitmap, F.shiftright(slot(t), 6).cast("int") + band * SLOTS // 64).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), slot(t).bitwiseAND(F.lit(63)).cast("int"))) != 0
    at_level = lambda level: lambda t: F.pmod(t, F.pow(F.lit(4), level).cast("bigint")) == 0
    subset = lambda t: F.shiftrightunsigned(t, 58 - 5).bitwiseAND(F.lit(SUBSETS - 1))

    def hashes(chosen: Column) -> Column:
        own = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.filter(chosen, lambda t: subset(t) == i))
        return F.array_join(F.transform(own, lambda s: F.when(F.size(s) == 0, NOTHING).otherwise(F.lpad(F.hex(F.xxhash64(s).bitwiseAND(F.lit(16**DIGITS - 1))), DIGITS, "0"))), "")

    frame = frame.withColumn("_all", terms(F.col(text)))
    frame = frame.withColumn("_terms", F.filter("_all", in_band(0)))
    frame = frame.withColumn("_terms", F.when(F.size("_terms") > 0, F.col("_terms")).otherwise(F.filter("_all", in_band(1))))
    frame = frame.withColumn("_terms", F.when(F.size("_terms") > 0, F.col("_terms")).otherwise(F.col("_all")))
    frame = frame.withColumn("_level", F.greatest(F.lit(0), F.ceil(F.log(F.size("_terms") / F.lit(SUBSETS)) / F.log(F.lit(4.0)))).cast("int"))
    frame = frame.withColumn("_level", F.coalesce("_level", F.lit(0)))
    frame = frame.withColumn("_chosen", F.sort_array(F.filter("_terms", at_level(F.col("_level")))))
    sparse = F.filter("_chosen", at_level(F.col("_level") + 1))
    return frame.withColumn(out, F.concat(F.lpad(F.hex(F.col("_level").cast("bigint")), 2, "0"), hashes(F.col("_chosen")), hashes(sparse))).drop("_all", "_terms", "_level", "_chosen")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, from 0 to 1, among the subsets of a common level in which either text has terms."""
    width = SUBSETS * DIGITS
    level = lambda f: F.conv(F.substring(f, 1, 2), 16, 10).cast("int")
    gap = level(a) - level(b)
    part = lambda f, skip, size: F.substring(f, F.lit(3) + F.when(skip, width).otherwise(0), size)
    size = F.when(gap == 0, 2 * width).otherwise(width)
    left, right = part(a, gap == -1, size), part(b, gap == 1, size)
    cells = F.transform(F.sequence(F.lit(0), F.floor(size / DIGITS).cast("int") - 1), lambda i: F.struct(
        F.substring(left, i * DIGITS + 1, F.lit(DIGITS)).alias("a"), F.substring(right, i * DIGITS + 1, F.lit(DIGITS)).alias("b")))
    filled = F.filter(cells, lambda c: (c["a"] != NOTHING) | (c["b"] != NOTHING))
    same = F.size(F.filter(filled, lambda c: c["a"] == c["b"]))
    return F.when(a == b, 1.0).when(F.abs(gap) > 1, 0.0).otherwise(F.coalesce(F.try_divide(same.cast("double"), F.size(filled)), F.lit(0.0)))


def followers(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id): the next greater doc_id of the table, and the least after the greatest.

    Ids are ranged into partitions; only the first id of each is compared across them.
    """
    ids = settled(docs.select("doc_id").distinct().repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ids")
    heads = ids.groupBy("part").agg(F.min("doc_id").alias("head"))
    order = Window.orderBy("head")
    heads = heads.select("part", F.coalesce(F.lead("head").over(order), F.min("head").over(Window.partitionBy())).alias("next_head"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ids.withColumn("inside", inside).join(heads, "part").select("doc_id", F.coalesce("inside", "next_head").alias("next_id"))


def fingerprints(docs: DataFrame, kept: list[int] | None = None) -> DataFrame:
    """(doc_id, fingerprint) for each row of ``docs`` (doc_id, text, ...).

    Equal texts have equal fingerprints. A null text is an empty one; texts without words share one
    fingerprint. Repeated rows and null keys are kept. ``kept`` is a ``lexicon``, by default that of ``docs``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_fingerprint(docs, "text", "fingerprint", kept or lexicon(docs)).select("doc_id", "fingerprint")


def edit_stability(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: each text against itself with its last quarter taken from the next document.

    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next) per row of ``docs``,
    where next goes by doc_id, and the first follows the last. Rows without a doc_id have no place in that order and
    are left out; of rows that repeat one, the first text in order is the next document's.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    kept = lexicon(docs)
    order = followers(docs)
    sizes = docs.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 4)).alias("most"))
    wanted = order.join(sizes, "doc_id").select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("of"), "most")
    openings = docs.join(wanted, "doc_id").groupBy(F.col("of").alias("doc_id")).agg(F.min(F.expr("substring(text, 1, cast(most as int))")).alias("opening"))
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = docs.join(openings, "doc_id").withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("opening", F.lit(1), cut)))
    edited = edited.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "text", "edited")
    both = with_fingerprint(with_fingerprint(edited, "text", "fingerprint", kept), "edited", "edited_fingerprint", kept)
    prints = settled(both.drop("text", "edited"), "fingerprints")
    after = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return (prints.join(order, "doc_id").join(after, "next_id")
            .withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(F.col("fingerprint"), F.col("next_fingerprint"))).drop("next_id", "next_fingerprint"))
