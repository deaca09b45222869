"""Ready jobs of ``(spark, root)`` over a corpus folder with ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm import archives, byte_pairs, decontamination, divergence, fingerprints, language_id, merkle, near_duplicates, packing, personal_data, repeats, secrets, toxicity
from vitrina.session import new_run_folder

#: Share of scores from which a text counts as toxic.
TOXIC_FROM = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2 if isinstance(doc_id, str) else F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Each document's component of near duplicates, on shingles of four words, and whether it is the one kept."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), shingle_words=4)


def languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    model = language_id.fit_languages(docs.where(~held_out()))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each document: counts per kind and the spans."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *(count_of(spans, k).alias(f"n_{k}") for k in secrets.BASE_KINDS),
                        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(spans).alias("spans"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of each document, with a lexicon learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").select("doc_id", "toxic").where(~held_out())
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", toxicity.toxicity_score("text", model).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in each document: counts per kind and the spans."""
    docs = table(spark, root, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["exact"])
    return found.select("doc_id", *(count_of(base, k).alias(f"n_{k}") for k in personal_data.KINDS),
                        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(spans).alias("spans"))


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from deduplicated web archives, written to the shared folder."""
    folder = new_run_folder(spark, "archives")
    archives.write_archives(table(spark, root, "pages"), folder)
    return archives.read_archives(spark, folder)


def packing_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences; the ids as their CRC-32."""
    packed = packing.pack(table(spark, root, "documents"), tokenizer or default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 200 bytes, and the digest of the rest."""
    cut = repeats.remove_repeats(table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and of its edited text, and how alike it is to that and to the next document's."""
    return fingerprints.edit_stability(table(spark, root, "documents"))


def byte_tokens_job(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """The digests of each document's byte-level token ids and of the bytes that they decode to."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    encoded = byte_pairs.encode(table(spark, root, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """How much each source differs in its words from every other one of its language, and by which words from all of them."""
    found = divergence.vocabulary(table(spark, root, "documents"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = divergence.source_pairs(found).withColumns({"rank": ranked, "part": F.lit("pair")})
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(columns).union(divergence.leading_terms(found).withColumn("part", F.lit("term")).select(columns))


def manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Each document's proof in the corpus's Merkle tree, tried on a copy in which half of the documents have lost their line breaks."""
    docs = table(spark, root, "documents")
    leaf = merkle.row_digest("doc_id", "source", "lang", "n_chars", "text")
    altered = merkle.row_digest("doc_id", "source", "lang", "n_chars", F.translate("text", "\n", ""))
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    rows = docs.select("doc_id", "source", leaf.alias("digest"), F.when(chosen, altered).otherwise(leaf).alias("seen"))
    proven = merkle.proven(rows, "source", "doc_id").withColumn("folded_root", merkle.root_from("seen", "proof"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
