"""From a raw corpus to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a table; ``run`` writes it to the shared folder before the next
stage reads it, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from vitrina.llm.queries import TOXIC_FROM, default_tokenizer, held_out, table
from vitrina.llm.tables import settled


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model, learned from the labelled ones, doesn't find toxic."""
    labels = table(spark, root, "labels").select("doc_id", "toxic").where(~held_out())
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity.toxicity_score("text", model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id."""
    found = near_duplicates.near_duplicates(docs)
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.contamination(docs, table(spark, root, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data in their texts masked and their length adjusted; a null text becomes empty."""
    weights = personal_data.fit_personal_data(docs)
    clean = docs.withColumn("text", personal_data.masked("text", weights))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
