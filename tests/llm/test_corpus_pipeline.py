"""Each stage of the corpus pipeline on a few documents. All texts, names and addresses are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b + c for a in "bdfgk" for b in ("al", "em", "ir", "on") for c in ("tas", "vel", "dor")]
ITEM = "A farmer keeps 12 geese and sells 5 of them at the market, how many geese are left on the farm?"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept boolean, score double"


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture
def corpus(spark, scratch):
    """Documents with columns named like those that the stages use inside, and the tables beside them."""
    def make(rows):
        toxic = [(i, int(i % 4 == 0)) for i in range(100, 400)]
        spark.createDataFrame(toxic, "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return spark.createDataFrame([(i, text, None, "web", None if text is None else len(text), False, 0.5) for i, text in rows], SCHEMA), scratch

    return make


ODD = [(None, prose(1)), (1, None), (2, ""), (3, " \n"), (4, None), (5, prose(5))]


def left(stage, spark, docs, root):
    found = stage(spark, docs, root)
    assert found.columns == docs.columns
    return sorted((r.doc_id for r in found.collect()), key=lambda i: (i is not None, i))


def test_toxic_documents_go(spark, corpus):
    labelled = [(i, prose(i) + (" zorgling vrakk" if i % 4 == 0 else "")) for i in range(100, 400)]
    docs, root = corpus([*ODD[1:], *labelled, (1000, prose(1000) + " zorgling vrakk"), (1001, prose(1001))])
    found = left(corpus_pipeline.drop_toxic, spark, docs, root)
    assert found == [1, 2, 3, 4, 5, *(i for i in range(100, 400) if i % 4), 1001]


def test_one_document_of_each_group_stays(spark, corpus):
    near = prose(7, 200).split()
    near[100] = "changed"
    docs, root = corpus([*ODD, (9, prose(7, 200)), (8, " ".join(near)), (10, prose(7, 200)), (11, prose(11))])
    assert left(corpus_pipeline.drop_near_duplicates, spark, docs, root) == [None, 1, 2, 3, 4, 5, 8, 11]


def test_documents_with_benchmark_items_go(spark, corpus):
    docs, root = corpus([*ODD, (6, f"{prose(6)}. {ITEM} {prose(7)}"), (7, ITEM.replace("12", "31").replace("5", "8")), (8, ITEM)])
    assert left(corpus_pipeline.drop_contaminated, spark, docs, root) == [None, 1, 2, 3, 4, 5]


def test_personal_data_is_masked(spark, corpus):
    docs, root = corpus([*ODD, (6, f"{prose(6)} write to nobody@example.org {prose(7)}")])
    assert left(corpus_pipeline.mask_personal_data, spark, docs, root) == [None, 1, 2, 3, 4, 5, 6]
    found = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, root).collect()}
    assert "nobody" not in found[6].text and found[6].text.startswith(prose(6)) and found[6].text.endswith(prose(7))
    assert found[5].text == prose(5) and found[1].text == ""
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_every_token_is_packed_once(spark, corpus):
    docs, root = corpus([*ODD[1:], (6, prose(6, 9000))])
    found = corpus_pipeline.pack_sequences(spark, docs, root).groupBy("doc_id").agg(
        F.sum("length").alias("packed"), F.max("doc_tokens").alias("tokens")).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 4, 5, 6} and all(r.packed == r.tokens for r in found)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, corpus, name, stage):
    docs, root = corpus([])
    assert stage(spark, docs, root).count() == 0
