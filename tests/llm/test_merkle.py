"""Merkle manifests against trees built level by level in plain Python. The rows are made up."""

import hashlib
import os
import zlib

import pytest

from vitrina.llm import merkle
from vitrina.llm.queries import manifest_job, table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_over(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][k : k + 3])) for k in range(0, len(levels[-1]), 3)])
    return levels


def steps(levels, place):
    for level in levels[:-1]:
        first = place // 3 * 3
        yield "".join(level[first:place]), "".join(level[place + 1 : first + 3])
        place //= 3


def plain_proofs(rows):
    """{doc_id: (leaf, subroot, root, proof)} of rows (doc_id, source, leaf)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in sources]
    trees = [levels_over([r[2] for r in group]) for group in groups]
    top = levels_over([tree[-1][0] for tree in trees])
    return {r[0]: (r[2], tree[-1][0], top[-1][0], [*steps(tree, i), *steps(top, k)])
            for k, (group, tree) in enumerate(zip(groups, trees, strict=True)) for i, r in enumerate(group)}


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_equal_those_of_plain_trees(spark, height):
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "é": 10, "z": 28, "Z": 82}
    rows = [(1000 * k + i, source, leaf_of([k, i])) for k, (source, n) in enumerate(sizes.items()) for i in range(n)] + [(None, "a", leaf_of(["x"]))]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, source string, digest string, name string")
    found = merkle.proven(frame.repartition(5), "source", "doc_id", height).withColumn("again", merkle.root_from("digest", "proof")).collect()
    assert {r.doc_id: (r.digest, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found} == plain_proofs(rows)
    assert len(found) == len(rows) and all(r.again == r.root and r.name == "x" for r in found)


def test_one_row_no_rows_repeated_rows_and_clashing_columns(spark):
    frame = spark.createDataFrame([(1, "a", leaf_of([1]))], "doc_id bigint, source string, digest string")
    (only,) = merkle.proven(frame, "source", "doc_id").collect()
    assert only.root == only.subroot == only.digest and only.proof == []
    assert merkle.proven(frame.where("false"), "source", "doc_id").collect() == []
    twice = merkle.proven(frame.union(frame), "source", "doc_id").collect()
    assert len(twice) == 2 and {r.root for r in twice} == {sha(leaf_of([1]) * 2)}
    with pytest.raises(ValueError, match="place"):
        merkle.proven(frame.withColumn("place", frame.doc_id), "source", "doc_id")


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_documents_that_lost_their_line_breaks_are_found_out(spark, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    docs = table(spark, root, "documents").collect()
    want = plain_proofs([(d.doc_id, d.source, leaf_of([d.doc_id, d.source, d.lang, d.n_chars, d.text])) for d in docs])
    altered = {d.doc_id for d in docs if zlib.crc32(str(d.doc_id).encode()) % 2 == 0 and "\n" in (d.text or "")}
    found = manifest_job(spark, root).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == {i: (*w[:3], sha("".join(a + b for a, b in w[3]))) for i, w in want.items()}
    assert {r.doc_id for r in found if not r.verified} == altered and altered
    assert all((r.folded_root == r.root) == r.verified for r in found)
