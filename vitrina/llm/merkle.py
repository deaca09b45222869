"""A dataset's manifest as a Merkle tree: one digest vouches for every row, and each row has a short proof.

The rows of a group form a tree, by their place in it, and the groups' roots form one more. A node is the digest of
up to three neighbours below it. Trees are built in storeys of seven levels: a task folds up to 3**7 neighbouring
nodes into one and records the children of every digest that it makes, and only the last digest goes up.

Proofs are read from these records, from the root down. At each storey a node's place, written in base 3, says which
child to take at each level; the children not taken are its proof, from the top, so each storey's part is reversed
and what the storeys above have found follows it. All nodes under one digest share that part, so it's found once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tables import settled
from vitrina.operators.sequence import numbered

WIDTH, LEVELS = 3, 7
STEPS = "array<struct<before: string, after: string>>"
STEP_LIST = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*values: str | Column) -> Column:
    """The SHA-256, in lower-case hex, of a row's values: each ``-`` if null, else its length in bytes, ``:`` and itself as text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def root_from(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest and its proof lead to; it is the dataset's root only if the row is unchanged."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def combined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def fold(nodes: pa.Table, height: int) -> pa.Table:
    """One row for up to WIDTH ** height neighbours: their common digest, its levels, and the children of each digest on the way."""
    nodes = nodes.sort_by("place")
    tree, size, block = (nodes.column(c)[0].as_py() for c in ("tree", "size", "block"))
    row, levels, records = nodes.column("digest").to_pylist(), 0, {}
    while levels < height if size > WIDTH**height else len(row) > 1:
        runs = [row[k : k + WIDTH] for k in range(0, len(row), WIDTH)]
        row, levels = [combined(run) for run in runs], levels + 1
        records |= zip(row, runs, strict=True)
    return pa.table({"tree": [tree], "block": pa.array([block], pa.int64()), "size": pa.array([-(-size // WIDTH**height)], pa.int64()), "digest": row, "levels": pa.array([levels], pa.int32()),
                     "records": pa.array([list(records.items())], pa.map_(pa.string(), pa.list_(pa.string())))})


def descend(nodes: pa.Table, asked: pa.Table) -> pa.Table:
    """``nodes`` with their proofs, found by going down to each from the digest above them."""
    (top,) = asked.to_pylist()
    children, proofs = dict(top["records"]), []
    for place in nodes.column("place").to_pylist():
        node, found = top["digest"], []
        for level in reversed(range(top["levels"])):
            own, digit = children[node], place // WIDTH**level % WIDTH
            found.append({"before": "".join(own[:digit]), "after": "".join(own[digit + 1 :])})
            node = own[digit]
        proofs.append(found[::-1] + top["above"])
    same = lambda name: pa.array([top[name]] * len(nodes), pa.string())
    return nodes.append_column("subroot", same("subroot")).append_column("root", same("root")).append_column("proof", pa.array(proofs, STEP_LIST))


def storeys(nodes: DataFrame, height: int) -> list[tuple[DataFrame, DataFrame]]:
    """Pairs of nodes (tree, place, size, digest, ...) and what they fold into, written with its records, from the lowest to the one where each tree has one node."""
    out, block = [], F.expr(f"place div {WIDTH**height}").alias("block")
    while True:
        nodes = nodes.select("*", block)
        folded = settled(nodes.groupBy("tree", "block").applyInArrow(lambda own: fold(own, height), "tree string, block bigint, size bigint, digest string, levels int, records map<string, array<string>>"), "merkle")
        out.append((nodes, folded))
        nodes = folded.select("tree", F.col("block").alias("place"), "size", "digest")
        if (folded.agg(F.max("size")).first()[0] or 1) == 1:
            return out


def proven(rows: DataFrame, group: str, order: str, height: int = LEVELS) -> DataFrame:
    """``rows`` (with their ``digest``, see ``row_digest``) plus subroot, root and proof.

    A tree holds the rows of one ``group`` by ascending ``order``, nulls first, and subroot is its root. The groups'
    roots, by the group's text as UTF-8 bytes, null first, lead to root. proof has a step per level, from the row up,
    each with the joined digests before and after the node. Rows equal in ``order`` may change places from run to
    run unless they are alike, and the root with them. No rows give no rows. The columns tree, place, size and block
    are the operator's own; columns of ``rows`` with these names are an error.
    """
    own = rows.columns
    if clash := {"tree", "place", "size", "block", "subroot", "root", "proof"} & set(own):
        raise ValueError(f"columns with names that the result needs: {sorted(clash)}")
    keyed = settled(rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))), "leaves")
    lower = storeys(numbered(keyed, "tree", order), height)
    roots = lower[-1][1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = storeys(numbered(roots, "tree", "name"), height)
    nothing = F.lit(None).cast("string")
    above = upper[-1][1].select("tree", "block", nothing.alias("subroot"), F.col("digest").alias("root"), F.array().cast(STEPS).alias("above"))
    for number, (nodes, folded) in enumerate([*reversed(upper), *reversed(lower)], 1):
        asked = folded.join(above, ["tree", "block"])
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        found = nodes.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInArrow(descend, f"{kinds}, subroot string, root string, proof {STEPS}")
        if number == len(upper):  # the groups' roots, each the top of a tree of its own
            above = found.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("block"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("above"))
        else:
            above = found.select("tree", F.col("place").alias("block"), "subroot", "root", F.col("proof").alias("above"))
    return found.select(*own, "subroot", "root", "proof")
