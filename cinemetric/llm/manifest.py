"""Merkle manifest of a dataset: one digest for all rows, and a proof per row.

Rows are the leaves of one tree per group (such as a source), and the groups'
roots are the leaves of a last tree.  A node is the SHA-256 of up to 16
neighbours' digests, written as hexadecimal text one after another.

No tree is ever in one place.  A level of 256 neighbouring nodes is kept as one
string of 64 characters a node; its parents are hashes of fixed-width pieces of
that string, and a node's siblings are the pieces before and after it.  Each
block yields one node of the level above, so every round leaves a 256th of the
rows, until one node per tree remains.  Going back down, each block adds its
siblings to the path of the node it became.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.staging import Scratch
from cinemetric.operators.relational import positions

FANOUT = 16
#: Nodes kept as one string: two levels of a tree.
BLOCK = FANOUT**2
DIGEST = 64
RUN = FANOUT * DIGEST


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and itself.

    A null is a single dash.  So no two different rows give the same input.
    """
    values = [c.cast("string") for c in columns]
    sized = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in sized]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """Root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Gather ``BLOCK`` neighbours of a tree and hash them up to one node.

    A tree of one node stays as it is, one of up to ``FANOUT`` rises a level,
    any other two.
    """
    members = F.array_sort(F.collect_list(F.struct("pos", "digest", "row")), lambda a, b: (a["pos"] - b["pos"]).cast("int"))
    gathered = nodes.groupBy("tree", "size", F.floor(F.col("pos") / BLOCK).alias("block")).agg(members.alias("members"))
    level = gathered.selectExpr(
        "tree", "size", "block", "members.row AS rows", "array_join(members.digest, '') AS level"
    )
    parents = f"transform(sequence(0, (length(level) - 1) div {RUN}), i -> sha2(substring(level, int(i * {RUN} + 1), {RUN}), 256))"
    hashed = level.selectExpr("*", f"CASE WHEN size > 1 THEN array_join({parents}, '') ELSE '' END AS parents")
    top = f"CASE WHEN size = 1 THEN level WHEN size <= {FANOUT} THEN parents ELSE sha2(parents, 256) END"
    return hashed.selectExpr("*", f"{top} AS top")


def _climb(nodes: DataFrame, scratch: Scratch) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every round, and the one node that each tree ends in."""
    rounds = []
    while True:
        blocks = scratch.write(_blocks(nodes), "manifest-level")
        rounds.append(blocks)
        nodes = blocks.selectExpr(
            "tree", "block AS pos", f"(size + {BLOCK - 1}) div {BLOCK} AS size", "top AS digest", "NULL AS row"
        )
        if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
            return rounds, nodes


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry ``path``, ``root`` and ``subroot`` of the last nodes down to the first ones' rows."""
    for blocks in reversed(rounds):
        above = above.select("tree", F.col("pos").alias("block"), "path", "root", "subroot")
        nodes = blocks.join(above, ["tree", "block"]).selectExpr(
            "tree", "block", "size", "level", "parents", "path", "root", "subroot", "posexplode(rows) AS (i, row)"
        )
        near = f"""named_struct('left', substring(level, (i - i % {FANOUT}) * {DIGEST} + 1, i % {FANOUT} * {DIGEST}),
            'right', substring(level, (i + 1) * {DIGEST} + 1, ({FANOUT - 1} - i % {FANOUT}) * {DIGEST}))"""
        far = f"""named_struct('left', substring(parents, 1, int(i div {FANOUT}) * {DIGEST}),
            'right', substring(parents, (int(i div {FANOUT}) + 1) * {DIGEST} + 1))"""
        steps = f"CASE WHEN size = 1 THEN path WHEN size <= {FANOUT} THEN concat(array({near}), path) ELSE concat(array({near}, {far}), path) END"
        above = nodes.selectExpr("tree", f"block * {BLOCK} + i AS pos", "row", f"{steps} AS path", "root", "subroot")
    return above


def _placed(leaves: DataFrame, order: list, scratch: Scratch) -> DataFrame:
    """Number the leaves of each ``tree`` from 0, and add the tree's ``size``."""
    sorted_leaves = positions(leaves, [F.col("tree").asc(), *order])
    trees = scratch.write(sorted_leaves.groupBy("tree").agg(F.min("pos").alias("begin"), F.count("*").alias("size")), "manifest-trees")
    return sorted_leaves.join(trees, "tree").selectExpr("tree", "pos - begin AS pos", "size", "digest", "row")


def prove_rows(rows: DataFrame, digest: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """Build the manifest of ``rows`` and return each row's proof.

    ``digest`` names the column with a row's leaf, see :func:`row_digest`.
    Leaves stand in the order of ``order`` (null first, equal ones by leaf),
    groups in that of their UTF-8 bytes (null first, a group of its own).

    Returns ``row`` (the input row, whatever its columns are called),
    ``subroot`` of its group, ``root`` of the dataset, and ``path``: the digests
    ``left`` and ``right`` of the row's node on each level from the leaf up.
    Keep ``rows`` narrow, as they are carried along.  An empty table has no rows
    and no root.
    """
    scratch = Scratch(rows.sparkSession)
    name = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(order).alias("rank"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    # Digests are taken once, before the sort looks at its keys.
    leaves = scratch.write(leaves, "manifest-leaves")
    rounds, subroots = _climb(_placed(leaves, [F.col("rank").asc(), F.col("digest").asc()], scratch), scratch)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.struct("tree", "digest").alias("row"))
    last_rounds, roots = _climb(_placed(groups, [F.col("name").asc()], scratch), scratch)
    path = F.array().cast("array<struct<left:string,right:string>>")
    top = roots.select("tree", "pos", path.alias("path"), F.col("digest").alias("root"), F.lit("").alias("subroot"))
    proven = _descend(last_rounds, top)
    tops = proven.select("row.tree", F.lit(0).cast("long").alias("pos"), "path", "root", F.col("row.digest").alias("subroot"))
    return _descend(rounds, tops).select("row", "subroot", "root", "path")
