"""Connected components of a link table, by alternating star steps.

Each step replaces links by links to the smallest neighbour, first for the
larger neighbours of a node, then for the smaller ones, until every component
is a star around its smallest id.  The number of steps grows with the
logarithm of the longest chain.  A step is a grouped minimum and a join, so a
node with very many links is summed before the shuffle and its join partition
can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.staging import Scratch


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _star(links: DataFrame, scratch: Scratch) -> DataFrame:
    """One large-star and one small-star step over distinct links u > v."""
    both = _both_ways(links)
    least = scratch.write(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "star-least")
    # Larger neighbours of a node move to its smallest neighbour.
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    large = scratch.write(large, "star-large")
    scratch.drop(least)
    # Smaller neighbours of a node, and the node, move to the smallest one.
    down = scratch.write(large.groupBy("u").agg(F.min("v").alias("m")), "star-down")
    small = (
        large.join(down, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where("u != v")
        .union(down.select("u", F.col("m").alias("v")))
        .distinct()
    )
    small = scratch.write(small, "star-small")
    scratch.drop(large, down)
    return small


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Component of each linked node: ``(id, component)``, the smallest id.

    ``links`` has two columns of ids; loops, repeats and nulls do no harm.
    Nodes without a link to another node are left out.
    """
    a, b = links.columns[:2]
    links = scratch.write(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    digest = None
    while True:
        now = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v") % 1_000_003).alias("h")).first()
        # A star around the least id: no centre has a smaller neighbour.
        if now == digest or not now["n"]:
            heads = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(heads)
        digest = now
        after = _star(links, scratch)
        scratch.drop(links)
        links = after


def neighbourhoods(members: DataFrame, item: str, keys: list[str], scratch: Scratch) -> DataFrame:
    """Components of items that share a key: ``(id, component)``.

    Every item of a bucket is tied to the bucket's smallest item, so a bucket
    of any size costs one link per member.
    """
    heads = scratch.write(
        members.groupBy(*keys).agg(F.min(item).alias("least"), F.max(item).alias("last")).where("least < last").drop("last"),
        "bucket-heads",
    )
    out = connected_components(members.join(heads, keys).select(item, "least"), scratch)
    scratch.drop(heads)
    return out


def least_work(near: DataFrame, members: DataFrame, keys: list[str], limit: int, scratch: Scratch) -> DataFrame:
    """Divide neighbourhoods above ``limit`` into their buckets where that saves work.

    A large neighbourhood may be one group of copies that fill every bucket, or
    a chain of small buckets whose items have little in common.  Pairs cost the
    square of a group's size, so a neighbourhood is compared bucket by bucket
    if the squares of its buckets add up to less than its own.  ``near`` has
    ``id``, ``component`` and ``size``, ``members`` has ``id`` and ``keys``.
    Returns ``near`` with the groups to compare as ``component``; an item of
    several buckets is in several groups.
    """
    large = scratch.write(
        near.groupBy("component").agg(F.sum("size").cast("double").alias("total")).where(F.col("total") > limit), "large-neighbourhoods"
    )
    placed = scratch.write(near.join(large, "component").join(members, "id"), "large-buckets")
    buckets = placed.groupBy("component", "total", *keys).agg(F.sum("size").cast("double").alias("held"), F.count("*").alias("n"))
    buckets = scratch.write(buckets.where("n > 1"), "bucket-sizes")
    chains = buckets.groupBy("component", "total").agg(F.sum(F.col("held") * F.col("held")).alias("work"))
    chains = scratch.write(chains.where("work < total * total").select("component"), "chained-neighbourhoods")
    shared = buckets.join(chains, "component").select("component", *keys)
    apart = placed.join(shared, ["component", *keys]).select("id", F.xxhash64("component", *keys).alias("component"), "size")
    return near.join(chains, "component", "left_anti").select("id", "component", "size").union(apart)


def in_blocks(near: DataFrame, limit: int, scratch: Scratch) -> DataFrame:
    """Place the items of each component in groups that compare all its pairs.

    ``near`` has ``id``, ``component`` and ``size``.  A component of up to
    ``limit`` is one group.  A larger one is dealt into parts of about that
    size, and each pair of parts is a group ``(component, a, b)``, so no group
    grows with its component.  Returns ``id, component, part, a, b``; where
    ``a < b``, only pairs between the two parts are to be compared.
    """
    parts = scratch.write(
        near.groupBy("component").agg(F.ceil((F.sum("size") + 1) / limit).cast("int").alias("n")), "component-parts"
    )
    return (
        near.join(parts, "component")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select("id", "component", "part", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    )
