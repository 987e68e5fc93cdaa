"""A Merkle manifest of a document table, with a version of the tree for every changed document.

Every source has a tree over its documents in the order of their ids, and the
roots of the sources, in order, are the leaves of the tree that gives the
manifest's root.  A node is the SHA-256 digest of up to 16 successive nodes
below it.

The tree is persistent.  Its nodes are stored once, in aligned blocks of 256, which
span two levels.  A changed document makes a new version that copies only its own
ancestors: first those within its block, then those of the blocks above.  All other
nodes are shared, so a thousand versions cost a thousand paths, not a thousand trees.
Blocks are built and read by separate tasks, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrorank.functions.ranks import prefix_sums
from hydrorank.llm.common import ascii_lower, checkpointed
from hydrorank.operators.common import checked_broadcast

FAN_OUT = 16
BLOCK = FAN_OUT ** 2
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*values: Column) -> Column:
    """SHA-256 of the values one after another, each as its byte count, a colon and the value, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _parents(digests: Column) -> Column:
    """The nodes over each run of ``FAN_OUT`` digests."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FAN_OUT).cast("int")),
                       lambda run: F.sha2(_joined(F.slice(digests, run * FAN_OUT + 1, FAN_OUT)), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, size, at, node) as blocks (tree, size, block, nodes, digests, parents, top).

    ``size`` is the number of nodes in the tree at this height; a tree that is down to one node keeps it.
    """
    return (nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("nodes"))
            .withColumn("digests", F.transform("nodes", lambda n: n["node"]["digest"]))
            .withColumn("parents", _parents(F.col("digests")))
            .withColumn("top", F.when(F.col("size") == 1, F.col("digests")[0])
                        .when(F.col("size") <= FAN_OUT, F.col("parents")[0]).otherwise(F.sha2(_joined(F.col("parents")), 256))))


def _grow(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every height, lowest first, and the root of each tree: (tree, digest)."""
    heights = []
    while True:
        heights.append(checkpointed(_blocks(nodes)))
        nodes = heights[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("at"),
                                   F.struct(F.col("top").alias("digest")).alias("node"))
        if largest <= BLOCK:
            return heights, nodes.select("tree", "node.digest")
        largest = -(-largest // BLOCK)


def _beside(digests: Column, place: Column) -> Column:
    """The digests left and right of ``place`` (from 0) in its run."""
    first = place - place % FAN_OUT
    return F.struct(_joined(F.slice(digests, first + 1, place % FAN_OUT)).alias("left"),
                    _joined(F.slice(digests, place + 2, FAN_OUT - 1 - place % FAN_OUT)).alias("right"))


def _paths(heights: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every lowest node with its path: for each ancestor, up to the overall root, the digests beside the way.

    ``above(tree, path, ...)`` has the path that goes on from each tree's root; its other columns are kept.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(heights):
        place = (F.col("found.at") % BLOCK).cast("int")
        own = F.when(F.col("size") == 1, F.array().cast("array<struct<left:string,right:string>>")) \
            .when(F.col("size") <= FAN_OUT, F.array(_beside(F.col("digests"), place))) \
            .otherwise(F.array(_beside(F.col("digests"), place), _beside(F.col("parents"), F.floor(place / FAN_OUT).cast("int"))))
        # The rows above have one row for each block, so the join never repeats a node.
        above = (blocks.join(above, ["tree", "block"])
                 .select(*above.columns, "size", "digests", "parents", F.explode("nodes").alias("found"))
                 .select(*[c for c in above.columns if c not in ("block", "path")], F.col("found.at").alias("block"),
                         F.col("found.node").alias("node"), F.concat(own, "path").alias("path")))
        if blocks is not heights[0]:
            above = above.drop("node")
    return above.drop("block")


def _version(leaf: Column, path: Column) -> Column:
    """The nodes that a version with this leaf has of its own: the leaf and its ancestors, the root last."""
    return F.aggregate(path, F.array(leaf), lambda made, beside: F.concat(made, F.array(
        F.sha2(F.concat(beside["left"], F.element_at(made, -1), beside["right"]), 256))))


def manifest(leaves: DataFrame) -> DataFrame:
    """Place leaves in the tree and make a version for each changed one.

    ``leaves(source, key, leaf, changed)``: ``changed`` is the digest that a leaf has
    now, or null if it is untouched.  One row per leaf: key, leaf, subroot (of its
    source), root, proof (the digests beside its path, as one text), version (its own
    nodes in its version of the tree, from leaf to root).  Sources and keys ascend,
    null first; equal keys go by their leaves.  An empty table gives no rows.
    """
    placed = prefix_sums(checkpointed(leaves.select("source", "key", "leaf", "changed")), ["source", "key", "leaf", "changed"],
                         {"at": None})
    placed = checkpointed(placed)
    # One row for each source; its first place names its tree, in the order of the sources.
    sources = checkpointed(placed.groupBy("source").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("size")))
    count, largest = sources.agg(F.count(F.lit(1)), F.max("size")).first()
    trees = checked_broadcast(sources.withColumnRenamed("source", "_source"))
    nodes = placed.join(trees, F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", "size", (F.col("at") - F.col("tree")).alias("at"),
        F.struct(F.col("leaf").alias("digest"), "key", "changed").alias("node"))
    heights, subroots = _grow(nodes, largest or 0)
    subroots = checkpointed(subroots)
    tops = prefix_sums(subroots, ["tree"], {"at": None}).select(
        F.lit(0).alias("tree"), F.lit(count).alias("size"), (F.col("at") - 1).alias("at"),
        F.struct("digest", F.col("tree").alias("of")).alias("node"))
    upper, root = _grow(tops, count)
    ways = _paths(upper, root.select("tree", F.col("digest").alias("root"), F.array().cast(
        "array<struct<left:string,right:string>>").alias("path")))
    ways = ways.select(F.col("node.of").alias("tree"), F.col("node.digest").alias("subroot"), "root", "path")
    return _paths(heights, ways).select(
        "node.key", F.col("node.digest").alias("leaf"), "subroot", "root",
        F.aggregate("path", F.lit(""), lambda text, beside: F.concat(text, beside["left"], beside["right"])).alias("proof"),
        _version(F.coalesce("node.changed", "node.digest"), F.col("path")).alias("version"))


def audit_lowered(docs: DataFrame, lowered: Column) -> DataFrame:
    """The manifest of ``docs``, and what verification says if some documents had their A-Z lower-cased.

    ``lowered`` is the condition for these.  One row per document: doc_id, leaf, subroot,
    root, proof_sha256, folded_root (root of its version) and verified (whether that is
    the root).  Null fields, repeated rows and ids are leaves like any other; columns that
    are no ``DOCUMENT_FIELDS`` play no part.
    """
    leaves = docs.select(
        "source", F.col("doc_id").alias("key"), digest(*map(F.col, DOCUMENT_FIELDS)).alias("leaf"),
        F.when(lowered, digest(*[ascii_lower(F.col(c)) if c == "text" else F.col(c) for c in DOCUMENT_FIELDS])).alias("changed"))
    folded = F.element_at("version", -1)
    return manifest(leaves).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
