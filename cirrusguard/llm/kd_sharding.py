"""Split a corpus into shards of near-equal bytes with a k-d tree over document metadata.

Every node is cut along the dimension in which its documents are spread widest, at the weighted median (or, for an odd
number of shards, the matching share) of their bytes.  Medians are found by histograms: each pass narrows every node's
cut to one of 4,096 parts of the remaining range, so only counts of fixed size leave the tasks.

Dimensions are the logarithm of a text's size and its characters per byte, each scaled by its range over the corpus, so
that their spreads compare.  They depend on the text alone and equal texts get equal coordinates, so every cut falls at the
edge of a group of copies and they stay together.  Only a group of copies larger than a whole shard is spread, by document id.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrusguard.functions.ranking import global_row_number
from cirrusguard.llm.expressions import text_or_empty
from cirrusguard.session import materialize

COORDINATE_BITS, TIE_BITS, STEP_BITS = 20, 40, 12
DIMENSIONS = ("length", "density")


class Node(NamedTuple):
    """An inner node sends positions below ``cut`` in its dimension to ``low`` and the others to ``high``."""
    dimension: str
    cut: int
    low: Node | int
    high: Node | int


def place_documents(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, a 60-bit position in each dimension).  ``size`` is the text's bytes plus 8."""
    text = text_or_empty()
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                        F.length(text).alias("characters"), F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.xxhash64(text).alias("content_hash"))
    sized = materialize(sized, "sized")
    measures = {"length": F.log2("size"), "density": F.col("characters") / F.col("size")}
    ranges = sized.agg(F.sum("size").alias("total"), *(
        F.struct(F.min(value).alias("low"), F.max(value).alias("high")).alias(name)
        for name, value in measures.items())).first()
    total = ranges["total"] or 0
    larger_than_a_shard = F.col("bytes") > total / shards
    large = (sized.groupBy("content_hash").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
             .where(larger_than_a_shard & (F.col("n") > 1))
             .select("content_hash", F.lit(True).alias("spread")))
    # There are fewer of these groups than shards, so they are broadcast.
    marked = sized.join(F.broadcast(large), "content_hash", "left")
    tie = F.when(F.col("spread"), F.xxhash64("content_hash", "doc_id")).otherwise(F.col("content_hash"))
    top = (1 << COORDINATE_BITS) - 1
    coordinates = {}
    for name, value in measures.items():
        low, high = ranges[name]["low"] or 0.0, ranges[name]["high"] or 0.0
        coordinates[name] = (value - low) / ((high - low) or 1.0) * top
    return marked.select("doc_id", "size", "text_crc32", *(
        F.shiftleft(F.floor(value).cast("bigint"), TIE_BITS).bitwiseOR(F.pmod(tie, F.lit(1 << TIE_BITS))).alias(name)
        for name, value in coordinates.items()))


def leaf_of(tree: Node | int) -> Column:
    """The tree as one column expression: the number of the leaf that a document falls into."""
    if isinstance(tree, int):
        return F.lit(tree)
    return F.when(F.col(tree.dimension) < tree.cut, leaf_of(tree.low)).otherwise(leaf_of(tree.high))


def _widest(placed: DataFrame, leaf: Column) -> dict[int, str]:
    """For each leaf the dimension with the largest standard deviation of coordinates, weighted by bytes."""
    weight, spreads = F.sum("size"), []
    for name in DIMENSIONS:
        at = F.shiftright(name, TIE_BITS).cast("double")
        mean = F.sum(at * F.col("size")) / weight
        spreads.append(F.struct((F.sum(at * at * F.col("size")) / weight - mean * mean).alias("spread"),
                                F.lit(name).alias("name")))
    rows = placed.groupBy(leaf.alias("leaf")).agg(F.greatest(*spreads)["name"].alias("name")).collect()
    return {row["leaf"]: row["name"] for row in rows}


def _cuts(placed: DataFrame, leaf: Column, dimension: dict[int, str], share: dict[int, float]) -> dict[int, int]:
    """The position in each leaf's dimension below which its share of the bytes lies."""
    def by_leaf(values: dict) -> Column:
        return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("leaf")]

    position = F.coalesce(*(F.when(leaf.isin([k for k, name in dimension.items() if name == d]), F.col(d))
                            for d in DIMENSIONS))
    rows = placed.select(leaf.alias("leaf"), position.alias("position"), "size").where(
        F.col("leaf").isin(list(share)))
    prefix, before, total = dict.fromkeys(share, 0), dict.fromkeys(share, 0), {}
    for shift in range(COORDINATE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = rows.where(F.shiftright("position", shift + STEP_BITS) == by_leaf(prefix))
        counts = inside.groupBy("leaf", F.shiftright("position", shift).alias("part")).agg(F.sum("size").alias("bytes"))
        running = Window.partitionBy("leaf").orderBy("part")
        sums = counts.withColumn("upto", F.sum("bytes").over(running)).withColumn(
            "all", F.sum("bytes").over(Window.partitionBy("leaf")))
        if not total:
            total = {row["leaf"]: row["all"] for row in sums.select("leaf", "all").distinct().collect()}
        wanted = {k: share[k] * total[k] - before[k] for k in total}
        # The part in which the running sum reaches the wanted bytes; the next pass looks inside it.
        reached = (sums.where(F.col("upto") >= by_leaf(wanted)).groupBy("leaf")
                   .agg(F.min(F.struct("part", "upto", "bytes")).alias("hit")).select("leaf", "hit.*").collect())
        for row in reached:
            prefix[row["leaf"]] = row["part"]
            before[row["leaf"]] += row["upto"] - row["bytes"]
            nearer = row["upto"] - wanted[row["leaf"]] <= wanted[row["leaf"]] - (row["upto"] - row["bytes"])
            if shift == 0 and nearer:
                prefix[row["leaf"]] += 1
    return prefix


def build_tree(placed: DataFrame, shards: int) -> Node | int:
    """Grow the tree level by level until every leaf is one shard.  An empty leaf is cut anywhere."""
    leaves = {0: shards}           # leaf number -> shards that it still has to become
    cuts: dict[int, tuple[str, int]] = {}
    tree: Node | int = 0

    def grow(number: int) -> Node | int:
        """The subtree of a node; nodes are numbered as in a binary heap."""
        return Node(*cuts[number], grow(2 * number + 1), grow(2 * number + 2)) if number in cuts else number

    while any(size > 1 for size in leaves.values()):
        open_leaves = {k: size for k, size in leaves.items() if size > 1}
        leaf = leaf_of(tree)
        dimension = _widest(placed, leaf)
        share = {k: (size // 2) / size for k, size in open_leaves.items() if k in dimension}
        found = _cuts(placed, leaf, dimension, share) if share else {}
        for k, size in open_leaves.items():
            cuts[k] = (dimension.get(k, DIMENSIONS[0]), found.get(k, 0))
            del leaves[k]
            leaves[2 * k + 1], leaves[2 * k + 2] = size // 2, size - size // 2
        tree = grow(0)
    return _numbered(tree, [0])


def _numbered(tree: Node | int, next_leaf: list[int]) -> Node | int:
    """The tree with its leaves numbered 0, 1, ... from low to high."""
    if isinstance(tree, int):
        next_leaf[0] += 1
        return next_leaf[0] - 1
    low = _numbered(tree.low, next_leaf)
    return tree._replace(low=low, high=_numbered(tree.high, next_leaf))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): ``slot`` counts a shard's documents from 0.

    Without ``shards``, their number follows from ``target_bytes``."""
    if shards is None:
        total = docs.agg(F.sum(F.octet_length(text_or_empty()) + 8)).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    placed = materialize(place_documents(docs.select("doc_id", "text"), shards), "placed")
    sharded = placed.select("doc_id", "size", "text_crc32", leaf_of(build_tree(placed, shards)).alias("shard"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = global_row_number(sharded, [("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)), True)],
                                 [F.col("doc_id"), F.col("text_crc32")], "slot", by=("shard",))
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).cast("bigint").alias("slot"))


def shard_plan(docs: DataFrame, shards: int = 24) -> DataFrame:
    """The shard map with the rule that it keeps to: shards of near-equal bytes, whose number is fixed."""
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
