"""Similarity join of documents on their word n-grams: MinHash banding finds candidates, full sets decide.

1. Every text gets a MinHash signature of its shingles (runs of five words), cut into bands.  Texts with equal
   shingles form one class and go on as one representative, so thousands of copies cost one row.
2. Representatives that agree on a whole band are candidates.  The numbers of bands and rows follow from the
   recall wanted at the similarity threshold.  Each bucket only ties its members to its smallest id, never to each
   other; what is tied together, over all bands, is a cluster.
3. Inside a cluster every pair is verified on the full shingle sets, as a product of incidence matrices.  Only counts
   and labels leave the task, so a group of n variants of one text gives n rows and not n^2 pairs.  Large clusters are
   cut into blocks, and pairs of blocks are separate tasks of bounded size.

Links join documents into groups (connected components), found by repeated minimum propagation on written tables.

Nothing is capped: a link between different texts is missed only with the chance that the recall states.
A null or empty text has no shingles, so it links to nothing and is a group of its own.  A repeated row is one more copy.
Ids should be unique otherwise: of different texts with one id, only the first in text order is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrusguard.llm import hashing
from cirrusguard.session import materialize

BLOCK_TEXTS, BLOCK_SHINGLES = 1_500, 1_500_000     # what one side of a verification task holds, about


def choose_bands(threshold: float, recall: float, max_bands: int = 30) -> tuple[int, int]:
    """(bands, rows per band): the most selective banding of at most ``max_bands`` that finds a pair at the
    threshold with at least the wanted probability.  Low thresholds get one row per band and as many bands as needed."""
    best = (1, 1)
    for rows in range(1, 33):
        missed = math.log1p(-min(threshold, 1 - 1e-9) ** rows)
        bands = max(1, math.ceil(math.log(1 - recall) / missed))
        if bands > max_bands and rows > 1:
            break
        best = bands, rows
    return best


def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20240229)
    return (rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, count, dtype=np.uint32))


def min_hashes(shingles: np.ndarray, multipliers: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The minimum of the shingles under each permutation, in blocks that stay in the processor's cache."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(short), 512):
        block = short[begin:begin + 512, None] * multipliers
        block += shifts
        np.minimum(lowest, block.min(axis=0), out=lowest)
    return lowest


def signatures(docs: DataFrame, bands: int, rows: int, width: int) -> DataFrame:
    """(id, text) to id, the sums of the text's shingle hashes (equal for equal shingles), their number, and a hash for
    each band.  A text without words has no bands, and its id in place of the first sum."""
    schema = "id bigint, sum_1 bigint, sum_2 bigint, n_shingles bigint, bands array<bigint>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers, shifts = _permutations(bands * rows)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, starts in hashing.text_chunks(batch.column(1)):
                words, begins = hashing.word_hashes(data, starts)
                sums, signed, filled = [], [np.zeros((0, bands * rows), np.uint32)], np.diff(begins) > 0
                for k, own_id in enumerate(ids[first:first + len(filled)]):
                    if not filled[k]:
                        sums.append((own_id.astype(np.uint64), 0, 0))
                        continue
                    shingles = hashing.shingle_hashes(words[begins[k]:begins[k + 1]], width)
                    sums.append((shingles.sum(), (shingles * (shingles | np.uint64(1))).sum(), len(shingles)))
                    signed.append(min_hashes(shingles, multipliers, shifts)[None])
                banded = np.concatenate(signed).reshape(-1, bands, rows).astype(np.uint64) + np.uint64(1)
                banded = (banded * hashing.PLACES[:rows]).sum(axis=2) + np.arange(bands, dtype=np.uint64)
                offsets = np.append(0, np.cumsum(filled) * bands).astype(np.int32)
                columns = np.array(sums, np.uint64).view(np.int64).T.copy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:first + len(filled)]), *map(pa.array, columns),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashing._mix(banded).view(np.int64).ravel()))],
                    names=["id", "sum_1", "sum_2", "n_shingles", "bands"])

    return docs.select("id", "text").mapInArrow(sign, schema)


def candidate_ties(representatives: DataFrame) -> DataFrame:
    """Distinct (a, b): every id with the smallest id of each of its buckets that others share."""
    keyed = representatives.select("id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("_last")).where("b < _last")
    return keyed.join(shared, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def linked_matrix(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets have at least the threshold's Jaccard similarity.

    Shared shingles are counted by multiplying incidence matrices, some columns at a time."""
    sizes = np.array([len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[columns] > 1
    rows, columns = np.repeat(np.arange(len(sets)), sizes)[common], (np.cumsum(counts > 1) - 1)[columns[common]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(columns[-1]) + 1 if len(columns) else 0, 1024):
        part = slice(*np.searchsorted(columns, [begin, begin + 1024]))
        present = np.zeros((len(sets), min(1024, int(columns[-1]) + 1 - begin)), np.float32)
        present[rows[part], columns[part] - begin] = 1
        shared += present @ present.T
    linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, False)
    return linked


def component_labels(linked: np.ndarray) -> np.ndarray:
    """For each row the smallest row that links lead to."""
    labels = np.full(len(linked), -1)
    for seed in range(len(linked)):
        front = np.array([seed]) if labels[seed] < 0 else np.zeros(0, int)
        while len(front):
            labels[front] = seed
            front = np.flatnonzero(linked[front].any(axis=0) & (labels < 0))
    return labels


def verified_links(members: DataFrame, texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """(id, label, n_links) from members (id, cluster, n_copies, n_shingles) and their texts.

    ``n_links`` counts linked documents, copies included; ``label`` is an id that links lead to.  A cluster of several
    blocks gives several rows per id, to be summed and joined up."""
    sizes = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    placed = (members.join(sizes, "cluster").withColumn("own", own)
              .select("id", "cluster", "n_copies", "own", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("with"))
              .select("id", "cluster", "n_copies", "own", F.least("own", "with").alias("low"),
                      F.greatest("own", "with").alias("high")))

    def verify(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("id", "ascending"), ("text", "ascending")])
        group = group.filter(pa.array(np.diff(group["id"].to_numpy(), prepend=group["id"][0].as_py() - 1) != 0))
        sets = []
        for _, data, starts in hashing.text_chunks(group["text"].combine_chunks()):
            words, begins = hashing.word_hashes(data, starts)
            sets += [np.unique(hashing.shingle_hashes(words[a:b], width)) for a, b in zip(begins[:-1], begins[1:])]
        linked = linked_matrix(sets, threshold)
        own_block = group["own"].to_numpy()
        if group["low"][0] != group["high"][0]:     # pairs inside one block are another task's
            linked &= own_block[:, None] != own_block[None, :]
        counts = linked.astype(np.float64) @ group["n_copies"].to_numpy()
        return pa.table({"id": group["id"], "label": group["id"].take(pa.array(component_labels(linked))),
                         "n_links": pa.array(counts.astype(np.int64))})

    # The members grow with the corpus, so they are never broadcast.
    return (texts.join(placed.hint("merge"), "id").groupBy("cluster", "low", "high")
            .applyInArrow(verify, "id bigint, label bigint, n_links bigint"))


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group) for every linked id; ``group`` is the smallest id that links lead to.

    Each round every id takes the smallest label among its neighbours' and then that label's own label, so a chain
    shortens by half a round.  Labels are written each round, which keeps plans short and survives lost
    executors."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).toDF("id", "other"), "links")
    labels = materialize(both.groupBy("id").agg(F.least("id", F.min("other")).alias("group")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "other"), "other")
                .groupBy("id").agg(F.min("group").alias("near")))
        pulled = labels.join(near, "id").select("id", F.least("group", "near").alias("next"), "group")
        jump = labels.select(F.col("id").alias("next"), F.col("group").alias("further"))
        stepped = materialize(pulled.join(jump, "next", "left")
                              .select("id", F.least("next", "further").alias("next"), "group"), "labels")
        changed = stepped.where("next <> group").limit(1).count()
        labels = stepped.select("id", F.col("next").alias("group"))
        if not changed:
            return labels


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.995,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``group_id`` (the smallest id of its group), ``class_id`` (the smallest
    id with equal shingles), ``n_copies`` (documents of that class) and ``n_links`` (other documents at or above
    the threshold, copies included).  Rows with a null id are left out."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    signed = materialize(signatures(docs, *choose_bands(threshold, recall), width), "signatures")
    classes = materialize(signed.groupBy("sum_1", "sum_2", "n_shingles").agg(
        F.min("id").alias("class_id"), F.count(F.lit(1)).alias("n_copies")), "classes")
    representatives = signed.join(classes.select(F.col("class_id").alias("id")).hint("merge"), "id", "left_semi")
    clusters = connected_groups(candidate_ties(representatives))

    members = (clusters.select("id", F.col("group").alias("cluster"))
               .join(classes.withColumnRenamed("class_id", "id"), "id").select("id", "cluster", "n_copies", "n_shingles"))
    verified = materialize(verified_links(materialize(members, "members"), docs, threshold, width), "verified")
    groups = connected_groups(verified.where("id <> label").select(F.col("id").alias("a"), F.col("label").alias("b")))
    counts = verified.groupBy(F.col("id").alias("class_id")).agg(F.sum("n_links").alias("n_others"))

    described = (classes.join(counts, "class_id", "left")
                 .join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
                 .select("sum_1", "sum_2", "n_shingles", "class_id", "n_copies",
                         F.coalesce("group", "class_id").alias("group_id"),
                         (F.col("n_copies") - 1 + F.coalesce("n_others", F.lit(0))).alias("n_links")))
    return (signed.select("id", "sum_1", "sum_2", "n_shingles").join(described, ["sum_1", "sum_2", "n_shingles"])
            .select(F.col("id").alias(id_col), "group_id", "class_id", "n_copies", "n_links"))


def keep_one_per_group(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.  Columns stay.

    Of repeated ids one row stays.  Rows without an id can't be compared, so all of them stay."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"), threshold, width)
    others = groups.where("doc_id <> group_id").select("doc_id")
    first = docs.where("doc_id IS NOT NULL").join(others.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return first.select(*docs.columns).union(docs.where("doc_id IS NULL"))
