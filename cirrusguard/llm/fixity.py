"""Audit copies of a web archive with Merkle trees over their records.

Pages are laid out as WARC records in archive files.  Each record is hashed, records are grouped by ranges of offsets,
and ranges by larger ranges, up to one root per archive.  Two replicas with equal roots hold the same bytes.  Where roots
differ, only the mismatching branches are followed down, level by level, until the damaged records are found.

Since ranges are fixed by offset and not by record number, one lost record changes one branch and not all later ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrusguard.session import materialize

ARCHIVE_BYTES = 64 << 20       # bytes of pages in one archive file, about
RANGE_BITS = 18                # bytes of the smallest range: 2^18
FAN_BITS = 4                   # each level joins 2^4 ranges
LEVELS = 5                     # the top range covers 2^(18 + 4 * 5) bytes, more than any archive file


def warc_record(url: Column, body: Column) -> Column:
    """A page as a WARC response record, without the blank lines that separate records."""
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(F.coalesce(body, F.lit(""))).cast("string"), F.lit("\r\n\r\n"),
                    F.coalesce(body, F.lit("")))


def lay_out_archives(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """(archive, offset, page_id, length, digest): where each page's record lies, and the hash of its bytes.

    Pages are spread over archive files by a hash of their id.  A null page is a record without a body."""
    record = warc_record(F.col("url"), F.col("html"))
    hashed = materialize(pages.select("page_id", (F.octet_length(record) + 4).cast("bigint").alias("length"),
                                      F.sha2(record.cast("binary"), 256).alias("digest")), "warc_records")
    total = hashed.agg(F.sum("length")).first()[0] or 0
    archives = max(1, total // archive_bytes)
    before = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return (hashed.withColumn("archive", F.pmod(F.xxhash64("page_id"), F.lit(archives)))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select("archive", "offset", "page_id", "length", "digest"))


def hash_tree(records: DataFrame) -> DataFrame:
    """(level, archive, node, digest) for all ranges of a replica's records.  Level 0 has the smallest ranges.

    A range's digest covers the offsets, lengths and hashes of its records in order; repeated records count."""
    def joined(order: str, *parts: str) -> Column:
        ordered = F.array_sort(F.collect_list(F.struct(order, *parts)))
        return F.sha2(F.array_join(F.transform(ordered, lambda r: F.concat_ws(":", *(r[p] for p in (order, *parts)))),
                                   ","), 256).alias("digest")

    level = materialize(records.groupBy("archive", F.shiftright("offset", RANGE_BITS).alias("node"))
                        .agg(joined("offset", "length", "digest")), "hash_ranges")
    levels = [level.withColumn("level", F.lit(0))]
    for k in range(1, LEVELS + 1):
        level = (level.select("archive", F.col("node").alias("child"), "digest")
                 .groupBy("archive", F.shiftright("child", FAN_BITS).alias("node")).agg(joined("child", "digest")))
        levels.append(level.withColumn("level", F.lit(k)))
    return reduce(DataFrame.unionByName, levels).select("level", "archive", "node", "digest")


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or which only one side has."""
    return (left.withColumnRenamed("digest", "one").join(right.withColumnRenamed("digest", "other"), keys, "full")
            .where(~F.col("one").eqNullSafe(F.col("other"))))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(archive, offset, length, page_id, fault) for every record that differs between two replicas.

    Both take the columns of ``lay_out_archives``.  ``fault`` is ``changed``, ``missing`` (from the replica) or
    ``extra``.  Both must be written tables: records are read only in the ranges that the trees lead to."""
    trees = [materialize(hash_tree(records), "hash_tree") for records in (original, replica)]
    suspects = None
    for level in range(LEVELS, -1, -1):
        nodes = [tree.where(F.col("level") == level).select("archive", "node", "digest") for tree in trees]
        if suspects is not None:
            parents = suspects.select("archive", F.col("node").alias("parent"))
            nodes = [side.withColumn("parent", F.shiftright("node", FAN_BITS))
                     .join(parents, ["archive", "parent"], "left_semi").drop("parent") for side in nodes]
        # Written at each level, so that the next one reads a few rows instead of all levels above again.
        suspects = materialize(_differing(*nodes, ["archive", "node"]).select("archive", "node"), "differing_ranges")
        if suspects.isEmpty():
            break

    def inside(records: DataFrame) -> DataFrame:
        return (records.withColumn("node", F.shiftright("offset", RANGE_BITS))
                .join(suspects, ["archive", "node"], "left_semi").select("archive", "offset", "length", "page_id", "digest"))

    left, right = (inside(records).groupBy("archive", "offset", "length", "page_id", "digest").count().select(
        "archive", "offset", F.struct("length", "page_id").alias(name),
        F.concat_ws(":", "digest", "count").alias("digest")) for records, name in ((original, "mine"), (replica, "theirs")))
    fault = (F.when(F.col("other").isNull(), F.lit("missing")).when(F.col("one").isNull(), F.lit("extra"))
             .otherwise(F.lit("changed")))
    record = F.coalesce("mine", "theirs")
    return (_differing(left, right, ["archive", "offset"])
            .select("archive", "offset", record["length"].alias("length"), record["page_id"].alias("page_id"),
                    fault.alias("fault")))
