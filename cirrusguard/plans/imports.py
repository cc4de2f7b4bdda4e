"""Jobs that read exports of account tools into tables, set damaged parts aside and list what was read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrusguard.sources import exports
from cirrusguard.sources.outputs import write_and_read, write_table


def _entries(rows: DataFrame, keys: list[str], kind: str, items: Column, name, value) -> DataFrame:
    """One row per list entry with its position."""
    return rows.select(*keys, F.posexplode(items).alias("ord", "_e")).select(
        *keys, F.lit(kind).alias("kind"), "ord", name(F.col("_e")).alias("name"), value(F.col("_e")).alias("value"))


def _null(_entry: Column | None = None) -> Column:
    return F.lit(None).cast("string")


def import_identities(spark: SparkSession, pages: str, out_dir: str) -> DataFrame:
    """Read identity pages, write the users and the rejected pages, and list each user with its policies and devices."""
    read, rejected = exports.read_identity_pages(spark, pages)
    users = write_and_read(spark, read, f"{out_dir}/iam_users")
    write_table(rejected, f"{out_dir}/rejected")
    keys = ["user_id", "account_id", "user_name"]
    itself = users.select(*keys, F.lit("user").alias("kind"), F.lit(0).alias("ord"), F.col("path").alias("name"),
                          _null().alias("value"))
    return (itself
            .unionByName(_entries(users, keys, "attached", F.col("attached_policies"),
                                  lambda e: e["policy_name"], lambda e: e["policy_arn"]))
            .unionByName(_entries(users, keys, "inline", F.col("inline_policies"),
                                  lambda e: e["policy_name"], lambda e: e["document"]))
            .unionByName(_entries(users, keys, "mfa", F.col("mfa_devices"), lambda e: e["serial_number"], _null)))


def import_buckets(spark: SparkSession, records: str, out_dir: str) -> DataFrame:
    """Read bucket records, write the buckets and the rejected records, and list each bucket with its settings and grants;
    a failed lookup is a row of its own."""
    read, rejected = exports.read_bucket_records(spark, records)
    buckets = write_and_read(spark, read, f"{out_dir}/buckets")
    write_table(rejected, f"{out_dir}/rejected")
    keys = ["bucket_name", "account_id"]

    def plain(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select(*keys, F.lit(kind).alias("kind"), F.lit(0).alias("ord"), _null().alias("name"),
                           _null().alias("value"))

    settings = _entries(buckets, keys, "block", F.map_entries("public_access_block"),
                        lambda e: e["key"], lambda e: e["value"].cast("string")).withColumn("ord", F.lit(0))
    grants = _entries(buckets, keys, "grant", F.col("grants"), lambda e: e["permission"],
                      lambda e: F.coalesce(e["grantee_uri"], e["grantee_id"]))
    return (plain(buckets, "bucket").unionByName(settings).unionByName(grants)
            .unionByName(plain(buckets.where("public_access_block IS NULL"), "block failed"))
            .unionByName(plain(buckets.where("grants IS NULL"), "grants failed")))


def import_flows(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Read a text export of flow logs; write and return its lines, and write the rejected ones."""
    read, rejected = exports.read_dated_flows(spark, folder)
    write_table(rejected, f"{out_dir}/rejected")
    return write_and_read(spark, read, f"{out_dir}/flow_lines")
