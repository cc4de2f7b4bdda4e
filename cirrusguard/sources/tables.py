"""Read the exported tables of a data folder with their declared schemas.

A data folder holds one Parquet dataset per table (``<folder>/<table>.parquet``); the path may use any Hadoop
file system URI.  Reading with a declared schema keeps column pruning and filter pushdown intact and never
infers types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrusguard import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One exported table with the columns that its files really have."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One exported table, typed by its declared schema.  A column that the files lack is an error, not NULL."""
    missing = set(schemas.TABLES[name].fieldNames()) - set(stored_table(spark, data_dir, name).columns)
    if missing:
        raise ValueError(f"table {name} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_log")


def flow_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_log")


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def iam_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "iam_users")


def managed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-in and account-owned managed policies together; arns are unique across both."""
    return read_table(spark, data_dir, "builtin_policies").unionByName(
        read_table(spark, data_dir, "account_policies"))


def buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "buckets")


def security_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "security_groups")


def read_flow_text(spark: SparkSession, paths) -> DataFrame:
    """Raw flow-log text exports, one record per line, several files at once.

    Each file holds one log stream; ``log_stream`` is the file name without its extension.  ``line_id`` is a
    hash of (file, line text): a record carries its own start and end times, so an identical line in the same
    file is a re-read copy and gets the same id, and re-reading a file gives the same ids on any split size."""
    from pyspark.sql import functions as F
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(F.col("value").alias("message"),
                                          F.col("_metadata.file_path").alias("_path"))
    stream = F.regexp_extract(F.col("_path"), r"([^/]+?)(\.[^./]*)?$", 1)
    return (lines.withColumn("log_stream", stream)
            .withColumn("line_id", F.xxhash64(F.col("_path"), F.col("message")))
            .select("line_id", "log_stream", "message"))
