"""Write result tables and read them back with the schema they were written with.

Nothing here deletes or overwrites: tables go to new paths, and tables that change over time (the outputs of
streaming jobs) are written as new version folders, of which readers take the newest complete one.

Reading back with the written schema keeps partition columns such as 12-digit account ids as text (partition
type inference would turn them into numbers).  Jobs return what they read back, so a result that was
written is never recomputed and its lineage is cut at the write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists",
                summary: bool = False) -> None:
    """Write ``df`` as Parquet to a new ``path``; an existing path is an error, never overwritten.

    The rows of a partition are brought together first, so the number of files follows the partitions and not the tasks
    times the partitions.  A ``summary`` has few rows in each partition: there the files are the work, and all cores share
    them however small the table is."""
    if not partition_by:
        df.write.mode(mode).parquet(path)
        return
    if summary:
        together = df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_by)
    else:
        together = df.hint("rebalance", *partition_by)
    together.write.mode(mode).partitionBy(*partition_by).parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, columns in the original order."""
    schema = df.schema
    write_table(df, path, partition_by)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` unless it exists, so that a stream may follow it before anything is written there."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as a new version folder under ``root``; earlier versions are left as they are.  A retried
    version gets its own folder, so a failed attempt is never overwritten either."""
    path = f"{root.rstrip('/')}/v{version:012d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder under ``root`` (highest version with a success marker), or None."""
    jvm = spark.sparkContext._jvm
    jroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = jroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jroot):
        return None
    names = sorted((status.getPath().getName() for status in fs.listStatus(jroot)
                    if status.isDirectory() and status.getPath().getName().startswith("v")), reverse=True)
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/_SUCCESS")):
            return f"{root.rstrip('/')}/{name}"
    return None
