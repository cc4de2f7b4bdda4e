"""Session settings and shared storage for jobs that write intermediate or final tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from cirrusguard.sources.outputs import make_folder

# Settings every job relies on: UTC timestamps, adaptive execution (runtime broadcast of small sides,
# skew-join splitting, partition coalescing) and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "cirrusguard", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.  On a cluster leave ``master`` unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name a shared folder there.  Only a local-mode session without the setting gets a fresh
    temporary folder, so that tests and single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cirrusguard jobs")
    root = tempfile.mkdtemp(prefix="cirrusguard-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root, for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the checkpoint root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def materialize(df, name: str = "stage"):
    """Cut the lineage of a result that several later steps read: write it as Parquet under the shared
    checkpoint folder and read it back, so recomputation and executor loss never repeat the work before it, and
    each later step reads only the columns it needs."""
    spark = df.sparkSession
    path = f"{fresh_dir(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
