"""Table profiling and input routing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOGIN_COLUMNS = ("hour_of_day", "failed_attempts")
AUDIT_COLUMNS = ("event_name", "event_time")


def profile(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, row count (a distributed count), column count and column names in order."""
    cols = df.columns
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(cols)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("columns"))


def profiles(named: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile(name, df) for name, df in named.items()])


def route_for(columns: list[str]) -> str:
    """Which analysis a table feeds, judged by its column names only (login classifier wins)."""
    present = set(columns)
    if all(c in present for c in LOGIN_COLUMNS):
        return "login_classifier"
    if all(c in present for c in AUDIT_COLUMNS):
        return "audit_rules"
    return "unsupported"


def routes(spark: SparkSession, named: dict[str, DataFrame]) -> DataFrame:
    """The route of every named table.  Only schemas are inspected; no data is read."""
    rows = [(name, route_for(df.columns)) for name, df in named.items()]
    return spark.createDataFrame(rows, "table_name string, route string")


def detect_threats(table: DataFrame, model=None, users: DataFrame | None = None) -> DataFrame:
    """Run the analysis a table is meant for, chosen by its column names.

    Login features (``hour_of_day`` and ``failed_attempts``) are scored with the trained ``model``; flat audit
    events (``event_name`` and ``event_time``) get the brute-force flag, forest scores and anomaly labels (and
    insider labels when ``users`` is given).  Any other table is rejected."""
    from cirrusguard.operators import audit, classifier
    from cirrusguard.operators import threats
    route = route_for(table.columns)
    if route == "login_classifier":
        if model is None:
            raise ValueError("scoring login features needs a trained model")
        return classifier.score_logins(model, table)
    if route == "audit_rules":
        scored = threats.score_events(audit.brute_force_flags(table))
        if users is None:
            return scored
        return threats.label_insiders(scored, users).withColumn(
            "threat_type", F.when(F.col("anomaly") == -1, F.col("threat_type")))
    raise ValueError("unsupported table: expected login features or flat audit events")
