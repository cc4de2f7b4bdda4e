"""Profiling and routing jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrusguard.operators import profile as ops
from cirrusguard.sources import tables

PROFILED = ["audit_log", "flow_log", "login_events", "iam_users", "builtin_policies", "account_policies", "buckets",
            "security_groups"]
ROUTED = ["audit_log", "login_events", "flow_log", "iam_users", "buckets", "security_groups"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.profiles({name: tables.stored_table(spark, data_dir, name) for name in PROFILED})


def threat_router(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.routes(spark, {name: tables.stored_table(spark, data_dir, name) for name in ROUTED})


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {name})) AS n_columns, "
    f"(SELECT list(column_name) FROM (DESCRIBE {name})) AS columns"
    for name in PROFILED)

THREAT_ROUTER_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CASE "
    f"WHEN (SELECT count(*) FROM (DESCRIBE {name}) WHERE column_name IN ('hour_of_day', 'failed_attempts')) = 2 "
    f"THEN 'login_classifier' "
    f"WHEN (SELECT count(*) FROM (DESCRIBE {name}) WHERE column_name IN ('event_name', 'event_time')) = 2 "
    f"THEN 'audit_rules' ELSE 'unsupported' END AS route"
    for name in ROUTED)
