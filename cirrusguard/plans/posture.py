"""Bucket exposure and security-group jobs over the storage and firewall snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrusguard.operators import posture as ops
from cirrusguard.session import fresh_dir
from cirrusguard.sources import tables
from cirrusguard.sources.outputs import write_and_read, write_table

EXPOSURE_COLUMNS = ["bucket_name", "account_id", "block_public_access", "publicly_accessible", "risk_level"]


def bucket_block_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.block_status(tables.buckets(spark, data_dir)).select(
        "bucket_name", "account_id", "block_public_access")


def bucket_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bucket_exposure(tables.buckets(spark, data_dir)).select(*EXPOSURE_COLUMNS)


def bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bucket_summary(ops.bucket_exposure(tables.buckets(spark, data_dir)))


def bucket_grants_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bucket_grants(tables.buckets(spark, data_dir))


def run_bucket_exposure_scan(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write bucket findings (by account) and the per-account summary; return the findings as written."""
    findings = ops.bucket_exposure(tables.buckets(spark, data_dir)).select(*EXPOSURE_COLUMNS)
    written = write_and_read(spark, findings, f"{out_dir}/findings", ["account_id"])
    write_table(ops.bucket_summary(written), f"{out_dir}/summary")
    return written


def bucket_exposure_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_bucket_exposure_scan(spark, data_dir, fresh_dir(spark, "bucket_exposure_scan"))


def open_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.world_open(ops.ingress_ranges(tables.security_groups(spark, data_dir)))


def sg_rules_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ingress_ranges(tables.security_groups(spark, data_dir))


def world_open_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_rules(spark, data_dir)


def all_ports_open(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.all_ports_open(open_rules(spark, data_dir))


def dangerous_open_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dangerous_open_ports(open_rules(spark, data_dir))


def open_address_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.open_address_space(tables.security_groups(spark, data_dir))


def security_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = tables.security_groups(spark, data_dir)
    return ops.group_summary(groups, ops.dangerous_open_ports(ops.world_open(ops.ingress_ranges(groups))))


def run_security_group_scan(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write open-port findings (by account) and the per-account summary; return the findings as written."""
    groups = tables.security_groups(spark, data_dir)
    findings = ops.dangerous_open_ports(ops.world_open(ops.ingress_ranges(groups)))
    written = write_and_read(spark, findings, f"{out_dir}/findings", ["account_id"])
    write_table(ops.group_summary(groups, written), f"{out_dir}/summary")
    return written


def security_group_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_security_group_scan(spark, data_dir, fresh_dir(spark, "security_group_scan"))


# Expected results as SQL (DuckDB dialect) over views named like the tables.

BUCKET_EXPOSURE_CTE = """
bucket_status AS (
  SELECT bucket_name, account_id, grants,
    CASE WHEN public_access_block IS NULL THEN 'Not Configured'
         WHEN len(list_filter(map_values(public_access_block), lambda v: v IS NULL OR NOT v)) = 0 THEN 'Fully Blocked'
         ELSE 'Partially Open' END AS block_public_access
  FROM buckets
),
bucket_exposure AS (
  SELECT bucket_name, account_id, block_public_access,
    CASE WHEN coalesce(len(list_filter(grants, lambda g: contains(g.grantee_uri, 'AllUsers')
                                                   OR contains(g.grantee_uri, 'AuthenticatedUsers'))) > 0, false)
           THEN 'YES - Public Grant Found'
         WHEN block_public_access <> 'Fully Blocked' THEN 'Possible' ELSE 'No' END AS publicly_accessible
  FROM bucket_status
),
bucket_findings AS (
  SELECT *, CASE WHEN publicly_accessible = 'No' THEN 'Low' ELSE 'HIGH' END AS risk_level FROM bucket_exposure
)"""

BUCKET_BLOCK_STATUS_SQL = f"WITH {BUCKET_EXPOSURE_CTE} SELECT bucket_name, account_id, block_public_access FROM bucket_status"
BUCKET_EXPOSURE_SQL = f"WITH {BUCKET_EXPOSURE_CTE} SELECT * FROM bucket_findings"
BUCKET_EXPOSURE_SCAN_SQL = BUCKET_EXPOSURE_SQL
BUCKET_SUMMARY_SQL = f"""WITH {BUCKET_EXPOSURE_CTE}
SELECT account_id, count(*) AS scanned, count_if(risk_level = 'HIGH') AS exposed FROM bucket_findings GROUP BY account_id"""

BUCKET_GRANTS_FLAT_SQL = """
SELECT bucket_name, account_id, CAST(ord - 1 AS INTEGER) AS ord, g.grantee_type AS grantee_type,
       g.grantee_uri AS grantee_uri, g.grantee_id AS grantee_id, g.permission AS permission
FROM (SELECT bucket_name, account_id, unnest(grants) AS g, unnest(generate_series(1, len(grants))) AS ord FROM buckets)"""

SG_RULES_CTE = """
sg_rules AS (
  SELECT group_id, account_id, group_name, CAST(rule_ord - 1 AS INTEGER) AS rule_ord,
         CAST(range_ord - 1 AS INTEGER) AS range_ord, ip_protocol, from_port, to_port, cidr
  FROM (
    SELECT group_id, account_id, group_name, rule_ord, r.ip_protocol AS ip_protocol, r.from_port AS from_port,
           r.to_port AS to_port, unnest(r.ip_ranges).cidr_ip AS cidr,
           unnest(generate_series(1, len(r.ip_ranges))) AS range_ord
    FROM (SELECT group_id, account_id, group_name, unnest(ip_permissions) AS r,
                 unnest(generate_series(1, len(ip_permissions))) AS rule_ord FROM security_groups)
  )
),
world_open AS (
  SELECT group_id, account_id, coalesce(group_name, 'Unnamed') || ' (' || group_id || ')' AS security_group,
         rule_ord, range_ord, ip_protocol, from_port, to_port
  FROM sg_rules WHERE cidr = '0.0.0.0/0'
),
dangerous(port, service) AS (VALUES (22, 'SSH'), (23, 'Telnet'), (3389, 'RDP'), (3306, 'MySQL'),
                                    (5432, 'PostgreSQL'), (27017, 'MongoDB'), (6379, 'Redis')),
all_ports AS (
  SELECT account_id, security_group, 'ALL PORTS' AS open_port, 'ALL' AS service, '0.0.0.0/0' AS open_to,
         'HIGH' AS risk_level FROM world_open WHERE from_port IS NULL
),
open_ports AS (
  SELECT * FROM all_ports
  UNION ALL
  SELECT account_id, security_group, CAST(port AS VARCHAR), service, '0.0.0.0/0', 'HIGH'
  FROM world_open JOIN dangerous ON port BETWEEN from_port AND to_port
)"""

SG_RULES_FLAT_SQL = f"WITH {SG_RULES_CTE} SELECT * FROM sg_rules"
WORLD_OPEN_RULES_SQL = f"WITH {SG_RULES_CTE} SELECT * FROM world_open"
ALL_PORTS_OPEN_SQL = f"WITH {SG_RULES_CTE} SELECT * FROM all_ports"
DANGEROUS_OPEN_PORTS_SQL = f"WITH {SG_RULES_CTE} SELECT * FROM open_ports"
SECURITY_GROUP_SCAN_SQL = DANGEROUS_OPEN_PORTS_SQL
SECURITY_GROUP_SUMMARY_SQL = f"""WITH {SG_RULES_CTE},
found AS (SELECT account_id, count(*) AS findings FROM open_ports GROUP BY account_id)
SELECT account_id, count(*) AS groups, coalesce(any_value(f.findings), 0) AS findings
FROM security_groups LEFT JOIN found f USING (account_id) GROUP BY account_id"""
