"""Identity and access jobs over the identity snapshots and managed-policy catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrusguard.operators import iam as ops
from cirrusguard.session import fresh_dir
from cirrusguard.sources import tables
from cirrusguard.sources.outputs import write_and_read, write_table

FINDING_COLUMNS = ["account_id", "user_name", "attached_policies", "risky_policies_found", "risk_level",
                   "shadow_admin_risk", "escalation_actions"]


def iam_findings(users: DataFrame, policies: DataFrame) -> DataFrame:
    """Per-user IAM findings: risky policies and shadow-admin escalation paths."""
    return ops.shadow_admins(ops.iam_audit(users), users, policies).select(*FINDING_COLUMNS)


def iam_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.iam_audit(tables.iam_users(spark, data_dir))


def iam_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.graph_edges(tables.iam_users(spark, data_dir))


def iam_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.graph_vertices(tables.iam_users(spark, data_dir))


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_actions(tables.iam_users(spark, data_dir), tables.managed_policies(spark, data_dir))


def shadow_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    findings = iam_findings(tables.iam_users(spark, data_dir), tables.managed_policies(spark, data_dir))
    return findings.select("account_id", "user_name", "risk_level", "shadow_admin_risk", "escalation_actions")


def iam_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.iam_summary(iam_findings(tables.iam_users(spark, data_dir), tables.managed_policies(spark, data_dir)))


def shadow_admin_list(spark: SparkSession, data_dir: str) -> DataFrame:
    findings = iam_findings(tables.iam_users(spark, data_dir), tables.managed_policies(spark, data_dir))
    return (findings.filter(F.col("shadow_admin_risk") == ops.YES_SHADOW)
            .select("account_id", "user_name", "escalation_actions"))


def escalation_path_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shadow admin's escalation actions with the inline or managed policy document that grants them."""
    users = tables.iam_users(spark, data_dir)
    policies = tables.managed_policies(spark, data_dir)
    shadows = (iam_findings(users, policies).filter(F.col("shadow_admin_risk") == ops.YES_SHADOW)
               .select("account_id", "user_name"))
    return ops.escalation_grants(users, policies).join(shadows, ops.USER, "left_semi").select(
        "account_id", "user_name", "action", "source", "policy", "version_id")


def iam_attachments_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.attachments(tables.iam_users(spark, data_dir))


def iam_inline_policies_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.inline_policies(tables.iam_users(spark, data_dir))


def iam_mfa_devices_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mfa_devices(tables.iam_users(spark, data_dir))


def run_iam_risk_audit(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write per-user findings, the user-policy graph and the per-account summary; return the findings."""
    users = tables.iam_users(spark, data_dir)
    findings = iam_findings(users, tables.managed_policies(spark, data_dir))
    written = write_and_read(spark, findings, f"{out_dir}/findings", ["account_id"])
    write_table(ops.graph_edges(users), f"{out_dir}/graph_edges", ["account_id"])
    write_table(ops.graph_vertices(users), f"{out_dir}/graph_vertices", ["account_id"])
    write_table(ops.iam_summary(written), f"{out_dir}/summary")
    return written


def iam_risk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_iam_risk_audit(spark, data_dir, fresh_dir(spark, "iam_risk_audit"))


# Expected results as SQL (DuckDB dialect) over views named like the tables.

RISKY_LIST = "('AdministratorAccess', 'IAMFullAccess', 'PowerUserAccess')"
ESCALATION_LIST = """('iam:AddUserToGroup', 'iam:AttachRolePolicy', 'iam:AttachUserPolicy', 'iam:CreateAccessKey',
  'iam:CreateLoginProfile', 'iam:CreatePolicyVersion', 'iam:PassRole', 'iam:PutRolePolicy', 'iam:PutUserPolicy',
  'iam:SetDefaultPolicyVersion', 'iam:UpdateAssumeRolePolicy', 'iam:UpdateLoginProfile')"""

IAM_AUDIT_CTE = f"""
iam_names AS (
  SELECT account_id, user_name, list_transform(attached_policies, lambda p: p.policy_name) AS names FROM iam_users
),
iam_audit AS (
  SELECT account_id, user_name,
    CASE WHEN len(names) > 0 THEN array_to_string(names, ', ') ELSE 'None' END AS attached_policies,
    CASE WHEN len(list_filter(names, lambda n: n IN {RISKY_LIST})) > 0
         THEN array_to_string(list_filter(names, lambda n: n IN {RISKY_LIST}), ', ') ELSE 'None' END AS risky_policies_found,
    CASE WHEN len(list_filter(names, lambda n: n IN {RISKY_LIST})) > 0 THEN 'HIGH' ELSE 'Low' END AS risk_level
  FROM iam_names
)"""

IAM_AUDIT_SQL = f"WITH {IAM_AUDIT_CTE} SELECT * FROM iam_audit"

USER_ACTIONS_CTE = """
all_policies AS (SELECT * FROM builtin_policies UNION ALL SELECT * FROM account_policies),
default_docs AS (
  SELECT policy_arn, v.document AS doc
  FROM (SELECT policy_arn, default_version_id, unnest(versions) AS v FROM all_policies)
  WHERE v.version_id = default_version_id
),
attached AS (SELECT account_id, user_name, a.policy_arn AS policy_arn
             FROM (SELECT account_id, user_name, unnest(attached_policies) AS a FROM iam_users)),
docs AS (
  SELECT account_id, user_name, p.document AS doc
  FROM (SELECT account_id, user_name, unnest(inline_policies) AS p FROM iam_users)
  UNION ALL
  SELECT t.account_id, t.user_name, d.doc FROM attached t JOIN default_docs d USING (policy_arn)
),
valid_docs AS (SELECT account_id, user_name, CASE WHEN json_valid(doc) THEN doc END AS doc FROM docs),
stmt_json AS (SELECT account_id, user_name, json_extract(doc, '$.Statement') AS st FROM valid_docs WHERE doc IS NOT NULL),
stmt_lists AS (
  SELECT account_id, user_name,
    CASE WHEN json_type(st) = 'ARRAY' THEN json_extract(st, '$[*]') WHEN json_type(st) = 'OBJECT' THEN [st] END AS sts
  FROM stmt_json
),
stmts AS (SELECT account_id, user_name, unnest(sts) AS s FROM stmt_lists),
action_json AS (SELECT account_id, user_name, json_extract(s, '$.Action') AS a FROM stmts),
action_lists AS (
  SELECT account_id, user_name,
    CASE WHEN json_type(a) = 'ARRAY' THEN json_extract_string(a, '$[*]') WHEN a IS NOT NULL AND json_type(a) <> 'NULL'
         THEN [json_extract_string(a, '$')] END AS acts
  FROM action_json
),
user_actions AS (
  SELECT DISTINCT account_id, user_name, action
  FROM (SELECT account_id, user_name, unnest(acts) AS action FROM action_lists) WHERE action IS NOT NULL
)"""

USER_ACTIONS_SQL = f"WITH {USER_ACTIONS_CTE} SELECT * FROM user_actions"

SHADOW_CTE = f"""{IAM_AUDIT_CTE}, {USER_ACTIONS_CTE},
held AS (
  SELECT account_id, user_name, array_to_string(list_sort(list(action)), ', ') AS acts
  FROM user_actions WHERE action IN {ESCALATION_LIST} GROUP BY account_id, user_name
),
iam_findings AS (
  SELECT a.*,
    CASE WHEN a.risk_level = 'Low' AND h.acts IS NOT NULL THEN 'YES - Potential Escalation Path' ELSE 'No' END
      AS shadow_admin_risk,
    CASE WHEN a.risk_level = 'Low' AND h.acts IS NOT NULL THEN h.acts ELSE 'None' END AS escalation_actions
  FROM iam_audit a LEFT JOIN held h USING (account_id, user_name)
)"""

SHADOW_ADMINS_SQL = f"""WITH {SHADOW_CTE}
SELECT account_id, user_name, risk_level, shadow_admin_risk, escalation_actions FROM iam_findings"""

IAM_RISK_AUDIT_SQL = f"WITH {SHADOW_CTE} SELECT * FROM iam_findings"

IAM_SUMMARY_SQL = f"""WITH {SHADOW_CTE}
SELECT account_id, count(*) AS users, count_if(risk_level = 'HIGH') AS high_risk,
       count_if(shadow_admin_risk <> 'No') AS shadow_admins
FROM iam_findings GROUP BY account_id"""

SHADOW_ADMIN_LIST_SQL = f"""WITH {SHADOW_CTE}
SELECT account_id, user_name, escalation_actions FROM iam_findings
WHERE shadow_admin_risk = 'YES - Potential Escalation Path'"""

IAM_GRAPH_EDGES_SQL = """
SELECT DISTINCT account_id, user_name, a.policy_name AS policy_name
FROM (SELECT account_id, user_name, unnest(attached_policies) AS a FROM iam_users)"""

IAM_GRAPH_VERTICES_SQL = f"""
SELECT account_id, user_name AS id, 'user' AS node_type, 'user' AS node_class FROM iam_users
UNION ALL
SELECT DISTINCT account_id, a.policy_name, 'policy',
  CASE WHEN a.policy_name IN {RISKY_LIST} THEN 'risky_policy' ELSE 'policy' END
FROM (SELECT account_id, unnest(attached_policies) AS a FROM iam_users)"""

IAM_ATTACHMENTS_FLAT_SQL = """
SELECT account_id, user_name, CAST(ord - 1 AS INTEGER) AS ord, a.policy_name AS policy_name, a.policy_arn AS policy_arn
FROM (SELECT account_id, user_name, unnest(attached_policies) AS a,
             unnest(generate_series(1, len(attached_policies))) AS ord FROM iam_users)"""

IAM_INLINE_POLICIES_FLAT_SQL = """
SELECT account_id, user_name, CAST(ord - 1 AS INTEGER) AS ord, p.policy_name AS policy_name, p.document AS document
FROM (SELECT account_id, user_name, unnest(inline_policies) AS p,
             unnest(generate_series(1, len(inline_policies))) AS ord FROM iam_users)"""

IAM_MFA_DEVICES_FLAT_SQL = """
SELECT account_id, user_name, CAST(ord - 1 AS INTEGER) AS ord, d.serial_number AS serial_number,
       d.enable_date AS enable_date
FROM (SELECT account_id, user_name, unnest(mfa_devices) AS d,
             unnest(generate_series(1, len(mfa_devices))) AS ord FROM iam_users)"""

ESCALATION_PATH_DETAIL_SQL = f"""WITH {SHADOW_CTE},
inline_docs AS (
  SELECT account_id, user_name, p.policy_name AS policy, CASE WHEN json_valid(p.document) THEN p.document END AS doc
  FROM (SELECT account_id, user_name, unnest(inline_policies) AS p FROM iam_users)
),
managed_docs AS (
  SELECT t.account_id, t.user_name, d.policy_arn AS policy, d.version_id,
         CASE WHEN json_valid(d.doc) THEN d.doc END AS doc
  FROM attached t JOIN (
    SELECT policy_arn, v.version_id AS version_id, v.document AS doc
    FROM (SELECT policy_arn, default_version_id, unnest(versions) AS v FROM all_policies)
    WHERE v.version_id = default_version_id) d USING (policy_arn)
),
sourced AS (
  SELECT account_id, user_name, 'inline' AS source, policy, CAST(NULL AS VARCHAR) AS version_id, doc FROM inline_docs
  UNION ALL
  SELECT account_id, user_name, 'managed', policy, version_id, doc FROM managed_docs
),
st AS (
  SELECT *, json_extract(doc, '$.Statement') AS s FROM sourced WHERE doc IS NOT NULL
),
sts AS (
  SELECT *, CASE WHEN json_type(s) = 'ARRAY' THEN json_extract(s, '$[*]') WHEN json_type(s) = 'OBJECT' THEN [s] END AS l
  FROM st
),
one AS (SELECT account_id, user_name, source, policy, version_id, unnest(l) AS stmt FROM sts),
act AS (SELECT *, json_extract(stmt, '$.Action') AS a FROM one),
acts AS (
  SELECT account_id, user_name, source, policy, version_id,
    CASE WHEN json_type(a) = 'ARRAY' THEN json_extract_string(a, '$[*]')
         WHEN a IS NOT NULL AND json_type(a) <> 'NULL' THEN [json_extract_string(a, '$')] END AS al
  FROM act
),
grants AS (
  SELECT DISTINCT account_id, user_name, action, source, policy, version_id
  FROM (SELECT account_id, user_name, source, policy, version_id, unnest(al) AS action FROM acts)
  WHERE action IN {ESCALATION_LIST}
)
SELECT g.* FROM grants g JOIN iam_findings f USING (account_id, user_name)
WHERE f.shadow_admin_risk = 'YES - Potential Escalation Path'"""
