"""Enrichment jobs: explanation prompts for every audited identity and model-written explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrusguard.operators import enrich as ops
from cirrusguard.operators import iam as iam_ops
from cirrusguard.session import fresh_dir
from cirrusguard.sources import tables
from cirrusguard.sources.outputs import write_and_read


def prompts(spark: SparkSession, data_dir: str, style: str = "explain") -> DataFrame:
    return ops.explanation_prompts(iam_ops.iam_audit(tables.iam_users(spark, data_dir)), style)


def explanation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts(spark, data_dir).select("account_id", "user_name", "prompt")


def run_explain_findings(spark: SparkSession, data_dir: str, generate, out_dir: str, style: str = "explain",
                         min_interval: float = 2.0, max_callers: int = 8) -> DataFrame:
    """Explain every audited identity with ``generate`` and write the result before it is used again."""
    explained = ops.explain_findings(prompts(spark, data_dir, style), generate, min_interval, max_callers)
    return write_and_read(spark, explained, f"{out_dir}/explained_findings")


def explain_findings(spark: SparkSession, data_dir: str, generate, min_interval: float = 2.0) -> DataFrame:
    return run_explain_findings(spark, data_dir, generate, fresh_dir(spark, "explain_findings"),
                                min_interval=min_interval)


EXPLANATION_PROMPTS_SQL = """
WITH names AS (
  SELECT account_id, user_name, list_transform(attached_policies, lambda p: p.policy_name) AS n FROM iam_users
), audit AS (
  SELECT account_id, user_name,
    CASE WHEN len(n) > 0 THEN array_to_string(n, ', ') ELSE 'None' END AS attached_policies,
    CASE WHEN len(list_filter(n, lambda x: x IN ('AdministratorAccess', 'IAMFullAccess', 'PowerUserAccess'))) > 0
         THEN array_to_string(list_filter(n, lambda x: x IN ('AdministratorAccess', 'IAMFullAccess', 'PowerUserAccess')), ', ')
         ELSE 'None' END AS risky,
    CASE WHEN len(list_filter(n, lambda x: x IN ('AdministratorAccess', 'IAMFullAccess', 'PowerUserAccess'))) > 0
         THEN 'HIGH' ELSE 'Low' END AS risk_level
  FROM names
)
SELECT account_id, user_name,
  'Explain to a beginner, in 2 to 3 sentences, the security risk of this cloud identity. User: ' || user_name ||
  '. Attached policies: ' || attached_policies || '. High-risk policies found: ' || risky || '. Risk level: ' ||
  risk_level || '.' AS prompt
FROM audit"""
