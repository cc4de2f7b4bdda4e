"""Identity trust jobs: signals, scores, reasons and per-account summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrusguard.operators import audit as audit_ops
from cirrusguard.operators import trust as ops
from cirrusguard.plans.audit import brute_force_events
from cirrusguard.session import fresh_dir
from cirrusguard.sources import tables
from cirrusguard.sources.outputs import write_and_read, write_table

SCAN_COLUMNS = ops.SCORE_COLUMNS + ["reasons"]


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    brute_users = audit_ops.brute_force_users(brute_force_events(spark, data_dir))
    return ops.trust_signals(tables.iam_users(spark, data_dir), brute_users)


def trust_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals(spark, data_dir)


def trust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trust_scores(signals(spark, data_dir)).select(*ops.SCORE_COLUMNS)


def trust_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trust_reasons(signals(spark, data_dir)).select("account_id", "user_name", "reasons")


def trust_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trust_summary(ops.trust_scores(signals(spark, data_dir)))


def mfa_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, how many identities (and how many high-risk identities) have MFA."""
    return ops.mfa_coverage(tables.iam_users(spark, data_dir))


def identity_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trust_reasons(ops.trust_scores(signals(spark, data_dir))).select(*SCAN_COLUMNS)


def run_identity_trust_scan(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write trust scores with reasons (by account) and the per-account summary; return the scores."""
    written = write_and_read(spark, identity_trust(spark, data_dir), f"{out_dir}/scores", ["account_id"])
    write_table(ops.trust_summary(written), f"{out_dir}/summary")
    return written


def identity_trust_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_identity_trust_scan(spark, data_dir, fresh_dir(spark, "identity_trust_scan"))


# Expected results as SQL (DuckDB dialect) over views named like the tables.

def _trust_cte() -> str:
    from cirrusguard.plans.audit import BRUTE_FORCE_CTE
    return f"""{BRUTE_FORCE_CTE},
bf_users AS (SELECT DISTINCT account_id, user_name FROM flagged WHERE brute_force_detected),
signals AS (
  SELECT u.account_id, u.user_name,
    CASE WHEN len(list_filter(u.attached_policies, lambda p: p.policy_name IN
         ('AdministratorAccess', 'IAMFullAccess', 'PowerUserAccess'))) > 0 THEN 'Yes' ELSE 'No' END AS high_risk_policy,
    CASE WHEN len(u.mfa_devices) > 0 THEN 'Yes' ELSE 'No' END AS mfa_enabled,
    CASE WHEN b.user_name IS NOT NULL THEN 'Yes' ELSE 'No' END AS recent_bruteforce_activity
  FROM iam_users u LEFT JOIN bf_users b ON b.account_id = u.account_id AND b.user_name = u.user_name
),
scores AS (
  SELECT *, CAST(greatest(0, 100 - CASE WHEN high_risk_policy = 'Yes' THEN 40 ELSE 0 END
                                 - CASE WHEN mfa_enabled = 'No' THEN 30 ELSE 0 END
                                 - CASE WHEN recent_bruteforce_activity = 'Yes' THEN 20 ELSE 0 END) AS INTEGER) AS trust_score
  FROM signals
),
levels AS (
  SELECT *, CASE WHEN trust_score >= 70 THEN 'Trusted' WHEN trust_score >= 40 THEN 'Caution' ELSE 'Untrusted' END
              AS trust_level,
    coalesce(nullif(concat_ws(', ', CASE WHEN high_risk_policy = 'Yes' THEN 'High-risk policy attached' END,
                                    CASE WHEN mfa_enabled = 'No' THEN 'MFA not enabled' END,
                                    CASE WHEN recent_bruteforce_activity = 'Yes' THEN 'Involved in brute-force event' END),
                     ''), 'No issues found') AS reasons
  FROM scores
)"""


TRUST_CTE = _trust_cte()
TRUST_SIGNALS_SQL = f"WITH {TRUST_CTE} SELECT * FROM signals"
TRUST_SCORES_SQL = f"WITH {TRUST_CTE} SELECT * EXCLUDE (reasons) FROM levels"
TRUST_REASONS_SQL = f"WITH {TRUST_CTE} SELECT account_id, user_name, reasons FROM levels"
IDENTITY_TRUST_SCAN_SQL = f"WITH {TRUST_CTE} SELECT * FROM levels"
TRUST_SUMMARY_SQL = f"""WITH {TRUST_CTE}
SELECT account_id, round_even(avg(trust_score), 1) AS avg_trust, count_if(trust_level = 'Untrusted') AS untrusted,
       count_if(mfa_enabled = 'No') AS no_mfa FROM levels GROUP BY account_id"""
MFA_COVERAGE_SQL = """
WITH u AS (
  SELECT account_id, len(mfa_devices) > 0 AS mfa,
    len(list_filter(attached_policies, lambda p: p.policy_name IN
        ('AdministratorAccess', 'IAMFullAccess', 'PowerUserAccess'))) > 0 AS risky
  FROM iam_users
)
SELECT account_id, count(*) AS identities, count_if(mfa) AS with_mfa, count_if(mfa) / count(*) AS mfa_share,
       count_if(risky) AS high_risk, count_if(risky AND mfa) AS high_risk_with_mfa,
       CASE WHEN count_if(risky) > 0 THEN count_if(risky AND mfa) / count_if(risky) END AS high_risk_mfa_share
FROM u GROUP BY account_id"""
