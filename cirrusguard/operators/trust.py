"""Identity trust: three yes/no signals per identity, a 0-100 score, a level and readable reasons.

Scores as defined (kept on purpose): an identity whose only fault is missing MFA scores 70 and is Trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrusguard import rules
from cirrusguard.functions.columns import yes_no

USER = ["account_id", "user_name"]
SIGNAL_COLUMNS = ["account_id", "user_name", "high_risk_policy", "mfa_enabled", "recent_bruteforce_activity"]
SCORE_COLUMNS = SIGNAL_COLUMNS + ["trust_score", "trust_level"]


def trust_signals(users: DataFrame, brute_force_users: DataFrame | None,
                  risky=rules.HIGH_RISK_POLICIES) -> DataFrame:
    """One row per identity.  ``brute_force_users`` holds (account_id, user_name) rows; None means no
    threat scan ran, so nobody is a brute-force user."""
    risky_attached = F.exists("attached_policies", lambda p: p["policy_name"].isin(*risky))
    base = users.select(*USER,
                        yes_no(F.coalesce(risky_attached, F.lit(False))).alias("high_risk_policy"),
                        yes_no(F.coalesce(F.size("mfa_devices") > 0, F.lit(False))).alias("mfa_enabled"))
    if brute_force_users is None:
        return base.withColumn("recent_bruteforce_activity", F.lit("No"))
    involved = brute_force_users.select(*USER).distinct().withColumn("_bf", F.lit(True))
    return (base.join(involved, USER, "left")
            .withColumn("recent_bruteforce_activity", yes_no(F.coalesce(F.col("_bf"), F.lit(False))))
            .drop("_bf").select(*SIGNAL_COLUMNS))


def trust_scores(signals: DataFrame) -> DataFrame:
    penalty = (F.when(F.col("high_risk_policy") == "Yes", F.lit(rules.TRUST_RISKY_POLICY)).otherwise(0)
               + F.when(F.col("mfa_enabled") == "No", F.lit(rules.TRUST_NO_MFA)).otherwise(0)
               + F.when(F.col("recent_bruteforce_activity") == "Yes", F.lit(rules.TRUST_BRUTE_FORCE)).otherwise(0))
    score = F.greatest(F.lit(0), F.lit(100) - penalty).cast("int")
    return (signals.withColumn("trust_score", score)
            .withColumn("trust_level",
                        F.when(F.col("trust_score") >= rules.TRUST_TRUSTED_MIN, F.lit("Trusted"))
                         .when(F.col("trust_score") >= rules.TRUST_CAUTION_MIN, F.lit("Caution"))
                         .otherwise(F.lit("Untrusted"))))


def trust_reasons(signals: DataFrame) -> DataFrame:
    listed = F.concat_ws(
        ", ",
        F.when(F.col("high_risk_policy") == "Yes", F.lit("High-risk policy attached")),
        F.when(F.col("mfa_enabled") == "No", F.lit("MFA not enabled")),
        F.when(F.col("recent_bruteforce_activity") == "Yes", F.lit("Involved in brute-force event")))
    return signals.withColumn("reasons", F.coalesce(F.nullif(listed, F.lit("")), F.lit("No issues found")))


def trust_summary(scores: DataFrame) -> DataFrame:
    """Per account: mean score rounded half-even to one decimal, untrusted and no-MFA identity counts."""
    return scores.groupBy("account_id").agg(
        F.coalesce(F.bround(F.avg("trust_score"), 1), F.lit(0.0)).alias("avg_trust"),
        F.count_if(F.col("trust_level") == "Untrusted").alias("untrusted"),
        F.count_if(F.col("mfa_enabled") == "No").alias("no_mfa"))


def mfa_coverage(users: DataFrame, risky=rules.HIGH_RISK_POLICIES) -> DataFrame:
    """Per account: identities, those with an MFA device and their share, and the same among identities that
    hold a high-risk policy (share NULL when there are none).  One map-side combined aggregate."""
    has_mfa = F.coalesce(F.size("mfa_devices") > 0, F.lit(False))
    risky_attached = F.coalesce(F.exists("attached_policies", lambda p: p["policy_name"].isin(*risky)), F.lit(False))
    counts = users.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("identities"),
        F.count_if(has_mfa).alias("with_mfa"),
        F.count_if(risky_attached).alias("high_risk"),
        F.count_if(risky_attached & has_mfa).alias("high_risk_with_mfa"))
    return (counts
            .withColumn("mfa_share", F.col("with_mfa") / F.col("identities"))
            .withColumn("high_risk_mfa_share",
                        F.when(F.col("high_risk") > 0, F.col("high_risk_with_mfa") / F.col("high_risk")))
            .select("account_id", "identities", "with_mfa", "mfa_share", "high_risk", "high_risk_with_mfa",
                    "high_risk_mfa_share"))
