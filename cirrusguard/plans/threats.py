"""Audit-log threat jobs: isolation-forest anomalies per account, insider labelling, breakdowns and the
end-to-end threat scan that writes its findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrusguard.operators import audit as audit_ops
from cirrusguard.operators import isolation_forest as iforest
from cirrusguard.operators.threats import (
    FEATURES, GROUP, INSIDER, UNCLASSIFIED, breakdown, label_insiders, score_events, top_anomaly_rows)
from cirrusguard.plans.audit import audit_events
from cirrusguard.session import fresh_dir, materialize
from cirrusguard.sources import tables
from cirrusguard.sources.outputs import write_and_read, write_table


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    events = materialize(audit_events(spark, data_dir), "audit_events")
    featured = materialize(audit_ops.audit_features(events), "audit_features")
    vectors, _ = iforest.isolation_scores(featured, FEATURES, GROUP)
    return featured.join(vectors.drop("_weight"), GROUP + FEATURES).select("event_id", "account_id", "raw_score")


def anomaly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_events(audit_events(spark, data_dir)).select(
        "event_id", "account_id", "raw_score", "anomaly_score", "anomaly")


def anomaly_labels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_events(audit_events(spark, data_dir), approximate=True).select(
        "event_id", "account_id", "raw_score", "anomaly_score", "anomaly")


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_anomaly_rows(score_events(audit_events(spark, data_dir))).select(
        "event_id", "account_id", "event_time", "user_name", "event_name", "source_ip", "anomaly_score", "rank")


def insider_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    anomalies = score_events(audit_events(spark, data_dir)).filter(F.col("anomaly") == -1)
    return label_insiders(anomalies, tables.iam_users(spark, data_dir)).select(
        "event_id", "account_id", "user_name", "anomaly_score", "threat_type")


def threat_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_events(audit_ops.brute_force_flags(audit_events(spark, data_dir)))
    return breakdown(scored)


THREAT_SCAN_COLUMNS = ["event_id", "account_id", "event_time", "user_name", "event_name", "source_ip",
                       "brute_force_detected", "raw_score", "anomaly_score", "anomaly", "threat_type"]


def threat_findings(raw_audit: DataFrame, users: DataFrame) -> DataFrame:
    """Every flat event with its brute-force flag, forest score, anomaly label and (for anomalies) threat type."""
    # Logins and other events are flagged in separate branches, which both read the flat events.
    flagged = audit_ops.brute_force_flags(materialize(audit_ops.flatten_audit(raw_audit), "flat_events"))
    scored = score_events(flagged)
    known = users.select("account_id", "user_name").distinct().withColumn("_known", F.lit(True))
    return (scored.join(known, ["account_id", "user_name"], "left")
            .withColumn("threat_type",
                        F.when(F.col("anomaly") == -1,
                               F.when(F.col("_known"), F.lit(INSIDER)).otherwise(F.lit(UNCLASSIFIED))))
            .select(*THREAT_SCAN_COLUMNS))


def run_threat_scan(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the threat scan: per-event findings, brute-force events and users, anomalies with threat type
    and the per-account breakdown, each partitioned by account.  Returns the per-event findings as written."""
    findings = threat_findings(tables.audit_log(spark, data_dir), tables.iam_users(spark, data_dir))
    written = write_and_read(spark, findings, f"{out_dir}/events", ["account_id"])
    bf = written.filter(F.col("brute_force_detected"))
    write_table(bf.select("event_id", "event_time", "account_id", "user_name", "event_name", "source_ip"),
                f"{out_dir}/brute_force_events", ["account_id"], summary=True)
    write_table(audit_ops.brute_force_users(bf), f"{out_dir}/brute_force_users", ["account_id"], summary=True)
    write_table(written.filter(F.col("anomaly") == -1).select(
        "event_id", "account_id", "event_time", "user_name", "event_name", "anomaly_score", "threat_type"),
        f"{out_dir}/anomalies", ["account_id"], summary=True)
    write_table(breakdown(written), f"{out_dir}/threat_breakdown", ["account_id"], summary=True)
    return written


def audit_threat_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_threat_scan(spark, data_dir, fresh_dir(spark, "audit_threat_scan"))
