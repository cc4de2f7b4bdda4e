"""Exact results of the anomaly reports, from a fixed stand-in for the forest's scores, and of the jobs that write them."""

from cirrusguard.operators import risk as risk_ops, threats as ops
from cirrusguard.plans import audit, risk, threats
from cirrusguard.session import fresh_dir
from tests import compare
from tests.builders import user_row, users_frame

# Made-up scores: event, account, user, anomaly score, anomaly label, brute force.
SCORED = [("e1", "1", "ann", -0.3, -1, True), ("e2", "1", "ANN", -0.2, -1, False), ("e3", "1", None, -0.2, -1, False),
          ("e4", "1", "ann", 0.1, 1, True), ("e5", "1", "bob", 0.2, 1, False), ("e6", "2", "ann", -0.1, -1, False)]


def scored(spark):
    return spark.createDataFrame(SCORED, "event_id string, account_id string, user_name string, anomaly_score double, "
                                         "anomaly int, brute_force_detected boolean")


def test_top_anomalies_rank_by_score_then_id(spark):
    got = [(r["account_id"], r["rank"], r["event_id"]) for r in ops.top_anomaly_rows(scored(spark), k=2).collect()]
    assert sorted(got) == [("1", 1, "e1"), ("1", 2, "e2"), ("2", 1, "e6")]


def test_insiders_are_known_users_of_the_same_account(spark):
    users = users_frame(spark, [user_row("1", "ann"), user_row("1", "bob")])
    got = {r["event_id"]: r["threat_type"] for r in ops.label_insiders(scored(spark).where("anomaly = -1"), users).collect()}
    assert got == {"e1": ops.INSIDER, "e2": ops.UNCLASSIFIED, "e3": ops.UNCLASSIFIED, "e6": ops.UNCLASSIFIED}


def test_breakdown_counts(spark):
    got = {(r["account_id"], r["category"]): r["n"] for r in ops.breakdown(scored(spark)).collect()}
    assert [got["1", c] for c in ("Total", "Unusual (ML)", "Brute Force", "Both", "Normal")] == [5, 3, 2, 1, 1]
    assert got["2", "Normal"] == 0


def test_overview_adds_up_its_groups(spark):
    counts = spark.createDataFrame([{"account_id": "1", **{m: 10 ** i for i, m in enumerate(risk_ops.METRICS)}}])
    row = risk_ops.overview(counts).first()
    assert [row[c] for c in ("threat_alerts", "iam_issues", "config_risks", "identity_risks")] == [
        11, 1_100, 110_000, 11_000_000]


def test_threat_scan_writes_what_the_single_rules_find(spark, small_dir):
    out = fresh_dir(spark, "threat-scan-test")
    written = threats.run_threat_scan(spark, small_dir, f"{out}/scan")
    assert compare.spark_rows(written, ["event_id", "brute_force_detected"]) == compare.spark_rows(
        audit.brute_force_flags(spark, small_dir), ["event_id", "brute_force_detected"])
    assert compare.spark_rows(written, ["event_id", "anomaly_score", "anomaly"]) == compare.spark_rows(
        threats.anomaly_labels(spark, small_dir), ["event_id", "anomaly_score", "anomaly"])
    anomalies = spark.read.parquet(f"{out}/scan/anomalies")
    assert compare.spark_rows(anomalies, ["event_id", "threat_type"]) == compare.spark_rows(
        threats.insider_labels(spark, small_dir), ["event_id", "threat_type"])


def test_reports_are_written_as_returned(spark, small_dir):
    out = fresh_dir(spark, "report-test")
    returned = risk.run_account_risk_report(spark, small_dir, f"{out}/run")
    scores = spark.read.schema("account_id string, risk_score int, unified_score int").parquet(f"{out}/run/scores")
    assert compare.spark_rows(scores, ["account_id", "risk_score"]) == compare.spark_rows(
        risk.overall_risk(spark, small_dir), ["account_id", "risk_score"])
    documents = spark.read.schema("value string, account_id string").text(f"{out}/run/reports", wholetext=True)
    written = {r["account_id"]: r["value"] for r in documents.collect()}
    for row in returned.collect():
        assert written[row["account_id"]].startswith("EXECUTIVE SUMMARY\n\n")
        assert written[row["account_id"]].rstrip("\n").endswith(row["report"])
