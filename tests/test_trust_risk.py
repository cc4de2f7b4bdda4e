"""Identity trust scores and account risk roll-ups."""

import pytest
from pyspark.sql import functions as F

from cirrusguard.functions.ranking import global_row_number
from cirrusguard.operators import risk as risk_ops
from cirrusguard.operators import trust as ops
from cirrusguard.plans import risk, trust
from tests import compare
from tests.builders import user_row, users_frame

TRUST_EXPECTED = ["trust_signals", "trust_scores", "trust_reasons", "trust_summary", "identity_trust_scan",
                  "mfa_coverage"]
RISK_EXPECTED = ["overall_risk", "unified_risk", "fleet_risk_ranking"]


@pytest.mark.parametrize("name", TRUST_EXPECTED)
def test_trust_matches_expected_sql(spark, table_dir, name):
    df = getattr(trust, name)(spark, table_dir)
    compare.assert_same(df, compare.duck(table_dir), getattr(trust, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", RISK_EXPECTED)
def test_risk_matches_expected_sql(spark, table_dir, name):
    df = getattr(risk, name)(spark, table_dir)
    compare.assert_same(df, compare.duck(table_dir), getattr(risk, name.upper() + "_SQL"))


def test_trust_examples(spark):
    acct = "666666666666"
    users = users_frame(spark, [
        user_row(acct, "no-mfa"), user_row(acct, "risky-bf", ["PowerUserAccess"], mfa=1),
        user_row(acct, "risky-no-mfa", ["AdministratorAccess"]), user_row(acct, "all", ["IAMFullAccess"]),
        user_row(acct, "clean", ["ReadOnly"], mfa=2)])
    brute = spark.createDataFrame([(acct, "risky-bf"), (acct, "all"), (acct, "ALL")], "account_id string, user_name string")
    scored = ops.trust_reasons(ops.trust_scores(ops.trust_signals(users, brute)))
    out = {r["user_name"]: (r["trust_score"], r["trust_level"], r["reasons"]) for r in scored.collect()}
    assert out["no-mfa"] == (70, "Trusted", "MFA not enabled")
    assert out["risky-bf"] == (40, "Caution", "High-risk policy attached, Involved in brute-force event")
    assert out["risky-no-mfa"][:2] == (30, "Untrusted")
    assert out["all"][:2] == (10, "Untrusted")
    assert out["clean"] == (100, "Trusted", "No issues found")


def test_trust_without_a_threat_scan(spark):
    users = users_frame(spark, [user_row("1", "a")])
    assert ops.trust_signals(users, None).first()["recent_bruteforce_activity"] == "No"


def counts_frame(spark, **values):
    accounts = spark.createDataFrame([("777777777777",)], "account_id string")
    parts = [spark.createDataFrame([("777777777777", m, v)], "account_id string, metric string, value long")
             for m, v in values.items()]
    return risk_ops.account_counts(accounts, parts)


def test_scores_example(spark):
    counts = counts_frame(spark, high_risk_users=1, brute_force_events=2, anomalous_events=9)
    assert risk_ops.overall_risk(counts).first()["risk_score"] == 50
    assert risk_ops.unified_risk(counts).first()["unified_score"] == 70


def test_scores_are_capped_and_missing_modules_count_zero(spark):
    counts = counts_frame(spark, exposed_buckets=40)
    row = risk_ops.overall_risk(counts).first()
    assert row["risk_score"] == 100 and row["high_risk_users"] == 0


def test_no_key_findings_without_weighted_counts(spark):
    counts = counts_frame(spark)
    assert risk_ops.key_findings(risk_ops.overview(counts)).count() == 0


def test_key_findings_are_numbered_in_order(spark):
    counts = counts_frame(spark, no_mfa_users=3, anomalous_events=1, exposed_buckets=2)
    rows = risk_ops.key_findings(risk_ops.overview(counts)).orderBy("ord").collect()
    assert [(r["ord"], r["metric"], r["value"]) for r in rows] == [
        (1, "anomalous_events", 1), (2, "exposed_buckets", 2), (3, "no_mfa_users", 3)]


def test_global_row_number_equals_a_full_sort(spark):
    rows = [(f"a{i:03d}", i % 7, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, x int, y int")
    ranked = global_row_number(df, coarse=[("_x", F.col("x"), False)], fine=[F.col("y").desc(), F.col("k")])
    got = [r["k"] for r in ranked.orderBy("row_number").collect()]
    want = [k for k, _, _ in sorted(rows, key=lambda r: (-r[1], -r[2], r[0]))]
    assert got == want


def test_report_tells_not_run_from_zero(spark, data_root, tmp_path):
    partial = tmp_path / "partial"
    partial.mkdir()
    for name in ["audit_log", "iam_users", "builtin_policies", "account_policies", "security_groups"]:
        (partial / f"{name}.parquet").symlink_to(f"{data_root}/sf0.001/{name}.parquet")
    rows = risk.report_rows(spark, str(partial)).collect()
    assert rows
    for row in rows:
        report = row["report"]
        buckets = report.split("3. Storage buckets\n")[1].split("\n")[0]
        flows = report.split("5. Network flows\n")[1].split("\n")[0]
        assert buckets.startswith("Not run") and flows.startswith("Not run")
        assert row["exposed_buckets"] == 0
    full = risk.report_rows(spark, f"{data_root}/sf0.001").first()["report"]
    assert "Not run" not in full
