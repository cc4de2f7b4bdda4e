"""Input routing, raw flow-text reading and model-written executive summaries."""

import pytest
from pyspark.sql import functions as F

from cirrusguard.operators import flows as flow_ops
from cirrusguard.operators import enrich
from cirrusguard.operators import profile as ops
from cirrusguard.operators import risk as risk_ops
from cirrusguard.plans import audit
from cirrusguard.session import fresh_dir
from cirrusguard.sources import tables


def test_detect_threats_routes_by_columns(spark, small_dir):
    events = audit.audit_events(spark, small_dir)
    scored = ops.detect_threats(events, users=tables.iam_users(spark, small_dir))
    assert {"brute_force_detected", "anomaly", "threat_type"} <= set(scored.columns)
    assert scored.count() == events.count()
    assert scored.filter((F.col("anomaly") == 1) & F.col("threat_type").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        ops.detect_threats(tables.buckets(spark, small_dir))
    with pytest.raises(ValueError):
        ops.detect_threats(tables.login_events(spark, small_dir))


def test_flow_text_files_name_their_streams(spark):
    out = fresh_dir(spark, "flow-text")
    # Made-up flow records with documentation addresses; the second file repeats a line.
    records = {"eni-a-all": ["2 123 eni-a 198.51.100.7 10.0.0.1 4000 22 6 1 40 0 60 REJECT OK"],
               "eni-b-all": ["2 123 eni-b 198.51.100.8 10.0.0.2 4001 80 6 1 40 0 60 ACCEPT OK"] * 2}
    for stream, lines in records.items():
        with open(f"{out}/{stream}.log", "w") as handle:
            handle.write("\n".join(lines) + "\n")
    read = tables.read_flow_text(spark, [f"{out}/eni-a-all.log", f"{out}/eni-b-all.log"])
    flows = flow_ops.parse_flows(flow_ops.distinct_lines(read)).collect()
    assert sorted((r["log_stream"], r["action"]) for r in flows) == [("eni-a-all", "REJECT"), ("eni-b-all", "ACCEPT")]


def flaky_model(prompt):
    """Made up for the test: fails when asked about exposed buckets."""
    if "buckets" in prompt:
        raise TimeoutError("no answer")
    return " Summary text. "


def test_briefings(spark):
    none = {metric: 0 for metric in risk_ops.METRICS}
    rows = [{"account_id": "clear", **none}, {"account_id": "written", **none, "shadow_admins": 2, "no_mfa_users": 1},
            {"account_id": "failed", **none, "exposed_buckets": 3}]
    overview = spark.createDataFrame(rows)
    out = {r["account_id"]: r for r in enrich.briefings(overview, flaky_model).collect()}
    assert (out["clear"]["status"], out["clear"]["prompt"], out["clear"]["findings"]) == ("clear", None, 0)
    assert (out["written"]["status"], out["written"]["summary"], out["written"]["findings"]) == (
        "written", "Summary text.", 2)
    assert out["written"]["prompt"].split("\n")[1:] == [
        "2 users without a high-risk policy can still escalate their privileges.", "1 identities have no MFA device."]
    assert out["failed"]["status"] == "unavailable" and "no answer" in out["failed"]["summary"]
