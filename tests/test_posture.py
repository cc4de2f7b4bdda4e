"""Bucket exposure and world-open security-group rules."""

import datetime

import pytest

from cirrusguard import schemas
from cirrusguard.operators import posture as ops
from cirrusguard.plans import posture as plans
from tests import compare

EXPECTED_SQL = ["bucket_block_status", "bucket_exposure", "bucket_summary", "bucket_grants_flat", "bucket_exposure_scan",
          "sg_rules_flat", "world_open_rules", "all_ports_open", "dangerous_open_ports", "security_group_summary",
          "security_group_scan"]
WHEN = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_expected_sql(spark, table_dir, name):
    df = getattr(plans, name)(spark, table_dir)
    compare.assert_same(df, compare.duck(table_dir), getattr(plans, name.upper() + "_SQL"))


ALL_ON = {"BlockPublicAcls": True, "IgnorePublicAcls": True, "BlockPublicPolicy": True, "RestrictPublicBuckets": True}


def bucket(name, block, grants):
    return (name, "444444444444", "east-1", WHEN, block, grants)


def test_bucket_rules(spark):
    public = [("Group", "groups/global/AllUsers", None, "READ")]
    rows = [
        bucket("blocked-but-public", ALL_ON, public),
        bucket("empty-map", {}, None),
        bucket("null-setting", {"BlockPublicAcls": True, "IgnorePublicAcls": None}, []),
        bucket("lookup-failed", None, [("Group", None, None, "READ")]),
        bucket("blocked", ALL_ON, [("Group", "groups/s3/LogDelivery", None, "WRITE")]),
    ]
    out = {r["bucket_name"]: r for r in ops.bucket_exposure(spark.createDataFrame(rows, schemas.BUCKETS)).collect()}
    assert (out["blocked-but-public"]["block_public_access"], out["blocked-but-public"]["publicly_accessible"],
            out["blocked-but-public"]["risk_level"]) == ("Fully Blocked", "YES - Public Grant Found", "HIGH")
    assert out["empty-map"]["block_public_access"] == "Fully Blocked"
    assert out["null-setting"]["block_public_access"] == "Partially Open"
    assert out["lookup-failed"]["block_public_access"] == "Not Configured"
    assert out["lookup-failed"]["publicly_accessible"] == "Possible"
    assert (out["blocked"]["publicly_accessible"], out["blocked"]["risk_level"]) == ("No", "Low")


def group(gid, name, rules):
    perms = [("tcp", lo, hi, [(c, None) for c in cidrs], []) for lo, hi, cidrs in rules]
    return (gid, "555555555555", "vpc-1", name, "made-up group", perms, [])


def open_ports(spark, rules):
    groups = spark.createDataFrame([group("sg-1", None, rules)], schemas.SECURITY_GROUPS)
    findings = ops.dangerous_open_ports(ops.world_open(ops.ingress_ranges(groups)))
    return sorted(r["open_port"] for r in findings.collect()), findings


def test_full_range_gives_seven_findings(spark):
    ports, _ = open_ports(spark, [(0, 65535, ["0.0.0.0/0"])])
    assert ports == sorted(["22", "23", "3389", "3306", "5432", "27017", "6379"])


def test_no_from_port_means_all_ports(spark):
    ports, findings = open_ports(spark, [(None, None, ["0.0.0.0/0"])])
    assert ports == ["ALL PORTS"] and findings.first()["security_group"] == "Unnamed (sg-1)"


def test_icmp_and_near_misses_give_nothing(spark):
    ports, findings = open_ports(spark, [(-1, -1, ["0.0.0.0/0"]), (22, 22, ["0.0.0.0/1", "::/0"])])
    assert ports == [] and findings.columns == ops.FINDING_COLUMNS


def test_partial_range_and_repeats(spark):
    ports, _ = open_ports(spark, [(3300, 3400, ["0.0.0.0/0", "0.0.0.0/0"])])
    assert ports == ["3306", "3306", "3389", "3389"]
