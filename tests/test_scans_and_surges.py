"""Slow scans, outbound surges and united address ranges.  Flow records and rules are made up, with documentation addresses."""

import datetime

import pytest

from cirrusguard import schemas
from cirrusguard.operators import behaviour, posture, scans
from cirrusguard.plans import flows
from cirrusguard.plans import posture as posture_plans
from cirrusguard.sources import tables
from tests import compare
from tests.builders import at


def lines(spark, *flows_):
    """Flow lines from (second, source, target, port, bytes, action)."""
    rows = [(k, "group", "stream", at(second), at(second), f"2 1 eni {source} {target} 4000 {port} 6 1 {size} 0 60 {action} OK")
            for k, (second, source, target, port, size, action) in enumerate(flows_)]
    return spark.createDataFrame(rows, schemas.FLOW_LOG)


def test_slow_scans_match_expected_sql_but_for_sketches(spark, table_dir):
    exact = ["src_ip", "rejected_attempts", "active_hours", "first_seen_at", "last_seen_at"]
    found = flows.slow_scans(spark, table_dir)
    compare.assert_same(found.select(*exact), compare.duck(table_dir), flows.SLOW_SCANS_SQL, exact)
    wanted = {row[0]: row[1:] for row in compare.duck_rows(compare.duck(table_dir), flows.SLOW_SCANS_SQL, ["src_ip", "ports", "hosts"])}
    for row in found.collect():
        for got, true in zip((row["ports"], row["hosts"]), wanted[row["src_ip"]]):
            assert abs(got - true) <= max(1, true / 10)


def test_any_period_is_answered_from_the_hourly_summaries(spark):
    hour = 3600
    slow = [(k * hour, "198.51.100.7", f"10.0.0.{k}", 20 + k, 40, "REJECT") for k in range(8)]
    fast = [(k, "203.0.113.9", "10.0.0.1", 22, 40, "REJECT") for k in range(5)]
    inside = [(k * hour, "10.9.9.9", "10.0.0.1", 22, 40, "REJECT") for k in range(8)]
    hours = scans.hourly_rejects(lines(spark, *slow, *fast, *inside))
    assert [(r["src_ip"], r["rejected_attempts"], r["ports"]) for r in scans.slow_scans(hours).collect()] == [("198.51.100.7", 8, 8)]
    part = scans.slow_scans(hours, at(hour), at(6 * hour)).collect()
    assert [(r["rejected_attempts"], r["active_hours"], r["first_seen_at"]) for r in part] == [
        (5, 5, at(hour).replace(tzinfo=None))]
    assert scans.slow_scans(hours, at(4 * hour)).collect() == []


def test_outbound_surges_match_expected_sql(spark, table_dir):
    compare.assert_same(flows.outbound_surges(spark, table_dir), compare.duck(table_dir), flows.OUTBOUND_SURGES_SQL)


def test_a_surge_is_measured_against_the_median_of_a_week(spark):
    day = 86_400
    usual = [(k * day, "10.0.0.1", "198.51.100.1", 443, 100, "ACCEPT") for k in range(0, 8)]
    surge = [(8 * day, "10.0.0.1", target, 443, 251, "ACCEPT") for target in ("198.51.100.9", "198.51.100.10")]
    unrelated = [(8 * day, "10.0.0.1", "10.0.0.2", 443, 9999, "ACCEPT"), (8 * day, "10.0.0.1", "198.51.100.1", 443, 9999, "REJECT")]
    rows = behaviour.outbound_surges(lines(spark, *usual, *surge, *unrelated)).collect()
    assert [tuple(r)[2:] for r in rows] == [(datetime.date(2026, 9, 9), 502, 100, "198.51.100.10", 251)]


@pytest.mark.parametrize("version, ranges, share", [
    (4, ["0.0.0.0/1", "128.0.0.0/1"], 1.0),
    (4, ["0.0.0.0/1", "0.0.0.0/1", "10.0.0.0/8", "64.1.2.3/3"], 0.5),
    (4, ["203.0.113.7/24", "203.0.113.0/25"], 2.0 ** -24),
    (4, ["10.1.0.0/16", "192.168.0.0/16", None, "nonsense", "300.1.1.1/8", "1.2.3.4/33", "::/0", "1.2.3.4"], None),
    (6, ["::/0"], 1.0),
    (6, ["::/1", "8000::/1", "2001:db8::/32"], 1.0),
    (6, ["2001:db8::1/127", "2001:db8::/128", "0.0.0.0/0"], 2.0 ** -127),
])
def test_ranges_are_united(version, ranges, share):
    assert posture.united_share(ranges, version) == (None if share is None else (share, share == 1.0))


def test_one_missing_address_is_not_open_to_all():
    rest = [f"{1 << (127 - k):x}" for k in range(128)]       # sibling blocks of the address ::, as numbers
    ranges = [f"{':'.join(text.zfill(32)[i:i + 4] for i in range(0, 32, 4))}/{k + 1}" for k, text in enumerate(rest)]
    assert posture.united_share(ranges, 6) == (1.0, False)


def test_address_space_of_each_group_and_port(spark, table_dir):
    """Against the rules of each group, one at a time."""
    wanted = {}
    for group in tables.security_groups(spark, table_dir).collect():
        for port in (22, 23, 3389, 3306, 5432, 27017, 6379):
            rules = [r for r in group["ip_permissions"] if r["from_port"] is None or r["from_port"] <= port <= (r["to_port"] or -2)]
            for version, texts in ((4, [x["cidr_ip"] for r in rules for x in r["ip_ranges"] or []]),
                                   (6, [x["cidr_ipv6"] for r in rules for x in r["ipv6_ranges"] or []])):
                if found := posture.united_share(texts, version):
                    wanted[group["group_id"], port, version] = (group["account_id"], *found)
    rows = posture_plans.open_address_space(spark, table_dir).collect()
    assert {(r["group_id"], r["port"], r["ip_version"]): (r["account_id"], r["share"], r["open_to_all"]) for r in rows} == wanted
    assert len(rows) == len(wanted)
