"""Incident-response jobs against their expected-result SQL."""

import pytest

from cirrusguard import schemas
from cirrusguard.plans import response, risk
from tests import compare
from tests.builders import at


@pytest.mark.parametrize("name", ["takeover_trail", "permission_usage", "scanner_breakthroughs", "new_user_behaviour"])
def test_response_matches_expected_sql(spark, table_dir, name):
    df = getattr(response, name)(spark, table_dir)
    compare.assert_same(df, compare.duck(table_dir), getattr(response, name.upper() + "_SQL"))


def test_flows_accepted_after_the_fifth_reject(spark):
    def line(second, source, action, size="40"):
        # Made-up flow records with documentation addresses.
        message = f"2 {second % 2} eni {source} 10.0.0.1 4000 22 6 1 {size} 0 60 {action} OK"
        return (second * 1000 + len(source), "group", "stream", at(second), at(second), message)

    rows = [line(s, source, "REJECT") for s in range(1, 6) for source in ("198.51.100.7", "10.0.0.9")]
    rows += [line(s, source, "ACCEPT") for s in (5.5, 8, 10) for source in ("10.0.0.9", "203.0.113.200")]
    rows += [line(4.5, "198.51.100.7", "ACCEPT"), line(6, "198.51.100.7", "ACCEPT"), line(8, "198.51.100.7", "ACCEPT", "-")]
    frame = spark.createDataFrame([(int(r[0]), *r[1:]) for r in rows], schemas.FLOW_LOG)
    got = [(r["src_ip"], r["caught_at"], r["accepted"], r["bytes"]) for r in response.breakthroughs(frame).collect()]
    assert got == [("198.51.100.7", at(5).replace(tzinfo=None), 2, 40)]


@pytest.mark.parametrize("name", ["risk_drivers", "incident_totals", "findings_cube"])
def test_account_reports_match_expected_sql(spark, table_dir, name):
    df = getattr(risk, name)(spark, table_dir)
    compare.assert_same(df, compare.duck(table_dir), getattr(risk, name.upper() + "_SQL"))


def test_attack_chains_match_expected_sql(spark, table_dir):
    df = response.takeover_chains(spark, table_dir)
    compare.assert_same(df, compare.duck(table_dir), response.ATTACK_CHAINS_SQL)


def test_chains_take_the_latest_steps_in_strict_order(spark):
    """Made-up events of one user, given as (second, name, failed)."""
    day = 86_400

    def chains(*steps):
        rows = [(f"e{k}", "1", at(second), "ana", "iam.cloud.example" if name != "ConsoleLogin" else "signin.cloud.example",
                 name, None, "Denied" if failed else None, False) for k, (second, name, failed) in enumerate(steps)]
        found = response.attack_chains(spark.createDataFrame(rows, schemas.AUDIT_EVENTS)).collect()
        return {r["event_id"]: tuple((r[c] - at(0).replace(tzinfo=None)).total_seconds() for c in (
            "login_failed_at", "logged_in_at", "key_created_at")) for r in found}

    failed, login, key = ("ConsoleLogin", True), ("ConsoleLogin", False), ("CreateAccessKey", False)
    change = ("PutUserPolicy", False)
    assert chains((0, *failed), (5, *failed), (9, *login), (20, *key), (30, *key), (40, *change)) == {"e5": (5, 9, 30)}
    assert chains((0, *failed), (9, *login), (9, *key), (40, *change)) == {}
    assert chains((0, *failed), (9, *login), (20, "CreateAccessKey", True), (40, *change)) == {}
    assert chains((0, *failed), (2 * day, *login), (4 * day, *key), (7 * day, *change), (7 * day + 1, *change)) == {
        "e3": (0, 2 * day, 4 * day)}
