"""Flow-log parsing, rejected sources and port scanners."""

import datetime

import pytest

from cirrusguard import schemas
from cirrusguard.operators import flows as ops
from cirrusguard.plans import flows as plans
from tests import compare

EXPECTED_SQL = ["parse_flows", "flow_action_breakdown", "top_rejected_sources", "port_scanners", "flow_summary",
          "flow_latest_sample", "flow_log_scan", "sensitive_port_rejects",
                "scanner_port_spread"]
WHEN = datetime.datetime(2026, 9, 1, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_expected_sql(spark, table_dir, name):
    df = getattr(plans, name)(spark, table_dir)
    compare.assert_same(df, compare.duck(table_dir), getattr(plans, name.upper() + "_SQL"))


def lines(spark, messages):
    rows = [(i, "flowlogs-1", "eni-1-all", WHEN, WHEN, m) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, schemas.FLOW_LOG)


def record(src, action, port=22):
    # Made-up flow record with documentation addresses.
    return f"2 123456789012 eni-1 {src} 10.0.0.1 40000 {port} 6 1 40 0 60 {action} OK"


def test_token_count_threshold_and_blanks(spark):
    msgs = ["2 123 eni-1 a b c d e f g h i", "2 123 eni-1 a b c d e f g h i j",
            "\t 2  123\teni-1 a b c d e f g h i REJECT OK x y z "]
    out = ops.parse_flows(lines(spark, msgs)).orderBy("line_id").collect()
    assert [r["line_id"] for r in out] == [1, 2]
    assert out[1]["action"] == "REJECT" and out[1]["account_token"] == "123"


def test_scanner_threshold_counts_rejects_not_ports(spark):
    msgs = [record("198.51.100.1", "REJECT") for _ in range(5)]
    msgs += [record("198.51.100.2", "REJECT", port=p) for p in (21, 22, 23, 25)]
    found = ops.port_scanners(ops.parse_flows(lines(spark, msgs))).collect()
    assert [(r["src_ip"], r["rejected_attempts"]) for r in found] == [("198.51.100.1", 5)]


def test_top_rejected_sources_break_ties_by_address(spark):
    # Made-up sources: twelve sources with two rejects each and one with three.
    msgs = [record(f"198.51.100.{i}", "REJECT") for i in range(10, 22) for _ in range(2)]
    msgs += [record("198.51.100.99", "REJECT") for _ in range(3)]
    top = ops.top_rejected_sources(ops.parse_flows(lines(spark, msgs))).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert top[0]["src_ip"] == "198.51.100.99"
    assert [r["src_ip"] for r in top[1:]] == [f"198.51.100.{i}" for i in range(10, 19)]
