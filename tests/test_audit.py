"""Audit flattening, per-event features and the brute-force rule."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cirrusguard.operators import audit as ops
from cirrusguard.plans import audit as plans
from tests import compare
from tests.builders import audit_frame, audit_row

EXPECTED_SQL = ["audit_flatten", "event_hour", "event_flags", "event_rarity", "recent_failed_count", "audit_features",
          "brute_force_flags", "brute_force_events", "brute_force_users", "audit_preview", "event_name_counts",
          "brute_force_bursts"]


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_expected_sql(spark, table_dir, name):
    df = getattr(plans, name)(spark, table_dir)
    compare.assert_same(df, compare.duck(table_dir), getattr(plans, name.upper() + "_SQL"))


def flags_for(spark, seconds, **kw):
    rows = [audit_row(f"e{i}", s, **kw) for i, s in enumerate(seconds)]
    out = ops.brute_force_flags(ops.flatten_audit(audit_frame(spark, rows)))
    return [r["brute_force_detected"] for r in out.orderBy("event_id").collect()]


def test_window_bounds_are_inclusive(spark):
    assert flags_for(spark, [0, 60, 120]) == [False, False, True]


def test_just_outside_the_window(spark):
    assert flags_for(spark, [0, 60, 120.000001]) == [False, False, False]


def test_ties_all_count(spark):
    assert flags_for(spark, [5, 5, 5]) == [True, True, True]


def test_success_or_failure_is_not_read(spark):
    assert flags_for(spark, [0, 4, 9], error=None) == [False, False, True]


def test_null_user_never_flagged(spark):
    assert flags_for(spark, [0, 1, 2], user=None, username_field=False) == [False, False, False]


def test_other_events_are_false(spark):
    assert flags_for(spark, [0, 1, 2], name="AssumeRole") == [False, False, False]


def test_burst_across_hour_bucket_boundary(spark):
    # 3600 s is a bucket boundary: the two earlier logins sit in the previous bucket.
    assert flags_for(spark, [3540, 3599, 3600]) == [False, False, True]


def naive_counts(times, window):
    return [sum(1 for u in times if t - window <= u <= t) for t in times]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=900), min_size=1, max_size=25))
def test_brute_force_equals_pair_count(spark, seconds):
    rows = [audit_row(f"e{i:03d}", s) for i, s in enumerate(seconds)]
    events = ops.flatten_audit(audit_frame(spark, rows))
    out = ops.brute_force_flags(events, window_seconds=120, bucket_seconds=240)
    got = {r["event_id"]: r["brute_force_detected"] for r in out.collect()}
    counts = naive_counts(seconds, 120)
    assert got == {f"e{i:03d}": c >= 3 for i, c in enumerate(counts)}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3_000), min_size=1, max_size=25))
def test_bursts_do_not_depend_on_bucket_edges(spark, seconds):
    events = ops.flatten_audit(audit_frame(spark, [audit_row(f"e{i:03d}", s) for i, s in enumerate(seconds)]))
    got = ops.brute_force_bursts(events, gap_seconds=120, bucket_seconds=150).orderBy("burst").collect()
    want = []
    for second in sorted(seconds):
        if not want or second - want[-1][-1] > 120:
            want.append([])
        want[-1].append(second)
    assert [r["burst"] for r in got] == list(range(1, len(want) + 1))
    assert [r["flagged_logins"] for r in got] == [len(burst) for burst in want]
    assert [(r["burst_end"] - r["burst_start"]).total_seconds() for r in got] == [b[-1] - b[0] for b in want]


def recent_counts(spark, errors, seconds=None, bucket_seconds=3600):
    seconds = seconds or list(range(len(errors)))
    rows = [audit_row(f"e{i:03d}", s, name="GetObject", error="AccessDenied" if e else None)
            for i, (e, s) in enumerate(zip(errors, seconds))]
    events = ops.event_flags(ops.flatten_audit(audit_frame(spark, rows)))
    out = ops.recent_failed_count(events, bucket_seconds=bucket_seconds)
    return [r["recent_failed_count"] for r in out.orderBy("event_id").collect()]


def test_recent_failed_count_example(spark):
    assert recent_counts(spark, [1, 1, 0, 1, 1, 1, 0]) == [1, 2, 2, 3, 4, 4, 3]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(min_value=0, max_value=400)), min_size=1, max_size=30))
def test_recent_failed_count_across_buckets(spark, events):
    events = sorted(events, key=lambda e: e[1])
    errors = [e for e, _ in events]
    seconds = [s for _, s in events]
    # Small buckets make most windows reach into earlier buckets.
    got = recent_counts(spark, errors, seconds, bucket_seconds=60)
    want = [sum(errors[max(0, i - 4): i + 1]) for i in range(len(errors))]
    assert got == want


def test_recent_failed_count_null_user(spark):
    rows = [audit_row("e1", 0, user=None, username_field=False, name="GetObject", error="X")]
    events = ops.event_flags(ops.flatten_audit(audit_frame(spark, rows)))
    assert ops.recent_failed_count(events).first()["recent_failed_count"] is None


def test_rarity_example(spark):
    rows = [audit_row(f"e{i}", i, name=n) for i, n in enumerate("AAAAB")]
    out = ops.event_rarity(ops.flatten_audit(audit_frame(spark, rows))).orderBy("event_id").collect()
    assert [r["event_rarity"] for r in out] == [0.25, 0.25, 0.25, 0.25, 1.0]


def test_flatten_defaults_and_bad_payloads(spark):
    rows = [
        audit_row("ok", 0),
        audit_row("no-read-only", 1, payload='{"userIdentity": {"userName": "bob"}}', username_field=False),
        audit_row("truncated", 2, payload='{"userIdentity": {"userN', username_field=False),
        audit_row("empty", 3, payload="{}", username_field=False),
        audit_row("null", 4, payload=None),
    ]
    out = {r["event_id"]: r for r in ops.flatten_audit(audit_frame(spark, rows)).collect()}
    assert out["no-read-only"]["read_only"] is False and out["no-read-only"]["user_name"] == "bob"
    assert out["truncated"]["user_name"] is None and out["truncated"]["read_only"] is False
    assert out["empty"]["source_ip"] is None
    assert out["null"]["user_name"] == "alice"


def test_redelivery_keeps_first_copy(spark):
    first = audit_row("e1", 0, ip="192.0.2.1", delivered_after=10)
    again = audit_row("e1", 0, ip="192.0.2.99", delivered_after=500)
    out = ops.flatten_audit(audit_frame(spark, [again, first, again])).collect()
    assert len(out) == 1 and out[0]["source_ip"] == "192.0.2.1"


def test_results_survive_repartitioning(spark, table_dir):
    events = plans.audit_events(spark, table_dir)
    a = compare.spark_rows(ops.brute_force_flags(events).select("event_id", "brute_force_detected"))
    shuffled = events.repartition(13, F.rand(7))
    b = compare.spark_rows(ops.brute_force_flags(shuffled).select("event_id", "brute_force_detected"))
    assert a == b


def test_each_payload_is_parsed_once(spark, capsys):
    ops.curate_audit(audit_frame(spark, [audit_row("e1", 0)])).explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("from_json(") == 2     # the record, and the identity inside it
