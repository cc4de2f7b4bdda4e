"""Damaged exports are set aside with a reason.  All records here are made up for the tests."""

from cirrusguard import schemas
from cirrusguard.session import fresh_dir
from cirrusguard.sources import exports


def written(spark, lines):
    folder = f"{fresh_dir(spark, 'export-test')}/lines"
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(folder)
    return folder


def user(name, **lists):
    fields = {"AttachedPolicies": "[]", "InlinePolicies": "[]", "MFADevices": "[]", **lists}
    return f'{{"UserId":"{name}","UserName":"{name}"' + "".join(f',"{k}":{v}' for k, v in fields.items() if v) + "}"


def test_identity_pages_with_missing_lists_are_rejected_whole(spark):
    good = f'{{"Users":[{user("ann")},{user("bob", MFADevices="null")}]}}'
    folder = written(spark, [f'{{"Users":[{user("cat")}]}}', good, f'{{"Users":[{user("dan", InlinePolicies=None)}]}}',
                             '{"Users":[{"UserId":"eve', "{}", ""])
    users, rejected = exports.read_identity_pages(spark, folder)
    assert [r["user_name"] for r in users.collect()] == ["cat"]
    assert users.schema.fieldNames() == schemas.IAM_USERS.fieldNames()
    assert sorted(r["reason"] for r in rejected.collect()) == [
        "a user lacks a list", "a user lacks a list", "no list of users", "not valid JSON", "not valid JSON"]


def test_bucket_lookups_that_failed_stay_null(spark):
    folder = written(spark, [
        '{"Name":"failed","PublicAccessBlockConfiguration":null,"Grants":null}',
        '{"Name":"empty","PublicAccessBlockConfiguration":{},"Grants":[]}',
        '{"Name":"partial","PublicAccessBlockConfiguration":{}}'])
    buckets, rejected = exports.read_bucket_records(spark, folder)
    got = {r["bucket_name"]: (r["public_access_block"], r["grants"]) for r in buckets.collect()}
    assert got == {"failed": (None, None), "empty": ({}, [])}
    assert [r["reason"] for r in rejected.collect()] == ["no grants"]


def test_flow_lines_keep_their_text(spark):
    folder = f"{fresh_dir(spark, 'flow-export-test')}/lines"
    lines = ["2026-09-01T00:00:00.000001Z  a\tb %250A%0A ", "2026-09-01T00:00:00.000002Z ", "no time here", "2026 x"]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(
        f"{folder}/log_group=-a%252Fb/log_stream=-s")
    read, rejected = exports.read_dated_flows(spark, folder)
    got = sorted((r["log_group"], r["log_stream"], r["event_ts"].microsecond, r["message"]) for r in read.collect())
    assert got == [("a/b", "s", 1, " a\tb %0A\n "), ("a/b", "s", 2, "")]
    assert sorted(r["text"] for r in rejected.collect()) == ["2026 x", "no time here"]
