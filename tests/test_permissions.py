"""Effective permissions and the rights in force at each event, against plain Python over the same tables.

All users, policies and events that the tests build are made up."""

import collections
import json
import re

import pytest

from cirrusguard import rules, schemas
from cirrusguard.operators import permissions
from cirrusguard.sources import tables
from tests.builders import at, policies_frame, policy_row, user_row, users_frame


def listed(value):
    return value if isinstance(value, list) else [] if value is None else [value]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def read(document):
    try:
        return listed(json.loads(document)["Statement"])
    except (TypeError, ValueError, KeyError):
        return []


def covers(entry, action):
    pattern = "".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in lowered(entry))
    return re.fullmatch(pattern, action, re.S) is not None


def speaks_of(statement, action):
    if "Action" in statement:
        return any(covers(entry, action) for entry in listed(statement["Action"]))
    return "NotAction" in statement and not any(covers(entry, action) for entry in listed(statement["NotAction"]))


def may(statements, action):
    hits = [s for s in statements if speaks_of(s, action)]
    return any(s.get("Effect") == "Allow" for s in hits) and not any(
        s.get("Effect") == "Deny" and "Condition" not in s and "*" in listed(s.get("Resource")) for s in hits)


class Plain:
    """The same rules over collected rows."""

    def __init__(self, policies):
        self.default = {p["policy_arn"]: [v["document"] for v in p["versions"] if v["version_id"] == p["default_version_id"]]
                        for p in policies}
        self.known = {}

    def statements(self, holders):
        documents = [p["document"] for h in holders for p in h["inline_policies"]]
        documents += [d for h in holders for p in h["attached_policies"] for d in self.default.get(p["policy_arn"], [])]
        return [s for d in documents for s in self.known.setdefault(d, read(d))]


@pytest.mark.parametrize("statements, allowed", [
    ([("Allow", "Action", "iam:Pass*", {})], True),
    ([("Allow", "Action", ["s3:Get*", "IAM:P?ssRole"], {})], True),
    ([("Allow", "Action", "iam:Pass_ole", {})], False),
    ([("Allow", "NotAction", "s3:*", {})], True),
    ([("Allow", "NotAction", ["s3:*", "*:PassRole"], {})], False),
    ([("Allow", "Action", "*", {}), ("Deny", "Action", "iam:*", {"Resource": ["a", "*"]})], False),
    ([("Allow", "Action", "*", {}), ("Deny", "Action", "iam:*", {"Resource": "arn:one"})], True),
    ([("Allow", "Action", "*", {}), ("Deny", "NotAction", "s3:*", {"Resource": "*", "Condition": {"Bool": {"mfa": "false"}}})], True),
])
def test_wildcards_exclusions_and_denials(spark, statements, allowed):
    document = json.dumps({"Statement": [{"Effect": effect, key: value, **more} for effect, key, value, more in statements]})
    users = users_frame(spark, [user_row("1", "ana", inline=[document])])
    rows = permissions.effective_permissions(users, spark.createDataFrame([], schemas.IAM_GROUPS),
                                             policies_frame(spark, [policy_row("unused", "v1", [("v1", None)])])).collect()
    assert ("iam:passrole" in {row["action"] for row in rows}) == allowed


def test_the_last_snapshot_holds_until_the_next_one(spark):
    day = 86_400
    events = spark.createDataFrame([(k, "1", at(k * day)) for k in (-1, 0, 1, 9, 10, 11, 400)],
                                   "event_id int, account_id string, event_time timestamp")
    history = spark.createDataFrame([("1", at(0)), ("1", at(0)), ("1", at(10 * day)), ("2", at(-5 * day))],
                                    "account_id string, snapshot_at timestamp")
    rows = permissions.with_snapshot(events, history, "taken").collect()
    first, second = (at(k).replace(tzinfo=None) for k in (0, 10 * day))
    assert {r["event_id"]: r["taken"] for r in rows} == {
        -1: None, 0: first, 1: first, 9: first, 10: second, 11: second, 400: second}
