"""API-shaped JSON exports read into the table schemas."""

import json

from cirrusguard import schemas
from cirrusguard.operators import audit as audit_ops
from cirrusguard.operators import posture
from cirrusguard.session import fresh_dir
from cirrusguard.sources.api_json import read_audit_envelopes, read_security_groups_json


def write_lines(path, records):
    with open(path, "w") as handle:
        for record in records:
            handle.write(json.dumps(record) + "\n")


def test_audit_envelopes_feed_the_brute_force_rule(spark):
    out = fresh_dir(spark, "envelopes")
    # Made-up API envelopes: three logins of one user within a minute, one without an id.
    payload = {"userIdentity": {"userName": "alice", "accountId": "888888888888"},
               "recipientAccountId": "888888888888", "sourceIPAddress": "192.0.2.5", "readOnly": False}
    records = [{"EventId": f"id-{i}", "EventTime": f"2026-09-01T10:00:{10 * i:02d}Z", "Username": "alice",
                "EventSource": "signin.cloud.example", "EventName": "ConsoleLogin",
                "CloudTrailEvent": json.dumps(payload)} for i in range(3)]
    records.append({"EventTime": "2026-09-01T10:05:00Z", "EventName": "GetObject",
                    "CloudTrailEvent": json.dumps(payload)})
    write_lines(f"{out}/events.json", records)
    raw = read_audit_envelopes(spark, f"{out}/events.json")
    assert raw.schema.fieldNames() == schemas.AUDIT_LOG.fieldNames()
    flags = audit_ops.brute_force_flags(audit_ops.flatten_audit(raw)).collect()
    assert sorted(r["brute_force_detected"] for r in flags) == [False, False, False, True]
    assert {r["account_id"] for r in flags} == {"888888888888"}


def test_security_group_json(spark):
    out = fresh_dir(spark, "groups")
    # Made-up security group description in the API's shape.
    write_lines(f"{out}/groups.json", [{
        "GroupId": "sg-1", "OwnerId": "999999999999", "GroupName": "web", "Description": "made up",
        "IpPermissions": [{"IpProtocol": "tcp", "FromPort": 20, "ToPort": 25,
                           "IpRanges": [{"CidrIp": "0.0.0.0/0"}], "Ipv6Ranges": []},
                          {"IpProtocol": "-1", "IpRanges": [{"CidrIp": "0.0.0.0/0"}]}]}])
    groups = read_security_groups_json(spark, f"{out}/groups.json")
    def shape(schema):
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    assert shape(groups.schema) == shape(schemas.SECURITY_GROUPS)
    found = posture.dangerous_open_ports(posture.world_open(posture.ingress_ranges(groups)))
    assert sorted(r["open_port"] for r in found.collect()) == ["22", "23", "ALL PORTS"]
