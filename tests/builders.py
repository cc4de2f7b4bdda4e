"""Small hand-built inputs for edge-case tests.  All names, addresses and records are made up for the tests."""

from __future__ import annotations

import datetime
import json

from cirrusguard import schemas

BASE = datetime.datetime(2026, 9, 1, 12, 0, 0, tzinfo=datetime.timezone.utc)


def at(seconds: float) -> datetime.datetime:
    return BASE + datetime.timedelta(seconds=seconds)


def audit_row(event_id, seconds, user="alice", name="ConsoleLogin", account="111111111111", error=None,
              read_only=False, ip="192.0.2.1", delivered_after=60.0, payload=True, username_field=True):
    record = {"userIdentity": {"type": "IAMUser", "userName": user}, "sourceIPAddress": ip, "readOnly": read_only}
    if error:
        record["errorCode"] = error
    text = json.dumps(record) if payload is True else payload
    return (event_id, account, at(seconds), at(seconds + delivered_after), "signin.cloud.example", name,
            user if username_field else None, text)


def audit_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.AUDIT_LOG)


def user_row(account, name, policies=(), inline=(), mfa=0):
    attached = [(p, f"arn:policy/{p}") for p in policies]
    inline_docs = [(f"inline-{i}", doc) for i, doc in enumerate(inline)]
    devices = [(f"mfa-{name}-{i}", BASE) for i in range(mfa)]
    return (f"id-{account}-{name}", account, name, "/", BASE, None, BASE, attached, inline_docs, devices)


def users_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.IAM_USERS)


def policy_row(name, default, versions):
    return (f"arn:policy/{name}", None, name, "/", BASE, default, [(v, d, BASE) for v, d in versions])


def policies_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.POLICIES)
