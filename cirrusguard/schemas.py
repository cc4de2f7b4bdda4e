"""Declared schemas of the input tables and of the typed outputs that are exchanged between jobs.

Readers always pass these schemas, so no job infers types from data and a drifted export fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AUDIT_LOG = _struct(
    ("event_id", S), ("account_id", S), ("event_time", TS), ("delivered_at", TS), ("event_source", S),
    ("event_name", S), ("username", S), ("cloud_trail_event", S))

FLOW_LOG = _struct(
    ("line_id", L), ("log_group", S), ("log_stream", S), ("event_ts", TS), ("ingested_at", TS), ("message", S))

LOGIN_EVENTS = _struct(
    ("event_id", L), ("account_id", S), ("user_name", S), ("event_time", TS), ("hour_of_day", D),
    ("failed_attempts", I), ("is_new_country", I), ("data_transferred_mb", D), ("session_duration_min", D),
    ("is_attack", I))

_ATTACHED = T.ArrayType(_struct(("policy_name", S), ("policy_arn", S)))
_INLINE = T.ArrayType(_struct(("policy_name", S), ("document", S)))
_MFA = T.ArrayType(_struct(("serial_number", S), ("enable_date", TS)))

IAM_USERS = _struct(
    ("user_id", S), ("account_id", S), ("user_name", S), ("path", S), ("create_date", TS),
    ("password_last_used", TS), ("snapshot_at", TS), ("attached_policies", _ATTACHED),
    ("inline_policies", _INLINE), ("mfa_devices", _MFA))

POLICIES = _struct(
    ("policy_arn", S), ("account_id", S), ("policy_name", S), ("path", S), ("create_date", TS),
    ("default_version_id", S),
    ("versions", T.ArrayType(_struct(("version_id", S), ("document", S), ("create_date", TS)))))

BUCKETS = _struct(
    ("bucket_name", S), ("account_id", S), ("bucket_region", S), ("creation_date", TS),
    ("public_access_block", T.MapType(S, B, True)),
    ("grants", T.ArrayType(_struct(("grantee_type", S), ("grantee_uri", S), ("grantee_id", S), ("permission", S)))))

_PERMISSIONS = T.ArrayType(_struct(
    ("ip_protocol", S), ("from_port", I), ("to_port", I),
    ("ip_ranges", T.ArrayType(_struct(("cidr_ip", S), ("description", S)))),
    ("ipv6_ranges", T.ArrayType(_struct(("cidr_ipv6", S))))))

SECURITY_GROUPS = _struct(
    ("group_id", S), ("account_id", S), ("vpc_id", S), ("group_name", S), ("description", S),
    ("ip_permissions", _PERMISSIONS), ("ip_permissions_egress", _PERMISSIONS))

IAM_GROUPS = _struct(
    ("group_id", S), ("account_id", S), ("group_name", S), ("path", S), ("create_date", TS),
    ("members", T.ArrayType(S)), ("attached_policies", _ATTACHED), ("inline_policies", _INLINE))

IAM_ROLES = _struct(
    ("role_arn", S), ("account_id", S), ("role_name", S), ("create_date", TS), ("trust_policy", S),
    ("attached_policies", _ATTACHED), ("inline_policies", _INLINE))

BUCKET_POLICIES = _struct(("bucket_name", S), ("account_id", S), ("document", S))


def _history(snapshot: T.StructType) -> T.StructType:
    """A snapshot table captured on several dates."""
    return T.StructType([T.StructField("capture_id", L), T.StructField("snapshot_at", TS),
                         *(f for f in snapshot.fields if f.name != "snapshot_at")])


TABLES = {
    "audit_log": AUDIT_LOG,
    "flow_log": FLOW_LOG,
    "login_events": LOGIN_EVENTS,
    "iam_users": IAM_USERS,
    "builtin_policies": POLICIES,
    "account_policies": POLICIES,
    "buckets": BUCKETS,
    "security_groups": SECURITY_GROUPS,
    "iam_groups": IAM_GROUPS,
    "iam_roles": IAM_ROLES,
    "bucket_policies": BUCKET_POLICIES,
    "iam_user_history": _history(IAM_USERS),
    "bucket_history": _history(BUCKETS),
    "security_group_history": _history(SECURITY_GROUPS),
    "iam_group_history": _history(IAM_GROUPS),
}

# The flat, typed audit event that every audit-log analysis reads.
AUDIT_EVENTS = _struct(
    ("event_id", S), ("account_id", S), ("event_time", TS), ("user_name", S), ("event_source", S),
    ("event_name", S), ("source_ip", S), ("error_code", S), ("read_only", B))

# The curated audit table kept by the ingest and merge jobs.
CURATED_AUDIT = _struct(
    ("event_id", S), ("account_id", S), ("event_time", TS), ("delivered_at", TS), ("event_date", T.DateType()),
    ("event_source", S), ("event_name", S), ("user_name", S), ("source_ip", S), ("error_code", S),
    ("read_only", B), ("user_type", S), ("payload_valid", B))

# The five login features the classifier is trained on, in model order.
LOGIN_FEATURES = ["hour_of_day", "failed_attempts", "is_new_country", "data_transferred_mb", "session_duration_min"]

# The five audit-event features the isolation forest is fitted on, in model order.
AUDIT_FEATURES = ["hour_of_day", "is_error", "is_readonly", "event_rarity", "recent_failed_count"]
