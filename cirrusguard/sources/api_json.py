"""Readers for API-shaped JSON exports: audit event envelopes and security-group descriptions.

Both are read with declared schemas (``spark.read.schema(...).json``, one JSON object per line) and turned into
the table schemas the analyses use, so an export saved from the cloud API feeds the same jobs as the Parquet
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrusguard import schemas

ENVELOPE = T.StructType([
    T.StructField("EventId", T.StringType()),
    T.StructField("EventTime", T.TimestampType()),
    T.StructField("Username", T.StringType()),
    T.StructField("EventSource", T.StringType()),
    T.StructField("EventName", T.StringType()),
    T.StructField("CloudTrailEvent", T.StringType()),
])
_ACCOUNT = T.StructType([
    T.StructField("recipientAccountId", T.StringType()),
    T.StructField("userIdentity", T.StructType([T.StructField("accountId", T.StringType())])),
])

_RANGE = T.StructType([T.StructField("CidrIp", T.StringType()), T.StructField("Description", T.StringType())])
_RANGE6 = T.StructType([T.StructField("CidrIpv6", T.StringType())])
_PERMISSION = T.StructType([
    T.StructField("IpProtocol", T.StringType()), T.StructField("FromPort", T.IntegerType()),
    T.StructField("ToPort", T.IntegerType()), T.StructField("IpRanges", T.ArrayType(_RANGE)),
    T.StructField("Ipv6Ranges", T.ArrayType(_RANGE6)),
])
GROUP = T.StructType([
    T.StructField("GroupId", T.StringType()), T.StructField("OwnerId", T.StringType()),
    T.StructField("VpcId", T.StringType()), T.StructField("GroupName", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("IpPermissions", T.ArrayType(_PERMISSION)),
    T.StructField("IpPermissionsEgress", T.ArrayType(_PERMISSION)),
])


def read_audit_envelopes(spark: SparkSession, paths, delivered_at=None) -> DataFrame:
    """Audit API envelopes -> the ``audit_log`` schema.

    The account is the payload's recipient account (else the caller's account); an envelope without an id gets
    a content hash as ``event_id``.  ``delivered_at`` defaults to the event time when the export has none."""
    raw = spark.read.schema(ENVELOPE).json(paths)
    payload = F.from_json(F.col("CloudTrailEvent"), _ACCOUNT)
    event_id = F.coalesce(F.col("EventId"), F.sha2(F.concat_ws("\x1f", F.col("EventTime").cast("string"),
                                                               F.col("EventName"), F.col("CloudTrailEvent")), 256))
    delivered = F.col("EventTime") if delivered_at is None else F.lit(delivered_at).cast("timestamp")
    return raw.select(
        event_id.alias("event_id"),
        F.coalesce(payload["recipientAccountId"], payload["userIdentity"]["accountId"]).alias("account_id"),
        F.col("EventTime").alias("event_time"), delivered.alias("delivered_at"),
        F.col("EventSource").alias("event_source"), F.col("EventName").alias("event_name"),
        F.col("Username").alias("username"), F.col("CloudTrailEvent").alias("cloud_trail_event"))


def _permissions(col: str) -> F.Column:
    return F.transform(F.coalesce(F.col(col), F.array()), lambda p: F.struct(
        p["IpProtocol"].alias("ip_protocol"), p["FromPort"].alias("from_port"), p["ToPort"].alias("to_port"),
        F.transform(F.coalesce(p["IpRanges"], F.array()), lambda r: F.struct(
            r["CidrIp"].alias("cidr_ip"), r["Description"].alias("description"))).alias("ip_ranges"),
        F.transform(F.coalesce(p["Ipv6Ranges"], F.array()), lambda r: F.struct(
            r["CidrIpv6"].alias("cidr_ipv6"))).alias("ipv6_ranges")))


def read_security_groups_json(spark: SparkSession, paths) -> DataFrame:
    """Security-group descriptions from the API -> the ``security_groups`` schema (the owner is the account)."""
    raw = spark.read.schema(GROUP).json(paths)
    out = raw.select(
        F.col("GroupId").alias("group_id"), F.col("OwnerId").alias("account_id"), F.col("VpcId").alias("vpc_id"),
        F.col("GroupName").alias("group_name"), F.coalesce(F.col("Description"), F.lit("")).alias("description"),
        _permissions("IpPermissions").alias("ip_permissions"),
        _permissions("IpPermissionsEgress").alias("ip_permissions_egress"))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SECURITY_GROUPS.fields])
