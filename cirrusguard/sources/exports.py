"""Readers for exports that account tools write as text: identity and bucket snapshots as JSON, flow logs as dated lines.

Each reader returns what it could read and what it could not, so that a damaged export never passes for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrusguard import schemas
from cirrusguard.functions.columns import valid_json

TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
IDENTITY_PAGE = """Users array<struct<UserId string, AccountId string, UserName string, Path string, CreateDate timestamp,
  PasswordLastUsed timestamp, SnapshotAt timestamp, AttachedPolicies array<struct<PolicyName string, PolicyArn string>>,
  InlinePolicies array<struct<PolicyName string, PolicyDocument string>>,
  MFADevices array<struct<SerialNumber string, EnableDate timestamp>>>>"""
BUCKET = """Name string, AccountId string, Region string, CreationDate timestamp,
  PublicAccessBlockConfiguration map<string, boolean>,
  Grants array<struct<Grantee struct<Type string, URI string, ID string>, Permission string>>"""
LISTS = ("AttachedPolicies", "InlinePolicies", "MFADevices")


def _as_table(rows: DataFrame, schema) -> DataFrame:
    """Name and type columns, nested fields included, as a table's schema does."""
    return rows.select(*(F.col(have).cast(want.dataType).alias(want.name) for have, want in zip(rows.columns, schema.fields)))


def read_identity_pages(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(users as in ``iam_users``, rejected pages with file and reason), from files with one JSON page per line.

    A page is rejected whole if it is not valid JSON or if a user lacks one of the three lists."""
    page = F.from_json("text", IDENTITY_PAGE, TIMES)
    lacking = F.exists("page.Users", lambda u: u.isNull() | u[LISTS[0]].isNull() | u[LISTS[1]].isNull() | u[LISTS[2]].isNull())
    reason = (F.when(~valid_json("text"), "not valid JSON")
              .when(F.col("page.Users").isNull(), "no list of users").when(lacking, "a user lacks a list"))
    pages = (spark.read.text(path).select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"))
             .withColumn("page", page).withColumn("reason", reason))
    users = pages.where("reason IS NULL").select(F.explode("page.Users").alias("user")).select("user.*")
    return _as_table(users, schemas.IAM_USERS), pages.where("reason IS NOT NULL").select("file", "text", "reason")


def read_bucket_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(buckets as in ``buckets``, rejected records with file and reason), from files with one JSON record per line.

    A setting or grant list of null is a failed lookup and stays NULL; a record without the field is rejected."""
    keys = F.coalesce(F.json_object_keys("text"), F.array().cast("array<string>"))
    reason = (F.when(~valid_json("text"), "not valid JSON")
              .when(~F.array_contains(keys, "PublicAccessBlockConfiguration"), "no block settings")
              .when(~F.array_contains(keys, "Grants"), "no grants"))
    records = (spark.read.text(path).select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"))
               .withColumn("reason", reason))
    good = records.where("reason IS NULL").select(F.from_json("text", BUCKET, TIMES).alias("bucket")).select("bucket.*")
    grants = F.transform("Grants", lambda g: F.struct(g["Grantee"]["Type"], g["Grantee"]["URI"], g["Grantee"]["ID"],
                                                      g["Permission"]))
    return (_as_table(good.withColumn("Grants", grants), schemas.BUCKETS),
            records.where("reason IS NOT NULL").select("file", "text", "reason"))


def read_dated_flows(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(log_group, log_stream, event_ts, message) and the rejected lines with their file, from a text export of flow logs.

    Folders ``log_group=.../log_stream=...`` hold percent-encoded names after a leading '-'.  A line is an ISO-8601 time, one
    blank and the message, in which %0A, %0D and %25 stand for a line feed, a carriage return and a percent sign."""
    lines = (spark.read.schema("value string, log_group string, log_stream string").text(path)
             .select("*", F.col("_metadata.file_path").alias("file")))
    parts = F.split("value", " ", 2)
    time = F.when(parts[0].rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\S+$") & (F.size(parts) == 2), parts[0].try_cast("timestamp"))
    message = F.element_at(parts, -1)
    for code, character in (("%0A", "\n"), ("%0D", "\r"), ("%25", "%")):
        message = F.replace(message, F.lit(code), F.lit(character))
    read = lines.withColumn("event_ts", time)
    names = [F.url_decode(F.substring(name, 2, 1 << 30)).alias(name) for name in ("log_group", "log_stream")]
    return (read.where("event_ts IS NOT NULL").select(*names, "event_ts", message.alias("message")),
            read.where("event_ts IS NULL").select("file", F.col("value").alias("text")))
