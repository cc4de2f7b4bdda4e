"""Identity and access audit: risky managed policies, granted actions, shadow admins and the user-policy graph.

Rules as audited (documented on purpose, not bugs):

* A user is high-risk when an attached policy's *name* is exactly one of ``rules.HIGH_RISK_POLICIES``.
* Granted actions are the ``Action`` strings of every statement of the user's inline documents and of the
  *default version* of each attached managed policy.  ``Effect`` is not read (a Deny counts), ``NotAction``,
  resources and conditions are ignored, wildcards are plain strings and matching is case-sensitive.
* ``Statement`` may be one object or a list; ``Action`` a string or a list.  A document that is not valid JSON
  contributes nothing, without affecting the user's other documents.

Each managed policy document is parsed once, not once per user; the per-policy action table is then joined to
the attachments on ``policy_arn`` (adaptive execution broadcasts it when small and splits the hot keys of
widely attached built-in policies otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrusguard import rules
from cirrusguard.functions.columns import list_or_none

USER = ["account_id", "user_name"]
YES_SHADOW = "YES - Potential Escalation Path"

_DOCUMENT = T.StructType([T.StructField("Statement", T.StringType()),
                          T.StructField("_corrupt_record", T.StringType())])
_ACTIONS = T.ArrayType(T.StringType())


def policy_statements(document: Column, *fields: str) -> Column:
    """The statements of a policy document as structs of ``fields``, each as text (JSON text if not a plain string).
    ``Statement`` may be one object or a list; an unreadable document has none."""
    one = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    doc = F.from_json(document, _DOCUMENT, {"columnNameOfCorruptRecord": "_corrupt_record"})
    text = F.ltrim(doc["Statement"])
    found = F.when(text.startswith("["), F.from_json(text, T.ArrayType(one))) \
        .when(text.startswith("{"), F.array(F.from_json(text, one)))
    readable = doc.isNotNull() & doc["_corrupt_record"].isNull()
    return F.coalesce(F.when(readable, found), F.array().cast(T.ArrayType(one)))


def one_or_many(value: Column) -> Column:
    """A policy field that holds one string or a list of them, as an array without NULLs."""
    many = F.when(F.ltrim(value).startswith("["), F.from_json(value, _ACTIONS)).otherwise(F.array(value))
    return F.filter(F.coalesce(many, F.array().cast(_ACTIONS)), lambda v: v.isNotNull())


def document_actions(document: Column) -> Column:
    """All ``Action`` strings of a policy document as an array (empty for an unreadable document)."""
    return F.flatten(F.transform(policy_statements(document, "Action"), lambda s: one_or_many(s["Action"])))


def policy_names(users: DataFrame) -> Column:
    return F.transform(F.col("attached_policies"), lambda p: p["policy_name"])


def risky_names(names: Column, risky=rules.HIGH_RISK_POLICIES) -> Column:
    return F.filter(names, lambda n: n.isin(*risky))


def iam_audit(users: DataFrame, risky=rules.HIGH_RISK_POLICIES) -> DataFrame:
    """One row per user: attached policy names (listing order, repeats kept), the risky ones, and the level."""
    names = policy_names(users)
    found = risky_names(names, risky)
    return users.select(
        *USER,
        list_or_none(names).alias("attached_policies"),
        list_or_none(found).alias("risky_policies_found"),
        F.when(F.size(found) > 0, F.lit("HIGH")).otherwise(F.lit("Low")).alias("risk_level"))


def attachments(users: DataFrame) -> DataFrame:
    return users.select(*USER, F.posexplode("attached_policies").alias("ord", "_p")).select(
        *USER, "ord", "_p.policy_name", "_p.policy_arn")


def inline_policies(users: DataFrame) -> DataFrame:
    return users.select(*USER, F.posexplode("inline_policies").alias("ord", "_p")).select(
        *USER, "ord", "_p.policy_name", "_p.document")


def mfa_devices(users: DataFrame) -> DataFrame:
    return users.select(*USER, F.posexplode("mfa_devices").alias("ord", "_d")).select(
        *USER, "ord", "_d.serial_number", "_d.enable_date")


def default_version_actions(policies: DataFrame) -> DataFrame:
    """``(policy_arn, action)`` for every action of each managed policy's default version."""
    default_doc = F.filter("versions", lambda v: v["version_id"] == F.col("default_version_id"))
    return (policies
            .select("policy_arn", F.explode(default_doc).alias("_v"))
            .select("policy_arn", F.explode(document_actions(F.col("_v.document"))).alias("action")))


def user_actions(users: DataFrame, policies: DataFrame, only=None) -> DataFrame:
    """Distinct ``(account_id, user_name, action)`` granted by inline and attached managed policies.

    ``only`` restricts to a list of actions, filtered before the join and the de-duplication."""
    inline = users.select(*USER, F.explode("inline_policies").alias("_p")).select(
        *USER, F.explode(document_actions(F.col("_p.document"))).alias("action"))
    managed = default_version_actions(policies)
    if only is not None:
        inline = inline.filter(F.col("action").isin(*only))
        managed = managed.filter(F.col("action").isin(*only))
    attached = (users.select(*USER, F.explode("attached_policies").alias("_p"))
                .select(*USER, F.col("_p.policy_arn").alias("policy_arn"))
                .join(managed, "policy_arn").select(*USER, "action"))
    return inline.unionByName(attached).distinct()


def shadow_admins(audit: DataFrame, users: DataFrame, policies: DataFrame,
                  escalation=rules.ESCALATION_ACTIONS) -> DataFrame:
    """Add ``shadow_admin_risk`` and ``escalation_actions`` to the audit rows: users that are not high-risk
    but hold escalation actions get the sorted distinct list."""
    held = (user_actions(users, policies, only=escalation)
            .groupBy(*USER).agg(F.sort_array(F.collect_set("action")).alias("_held")))
    low = F.col("risk_level") == F.lit("Low")
    has = F.coalesce(F.size("_held") > 0, F.lit(False)) & low
    return (audit.join(held, USER, "left")
            .withColumn("shadow_admin_risk", F.when(has, F.lit(YES_SHADOW)).otherwise(F.lit("No")))
            .withColumn("escalation_actions", F.when(has, F.array_join("_held", ", ")).otherwise(F.lit("None")))
            .drop("_held"))


def graph_edges(users: DataFrame) -> DataFrame:
    return (users.select("account_id", "user_name", F.explode("attached_policies").alias("_p"))
            .select("account_id", "user_name", F.col("_p.policy_name").alias("policy_name")).distinct())


def graph_vertices(users: DataFrame, risky=rules.HIGH_RISK_POLICIES) -> DataFrame:
    user_nodes = users.select("account_id", F.col("user_name").alias("id"),
                              F.lit("user").alias("node_type"), F.lit("user").alias("node_class"))
    policy_nodes = (graph_edges(users).select("account_id", F.col("policy_name").alias("id")).distinct()
                    .withColumn("node_type", F.lit("policy"))
                    .withColumn("node_class", F.when(F.col("id").isin(*risky), F.lit("risky_policy"))
                                .otherwise(F.lit("policy"))))
    return user_nodes.unionByName(policy_nodes)


def iam_summary(findings: DataFrame) -> DataFrame:
    return findings.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk"),
        F.count_if(F.col("shadow_admin_risk") != "No").alias("shadow_admins"))


def escalation_grants(users: DataFrame, policies: DataFrame, escalation=rules.ESCALATION_ACTIONS) -> DataFrame:
    """Every escalation action a user holds, with the document that grants it: ``source`` is 'inline' (with the
    inline policy's name) or 'managed' (with the policy arn and its default version).  Distinct rows."""
    inline = (users.select(*USER, F.explode("inline_policies").alias("_p"))
              .select(*USER, F.lit("inline").alias("source"), F.col("_p.policy_name").alias("policy"),
                      F.lit(None).cast("string").alias("version_id"),
                      F.explode(document_actions(F.col("_p.document"))).alias("action")))
    default_doc = F.filter("versions", lambda v: v["version_id"] == F.col("default_version_id"))
    managed = (policies.select("policy_arn", F.explode(default_doc).alias("_v"))
               .select("policy_arn", F.col("_v.version_id").alias("version_id"),
                       F.explode(document_actions(F.col("_v.document"))).alias("action"))
               .filter(F.col("action").isin(*escalation)))
    attached = (users.select(*USER, F.explode("attached_policies").alias("_p"))
                .select(*USER, F.col("_p.policy_arn").alias("policy_arn"))
                .join(managed, "policy_arn")
                .select(*USER, F.lit("managed").alias("source"), F.col("policy_arn").alias("policy"), "version_id",
                        "action"))
    return inline.filter(F.col("action").isin(*escalation)).unionByName(attached).distinct()
