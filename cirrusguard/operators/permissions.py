"""What identities may really do: allowed and denied actions with wildcards, exclusions and groups taken into account.

A statement matches an action if one of its ``Action`` entries covers it or, where it has ``NotAction`` instead, if none of
those does.  An action is allowed if an Allow statement matches it and no full denial does: a Deny without ``Condition``
on all resources.  Narrower denials and the limits of an Allow are not read.

Each distinct policy document is judged once, however many identities hold it, and each distinct entry is compared with the
actions once.  Entries of a fixed service only meet that service's actions; what covers actions of all services is spread
over ``SLICES`` parts of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrusguard import rules
from cirrusguard.functions.columns import call_name, fold_case, like_pattern, utc_date
from cirrusguard.operators import iam
from cirrusguard.session import materialize

USER = ["account_id", "user_name"]
POLICIES = ["attached_policies", "inline_policies"]
SLICES = 16
WILD = r"[*?]"


def _digest(text: Column | str) -> Column:
    return F.sha2(text, 256)


def _slice() -> Column:
    return F.pmod(F.hash("action"), F.lit(SLICES))


def _all_slices() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))


def inline_documents(holders: DataFrame, *who: str) -> DataFrame:
    """(who, text) for each inline policy."""
    return holders.select(*who, F.explode("inline_policies").alias("_p")).select(*who, F.col("_p.document").alias("text"))


def default_documents(policies: DataFrame) -> DataFrame:
    """(policy_arn, text) of each managed policy's default version."""
    default = F.filter("versions", lambda v: v["version_id"] == F.col("default_version_id"))
    return policies.select("policy_arn", F.explode(default).alias("_v")).select("policy_arn", F.col("_v.document").alias("text"))


def held_documents(holders: DataFrame, policies: DataFrame, *who: str) -> DataFrame:
    """Distinct (who, document) of what holders have inline or attached; ``document`` is the digest of its text."""
    managed = default_documents(policies).select("policy_arn", _digest("text").alias("document"))
    attached = (holders.select(*who, F.explode("attached_policies.policy_arn").alias("policy_arn"))
                .join(managed, "policy_arn").select(*who, "document"))
    return inline_documents(holders, *who).select(*who, _digest("text").alias("document")).unionByName(attached).distinct()


def member_policies(groups: DataFrame, *more: str) -> DataFrame:
    """A row for each member of each group, with the group's policies."""
    return groups.select("account_id", *more, F.explode(F.array_distinct("members")).alias("user_name"), *POLICIES)


def statements(texts: DataFrame) -> DataFrame:
    """(document, n, denies, excepts, entries): the statements that allow or fully deny something."""
    fields = iam.policy_statements(F.col("text"), "Effect", "Action", "NotAction", "Resource", "Condition")
    s = F.col("_s")
    denies = (s["Effect"] == "Deny") & s["Condition"].isNull() & F.array_contains(iam.one_or_many(s["Resource"]), "*")
    entries = F.transform(iam.one_or_many(F.coalesce(s["Action"], s["NotAction"])), fold_case)
    return (texts.select(_digest("text").alias("document"), "text").dropDuplicates(["document"])
            .select("document", F.posexplode(fields).alias("n", "_s"))
            .where(((s["Effect"] == "Allow") | denies) & (s["Action"].isNotNull() | s["NotAction"].isNotNull()))
            .select("document", "n", (s["Effect"] == "Deny").alias("denies"), s["Action"].isNull().alias("excepts"),
                    F.array_distinct(entries).alias("entries")))


def covered_actions(entries: DataFrame, actions: DataFrame) -> DataFrame:
    """(entry, action) for each action that an entry covers."""
    service, wild = F.substring_index("entry", ":", 1), F.col("entry").rlike(WILD)
    one_service = wild & ~service.rlike(WILD)
    matches = F.expr("action LIKE _pattern")
    patterns = entries.where(wild).withColumn("_pattern", like_pattern("entry"))
    exact = entries.where(~wild).join(actions.withColumn("entry", F.col("action")), "entry")
    local = patterns.where(one_service).withColumn("_service", service).join(
        actions.withColumn("_service", F.substring_index("action", ":", 1)), "_service").where(matches)
    wide = patterns.where(~one_service).withColumn("_slice", _all_slices()).join(
        actions.withColumn("_slice", _slice()), "_slice").where(matches)
    return exact.select("entry", "action").union(local.select("entry", "action")).union(wide.select("entry", "action"))


def document_rights(texts: DataFrame, actions: DataFrame) -> DataFrame:
    """(document, action, allows, denies) for each of the distinct ``actions`` that a document speaks of."""
    found = materialize(statements(texts), "statements")
    one = ["document", "n", "denies", "excepts"]
    entries = found.select(*one, F.explode("entries").alias("entry"))
    pairs = materialize(covered_actions(entries.select("entry").distinct(), actions), "covered_actions")
    matched = entries.join(pairs, "entry").select(*one, "action").distinct()
    others = (found.where("excepts").select(*one, _all_slices().alias("_slice"))
              .join(actions.withColumn("_slice", _slice()), "_slice")
              .join(matched.where("excepts").select("document", "n", "action"), ["document", "n", "action"], "left_anti"))
    return (matched.where("NOT excepts").unionByName(others.select(*one, "action")).groupBy("document", "action")
            .agg(F.max(~F.col("denies")).alias("allows"), F.max("denies").alias("denies")))


def named_actions(texts: DataFrame) -> DataFrame:
    """Distinct actions that policy documents name in full, in lower case."""
    found = iam.policy_statements(F.col("text"), "Action", "NotAction")
    names = F.flatten(F.transform(found, lambda s: F.concat(iam.one_or_many(s["Action"]), iam.one_or_many(s["NotAction"]))))
    return texts.select(F.explode(names).alias("action")).where(~F.col("action").rlike(WILD)).select(
        fold_case("action").alias("action")).distinct()


def effective_permissions(users: DataFrame, groups: DataFrame, policies: DataFrame) -> DataFrame:
    """(account_id, user_name, action, escalation): each user's allowed actions, of those that any policy document or the
    list of escalation actions names.  ``policies`` also contribute the names in their old versions."""
    escalation = [name.lower() for name in rules.ESCALATION_ACTIONS]
    inline = inline_documents(users).union(inline_documents(groups))
    versions = policies.select(F.explode("versions.document").alias("text"))
    listed = users.sparkSession.createDataFrame([(name,) for name in escalation], "action string")
    actions = materialize(named_actions(inline.union(versions)).union(listed).distinct(), "actions")
    rights = materialize(document_rights(inline.union(default_documents(policies).select("text")), actions), "rights")
    own = users.select(*USER, *POLICIES)
    shared = member_policies(groups).join(users.select(*USER).distinct(), USER, "left_semi")
    held = held_documents(own.unionByName(shared), policies, *USER)
    return (held.join(rights, "document").groupBy(*USER, "action")
            .agg(F.max("allows").alias("_allowed"), F.max("denies").alias("_denied"))
            .where("_allowed AND NOT _denied")
            .select(*USER, "action", F.col("action").isin(escalation).alias("escalation")))


def with_snapshot(events: DataFrame, history: DataFrame, name: str) -> DataFrame:
    """``events`` with the time of their account's latest snapshot at or before them as ``name``, however old it is.

    Each snapshot is listed under every day until the next one, so an event only looks at its own day."""
    last_day = F.lit(events.agg(F.max(utc_date(F.col("event_time")))).first()[0]).cast("date")
    taken = utc_date(F.col("snapshot_at"))
    following = F.lead(taken).over(Window.partitionBy("account_id").orderBy("snapshot_at"))
    days = F.sequence(taken, F.greatest(taken, F.coalesce(following, last_day)))
    daily = (history.select("account_id", "snapshot_at").distinct()
             .select("account_id", "snapshot_at", days.alias("_days"))
             .select("account_id", "snapshot_at", F.explode("_days").alias("_day"))
             .groupBy("account_id", "_day").agg(F.collect_list("snapshot_at").alias("_taken")))
    return (events.withColumn("_day", utc_date(F.col("event_time"))).join(daily, ["account_id", "_day"], "left")
            .withColumn(name, F.array_max(F.filter("_taken", lambda t: t <= F.col("event_time")))).drop("_day", "_taken"))


def rights_at_event(events: DataFrame, users: DataFrame, groups: DataFrame, policies: DataFrame) -> DataFrame:
    """Each event of a named user with the rights in force at its time, by the dated snapshots of ``users`` and ``groups``:
    whether the user was known, held a high-risk policy, and was allowed the call.  NULL before the first snapshot.

    Users repeat their calls, so each call is judged once per user and snapshot."""
    call = call_name().alias("action")
    dated = with_snapshot(with_snapshot(events.where("user_name IS NOT NULL"), users, "snapshot_at"), groups, "_group_at")
    dated = materialize(dated.select("event_id", *USER, "event_time", "event_name", "error_code", "snapshot_at", "_group_at",
                                     call), "dated_events")
    state = [*USER, "snapshot_at", "_group_at"]
    states = materialize(dated.where("snapshot_at IS NOT NULL").select(*state).distinct().join(
        users.select(*USER, "snapshot_at").distinct(), [*USER, "snapshot_at"], "left_semi"), "known_states")

    members = member_policies(groups, "snapshot_at").withColumnRenamed("snapshot_at", "_group_at")
    own = states.join(users.select(*USER, "snapshot_at", *POLICIES), [*USER, "snapshot_at"]).select(*state, *POLICIES)
    held = materialize(own.unionByName(states.join(members, [*USER, "_group_at"]).select(*state, *POLICIES)), "held_policies")
    # Every known user has a row of its own here, with or without policies.
    risky = F.exists("attached_policies", lambda p: F.coalesce(p["policy_name"].isin(*rules.HIGH_RISK_POLICIES), F.lit(False)))
    risk = held.groupBy(*state).agg(F.max(F.coalesce(risky, F.lit(False))).alias("high_risk"))

    calls = dated.where("action IS NOT NULL").select(*state, "action").distinct()
    texts = inline_documents(held).union(default_documents(policies).select("text"))
    rights = document_rights(texts, materialize(calls.select("action").distinct(), "calls"))
    # Without a group snapshot _group_at is NULL, which has to equal itself in these joins.
    keys = [F.coalesce("_group_at", F.timestamp_micros(F.lit(0))).alias("_group_at"), *USER, "snapshot_at"]
    documents = held_documents(held, policies, *state).select(*keys, "document")
    allowed = (calls.select(*keys, "action").join(documents, state).join(rights, ["document", "action"])
               .groupBy(*state, "action").agg((F.max("allows") & ~F.max("denies")).alias("allowed")))

    def flag(name: str) -> Column:
        return F.when(F.col("snapshot_at").isNotNull(), F.coalesce(name, F.lit(False))).alias(name)

    return (dated.withColumn("_group_at", keys[0])
            .join(risk.select(*keys, "high_risk", F.lit(True).alias("known")), state, "left")
            .join(allowed, [*state, "action"], "left")
            .select("event_id", *USER, "event_time", "event_name", "error_code", "snapshot_at",
                    flag("known"), flag("high_risk"), flag("allowed")))
