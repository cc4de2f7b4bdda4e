"""Findings over time, from identity, bucket and security-group snapshots captured on several dates.

The rules for one snapshot apply unchanged: every snapshot is treated as an account of its own, whose ``account_id`` is the
pair (account_id, snapshot_at).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrusguard import rules
from cirrusguard.functions.columns import utc_date
from cirrusguard.operators import iam, posture, trust
from cirrusguard.operators.risk import SCORED_METRICS, weighted

SNAPSHOT = ["account_id", "snapshot_at"]


def by_snapshot(history: DataFrame) -> DataFrame:
    return history.withColumn("account_id", F.struct(*SNAPSHOT))


def _open_rules(groups: DataFrame) -> DataFrame:
    """World-open rules, named by group id."""
    return posture.world_open(posture.ingress_ranges(groups)).withColumn("security_group", F.col("group_id"))


def finding_lifecycle(users: DataFrame, buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per run of consecutive snapshots that show a finding, with the time of the first snapshot without it."""
    def shown(history: DataFrame, found: list[tuple[str, DataFrame, str]]) -> DataFrame:
        taken = (history.select(*SNAPSHOT).distinct()
                 .withColumn("_n", F.row_number().over(Window.partitionBy("account_id").orderBy("snapshot_at"))))
        rows = reduce(DataFrame.unionByName, [
            df.select(F.col("account_id.account_id").alias("account_id"), F.col("account_id.snapshot_at").alias("snapshot_at"),
                      F.lit(kind).alias("kind"), F.col(resource).alias("resource")) for kind, df, resource in found])
        following = taken.select("account_id", (F.col("_n") - 1).alias("_last"), F.col("snapshot_at").alias("resolved_at"))
        order = Window.partitionBy("account_id", "kind", "resource").orderBy("_n")
        return (rows.distinct().join(taken, SNAPSHOT)
                .withColumn("_run", F.col("_n") - F.row_number().over(order))
                .groupBy("account_id", "kind", "resource", "_run")
                .agg(F.min("snapshot_at").alias("opened_at"), F.max("snapshot_at").alias("last_seen_at"),
                     F.count(F.lit(1)).alias("snapshots"), F.max("_n").alias("_last"))
                .join(following, ["account_id", "_last"], "left").drop("_run", "_last"))

    people, stores, firewalls = by_snapshot(users), by_snapshot(buckets), by_snapshot(groups)
    parts = [
        shown(users, [("high_risk_user", iam.iam_audit(people).where("risk_level = 'HIGH'"), "user_name"),
                      ("no_mfa", people.where(F.size("mfa_devices") == 0), "user_name")]),
        shown(buckets, [("exposed_bucket", posture.bucket_exposure(stores).where("risk_level = 'HIGH'"), "bucket_name")]),
        shown(groups, [("open_port", posture.dangerous_open_ports(_open_rules(firewalls)), "security_group")]),
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "account_id", "kind", "resource", "opened_at", "last_seen_at", "snapshots", "resolved_at")


def privilege_changes(users: DataFrame, groups: DataFrame) -> DataFrame:
    """Policies and group memberships that each user gained or lost between consecutive snapshots of an account.

    Each holding is compared with itself one snapshot later, in a single aggregation."""
    def holdings(rows: DataFrame, via: Column) -> DataFrame:
        """(snapshot, user_name, via, kind, item, document) for the policies of each row."""
        policies = F.concat(
            F.transform("attached_policies", lambda p: F.struct(
                F.lit("attached").alias("kind"), p["policy_arn"].alias("item"), F.lit(None).cast("string").alias("document"))),
            F.transform("inline_policies", lambda p: F.struct(
                F.lit("inline").alias("kind"), p["policy_name"].alias("item"), F.sha2(p["document"], 256).alias("document"))))
        return rows.select(*SNAPSHOT, "user_name", via.alias("via"), F.explode(policies).alias("_h")).select(
            *SNAPSHOT, "user_name", "via", "_h.*")

    def changes(history: DataFrame, held: DataFrame) -> DataFrame:
        order = Window.partitionBy("account_id").orderBy("snapshot_at")
        taken = history.select(*SNAPSHOT).distinct().select(
            *SNAPSHOT, F.row_number().over(order).alias("_n"), F.lag("snapshot_at").over(order).alias("previous_at"))
        key = ["account_id", "user_name", "via", "kind", "item"]
        twice = F.explode(F.array(*(F.struct((F.col("_n") + later).alias("n"), F.lit(not later).alias("now")) for later in (0, 1))))
        seen = (held.where("user_name IS NOT NULL AND item IS NOT NULL").join(taken.drop("previous_at"), SNAPSHOT)
                .select(*key, "document", twice.alias("_s")).groupBy(*key, "document", F.col("_s.n").alias("_n"))
                .agg(F.max("_s.now").alias("_now"), F.max(~F.col("_s.now")).alias("_before")).where("_now <> _before"))
        return (seen.join(taken.where("previous_at IS NOT NULL"), ["account_id", "_n"])
                .select(*key, F.when(F.col("_now"), "gained").otherwise("lost").alias("change"),
                        F.col("snapshot_at").alias("changed_at"), "previous_at").distinct())

    members = groups.withColumn("user_name", F.explode(F.array_distinct("members")))
    membership = members.select(*SNAPSHOT, "user_name", F.col("group_id").alias("via"), F.lit("group").alias("kind"),
                                F.col("group_id").alias("item"), F.lit(None).cast("string").alias("document"))
    return changes(users, holdings(users, F.lit("direct"))).unionByName(
        changes(groups, membership.unionByName(holdings(members, F.col("group_id")))))


def _counts(rows: DataFrame, **conditions: Column | str) -> DataFrame:
    """Per snapshot, the number of rows that meet each condition."""
    counted = rows.groupBy("account_id").agg(*(
        F.count_if(F.expr(c) if isinstance(c, str) else c).alias(name) for name, c in conditions.items()))
    return counted.select("account_id.*", *conditions)


def daily_risk(calendar: DataFrame, attacks: DataFrame, users: DataFrame, buckets: DataFrame, groups: DataFrame,
               policies: DataFrame) -> DataFrame:
    """The risk score of each (account_id, day) of ``calendar``, from that day's brute-force logins ``attacks`` and the
    last snapshots taken by the end of the day, and its change from the day before.

    Findings are counted once per snapshot; only attacked users are looked at day by day."""
    last_day = F.lit(calendar.agg(F.max("day")).first()[0]).cast("date")

    def latest(history: DataFrame) -> DataFrame:
        """Each snapshot on the days until the next one; of several on one day the last."""
        taken = history.select(*SNAPSHOT).distinct().withColumn("_from", utc_date(F.col("snapshot_at")))
        following = F.lead("_from").over(Window.partitionBy("account_id").orderBy("snapshot_at"))
        held = taken.withColumn("_to", F.coalesce(F.date_sub(following, 1), last_day)).where("_from <= _to")
        days = held.select(*SNAPSHOT, F.explode(F.sequence("_from", "_to")).alias("day"))
        return days.join(calendar, ["account_id", "day"], "left_semi").select("account_id", "day", "snapshot_at")

    people = by_snapshot(users)
    calm = trust.trust_signals(people, None)
    levels = trust.trust_scores(calm).select("account_id", "user_name", "mfa_enabled", F.col("trust_level").alias("calm"))
    attacked = trust.trust_scores(calm.withColumn("recent_bruteforce_activity", F.lit("Yes")))
    # Users who are Untrusted only while they are under attack.
    swayed = (attacked.where("trust_level = 'Untrusted'").select("account_id", "user_name")
              .join(levels.where("calm = 'Untrusted'").select("account_id", "user_name").distinct(),
                    ["account_id", "user_name"], "left_anti")
              .select("account_id.*", "user_name"))
    audited = iam.shadow_admins(iam.iam_audit(people), people, policies)
    day_of = attacks.withColumn("day", utc_date(F.col("event_time")))
    user_days = latest(users)
    attacked_days = day_of.select("account_id", "day", "user_name").distinct()
    parts = [
        day_of.groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("brute_force_events")),
        user_days.join(_counts(audited, high_risk_users="risk_level = 'HIGH'", shadow_admins="shadow_admin_risk <> 'No'"),
                       SNAPSHOT).drop("snapshot_at"),
        user_days.join(_counts(levels, _calm_untrusted="calm = 'Untrusted'", no_mfa_users="mfa_enabled = 'No'"),
                       SNAPSHOT).drop("snapshot_at"),
        user_days.join(attacked_days, ["account_id", "day"]).join(swayed, [*SNAPSHOT, "user_name"])
        .groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("_swayed")),
        latest(buckets).join(_counts(posture.bucket_exposure(by_snapshot(buckets)), exposed_buckets="risk_level = 'HIGH'"),
                             SNAPSHOT).drop("snapshot_at"),
        latest(groups).join(_counts(posture.dangerous_open_ports(_open_rules(by_snapshot(groups))),
                                    open_port_findings=F.lit(True)), SNAPSHOT).drop("snapshot_at"),
    ]
    joined = reduce(lambda left, right: left.join(right, ["account_id", "day"], "left"), parts, calendar).fillna(0)
    counted = joined.withColumn("untrusted_users", F.col("_calm_untrusted") + F.col("_swayed"))
    scored = counted.withColumn("raw_score", weighted(rules.RISK_WEIGHTS).cast("bigint"))
    before = F.lag("raw_score").over(Window.partitionBy("account_id").orderBy("day"))
    return scored.select("account_id", "day", *SCORED_METRICS, "raw_score",
                         F.least(F.lit(100), F.col("raw_score")).cast("int").alias("risk_score"),
                         (F.col("raw_score") - before).alias("change"))
