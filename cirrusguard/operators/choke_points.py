"""Roles that most ways to administrator rights pass through.

A way is a shortest sequence of roles from a user to an administrator.  Ways are never listed: they are counted from the
administrators backwards and from the users forwards, one role further each time, and multiplied where both meet.

Principals meet roles at doors.  A door is either what many principals of an account share (they may assume roles, pass roles
to services, or both) or one principal's ARN.  Each role that a principal can take is behind exactly one of its doors, so
nothing is counted twice and trust in a whole account never pairs all its principals with a role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrusguard.operators.access import principals, role_doors
from cirrusguard.session import materialize


def _doors(everyone: DataFrame, admitted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(arn, door) of principals and (door, role) of roles, from ``keys`` held and keys admitted."""
    shared = F.array_except("keys", F.array("arn"))
    held = everyone.where(F.size("keys") > 0).select("arn", F.array_join(shared, "|").alias("door"), "keys", shared.alias("shared"))
    common = (held.select("door", F.explode("shared").alias("key")).distinct()
              .join(admitted.withColumnRenamed("arn", "role"), "key").select("door", "role").distinct())
    common = materialize(common, "shared_doors")
    named = (held.where(F.array_contains("keys", F.col("arn"))).select(F.col("arn").alias("key"), "door")
             .join(admitted.withColumnRenamed("arn", "role"), "key").join(common, ["door", "role"], "left_anti")
             .select(F.col("key").alias("door"), "role"))
    behind = materialize(common.unionByName(named), "doors")
    holders = held.select("arn", "door").unionByName(held.select("arn", F.col("arn").alias("door")))
    return materialize(holders.join(behind.select("door").distinct(), "door", "left_semi").select("arn", "door"), "holders"), behind


def _distances(everyone: DataFrame, holders: DataFrame, behind: DataFrame) -> DataFrame:
    """(arn, hops, ways): the fewest roles from each principal to an administrator, and the number of ways that short."""
    reached = newest = materialize(everyone.where("admin").select("arn", F.lit(0).alias("hops"), F.lit(1).cast("long").alias("ways")),
                                   "distances")
    hops = 0
    while not newest.isEmpty():
        hops += 1
        onward = behind.join(newest.withColumnRenamed("arn", "role"), "role").groupBy("door").agg(F.sum("ways").alias("ways"))
        newest = materialize(holders.join(onward, "door").join(reached.select("arn"), "arn", "left_anti")
                             .groupBy("arn").agg(F.lit(hops).alias("hops"), F.sum("ways").alias("ways")), "distances")
        reached = reached.unionByName(newest)
    return materialize(reached, "distances")


def _unavoidable(everyone: DataFrame, holders: DataFrame, behind: DataFrame) -> DataFrame:
    """(arn, needed): for each principal that reaches an administrator, the roles that all its sequences of any length take;
    for a role, itself included.

    Starts with the administrators and keeps what all known next roles need, until nothing changes."""
    roles = everyone.where("NOT is_user").select("arn", "admin")
    admins = roles.where("admin").select("arn", F.array("arn").alias("needed"))
    known = materialize(admins, "needed_roles")
    while True:
        onward = behind.join(known.withColumnRenamed("arn", "role"), "role")
        n_roles = onward.groupBy("door").agg(F.count(F.lit(1)).alias("n_roles"))
        n_needing = onward.select("door", F.explode("needed").alias("role")).groupBy("door", "role").count()
        by_door = (n_roles.join(n_needing, "door").groupBy("door")
                   .agg(F.collect_set(F.when(F.col("count") == F.col("n_roles"), F.col("role"))).alias("needed")))
        # A principal has two doors at most.
        own = holders.join(by_door, "door").groupBy("arn").agg(F.array_intersect(
            F.min_by("needed", "door"), F.max_by("needed", "door")).alias("needed"))
        passing = own.join(roles.where("NOT admin"), "arn").select(
            "arn", F.array_sort(F.array_union("needed", F.array("arn"))).alias("needed"))
        following = materialize(admins.unionByName(passing), "needed_roles")
        if following.join(known, ["arn", "needed"], "left_anti").isEmpty():
            return own
        known = following


def escalation_choke_points(users: DataFrame, groups: DataFrame, roles: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per role on a shortest way to administrator rights: the number of ways and users that pass through it, and the
    users who could not become administrators by any way if nobody could take it.

    Users who already are administrators have no way.  Users with the same doors are counted together."""
    everyone = materialize(principals(users, groups, roles, policies), "principals")
    holders, behind = _doors(everyone, materialize(role_doors(roles), "role_doors"))
    distances = _distances(everyone, holders, behind)

    climbers = everyone.where("is_user AND NOT admin").select("arn").join(distances, "arn").select("arn", "hops")
    starts = holders.join(climbers, "arn").groupBy("arn", "hops").agg(F.array_sort(F.collect_set("door")).alias("start"))
    starts = materialize(starts.groupBy("start", "hops").agg(F.count(F.lit(1)).alias("n_users"), F.min("arn").alias("example")),
                         "starts")
    role_hops = distances.withColumnsRenamed({"arn": "role", "hops": "left", "ways": "onward"})
    at = starts.select("example", "hops", F.explode("start").alias("door"), F.lit(1).cast("long").alias("ways"))
    passed = None
    while True:
        step = materialize(at.join(behind, "door").join(role_hops, "role").where("left = hops - 1")
                           .groupBy("example", "role", "left", "onward").agg(F.sum("ways").alias("ways")), "steps")
        passed = step if passed is None else passed.unionByName(step)
        if step.where("left > 0").isEmpty():
            break
        at = (step.where("left > 0").join(holders.withColumnRenamed("arn", "role"), "role")
              .groupBy("example", F.col("left").alias("hops"), "door").agg(F.sum("ways").alias("ways")))

    counted = passed.join(starts.select("example", "n_users"), "example").groupBy("role").agg(
        F.sum(F.col("n_users") * F.col("ways") * F.col("onward")).alias("paths"), F.sum("n_users").alias("users"))
    cut = (_unavoidable(everyone, holders, behind).withColumnRenamed("arn", "example").join(starts, "example")
           .select(F.explode("needed").alias("role"), "n_users").groupBy("role").agg(F.sum("n_users").alias("users_cut")))
    owners = everyone.where("NOT is_user").select(F.col("arn").alias("role"), "account_id")
    return counted.join(owners, "role").join(cut, "role", "left").select(
        F.col("role").alias("role_arn"), "account_id", "paths", "users",
        F.coalesce("users_cut", F.lit(0)).cast("long").alias("users_cut"))
