"""Behaviour that is new or out of proportion: a user's first uses after some time, and interfaces that suddenly send a lot.

Both compare small daily or per-value sums, built with partial aggregation, so a very active user or interface collapses
before it is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrusguard.functions.columns import utc_date
from cirrusguard.operators import flows as flow_ops
from cirrusguard.session import materialize

USER = ["account_id", "user_name"]
INTERFACE = ["account_token", "interface"]
# IPv4 addresses that are private to a network: 10.0.0.0/8, 172.16.0.0/12 and 192.168.0.0/16.
PRIVATE = r"^(10\.[0-9]+|172\.(1[6-9]|2[0-9]|3[01])|192\.168)\.[0-9]+\.[0-9]+$"


def new_user_behaviour(events: DataFrame, days: int = 7) -> DataFrame:
    """Services, addresses and regions that a user has for the first time at least ``days`` after the user's first event:
    when, how often, and whether the account had not seen them before.  ``events`` need a ``region`` column."""
    values = F.array(F.struct(F.lit("any").alias("kind"), F.lit("").alias("value")), *(
        F.struct(F.lit(kind).alias("kind"), F.col(name).alias("value"))
        for kind, name in (("service", "event_source"), ("address", "source_ip"), ("region", "region"))))
    uses = materialize(events.select(*USER, "event_time", F.explode(values).alias("_v")).where("_v.value IS NOT NULL")
                       .groupBy(*USER, "_v.kind", "_v.value")
                       .agg(F.min("event_time").alias("first_seen_at"), F.count(F.lit(1)).alias("uses")), "values_used")
    starts = uses.where("kind = 'any' AND user_name IS NOT NULL").select(*USER, F.col("first_seen_at").alias("_start"))
    in_account = uses.groupBy("account_id", "kind", "value").agg(F.min("first_seen_at").alias("_account_first"))
    late = F.col("first_seen_at") >= F.col("_start") + F.expr(f"INTERVAL {days} DAYS")
    return (uses.where("kind <> 'any'").join(starts, USER).where(late)
            .join(in_account, ["account_id", "kind", "value"])
            .select(*USER, "kind", "value", "first_seen_at", "uses",
                    (F.col("_account_first") == F.col("first_seen_at")).alias("new_to_account")))


def outbound_surges(lines: DataFrame, factor: int = 5, days: int = 7) -> DataFrame:
    """Days on which an interface sent more than ``factor`` times its usual bytes out of the private network.

    Usual is the median of the ``days`` before (an odd number), of which silent ones count 0."""
    flows = flow_ops.parse_flows(flow_ops.distinct_lines(lines)).where(
        (F.col("action") == "ACCEPT") & F.col("src_ip").rlike(PRIVATE) & ~F.col("dst_ip").rlike(PRIVATE))
    sent = materialize(flows.groupBy("account_token", F.col("interface_id").alias("interface"),
                                     utc_date(F.col("event_ts")).alias("day"), "dst_ip")
                       .agg(F.sum(flow_ops.flow_bytes()).alias("bytes")), "bytes_sent")
    most = F.min(F.struct((-F.col("bytes")).alias("minus"), "dst_ip"))
    daily = sent.groupBy(*INTERFACE, "day").agg(F.sum("bytes").alias("bytes_out"), most.alias("_top"))
    number = F.unix_date("day")
    before = Window.partitionBy(*INTERFACE).orderBy(number).rangeBetween(-days, -1)
    ranked = F.sort_array(F.collect_list("bytes_out").over(before), asc=False)
    usual = F.coalesce(F.get(ranked, F.lit(days // 2)), F.lit(0))
    begin = lines.agg(F.min(utc_date(F.col("event_ts")))).first()[0]
    return (daily.withColumn("usual", usual)
            .where((F.col("bytes_out") > factor * F.col("usual")) & (F.date_diff("day", F.lit(begin)) >= days))
            .select(*INTERFACE, "day", "bytes_out", "usual", F.col("_top.dst_ip").alias("top_destination"),
                    (-F.col("_top.minus")).alias("top_bytes")))
