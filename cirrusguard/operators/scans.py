"""Slow port scans, from hourly summaries of rejected connections.

A summary row holds an hour's rejects of one source with sketches of the ports and hosts tried.  Counts add up and sketches
merge, so any period of whole hours is answered from the summaries, without the flow log."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrusguard import rules
from cirrusguard.functions.columns import utc_date
from cirrusguard.operators import flows as flow_ops
from cirrusguard.operators.behaviour import PRIVATE

HOUR = 3600
SKETCH_BITS = 12        # standard error 1.6%; small sets are counted exactly


def hourly_rejects(lines: DataFrame) -> DataFrame:
    """(day, hour, src_ip, rejects, first_seen_at, last_seen_at, ports, hosts) for each public source; ``hour`` counts from 1970."""
    flows = flow_ops.parse_flows(flow_ops.distinct_lines(lines)).where(
        (F.col("action") == flow_ops.REJECT) & ~F.col("src_ip").rlike(PRIVATE))
    return (flows.groupBy(utc_date(F.col("event_ts")).alias("day"),
                          F.floor(F.unix_seconds("event_ts") / HOUR).cast("bigint").alias("hour"), "src_ip")
            .agg(F.count(F.lit(1)).alias("rejects"), F.min("event_ts").alias("first_seen_at"),
                 F.max("event_ts").alias("last_seen_at"), F.hll_sketch_agg("dst_port", SKETCH_BITS).alias("ports"),
                 F.hll_sketch_agg("dst_ip", SKETCH_BITS).alias("hosts")))


def _utc_day(moment: datetime.datetime) -> datetime.date:
    return datetime.datetime.fromtimestamp(moment.timestamp(), datetime.timezone.utc).date()


def slow_scans(hours: DataFrame, start: datetime.datetime | None = None, end: datetime.datetime | None = None,
               min_rejects: int = rules.SCANNER_MIN_REJECTS) -> DataFrame:
    """Sources with at least ``min_rejects`` rejects from ``start`` up to ``end``, but fewer in every single hour.

    Both limits are whole UTC hours; without them the whole time counts."""
    if start is not None:       # the day also tells which folders to read
        hours = hours.where((F.col("hour") >= int(start.timestamp()) // HOUR) & (F.col("day") >= F.lit(_utc_day(start))))
    if end is not None:
        hours = hours.where((F.col("hour") < int(end.timestamp()) // HOUR) & (F.col("day") <= F.lit(_utc_day(end))))
    return (hours.groupBy("src_ip")
            .agg(F.sum("rejects").alias("rejected_attempts"), F.count(F.lit(1)).alias("active_hours"),
                 F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
                 F.hll_sketch_estimate(F.hll_union_agg("ports")).alias("ports"),
                 F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("hosts"), F.max("rejects").alias("_busiest"))
            .where((F.col("rejected_attempts") >= min_rejects) & (F.col("_busiest") < min_rejects)).drop("_busiest"))
