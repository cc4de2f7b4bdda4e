"""Threat scoring of flat audit events: brute-force flags, isolation-forest anomalies per account, insider
labels and per-account breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrusguard import rules, schemas
from cirrusguard.operators import audit as audit_ops
from cirrusguard.operators import isolation_forest as iforest
from cirrusguard.session import materialize

FEATURES = schemas.AUDIT_FEATURES
GROUP = ["account_id"]
INSIDER = "Insider Threat Indicator"
UNCLASSIFIED = "Anomaly (Unclassified Source)"


def score_events(events: DataFrame, seed: int = rules.FOREST_SEED, contamination: float = rules.CONTAMINATION,
                 approximate: bool = False) -> DataFrame:
    """Features, isolation-forest ``raw_score`` (fitted per account) and anomaly labels for flat events.

    The exact threshold is computed on the distinct feature vectors weighted by multiplicity; the
    approximate one with a percentile sketch over the rows.
    """
    events = materialize(events, "audit_events")
    featured = materialize(audit_ops.audit_features(events), "audit_features")
    vectors, _ = iforest.isolation_scores(featured, FEATURES, GROUP, seed=seed)
    if not approximate:
        labelled = iforest.label_vectors(vectors, GROUP, contamination).drop("_weight")
        return featured.join(labelled, GROUP + FEATURES)
    scored = featured.join(vectors.drop("_weight"), GROUP + FEATURES)
    thresholds = iforest.approx_thresholds(scored, GROUP, contamination)
    return iforest.add_labels(scored.join(thresholds, GROUP))


def label_insiders(anomalies: DataFrame, users: DataFrame) -> DataFrame:
    """``threat_type`` for anomalous events: an insider indicator when the user is a known identity of the
    same account (exact, case-sensitive), else unclassified (a NULL user included)."""
    known = users.select("account_id", "user_name").distinct().withColumn("_known", F.lit(True))
    return (anomalies.join(known, ["account_id", "user_name"], "left")
            .withColumn("threat_type", F.when(F.col("_known"), F.lit(INSIDER)).otherwise(F.lit(UNCLASSIFIED)))
            .drop("_known"))


def top_anomaly_rows(labelled: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy(*GROUP).orderBy("anomaly_score", "event_id")
    return (labelled.filter(F.col("anomaly") == -1)
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k))


def breakdown(flagged_labelled: DataFrame) -> DataFrame:
    """Per account: Total, Unusual (ML), Brute Force, Both and Normal event counts (every category)."""
    ml = F.col("anomaly") == -1
    bf = F.col("brute_force_detected")
    counts = flagged_labelled.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("Total"),
        F.count_if(ml).alias("Unusual (ML)"),
        F.count_if(bf).alias("Brute Force"),
        F.count_if(ml & bf).alias("Both"),
        F.count_if(~ml & ~bf).alias("Normal"))
    return counts.unpivot(GROUP, ["Total", "Unusual (ML)", "Brute Force", "Both", "Normal"], "category", "n")
