"""Isolation forest: sampling, scoring laws and anomaly labels."""

import numpy as np
from pyspark.sql import functions as F

from cirrusguard.functions.columns import unit_hash
from cirrusguard.operators import isolation_forest as iforest
from cirrusguard.plans import threats
from cirrusguard.plans.audit import audit_events

FEATURES = ["a", "b"]


def points(spark, n_normal=300, outliers=((40.0, 40.0), (-35.0, 50.0)), account="acct"):
    rng = np.random.default_rng(3)
    rows = [(f"{account}-{i:04d}", account, float(x), float(y))
            for i, (x, y) in enumerate(rng.normal(0, 1, size=(n_normal, 2)))]
    rows += [(f"{account}-out{i}", account, x, y) for i, (x, y) in enumerate(outliers)]
    return spark.createDataFrame(rows, "event_id string, account_id string, a double, b double")


def scores(rows, trees=50, sample=64):
    vectors, _ = iforest.isolation_scores(rows, FEATURES, ["account_id"], trees=trees, sample=sample, seed=42)
    return rows.join(vectors.drop("_weight"), ["account_id", *FEATURES])


def test_planted_outliers_rank_first(spark):
    out = scores(points(spark)).orderBy("raw_score").limit(2).collect()
    assert sorted(r["event_id"] for r in out) == ["acct-out0", "acct-out1"]


def test_scores_in_range_and_repeatable_on_any_partitioning(spark):
    rows = points(spark)
    a = {r["event_id"]: r["raw_score"] for r in scores(rows).collect()}
    b = {r["event_id"]: r["raw_score"] for r in scores(rows.repartition(7, F.rand(1))).collect()}
    assert a == b
    assert all(-1.0 <= v < 0.0 for v in a.values())


def test_equal_features_score_equally(spark):
    rows = points(spark).unionByName(points(spark).withColumn("event_id", F.concat("event_id", F.lit("-copy"))))
    out = scores(rows).collect()
    by_vector = {}
    for r in out:
        by_vector.setdefault((r["a"], r["b"]), set()).add(r["raw_score"])
    assert all(len(v) == 1 for v in by_vector.values())


def test_pool_is_exactly_the_smallest_hashes(spark):
    rows = points(spark, n_normal=500).unionByName(points(spark, n_normal=30, account="small"))
    pool = iforest.sample_pool(rows, ["account_id"], "event_id", 120, seed=9)
    got = {(r["account_id"], r["event_id"]) for r in pool.collect()}
    hashed = rows.withColumn("_u", unit_hash(9, F.col("event_id"))).collect()
    want = set()
    for acct in ("acct", "small"):
        mine = sorted((r["_u"], r["event_id"]) for r in hashed if r["account_id"] == acct)
        want |= {(acct, e) for _, e in mine[:120]}
    assert got == want


def test_single_event_account(spark):
    rows = spark.createDataFrame([("only", "lonely", 1.0, 2.0)], "event_id string, account_id string, a double, b double")
    assert scores(rows).first()["raw_score"] == -0.5


def test_labels_follow_the_interpolated_percentile(spark, data_root):
    labelled = threats.score_events(audit_events(spark, f"{data_root}/sf0.01")).toPandas()
    for acct, sub in labelled.groupby("account_id"):
        threshold = np.percentile(sub["raw_score"], 5)
        assert np.allclose(sub["anomaly_score"], sub["raw_score"] - threshold)
        flagged = int((sub["anomaly"] == -1).sum())
        assert flagged == int((sub["anomaly_score"] < 0).sum())
        assert flagged <= 0.05 * (len(sub) - 1) + 1


def test_approximate_threshold_stays_within_rank_error(spark, data_root):
    events = audit_events(spark, f"{data_root}/sf0.01")
    exact = threats.score_events(events).toPandas().set_index("event_id")
    approx = threats.score_events(events, approximate=True).toPandas().set_index("event_id")
    for acct, sub in exact.groupby("account_id"):
        other = approx.loc[sub.index]
        n = len(sub)
        assert abs(int((sub["anomaly"] == -1).sum()) - int((other["anomaly"] == -1).sum())) <= 0.01 * n + 1
