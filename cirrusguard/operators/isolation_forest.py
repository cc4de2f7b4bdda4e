"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied per group of rows, e.g. per account.

MLlib has no isolation forest, so the trees are grown and walked with NumPy inside grouped pandas functions,
while Spark does the sampling, grouping and joining.

Design for large, skewed inputs
-------------------------------
* **Sampling without a full sort.**  Each group needs a pool of ``min(n, trees * sample)`` rows, the rows with
  the smallest seeded hash.  Groups larger than the pool get a hash threshold that keeps a little over that many
  candidates (ten standard deviations of slack); only their small threshold table is joined to the rows, a
  window ranks the candidates, and a group that still comes up short (practically never) takes all of its
  rows, so the pool is always exact.  Every tree then draws ``sample`` rows from the pool
  with a generator seeded by (seed, tree, group), independent of how the input is partitioned.
* **Fitting** touches at most ``trees * sample`` rows per group, however large the group.
* **Scoring distinct feature vectors.**  Rows with equal features score equally, so only the distinct
  vectors of a group (with their multiplicity) meet the forest in a co-grouped pandas function; the scores are
  joined back to the rows.  A group with many distinct vectors is cut into parts, each with a copy of the
  forest, so one hot account does not make one huge task.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrusguard import rules
from cirrusguard.functions.columns import unit_hash
from cirrusguard.session import materialize

EULER_GAMMA = 0.5772156649
VECTORS_PER_TASK = 20_000

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("cut", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("psi", T.IntegerType()),
])


def average_path_length(m):
    """c(m): average path length of an unsuccessful search in a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def _group_seed(key_values) -> int:
    return zlib.crc32("\x1f".join("" if v is None else str(v) for v in key_values).encode("utf-8"))


def grow_forest(x: np.ndarray, psi: int, trees: int, rng: np.random.Generator) -> pd.DataFrame:
    """Grow ``trees`` isolation trees on ``psi`` rows of ``x`` each, all trees one level at a time.

    A node splits on a random feature that varies among its rows, at a uniform cut between that feature's
    minimum and maximum, until one row remains or the depth limit ceil(log2 psi) is reached.  Node ids are
    breadth-first per tree; ``feature == -1`` marks a leaf."""
    n = len(x)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    samples = [np.sort(rng.choice(n, size=psi, replace=False)) if n > psi else np.arange(n) for _ in range(trees)]
    rows = np.concatenate(samples)
    seg = np.repeat(np.arange(trees), [len(smp) for smp in samples])
    act_tree = np.arange(trees)
    act_local = np.zeros(trees, dtype=np.int64)
    next_free = np.ones(trees, dtype=np.int64)
    levels = []
    for depth in range(max_depth + 1):
        n_act = len(act_tree)
        if n_act == 0:
            break
        order = np.argsort(seg, kind="stable")
        rows, seg = rows[order], seg[order]
        sizes = np.bincount(seg, minlength=n_act)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        xs = x[rows]
        lo = np.minimum.reduceat(xs, starts, axis=0)
        hi = np.maximum.reduceat(xs, starts, axis=0)
        varying = hi > lo
        n_var = varying.sum(axis=1)
        splits = (sizes > 1) & (n_var > 0) & (depth < max_depth)
        pick = np.minimum((rng.random(n_act) * np.maximum(n_var, 1)).astype(np.int64), np.maximum(n_var - 1, 0))
        feature = np.argmax(np.cumsum(varying, axis=1) > pick[:, None], axis=1)
        idx = np.arange(n_act)
        lo_f, hi_f = lo[idx, feature], hi[idx, feature]
        cut = lo_f + rng.random(n_act) * (hi_f - lo_f)
        cut = np.where(cut <= lo_f, (lo_f + hi_f) / 2.0, cut)
        split_ids = np.flatnonzero(splits)
        split_tree = act_tree[split_ids]
        # Children ids: two consecutive free ids per splitting node, in order within each tree.
        rank_in_tree = np.zeros(len(split_ids), dtype=np.int64)
        if len(split_ids):
            first = np.concatenate([[True], split_tree[1:] != split_tree[:-1]])
            group_start = np.maximum.accumulate(np.where(first, np.arange(len(split_ids)), 0))
            rank_in_tree = np.arange(len(split_ids)) - group_start
        left = np.full(n_act, -1, dtype=np.int64)
        left[split_ids] = next_free[split_tree] + 2 * rank_in_tree
        right = np.where(left >= 0, left + 1, -1)
        np.add.at(next_free, split_tree, 2)
        levels.append(pd.DataFrame({
            "tree": act_tree, "node": act_local, "depth": depth,
            "feature": np.where(splits, feature, -1), "cut": np.where(splits, cut, 0.0),
            "left": left, "right": right, "size": sizes}))
        # Route the rows of splitting nodes to their children; rows of leaves are done.
        child_of = np.full(n_act, -1, dtype=np.int64)
        child_of[split_ids] = 2 * np.arange(len(split_ids))
        keep = splits[seg]
        rows, seg = rows[keep], seg[keep]
        goes_right = (x[rows, feature[seg]] >= cut[seg]).astype(np.int64)
        seg = child_of[seg] + goes_right
        act_tree = np.repeat(split_tree, 2)
        act_local = np.stack([left[split_ids], right[split_ids]], axis=1).reshape(-1)
    return pd.concat(levels, ignore_index=True)


def sample_pool(rows: DataFrame, group_cols: list[str], id_col: str, pool_size: int, seed: int) -> DataFrame:
    """Exactly the ``min(n, pool_size)`` rows with the smallest seeded hash of ``id_col`` in every group, with
    ``_u`` (the hash in [0, 1)) attached.

    Only groups larger than the pool plus ten standard deviations of slack need a hash threshold; they are
    usually few, so their small threshold table is joined to the rows (broadcast by adaptive execution) while
    every row of a smaller group passes untouched.  A large group whose candidates still fall short of the pool
    (practically never) takes all of its rows, so the result is always exact."""
    limit = pool_size + 10.0 * math.sqrt(pool_size) + 64.0
    counts = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    large = counts.filter(F.col("_n") > F.lit(limit)).select(
        *group_cols, (F.lit(limit) / F.col("_n")).alias("_tau"))
    keyed = (rows.withColumn("_u", unit_hash(seed, F.col(id_col)))
             .join(large, group_cols, "left")
             .withColumn("_tau", F.coalesce(F.col("_tau"), F.lit(1.0))))
    candidates = keyed.filter(F.col("_u") < F.col("_tau"))
    short = (candidates.join(large.select(*group_cols), group_cols, "left_semi")
             .groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_c"))
             .filter(F.col("_c") < F.lit(pool_size)).select(*group_cols))
    rest = keyed.filter(F.col("_u") >= F.col("_tau")).join(short, group_cols, "left_semi")
    ranked = candidates.unionByName(rest).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy("_u", id_col)))
    return ranked.filter(F.col("_rank") <= F.lit(pool_size)).drop("_rank", "_tau")


def fit_forest(rows: DataFrame, feature_cols: list[str], group_cols: list[str], id_col: str = "event_id",
               trees: int = rules.FOREST_TREES, sample: int = rules.FOREST_SAMPLE,
               seed: int = rules.FOREST_SEED) -> DataFrame:
    """Fit one forest per group.  Returns the node table: group columns plus ``NODE_SCHEMA``."""
    pool = sample_pool(rows.select(*group_cols, id_col, *feature_cols), group_cols, id_col, trees * sample, seed)
    key_fields = [rows.schema[c] for c in group_cols]
    out_schema = T.StructType(key_fields + list(NODE_SCHEMA.fields))
    n_features = len(feature_cols)

    def grow(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_u", id_col], kind="mergesort")
        x = pdf[feature_cols].to_numpy(dtype=float).reshape(-1, n_features)
        # A group smaller than the pool contributes all its rows, so the pool size tells min(sample, n).
        psi = min(sample, len(pdf))
        rng = np.random.default_rng([seed, _group_seed(key)])
        nodes = grow_forest(x, psi, trees, rng).assign(psi=psi)
        for i, c in enumerate(group_cols):
            nodes.insert(i, c, key[i])
        return nodes

    return pool.groupBy(*group_cols).applyInPandas(grow, schema=out_schema)


def score_vectors(vectors: DataFrame, forest: DataFrame, feature_cols: list[str], group_cols: list[str],
                  score_col: str = "raw_score") -> DataFrame:
    """Attach ``raw_score = -2^(-mean path length / c(psi))`` to every row of ``vectors`` (lower is
    stranger).  ``vectors`` should hold distinct feature vectors per group."""
    out_schema = T.StructType(list(vectors.schema.fields) + [T.StructField(score_col, T.DoubleType())])
    n_features = len(feature_cols)

    def walk(key: tuple, pts: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if pts.empty:
            return pts.assign(**{score_col: pd.Series(dtype=float)})
        x = pts[feature_cols].to_numpy(dtype=float).reshape(-1, n_features)
        m = len(x)
        psi = int(nodes["psi"].iloc[0])
        nodes = nodes.sort_values(["tree", "node"])
        tree = nodes["tree"].to_numpy()
        trees = np.unique(tree)
        # Global index of a tree's node: its tree's offset plus its breadth-first id.
        offset = np.searchsorted(tree, trees)
        feature = nodes["feature"].to_numpy()
        cut = nodes["cut"].to_numpy()
        left = nodes["left"].to_numpy()
        right = nodes["right"].to_numpy()
        depth = nodes["depth"].to_numpy(dtype=float)
        leaf_size = nodes["size"].to_numpy()
        at = np.broadcast_to(offset, (m, len(trees))).copy()
        base = at.copy()
        rows = np.arange(m)[:, None]
        for _ in range(int(depth.max()) + 1):
            f = feature[at]
            inner = f >= 0
            if not inner.any():
                break
            value = x[rows, np.where(inner, f, 0)]
            step = base + np.where(value < cut[at], left[at], right[at])
            at = np.where(inner, step, at)
        path = depth[at] + average_path_length(leaf_size[at])
        norm = float(average_path_length(np.array([psi]))[0])
        mean_h = path.mean(axis=1)
        exponent = mean_h / norm if norm > 0 else np.ones(m)
        return pts.assign(**{score_col: -np.power(2.0, -exponent)})

    # Large groups are cut into parts of about VECTORS_PER_TASK vectors, each with its own copy of the forest.
    parts = vectors.groupBy(*group_cols).agg(
        F.ceil(F.count(F.lit(1)) / VECTORS_PER_TASK).cast("int").alias("_parts"))
    spread = (vectors.join(parts, group_cols)
              .withColumn("_part", F.pmod(F.xxhash64(*feature_cols), F.col("_parts")).cast("int")).drop("_parts"))
    copies = (forest.join(parts, group_cols)
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts"))
    return (spread.groupBy(*group_cols, "_part").cogroup(copies.groupBy(*group_cols, "_part"))
            .applyInPandas(lambda key, pts, nodes: walk(key, pts.drop(columns="_part"), nodes), schema=out_schema))


def distinct_vectors(rows: DataFrame, feature_cols: list[str], group_cols: list[str]) -> DataFrame:
    """Distinct feature vectors per group with their multiplicity ``_weight`` (map-side pre-aggregated)."""
    return rows.groupBy(*group_cols, *feature_cols).agg(F.count(F.lit(1)).alias("_weight"))


def isolation_scores(rows: DataFrame, feature_cols: list[str], group_cols: list[str], id_col: str = "event_id",
                     trees: int = rules.FOREST_TREES, sample: int = rules.FOREST_SAMPLE,
                     seed: int = rules.FOREST_SEED) -> tuple[DataFrame, DataFrame]:
    """Fit per group and score the same rows.  Returns (scored distinct vectors with ``_weight`` and
    ``raw_score``, the fitted node table)."""
    forest = fit_forest(rows, feature_cols, group_cols, id_col, trees, sample, seed)
    # Written once, as both the sizes of the parts and the scoring read them.
    vectors = materialize(distinct_vectors(rows, feature_cols, group_cols), "distinct_vectors")
    return materialize(score_vectors(vectors, forest, feature_cols, group_cols), "forest_scores"), forest


def label_vectors(scored_vectors: DataFrame, group_cols: list[str],
                  contamination: float = rules.CONTAMINATION) -> DataFrame:
    """Exact per-group threshold: the ``contamination`` percentile of the row scores (linear interpolation,
    each vector weighted by its multiplicity).  Adds ``anomaly_score`` and ``anomaly`` (-1 below it, else 1)."""
    thresholds = scored_vectors.groupBy(*group_cols).agg(
        F.percentile(F.col("raw_score"), F.lit(contamination), F.col("_weight")).alias("_threshold"))
    return add_labels(scored_vectors.join(thresholds, group_cols))


def approx_thresholds(scored_rows: DataFrame, group_cols: list[str], contamination: float = rules.CONTAMINATION,
                      accuracy: int = 10_000) -> DataFrame:
    """Per-group approximate percentile of the row scores (rank error at most n / accuracy), computed with a
    mergeable sketch, for groups too large for an exact percentile."""
    return scored_rows.groupBy(*group_cols).agg(
        F.percentile_approx(F.col("raw_score"), F.lit(contamination), F.lit(accuracy)).alias("_threshold"))


def add_labels(with_threshold: DataFrame) -> DataFrame:
    return (with_threshold
            .withColumn("anomaly_score", F.col("raw_score") - F.col("_threshold"))
            .withColumn("anomaly", F.when(F.col("anomaly_score") < 0, F.lit(-1)).otherwise(F.lit(1)))
            .drop("_threshold"))
