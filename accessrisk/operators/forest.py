"""Isolation forest: score events with a saved forest, and grow new forests on Spark.

A forest is two tables: one row per tree node (``forest_node`` layout) and
one row of parameters per model (``forest_model`` layout). Scoring collects
only the model -- bounded by trees x nodes, never by the data -- into flat
NumPy arrays, broadcasts them, and walks all trees for a whole Arrow batch at
once, one tree level per step. Equal feature vectors are scored once per
batch, and tree path lengths are summed in a fixed order, so equal vectors
always get bit-identical scores.

Growing runs one tree per task with ``applyInPandas`` on a sample of at most
n_trees x 256 events drawn by hashing event ids, so the data touched by the
fit is bounded whatever the table size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessrisk import config

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_id", T.IntegerType()),
    T.StructField("right_id", T.IntegerType()),
    T.StructField("leaf_size", T.IntegerType()),
])


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): expected path length of an unsuccessful search in a BST of m items."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + config.EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def make_normality_kernel():
    """A self-contained scorer (it only needs NumPy), safe to ship to executors.

    ``kernel(model, x)`` returns s = 2^(-mean path / c(sample_size)), the mean
    path taken to 1e-9 so it does not depend on summation order, for each
    row of raw features ``x``, where ``model`` is the dict of flat arrays
    built by ``FlatForest.arrays``. Leaves loop to themselves with an infinite
    threshold, so every row simply takes ``max_depth`` steps with no masks:
    one gather each for the split feature, the row's value, the threshold
    and the child, over a (rows x trees) array of node numbers.
    """
    import numpy as np

    def kernel(model: dict, x):
        x = np.asarray(x, dtype=np.float64)
        if len(x) == 0:
            return np.zeros(0)
        z = (x - model["scale_mean"]) / model["scale_std"]
        n, k = z.shape
        roots = model["roots"]
        feat, thr, child = model["feat"], model["thr"], model["child"]
        total = np.zeros(n)
        for start in range(0, n, 4096):
            zc = np.ascontiguousarray(z[start:start + 4096])
            rows = len(zc)
            flat = zc.ravel()
            base = (np.arange(rows, dtype=np.int32) * k)[:, None]
            node = np.broadcast_to(roots, (rows, len(roots))).copy()
            for _ in range(model["max_depth"]):
                f = feat[node]
                f += base
                go = flat[f] > thr[node]
                node <<= 1
                node += go
                node = child[node]
            # trees summed in a fixed order: equal rows get bit-identical sums
            total[start:start + rows] = model["leaf_path"][node].sum(axis=1)
        # mean path on a 1e-9 grid (half to even): vectors whose path lengths are equal
        # up to summation order get bit-identical scores
        mean_path = np.rint(total / len(roots) * 1e9) / 1e9
        c = model["c_sample"]
        return np.power(2.0, -mean_path / c) if c > 0 else np.ones(n)

    return kernel


@dataclass(frozen=True)
class FlatForest:
    """All trees of one model as flat arrays indexed by a global node number."""

    roots: np.ndarray        # (n_trees,) global index of each root
    feature: np.ndarray      # -1 at a leaf
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_path: np.ndarray    # depth + c(leaf_size) at leaves
    max_depth: int
    scale_mean: np.ndarray
    scale_std: np.ndarray
    sample_size: int
    offset: float

    def arrays(self) -> dict:
        """Plain arrays and numbers, in the kernel's layout: what is broadcast to executors."""
        leaf = self.feature < 0
        gid = np.arange(len(self.feature))
        child = np.empty(2 * len(self.feature), dtype=np.int32)
        child[0::2] = np.where(leaf, gid, self.left)
        child[1::2] = np.where(leaf, gid, self.right)
        return {
            "roots": self.roots.astype(np.int32),
            "feat": np.where(leaf, 0, self.feature).astype(np.int32),
            "thr": np.where(leaf, np.inf, self.threshold),
            "child": child, "leaf_path": self.leaf_path, "max_depth": self.max_depth,
            "scale_mean": self.scale_mean, "scale_std": self.scale_std,
            "c_sample": float(average_path_length(np.array([float(self.sample_size)]))[0]),
        }

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Normality s for each row of raw features (driver-side convenience)."""
        return make_normality_kernel()(self.arrays(), np.asarray(x, dtype=np.float64))


def flatten_forest(nodes: pd.DataFrame, params: dict) -> FlatForest:
    """Build flat arrays from node rows of one model and its parameter row.

    A node whose split is incomplete (feature, threshold or a child id
    missing, or a child id pointing at no node) is scored as a leaf, and a
    leaf of unknown size adds no expected-path term, so a damaged model still
    gives a finite score for every row.
    """
    nodes = nodes.drop_duplicates(["tree_id", "node_id"]).sort_values(["tree_id", "node_id"])
    trees = np.sort(nodes["tree_id"].unique())
    sizes = nodes.groupby("tree_id")["node_id"].max().reindex(trees).to_numpy() + 1
    base = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    base_of = dict(zip(trees.tolist(), base.tolist()))
    total = int(sizes.sum())
    feature = np.full(total, -1, dtype=np.int64)
    threshold = np.zeros(total)
    left = np.zeros(total, dtype=np.int64)
    right = np.zeros(total, dtype=np.int64)
    leaf_path = np.zeros(total)
    offs = nodes["tree_id"].map(base_of).to_numpy().astype(np.int64)
    gid = offs + nodes["node_id"].to_numpy().astype(np.int64)
    size_of_tree = dict(zip(trees.tolist(), sizes.tolist()))
    tree_size = nodes["tree_id"].map(size_of_tree).to_numpy()
    exists = np.zeros(total, dtype=bool)
    exists[gid] = True

    def num(col: str) -> np.ndarray:
        return pd.to_numeric(nodes[col], errors="coerce").to_numpy(dtype=np.float64)

    feat, thr, lft, rgt = num("feature"), num("threshold"), num("left_id"), num("right_id")
    inner = ~(np.isnan(feat) | np.isnan(thr) | np.isnan(lft) | np.isnan(rgt))
    inner &= (lft >= 0) & (rgt >= 0) & (np.nan_to_num(lft) < tree_size) & (np.nan_to_num(rgt) < tree_size)
    lg = offs + np.nan_to_num(lft).astype(np.int64)
    rg = offs + np.nan_to_num(rgt).astype(np.int64)
    inner &= exists[np.where(inner, lg, 0)] & exists[np.where(inner, rg, 0)]
    feature[gid[inner]] = feat[inner].astype(np.int64)
    threshold[gid[inner]] = thr[inner]
    left[gid[inner]] = lg[inner]
    right[gid[inner]] = rg[inner]
    leaf = ~inner
    leaf_sizes = np.nan_to_num(num("leaf_size")[leaf], nan=1.0)
    leaf_path[gid[leaf]] = num("depth")[leaf] + average_path_length(leaf_sizes)
    std = np.asarray(params["scale_std"], dtype=np.float64)
    return FlatForest(
        roots=base.astype(np.int64), feature=feature, threshold=threshold, left=left,
        right=right, leaf_path=leaf_path, max_depth=int(nodes["depth"].max()),
        scale_mean=np.asarray(params["scale_mean"], dtype=np.float64),
        scale_std=np.where(std == 0, 1.0, std),
        sample_size=int(params["sample_size"]), offset=float(params["offset"]),
    )


def load_forest(forest_node: DataFrame, forest_model: DataFrame, model_id: str) -> FlatForest:
    """Load one saved model from its node and parameter tables (bounded by the model size)."""
    prow = forest_model.where(F.col("model_id") == model_id).limit(1).collect()
    if not prow:
        raise ValueError(f"model {model_id!r} not found")
    params = prow[0].asDict()
    expected = list(config.FEATURE_COLUMNS)
    if list(params["feature_names"]) != expected:
        raise ValueError(f"model {model_id!r} expects features {params['feature_names']}")
    nodes = (forest_node.where(F.col("model_id") == model_id)
             .select([f.name for f in NODE_SCHEMA.fields]).dropDuplicates(["tree_id", "node_id"])
             .toPandas())
    return flatten_forest(nodes, params)


def score_vectors(vectors: DataFrame, forest: FlatForest, columns: list[str] | None = None
                  ) -> DataFrame:
    """Append ``raw_score`` (higher is more normal) and ``anomaly_score`` = -raw_score.

    ``columns`` are the 15 model inputs in model order (default: the feature
    names); NULL counts as 0. Scoring runs in Arrow batches on executors.
    """
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(forest.arrays())
    kernel = make_normality_kernel()

    @F.pandas_udf(T.DoubleType())
    def normality(*cols):
        import numpy as np
        import pandas as pd
        x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        # many events of an account look the same to the model: each distinct row walks the trees once
        whole_rows = np.ascontiguousarray(x).view(np.dtype((np.void, x.shape[1] * 8))).ravel()
        _, first, back = np.unique(whole_rows, return_index=True, return_inverse=True)
        return pd.Series(kernel(shared.value, x[first])[back])

    names = columns or list(config.FEATURE_COLUMNS)
    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names]
    raw = -normality(*inputs) - F.lit(forest.offset)
    return vectors.withColumn("raw_score", raw).withColumn("anomaly_score", -F.col("raw_score"))


def score_events(features: DataFrame, forest: FlatForest) -> DataFrame:
    """Score every row of a feature table."""
    return score_vectors(features, forest)


def score_counts(scored: DataFrame, score_col: str = "anomaly_score") -> DataFrame:
    """Each distinct score with the number ``n`` of its events."""
    return scored.groupBy(score_col).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Fitting

def scaler_stats(features: DataFrame) -> DataFrame:
    """Per feature position: mean and population std (1 when 0), in one aggregation."""
    aggs = []
    for i, c in enumerate(config.FEATURE_COLUMNS):
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = features.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                     F.col(f"m{i}").alias("mean"),
                     F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"))
            for i, c in enumerate(config.FEATURE_COLUMNS)]
    return row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _unit_hash(*cols) -> F.Column:
    """A deterministic pseudo-random number in [0, 1) from the given columns."""
    bits = F.pmod(F.xxhash64(*cols), F.lit(1 << 53))
    return bits.cast("double") / F.lit(float(1 << 53))


def training_sample(vectors: DataFrame, n_events: int, n_trees: int, max_samples: int,
                    seed: int) -> DataFrame:
    """(tree_id, event_id, z...) rows: each tree gets psi = min(max_samples, n) distinct events.

    Every tree takes each event with the same small chance, on its own, and keeps psi of them in
    random order. The chance lets about 4 x psi events a tree through (at least 1,024, so that
    fewer than psi are out of the question). One hash an event tells the first tree that takes
    it, if any does; only the few events taken draw for the trees after that.
    """
    psi = min(max_samples, n_events)
    zcols = [f"z{i}" for i in range(len(config.FEATURE_COLUMNS))]
    keep = max(4.0 * psi, 1024.0) / max(n_events, 1)

    def draw(purpose: str, *tree: F.Column) -> F.Column:
        return _unit_hash(F.lit(seed), F.lit(purpose), *tree, F.col("event_id"))

    # trees passed over before the first that takes the event are geometrically distributed
    passed = F.floor(F.log(1 - draw("first")) / F.lit(math.log1p(-keep) if keep < 1 else -math.inf))
    taken = vectors.withColumn("_first", passed).where(F.col("_first") < n_trees)
    later = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                     lambda tree: (tree == F.col("_first")) | ((tree > F.col("_first")) & (draw("later", tree) < F.lit(keep))))
    drawn = taken.withColumn("tree_id", F.explode(later)).withColumn("_u", draw("order", F.col("tree_id")))
    w = Window.partitionBy("tree_id").orderBy("_u", "event_id")
    return (drawn.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= psi)
            .select("tree_id", "event_id", *zcols))


def make_tree_grower(seed: int, psi: int):
    """A self-contained function growing one isolation tree from a pandas group."""
    import math

    import numpy as np
    import pandas as pd

    height = max(int(math.ceil(math.log2(psi))), 0) if psi > 1 else 0
    columns = ["tree_id", "node_id", "depth", "feature", "threshold", "left_id", "right_id",
               "leaf_size"]

    def grow(rows):
        tree_id = int(rows["tree_id"].iloc[0])
        rows = rows.sort_values("event_id")
        z = rows[[c for c in rows.columns if c.startswith("z")]].to_numpy(dtype=np.float64)
        rng = np.random.default_rng([seed, tree_id])
        out = []
        stack = [(0, np.arange(len(z)), 0)]
        next_id = 1
        while stack:
            node_id, idx, depth = stack.pop()
            varying = np.array([], dtype=np.int64)
            if len(idx) > 1 and depth < height:
                lo = z[idx].min(axis=0)
                hi = z[idx].max(axis=0)
                varying = np.flatnonzero(hi > lo)
            if len(varying) == 0:
                out.append((tree_id, node_id, depth, None, None, None, None, len(idx)))
                continue
            feat = int(rng.choice(varying))
            thr = float(rng.uniform(lo[feat], hi[feat]))
            while not (lo[feat] < thr < hi[feat]):
                thr = float(rng.uniform(lo[feat], hi[feat]))
            goes_left = z[idx, feat] <= thr
            left_id, right_id = next_id, next_id + 1
            next_id += 2
            out.append((tree_id, node_id, depth, feat, thr, left_id, right_id, None))
            stack.append((right_id, idx[~goes_left], depth + 1))
            stack.append((left_id, idx[goes_left], depth + 1))
        df = pd.DataFrame(out, columns=columns)
        for c in ("feature", "left_id", "right_id", "leaf_size"):
            df[c] = df[c].astype("Int32")
        return df

    return grow


def grow_forest(sample: DataFrame, psi: int, seed: int) -> DataFrame:
    """One tree per ``tree_id`` group, grown on executors; returns the node table."""
    return sample.groupBy("tree_id").applyInPandas(make_tree_grower(seed, psi), NODE_SCHEMA)


def scaled_vectors(features: DataFrame, stats: list) -> DataFrame:
    """event_id and z0..z14 from the features and collected (15-row) scaler statistics."""
    by_pos = {r["position"]: r for r in stats}
    cols = []
    for i, c in enumerate(config.FEATURE_COLUMNS):
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols.append(((v - F.lit(by_pos[i]["mean"])) / F.lit(by_pos[i]["scale"])).alias(f"z{i}"))
    return features.select("event_id", *cols)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): walk the saved trees for every distinct feature vector.

def _duck_c(m: str) -> str:
    return (f"(CASE WHEN {m} > 2 THEN 2.0 * (ln({m} - 1.0) + {config.EULER_GAMMA}) - 2.0 * ({m} - 1.0) / {m} "
            f"WHEN {m} = 2 THEN 1.0 ELSE 0.0 END)")


def saved_model_scores_cte(features: str = "event_features", model_id: str = config.DEFAULT_MODEL_ID,
                           name: str = "model_scores") -> str:
    k = len(config.FEATURE_COLUMNS)
    xs = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in config.FEATURE_COLUMNS)
    zs = ", ".join(
        f"(x[{i + 1}] - fm.scale_mean[{i + 1}]) / CASE WHEN fm.scale_std[{i + 1}] = 0 THEN 1.0 "
        f"ELSE fm.scale_std[{i + 1}] END" for i in range(k))
    return f"""
{name}_fm AS (SELECT * FROM forest_model WHERE model_id = '{model_id}'),
{name}_nodes AS (
  SELECT DISTINCT tree_id, node_id, depth, feature, threshold, left_id, right_id, leaf_size
  FROM forest_node WHERE model_id = '{model_id}'),
{name}_fn AS (
  SELECT n.*, (n.feature IS NULL OR n.threshold IS NULL OR l.node_id IS NULL OR r.node_id IS NULL) AS is_leaf
  FROM {name}_nodes n
  LEFT JOIN {name}_nodes l ON l.tree_id = n.tree_id AND l.node_id = n.left_id
  LEFT JOIN {name}_nodes r ON r.tree_id = n.tree_id AND r.node_id = n.right_id),
{name}_ev AS (SELECT event_id, [{xs}] AS x FROM {features}),
{name}_vz AS (
  SELECT x, row_number() OVER () AS vid, [{zs}] AS z
  FROM (SELECT DISTINCT x FROM {name}_ev) v, {name}_fm fm),
{name}_walk AS (
  SELECT v.vid, t.tree_id, 0 AS node_id
  FROM {name}_vz v, (SELECT DISTINCT tree_id FROM {name}_fn) t
  UNION ALL
  SELECT w.vid, w.tree_id,
         CASE WHEN v.z[n.feature + 1] <= n.threshold THEN n.left_id ELSE n.right_id END
  FROM {name}_walk w JOIN {name}_fn n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN {name}_vz v ON v.vid = w.vid
  WHERE NOT n.is_leaf
),
{name}_paths AS (
  SELECT w.vid, w.tree_id, n.depth + {_duck_c('CAST(coalesce(n.leaf_size, 1) AS DOUBLE)')} AS path
  FROM {name}_walk w JOIN {name}_fn n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.is_leaf
),
{name}_vs AS (
  SELECT p.vid, round_even(list_sum(list(p.path ORDER BY p.tree_id)) / count(*) * 1e9, 0) / 1e9 AS h
  FROM {name}_paths p GROUP BY p.vid
),
{name} AS (
  SELECT e.event_id,
         -pow(2.0, -s.h / {_duck_c('CAST(fm.sample_size AS DOUBLE)')}) - fm."offset" AS raw_score,
         pow(2.0, -s.h / {_duck_c('CAST(fm.sample_size AS DOUBLE)')}) + fm."offset" AS anomaly_score
  FROM {name}_ev e JOIN {name}_vz v ON v.x = e.x JOIN {name}_vs s ON s.vid = v.vid, {name}_fm fm
)"""
