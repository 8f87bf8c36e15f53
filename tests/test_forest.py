"""Isolation forest properties on vectors built here."""

import numpy as np
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.operators import forest as FO
from accessrisk.operators.ranking import percentile_risk


def _vectors(spark, n=600):
    rng = np.random.default_rng(7)
    x = rng.normal(0.0, 1.0, (n, len(config.FEATURE_COLUMNS))).round(2)
    x[0] = 25.0  # one vector far outside the others
    x[2] = x[1]
    rows = [(i, *map(float, v)) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, ["event_id", *config.FEATURE_COLUMNS])


def _fit(spark, df, seed=3):
    stats = FO.scaler_stats(df).collect()
    n = df.count()
    psi = min(64, n)
    sample = FO.training_sample(FO.scaled_vectors(df, stats), n, 20, 64, seed)
    nodes = FO.grow_forest(sample, psi, seed).toPandas()
    by_pos = sorted(stats, key=lambda r: r["position"])
    params = {"scale_mean": [r["mean"] for r in by_pos], "scale_std": [r["scale"] for r in by_pos],
              "sample_size": psi, "offset": -0.5}
    return nodes, FO.flatten_forest(nodes, params)


def test_tree_shape(spark):
    nodes, _ = _fit(spark, _vectors(spark))
    for _, tree in nodes.groupby("tree_id"):
        assert tree["leaf_size"].sum() == 64
        assert tree["node_id"].is_unique and 0 in set(tree["node_id"])
        inner = tree[tree["feature"].notna()]
        assert set(inner["left_id"]).isdisjoint(set(inner["right_id"]))


def test_outlier_first_equal_vectors_tie_and_same_seed_same_forest(spark):
    df = _vectors(spark)
    nodes_a, forest = _fit(spark, df)
    nodes_b, _ = _fit(spark, df)
    assert nodes_a.equals(nodes_b)
    scored = FO.score_events(df, forest)
    got = {r.event_id: r.anomaly_score for r in scored.collect()}
    assert got[0] > np.quantile(list(got.values()), 0.95)
    assert got[1] == got[2]
    ranked = {r.event_id: r.base_risk for r in percentile_risk(scored).collect()}
    assert ranked[0] > 80.0 and ranked[1] == ranked[2]


def test_scores_do_not_depend_on_partitioning(spark):
    df = _vectors(spark)
    _, forest = _fit(spark, df)
    a = FO.score_events(df.repartition(1), forest).select("event_id", "raw_score")
    b = FO.score_events(df.repartition(7), forest).select("event_id", "raw_score")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.where(F.col("raw_score").isNull()).count() == 0
