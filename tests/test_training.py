"""Fit-and-score properties on the smallest tables."""

import os
import tempfile

from pyspark.sql import functions as F

from accessrisk.operators import forest as FO
from accessrisk.plans.jobs import train_and_score
from accessrisk.sources import model_store
from tests.conftest import data_root


def test_training_is_repeatable_and_contamination_free(spark):
    base = os.path.join(data_root(), "sf0.001")
    folder = tempfile.mkdtemp(prefix="model-test-")
    a = train_and_score(spark, base, model_dir=f"{folder}/a", n_estimators=40).select(
        "event_id", "ml_score", "risk_score", "severity", "is_anomaly")
    b = train_and_score(spark, base, model_dir=f"{folder}/b", n_estimators=40).select(
        "event_id", "ml_score", "risk_score", "severity", "is_anomaly")
    c = train_and_score(spark, base, model_dir=f"{folder}/c", n_estimators=40,
                        contamination=0.25).select("event_id", "risk_score")
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    assert sorted(a.select("event_id", "risk_score").collect()) == sorted(c.collect())
    bands = a.where(((F.col("risk_score") >= 80) & (F.col("severity") != "CRITICAL"))
                    | ((F.col("risk_score") < 40) & (F.col("is_anomaly") != 0)))
    assert bands.count() == 0
    share = a.where(F.col("ml_score") >= 40).count() / a.count()
    assert 0.2 < share < 0.45

    nodes, params = model_store.load_model_tables(spark, f"{folder}/a")
    assert nodes.select("tree_id").distinct().count() == 40
    forest = FO.load_forest(nodes, params, "trained")
    feats = spark.read.parquet(f"{folder}/a/forest_node.parquet")
    assert feats.where(F.col("feature").isNull() & F.col("leaf_size").isNull()).count() == 0
    assert forest.sample_size == 256
