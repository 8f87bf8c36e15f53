"""Saved models, CSV stages, reuse of stages and forest samples on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.operators import forest as FO
from accessrisk.plans import audit
from accessrisk.sources import model_store


def test_a_second_model_leaves_the_first_as_it_is(spark, tmp_path):
    n = len(config.FEATURE_COLUMNS)
    for model_id, size in (("007", 3), ("b", 5), ("b", 6)):
        nodes = spark.createDataFrame([(0, 0, 0, None, None, None, None, size)], FO.NODE_SCHEMA)
        params = model_store.model_row(spark, model_id, dt.datetime(2026, 3, 1), 1, size, 0.05, 0.5, [0.0] * n, [1.0] * n)
        model_store.save_model(nodes, params, str(tmp_path))
    nodes, params = model_store.load_model_tables(spark, str(tmp_path))
    assert sorted(nodes.select("model_id", "leaf_size").collect()) == [("007", 3), ("b", 6)]
    assert sorted(params.select("model_id", "sample_size", "offset").collect()) == [("007", 3, 0.5), ("b", 6, 0.5)]


def test_a_new_file_in_a_partition_folder_is_noticed(spark, tmp_path):
    log = f"{tmp_path}/access_log.parquet"
    spark.range(3).write.parquet(f"{log}/day=1")
    first = audit._fingerprint(spark, str(tmp_path))
    assert audit._fingerprint(spark, str(tmp_path)) == first
    spark.range(1).write.mode("append").parquet(f"{log}/day=1")
    assert audit._fingerprint(spark, str(tmp_path)) != first


def test_every_tree_draws_its_own_distinct_events(spark):
    zeros = [F.lit(0.0).alias(f"z{i}") for i in range(len(config.FEATURE_COLUMNS))]
    for n in (10, 500, 40_000):
        vectors = spark.range(n).select(F.col("id").alias("event_id"), *zeros)
        got = FO.training_sample(vectors, n, 12, 64, 3).groupBy("tree_id").agg(
            F.count_distinct("event_id"), F.count(F.lit(1))).collect()
        assert sorted(map(tuple, got)) == [(t, min(n, 64), min(n, 64)) for t in range(12)]
