"""Saved isolation forests as two Parquet tables: nodes and parameters.

The layout is the one models are delivered in: ``forest_node`` (one row per
tree node) and ``forest_model`` (one row per model). Each model's rows lie in
a ``model_id`` partition of their own: saving a model replaces an earlier one
of the same id and leaves all others as they are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessrisk import config
from accessrisk.operators.forest import NODE_SCHEMA

MODEL_SCHEMA = ("model_id string, trained_at timestamp_ntz, n_trees int, sample_size int, "
                "contamination double, offset double, feature_names array<string>, "
                "scale_mean array<double>, scale_std array<double>")


def model_row(spark: SparkSession, model_id: str, trained_at: _dt.datetime, n_trees: int,
              sample_size: int, contamination: float, offset: float, scale_mean: list[float],
              scale_std: list[float]) -> DataFrame:
    """The one-row parameter table of a model."""
    return spark.createDataFrame(
        [(model_id, trained_at, int(n_trees), int(sample_size), float(contamination),
          float(offset), list(config.FEATURE_COLUMNS), [float(v) for v in scale_mean],
          [float(v) for v in scale_std])], MODEL_SCHEMA)


def save_model(nodes: DataFrame, params: DataFrame, folder: str) -> tuple[str, str]:
    """Write node and parameter tables under ``folder``; returns their paths."""
    node_path = f"{folder.rstrip('/')}/forest_node.parquet"
    model_path = f"{folder.rstrip('/')}/forest_model.parquet"
    model_id = params.first()["model_id"]
    for table, path in ((nodes.select(F.lit(model_id).alias("model_id"), *NODE_SCHEMA.names), node_path),
                        (params, model_path)):
        (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("model_id").parquet(path))
    return node_path, model_path


def load_model_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The node and parameter tables of all models saved under ``folder``."""
    base = folder.rstrip("/")
    # stated types keep an id such as "007" a text
    nodes = T.StructType([*NODE_SCHEMA.fields, T.StructField("model_id", T.StringType())])
    return (spark.read.schema(nodes).parquet(f"{base}/forest_node.parquet"),
            spark.read.schema(MODEL_SCHEMA).parquet(f"{base}/forest_model.parquet"))
