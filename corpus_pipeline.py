"""From raw documents to packed training sequences.

Low-quality texts and near-duplicates go, secrets are blacked out, the sources are mixed to their
target weights and the result is packed into training sequences. Every stage is stored before
the next one starts, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accessrisk.llm import mixing, packing, quality, secrets, simhash
from accessrisk.session import materialise


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    judged = quality.judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, radius=4, shingle_words=4)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets blacked out."""
    return secrets.redact_secrets(docs, secrets.fit(secrets.example_findings(spark)), length_col="n_chars")


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each as often as the mix repeats it."""
    return mixing.mix(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all texts with their places in the training sequences."""
    return packing.pack(packing.text_pieces(docs), packing.spans(docs))


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("secret_scan", clean_documents),
    ("source_mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
