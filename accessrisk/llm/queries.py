"""The corpus operations applied to whole tables, with production settings.

Each query takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessrisk.llm import (
    language_id, lexical, licenses, mixing, nearest, packing, pieces, quality, resampling, secrets, simhash, token_files,
    url_filter)
from accessrisk.llm.common import small_table
from accessrisk.session import materialise, stage_path


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document.

    The models learn from labelled documents only, and never from those that are held out to
    measure them: a third of all, chosen by a checksum of the id.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.entropy", "found.accepted")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return simhash.near_duplicates(documents, radius=4, shingle_words=4)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target.

    ``taken`` counts a document's words as often as the mix repeats the document.
    """
    sizes = materialise(mixing.document_sizes(spark.read.parquet(f"{folder}/documents.parquet")), "sizes")
    placed = mixing.place_documents(sizes, mixing.plan_mix(sizes))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    judged = quality.judge(documents, spark.read.parquet(f"{folder}/labels.parquet"), keep_text=False)
    return judged.select("doc_id", *(f"measures.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices found in every document: a row for each document and license."""
    return licenses.find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


#: Places whose pages are wanted or unwanted as a whole.
PLACES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rules for places first and for subjects second."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    places = small_table(spark, [{"place": place, "verdict": verdict} for place, verdict in PLACES.items()], "place string, verdict string")
    rules = url_filter.place_rules(places).unionByName(url_filter.phrase_rules(spark))
    return url_filter.judge_urls(pages, rules).drop("url")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that looks like a credential, with the forest's verdict."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return secrets.find_secrets(documents, secrets.fit(secrets.example_findings(spark)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the ORC files.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    path = stage_path(spark, "tokens")
    token_files.write_tokens(documents, path, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return token_files.checksums(token_files.read_tokens(spark, path))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    return packing.pack(packing.spans(spark.read.parquet(f"{folder}/documents.parquet")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors, by inner product, of every fiftieth vector.

    Components are taken as whole 256ths. Vectors with a missing or non-finite one take no part.
    """
    x = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    vectors = x.where(finite).select("vec_id", F.transform("embedding", lambda v: F.floor(v.cast("double") * 256)).alias("vector"))
    return nearest.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document looks like the benchmark, and the tenth of them drawn for it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    weighed = resampling.weigh(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return resampling.draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, word by word."""
    return lexical.search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and the checksum of their text.

    The vocabulary is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return pieces.decode(pieces.encode(spark.read.parquet(f"{folder}/documents.parquet"), model), model).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
