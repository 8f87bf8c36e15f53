"""Drawing the documents that look most like a target set.

Every text is a bag of word n-grams, hashed into a fixed number of buckets. A bucket's gain is the
log of how much more often the target fills it than the corpus does; a document weighs the sum
of its gains. Adding Gumbel noise to the weights and taking the highest draws without
replacement, in proportion to the weights' exponentials.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessrisk.llm.common import byte_words
from accessrisk.operators.ranking import global_row_number
from accessrisk.session import materialise

#: Different n-grams that one task counts before it passes the counts on.
ROOM = 1_000_000


def ngram_hashes(words: list[bytes], longest: int) -> list[int]:
    """The CRC-32 of every run of 1 to ``longest`` words, joined by one space."""
    hashes = runs = list(map(crc32, words))
    for n in range(1, longest):
        # the checksum of a run is the seed for the run with one word more
        runs = [crc32(b" " + word, run) for run, word in zip(runs, words[n:])]
        hashes = hashes + runs
    return hashes


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000, text_col: str = "text") -> DataFrame:
    """How many n-grams of all texts fall into each ``bucket``, as ``n``; empty buckets are absent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> pa.RecordBatch:
            totals = Counter()
            for value, n in found.items():
                totals[value % buckets] += n
            return pa.record_batch({"bucket": pa.array(totals.keys(), pa.int32()), "n": pa.array(totals.values(), pa.int64())})

        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(ngram_hashes(byte_words(text.as_py()), longest))
                if len(found) > ROOM:
                    yield summed()
                    found.clear()
        yield summed()

    return (texts.where(F.col(text_col).isNotNull()).select(F.col(text_col).cast("binary"))
            .mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")))


def gains(corpus: DataFrame, target: DataFrame, buckets: int = 10_000) -> list[int]:
    """Each bucket's log ratio of target to corpus, in whole thousandths; every bucket counts once more."""
    seen, wanted = (dict(counts.select("bucket", "n").collect()) for counts in (corpus, target))
    all_seen, all_wanted = sum(seen.values()) + buckets, sum(wanted.values()) + buckets
    return [math.floor(1000 * math.log((wanted.get(b, 0) + 1) * float(all_seen) / ((seen.get(b, 0) + 1) * float(all_wanted))))
            for b in range(buckets)]


def weigh(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
          text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document.

    ``target`` has a column ``text``. Null texts, on either side, have no words; a document without
    words weighs 0. The two count tables that reach the driver have ``buckets`` rows at most.
    """
    gain = np.array(gains(bucket_counts(documents, longest, buckets, text_col), bucket_counts(target, longest, buckets), buckets))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = byte_words(text.as_py())
                hashes = np.array(ngram_hashes(words, longest), np.int64)
                rows.append((len(words), len(hashes), int(gain[hashes % buckets].sum())))
            numbers = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers)], ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
            .mapInArrow(measure, f"doc_id {kind}, n_words long, n_features long, weight long"))


def draw(weighed: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """``weighed`` with ``score`` and ``rank``: 1 for the first document drawn, null for those not drawn.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred are drawn. The noise
    depends on ``seed`` and the id alone, so that a document keeps its luck in every run. Equal
    scores go by id; rows that share an id are drawn one by one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = materialise(weighed.withColumn("score", F.col("weight") + noise), "weights")
    fit = scored.where(F.col("n_words") >= min_words)
    drawn = fit.count() * percent // 100
    ranked = global_row_number(fit, [F.col("score").desc(), F.col("doc_id").asc()], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank").cast("long")))
    return ranked.unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, **options: int) -> DataFrame:
    """The documents drawn as most like ``target``, with all their columns. ``options``: see ``draw``."""
    drawn = draw(weigh(documents, target, longest), percent, **options).where("rank is not null")
    return documents.join(drawn.select("doc_id"), "doc_id", "left_semi").select(*documents.columns)
