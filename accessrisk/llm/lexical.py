"""Ranked search for documents by the words they share with given items.

Only the words of the items matter to a score, besides a document's length. Documents with the same
counts of these words and the same length factor are one class: it is scored once and stands
for all its members. Items are searched in blocks that fit in memory, one pass for each block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessrisk.llm.common import byte_words
from accessrisk.session import materialise

#: Largest table of items by words, and of classes by words, that a task holds.
CELLS = 4_000_000


def item_blocks(items: DataFrame) -> Iterator[tuple[list[tuple[object, Counter]], dict[bytes, int]]]:
    """The items in blocks of bounded size, each with its vocabulary: the number of every word.

    An item is its id and how often it has each word.
    """
    block, words = [], {}
    rows = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    for item_id, text in rows.orderBy("item_id", "text").toLocalIterator():
        asked = Counter(byte_words(bytes(text)))
        if block and (len(block) + 1) * len(words.keys() | asked.keys()) > CELLS:
            yield block, words
            block, words = [], {}
        block.append((item_id, asked))
        for word in asked:
            words.setdefault(word, len(words))
    if block:
        yield block, words


def bags(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all words) and ``bag`` of every document with a word.

    ``bag`` holds the numbers of the document's words in ``vocabulary``, ascending, and then how often
    each occurs, as unsigned 32-bit integers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = byte_words(text.as_py())
                known = Counter(map(number, words))
                known.pop(None, None)
                terms = sorted(known)
                sizes.append(len(words))
                found.append(np.array([*terms, *map(known.__getitem__, terms)], "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n", "bag"])

    texts = documents.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(count, "doc_id long, n long, bag binary").where("n > 0")


def document_counts(bags: DataFrame, words: int) -> np.ndarray:
    """For each of ``words`` numbers, how many bags hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(words, np.int64)
        for batch in batches:
            for bag in batch.column(0):
                found[np.split(np.frombuffer(bag.as_py(), "<u4"), 2)[0]] += 1
        held = np.flatnonzero(found)
        yield pa.record_batch({"term": held, "n": found[held]})

    counts = np.zeros(words, np.int64)
    for term, n in bags.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


def classes(bags: DataFrame, k: int) -> DataFrame:
    """The different pairs of ``bag`` and ``m``, each with the ``k`` smallest ids that have it.

    Rows meet by a hash of the pair, and only equal pairs become a class. No further member can
    be among the ``k`` best for an item, as all members score the same.
    """
    pair = ["hash", "m", "bag"]
    place = F.row_number().over(Window.partitionBy(*pair).orderBy("doc_id"))
    first = bags.withColumn("hash", F.xxhash64("bag", "m")).withColumn("place", place).where(F.col("place") <= k)
    return first.groupBy(*pair).agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("hash")


def _search_block(documents: DataFrame, items: list[tuple[object, Counter]], vocabulary: dict[bytes, int], k: int) -> DataFrame:
    """The ``k`` best documents of each task for every item of a block: ``item``, ``doc_id``, ``score``."""
    found = materialise(bags(documents, vocabulary), "bags")
    n_documents, n_words = found.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in document_counts(found, len(vocabulary)).tolist()])
    # up to 300,000 words an item the sums stay below 2^53, where doubles are exact
    exact = np.float64 if all(words.total() < 300_000 for _, words in items) else np.int64
    asked = np.zeros((len(vocabulary), len(items)), exact)
    for at, (_, words) in enumerate(items):
        for word, n in words.items():
            asked[vocabulary[word], at] = n
    shared = documents.sparkSession.sparkContext.broadcast((weights, asked))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked = shared.value
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * asked.shape[1]  # ids and scores, best first
        rows = max(1, CELLS // len(weights))
        for whole in batches:
            for start in range(0, len(whole), rows):
                batch = whole.slice(start, rows)
                impact = np.zeros((len(batch), len(weights)), exact)
                for at, (m, bag) in enumerate(zip(batch.column("m").to_pylist(), batch.column("bag").to_pylist())):
                    terms, tf = np.split(np.frombuffer(bag, "<u4").astype(np.int64), 2)
                    impact[at, terms] = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
                scores, members = (impact @ asked).astype(np.int64), batch.column("members")
                first = np.array([ids[0].as_py() for ids in members])
                for item, (ids, known) in enumerate(top):
                    least = max(1, known[-1] if len(known) == k else 1)
                    rivals = np.flatnonzero(scores[:, item] >= least)
                    if len(rivals):
                        rivals = rivals[np.lexsort((first[rivals], -scores[rivals, item]))[:k]]
                        new = [np.array(members[at].as_py()) for at in rivals.tolist()]
                        ids = np.concatenate([ids, *new])
                        known = np.concatenate([known, np.repeat(scores[rivals, item], list(map(len, new)))])
                        order = np.lexsort((ids, -known))[:k]
                        top[item] = ids[order], known[order]
        for item, (ids, known) in enumerate(top):
            yield pa.record_batch({"item": np.full(len(ids), item), "doc_id": ids, "score": known})

    m = F.expr(f"75 + (25 * n * {n_documents}L) div {n_words}L").alias("m")
    return classes(found.where(F.length("bag") > 0).select("doc_id", m, "bag"), k).mapInArrow(best, "item long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A word counts the more, the fewer documents hold it; repeats count less and less, and words of long
    documents count less. Only scores above 0 are returned; ties go to the smaller ``doc_id``.
    ``documents`` has an integer ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Null
    texts have no words. Equal items count once; different texts under one id are ranked apart.
    """
    spark = documents.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block, vocabulary in item_blocks(items):
        if vocabulary:
            found = _search_block(documents, block, vocabulary, k)
            best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
            ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            names = spark.createDataFrame([(at, item_id) for at, (item_id, _) in enumerate(block)], f"item long, item_id {kind}")
            ranked = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
            result = result.unionByName(materialise(ranked, "ranked"))
    return result


# Reference SQL (DuckDB): every item against every document with a word in common.
ITEM_MATCHES_SQL = r"""
WITH lowered AS (
  SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
words AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM lowered),
tf AS (SELECT doc_id, word, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS all_words FROM sizes),
weights AS (
  SELECT word, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM tf, totals GROUP BY word
),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
  FROM (SELECT DISTINCT item_id, text FROM benchmark)
),
scores AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // all_words))))::BIGINT AS score
  FROM asked JOIN tf USING (word) JOIN weights USING (word) JOIN sizes USING (doc_id), totals
  GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20"""
