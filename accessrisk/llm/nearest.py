"""Exact search for the vectors with the largest inner products, with KD-trees.

Every shard of the vectors is a KD-tree: median splits, and at each leaf the tight bounding box
of its vectors. The largest product that a query can have within a box bounds the leaf. A query
visits the leaves from the best bound on, and stops when the next bound is below its kth score
so far; that score is carried from one tree to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessrisk.session import materialise

LEAF = 256
#: Below this, sums of products are exact in double precision.
EXACT = float(1 << 53)


def kd_leaves(vectors: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """The row numbers of each leaf: halves at the median of the widest dimension."""
    open_, leaves = [np.arange(len(vectors))], []
    while open_:
        rows = open_.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        part = vectors[rows]
        widest = (part.max(axis=0) - part.min(axis=0)).argmax()
        order = np.argpartition(part[:, widest], len(rows) // 2)
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           scores: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Improve each query's best ``scores`` and ``found`` ids with the rows of one tree.

    Open places hold the score -inf. The query's own id is no candidate.
    """
    k, leaves = scores.shape[1], kd_leaves(vectors)
    low = np.stack([vectors[x].min(axis=0) for x in leaves])
    high = np.stack([vectors[x].max(axis=0) for x in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    open_ = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf = order[open_, step]
        # a tie may still bring a smaller id
        going = bounds[open_, leaf] >= scores[open_, -1]
        open_, leaf = open_[going], leaf[going]
        if not len(open_):
            break
        for i in np.unique(leaf):
            rows, q = leaves[i], open_[leaf == i]
            new = queries[q] @ vectors[rows].T
            new = np.where(ids[rows] == query_ids[q, None], -np.inf, new)
            all_ids = np.hstack([found[q], np.broadcast_to(ids[rows], new.shape)])
            scores[q], found[q] = _best(np.hstack([scores[q], new]), all_ids, k)
    return scores, found


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors of equal length packed in blocks of about ``rows``: one row a block."""
    n = vectors.count()
    blocks = max(1, -(-n // rows))

    def packed(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        matrix = np.stack(block["vector"].to_numpy()).astype(np.int64)
        small = matrix.astype(np.int32)
        return pd.DataFrame({"width": [key[0]], "block": [key[1]], "ids": [block["id"].to_numpy(np.int64).tobytes()],
                             "matrix": [(small if (small == matrix).all() else matrix).tobytes()]})

    dealt = vectors.withColumn("width", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    return materialise(dealt.groupBy("width", "block").applyInPandas(
        packed, "width int, block int, ids binary, matrix binary"), name)


def _matrix(packed: bytes, rows: int, width: int) -> np.ndarray:
    """The vectors of a block, whose numbers take 4 bytes each, or 8 if one needs them."""
    return np.frombuffer(packed, f"<i{len(packed) // (rows * width)}").reshape(rows, width)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, query_rows: int = 2048,
                 id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each query's ``k`` largest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors are arrays of whole numbers, whose products have to fit 64 bits. Those that are null, empty
    or hold a null take no part, and vectors of another length than the query's are no candidates. Ties go to the smaller id. Rows that repeat an id are candidates of their
    own, but never for a query of that id; repeated queries are answered once.
    """
    def valid(table: DataFrame) -> DataFrame:
        whole = F.forall(vector_col, lambda x: x.isNotNull())
        return table.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & whole).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), F.monotonically_increasing_id().alias("row"))

    shards = _blocks(valid(vectors), shard_rows, "vector-shards")
    asked = _blocks(valid(queries).dropDuplicates(["id"]), query_rows, "query-blocks").withColumnsRenamed(
        {"ids": "query_ids", "matrix": "query_matrix", "block": "query_block"})
    # every block of queries meets every shard; both are packed, so this joins a few rows
    pairs = asked.join(shards, "width").repartition("query_block", F.col("block") % 64)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[tuple, tuple] = {}
        for batch in batches:
            for x in batch.itertuples(index=False):
                ids, query_ids = np.frombuffer(x.ids, np.int64), np.frombuffer(x.query_ids, np.int64)
                rows, asks = _matrix(x.matrix, len(ids), x.width), _matrix(x.query_matrix, len(query_ids), x.width)
                largest = np.abs(rows.astype(float)).max() * np.abs(asks.astype(float)).max() * x.width
                kind = np.float64 if largest < EXACT else np.longdouble
                key = (x.width, x.query_block)
                _, scores, found = best.get(key) or (None, np.full((len(asks), k), -np.inf, np.longdouble), np.full((len(asks), k), -1))
                best[key] = query_ids, *search(ids, rows.astype(kind), query_ids, asks.astype(kind), scores, found)
        for query_ids, scores, found in best.values():
            some = scores > -np.inf
            yield pd.DataFrame({"query_id": np.broadcast_to(query_ids[:, None], scores.shape)[some],
                                "vec_id": found[some], "score": scores[some].astype(np.int64)})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(answer, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
