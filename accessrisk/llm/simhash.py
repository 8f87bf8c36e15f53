"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Every text gets a 64-bit fingerprint in which each bit is the majority vote of its word
shingles. Two fingerprints that differ in at most ``radius`` bits are linked, and linked
documents form a group. The search misses no such pair: see ``covering_masks``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessrisk.llm.common import fresh_name
from accessrisk.llm.components import connected_components
from accessrisk.session import materialise

#: Buckets with more fingerprints than this are not compared inside one task.
BUCKET_LIMIT = 4096


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    A-Z are lower-cased, words are runs without ASCII blanks, and every shingle of
    ``shingle_words`` words is hashed with XXH64 (seed 42), repeats included. A text with
    fewer words has one shingle; a text without words, or null, has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip([0, *ends], ends[span - 1:])], np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """``simhash`` of a text column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` bits agree on all of some mask.

    Bit i carries a nonzero vector of radius + 1 bits, and the mask of a nonzero vector v keeps
    the bits whose own vector has an odd product with v. For any ``radius`` bits some v has an
    even product with all of them, so that mask leaves them all out. There are
    2 ** (radius + 1) - 1 masks, each of about half the bits.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(64) if ((1 + i % n) & v).bit_count() % 2) for v in range(1, n + 1)]


def linked_fingerprints(fingerprints: DataFrame, radius: int = 4, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has one column, ``fingerprint``, without repeats. A bucket of one mask yields
    the links of a spanning forest, not all its pairs. Buckets over ``bucket_limit`` leave
    the task as they came; their members meet at the points halfway between them instead,
    which also finds every pair, in space that grows with the number of members.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    table = F.array(*map(F.lit, masks))
    spread = fingerprints.select("fingerprint", F.posexplode(table).alias("mask", "bits"))
    spread = spread.select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("bucket"), "fingerprint")
    sorted_buckets = spread.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket")
    found = materialise(sorted_buckets.mapInPandas(
        lambda batches: _bucket_links(batches, radius, bucket_limit), "a long, b long"), "simhash-links")
    return found.where("b is not null").unionByName(
        _midpoint_links(found.where("b is null").select("a").distinct(), radius)).distinct()


def _bucket_links(batches: Iterator[pd.DataFrame], radius: int, limit: int) -> Iterator[pd.DataFrame]:
    """Links within each bucket of a sorted stream; members of crowded buckets with a null ``b``."""
    held, crowded = np.empty((0, 3), np.int64), None
    for batch in batches:
        rows = np.concatenate([held, batch.to_numpy(np.int64)])
        if not len(rows):
            continue
        starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
        ends = np.r_[starts[1:], len(rows)]
        links, apart = [], []
        for i in np.flatnonzero((ends - starts > 1) | (starts == 0)):
            members, bucket = rows[starts[i]:ends[i], 2], tuple(rows[starts[i], :2])
            if len(members) > limit or bucket == crowded:
                apart.append(members)
                crowded = bucket
            elif ends[i] < len(rows):
                links += _forest(members, radius)
        # the last bucket may go on in the next batch
        held = rows[:0] if tuple(rows[-1, :2]) == crowded else rows[starts[-1]:]
        if links:
            yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])
        if apart:
            members = np.concatenate(apart)
            yield pd.DataFrame({"a": members, "b": pd.array([None] * len(members), "Int64")})
    if links := _forest(held[:, 2], radius):
        yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])


def _forest(members: np.ndarray, radius: int) -> list[np.ndarray]:
    """Links from the first member of each linked set in a bucket to its other members."""
    links = []
    while len(members) > 1:
        root, members = members[0], members[1:]
        waiting = [root]
        while waiting and len(members):
            near = np.bitwise_count((members ^ waiting.pop()).view(np.uint64)) <= radius
            if near.any():
                reached, members = members[near], members[~near]
                waiting.extend(reached)
                links.append(np.column_stack([np.full(len(reached), root), reached]))
    return links


def _midpoint_links(members: DataFrame, radius: int) -> DataFrame:
    """Links between ``members`` (column ``a``) that meet at a point halfway between them.

    With an odd radius one of the two is a bit nearer to the point. All who meet there are linked
    to the smallest of the nearer ones, so that every link is within the radius.
    """
    near = [0]
    for _ in range((radius + 1) // 2):
        near = sorted({p ^ (1 << i) for p in near for i in range(64)} | set(near))
    flips = F.array(*[F.lit(p - (1 << 64) if p >> 63 else p) for p in near])
    points = members.select("a", F.explode(flips).alias("flip")).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("point"))
    nearer = F.col("a")
    if radius % 2:
        nearer = F.when(F.bit_count(F.col("a").bitwiseXOR(F.col("point"))) <= radius // 2, nearer)
    met = points.withColumn("b", F.min(nearer).over(Window.partitionBy("point"))).where("a <> b")
    return met.select("a", "b").distinct()


def groups(documents: DataFrame, radius: int = 4, fingerprint_col: str = "fingerprint", id_col: str = "doc_id") -> DataFrame:
    """The group of every fingerprint: columns ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id among all documents linked, directly or through others,
    to the fingerprint's; it is null if none of them has an id.
    """
    nodes = materialise(documents.groupBy(F.col(fingerprint_col).alias("fingerprint"))
                        .agg(F.min(id_col).alias("lowest")), "fingerprints")
    reached = connected_components(linked_fingerprints(nodes.select("fingerprint"), radius))
    labelled = nodes.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return labelled.join(lowest, "component").select("fingerprint", "component_id")


def near_duplicates(documents: DataFrame, radius: int = 4, shingle_words: int = 4,
                    text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every document's id with its ``fingerprint`` (16 hex digits) and ``component_id``.

    Copies share a fingerprint and count once in the search. Rows with a null id get the group of
    their text; an empty table gives an empty result; other columns are not read.
    """
    marked = materialise(documents.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "simhash")
    found = marked.join(groups(marked, radius, id_col="id"), "fingerprint")
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, radius: int = 4, shingle_words: int = 4,
                         text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Among rows that share that id one stays. Ids that are null come last.
    """
    mark, row = (fresh_name(documents.columns, n) for n in ("fingerprint", "row"))
    marked = materialise(documents.withColumn(mark, fingerprint(F.col(text_col), shingle_words))
                         .withColumn(row, F.monotonically_increasing_id()), "simhash-documents")
    first = marked.groupBy(F.col(mark).alias("fingerprint")).agg(
        F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(row))).alias("first"))
    first = materialise(first, "fingerprint-firsts")
    reached = connected_components(linked_fingerprints(first.select("fingerprint"), radius))
    kept = (first.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .groupBy(F.coalesce("component", "fingerprint").alias("component"))
            .agg(F.min("first").alias("first")).select(F.col(f"first.{row}").alias(row)))
    return marked.join(kept, row, "left_semi").select(*documents.columns)
