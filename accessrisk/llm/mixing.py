"""Mixing documents of several sources to target weights.

Every source gets a quota of words. Its documents are permuted by a hash and cut into blocks; the
mix takes all blocks as often as the quota has whole passes, then blocks from the start until
it is full. A splitting tree deals the blocks to the output shards: at each node the blocks of
every source are split between the halves by a draw from the multivariate hypergeometric
distribution, so shards differ as random samples do while the quotas hold exactly. There are
more blocks the more shards there are, so every shard gets blocks of every source that fills a fair part of
the mix. A mix too large for a leaf of the tree per shard deals each leaf's documents on to equal shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessrisk.llm.common import fresh_name, small_table, words_of
from accessrisk.session import materialise

#: A source's documents are permuted over BLOCKS blocks of STEPS places, from which its quota is cut.
BLOCKS, STEPS = 1024, 1024
#: About how many blocks a source has for each leaf of the splitting tree, if not more.
LEAF_BLOCKS = 16
#: The most numbers that the plan of a mix holds for all sources and leaves together.
PLAN_NUMBERS = 1 << 18
WEIGHTS = (5, 2, 1)


def source_targets(sizes: Sequence[int], weights: Sequence[float], volume: float = 1.5, most: float = 2.0) -> list[float]:
    """The words wanted of each source: ``volume`` times all words, shared by weight.

    No source gives more than ``most`` times its words; what exceeds that is shared among the others
    by weight, until none exceeds it.
    """
    targets, left, open_ = [0.0] * len(sizes), volume * sum(sizes), {i for i, s in enumerate(sizes) if s}
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_blocks(quotas: Sequence[int], shards: int, seed: int = 0) -> np.ndarray:
    """How many blocks of each source (columns) every output shard (rows) gets.

    All shards get equally many blocks, give or take one.
    """
    out, draws = np.zeros((shards, len(quotas)), np.int64), np.random.default_rng(seed)
    nodes = [(0, shards, np.array(quotas, np.int64))]
    while nodes:
        first, end, blocks = nodes.pop()
        if end - first == 1:
            out[first] = blocks
            continue
        middle = (first + end) // 2
        left = draws.multivariate_hypergeometric(blocks, int(blocks.sum()) * (middle - first) // (end - first), method="marginals")
        nodes += [(first, middle, left), (middle, end, blocks - left)]
    return out


def plan_mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = 1.5, shard_words: int = 20_000_000,
             most_leaves: int = 4096, seed: int = 0) -> DataFrame:
    """What the mix takes of each source: a table with a row a source, for ``place_documents``.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (words) and is read several times, so it
    should be stored. Sources in code point order, null last, weigh ``weights`` in turn. A
    quota ends at a document's place; the document whose size is nearest to what is then
    missing, if any brings the source nearer to its target, joins the mix too.

    One row a source comes to the driver. The table has ``source``, ``source_size``, ``target``,
    ``passes`` (times that all documents are taken), ``cut`` (documents at places before it
    are taken once more), ``extra`` (the id of the joining document), ``blocks`` (in which a
    pass over the source is dealt), ``ends`` (where the blocks of each leaf of the splitting tree
    end) and ``parts`` (output shards of a leaf). A shard gets about ``shard_words`` words at any size
    of the mix.
    """
    spark = documents.sparkSession
    sources = documents.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], volume)
    plans = [{"source": r["source"], "origin": i, "source_size": size, "target": target, "passes": int(target // max(size, 1)),
              "rest": target % max(size, 1)} for i, (r, size, target) in enumerate(zip(sources, sizes, targets))]

    quotas = small_table(spark, plans, "source string, origin int, rest double")
    placed = (documents.withColumnRenamed("source", "of").join(F.broadcast(quotas), F.col("of").eqNullSafe(F.col("source")))
              .select("origin", "doc_id", "size", "rest", _place(F.col("doc_id"), seed).alias("place")))
    # the quota ends in one block of the source, and there at one step
    block = _end(placed.withColumn("cell", F.floor(F.col("place") / STEPS)))
    inner = placed.drop("rest").join(F.broadcast(block), "origin").where(F.floor(F.col("place") / STEPS) == F.col("cell"))
    end = _end(inner.withColumn("cell", F.col("place"))).select("origin", F.col("cell").alias("cut"), F.col("rest").alias("missing"))
    nearest = F.min(F.struct(F.abs(F.col("size") - F.col("missing")).alias("off"), F.col("doc_id").cast("string").alias("id")))
    joining = (placed.join(F.broadcast(end), "origin").where("place >= cut and abs(size - missing) < missing")
               .groupBy("origin").agg(nearest.alias("nearest")))
    for r in end.join(joining, "origin", "left").select("origin", "cut", "nearest.id").collect():
        plans[r["origin"]] |= {"cut": r["cut"], "extra": r["id"]}

    shards = max(1, -(-int(sum(targets)) // shard_words))
    leaves = min(shards, most_leaves, max(1, PLAN_NUMBERS // max(len(plans), 1)))
    blocks = dealt_blocks(leaves)
    quotas = [p["passes"] * blocks + (p.get("cut", -1) * blocks // (BLOCKS * STEPS) + 1) for p in plans]
    ends = np.cumsum(split_blocks(quotas, leaves, seed), axis=0).T.tolist() if plans else []
    return small_table(spark, [p | {"blocks": blocks, "ends": e, "parts": -(-shards // leaves)} for p, e in zip(plans, ends)],
                       "source string, source_size long, target double, passes int, cut int, extra string, blocks int, ends array<long>, parts int")


def dealt_blocks(leaves: int) -> int:
    """In how many blocks every source is dealt to so many leaves: a power of two, as blocks hold whole places."""
    return min(max(BLOCKS, 1 << (LEAF_BLOCKS * leaves - 1).bit_length()), BLOCKS * STEPS)


def _place(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id.cast("string")), F.lit(BLOCKS * STEPS))


def _end(cells: DataFrame) -> DataFrame:
    """For each source the first cell that the quota ``rest`` doesn't hold, and what is left for it."""
    upto = F.sum("size").over(Window.partitionBy("origin").orderBy("cell"))
    summed = cells.groupBy("origin", "cell").agg(F.sum("size").alias("size"), F.first("rest").alias("rest")).withColumn("upto", upto)
    return summed.where("upto > rest and upto - size <= rest").select("origin", "cell", (F.col("rest") - F.col("upto") + F.col("size")).alias("rest"))


def place_documents(documents: DataFrame, plan: DataFrame, seed: int = 0, source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``shards``: the output shard of each time
    that the mix takes the document - none, one or two. Rows with equal ids are taken together.
    """
    plan = plan.withColumnRenamed("source", "mixed_source")
    place, extra = _place(F.col(id_col), seed), F.coalesce(F.col(id_col).cast("string") == F.col("extra"), F.lit(False))
    more = (F.coalesce(place < F.col("cut"), F.lit(False)) | extra).cast("int")

    def shard(turn: Column) -> Column:
        block = turn * F.col("blocks") + F.floor(place * F.col("blocks") / (BLOCKS * STEPS))
        leaf = F.least(F.size(F.filter("ends", lambda end: end <= block)), F.size("ends") - 1)
        part = F.pmod(F.xxhash64(F.lit(seed), turn, F.col(id_col).cast("string")), F.col("parts"))
        return (leaf * F.col("parts") + part).cast("int")

    turns = F.filter(F.sequence(F.lit(0), F.lit(1)), lambda turn: turn < F.col("passes") + more)
    return (documents.join(F.broadcast(plan), F.col(source_col).cast("string").eqNullSafe(F.col("mixed_source")), "left")
            .withColumn("shards", F.transform(turns, shard)).drop("mixed_source", "passes", "cut", "extra", "blocks", "ends", "parts"))


def document_sizes(documents: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the text; 0 for a null text."""
    return documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                            F.size(words_of(F.col(text_col))).cast("long").alias("size"))


def mix(documents: DataFrame, **settings) -> DataFrame:
    """The mixed documents, each as often as it is taken, with all their columns.

    Every partition holds whole output shards, in an order shuffled within each shard. Null and
    empty texts count 0 words and are taken as often as other documents at their place.
    ``settings`` go to ``plan_mix``.
    """
    plan = plan_mix(materialise(document_sizes(documents), "sizes"), **settings)
    shard, turn = (fresh_name(documents.columns, n) for n in ("shard", "turn"))
    columns = documents.columns
    bare = documents.select(F.struct(*columns).alias("document"), "doc_id", "source")
    taken = place_documents(bare, plan, settings.get("seed", 0)).select("document.*", F.posexplode("shards").alias(turn, shard))
    return taken.repartition(shard).sortWithinPartitions(shard, F.xxhash64(turn, F.col("doc_id").cast("string"))).select(*columns)
