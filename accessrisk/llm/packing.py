"""Packing documents into training sequences of several permitted lengths.

Pieces are placed largest first, each where it leaves the least room (best fit). A new sequence
gets the permitted length that costs least for each word that can still fill it, and in the end
every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessrisk.llm.common import BLANKS, fresh_name, let, words_of
from accessrisk.session import materialise

#: Permitted sequence lengths, in words.
LENGTHS = (512, 1024, 2048, 4096, 8192)


def cost(length: int) -> float:
    """What a sequence costs in training, in words: a fixed part, its length, and attention, which grows with the square."""
    return 64 + length + length * length / 32_768


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence, its place in it and the sequence's length.

    ``sizes`` are in descending order and none exceeds the longest of ``lengths``.
    """
    lengths, sizes = sorted(lengths), np.asarray(sizes, np.int64)
    # words[i]: in the pieces from i on; later[room]: the first piece that fits in a room
    words = np.append(sizes[::-1].cumsum()[::-1], 0).tolist()
    later = np.searchsorted(-sizes, -np.arange(lengths[-1] + 1)).tolist()
    rooms: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    open_rooms = 0  # bit r is set if some sequence has room r
    used: list[int] = []
    sequence, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            def each(length: int) -> float:
                filling = min(length - size, words[max(i + 1, later[length - size])])
                return cost(length) / max(size + filling, 1)

            room = min((n for n in lengths if n >= size), key=each)
            at = len(used)
            used.append(0)
        sequence[i], place[i] = at, used[at]
        used[at] += size
        rooms[room - size].append(at)
        open_rooms |= 1 << (room - size)
    shrunk = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return sequence, place, shrunk[sequence]


def spans(documents: DataFrame, longest: int = LENGTHS[-1], text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The pieces of every document as ``doc_id``, ``start`` and ``length``, in words.

    Texts over ``longest`` words are cut every ``longest`` words. A text without words, or null,
    is one piece of length 0.
    """
    counted = documents.select(F.col(id_col).alias("doc_id"), F.size(words_of(F.col(text_col))).alias("n"))
    starts = F.sequence(F.lit(0), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(longest))
    return counted.select("doc_id", "n", F.explode(starts).alias("start")).select(
        "doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(longest)).alias("length"))


def text_pieces(documents: DataFrame, longest: int = LENGTHS[-1], text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``spans`` with the ``text`` of each piece; the pieces of a document add up to its text."""
    counted = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.size(words_of(F.col(text_col))).alias("n"))
    text, n = F.col("text"), F.col("n")
    # blanks before the first word are a part of their own; all other parts start with a word
    before = text.rlike(rf"\A{BLANKS}").cast("int")

    def piece(start: Column, length: Column, text: Column) -> Column:
        return F.struct(start.alias("start"), length.alias("length"), text.alias("text"))

    def cut(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), n - 1, F.lit(longest)), lambda at: piece(at, F.least(n - at, F.lit(longest)), F.array_join(
            F.slice(parts, F.when(at == 0, 1).otherwise(at + before + 1), F.when(at == 0, before + longest).otherwise(longest)), "")))

    parts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return counted.select("doc_id", F.inline(F.when(n > longest, let(parts, cut)).otherwise(F.array(piece(F.lit(0), n, text)))))


def pack(pieces: DataFrame, sizes: DataFrame | None = None, lengths: Sequence[int] = LENGTHS, shard_words: int = 4_000_000) -> DataFrame:
    """Place every piece: its columns with ``sequence``, ``place`` and ``capacity``.

    ``pieces`` has a column ``length``; ``sequence`` numbers the training sequences, ``place`` is
    the number of words before the piece in its sequence and ``capacity`` the sequence's
    length. Pieces are dealt to shards of about ``shard_words`` words, so one task never holds
    more; repeated rows are separate pieces. The same table packs the same way again.

    Without ``sizes``, ``pieces`` is stored first. For pieces with texts, ``sizes`` saves that second
    copy: it has the ``length`` of every piece, and both tables must read stored ones.
    """
    if sizes is None:
        sizes = pieces = materialise(pieces, "pieces")
    words, rows = sizes.agg(F.sum("length"), F.count(F.lit(1))).first()
    shards = max(1, -(-(words or 0) // shard_words), -(-rows // (shard_words // 64)))
    columns = pieces.columns
    row, shard = fresh_name(columns, "row"), fresh_name(columns, "shard")
    dealt = pieces.withColumn(row, F.monotonically_increasing_id()).withColumn(shard, F.pmod(F.xxhash64(row), F.lit(shards)))

    def fill(key: tuple, one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values(["length", row], ascending=[False, True])
        sequence, place, capacity = best_fit(one["length"].to_numpy(), lengths)
        return one[columns].assign(sequence=(int(key[0]) << 32) + sequence, place=place, capacity=capacity)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy(shard).applyInPandas(fill, f"{schema}, sequence long, place int, capacity int")
