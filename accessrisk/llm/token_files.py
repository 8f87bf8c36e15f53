"""Token ids of documents in ORC files, in document order.

ORC stores the ids with integer run-length encoding in stripes that are read in parallel. Row
indexes and a Bloom filter on the document id let a lookup of single documents skip nearly
all of a file, and the column statistics let totals be read without the ids.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Where a byte-level tokenizer always cuts: it never joins text across these places. Words of
#: Latin letters are chunks without the ASCII punctuation after them, so that they repeat more often.
CHUNK = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\s!-&(-/:-@\[-`{-~]|\Z)| ?\S+|\s+(?!\S)|\s+")
#: White space for Python, but not for the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")


#: Chunks that the tokenizer never cuts further before it merges their bytes.
UNCUT = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")
#: The characters that stand for the bytes 0 to 255 in a byte-level vocabulary: printable ones stand for
#: themselves, the others for the characters from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class KnownChunks(dict):
    """The ids of chunks, as bytes. Unknown ones are taken from ``older`` or else encoded when they are looked up."""

    def __init__(self, tokenizer: Tokenizer, older: dict[str, bytes]):
        super().__init__()
        self.tokenizer, self.merge, self.older = tokenizer, tokenizer.model.tokenize, older

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            if UNCUT.fullmatch(chunk):
                spelled = chunk.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                ids = array("I", [token.id for token in self.merge(spelled)]).tobytes()
            else:
                ids = encode_whole(self.tokenizer, chunk)
        self[chunk] = ids
        return ids


def encode_whole(tokenizer: Tokenizer, text: str) -> bytes:
    """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class WordCachingEncoder:
    """Encodes texts chunk by chunk and remembers the ids of the latest ``room`` to twice as many chunks.

    The result equals that of the tokenizer on the whole text. Texts where that isn't certain,
    because they spell out a special token or hold rare separators, are encoded whole.
    """

    def __init__(self, definition: str, room: int = 700_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.room, self.known = room, KnownChunks(self.tokenizer, {})

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if SEPARATORS.search(text) or any(s in text for s in self.special):
            return encode_whole(self.tokenizer, text)
        if len(self.known) > self.room:  # those unused for longest are forgotten
            self.known.older = {}
            self.known = KnownChunks(self.tokenizer, self.known)
        return b"".join(map(self.known.__getitem__, CHUNK.findall(text)))


@cache
def _encoder(definition: str) -> WordCachingEncoder:
    """One encoder for all tasks of a Python process, which then share the known chunks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return WordCachingEncoder(definition)


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                 text_col: str = "text", id_col: str = "doc_id") -> None:
    """Write the ids of every text, and ``end_id`` after it, as ORC files in ascending id order.

    Columns: ``doc_id``, ``part`` (number of the file's range of ids), ``start`` (ids before the
    document in that range), ``n_tokens`` and ``tokens``. A null text counts as empty. Documents
    with equal ids stay together; a null id comes first. The tokenizer must be a byte-level
    one that adds no space before a text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    kind = documents.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition.value), np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                ids = [encoder.encode(t or "") + end for t in batch.column(1).to_pylist()]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)),
                                                  pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(start + ends - sizes),
                     pa.array(sizes.astype(np.int32)), tokens], ["doc_id", "part", "start", "n_tokens", "tokens"])
                start += int(sizes.sum())

    (documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"doc_id {kind}, part int, start long, n_tokens int, tokens array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", 1000)
     .option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id``, ``start`` among the ids of all files, ``n_tokens``, ``tokens``."""
    files = spark.read.orc(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # one row for each file; without the hint all ids would be shuffled
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "tokens")


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit numbers."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, at = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        sums, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
