"""Token ids of a SentencePiece vocabulary built by merges, and the texts that ids stand for.

A text starts as single characters. An agenda holds every adjacent pair that together is a piece
of the vocabulary; the best-scored pair, the leftmost among equals, is joined first and
brings its new neighbours onto the agenda. What the vocabulary lacks becomes one id a byte.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

#: SentencePiece's sign for a space.
SPACE = "▁"
#: Ways to cut a text into chunks, finest first: letters apart from all else, words with what
#: follows them, and whole texts. Each decides by the two characters at a place.
CHUNKS = (rf"{SPACE}*[^\W\d_²³¹]+|{SPACE}*(?:[^\w{SPACE}]|[\d_²³¹])+|{SPACE}+", rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s:.+)")
#: Documents encoded at a time.
ROWS = 500


def merge(text: str, cost: dict[str, float]) -> list[str]:
    """The pieces of ``text``, joined in ascending order of ``cost``; ties go to the left."""
    parts, end = list(text), len(text)
    head = list(range(end))  # where the part starts whose last character is here
    agenda = [(cost[pair], i, pair) for i, pair in enumerate(map(add, parts, parts[1:])) if pair in cost]
    heapify(agenda)
    while agenda:
        _, at, whole = heappop(agenda)
        middle, after = at + len(parts[at]), at + len(whole)
        if middle == at or middle >= after or middle + len(parts[middle]) != after:
            continue  # one of the two has been joined to another part since
        parts[at], parts[middle], head[after - 1] = whole, "", at
        if after < end and (pair := whole + parts[after]) in cost:
            heappush(agenda, (cost[pair], at, pair))
        if at and (pair := parts[head[at - 1]] + whole) in cost:
            heappush(agenda, (cost[pair], head[at - 1], pair))
    return [part for part in parts if part]


class PieceEncoder:
    """Encodes texts chunk by chunk and remembers the ids of the latest chunks.

    Texts are cut only where no piece of the vocabulary reaches across, so that the chunks' ids
    add up to the text's. Each new chunk is compared with the library's own encoding.
    """

    def __init__(self, model: bytes, room: int = 400_000):
        self.library = library = SentencePieceProcessor(model_proto=model)
        names = [library.id_to_piece(i) for i in range(len(library))]
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, self.bytes)):
            raise ValueError("the vocabulary has no pieces for single bytes")
        own = [i for i in range(len(library)) if not (
            library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {names[i]: i for i in own}
        self.cost = {names[i]: -library.get_score(i) for i in own}
        pairs = {a + b for name in self.ids for a, b in zip(name, name[1:])}
        self.chunks = next(c for c in map(re.compile, CHUNKS) if all(c.fullmatch(pair) for pair in pairs)).findall
        # a character in no piece, which keeps chunks apart that the library encodes together
        self.wall = next(c for c in map(chr, range(1, 0x3000)) if not any(c in name for name in names) and c in library.normalize(c))
        self.room, self.known, self.older = room, {}, {}

    def _ids(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for piece in merge(chunk, self.cost):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += (self.bytes[b] for b in piece.encode())
        return ids

    def _learn(self, chunks: set[str]) -> None:
        """Make the ids of all ``chunks`` known; the longest unused ones are forgotten."""
        if len(self.known) > self.room:
            self.older, self.known = self.known, {}
        missing = chunks - self.known.keys()
        self.known.update((c, self.older[c]) for c in missing & self.older.keys())
        new = list(missing - self.older.keys())
        ids = list(map(self._ids, new))
        expected = self.library.encode(self.wall + self.wall.join(new))
        wall = list(map(self.bytes.__getitem__, self.wall.encode()))
        if new and expected[-sum(map(len, ids)) - len(wall) * len(new):] != list(chain.from_iterable(wall + i for i in ids)):
            raise ValueError("the library encodes these texts differently; is the vocabulary built by merges?")
        self.known.update((c, array("I", i).tobytes()) for c, i in zip(new, ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text between the begin and end ids, as unsigned 32-bit integers."""
        chunks = [self.chunks(self.library.normalize(text)) for text in texts]
        self._learn(set(chain.from_iterable(chunks)))
        begin, end = (array("I", [i]).tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return [begin + b"".join(map(self.known.__getitem__, c)) + end for c in chunks]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each sequence of ids."""
        return self.library.decode([np.frombuffer(i, np.uint32).tolist() for i in ids], num_threads=1)


@cache
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python process, which then share the known chunks."""
    return PieceEncoder(model)


def _convert(table: DataFrame, model_file: str, work: str, kept: int, result: T.StructField) -> DataFrame:
    """The first ``kept`` columns of ``table`` with what the encoder's method ``work`` makes of the second."""
    with open(model_file, "rb") as f:
        model = table.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([*table.schema.fields[:kept], result])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert_all = getattr(_encoder(model.value), work)
        kind = pa.binary() if isinstance(result.dataType, T.BinaryType) else pa.string()
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                made = pa.array(convert_all(batch.column(1).to_pylist()), kind)
                yield pa.RecordBatch.from_arrays([*batch.columns[:kept], made], schema.names)

    return table.mapInArrow(convert, schema)


def encode(documents: DataFrame, model_file: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``ids`` of every text, begin and end ids included.

    ``ids`` is binary: little-endian unsigned 32-bit integers, as training jobs read them. A null
    text counts as empty and gives the begin and end ids only. Repeated rows stay.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return _convert(texts, model_file, "encode", 1, T.StructField("ids", T.BinaryType()))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` with the ``text`` they stand for.

    Ids of no text, such as the end id, vanish. Null ids give an empty text.
    """
    ids = encoded.select("doc_id", F.coalesce(F.col("ids"), F.lit(b"")).alias("ids"))
    return _convert(ids, model_file, "decode", 2, T.StructField("text", T.StringType()))
