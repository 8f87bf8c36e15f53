"""Resampling, ranked search and SentencePiece ids against plain versions."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accessrisk.llm import lexical, pieces, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def texts(n: int, seed: int) -> list[str | None]:
    """Made-up texts with repeats, odd signs, blank ones and a null."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abÄéß漢Z09", k=draw.randint(1, 3))) for _ in range(60)]
    out = [draw.choice([" ", "-", "\n"]).join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(n)]
    return out + out[:5] * 6 + ["", " .!", None, "once " * 3000]


def table(spark, rows: list[str | None], key: str = "doc_id"):
    # extra columns with names that the operations use themselves
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(rows)], f"{key} long, text string, n long, ids string").repartition(3)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_a_plain_version(spark, longest):
    documents, wanted = texts(80, 1), texts(10, 2)

    def buckets(text: str | None) -> list[int]:
        found = words(text)
        runs = (" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1))
        return [zlib.crc32(run.encode()) % 50 for run in runs]

    s, t = (Counter(b for text in side for b in buckets(text)) for side in (documents, wanted))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected, fit = {}, []
    for i, text in enumerate(documents):
        weight = sum(gain[b] for b in buckets(text))
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(buckets(text)), weight, score, None]
        if len(words(text)) >= 20:
            fit.append((-score, i))
    for rank, (_, i) in enumerate(sorted(fit)[:len(fit) * 30 // 100], 1):
        expected[i][3] = rank
    weighed = resampling.weigh(table(spark, documents), table(spark, wanted), longest, 50)
    got = resampling.draw(weighed, percent=30, seed=7).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert len(got) == len(documents)
    assert {r[0]: list(r[1:]) for r in got} == expected


def test_resampling_returns_whole_documents_and_takes_empty_tables(spark):
    rows = texts(60, 3)
    documents = table(spark, rows)
    drawn = resampling.resample(documents, documents.limit(3), percent=20)
    assert drawn.columns == documents.columns
    assert drawn.distinct().count() == drawn.count() == sum(len(words(t)) >= 20 for t in rows) * 20 // 100
    assert resampling.resample(documents.limit(0), documents.limit(0)).count() == 0


def plain_search(documents: list[str | None], asked: str | None, k: int) -> list[tuple[int, int]]:
    bags = {i: Counter(words(t)) for i, t in enumerate(documents) if words(t)}
    n_documents, n_words = len(bags), sum(b.total() for b in bags.values())
    df = Counter(word for bag in bags.values() for word in bag)
    scores = {}
    for i, bag in bags.items():
        m = 100 - 25 + 25 * bag.total() * n_documents // n_words
        scores[i] = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 12 * m))
                        for w in words(asked) if w in bag)
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("cells", [lexical.CELLS, 200])
def test_search_matches_a_plain_version(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical, "CELLS", cells)  # the small size makes many blocks and batches
    documents, items = texts(80, 1), texts(6, 1)[:9] + ["nowhere", None, ""]
    found = lexical.search(table(spark, documents), table(spark, items, "item_id"), k=4).orderBy("item_id", "rank").collect()
    for i, asked in enumerate(items):
        hits = [r for r in found if r["item_id"] == i]
        assert [(r["doc_id"], r["score"]) for r in hits] == plain_search(documents, asked, 4)
        assert [r["rank"] for r in hits] == list(range(1, len(hits) + 1))


def test_search_takes_empty_tables(spark):
    some, none = table(spark, ["a b"]), table(spark, [None])
    for documents, items in ((some.limit(0), some), (none, some), (some, none), (some, some.limit(0))):
        assert lexical.search(documents, items.withColumnRenamed("doc_id", "item_id")).count() == 0


@pytest.fixture(scope="module")
def model_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def encoder(model_file) -> pieces.PieceEncoder:
    with open(model_file, "rb") as f:
        return pieces.PieceEncoder(f.read(), room=50)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(" ▁ab.the,ing\n\t²1½_é漢😀\x00​") | st.characters(exclude_categories=["Cs"]))))
def test_any_text_gets_the_ids_of_the_library(encoder, some):
    expected = encoder.library.encode(some, add_bos=True, add_eos=True)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(some)] == expected


def test_merges_take_the_best_pair_first_and_the_left_of_equals():
    assert pieces.merge("abab", {"ab": 2, "ba": 1}) == ["a", "ba", "b"]
    assert pieces.merge("aaa", {"aa": 1}) == ["aa", "a"]
    assert pieces.merge("abc", {"ab": 2, "bc": 1, "abc": 0}) == ["abc"]
    assert pieces.merge("", {}) == []


def test_pieces_of_a_table_come_back_as_text(spark, model_file, encoder):
    rows = [*texts(40, 5), "a" * 20_000, "  two  spaces ", "\x00\n"]
    encoded = pieces.encode(table(spark, rows), model_file)
    decoded = {r["doc_id"]: r for r in pieces.decode(encoded, model_file).collect()}
    for i, text in enumerate(rows):
        ids = encoder.library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(decoded[i]["ids"], "<u4").tolist() == ids
        assert decoded[i]["text"] == encoder.library.decode(ids) == (text or "")
    assert pieces.encode(table(spark, rows).limit(0), model_file).count() == 0
