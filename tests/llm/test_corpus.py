"""Near-duplicates, mixing, quality, packing, token files and searches against plain versions."""

import os
import random
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from accessrisk.llm import language_id, mixing, nearest, packing, quality, simhash, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(n: int, seed: int = 1) -> list[str]:
    """Made-up texts, with near copies, blank ones and a null."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(300)]
    out = []
    for i in range(n):
        words = draw.choices(vocabulary, k=draw.randint(1, 200))
        if i % 3 and out[-1]:
            words = out[-1].split() + ["end"]
        out.append(" ".join(words))
    return out + ["", " \n\t", None, out[0], "Ünï code   x"]


def plain_simhash(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    rows = list(enumerate(texts(90)))
    prints = {i: plain_simhash(t) for i, t in rows}
    lowest = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(table).collect()}
    assert got == {i: (f"{prints[i]:016x}", lowest[i]) for i in prints}
    kept = {r["doc_id"] for r in simhash.drop_near_duplicates(table).collect()}
    assert kept == set(lowest.values())


def test_crowded_buckets_lose_no_link(spark):
    draw = random.Random(3)
    start = draw.getrandbits(62)
    near = {start ^ sum(1 << b for b in draw.sample(range(62), draw.randint(0, 4))) for _ in range(150)}
    table = spark.createDataFrame([(x,) for x in near], "fingerprint long")
    for limit in (4, 4096):
        links = simhash.linked_fingerprints(table, 4, bucket_limit=limit).collect()
        reach = {x: {x} for x in near}
        for a, b in links:
            merged = reach[a] | reach[b]
            for x in merged:
                reach[x] = merged
        assert all(b in reach[a] for a in near for b in near if (a ^ b).bit_count() <= 4)


def test_quality_measures_match_a_plain_version(spark):
    rows = list(enumerate([*texts(30), "a b c a b c d", "x\nx\n\n \nx", "a a a a a", "one # two ** $%&|<>"]))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["m"] for r in table.select("doc_id", quality.measure(table["text"]).alias("m")).collect()}
    for i, text in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, text


def test_binomial_bound_and_rules_without_labels(spark):
    assert quality.binomial_cdf(0, 10, 0.1) == pytest.approx(0.9 ** 10)
    assert quality.binomial_cdf(1, 10, 0.1) == pytest.approx(0.9 ** 10 + 0.9 ** 9)
    table = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)), None), (2, "short", "en"), (3, None, "en")],
                                  "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.judge(table, labels).collect()} == {
        1: (False, True), 2: (True, False), 3: (True, False)}


def test_rules_act_with_a_few_hundred_good_labels(spark):
    # made-up texts: plain ones, and ones littered with symbols
    plain, littered = (" ".join(f"w{i}{end}" for i in range(60)) for end in ("", "&&&"))
    rows = [(i, plain, lang) for lang, ids in (("de", range(500)), ("es", range(500, 600))) for i in ids]
    rows += [(1000, littered, "de"), (1001, littered, "es")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(600)], "doc_id long, quality int")
    judged = quality.judge(table, labels)
    assert [r["doc_id"] for r in judged.where("not kept").collect()] == [1000]
    assert judged.where("base_failed").count() == 0


def test_all_rules_together_keep_to_the_allowed_share(spark):
    # 2,000 good documents; 0.45% exceed each of three rules, so any two of them are over what can be shown
    shape = {"n_words": 100, "word_chars": 500, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0, "n_lines": 10}
    odd = [{"n_symbols": 300}] * 9 + [{"n_dup_lines": 8}] * 9 + [{"word_chars": 1600}] * 9
    rows = [(i, "en", shape | (odd[i] if i < len(odd) else {})) for i in range(2000)]
    measured = spark.createDataFrame(rows, "doc_id long, stratum string, measures struct<" + ", ".join(f"{k}: long" for k in shape) + ">")
    labels = spark.createDataFrame([(i, 1) for i in range(2000)], "doc_id long, quality int")
    assert [r.asDict() for r in quality.safe_cutoffs(measured, labels).collect()] == [
        {"stratum": "en", "symbols_per_word": 0.5, "repeated_line_share": None, "repeated_word_share": None, "word_length": None}]


def test_source_targets_stop_at_twice_the_source():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.source_targets([0, 10], [5, 2]) == [0.0, 15.0]
    assert mixing.source_targets([], []) == []


def test_block_quotas_are_dealt_exactly():
    dealt = mixing.split_blocks([1000, 10, 0], 7)
    assert dealt.sum(axis=0).tolist() == [1000, 10, 0]
    assert np.ptp(dealt.sum(axis=1)) <= 1


@pytest.mark.parametrize("leaves", [4096, 7])
def test_shards_of_large_mixes_hold_all_sources(spark, leaves):
    sizes = spark.range(60_000).selectExpr("id doc_id", "element_at(array('a', 'b', 'c'), int(id % 3) + 1) source", "10L size")
    plan = mixing.plan_mix(sizes, weights=(1, 1, 1), shard_words=3000, most_leaves=leaves)
    placed = mixing.place_documents(sizes, plan).selectExpr("source", "explode(shards) shard").collect()
    shards = Counter(r["shard"] for r in placed)
    assert len(shards) == {4096: 300, 7: 301}[leaves]
    assert len({tuple(r) for r in placed}) == 3 * len(shards)
    assert max(shards.values()) < 2 * 300


def test_a_mix_reaches_its_targets(spark):
    rows = [(i, ("a", "b", None)[i % 3 if i % 2 else 0], " ".join(["w"] * (i % 17)), "x") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, shard string")
    sizes = mixing.document_sizes(table)
    taken = mixing.place_documents(sizes, mixing.plan_mix(sizes, shard_words=5000)).selectExpr(
        "source", "doc_id", "target", "size * size(shards) taken", "size(shards) times").collect()
    for source in ("a", "b", None):
        own = [r for r in taken if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    mixed = Counter(r["doc_id"] for r in mixing.mix(table, shard_words=5000).collect())
    assert mixed == Counter({r["doc_id"]: r["times"] for r in taken if r["times"]})
    assert mixing.mix(table.limit(0)).columns == table.columns and mixing.mix(table.limit(0)).count() == 0


@pytest.mark.parametrize("sized", [False, True])
def test_packing_keeps_every_word_and_fits(spark, sized):
    rows = [(i, " ".join(f"{i}w{k}" for k in range(n))) for i, n in enumerate([0, 1, 5, 600, 9000, 20000, 511, 512, 513])] + [(90, None), (91, " \n" + "a  b\t" * 9000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    packed = packing.pack(packing.text_pieces(table), packing.spans(table) if sized else None).toPandas()
    for i, text in rows:
        own = packed[packed.doc_id == i].sort_values("start")
        assert "".join(own.text.fillna("")) == (text or "")
    for _, one in packed.groupby("sequence"):
        spans = sorted(zip(one.place, one.place + one.length))
        assert all(b <= c for (_, b), (c, _) in zip(spans, spans[1:]))
        assert spans[-1][1] <= one.capacity.iloc[0] and one.capacity.nunique() == 1
        assert one.capacity.iloc[0] == min(n for n in packing.LENGTHS if n >= one.length.sum())
    assert packing.pack(packing.spans(table.limit(0))).count() == 0


def test_packing_opens_the_cheapest_sequences():
    flat = {"lengths": (10, 100), "cost": lambda n: n + 1}
    # long sequences cost less a word while there is enough to fill them
    assert set(packing.best_fit([9] * 55, **flat)[2]) == {100}
    # nothing fits beside these but in short ones
    assert packing.best_fit([60, 9, 9], lengths=(10, 100), cost=lambda n: n * n)[2].tolist() == [100, 100, 100]
    assert packing.best_fit([9, 9, 9], lengths=(10, 100), cost=lambda n: n * n)[2].tolist() == [10, 10, 10]
    # with production settings several lengths are in use
    draw = random.Random(2)
    sizes = sorted((int(2 ** draw.uniform(3, 13)) for _ in range(3000)), reverse=True)
    sequence, _, capacity = packing.best_fit(sizes)
    each = dict(zip(sequence.tolist(), capacity.tolist()))
    assert len(set(each.values())) >= 4
    assert sum(sizes) > 0.97 * sum(each.values())


def test_token_files_return_the_tokenizer_ids(spark, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    file = f"{folder}/byte_bpe_50k.json"
    rows = list(enumerate([*texts(20), "a  b\n\n c", "x\x1cy \x1f", "<|endoftext|> z", "it's we'll  DON'T", "end. ab.'s über!? (schön), x中. a1. é\u0301. foo\u00a0bar.", " lead", "trail  "]))
    table = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    token_files.write_tokens(table, f"{tmp_path}/ids", file)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.checksums(token_files.read_tokens(spark, f"{tmp_path}/ids")).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t'.,_-()aBzé中1²ª\u00a0\u0301\x1c"), st.characters(exclude_categories=["Cs"]))), max_size=4))
def test_any_text_gets_the_ids_of_the_tokenizer(some):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = small_encoder()
    for text in [*some, " ".join(some)]:
        assert encoder.encode(text) == token_files.encode_whole(encoder.tokenizer, text)


@cache
def small_encoder() -> token_files.WordCachingEncoder:
    """An encoder that soon forgets what it has seen."""
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        return token_files.WordCachingEncoder(f.read(), room=20)


def test_searches_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-40, 40, (900, 6))
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [None] * 6), (1003, [1, 2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = nearest.top_products(table, table.where("vec_id % 50 = 0"), k=5, shard_rows=200, query_rows=5).collect()
    want = []
    for q in range(0, 900, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == want


def test_languages_of_held_out_texts(spark):
    draw = random.Random(9)
    words = {"en": "the of and with that this from have which there".split(), "de": "der die und nicht ein auch über schön wird sich".split()}
    rows = [(i, " ".join(draw.choices(words[lang], k=30)), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(table.where("doc_id < 150"))
    odd = spark.createDataFrame([(900, None, "und"), (901, "", "und"), (902, "12 + 3", "und")], table.schema)
    asked = table.where("doc_id >= 150").union(odd)
    got = asked.select("lang", language_id.identify(asked["text"], model).alias("x")).collect()
    assert all(r["lang"] == r["x"]["lang"] and 0 <= r["x"]["score"] <= 1 for r in got)
    nothing = language_id.fit(table.limit(0))
    assert {r[0]["lang"] for r in asked.select(language_id.identify(asked["text"], nothing)).collect()} == {"und"}


def test_large_vectors_take_part_in_searches(spark):
    rows = [(0, [1, 3]), (1, [1 << 40, 5]), (2, [1 << 40, 7]), (3, [9, 9]), (4, [-(1 << 40), 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = nearest.top_products(table, table.where("vec_id = 0"), k=4).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, (1 << 40) + 21), (1, (1 << 40) + 15), (3, 36), (4, 3 - (1 << 40))]


def test_quality_rules_take_any_extra_column(spark):
    table = spark.createDataFrame([(i, "good words here " * 30, "en", "a", 1) for i in range(3)],
                                  "doc_id long, text string, lang string, stratum string, limits int")
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    judged = quality.judge(table, labels)
    assert set(table.columns) <= set(judged.columns)
    assert {(r["stratum"], r["limits"]) for r in judged.collect()} == {("a", 1)}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_crowded_buckets_lose_no_link_at_any_radius(spark, radius):
    draws = np.random.default_rng(radius)
    prints = {4, 10, 12, 14} | {int(x) for x in draws.integers(0, 1 << 9, 40) * 8}
    table = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    links = [tuple(r) for r in simhash.linked_fingerprints(table, radius, bucket_limit=1).collect()]
    assert all((a ^ b).bit_count() <= radius for a, b in links)

    def sets(pairs):
        of = {x: {x} for x in prints}
        for a, b in pairs:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for x in of[b]:
                    of[x] = of[a]
        return {frozenset(x) for x in of.values()}

    assert sets(links) == sets((a, b) for a in prints for b in prints if (a ^ b).bit_count() <= radius)
