"""Language identification with character language models.

One interpolated Kneser-Ney model per language gives the cost of a text in nats a character;
the language with the lowest cost wins. The n-grams of all languages share one sorted array of
64-bit hashes per order, with a column of log-probabilities for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessrisk.llm.common import small_table
from accessrisk.session import materialise

ORDER = 4
#: Stands between texts and, ORDER - 1 times, before each; never part of a text.
EDGE = 1
BLANK = 32
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """What scoring needs; ``grams[k]`` holds the n-grams of k + 1 characters.

    ``keys`` are sorted hashes, ``first`` the place of the first key for each leading 16 bits,
    ``cost`` minus the log-probability of the n-gram's last character, and ``back`` minus the
    log-weight of shorter n-grams after the n-gram as a context. ``cost`` and ``back`` have a
    column for each language. ``centre``, ``spread`` and ``limit`` calibrate rejection,
    ``sharpness`` the score.
    """

    languages: list[str]
    grams: list[dict[str, np.ndarray]]
    unseen: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    limit: np.ndarray
    sharpness: float = 1.0


@cache
def _folding() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter."""
    fold = np.full(0x110000, BLANK, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            fold[i] = ord(low) if len(low) == 1 else i
    return fold


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The folded characters of all texts, with edges around them, and where each text starts.

    Runs of other characters than letters count as one blank.
    """
    edge = chr(EDGE) * (ORDER - 1)
    joined = np.frombuffer((edge + edge.join(texts) + chr(EDGE)).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths + (ORDER - 1) * np.arange(1, len(texts) + 1)
    chars = _folding()[joined]
    chars[-1] = EDGE
    for i in range(1, ORDER):
        chars[starts - i] = EDGE
    keep = np.r_[True, (chars[1:] != BLANK) | (chars[:-1] != BLANK)]
    return chars[keep], (np.cumsum(keep) - keep)[starts]


def _hashes(chars: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` characters that end at each place from ORDER - 1 on."""
    h = np.full(len(chars) - ORDER + 1, n, np.uint64)
    for i in range(n - 1, -1, -1):
        h = (h ^ chars[ORDER - 1 - i:len(chars) - i]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def _find(table: dict[str, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted keys, or -1."""
    keys, first = table["keys"], table["first"]
    top = (wanted >> np.uint64(48)).astype(np.int64)
    at, found = first[top], np.full(len(wanted), -1, np.int64)
    open_ = np.arange(len(wanted))
    end = first[top + 1]
    while len(open_):
        open_ = open_[at[open_] < end[open_]]
        here = keys[at[open_]]
        found[open_[here == wanted[open_]]] = at[open_[here == wanted[open_]]]
        open_ = open_[here < wanted[open_]]
        at[open_] += 1
    return found


def _costs(model: LanguageModel, chars: np.ndarray) -> np.ndarray:
    """The cost of each character from ORDER - 1 on, by language."""
    hashes = _hashes(chars, ORDER)
    places = _find(model.grams[ORDER - 1], hashes)
    cost = model.grams[ORDER - 1]["cost"][places]
    missing = np.flatnonzero(places < 0)
    total = np.zeros((len(missing), len(model.languages)), np.float32)
    for n in range(ORDER - 1, 0, -1):
        if not len(missing):
            break
        # windows of the missing places alone, so that shorter n-grams are hashed only there
        windows = chars[missing[:, None] + np.arange(ORDER)]
        context = _find(model.grams[n - 1], _window_hashes(windows[:, ORDER - 1 - n:ORDER - 1]))
        total += np.where(context[:, None] >= 0, model.grams[n - 1]["back"][context], 0)
        places = _find(model.grams[n - 1], _window_hashes(windows[:, ORDER - n:]))
        hit = places >= 0
        cost[missing[hit]] = total[hit] + model.grams[n - 1]["cost"][places[hit]]
        missing, total = missing[~hit], total[~hit]
    cost[missing] = total + model.unseen
    return cost


def _window_hashes(windows: np.ndarray) -> np.ndarray:
    """``_hashes`` of n-grams given as rows."""
    h = np.full(len(windows), windows.shape[1], np.uint64)
    for column in windows.T:
        h = (h ^ column) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def entropies(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its mean cost a character by language, its scored characters and its letters.

    Whole texts are scored; long ones go in pieces that bound the memory.
    """
    room = max(1 << 14, (1 << 22) // len(model.languages))
    pieces = [(i, t[a:a + room]) for i, t in enumerate(texts) for a in range(0, max(len(t), 1), room)]
    total, counts = np.zeros((len(texts), len(model.languages))), np.zeros((len(texts), 2), np.int64)
    while pieces:
        sizes = np.cumsum([len(p) for _, p in pieces[:room]])
        n = max(1, int(np.searchsorted(sizes, room, "right")))
        chars, starts = _characters([p for _, p in pieces[:n]])
        cost, scored = _costs(model, chars), chars[ORDER - 1:]
        cost[scored == EDGE] = 0
        owner, starts = [i for i, _ in pieces[:n]], starts - ORDER + 1
        np.add.at(total, owner, np.add.reduceat(cost, starts, axis=0, dtype=np.float64))
        np.add.at(counts, owner, np.add.reduceat(
            np.column_stack([scored != EDGE, scored > BLANK]).astype(np.int64), starts, axis=0))
        pieces = pieces[n:]
    return total / np.maximum(counts[:, :1], 1), counts[:, 0], counts[:, 1]


def kneser_ney(languages: list[str], grams: np.ndarray, language: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """The models from the counts of full-length n-grams (rows of code points) by language number."""
    n_lang = len(languages)
    tables: list[dict[str, np.ndarray]] = [{} for _ in range(ORDER)]
    hashes, first, inverse = np.unique(_window_hashes(grams), return_index=True, return_inverse=True)
    rows, count = grams[first], np.zeros((len(first), n_lang))
    np.add.at(count, (inverse, language), counts)
    links = []
    for n in range(ORDER, 0, -1):
        tables[n - 1] = {"keys": hashes, "count": count}
        if n == 1:
            break
        # shorter n-grams: every end, counted by its different beginnings, and every context
        short = np.concatenate([rows[:, 1:], rows[:, :-1]])
        shorter, first, inverse = np.unique(_window_hashes(short), return_index=True, return_inverse=True)
        end, context = inverse[:len(rows)], inverse[len(rows):]
        fewer = np.zeros((len(shorter), n_lang))
        np.add.at(fewer, end, count > 0)
        links.append((end, context))
        hashes, rows, count = shorter, short[first], fewer
    for n in range(1, ORDER + 1):
        table = tables[n - 1]
        count = table.pop("count")
        once, twice = (count == 1).sum(axis=0), (count == 2).sum(axis=0)
        discount = np.clip(np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5), 0.1, 0.9)
        if n == 1:
            total = np.maximum(count.sum(axis=0), 1)
            rest = np.maximum(discount * (count > 0).sum(axis=0) / total, 1e-6) / (len(count) + 1)
            chance, unseen = np.maximum(count - discount, 0) / total + rest, -np.log(rest)
        else:
            end, context = links[ORDER - n]
            shorter = tables[n - 2]
            total, kinds = np.zeros_like(shorter["chance"]), np.zeros_like(shorter["chance"])
            np.add.at(total, context, count)
            np.add.at(kinds, context, count > 0)
            back = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            chance = np.maximum(count - discount, 0) / np.maximum(total[context], 1) + back[context] * shorter["chance"][end]
            shorter["back"] = -np.log(back).astype(np.float32)
        table["chance"] = chance
    for table in tables:
        table["cost"] = -np.log(table.pop("chance")).astype(np.float32)
        table["first"] = np.searchsorted(table["keys"] >> np.uint64(48), np.arange((1 << 16) + 1)).astype(np.int64)
    none = np.zeros(n_lang)
    return LanguageModel(languages, tables, unseen.astype(np.float32), none, none + 1, none + np.inf)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        sample_rows: int = 2000, max_grams: int = 300_000) -> LanguageModel:
    """Models of all languages in ``labelled``, from up to ``sample_rows`` texts of each.

    The texts with the lowest id hashes are taken; a quarter of them calibrates and the others are
    counted. Of each language the ``max_grams`` most frequent n-grams are kept, which bounds
    the model. Rows without text or language are left out; with no row left the model has no
    language and finds every text unknown.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).cast("string").alias("id"),
                           F.xxhash64(F.col(id_col).cast("string")).alias("place")).where("lang is not null")
    lowest = (rows.select("lang", "place")
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
              .where(F.col("n") <= sample_rows).groupBy("lang").agg(F.max("place").alias("last")).orderBy("lang").collect())
    languages = [r["lang"] for r in lowest]
    if not languages:
        none = np.zeros(0)
        return LanguageModel([], [], none, none, none, none)
    limits = small_table(spark, [{"lang": r["lang"], "last": r["last"], "language": i} for i, r in enumerate(lowest)],
                         "lang string, last long, language int")
    sample = (rows.join(F.broadcast(limits), "lang").where("place <= last and text is not null")
              .dropDuplicates(["id", "language"]).select("language", "text", (F.pmod("place", F.lit(4)) == 0).alias("calibrates")))
    sample = materialise(sample, "language-sample")
    counted = (sample.where("not calibrates").mapInPandas(_count_grams, "language int, gram string, n long")
               .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    grams = counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= max_grams).toPandas()
    codes = np.frombuffer("".join(grams["gram"]).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
    if not len(codes):
        codes, grams = np.full((1, ORDER), BLANK), pd.DataFrame({"language": [0], "n": [1]})
    model = kneser_ney(languages, codes, grams["language"].to_numpy(), grams["n"].to_numpy())
    return _calibrated(model, sample.where("calibrates"))


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            chars, _ = _characters(list(texts))
            _, first, n = np.unique(_hashes(chars, ORDER), return_index=True, return_counts=True)
            windows = chars[first[:, None] + np.arange(ORDER)]
            kept = windows[:, -1] != EDGE
            joined = windows[kept].tobytes().decode("utf-32-le")
            yield pd.DataFrame({"language": language, "n": n[kept],
                                "gram": [joined[i:i + ORDER] for i in range(0, len(joined), ORDER)]})[["language", "gram", "n"]]


def _calibrated(model: LanguageModel, sample: DataFrame, accepted: float = 0.995) -> LanguageModel:
    """The model with the limits that let through the share ``accepted`` of known texts.

    A language with fewer than 20 texts to calibrate on rejects nothing.
    """
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cost, size, letters = entropies(shared.value, list(batch["text"]))
            yield pd.DataFrame({"language": batch["language"], "size": size, "cost": list(cost)})[letters > 0]

    known = sample.mapInPandas(measure, "language int, size long, cost array<double>").toPandas()
    if not len(known):
        return model
    cost, size, own = np.stack(known["cost"]), known["size"].to_numpy(), known["language"].to_numpy()
    for i in range(len(model.languages)):
        mine = own == i
        if mine.sum() >= 20:
            model.centre[i] = np.average(cost[mine, i], weights=size[mine])
            off = (cost[mine, i] - model.centre[i]) * np.sqrt(size[mine])
            model.spread[i] = max(off.std(), 1e-6)
            model.limit[i] = np.quantile(off / model.spread[i], accepted)
    model.sharpness = min((2.0 ** -i for i in range(12)), key=lambda s: -np.log(np.maximum(
        _chances(cost, size, s)[np.arange(len(own)), own], 1e-12)).mean())
    return model


def _chances(cost: np.ndarray, size: np.ndarray, sharpness: float) -> np.ndarray:
    """The probability of each language, given the costs of a text."""
    weight = np.exp(-(cost - cost.min(axis=1, keepdims=True)) * size[:, None] * sharpness)
    return weight / weight.sum(axis=1, keepdims=True)


def identify(text: Column, model: LanguageModel) -> Column:
    """The language of a text: a struct of ``lang``, ``score``, ``entropy`` and ``accepted``.

    ``score`` is the chosen language's probability among the known ones. ``accepted`` is false
    if the text costs more than nearly all calibration texts of that language do, as texts in
    an unknown language or no language would. A null text, or one without a letter, is ``und``
    with score 0 and not accepted. Equal costs go to the first language in code point order.
    """
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, entropy double, accepted boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "entropy": np.nan, "accepted": False}, index=range(len(texts)))
        if not known.languages or not len(texts):
            return out
        cost, size, letters = entropies(known, [t or "" for t in texts])
        best = cost.argmin(axis=1)
        at = np.arange(len(texts)), best
        off = (cost[at] - known.centre[best]) * np.sqrt(size) / known.spread[best]
        some = letters > 0
        out.loc[some, "lang"] = np.array(known.languages, object)[best[some]]
        out.loc[some, "score"] = _chances(cost, size, known.sharpness)[at][some]
        out.loc[some, "entropy"] = cost[at][some]
        out["accepted"] = some & (off <= known.limit[best])
        return out

    return of(text)
