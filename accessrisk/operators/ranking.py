"""Global ranks over the whole table, without funnelling it through one task.

Exact ranks: count rows per distinct value (a map-side combined
aggregation), split the distinct values into range buckets of bounded size
using approximate quantile boundaries, take running totals inside each bucket
(one window partition per bucket) and add each bucket's offset from a
bucket-total table that has at most ``max_buckets`` rows. Each distinct value
then knows how many rows lie below it; events get their rank by a join on the
value, salted for values that hold a large share of the rows.

Approximate ranks: one quantile sketch over the whole column gives a fixed
grid of boundaries; every event finds its segment by binary search
(``Bucketizer``) and a broadcast lookup of at most grid-size rows. No shuffle
of the event table at all.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.functions import rnd
from accessrisk.operators.joins import dimension_join
from accessrisk.session import materialise

def _bucketize(df: DataFrame, col: str, splits: list[float], out: str) -> DataFrame:
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    as_double = f"{out}_value"
    b = Bucketizer(splits=splits, inputCol=as_double, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(as_double, F.col(col).cast("double"))).drop(as_double)


def _bucket_splits(df: DataFrame, col: str, distinct: int, rows_per_bucket: int,
                   max_buckets: int) -> list[float]:
    buckets = min(max(math.ceil(distinct / rows_per_bucket), 1), max_buckets)
    if buckets <= 1:
        return [-math.inf, math.inf]
    probs = [k / buckets for k in range(1, buckets)]
    q = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, 10 * buckets)
               .alias("q")).first()["q"] or []
    return [-math.inf] + sorted({float(v) for v in q if math.isfinite(v)}) + [math.inf]


def rank_weighted(df: DataFrame, col: str, weight: str, *, rows_per_bucket: int = 1_000_000,
                  max_buckets: int = 4096) -> tuple[DataFrame, int]:
    """Add ``_rank_n`` (total weight of rows with this value) and ``_rank_below`` (weight of
    smaller values) to every row of a table whose rows carry a weight; returns the table and the total weight.

    Rows are range-bucketed on the value; running sums run inside each bucket
    and bucket offsets come from a table of at most ``max_buckets`` rows.
    """
    stats = df.agg(F.sum(weight).alias("w"), F.approx_count_distinct(col, 0.02).alias("d")).first()
    total, distinct = int(stats["w"] or 0), int(stats["d"] or 0)
    splits = _bucket_splits(df, col, distinct, rows_per_bucket, max_buckets)
    bucketed = _bucketize(df.where(F.col(col).isNotNull()), col, splits, "_bucket")
    totals = bucketed.groupBy("_bucket").agg(F.sum(weight).alias("_bucket_n"))
    # at most max_buckets rows: a single ordered window is cheap here
    offsets = totals.withColumn(
        "_offset",
        F.sum("_bucket_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
        - F.col("_bucket_n"),
    ).select("_bucket", "_offset")
    upto = Window.partitionBy("_bucket").orderBy(col).rangeBetween(Window.unboundedPreceding, 0)
    peers = Window.partitionBy("_bucket", col)
    ranked = (bucketed.join(F.broadcast(offsets), "_bucket")
              .withColumn("_rank_n", F.sum(weight).over(peers).cast("bigint"))
              .withColumn("_rank_below",
                          (F.col("_offset") + F.sum(weight).over(upto) - F.col("_rank_n"))
                          .cast("bigint"))
              .drop("_bucket", "_offset"))
    return ranked, total


def value_ranks(df: DataFrame, col: str, **opts) -> DataFrame:
    """Per distinct non-NULL value of ``col``: ``n`` rows holding it and ``below`` rows smaller.

    Rows are first collapsed to one per value (map-side combined), so a value
    held by a third of the table is still one row in the ranking windows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_w"))
    ranked, _ = rank_weighted(counts, col, "_w", **opts)
    return ranked.select(col, F.col("_rank_n").alias("n"), F.col("_rank_below").alias("below"))


def exact_quantile(df: DataFrame, col: str, q: float, weight: str | None = None) -> float | None:
    """Quantile ``q`` of ``col`` with linear interpolation between order statistics
    (each row counted ``weight`` times when given)."""
    if weight is None:
        ranks = value_ranks(df, col)
    else:
        ranked, _ = rank_weighted(df, col, weight)
        ranks = ranked.select(col, F.col("_rank_n").alias("n"),
                              F.col("_rank_below").alias("below")).distinct()
    n = ranks.agg(F.sum("n")).first()[0]
    if not n:
        return None
    h = (n - 1) * q
    lo, hi = int(math.floor(h)), min(int(math.floor(h)) + 1, n - 1)
    picks = (ranks.where(((F.col("below") <= lo) & (F.col("below") + F.col("n") > lo)) |
                         ((F.col("below") <= hi) & (F.col("below") + F.col("n") > hi)))
             .select(col, "below", "n").collect())

    def at(k: int) -> float:
        for r in picks:
            if r["below"] <= k < r["below"] + r["n"]:
                return float(r[col])
        raise AssertionError("rank not covered")

    v_lo, v_hi = at(lo), at(hi)
    return v_lo + (h - lo) * (v_hi - v_lo)


def _risk_columns(fraction: F.Column) -> dict:
    base = F.lit(100.0) * F.pow(fraction, F.lit(config.RISK_POWER))
    return {"base_risk": base, "ml_score": rnd(base, 2)}


def percentile_risk(scores: DataFrame, score_col: str = "anomaly_score", *,
                    weight: str | None = None, **rank_opts) -> DataFrame:
    """Add ``base_risk`` = 100 (r/n)^2.5 with r the average 1-based rank over the whole table.

    With ``weight``, each row of ``scores`` stands for that many events (a
    distinct feature vector and its event count) and is ranked in place.
    Without it, scores are collapsed per value, ranked, and joined back.
    """
    if weight is not None:
        ranked, n_total = rank_weighted(scores, score_col, weight, **rank_opts)
        ranked = ranked.withColumnsRenamed({"_rank_n": "_n", "_rank_below": "_below"})
    else:
        ranks = value_ranks(scores, score_col, **rank_opts) \
            .withColumnsRenamed({"n": "_n", "below": "_below"})
        n_total = ranks.agg(F.sum("_n")).first()[0] or 0
        ranked = dimension_join(scores, ranks, [score_col], weight="_n")
    avg_rank = F.col("_below") + (F.col("_n") + F.lit(1)) / F.lit(2.0)
    return ranked.withColumns(_risk_columns(avg_rank / F.lit(float(max(n_total, 1))))) \
                 .drop("_n", "_below")


def risk_steps(counts: DataFrame, score_col: str = "anomaly_score", *, weight: str = "n", **rank_opts) -> list:
    """The exact ``percentile_risk`` as steps: each begins at a score and has one ``base_risk``.

    ``counts`` has every score with its number of events. All rounded figures made from a risk --
    ``ml_score``, and the risk score after whole points are added -- can only change at multiples of
    0.005. Scores whose risks lie between two multiples share a step, and a risk on a multiple has its own,
    so the figures come out as from each score's own risk. That is some 20,000 steps whatever the table size.
    """
    fine = F.col("base_risk") * F.lit(200.0)
    edge = (F.abs(fine - F.rint(fine)) < 1e-7) & (F.rint(fine) > 0)
    steps = (percentile_risk(counts, score_col, weight=weight, **rank_opts)
             .groupBy(F.floor(fine).alias("_cell"), F.when(edge, F.col("base_risk")).alias("_edge"))
             .agg(F.min(score_col).alias("score"), F.min("base_risk").alias("base_risk")))
    return sorted((r["score"], r["base_risk"]) for r in steps.select("score", "base_risk").collect())


def apply_risk_steps(scores: DataFrame, steps: list, score_col: str = "anomaly_score") -> DataFrame:
    """Add the ``base_risk`` of each score's step, and its ``ml_score``; the rows stay where they are."""
    table = scores.sparkSession.createDataFrame([(float(i), risk) for i, (_, risk) in enumerate(steps)],
                                                "_step double, base_risk double")
    zero = F.when(F.col(score_col) == 0, F.lit(0.0)).otherwise(F.col(score_col))  # -0.0 is the same score
    placed = _bucketize(scores.withColumn("_score", zero), "_score", [-math.inf, *(s for s, _ in steps[1:]), math.inf], "_step")
    return (placed.join(F.broadcast(table), "_step", "left").drop("_step", "_score")
            .withColumn("ml_score", rnd(F.col("base_risk"), 2)))


def nightly_rank(scores: DataFrame, night: str, score_col: str = "anomaly_score", *,
                 rows_per_bucket: int = 1_000_000, max_buckets: int = 4096) -> DataFrame:
    """``percentile_risk`` of every event among the events of its own and all earlier nights.

    Nights are numbered. For each bit of the numbers, nights that agree in the higher bits form a
    block, in which those with the bit set come after those without it: two nights are compared
    in exactly one block. Running counts over a block's scores therefore add up to the rank.
    Blocks are cut into score ranges, so no task holds one whole.
    """
    counts = scores.groupBy(night, score_col).agg(F.count(F.lit(1)).alias("_w"))
    # one row a night
    by_night = Window.orderBy(night).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nights = scores.groupBy(night).agg(F.count(F.lit(1)).alias("_here")).select(
        night, F.row_number().over(by_night).alias("_night"), F.sum("_here").over(by_night).alias("_total"))
    counts = materialise(counts.join(F.broadcast(nights), night), "night_counts")
    last, distinct = counts.agg(F.max("_night"), F.count(F.lit(1))).first()
    bits = int(last or 0).bit_length()
    splits = _bucket_splits(counts, score_col, distinct, rows_per_bucket, max_buckets)
    number = F.col("_night")
    def level(bit: int, block: F.Column, counts: F.Column, asks: F.Column) -> F.Column:
        return F.struct(F.lit(bit).alias("level"), block.alias("block"), counts.alias("counts"), asks.alias("asks"))

    levels = [level(-1, number, F.lit(True), F.lit(True))]  # the night itself
    for bit in range(bits):
        later = F.shiftright(number, bit) % 2 == 1
        levels.append(level(bit, F.shiftright(number, bit + 1), ~later, later))
    rows = _bucketize(counts, score_col, splits, "_bucket").select("*", F.inline(F.array(*levels)))
    rows = rows.withColumn("_counted", F.when(F.col("counts"), F.col("_w")).otherwise(0))
    block = ["level", "block"]
    totals = rows.groupBy(*block, "_bucket").agg(F.sum("_counted").alias("_sum"))
    before = Window.partitionBy(*block).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*block, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    upto = Window.partitionBy(*block, "_bucket").orderBy(score_col).rangeBetween(Window.unboundedPreceding, 0)
    peers = Window.partitionBy(*block, "_bucket", score_col)
    ranked = (rows.withColumns({"_upto": F.sum("_counted").over(upto), "_equal": F.sum("_counted").over(peers)})
              .where("asks").join(totals, [*block, "_bucket"])
              .groupBy(night, score_col).agg(F.sum(F.col("_offset") + F.col("_upto") - F.col("_equal")).alias("_below"),
                                             F.sum("_equal").alias("_n"), F.max("_total").alias("_total"), F.max("_w").alias("_w")))
    fraction = (F.col("_below") + (F.col("_n") + F.lit(1)) / F.lit(2.0)) / F.col("_total")
    return dimension_join(scores, ranked.select(night, score_col, "_w", *(c.alias(n) for n, c in _risk_columns(fraction).items())),
                          [night, score_col], weight="_w").drop("_w")


def score_distribution(scores: DataFrame, score_col: str = "anomaly_score", *, grid: int = 2000,
                   accuracy: int = 100_000) -> tuple[DataFrame, list[float], int]:
    """A frozen, compact picture of a score distribution: one quantile sketch pass.

    Returns a lookup table of at most grid + 2 rows (segment, boundary, the
    rank fraction of a score equal to the boundary, and of a score strictly
    above it), the Bucketizer splits, and the number of scores.
    """
    probs = [i / grid for i in range(grid + 1)]
    stats = scores.agg(F.count(F.lit(1)).alias("n"),
                       F.percentile_approx(F.col(score_col).cast("double"), probs, accuracy)
                       .alias("q")).first()
    n = int(stats["n"] or 0)
    quantiles = [float(v) for v in (stats["q"] or [])]
    first_i: dict[float, int] = {}
    last_i: dict[float, int] = {}
    for i, v in enumerate(quantiles):
        first_i.setdefault(v, i)
        last_i[v] = i
    values = sorted(first_i)
    rows = [(0.0, None, None, 0.5 / grid)]
    for b, v in enumerate(values, start=1):
        rows.append((float(b), v, (first_i[v] + last_i[v]) / (2.0 * grid), (last_i[v] + 0.5) / grid))
    table = scores.sparkSession.createDataFrame(
        rows, "segment double, boundary double, p_exact double, p_gap double")
    return table, [-math.inf] + values + [math.inf], n


def weighted_distribution(scores: DataFrame, weight: str, score_col: str = "anomaly_score", *, grid: int = 2000) -> DataFrame:
    """A score distribution as a table to save, from rows that each stand for ``weight`` events.

    At most ``grid`` + 1 rows: every score that opens a new ``grid``-th of the events, with the rank
    fraction of an equal score (exact) and of one between it and the next row's (within a
    ``grid``-th).
    """
    ranked, total = rank_weighted(scores, score_col, weight)
    below, here = F.col("_rank_below"), F.col("_rank_n")
    cells = ranked.groupBy(F.floor(below * grid / max(total, 1)).alias("cell")).agg(
        F.min(score_col).alias("boundary"), F.min(below).alias("below"), F.min_by(here, score_col).alias("here"))
    upper = F.coalesce(F.lead("below").over(Window.orderBy("boundary")), F.lit(total))
    return cells.select("boundary", ((F.col("below") + F.col("here") / 2) / total).alias("p_exact"),
                        ((F.col("below") + F.col("here") + upper) / 2 / total).alias("p_gap"), F.lit(total).cast("long").alias("n"))


def read_distribution(saved: DataFrame) -> tuple[DataFrame, list[float], int]:
    """A saved ``weighted_distribution`` in the form that ``apply_score_distribution`` takes."""
    rows = saved.orderBy("boundary").collect()
    table = [(0.0, None, None, 0.0)] + [(float(i), r["boundary"], r["p_exact"], r["p_gap"]) for i, r in enumerate(rows, 1)]
    return (saved.sparkSession.createDataFrame(table, "segment double, boundary double, p_exact double, p_gap double"),
            [-math.inf] + [r["boundary"] for r in rows] + [math.inf], rows[0]["n"] if rows else 0)


def apply_score_distribution(scores: DataFrame, distribution: tuple[DataFrame, list[float], int],
                         score_col: str = "anomaly_score") -> DataFrame:
    """base_risk / ml_score of each score from its approximate rank fraction in the frozen distribution."""
    table, splits, n = distribution
    seg = _bucketize(scores, score_col, splits, "segment")
    joined = seg.join(F.broadcast(table), "segment", "left")
    p = F.when(F.col(score_col).cast("double") == F.col("boundary"), F.col("p_exact")) \
         .otherwise(F.col("p_gap")) + F.lit(0.5 / max(n, 1))
    p = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1.0))
    return joined.withColumns(_risk_columns(p)).drop("segment", "boundary", "p_exact", "p_gap")


def approx_percentile_risk(scores: DataFrame, score_col: str = "anomaly_score", *,
                           grid: int = 2000, accuracy: int = 100_000) -> DataFrame:
    """Like ``percentile_risk`` with the rank fraction within about 1/(2 grid) + 1/accuracy."""
    ref = score_distribution(scores, score_col, grid=grid, accuracy=accuracy)
    return apply_score_distribution(scores, ref, score_col)


def global_row_number(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be a total order) without a one-task window.

    Rows are range-partitioned on the full ordering key, each range is
    numbered locally, and the ranges' sizes -- one small row per partition --
    give each range its offset. The range assignment comes from sampled
    bounds, so it is written once and both the sizes and the numbering read
    that same assignment.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = materialise(df.repartitionByRange(parts, *order)
                         .withColumn("_part", F.spark_partition_id()), "ranked_ranges")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
        - F.col("_size")).select("_part", "_offset")
    local = Window.partitionBy("_part").orderBy(*order)
    return (ranged.withColumn("_local", F.row_number().over(local))
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def _covers(k: F.Column) -> F.Column:
    """The distinct value whose run of positions includes 0-based position k."""
    return (F.col("_below") <= k) & (k < F.col("_below") + F.col("_w"))


def grouped_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                      group: str | None = None, *, rows_per_bucket: int = 1_000_000,
                      max_buckets: int = 1024) -> DataFrame:
    """Exact quantiles with linear interpolation, for several columns and optional groups.

    Returns (group?, column_name, prob, value). Values are collapsed to one
    row per distinct value with its count; each (group, column) is split into
    value-range buckets of at most about ``rows_per_bucket`` distinct values
    (bounds from a quantile sketch), running counts are taken inside buckets
    and offset by small per-bucket totals, and the two order statistics
    around (count - 1) x prob are picked and interpolated. No task ever holds
    all values of a group.
    """
    keys = [group] if group else []
    long = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("_kv")).select(*keys, "_kv.*").where(F.col("value").isNotNull())
    gk = keys + ["column_name"]
    counts = long.groupBy(*gk, "value").agg(F.count(F.lit(1)).alias("_w"))
    sizes = counts.groupBy(*gk).agg(F.count(F.lit(1)).alias("_d"))
    widest = sizes.agg(F.max("_d")).first()[0] or 0
    buckets = min(max(math.ceil(widest / rows_per_bucket), 1), max_buckets)
    if buckets > 1:
        bounds = counts.groupBy(*gk).agg(F.percentile_approx(
            "value", [k / buckets for k in range(1, buckets)], 10 * buckets).alias("_bounds"))
        counts = counts.join(bounds, gk).withColumn(
            "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("value")))).drop("_bounds")
    else:
        counts = counts.withColumn("_bucket", F.lit(0))
    totals = counts.groupBy(*gk, "_bucket").agg(F.sum("_w").alias("_bn"))
    # a few rows per (group, column): small ordered windows
    per_group = Window.partitionBy(*gk).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    totals = (totals.withColumn("_offset", F.sum("_bn").over(per_group) - F.col("_bn"))
              .withColumn("_n", F.sum("_bn").over(Window.partitionBy(*gk))))
    within = Window.partitionBy(*gk, "_bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.join(totals, gk + ["_bucket"])
              .withColumn("_below", F.col("_offset") + F.sum("_w").over(within) - F.col("_w")))
    picks = []
    for p in probs:
        h = (F.col("_n") - F.lit(1)) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + F.lit(1), F.col("_n") - F.lit(1))
        picks.append(F.struct(F.lit(float(p)).alias("prob"), (h - lo).alias("_frac"),
                              F.when(_covers(lo), F.col("value")).alias("_lo"),
                              F.when(_covers(hi), F.col("value")).alias("_hi")))
    chosen = (ranked.select(*gk, F.explode(F.array(*picks)).alias("_p")).select(*gk, "_p.*")
              .where(F.col("_lo").isNotNull() | F.col("_hi").isNotNull())
              .groupBy(*gk, "prob").agg(F.max("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
                                         F.max("_frac").alias("_frac")))
    return chosen.select(*gk, "prob",
                         (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("value"))
