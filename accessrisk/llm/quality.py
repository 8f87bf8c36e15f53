"""Quality rules whose cutoffs are learned with a bound on wrongly rejected good documents.

A rule rejects texts above a cutoff of one measure, such as the share of repeated words. For each
stratum (a language, say) labelled good documents decide which cutoffs are safe. Cutoffs are added
one by one in a fixed order, as long as an exact binomial test shows that all rules together reject
no more than the allowed share of good documents. As the first failure ends the trial, the error
level is split over the strata only, not over the cutoffs. With too few labels no cutoff is safe,
and the rules reject nothing there.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessrisk.llm.common import fresh_name, let, small_table, words_of
from accessrisk.session import materialise

#: The measures that have a rule.
RULES = ("symbols_per_word", "repeated_line_share", "repeated_word_share", "word_length")
#: The cutoffs in the order of trial, looser ones of a rule first. Symbols lead, as prose has hardly any; repeated
#: words come late, as the base rules already reject the worst.
TRIALS = (
    ("symbols_per_word", 2.0), ("symbols_per_word", 1.0), ("symbols_per_word", 0.5), ("repeated_line_share", 0.7), ("word_length", 15.0),
    ("symbols_per_word", 0.3), ("symbols_per_word", 0.2), ("repeated_line_share", 0.5), ("word_length", 12.0),
    ("symbols_per_word", 0.1), ("symbols_per_word", 0.05), ("repeated_line_share", 0.4), ("word_length", 10.0), ("repeated_word_share", 0.4),
    ("repeated_line_share", 0.3), ("word_length", 9.0), ("repeated_word_share", 0.3),
    ("repeated_line_share", 0.2), ("word_length", 8.0), ("repeated_word_share", 0.2), ("repeated_word_share", 0.15),
    ("repeated_line_share", 0.1), ("word_length", 7.0), ("repeated_word_share", 0.1),
    ("repeated_line_share", 0.05), ("word_length", 6.5), ("repeated_word_share", 0.05),
)


def measure(text: Column) -> Column:
    """The measures of a whole text as a struct; all 0 for null or blank text.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words``
    the words in 3-word windows that occur more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _covered(words).cast("long").alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    def joined(parts: Column) -> Column:
        return F.struct(parts["w"]["n_words"].alias("n_words"), parts["w"]["word_chars"].alias("word_chars"),
                        parts["n_symbols"].alias("n_symbols"), parts["l"]["n_dup_lines"].alias("n_dup_lines"),
                        parts["w"]["n_repeat_words"].alias("n_repeat_words"), parts["l"]["n_lines"].alias("n_lines"))

    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
    return let(F.struct(let(words_of(text), of_words).alias("w"), let(lines, of_lines).alias("l"), symbols.alias("n_symbols")), joined)


def _covered(words: Column) -> Column:
    """How many words stand in a 3-word window that occurs more than once in ``words``.

    Each window becomes one number, its hash in the high bits and its place in the low ones, so
    that equal windows are neighbours once sorted. The places that remain, in order, each add
    the words up to the next one, 3 at most.
    """
    bits = F.ceil(F.log2(F.size(words) + 1)).cast("int")

    def place(code: Column) -> Column:
        return code.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)

    def windows(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.call_function(
            "shiftleft", F.xxhash64(words[i], words[i + 1], words[i + 2]), bits).bitwiseOR(i.cast("long")))

    def repeated(codes: Column) -> Column:
        same = lambda a, b: F.call_function("shiftright", a, bits).eqNullSafe(F.call_function("shiftright", b, bits))
        return F.filter(codes, lambda x, i: same(x, F.get(codes, i - 1)) | same(x, F.get(codes, i + 1)))

    def total(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - x, F.lit(3).cast("long"))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        let(F.sort_array(windows(words)), lambda codes: let(F.sort_array(F.transform(repeated(codes), place)), total)))


def ratios(m: Column) -> dict[str, Column]:
    """The measures that the rules compare with their cutoffs, from a ``measure`` struct."""
    per_word = F.greatest(m["n_words"], F.lit(1))
    return {"symbols_per_word": m["n_symbols"] / per_word, "repeated_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
            "repeated_word_share": m["n_repeat_words"] / per_word, "word_length": m["word_chars"] / per_word}


def binomial_cdf(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` successes in ``n`` trials."""
    if k >= n:
        return 1.0
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(total, 1.0)


def safe_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = 0.01, error: float = 0.05,
                 measure_col: str = "measures", stratum_col: str = "stratum", id_col: str = "doc_id") -> DataFrame:
    """The cutoff of each rule and stratum: columns ``stratum`` and one for each of ``RULES``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). In each stratum, with probability
    1 - ``error`` over all strata together, the rules together reject at most the share
    ``false_rejections`` of good documents. Strata with too few labels to show that for any cutoff
    are left out and take no part of ``error``. Only counts for each stratum come to the driver.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias(id_col)).distinct()
    known = measured.join(good, id_col, "left_semi").where(F.col(measure_col)["n_words"] > 0)
    values = ratios(F.col(measure_col))
    first = F.least(*(F.when(values[rule] > cutoff, i) for i, (rule, cutoff) in enumerate(TRIALS)))
    # so many labels are needed before even a cutoff that rejects none of them is safe
    least = log(error) / log1p(-false_rejections)
    counts = (known.select(F.col(stratum_col).alias("stratum"), first.alias("first")).groupBy("stratum")
              .agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("first") == i).alias(f"trial_{i}") for i in range(len(TRIALS))))
              .where(F.col("n") >= least).orderBy(F.desc("n"), "stratum").collect())
    taking_part = max((k for k, c in enumerate(counts, 1) if c["n"] * log1p(-false_rejections) <= log(error / k)), default=0)
    rows = []
    for c in counts[:taking_part]:
        cutoffs, rejected = {}, 0
        for i, (rule, cutoff) in enumerate(TRIALS):
            rejected += c[f"trial_{i}"]
            if binomial_cdf(rejected, c["n"], false_rejections) > error / taking_part:
                break
            cutoffs[rule] = cutoff
        rows.append({"stratum": c["stratum"]} | cutoffs)
    return small_table(measured.sparkSession, rows, "stratum string, " + ", ".join(f"{r} double" for r in RULES))


def judge(documents: DataFrame, labels: DataFrame, text_col: str = "text", stratum_col: str = "lang", keep_text: bool = True,
          least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """``documents`` with ``measures``, ``base_failed`` and ``kept``.

    Texts under ``least_words`` words, or with more than the share ``most_repeated`` of
    repeated words, fail the base rules and are not kept; the others are kept unless they
    exceed a safe cutoff of their stratum. A null stratum is a stratum of its own. Without
    ``keep_text`` the text is left out of the result. Columns of those names are replaced.
    """
    stratum, limits = (fresh_name(documents.columns, name) for name in ("stratum", "limits"))
    measured = documents.withColumn("measures", measure(F.col(text_col))).withColumn(stratum, F.coalesce(F.col(stratum_col).cast("string"), F.lit("")))
    measured = materialise(measured if keep_text else measured.drop(text_col), "measured-documents")
    cutoffs = safe_cutoffs(measured, labels, stratum_col=stratum)
    m = F.col("measures")
    base = (m["n_words"] < least_words) | (m["n_repeat_words"] > most_repeated * m["n_words"])
    over = [F.coalesce(value > F.col(limits)[rule], F.lit(False)) for rule, value in ratios(m).items()]
    rejected = over[0]
    for x in over[1:]:
        rejected |= x
    safe = cutoffs.select(F.col("stratum").alias(stratum), F.struct(*RULES).alias(limits))
    return (measured.join(F.broadcast(safe), stratum, "left")
            .withColumn("base_failed", base).withColumn("kept", ~base & ~rejected).drop(stratum, limits))
