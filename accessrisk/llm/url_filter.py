"""Allow and block rules for URLs, found through an index of their rarest words.

A rule is a regular expression and the words that every URL it fits contains. The rule is filed
under the one of them that the fewest URLs hold. The words of a URL fetch the rules filed under
them, and only those rules are tried.

Rules are a table, so lists of any length can be loaded: ``name``, ``verdict``, ``pattern`` (searched
in the host and path), ``words`` (runs of a-z and 0-9), ``weight`` (the highest decides) and
``listed`` (whether results name the rule).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessrisk.llm.common import fresh_name, small_table

#: Subjects that training data leaves out. A path or host holds the words of a phrase in a row, joined by ``-``, ``_`` or ``.``.
UNWANTED = {
    "adult": "adult camgirls camsex escort escorts hentai hookup milf nsfw nude nudes porn porno pornstar sex sexcam sexy xxx",
    "gambling": "baccarat betting blackjack bookmaker casino casinos free-bets free-spins jackpot online-lottery poker roulette slot-machines slots sportsbook",
    "medicines": "buy-pills cheap-meds cheap-pills cialis diet-pills kamagra levitra no-prescription online-pharmacy steroids-online tramadol viagra xanax",
    "money": "bad-credit-loan easy-money fast-cash get-rich instant-loan make-money-fast payday-loan payday-loans quick-loan work-from-home-jobs",
    "piracy": "cracked-software crackz free-full-download keygen keygens serialz torrent-download warez",
    "counterfeits": "cheap-jerseys cheap-watches fake-rolex replica-bags replica-handbags replica-watches",
    "link farms": "article-spinner buy-backlinks buy-followers buy-likes doorway-page link-farm linkfarm seo-backlinks spam spam-farm",
}
#: Words beside which a phrase means something else, before and after it.
HARMLESS_BEFORE = {"slots": "time|ad|memory|expansion|parking", "spam": "anti|no|stop", "sex": "same|opposite", "adult": "young"}
HARMLESS_AFTER = {
    "adult": "care|education|learners|learning|literacy|social|students", "spam": "filter|filters|folder|protection|report",
    "sex": "chromosome|chromosomes|determination|differences|discrimination|ed|education|hormones|ratio", "escort": "vessel|vessels|carrier"}


def place_rules(places: DataFrame) -> DataFrame:
    """Rules from ``place`` and ``verdict``, where a place is a host, with its subdomains, and the start of a path.

    ``example.com/de/`` is such a place. Longer places outweigh shorter ones and all phrases. Null
    places and verdicts give no rule.
    """
    host = F.substring_index("place", "/", 1)
    whole = F.concat(_small(host), F.lit("/"), F.substring("place", F.length(host) + 2, F.length("place")))
    # the last word of a path may go on in the URL
    words = F.regexp_extract_all(_small(F.regexp_replace(whole, r"[A-Za-z0-9]+\z", "")), F.lit("[a-z0-9]+"), F.lit(0))
    return places.where("place is not null and verdict is not null").select(
        F.col("place").alias("name"), "verdict", F.concat(F.lit(r"^(?:[^/]*\.)?"), F.regexp_replace(whole, "([^A-Za-z0-9/])", r"\\$1")).alias("pattern"),
        words.alias("words"), (F.length("place") + 1000).alias("weight"), F.lit(True).alias("listed"))


def phrase_rules(spark: SparkSession, subjects: dict[str, str] = UNWANTED, verdict: str = "block") -> DataFrame:
    """Rules for URLs that hold a phrase of one of the ``subjects`` between other characters."""
    phrases = small_table(spark, [
        {"phrase": phrase, "before": HARMLESS_BEFORE.get(phrase), "after": HARMLESS_AFTER.get(phrase)}
        for listed in subjects.values() for phrase in listed.split()], "phrase string, before string, after string")
    pattern = F.concat(
        F.lit("(?i)(?<![a-z0-9])"), F.coalesce(F.concat(F.lit("(?<!(?<![a-z0-9])(?:"), "before", F.lit(")[-_.])")), F.lit("")),
        F.replace("phrase", F.lit("-"), F.lit("[-_.]")), F.lit("(?![a-z0-9])"),
        F.coalesce(F.concat(F.lit("(?![-_.](?:"), "after", F.lit(")(?![a-z0-9]))")), F.lit("")))
    return phrases.select(F.col("phrase").alias("name"), F.lit(verdict).alias("verdict"), pattern.alias("pattern"),
                          F.split("phrase", "-").alias("words"), F.length("phrase").alias("weight"), F.lit(False).alias("listed"))


def _small(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """The host in lower case (A-Z only): what follows the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return _small(host)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _filed(rules: DataFrame, words: DataFrame) -> DataFrame:
    """``rules`` with ``word``: the one of their words that is rarest in ``words``, or an empty one if a rule has none."""
    needed = rules.select(F.explode("words").alias("word")).distinct()
    seen = words.join(needed, "word").groupBy("word").agg(F.count("*").alias("n"))
    fields = F.struct(*rules.columns).alias("rule")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "word"))["word"]
    return (rules.select(fields, F.explode_outer("words").alias("word")).join(seen, "word", "left")
            .groupBy("rule").agg(F.coalesce(rarest, F.lit("")).alias("word")).select("word", "rule.*"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the listed rule that decided) and ``verdict``.

    URLs that no rule fits get ``default``. Null URLs and those without ``://`` have an empty
    host and path. Equal weights go to the rule whose name comes first. Each distinct host and
    path is judged once. Rules without any word are tried on every URL. Columns of ``pages`` that
    have the name of a result are replaced.
    """
    results = ("host", "path", "rule", "verdict")
    best = fresh_name(pages.columns, "best")
    kept = [c for c in pages.columns if c.lower() not in results]
    parted = pages.select(*kept, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    places = parted.select("host", "path").distinct()
    address = F.concat("host", "path")
    found = F.array_distinct(F.regexp_extract_all(_small(address), F.lit("[a-z0-9]+"), F.lit(0)))
    words = places.select("host", "path", F.explode(F.array_append(found, F.lit(""))).alias("word"))
    heaviest = F.min(F.struct((-F.col("weight")).alias("place"), "name", "verdict", "listed")).alias(best)
    judged = (words.join(_filed(rules, words), "word").where(F.rlike(address, F.col("pattern")))
              .groupBy("host", "path").agg(heaviest))
    return parted.join(judged, ["host", "path"], "left").select(
        *kept, "host", "path", F.when(F.col(best)["listed"], F.col(best)["name"]).alias("rule"),
        F.coalesce(F.col(best)["verdict"], F.lit(default)).alias("verdict"))
