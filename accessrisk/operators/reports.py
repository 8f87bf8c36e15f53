"""Reporting tables: ingest overview, baseline report, feature statistics and risk dashboards.

Each is one or two aggregations over a stage table; results are tiny. Where a
result needs ordering (ranks, positions) the ordered window runs over the
already aggregated rows -- a bounded number of departments, bands or bins --
never over events.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.functions import flag, fmt, rnd, text_or_unknown, timestamp_text
from accessrisk.operators.explain import alert_order
from accessrisk.operators.ranking import global_row_number, grouped_quantiles


def _rows(*structs: Column) -> Column:
    return F.explode(F.array(*structs))


# -- ingest -----------------------------------------------------------------

def ingest_summary(events: DataFrame, profiles: DataFrame, pairs: DataFrame | None = None
                   ) -> DataFrame:
    """Volumes, date range, distinct users and resources, and headline rates.

    With the (user, resource) pair table, the distinct counts come from it --
    a small table -- instead of a distinct aggregation over every event.
    """
    n_profiles = profiles.count()
    if pairs is None:
        distinct = [F.count_distinct("user_id").alias("n_users"),
                    F.count_distinct("resource").alias("n_resources")]
    else:
        counts = pairs.agg(F.count_distinct("user_id").alias("u"),
                           F.count_distinct("resource").alias("r")).first()
        distinct = [F.lit(counts["u"]).cast("bigint").alias("n_users"),
                    F.lit(counts["r"]).cast("bigint").alias("n_resources")]
    return events.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.lit(n_profiles).cast("bigint").alias("n_profiles"),
        F.to_date(F.min("timestamp")).alias("first_date"),
        F.to_date(F.max("timestamp")).alias("last_date"),
        *distinct,
        F.avg("is_failure").alias("failure_rate"),
        F.avg("is_offhours").alias("offhours_rate"),
        F.avg("is_export").alias("export_rate"),
    )


def category_breakdown(events: DataFrame) -> DataFrame:
    dims = ("action", "time_classification", "resource_sensitivity")
    long = events.select(_rows(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                                 for d in dims]).alias("r")).select("r.*")
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return (counts.withColumn("share", F.col("n") / total)
            .where(F.col("value").isNotNull()))


def hourly_volume(events: DataFrame) -> DataFrame:
    return events.groupBy("hour").agg(F.count(F.lit(1)).alias("n_events"))


def monthly_volume(events: DataFrame) -> DataFrame:
    return events.groupBy("year_month").agg(F.count(F.lit(1)).alias("n_events"))


# -- baseline report ----------------------------------------------------------

def privilege_summary(baselines: DataFrame) -> DataFrame:
    return (baselines.where(F.col("privilege_level").isNotNull()).groupBy("privilege_level")
            .agg(*[rnd(F.avg(c), 3).alias(c)
                   for c in ("pct_offhours", "pct_weekend", "pct_export", "mean_sensitivity")]))


def account_summary(baselines: DataFrame) -> DataFrame:
    c = baselines.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("total_events") > 0).alias("n_active_in_logs"),
        F.count_if(F.col("stale_account") == 1).alias("n_stale"),
        F.count("stale_account").alias("_known"))
    return c.select("n_users", "n_active_in_logs", "n_stale",
                    F.try_divide(F.col("n_stale").cast("double"), F.col("_known").cast("double"))
                    .alias("stale_share"))


def baseline_sample(baselines: DataFrame, n: int = 5) -> DataFrame:
    return (baselines.orderBy("user_id").limit(n)
            .select("user_id", "department", "privilege_level", "pct_offhours", "pct_export",
                    "mean_sensitivity", "total_events"))


def describe(df: DataFrame, columns: Sequence[str], approximate: bool = False,
             accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per column, 3 decimals.

    Quartiles are exact order statistics with interpolation, computed with
    the distributed ``grouped_quantiles``; or, when ``approximate``, values
    from a quantile sketch, unrounded.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if approximate:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    row = df.agg(*aggs)
    items = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
        rnd(F.col(f"a{i}"), 3).alias("mean"), rnd(F.col(f"s{i}"), 3).alias("std"),
        rnd(F.col(f"lo{i}"), 3).alias("min"),
        *([F.col(f"q{i}")[k].alias(name) for k, name in enumerate(("q25", "q50", "q75"))]
          if approximate else []),
        rnd(F.col(f"hi{i}"), 3).alias("max")) for i, c in enumerate(columns)]
    stats = row.select(_rows(*items).alias("r")).select("r.*")
    if approximate:
        return stats.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    quart = grouped_quantiles(df, list(columns), [0.25, 0.5, 0.75])
    wide = quart.groupBy("column_name").agg(
        *[rnd(F.max(F.when(F.col("prob") == p, F.col("value"))), 3).alias(name)
          for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return (stats.join(wide, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


BASELINE_RATE_COLUMNS = ("pct_offhours", "pct_export", "pct_failure", "mean_sensitivity")


def offhours_by_privilege(baselines: DataFrame) -> DataFrame:
    known = baselines.where(F.col("privilege_level").isNotNull())
    box = known.groupBy("privilege_level").agg(
        F.count(F.lit(1)).alias("n_users"), F.min("pct_offhours").alias("min"),
        F.max("pct_offhours").alias("max"))
    quart = grouped_quantiles(known, ["pct_offhours"], [0.25, 0.5, 0.75], group="privilege_level")
    wide = quart.groupBy("privilege_level").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(name)
          for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    return (box.join(wide, "privilege_level", "left")
            .select("privilege_level", "n_users", "min", "q1", "median", "q3", "max"))


def inactivity_histogram(baselines: DataFrame) -> DataFrame:
    start = (F.floor(F.col("days_inactive") / F.lit(2)) * F.lit(2)).cast("int")
    return (baselines.where(F.col("days_inactive").isNotNull())
            .groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n_users"))
            .select("bin_start", (F.col("bin_start") + F.lit(2)).alias("bin_end"), "n_users"))


# -- features -----------------------------------------------------------------

def feature_summary(features: DataFrame) -> DataFrame:
    aggs = []
    for i, c in enumerate(config.FEATURE_COLUMNS):
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(v).alias(f"m{i}"), F.avg(flag(F.col(c) > 0)).alias(f"z{i}")]
    row = features.agg(*aggs)
    items = [F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"),
                      F.col(f"m{i}").alias("mean"), F.col(f"z{i}").cast("double").alias("nonzero_share"))
             for i, c in enumerate(config.FEATURE_COLUMNS)]
    return row.select(_rows(*items).alias("r")).select("r.*")


def feature_correlations(features: DataFrame) -> DataFrame:
    """Pearson correlation of every feature pair from one pass of plain sums.

    The distributed work is one hash aggregation of counts, sums, sums of
    products and min/max (a constant column -- min equal to max -- has no
    correlation). Its one-row result, 15 x 15 numbers whatever the table
    size, is finished into the matrix on the driver.
    """
    cols = config.FEATURE_COLUMNS
    k = len(cols)
    v = [F.col(c).cast("double") for c in cols]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        aggs += [F.sum(v[i]).alias(f"s{i}"), F.min(v[i]).alias(f"lo{i}"), F.max(v[i]).alias(f"hi{i}")]
        for j in range(i, k):
            aggs.append(F.sum(v[i] * v[j]).alias(f"p{i}_{j}"))
    row = features.agg(*aggs).first().asDict()
    n = float(row["n"] or 0)

    def cov(i: int, j: int) -> float:
        a, b = min(i, j), max(i, j)
        return row[f"p{a}_{b}"] / n - (row[f"s{a}"] / n) * (row[f"s{b}"] / n)

    def varies(i: int) -> bool:
        return n > 0 and row[f"hi{i}"] is not None and row[f"hi{i}"] > row[f"lo{i}"]

    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            corr = None
            if i == j:
                corr = 1.0 if varies(i) else None
            elif varies(i) and varies(j):
                den = math.sqrt(max(cov(i, i), 0.0)) * math.sqrt(max(cov(j, j), 0.0))
                corr = cov(i, j) / den if den > 0 else None
            out.append((a, b, corr))
    return features.sparkSession.createDataFrame(out, "feature_a string, feature_b string, corr double")


def top_habit_deviations(features: DataFrame, n: int = 20) -> DataFrame:
    total = F.col("offhours_deviation") + F.col("export_deviation")
    top = (features.withColumn("deviation_sum", total)
           .orderBy(F.col("deviation_sum").desc(), F.col("event_id").asc()).limit(n))
    w = Window.orderBy(F.col("deviation_sum").desc(), F.col("event_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "event_id", "user_id", "timestamp",
                      "action", "offhours_deviation", "export_deviation", "deviation_sum")


# -- risk dashboards ----------------------------------------------------------

def risk_summary(scored: DataFrame) -> DataFrame:
    """Events, flagged count and share, mean/median/max risk. The exact median uses Spark's
    ``percentile``: risk is rounded to 0.1 in [0, 100], so it holds at most 1,001 values."""
    flagged = F.col("risk_score") >= F.lit(config.ANOMALY_THRESHOLD)
    c = scored.agg(F.count(F.lit(1)).alias("n_events"), F.count_if(flagged).alias("n_flagged"),
                   F.avg("risk_score").alias("mean_risk"),
                   F.percentile(F.col("risk_score"), 0.5).alias("median_risk"),
                   F.max("risk_score").alias("max_risk"))
    return c.select("n_events", "n_flagged",
                    F.try_divide(F.col("n_flagged").cast("double"), F.col("n_events").cast("double"))
                    .alias("flagged_share"), "mean_risk", "median_risk", "max_risk")


def severity_distribution(scored: DataFrame) -> DataFrame:
    spark = scored.sparkSession
    bands = spark.createDataFrame([(s, i + 1) for i, s in enumerate(config.SEVERITY_ORDER)],
                                  "severity string, band_order int")
    counts = scored.groupBy("severity").agg(F.count(F.lit(1)).alias("n"))
    total = scored.count()
    return (bands.join(counts, "severity", "left").fillna(0, ["n"])
            .withColumn("share", F.try_divide(F.col("n").cast("double"), F.lit(float(total))))
            .select("severity", "band_order", F.col("n").cast("bigint").alias("n"), "share"))


def risk_histogram(scored: DataFrame) -> DataFrame:
    start = F.least((F.floor(F.col("risk_score") / F.lit(2.0)) * F.lit(2)).cast("int"), F.lit(98))
    return scored.groupBy(start.alias("bin_start"), "severity").agg(F.count(F.lit(1)).alias("n"))


def department_risk(scored: DataFrame) -> DataFrame:
    avg = (scored.where(F.col("department").isNotNull()).groupBy("department")
           .agg(F.avg("risk_score").alias("avg_risk")))
    w = Window.orderBy(F.col("avg_risk").desc(), F.col("department"))
    return avg.withColumn("rank", F.row_number().over(w))


def monthly_risk(scored: DataFrame) -> DataFrame:
    return scored.groupBy("year_month").agg(F.avg("risk_score").alias("avg_risk"))


def list_departments(scored: DataFrame) -> DataFrame:
    names = scored.where(F.col("department").isNotNull()).select("department").distinct()
    return names.withColumn("position", F.row_number().over(Window.orderBy("department")))


def alert_filter(min_risk: float, severities: Sequence[str], departments: Sequence[str]) -> Column:
    """Which events the alert list has."""
    cond = F.col("risk_score") >= F.lit(float(min_risk))
    if severities:
        cond = cond & F.col("severity").isin(*severities)
    if departments:
        cond = cond & F.coalesce(F.col("department").isin(*departments), F.lit(False))
    return cond


def filter_alerts(scored: DataFrame, min_risk: float = 50.0,
                  severities: Sequence[str] = ("CRITICAL", "HIGH"),
                  departments: Sequence[str] = ()) -> DataFrame:
    kept = scored.where(alert_filter(min_risk, severities, departments)).select(
        "event_id", "timestamp", "username", "department", "action", "resource",
        "resource_sensitivity", "time_classification", "risk_score", "severity", "ml_score")
    ranked = global_row_number(kept, alert_order())
    return ranked.select(F.col("rank").cast("int").alias("rank"), "event_id", "timestamp", "username", "department", "action",
                         "resource", "resource_sensitivity", "time_classification", "risk_score",
                         "severity")


def flagged_timeline(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("risk_score") >= F.lit(config.ANOMALY_THRESHOLD))
            .select("event_id", "timestamp", "risk_score", "severity", "username", "department",
                    "action", "resource"))


def alert_label() -> Column:
    return F.concat(text_or_unknown(timestamp_text("timestamp")), F.lit(" | "),
                    text_or_unknown("username"), F.lit(" | "), text_or_unknown("action"),
                    F.lit(" on "), text_or_unknown("resource"), F.lit(" | Risk "),
                    text_or_unknown(fmt("risk_score", 0)), F.lit(" ["),
                    text_or_unknown("severity"), F.lit("]"))


def top_alerts(scored: DataFrame, k: int = 5) -> DataFrame:
    top = scored.orderBy(*alert_order()).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*alert_order())).alias("rank"), "event_id", "timestamp",
        "username", "department", "action", "resource", "resource_sensitivity",
        "time_classification", "risk_score", "severity", "ml_score", alert_label().alias("label"))


def overview_kpis(audit: DataFrame) -> DataFrame:
    flagged = F.col("risk_score") >= F.lit(config.ANOMALY_THRESHOLD)
    c = audit.agg(F.count(F.lit(1)).alias("n_events"), F.count_if(flagged).alias("n_flagged"),
                  F.count_if(F.col("severity") == "CRITICAL").alias("n_critical"),
                  F.count_if(F.col("dlp_action") == "BLOCK").alias("n_blocked"),
                  F.count_distinct("user_id").alias("n_users"))
    return c.select("n_events", "n_flagged",
                    F.try_divide(F.col("n_flagged").cast("double"), F.col("n_events").cast("double"))
                    .alias("flagged_share"), "n_critical", "n_blocked", "n_users")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports that need no model.

def _ctes(with_features: bool = False) -> str:
    from accessrisk.operators.baselines import ROLE_BASELINES_CTE, USER_BASELINES_CTE
    from accessrisk.operators.features import EVENT_FEATURES_CTE
    from accessrisk.operators.standardise import STANDARDISED_EVENTS_CTE, STANDARDISED_PROFILES_CTE
    parts = [STANDARDISED_EVENTS_CTE, STANDARDISED_PROFILES_CTE, USER_BASELINES_CTE]
    if with_features:
        parts += [ROLE_BASELINES_CTE, EVENT_FEATURES_CTE]
    return "WITH " + ",".join(parts) + "\n"


def _r(expr: str, d: int) -> str:
    return f"(round_even(({expr}) * {10 ** d}.0::DOUBLE, 0) / {10 ** d}.0::DOUBLE)"


def _describe_sql(table: str, columns: Sequence[str]) -> str:
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({v}) AS count, {_r(f'avg({v})', 3)} AS mean, "
            f"{_r(f'stddev_samp({v})', 3)} AS std, {_r(f'min({v})', 3)} AS min, "
            f"{_r(f'quantile_cont({v}, 0.25)', 3)} AS q25, {_r(f'quantile_cont({v}, 0.5)', 3)} AS q50, "
            f"{_r(f'quantile_cont({v}, 0.75)', 3)} AS q75, {_r(f'max({v})', 3)} AS max FROM {table}")
    return "\nUNION ALL\n".join(parts)


INGEST_SUMMARY_SQL = _ctes() + """
SELECT count(*) AS n_events, (SELECT count(*) FROM standardised_profiles) AS n_profiles,
       CAST(min("timestamp") AS DATE) AS first_date, CAST(max("timestamp") AS DATE) AS last_date,
       count(DISTINCT user_id) AS n_users, count(DISTINCT resource) AS n_resources,
       avg(is_failure) AS failure_rate, avg(is_offhours) AS offhours_rate, avg(is_export) AS export_rate
FROM standardised_events"""

CATEGORY_BREAKDOWN_SQL = _ctes() + """,
long AS (
  SELECT 'action' AS dimension, action AS value FROM standardised_events
  UNION ALL SELECT 'time_classification', time_classification FROM standardised_events
  UNION ALL SELECT 'resource_sensitivity', resource_sensitivity FROM standardised_events)
SELECT dimension, value, count(*) AS n,
       count(*) / (SELECT count(*) FROM standardised_events) AS share
FROM long WHERE value IS NOT NULL GROUP BY dimension, value"""

HOURLY_VOLUME_SQL = _ctes() + "SELECT hour, count(*) AS n_events FROM standardised_events GROUP BY hour"
MONTHLY_VOLUME_SQL = _ctes() + "SELECT year_month, count(*) AS n_events FROM standardised_events GROUP BY year_month"

PRIVILEGE_SUMMARY_SQL = _ctes() + f"""
SELECT privilege_level, {_r('avg(pct_offhours)', 3)} AS pct_offhours, {_r('avg(pct_weekend)', 3)} AS pct_weekend,
       {_r('avg(pct_export)', 3)} AS pct_export, {_r('avg(mean_sensitivity)', 3)} AS mean_sensitivity
FROM user_baselines WHERE privilege_level IS NOT NULL GROUP BY privilege_level"""

ACCOUNT_SUMMARY_SQL = _ctes() + """
SELECT count(*) AS n_users, count(*) FILTER (WHERE total_events > 0) AS n_active_in_logs,
       count(*) FILTER (WHERE stale_account = 1) AS n_stale,
       CASE WHEN count(stale_account) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE stale_account = 1)) / count(stale_account) END AS stale_share
FROM user_baselines"""

BASELINE_SAMPLE_SQL = _ctes() + """
SELECT user_id, department, privilege_level, pct_offhours, pct_export, mean_sensitivity, total_events
FROM user_baselines ORDER BY user_id LIMIT 5"""

DESCRIBE_BASELINES_SQL = _ctes() + _describe_sql("user_baselines", BASELINE_RATE_COLUMNS)
DESCRIBE_FEATURES_SQL = _ctes(True) + _describe_sql("event_features", config.FEATURE_COLUMNS)

OFFHOURS_BY_PRIVILEGE_SQL = _ctes() + """
SELECT privilege_level, count(*) AS n_users, min(pct_offhours) AS min,
       quantile_cont(pct_offhours, 0.25) AS q1, quantile_cont(pct_offhours, 0.5) AS median,
       quantile_cont(pct_offhours, 0.75) AS q3, max(pct_offhours) AS max
FROM user_baselines WHERE privilege_level IS NOT NULL GROUP BY privilege_level"""

INACTIVITY_HISTOGRAM_SQL = _ctes() + """
SELECT CAST(2 * floor(days_inactive / 2) AS INTEGER) AS bin_start,
       CAST(2 * floor(days_inactive / 2) + 2 AS INTEGER) AS bin_end, count(*) AS n_users
FROM user_baselines WHERE days_inactive IS NOT NULL GROUP BY 1, 2"""

FEATURE_CORRELATIONS_SQL = _ctes(True) + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    + (f"CASE WHEN stddev_pop(CAST({a} AS DOUBLE)) > 0 THEN 1.0 END" if a == b else
       f"CASE WHEN stddev_pop(CAST({a} AS DOUBLE)) > 0 AND stddev_pop(CAST({b} AS DOUBLE)) > 0 THEN "
       f"covar_pop(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / (stddev_pop(CAST({a} AS DOUBLE)) * "
       f"stddev_pop(CAST({b} AS DOUBLE))) END")
    + " AS corr FROM event_features"
    for a in config.FEATURE_COLUMNS for b in config.FEATURE_COLUMNS)


def _scored_sql(body: str) -> str:
    from accessrisk.operators.scoring import SCORED_CTES
    return SCORED_CTES + ("" if body.startswith(",") else "\n") + body


RISK_SUMMARY_SQL = _scored_sql("""
SELECT count(*) AS n_events, count(*) FILTER (WHERE risk_score >= 40) AS n_flagged,
       (count(*) FILTER (WHERE risk_score >= 40)) / count(*)::DOUBLE AS flagged_share,
       avg(risk_score) AS mean_risk, quantile_cont(risk_score, 0.5) AS median_risk,
       max(risk_score) AS max_risk
FROM scored_events""")
SEVERITY_DISTRIBUTION_SQL = _scored_sql("""
SELECT b.severity, b.band_order, count(s.event_id) AS n,
       count(s.event_id) / (SELECT count(*) FROM scored_events)::DOUBLE AS share
FROM (VALUES ('CRITICAL', 1), ('HIGH', 2), ('MEDIUM', 3), ('LOW', 4)) b(severity, band_order)
LEFT JOIN scored_events s ON s.severity = b.severity
GROUP BY b.severity, b.band_order""")
RISK_HISTOGRAM_SQL = _scored_sql("""
SELECT CAST(least(2 * floor(risk_score / 2), 98) AS INTEGER) AS bin_start, severity, count(*) AS n
FROM scored_events GROUP BY 1, 2""")
DEPARTMENT_RISK_SQL = _scored_sql("""
SELECT department, avg(risk_score) AS avg_risk,
       CAST(row_number() OVER (ORDER BY avg(risk_score) DESC, department) AS INTEGER) AS rank
FROM scored_events WHERE department IS NOT NULL GROUP BY department""")
MONTHLY_RISK_SQL = _scored_sql(
    "SELECT year_month, avg(risk_score) AS avg_risk FROM scored_events GROUP BY year_month")
LIST_DEPARTMENTS_SQL = _scored_sql("""
SELECT department, CAST(row_number() OVER (ORDER BY department) AS INTEGER) AS position
FROM (SELECT DISTINCT department FROM scored_events WHERE department IS NOT NULL)""")
FILTER_ALERTS_SQL = _scored_sql("""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, ml_score DESC, event_id) AS INTEGER) AS rank,
       event_id, "timestamp", username, department, action, resource, resource_sensitivity,
       time_classification, risk_score, severity
FROM scored_events WHERE risk_score >= 50 AND severity IN ('CRITICAL', 'HIGH')""")
FLAGGED_TIMELINE_SQL = _scored_sql("""
SELECT event_id, "timestamp", risk_score, severity, username, department, action, resource
FROM scored_events WHERE risk_score >= 40""")
FEATURE_IMPORTANCE_SQL = _scored_sql(",\nimp AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) > 0 AND stddev_pop(risk_score) > 0 "
    f"THEN abs(covar_pop(CAST({c} AS DOUBLE), risk_score) / (stddev_pop(CAST({c} AS DOUBLE)) * "
    f"stddev_pop(risk_score))) END AS importance FROM scored_events"
    for c in config.FEATURE_COLUMNS) + """)
SELECT feature, importance,
       CAST(row_number() OVER (ORDER BY importance DESC NULLS LAST, feature) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY importance DESC NULLS LAST, feature) <= 5 AS is_top5
FROM imp""")
