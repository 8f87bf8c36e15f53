"""Detection quality against rule-based pseudo-labels.

All metrics come from small pre-aggregations: one ``agg`` of conditional
counts for a threshold, and for the sweep a count per (risk score, label)
-- at most 1,001 scores x 2 labels whatever the table size -- expanded over
the thirteen thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.functions import flag
from accessrisk.operators.scoring import SCORED_COLUMNS


def _on(c: str) -> Column:
    return F.col(c) == F.lit(1)


def label_rules() -> list[tuple[str, Column]]:
    """The seven analyst rules, by name in ascending order."""
    sensitive = F.col("sensitivity_score") >= F.lit(config.SENSITIVE_SCORE)
    return [
        ("1-A", _on("is_failure") & sensitive & _on("is_offhours")),
        ("1-B", _on("is_export") & _on("stale_account_active")
         & F.col("time_classification").isin(*config.OFFHOURS_CLASSES)),
        ("1-C", (F.col("action") == "admin_operation") & sensitive
         & (F.col("privilege_level") == "user")),
        ("1-D", _on("is_first_time_resource") & sensitive & _on("is_offhours")),
        ("2-E", _on("is_export") & _on("is_offhours") & sensitive),
        ("2-F", _on("cross_dept_access") & sensitive
         & (_on("is_offhours") | _on("is_first_time_resource"))),
        ("2-G", _on("admin_op_by_nonadmin")),
    ]


def rules_fired() -> Column:
    return F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in label_rules()]))


def pseudo_labels(features: DataFrame) -> DataFrame:
    return (features.select("event_id", rules_fired().alias("rules"))
            .select("event_id", flag(F.size("rules") > 0).alias("y_true_pseudo"), "rules"))


def evaluated_events(scored: DataFrame, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Scored events with their pseudo-label and thresholded prediction."""
    return scored.select(
        *SCORED_COLUMNS,
        flag(F.size(rules_fired()) > 0).alias("y_true_pseudo"),
        flag(F.col("risk_score") >= F.lit(float(threshold))).alias("y_pred"),
    )


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _prf(tp: Column, fp: Column, fn: Column) -> dict:
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    f1 = _safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    return {"precision": precision, "recall": recall, "f1": f1}


def detection_metrics(evaluated: DataFrame, threshold: int = config.DEFAULT_THRESHOLD) -> DataFrame:
    pred = F.col("risk_score") >= F.lit(float(threshold))
    lab = F.col("y_true_pseudo") == 1
    counts = evaluated.agg(F.count_if(pred & lab).alias("tp"), F.count_if(pred & ~lab).alias("fp"),
                           F.count_if(~pred & lab).alias("fn"))
    m = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.select(F.lit(int(threshold)).alias("threshold"), m["precision"].alias("precision"),
                         m["recall"].alias("recall")).withColumn(
        "f1", _safe_ratio(F.lit(2.0) * F.col("precision") * F.col("recall"),
                          F.col("precision") + F.col("recall")))


def confusion_matrix(evaluated: DataFrame) -> DataFrame:
    pred = F.col("y_pred") == 1
    lab = F.col("y_true_pseudo") == 1
    c = evaluated.agg(
        F.count_if(~pred & ~lab).alias("tn"), F.count_if(pred & ~lab).alias("fp"),
        F.count_if(~pred & lab).alias("fn"), F.count_if(pred & lab).alias("tp"),
        F.count_if(lab).alias("n_positive"), F.count_if(~lab).alias("n_negative"),
        F.count(F.lit(1)).alias("n"))
    return c.select("tn", "fp", "fn", "tp", "n_positive", "n_negative",
                    F.try_divide(F.col("n_positive").cast("double"), F.col("n").cast("double"))
                    .alias("prevalence"))


def metric_targets(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "precision", "recall", "f1",
        (F.col("precision") >= F.lit(config.TARGET_PRECISION)).alias("precision_met"),
        (F.col("recall") >= F.lit(config.TARGET_RECALL)).alias("recall_met"),
        (F.col("f1") >= F.lit(config.TARGET_F1)).alias("f1_met"))


def threshold_sweep(evaluated: DataFrame, thresholds=config.SWEEP_THRESHOLDS) -> DataFrame:
    """Precision, recall, F1 and flagged count at each threshold (always one row each)."""
    spark = evaluated.sparkSession
    lab = F.col("y_true_pseudo") == 1
    per_score = evaluated.groupBy("risk_score").agg(F.count_if(lab).alias("pos"),
                                                    F.count_if(~lab).alias("neg"))
    grid = F.array(*[F.lit(int(t)) for t in thresholds])
    expanded = per_score.withColumn("threshold", F.explode(grid))
    flagged = F.col("risk_score") >= F.col("threshold").cast("double")
    agg = expanded.groupBy("threshold").agg(
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(flagged, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~flagged, F.col("pos")).otherwise(0)).alias("fn"))
    all_t = spark.range(1).select(F.explode(grid).alias("threshold"))
    joined = all_t.join(agg, "threshold", "left").fillna(0, ["tp", "fp", "fn"])
    m = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return joined.select(
        F.col("threshold").cast("int").alias("threshold"), m["precision"].alias("precision"),
        m["recall"].alias("recall"), m["f1"].alias("f1"),
        (F.col("tp") + F.col("fp")).cast("bigint").alias("n_flagged"))


def best_threshold(sweep: DataFrame, threshold: int = config.DEFAULT_THRESHOLD) -> DataFrame:
    best = sweep.agg(F.max("f1").alias("best_f1"),
                     F.min_by("threshold", F.struct(-F.col("f1"), F.col("threshold"))).alias("t"))
    none = F.coalesce(F.col("best_f1"), F.lit(0.0)) <= F.lit(0.0)
    return best.select(
        F.when(none, F.lit(int(threshold))).otherwise(F.col("t")).cast("int").alias("best_threshold"),
        F.when(none, F.lit(0.0)).otherwise(F.col("best_f1")).alias("best_f1"))


def severity_precision(evaluated: DataFrame) -> DataFrame:
    lab = F.col("y_true_pseudo") == 1
    return (evaluated.groupBy("severity")
            .agg(F.count_if(lab).alias("tp"), F.count_if(~lab).alias("fp"))
            .withColumn("precision", _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))))


def feature_importance(scored: DataFrame) -> DataFrame:
    """|Pearson correlation| of each feature with risk_score, ranked."""
    risk = F.col("risk_score").cast("double")
    aggs = [F.stddev_pop(risk).alias("sr")]
    for i, c in enumerate(config.FEATURE_COLUMNS):
        v = F.col(c).cast("double")
        aggs += [F.covar_pop(v, risk).alias(f"c{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = scored.agg(*aggs)
    items = []
    for i, c in enumerate(config.FEATURE_COLUMNS):
        den = F.col(f"s{i}") * F.col("sr")
        corr = F.when(den > 0, F.abs(F.try_divide(F.col(f"c{i}"), den)))
        items.append(F.struct(F.lit(c).alias("feature"), corr.alias("importance")))
    long = row.select(F.explode(F.array(*items)).alias("r")).select("r.*")
    w = Window.orderBy(F.col("importance").desc_nulls_last(), F.col("feature"))
    return (long.withColumn("rank", F.row_number().over(w))
            .withColumn("is_top5", F.col("rank") <= 5))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the scored-events CTEs.

def _sql(body: str) -> str:
    from accessrisk.operators.scoring import SCORED_CTES
    return SCORED_CTES + """,
labelled AS (
  SELECT *, CAST(CASE WHEN
      (is_failure = 1 AND sensitivity_score >= 3 AND is_offhours = 1)
   OR (is_export = 1 AND stale_account_active = 1 AND time_classification IN ('night', 'unusual_hours'))
   OR (action = 'admin_operation' AND sensitivity_score >= 3 AND privilege_level = 'user')
   OR (is_first_time_resource = 1 AND sensitivity_score >= 3 AND is_offhours = 1)
   OR (is_export = 1 AND is_offhours = 1 AND sensitivity_score >= 3)
   OR (cross_dept_access = 1 AND sensitivity_score >= 3 AND (is_offhours = 1 OR is_first_time_resource = 1))
   OR (admin_op_by_nonadmin = 1) THEN 1 ELSE 0 END AS INTEGER) AS y_true_pseudo
  FROM scored_events),
evaluated AS (
  SELECT *, CAST(CASE WHEN risk_score >= 40 THEN 1 ELSE 0 END AS INTEGER) AS y_pred FROM labelled)
""" + body


def _prf_sql(tp: str, fp: str, fn: str) -> str:
    p = f"CASE WHEN ({tp}) + ({fp}) = 0 THEN 0.0 ELSE ({tp}) / (({tp}) + ({fp}))::DOUBLE END"
    r = f"CASE WHEN ({tp}) + ({fn}) = 0 THEN 0.0 ELSE ({tp}) / (({tp}) + ({fn}))::DOUBLE END"
    return p, r


_P40, _R40 = _prf_sql("count(*) FILTER (WHERE y_pred = 1 AND y_true_pseudo = 1)",
                      "count(*) FILTER (WHERE y_pred = 1 AND y_true_pseudo = 0)",
                      "count(*) FILTER (WHERE y_pred = 0 AND y_true_pseudo = 1)")

EVALUATED_EVENTS_SQL = _sql("SELECT * FROM evaluated")
DETECTION_METRICS_SQL = _sql(f"""
SELECT 40 AS threshold, p AS precision, r AS recall,
       CASE WHEN p + r = 0 THEN 0.0 ELSE 2.0 * p * r / (p + r) END AS f1
FROM (SELECT {_P40} AS p, {_R40} AS r FROM evaluated)""")
METRIC_TARGETS_SQL = _sql(f"""
SELECT p AS precision, r AS recall, f1, p >= 0.75 AS precision_met, r >= 0.70 AS recall_met,
       f1 >= 0.72 AS f1_met
FROM (SELECT p, r, CASE WHEN p + r = 0 THEN 0.0 ELSE 2.0 * p * r / (p + r) END AS f1
      FROM (SELECT {_P40} AS p, {_R40} AS r FROM evaluated))""")
CONFUSION_MATRIX_SQL = _sql("""
SELECT count(*) FILTER (WHERE y_pred = 0 AND y_true_pseudo = 0) AS tn,
       count(*) FILTER (WHERE y_pred = 1 AND y_true_pseudo = 0) AS fp,
       count(*) FILTER (WHERE y_pred = 0 AND y_true_pseudo = 1) AS fn,
       count(*) FILTER (WHERE y_pred = 1 AND y_true_pseudo = 1) AS tp,
       count(*) FILTER (WHERE y_true_pseudo = 1) AS n_positive,
       count(*) FILTER (WHERE y_true_pseudo = 0) AS n_negative,
       (count(*) FILTER (WHERE y_true_pseudo = 1)) / count(*)::DOUBLE AS prevalence
FROM evaluated""")
_PT, _RT = _prf_sql("sum(CASE WHEN risk_score >= t AND y_true_pseudo = 1 THEN 1 ELSE 0 END)",
                    "sum(CASE WHEN risk_score >= t AND y_true_pseudo = 0 THEN 1 ELSE 0 END)",
                    "sum(CASE WHEN risk_score < t AND y_true_pseudo = 1 THEN 1 ELSE 0 END)")
_SWEEP = f""",
sweep AS (
  SELECT CAST(t AS INTEGER) AS threshold, p AS precision, r AS recall,
         CASE WHEN p + r = 0 THEN 0.0 ELSE 2.0 * p * r / (p + r) END AS f1, n_flagged
  FROM (SELECT t, {_PT} AS p, {_RT} AS r,
               CAST(sum(CASE WHEN risk_score >= t THEN 1 ELSE 0 END) AS BIGINT) AS n_flagged
        FROM evaluated, (SELECT unnest(range(20, 81, 5)) AS t) g GROUP BY t))
"""
THRESHOLD_SWEEP_SQL = _sql("").rstrip() + _SWEEP + "SELECT * FROM sweep"
BEST_THRESHOLD_SQL = _sql("").rstrip() + _SWEEP + """
SELECT CASE WHEN max(f1) <= 0 THEN 40 ELSE arg_min(threshold, (-f1, threshold)) END AS best_threshold,
       CASE WHEN max(f1) <= 0 THEN 0.0 ELSE max(f1) END AS best_f1 FROM sweep"""
SEVERITY_PRECISION_SQL = _sql("""
SELECT severity, count(*) FILTER (WHERE y_true_pseudo = 1) AS tp,
       count(*) FILTER (WHERE y_true_pseudo = 0) AS fp,
       (count(*) FILTER (WHERE y_true_pseudo = 1)) / count(*)::DOUBLE AS precision
FROM evaluated GROUP BY severity""")
