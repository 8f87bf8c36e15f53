"""Data-loss-prevention policy: a verdict for every scored event.

The eleven export rules are one ordered ``CASE`` chain returning a struct,
so the whole policy is a single projection inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.functions import text_or_unknown
from accessrisk.operators.ranking import global_row_number
from accessrisk.operators.scoring import SCORED_COLUMNS

DLP_COLUMNS = ("dlp_action", "dlp_policy_rule", "dlp_justification", "dlp_evaluated_at", "dlp_sla")


def _on(c: str) -> Column:
    return F.col(c) == F.lit(1)


def dlp_rules() -> list[tuple[str, Column, str, Column]]:
    """(rule, further condition on an export, verdict, justification) in priority order."""
    sensitive = F.col("sensitivity_score") >= F.lit(config.SENSITIVE_SCORE)
    sev = F.col("severity")
    return [
        ("DLP-001", sev == "CRITICAL", "BLOCK", F.lit("CRITICAL-risk export event — automatic block")),
        ("DLP-002", _on("stale_account_active"), "BLOCK",
         F.concat(F.lit("Stale account ("), text_or_unknown(F.col("days_inactive").cast("int")),
                  F.lit(" days inactive) attempting export"))),
        ("DLP-003", sensitive & _on("is_offhours"), "BLOCK",
         F.lit("High-sensitivity data export during off-hours")),
        ("DLP-004", _on("is_failure"), "BLOCK",
         F.lit("Failed export attempt — possible exfiltration probe blocked")),
        ("DLP-005", sev == "HIGH", "QUARANTINE", F.lit("HIGH-risk export — held for analyst review")),
        ("DLP-006", _on("is_first_time_resource") & sensitive, "QUARANTINE",
         F.lit("First-time export of high-sensitivity resource")),
        ("DLP-007", _on("is_offhours") & (F.col("pct_export") < F.lit(0.05)), "QUARANTINE",
         F.lit("Off-hours export by user with no export history")),
        ("DLP-008", _on("cross_dept_access") & sensitive, "QUARANTINE",
         F.lit("Cross-department export of sensitive data")),
        ("DLP-009", sev == "MEDIUM", "MONITOR", F.lit("MEDIUM-risk export — logged for periodic review")),
        ("DLP-010", _on("is_weekend"), "MONITOR", F.lit("Weekend export — logged for review")),
        ("DLP-011", F.lit(True), "MONITOR", F.lit("All export actions monitored by policy")),
    ]


def _decision(rule: str, verdict: str, why: Column) -> Column:
    return F.struct(F.lit(verdict).alias("dlp_action"), F.lit(rule).alias("dlp_policy_rule"),
                    why.alias("dlp_justification"))


def dlp_decision() -> Column:
    expr = F.when(~_on("is_export"), _decision(
        "DLP-000", "ALLOW", F.lit("Non-export action — logged for audit trail only")))
    for rule, cond, verdict, why in dlp_rules():
        expr = expr.when(F.coalesce(cond, F.lit(False)), _decision(rule, verdict, why))
    return expr


def sla_of(action: Column) -> Column:
    expr = None
    for verdict, sla in config.DLP_SLA.items():
        cond = action == F.lit(verdict)
        expr = F.when(cond, F.lit(sla)) if expr is None else expr.when(cond, F.lit(sla))
    return expr


def dlp_audit_log(scored: DataFrame,
                  evaluated_at: _dt.datetime = config.DEFAULT_EVALUATED_AT) -> DataFrame:
    """Every scored event with its verdict, rule, justification, evaluation time and deadline."""
    stamp = evaluated_at.strftime("%Y-%m-%dT%H:%M:%S")
    return (scored.select(*SCORED_COLUMNS, dlp_decision().alias("_d"))
            .select(*SCORED_COLUMNS, "_d.dlp_action", "_d.dlp_policy_rule", "_d.dlp_justification",
                    F.lit(stamp).alias("dlp_evaluated_at"))
            .withColumn("dlp_sla", sla_of(F.col("dlp_action"))))


def dlp_summary(audit: DataFrame) -> DataFrame:
    act = F.col("dlp_action")
    c = audit.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("is_export") == 1).alias("export_events"),
        F.count_if(act == "BLOCK").alias("n_block"),
        F.count_if(act == "QUARANTINE").alias("n_quarantine"),
        F.count_if(act == "MONITOR").alias("n_monitor"),
        F.count_if(act == "ALLOW").alias("n_allow"),
        F.count_if((act == "BLOCK") & (F.col("is_export") == 1)).alias("exfil_prevented"))
    return c.select("total_events", "export_events", "n_block", "n_quarantine", "n_monitor",
                    "n_allow",
                    F.try_divide(F.col("n_block").cast("double"),
                                 F.col("total_events").cast("double")).alias("blocked_pct"),
                    "exfil_prevented")


def dlp_rules_fired(audit: DataFrame) -> DataFrame:
    counts = audit.groupBy("dlp_policy_rule").agg(F.count(F.lit(1)).alias("n"))
    # at most twelve rows: one ordered window is enough
    w = Window.orderBy(F.col("n").desc(), F.col("dlp_policy_rule"))
    return counts.withColumn("rank", F.row_number().over(w))


def dlp_queue(audit: DataFrame, verdict: str = "BLOCK", limit: int | None = None) -> DataFrame:
    """Events with the given verdict, riskiest first, with their rank."""
    rows = audit.where(F.col("dlp_action") == F.lit(verdict)).select(
        "event_id", "timestamp", "username", "department", "action", "resource",
        "resource_sensitivity", "risk_score", "severity", "dlp_policy_rule", "dlp_justification",
        "ml_score")
    order = (F.col("risk_score").desc(), F.col("ml_score").desc(), F.col("event_id").asc())
    if limit is None:
        ranked = global_row_number(rows, order)
    else:
        # the few rows of a bounded queue fit one ordered window
        ranked = (rows.orderBy(*order).limit(int(limit))
                  .withColumn("rank", F.row_number().over(Window.orderBy(*order))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "event_id", "timestamp", "username",
                         "department", "action", "resource", "resource_sensitivity", "risk_score", "severity",
                         "dlp_policy_rule", "dlp_justification")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the scored-events CTEs.

def _audit_sql(body: str) -> str:
    from accessrisk.operators.scoring import SCORED_CTES
    sens = "sensitivity_score >= 3"
    arms = [
        ("severity = 'CRITICAL'", "BLOCK", "DLP-001", "'CRITICAL-risk export event — automatic block'"),
        ("stale_account_active = 1", "BLOCK", "DLP-002",
         "'Stale account (' || coalesce(CAST(days_inactive AS VARCHAR), 'unknown') || ' days inactive) attempting export'"),
        (f"{sens} AND is_offhours = 1", "BLOCK", "DLP-003", "'High-sensitivity data export during off-hours'"),
        ("is_failure = 1", "BLOCK", "DLP-004", "'Failed export attempt — possible exfiltration probe blocked'"),
        ("severity = 'HIGH'", "QUARANTINE", "DLP-005", "'HIGH-risk export — held for analyst review'"),
        (f"is_first_time_resource = 1 AND {sens}", "QUARANTINE", "DLP-006",
         "'First-time export of high-sensitivity resource'"),
        ("is_offhours = 1 AND pct_export < 0.05", "QUARANTINE", "DLP-007",
         "'Off-hours export by user with no export history'"),
        (f"cross_dept_access = 1 AND {sens}", "QUARANTINE", "DLP-008", "'Cross-department export of sensitive data'"),
        ("severity = 'MEDIUM'", "MONITOR", "DLP-009", "'MEDIUM-risk export — logged for periodic review'"),
        ("is_weekend = 1", "MONITOR", "DLP-010", "'Weekend export — logged for review'"),
        ("TRUE", "MONITOR", "DLP-011", "'All export actions monitored by policy'"),
    ]

    def case(idx: int) -> str:
        out = "CASE WHEN is_export <> 1 THEN " + ["'ALLOW'", "'DLP-000'",
                                                   "'Non-export action — logged for audit trail only'"][idx]
        for cond, verdict, rule, why in arms:
            out += f" WHEN coalesce({cond}, FALSE) THEN " + [f"'{verdict}'", f"'{rule}'", why][idx]
        return out + " END"

    return SCORED_CTES + f""",
audit AS (
  SELECT *, {config.DEFAULT_EVALUATED_AT.strftime("'%Y-%m-%dT%H:%M:%S'")} AS dlp_evaluated_at
  FROM (SELECT *, {case(0)} AS dlp_action, {case(1)} AS dlp_policy_rule, {case(2)} AS dlp_justification
        FROM scored_events)),
audit_log AS (
  SELECT * EXCLUDE (dlp_evaluated_at), dlp_evaluated_at,
         CASE dlp_action WHEN 'BLOCK' THEN 'Immediate' WHEN 'QUARANTINE' THEN '< 4 hours'
              WHEN 'MONITOR' THEN '< 24 hours' ELSE 'No action' END AS dlp_sla
  FROM audit)
""" + body


DLP_AUDIT_LOG_SQL = _audit_sql("SELECT * FROM audit_log")
DLP_SUMMARY_SQL = _audit_sql("""
SELECT count(*) AS total_events, count(*) FILTER (WHERE is_export = 1) AS export_events,
       count(*) FILTER (WHERE dlp_action = 'BLOCK') AS n_block,
       count(*) FILTER (WHERE dlp_action = 'QUARANTINE') AS n_quarantine,
       count(*) FILTER (WHERE dlp_action = 'MONITOR') AS n_monitor,
       count(*) FILTER (WHERE dlp_action = 'ALLOW') AS n_allow,
       (count(*) FILTER (WHERE dlp_action = 'BLOCK')) / count(*)::DOUBLE AS blocked_pct,
       count(*) FILTER (WHERE dlp_action = 'BLOCK' AND is_export = 1) AS exfil_prevented
FROM audit_log""")
DLP_RULES_FIRED_SQL = _audit_sql("""
SELECT dlp_policy_rule, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, dlp_policy_rule) AS INTEGER) AS rank
FROM audit_log GROUP BY dlp_policy_rule""")
DLP_QUEUE_SQL = _audit_sql("""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, ml_score DESC, event_id) AS INTEGER) AS rank,
       event_id, "timestamp", username, department, action, resource, resource_sensitivity,
       risk_score, severity, dlp_policy_rule, dlp_justification
FROM audit_log WHERE dlp_action = 'BLOCK'""")
OVERVIEW_KPIS_SQL = _audit_sql("""
SELECT count(*) AS n_events, count(*) FILTER (WHERE risk_score >= 40) AS n_flagged,
       (count(*) FILTER (WHERE risk_score >= 40)) / count(*)::DOUBLE AS flagged_share,
       count(*) FILTER (WHERE severity = 'CRITICAL') AS n_critical,
       count(*) FILTER (WHERE dlp_action = 'BLOCK') AS n_blocked, count(DISTINCT user_id) AS n_users
FROM audit_log""")
