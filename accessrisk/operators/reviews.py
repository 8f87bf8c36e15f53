"""Periodic reviews over a scored audit log, the baselines and the directory."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.functions import flag
from accessrisk.operators.baselines import _base_ctes, _with, elapsed_seconds
from accessrisk.operators.dlp import _audit_sql
from accessrisk.operators.explain import _recommendation_sql, recommendation
from accessrisk.operators.joins import dimension_join
from accessrisk.operators.scoring import routine_event

FINANCIAL_SYSTEMS = ("GL_System", "HRIS")
PEER_HABITS = ("pct_offhours", "pct_export", "pct_failure", "mean_sensitivity")


def _flagged() -> Column:
    return F.col("risk_score") >= F.lit(config.ANOMALY_THRESHOLD)


def user_case_files(audit: DataFrame) -> DataFrame:
    """One investigation case per user with a flagged event.

    The worst event is the first of the alert list. Only sums, sets of few values and one smallest
    row per user are gathered, so a busy account stays one small row per task.
    """
    flagged = _flagged()
    worst = F.struct((-F.col("risk_score")).alias("risk"), (-F.col("ml_score")).alias("ml"), "event_id", "severity")

    def names(column: str, where: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(where, F.col(column))))

    cases = audit.groupBy("user_id").agg(
        *(F.max(c).alias(c) for c in ("department", "job_title", "privilege_level")),
        F.count(F.lit(1)).alias("n_events"), F.count_if(flagged).alias("n_flagged"),
        F.count_if(F.col("severity") == "CRITICAL").alias("n_critical"), F.count_if(F.col("dlp_action") == "BLOCK").alias("n_blocked"),
        F.min(F.when(flagged, F.col("timestamp"))).alias("first_flagged"), F.max(F.when(flagged, F.col("timestamp"))).alias("last_flagged"),
        names("resource", flagged).alias("resources"), names("dlp_policy_rule", flagged & (F.col("dlp_policy_rule") != "DLP-000")).alias("dlp_rules"),
        F.min(worst).alias("_worst"))
    return cases.where("n_flagged > 0").select(
        *cases.columns[:-1], F.col("_worst.event_id").alias("top_event_id"), (-F.col("_worst.risk")).alias("max_risk"),
        recommendation(F.col("_worst.severity")).alias("recommendation"))


def financial_access_review(audit: DataFrame, systems: Sequence[str] = FINANCIAL_SYSTEMS) -> DataFrame:
    """Who used the named systems, how, and whether their department normally does."""
    return audit.where(F.col("resource").isin(*systems)).groupBy("user_id", "resource").agg(
        *(F.max(c).alias(c) for c in ("department", "privilege_level")), F.max("cross_dept_access").alias("outside_department"),
        F.count(F.lit(1)).alias("n_events"), F.sum("is_export").alias("n_exports"), F.sum("is_failure").alias("n_failures"),
        F.sum("is_offhours").alias("n_offhours"), F.count_if(_flagged()).alias("n_flagged"),
        F.count_if(F.col("dlp_action") == "BLOCK").alias("n_blocked"),
        F.min("timestamp").alias("first_access"), F.max("timestamp").alias("last_access"))


def peer_group_outliers(baselines: DataFrame, min_events: int = 5, min_z: float = 3.0) -> DataFrame:
    """Users whose habits lie far above those of users with the same department and privilege level."""
    group = ["department", "privilege_level"]
    users = baselines.where((F.col("total_events") >= min_events) & F.col("department").isNotNull() & F.col("privilege_level").isNotNull())
    peers = users.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_peers"), *(f(h).alias(f"{h}_{n}") for h in PEER_HABITS for n, f in (
            ("mean", F.avg), ("std", F.stddev_pop), ("low", F.min), ("high", F.max))))
    rows = F.explode(F.array(*(F.struct(F.lit(h).alias("habit"), F.col(h).alias("value"), F.col(f"{h}_mean").alias("peer_mean"),
                                        # equal values have a deviation of exactly 0, whatever the rounding
                                        F.when(F.col(f"{h}_low") < F.col(f"{h}_high"), (F.col(h) - F.col(f"{h}_mean")) / F.col(f"{h}_std")).alias("z"))
                               for h in PEER_HABITS))).alias("h")
    compared = dimension_join(users, peers, group).select("user_id", *group, "total_events", "n_peers", rows)
    return compared.where(F.col("h.z") > min_z).select(
        "user_id", "h.habit", *group, "total_events", "h.value", "h.peer_mean", "h.z", "n_peers")


def directory_reconciliation(events: DataFrame, directory: DataFrame, accepted: DataFrame,
                             as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Accounts whose directory rows and events contradict each other: one row per user and finding."""
    used = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"), F.max("timestamp").alias("last_seen"))
    rows = directory.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    known = accepted.select("user_id", "department", "privilege_level", "last_login", "is_active", "stale_account", F.lit(True).alias("accepted"))
    accounts = used.join(rows, "user_id", "full").join(known, "user_id", "left")
    day = F.to_date("last_seen")
    findings = {
        "unknown": F.col("n_rows").isNull(),
        "conflicting": F.col("n_rows") > 1,
        "unused": F.col("accepted") & F.col("n_events").isNull(),
        "disabled_in_use": ~F.col("is_active") & (day > F.col("last_login")),
        "stale_in_use": (F.col("stale_account") == 1) & (F.datediff(F.lit(as_of), day) <= config.STALE_AFTER_DAYS),
    }
    found = F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in findings.items())))
    return accounts.select("user_id", F.explode(found).alias("finding"), "department", "privilege_level", "last_login",
                           F.coalesce("n_events", F.lit(0)).alias("n_events"), "last_seen")


# -- known causes of false alarms -----------------------------------------------------

def user_history(events: DataFrame) -> DataFrame:
    """Per user, what the order of their events tells: ``first_seen``, ``first_admin`` and ``on_call``.

    ``on_call`` holds the dates of off-hours work on three or more days in a row. One row per user
    and date with such work reaches the windows.
    """
    moments = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_history"), F.min("timestamp").alias("first_seen"),
        F.min(F.when(F.col("action") == "admin_operation", F.col("timestamp"))).alias("first_admin"))
    days = events.where("is_offhours = 1").select("user_id", F.to_date("timestamp").alias("day")).distinct()
    in_order = Window.partitionBy("user_id").orderBy("day")
    # days in a row share the date that lies before the row by its number
    runs = days.withColumn("run", F.date_sub("day", F.row_number().over(in_order)))
    nights = runs.withColumn("length", F.count(F.lit(1)).over(Window.partitionBy("user_id", "run"))).where("length >= 3")
    on_call = nights.groupBy("user_id").agg(F.collect_list("day").alias("on_call"))
    return moments.join(on_call, "user_id", "left")


def edge_cases() -> dict[str, Column]:
    """Innocent situations that look risky, as conditions on a scored event with its user's history.

    A NULL condition does not hold. A role change is taken from a user's first admin operation after
    a month or more without any; it covers the 30 days after.
    """
    month = 30 * 86400
    day = F.to_date("timestamp")
    return {
        "month_end_export": (F.col("is_export") == 1) & ((F.datediff(F.last_day(day), day) < 2) | (F.dayofmonth(day) == 1)),
        "role_change": (elapsed_seconds("first_seen", "first_admin") >= month) & (F.col("timestamp") >= F.col("first_admin"))
        & (elapsed_seconds("first_admin", "timestamp") <= month),
        "on_call": (F.col("is_offhours") == 1) & F.array_contains("on_call", day),
        "thin_history": F.col("n_history") < config.THIN_HISTORY_EVENTS,
        "service_account": F.col("privilege_level") == "service-account",
        "routine_work": routine_event(),
    }


def false_positive_review(evaluated: DataFrame) -> DataFrame:
    """How often each innocent situation raises an alarm that no analyst rule supports.

    ``n_events`` events are in the situation, ``n_flagged`` of them are predicted risky, and of those
    ``n_false`` have no pseudo-label. ``false_alarm_rate`` is ``n_false`` of the events without a label,
    0 without any; the row ``all`` has every event, for comparison. An event can be in several.
    """
    known = dimension_join(evaluated, user_history(evaluated), ["user_id"], weight="n_history")
    cases = {"all": F.lit(True)} | edge_cases()
    holds = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in cases.items())))
    counts = known.select(F.explode(holds).alias("edge_case"), "y_pred", "y_true_pseudo").groupBy("edge_case").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("y_pred").alias("n_flagged"),
        F.sum(flag((F.col("y_pred") == 1) & (F.col("y_true_pseudo") == 0))).alias("n_false"),
        F.sum(1 - F.col("y_true_pseudo")).alias("_innocent"))
    rate = F.coalesce(F.try_divide("n_false", "_innocent"), F.lit(0.0))
    return counts.select("edge_case", "n_events", "n_flagged", "n_false", rate.alias("false_alarm_rate"))


# -- reference SQL (DuckDB) over the same tables, used by the tests ----------------------

USER_CASE_FILES_SQL = _audit_sql(f""",
cases AS (
SELECT user_id, any_value(department) AS department, any_value(job_title) AS job_title,
       any_value(privilege_level) AS privilege_level, count(*) AS n_events,
       count(*) FILTER (WHERE risk_score >= 40) AS n_flagged,
       count(*) FILTER (WHERE severity = 'CRITICAL') AS n_critical,
       count(*) FILTER (WHERE dlp_action = 'BLOCK') AS n_blocked,
       min("timestamp") FILTER (WHERE risk_score >= 40) AS first_flagged,
       max("timestamp") FILTER (WHERE risk_score >= 40) AS last_flagged,
       coalesce(list_sort(list(DISTINCT resource) FILTER (WHERE risk_score >= 40 AND resource IS NOT NULL)), []) AS resources,
       coalesce(list_sort(list(DISTINCT dlp_policy_rule) FILTER (WHERE risk_score >= 40 AND dlp_policy_rule <> 'DLP-000')), []) AS dlp_rules,
       first(event_id ORDER BY risk_score DESC, ml_score DESC, event_id) AS top_event_id, max(risk_score) AS max_risk,
       first(severity ORDER BY risk_score DESC, ml_score DESC, event_id) AS severity
FROM audit_log GROUP BY user_id HAVING count(*) FILTER (WHERE risk_score >= 40) > 0)
SELECT * EXCLUDE (severity), {_recommendation_sql()} AS recommendation FROM cases""")

FINANCIAL_ACCESS_REVIEW_SQL = _audit_sql(f"""
SELECT user_id, resource, any_value(department) AS department, any_value(privilege_level) AS privilege_level,
       any_value(cross_dept_access) AS outside_department, count(*) AS n_events,
       count(*) FILTER (WHERE is_export = 1) AS n_exports, count(*) FILTER (WHERE is_failure = 1) AS n_failures,
       count(*) FILTER (WHERE is_offhours = 1) AS n_offhours, count(*) FILTER (WHERE risk_score >= 40) AS n_flagged,
       count(*) FILTER (WHERE dlp_action = 'BLOCK') AS n_blocked,
       min("timestamp") AS first_access, max("timestamp") AS last_access
FROM audit_log WHERE resource IN {FINANCIAL_SYSTEMS} GROUP BY user_id, resource""")

PEER_GROUP_OUTLIERS_SQL = _with(*_base_ctes()) + """,
habits AS (
  UNPIVOT (SELECT user_id, department, privilege_level, total_events, pct_offhours, pct_export, pct_failure, mean_sensitivity
           FROM user_baselines WHERE total_events >= 5 AND department IS NOT NULL AND privilege_level IS NOT NULL)
  ON pct_offhours, pct_export, pct_failure, mean_sensitivity INTO NAME habit VALUE value),
peers AS (
  SELECT department, privilege_level, habit, avg(value) AS peer_mean, stddev_pop(value) AS peer_std, count(*) AS n_peers
  FROM habits GROUP BY ALL HAVING min(value) < max(value))
SELECT user_id, habit, department, privilege_level, total_events, value, peer_mean,
       (value - peer_mean) / peer_std AS z, n_peers
FROM habits JOIN peers USING (department, privilege_level, habit) WHERE (value - peer_mean) / peer_std > 3"""

DIRECTORY_RECONCILIATION_SQL = _with(*_base_ctes()) + f""",
used AS (SELECT user_id, count(*) AS n_events, max("timestamp") AS last_seen FROM standardised_events GROUP BY user_id),
listed AS (SELECT user_id, count(*) AS n_rows FROM user_profile GROUP BY user_id),
accounts AS (
  SELECT coalesce(u.user_id, l.user_id) AS user_id, n_events, last_seen, n_rows, p.user_id IS NOT NULL AS accepted,
         p.department, p.privilege_level, p.last_login, p.stale_account, raw.is_active
  FROM used u FULL JOIN listed l ON u.user_id = l.user_id
  LEFT JOIN standardised_profiles p ON p.user_id = l.user_id LEFT JOIN user_profile raw ON raw.user_id = p.user_id),
found AS (
  SELECT *, 'unknown' AS finding FROM accounts WHERE n_rows IS NULL
  UNION ALL SELECT *, 'conflicting' FROM accounts WHERE n_rows > 1
  UNION ALL SELECT *, 'unused' FROM accounts WHERE accepted AND n_events IS NULL
  UNION ALL SELECT *, 'disabled_in_use' FROM accounts WHERE NOT is_active AND CAST(last_seen AS DATE) > last_login
  UNION ALL SELECT *, 'stale_in_use' FROM accounts
  WHERE stale_account = 1 AND CAST(last_seen AS DATE) >= DATE '{config.DEFAULT_AS_OF}' - {config.STALE_AFTER_DAYS})
SELECT user_id, finding, department, privilege_level, last_login, coalesce(n_events, 0) AS n_events, last_seen FROM found"""
