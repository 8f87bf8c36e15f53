"""Feature engineering: enrich every event with its user's habits and derive the 15 model features.

All user-level enrichment -- baseline habits, the profile, the privilege
level's role means and the thin-history fallback -- is computed at user
grain first, so the event table meets exactly one user dimension (see
``joins.dimension_join``) plus a compact set of first-access event ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.functions import flag, rnd
from accessrisk.operators.baselines import ROLE_COLUMNS
from accessrisk.operators.joins import dimension_join
from accessrisk.operators.standardise import STANDARDISED_EVENT_COLUMNS

HABIT_COLUMNS = ("pct_offhours", "pct_export", "pct_failure", "mean_sensitivity")
ROLE_FOR_HABIT = {
    "pct_offhours": "role_pct_offhours",
    "pct_export": "role_pct_export",
    "pct_failure": "role_pct_failure",
    "mean_sensitivity": "role_mean_sens",
}

EVENT_FEATURE_COLUMNS = STANDARDISED_EVENT_COLUMNS + (
    "pct_offhours", "pct_export", "pct_failure", "mean_sensitivity", "max_sensitivity",
    "total_events", "department", "job_title", "privilege_level", "days_inactive",
    "stale_account", "role_pct_offhours", "role_pct_export", "role_mean_sens",
    "role_pct_failure", "offhours_deviation", "export_deviation", "failure_deviation",
    "sensitivity_above_base", "is_first_time_resource", "cross_dept_access", "priv_mismatch",
    "admin_op_by_nonadmin", "stale_account_active",
)

POLICY_FLAG_COLUMNS = ("cross_dept_access", "priv_mismatch", "admin_op_by_nonadmin",
                       "stale_account_active")


def user_dimension(baselines: DataFrame, profiles: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per known user: habits (role means for thin histories), profile and role values.

    A user with a profile but no baseline still gets profile and role values
    and counts as thin; a user with neither is simply absent (all NULL).
    """
    base = baselines.select("user_id", *HABIT_COLUMNS, "max_sensitivity", "total_events")
    prof = profiles.select("user_id", "department", "job_title", "privilege_level",
                           "days_inactive", "stale_account")
    users = base.join(prof, "user_id", "full")
    # one row per privilege word: broadcast after the size check like any dimension
    users = dimension_join(users, roles.select("privilege_level", *ROLE_COLUMNS),
                           ["privilege_level"])
    return with_fallback(users).select(
        "user_id", *HABIT_COLUMNS, "max_sensitivity", "total_events", "department",
        "job_title", "privilege_level", "days_inactive", "stale_account", *ROLE_COLUMNS,
    )


def with_fallback(users: DataFrame) -> DataFrame:
    """Users with a thin history take their privilege level's habits."""
    thin = F.coalesce(F.col("total_events"), F.lit(0)) < F.lit(config.THIN_HISTORY_EVENTS)
    return users.withColumns({
        h: F.when(thin, F.col(ROLE_FOR_HABIT[h])).otherwise(F.col(h)) for h in HABIT_COLUMNS})


def cross_department(department: Column, resource: Column) -> Column:
    """1 when the department has a usual-systems list that lacks the resource."""
    expr = None
    for dept, systems in config.DEPARTMENT_SYSTEMS.items():
        allowed = list(systems) + [config.ALWAYS_ALLOWED_SYSTEM]
        outside = ~F.coalesce(resource.isin(*allowed), F.lit(False))
        cond = department == F.lit(dept)
        expr = F.when(cond, flag(outside)) if expr is None else expr.when(cond, flag(outside))
    return expr.otherwise(F.lit(0))


def policy_flags() -> dict[str, Column]:
    """The four directory-policy flags as expressions over an enriched event."""
    sensitive = F.col("sensitivity_score") >= F.lit(config.SENSITIVE_SCORE)
    privileged = F.coalesce(F.col("privilege_level").isin(*config.ADMIN_PRIVILEGES), F.lit(False))
    return {
        "cross_dept_access": cross_department(F.col("department"), F.col("resource")),
        "priv_mismatch": flag((F.col("privilege_level") == F.lit("user")) & sensitive),
        "admin_op_by_nonadmin": flag((F.col("action") == F.lit("admin_operation")) & ~privileged),
        "stale_account_active": F.coalesce(F.col("stale_account"), F.lit(0)).cast("int"),
    }


def deviation_features() -> dict[str, Column]:
    """Distance of the event from the user's own habits, 4 decimals, half to even."""
    def dev(flag_col: str, rate: str, default: float) -> Column:
        return rnd(F.col(flag_col) * (F.lit(1.0) - F.coalesce(F.col(rate), F.lit(default))), 4)

    above = F.greatest(F.lit(0.0), F.col("sensitivity_score") -
                       F.coalesce(F.col("mean_sensitivity"), F.lit(config.DEFAULT_MEAN_SENSITIVITY)))
    return {
        "offhours_deviation": dev("is_offhours", "pct_offhours", config.DEFAULT_PCT_OFFHOURS),
        "export_deviation": dev("is_export", "pct_export", config.DEFAULT_PCT_EXPORT),
        "failure_deviation": dev("is_failure", "pct_failure", config.DEFAULT_PCT_FAILURE),
        "sensitivity_above_base": rnd(above, 4),
    }


def first_event_ids(first_access: DataFrame, keys: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """The compact set of event keys that first touched their (user, resource) pair."""
    return first_access.select(*[F.col(f"first_{k}").alias(k) for k in keys],
                               F.lit(1).alias("is_first_time_resource"))


def event_features(events: DataFrame, users: DataFrame, first_access: DataFrame,
                   keys: tuple[str, ...] = ("event_id",), weight: str = "total_events") -> DataFrame:
    """Every event with its user's habits, profile, role values and the fifteen features.

    ``weight`` names the column of ``users`` that tells how many of ``events`` a user has. The first
    accesses are joined before the user columns, while the events are narrow.
    """
    enriched = dimension_join(events, first_event_ids(first_access, keys), list(keys))
    enriched = dimension_join(enriched, users, ["user_id"], weight=weight)
    enriched = enriched.withColumn(
        "is_first_time_resource", F.coalesce(F.col("is_first_time_resource"), F.lit(0)))
    return derived_features(enriched, *[k for k in keys if k != "event_id"])


def derived_features(enriched: DataFrame, *extra: str) -> DataFrame:
    """The feature table from events that have their user's columns and the first-access flag."""
    return (enriched.withColumns(deviation_features())
            .withColumns(policy_flags())
            .select(*EVENT_FEATURE_COLUMNS, *extra))


def feature_vector(df: DataFrame) -> Column:
    """The 15 features in model order as array<double>, NULL as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                     for c in config.FEATURE_COLUMNS])


def feature_vectors(features: DataFrame) -> DataFrame:
    return features.select("event_id", feature_vector(features).alias("features"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the feature table.

def _duck_cross_dept() -> str:
    arms = []
    for dept, systems in config.DEPARTMENT_SYSTEMS.items():
        allowed = ", ".join(f"'{s}'" for s in list(systems) + [config.ALWAYS_ALLOWED_SYSTEM])
        arms.append(f"WHEN department = '{dept}' THEN CASE WHEN resource IN ({allowed}) THEN 0 ELSE 1 END")
    return "CAST(CASE " + " ".join(arms) + " ELSE 0 END AS INTEGER)"


def _duck_rnd(expr: str, digits: int) -> str:
    return f"(round_even(({expr}) * {10 ** digits}.0::DOUBLE, 0) / {10 ** digits}.0::DOUBLE)"


def event_features_cte(events: str = "standardised_events", baselines: str = "user_baselines",
                       roles: str = "role_baselines", first_pool: str = "standardised_events",
                       name: str = "event_features") -> str:
    """Feature-table CTE; ``first_pool`` is the event set whose pair-first events set the flag."""
    return f"""
{name}_joined AS (
  SELECT e.*, b.pct_offhours AS b_off, b.pct_export AS b_exp, b.pct_failure AS b_fail,
         b.mean_sensitivity AS b_sens, b.max_sensitivity, b.total_events,
         p.department, p.job_title, p.privilege_level, p.days_inactive, p.stale_account,
         r.role_pct_offhours, r.role_pct_export, r.role_mean_sens, r.role_pct_failure
  FROM {events} e LEFT JOIN {baselines} b USING (user_id)
  LEFT JOIN standardised_profiles p USING (user_id)
  LEFT JOIN {roles} r ON r.privilege_level = p.privilege_level
),
{name}_first AS (
  SELECT event_id AS first_id FROM {first_pool}
  QUALIFY row_number() OVER (PARTITION BY user_id, resource ORDER BY "timestamp", event_id) = 1
),
{name}_rates AS (
  SELECT j.*,
    CASE WHEN coalesce(total_events, 0) < {config.THIN_HISTORY_EVENTS} THEN role_pct_offhours ELSE b_off END AS pct_offhours,
    CASE WHEN coalesce(total_events, 0) < {config.THIN_HISTORY_EVENTS} THEN role_pct_export ELSE b_exp END AS pct_export,
    CASE WHEN coalesce(total_events, 0) < {config.THIN_HISTORY_EVENTS} THEN role_pct_failure ELSE b_fail END AS pct_failure,
    CASE WHEN coalesce(total_events, 0) < {config.THIN_HISTORY_EVENTS} THEN role_mean_sens ELSE b_sens END AS mean_sensitivity,
    CAST(CASE WHEN f.first_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_first_time_resource
  FROM {name}_joined j LEFT JOIN {name}_first f ON f.first_id = j.event_id
),
{name} AS (
  SELECT event_id, "timestamp", user_id, username, action, resource, resource_sensitivity, status,
    source_ip, time_classification, sensitivity_score, time_risk_score, action_risk_score, hour,
    dow, month, year_month, is_weekend, is_offhours, is_export, is_failure,
    pct_offhours, pct_export, pct_failure, mean_sensitivity, max_sensitivity, total_events,
    department, job_title, privilege_level, days_inactive, stale_account,
    role_pct_offhours, role_pct_export, role_mean_sens, role_pct_failure,
    {_duck_rnd(f"is_offhours * (1.0::DOUBLE - coalesce(pct_offhours, {config.DEFAULT_PCT_OFFHOURS}::DOUBLE))", 4)} AS offhours_deviation,
    {_duck_rnd(f"is_export * (1.0::DOUBLE - coalesce(pct_export, {config.DEFAULT_PCT_EXPORT}::DOUBLE))", 4)} AS export_deviation,
    {_duck_rnd(f"is_failure * (1.0::DOUBLE - coalesce(pct_failure, {config.DEFAULT_PCT_FAILURE}::DOUBLE))", 4)} AS failure_deviation,
    {_duck_rnd(f"greatest(0.0::DOUBLE, sensitivity_score - coalesce(mean_sensitivity, {config.DEFAULT_MEAN_SENSITIVITY}::DOUBLE))", 4)} AS sensitivity_above_base,
    is_first_time_resource,
    {_duck_cross_dept()} AS cross_dept_access,
    CAST(CASE WHEN privilege_level = 'user' AND sensitivity_score >= {config.SENSITIVE_SCORE} THEN 1 ELSE 0 END AS INTEGER) AS priv_mismatch,
    CAST(CASE WHEN action = 'admin_operation' AND NOT coalesce(privilege_level IN ('admin', 'power-user'), FALSE) THEN 1 ELSE 0 END AS INTEGER) AS admin_op_by_nonadmin,
    CAST(coalesce(stale_account, 0) AS INTEGER) AS stale_account_active
  FROM {name}_rates
)"""


EVENT_FEATURES_CTE = event_features_cte()


def _feature_ctes() -> str:
    from accessrisk.operators.baselines import ROLE_BASELINES_CTE, USER_BASELINES_CTE
    from accessrisk.operators.standardise import STANDARDISED_EVENTS_CTE, STANDARDISED_PROFILES_CTE
    return "WITH " + ",".join((STANDARDISED_EVENTS_CTE, STANDARDISED_PROFILES_CTE, USER_BASELINES_CTE,
                               ROLE_BASELINES_CTE, EVENT_FEATURES_CTE)) + "\n"


EVENT_FEATURES_SQL = _feature_ctes() + "SELECT * FROM event_features"

ACCESS_POLICY_FLAGS_SQL = _feature_ctes() + """
SELECT event_id, cross_dept_access, priv_mismatch, admin_op_by_nonadmin, stale_account_active
FROM event_features"""

FEATURE_VECTORS_SQL = _feature_ctes() + "SELECT event_id, [" + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in config.FEATURE_COLUMNS) + "] AS features FROM event_features"

FEATURE_SUMMARY_SQL = _feature_ctes() + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i} AS position, avg(coalesce(CAST({c} AS DOUBLE), 0.0)) AS mean, "
    f"avg(CASE WHEN {c} > 0 THEN 1.0 ELSE 0.0 END) AS nonzero_share FROM event_features"
    for i, c in enumerate(config.FEATURE_COLUMNS))

FEATURE_SCALER_STATS_SQL = _feature_ctes() + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS feature, avg(coalesce(CAST({c} AS DOUBLE), 0.0)) AS mean, "
    f"CASE WHEN stddev_pop(coalesce(CAST({c} AS DOUBLE), 0.0)) = 0 THEN 1.0 "
    f"ELSE stddev_pop(coalesce(CAST({c} AS DOUBLE), 0.0)) END AS scale FROM event_features"
    for i, c in enumerate(config.FEATURE_COLUMNS))

TOP_HABIT_DEVIATIONS_SQL = _feature_ctes() + """
SELECT CAST(row_number() OVER (ORDER BY offhours_deviation + export_deviation DESC, event_id) AS INTEGER) AS rank,
       event_id, user_id, "timestamp", action, offhours_deviation, export_deviation,
       offhours_deviation + export_deviation AS deviation_sum
FROM event_features ORDER BY deviation_sum DESC, event_id LIMIT 20"""

PSEUDO_LABELS_SQL = _feature_ctes() + """,
lab AS (
  SELECT event_id, list_filter([
    CASE WHEN is_failure = 1 AND sensitivity_score >= 3 AND is_offhours = 1 THEN '1-A' END,
    CASE WHEN is_export = 1 AND stale_account_active = 1 AND time_classification IN ('night', 'unusual_hours') THEN '1-B' END,
    CASE WHEN action = 'admin_operation' AND sensitivity_score >= 3 AND privilege_level = 'user' THEN '1-C' END,
    CASE WHEN is_first_time_resource = 1 AND sensitivity_score >= 3 AND is_offhours = 1 THEN '1-D' END,
    CASE WHEN is_export = 1 AND is_offhours = 1 AND sensitivity_score >= 3 THEN '2-E' END,
    CASE WHEN cross_dept_access = 1 AND sensitivity_score >= 3 AND (is_offhours = 1 OR is_first_time_resource = 1) THEN '2-F' END,
    CASE WHEN admin_op_by_nonadmin = 1 THEN '2-G' END], lambda x: x IS NOT NULL) AS rules
  FROM event_features)
SELECT event_id, CAST(CASE WHEN len(rules) > 0 THEN 1 ELSE 0 END AS INTEGER) AS y_true_pseudo, rules FROM lab"""
