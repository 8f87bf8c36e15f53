"""Risk calibration: base risk plus rule boosts, the routine cap, bands and flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.functions import flag, rnd
from accessrisk.operators.features import EVENT_FEATURE_COLUMNS

SCORED_COLUMNS = EVENT_FEATURE_COLUMNS + ("ml_score", "risk_score", "severity", "is_anomaly")


def _on(c: str) -> Column:
    return F.col(c) == F.lit(1)


def boosts() -> list[tuple[Column, float]]:
    """(condition, points) of each rule boost, in the order they are added."""
    sensitive = F.col("sensitivity_score") >= F.lit(config.SENSITIVE_SCORE)
    return [
        (_on("is_offhours") & _on("is_export") & sensitive, config.BOOST_OFFHOURS_SENSITIVE_EXPORT),
        (_on("stale_account_active") & F.col("action").isin("export_data", "admin_operation"),
         config.BOOST_STALE_EXPORT_OR_ADMIN),
        (_on("admin_op_by_nonadmin"), config.BOOST_ADMIN_BY_NONADMIN),
        (_on("is_failure"), config.BOOST_FAILURE),
        (_on("is_first_time_resource") & sensitive, config.BOOST_FIRST_TIME_SENSITIVE),
        (_on("cross_dept_access") & sensitive, config.BOOST_CROSS_DEPT_SENSITIVE),
        (_on("priv_mismatch"), config.BOOST_PRIV_MISMATCH),
    ]


def routine_event() -> Column:
    """Business-hours, non-sensitive, clean events: capped at the routine ceiling."""
    return ((F.col("time_classification") == F.lit("business_hours"))
            & (F.col("sensitivity_score") <= F.lit(2))
            & (F.col("is_failure") == 0) & (F.col("admin_op_by_nonadmin") == 0)
            & (F.col("is_first_time_resource") == 0) & (F.col("cross_dept_access") == 0))


def severity_of(score: Column) -> Column:
    expr = None
    for name, floor in config.SEVERITY_BANDS:
        cond = score >= F.lit(floor)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(config.SEVERITY_LOW))


def final_risk(base: Column) -> Column:
    """Unrounded base risk + boosts, routine cap, clip to [0, 100], 1 decimal."""
    risk = base
    for cond, points in boosts():
        risk = risk + F.when(cond, F.lit(points)).otherwise(F.lit(0.0))
    risk = F.when(F.coalesce(routine_event(), F.lit(False)),
                  F.least(risk, F.lit(config.ROUTINE_CAP))).otherwise(risk)
    risk = F.least(F.greatest(risk, F.lit(0.0)), F.lit(100.0))
    return rnd(risk, 1)


def score_columns(ranked: DataFrame) -> DataFrame:
    """From features + ``base_risk``/``ml_score``: risk_score, severity and is_anomaly."""
    return (ranked.withColumn("risk_score", final_risk(F.col("base_risk")))
            .withColumns({
                "severity": severity_of(F.col("risk_score")),
                "is_anomaly": flag(F.col("risk_score") >= F.lit(config.ANOMALY_THRESHOLD)),
            }))


def scored_events(ranked: DataFrame) -> DataFrame:
    return score_columns(ranked).select(*SCORED_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): saved-model scores, exact percentile risk, scored events.

def scored_ctes(prefix: str | None = None) -> str:
    """CTEs ending in ``scored_events`` (and ``model_scores``, ``ranked``) from raw tables;
    ``prefix`` is a WITH clause ending in an ``event_features`` CTE (default: all events)."""
    from accessrisk.operators.features import _feature_ctes
    from accessrisk.operators.forest import saved_model_scores_cte
    sens = "sensitivity_score >= 3"
    boosts = [
        (f"is_offhours = 1 AND is_export = 1 AND {sens}", config.BOOST_OFFHOURS_SENSITIVE_EXPORT),
        ("stale_account_active = 1 AND action IN ('export_data', 'admin_operation')",
         config.BOOST_STALE_EXPORT_OR_ADMIN),
        ("admin_op_by_nonadmin = 1", config.BOOST_ADMIN_BY_NONADMIN),
        ("is_failure = 1", config.BOOST_FAILURE),
        (f"is_first_time_resource = 1 AND {sens}", config.BOOST_FIRST_TIME_SENSITIVE),
        (f"cross_dept_access = 1 AND {sens}", config.BOOST_CROSS_DEPT_SENSITIVE),
        ("priv_mismatch = 1", config.BOOST_PRIV_MISMATCH),
    ]
    risk = "base_risk"
    for cond, pts in boosts:
        risk = f"({risk} + CASE WHEN {cond} THEN {pts}::DOUBLE ELSE 0.0::DOUBLE END)"
    routine = ("time_classification = 'business_hours' AND sensitivity_score <= 2 AND is_failure = 0 "
               "AND admin_op_by_nonadmin = 0 AND is_first_time_resource = 0 AND cross_dept_access = 0")
    capped = f"CASE WHEN coalesce({routine}, FALSE) THEN least({risk}, {config.ROUTINE_CAP}::DOUBLE) ELSE {risk} END"
    clipped = f"least(greatest({capped}, 0.0::DOUBLE), 100.0::DOUBLE)"
    cols = ", ".join(f"f.{c}" for c in EVENT_FEATURE_COLUMNS)
    prefix = prefix or _feature_ctes()
    return (prefix.replace("WITH ", "WITH RECURSIVE ", 1) + "," + saved_model_scores_cte() + f""",
ranked AS (
  SELECT event_id, anomaly_score,
         100.0 * pow((rank() OVER (ORDER BY anomaly_score)
                      + (count(*) OVER (PARTITION BY anomaly_score) - 1) / 2.0)
                     / count(*) OVER (), {config.RISK_POWER}) AS base_risk
  FROM model_scores
),
scored_raw AS (
  SELECT {cols}, round_even(r.base_risk * 100.0, 0) / 100.0 AS ml_score,
         round_even({clipped.replace('base_risk', 'r.base_risk')} * 10.0, 0) / 10.0 AS risk_score
  FROM event_features f JOIN ranked r USING (event_id)
),
scored_events AS (
  SELECT *, CASE WHEN risk_score >= 80 THEN 'CRITICAL' WHEN risk_score >= 60 THEN 'HIGH'
                 WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
         CAST(CASE WHEN risk_score >= 40 THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly
  FROM scored_raw
)""")


SCORED_CTES = scored_ctes()
SAVED_MODEL_SCORES_SQL = SCORED_CTES + "\nSELECT event_id, raw_score, anomaly_score FROM model_scores"
PERCENTILE_RISK_SQL = SCORED_CTES + """
SELECT event_id, base_risk, round_even(base_risk * 100.0, 0) / 100.0 AS ml_score FROM ranked"""
SCORED_EVENTS_SQL = SCORED_CTES + "\nSELECT * FROM scored_events"


def _historical_prefix(cutoff=config.DEFAULT_CUTOFF) -> str:
    from accessrisk.operators.baselines import _role_baselines_cte, _user_baselines_cte
    from accessrisk.operators.features import event_features_cte
    from accessrisk.operators.standardise import STANDARDISED_EVENTS_CTE, STANDARDISED_PROFILES_CTE
    stamp = cutoff.strftime("%Y-%m-%d %H:%M:%S")
    return "WITH " + ",".join((
        STANDARDISED_EVENTS_CTE, STANDARDISED_PROFILES_CTE,
        f"""
hb_before AS (SELECT * FROM standardised_events WHERE "timestamp" < TIMESTAMP '{stamp}'),
hb_after AS (SELECT * FROM standardised_events WHERE "timestamp" >= TIMESTAMP '{stamp}')""",
        _user_baselines_cte("hb_before", "hb_baselines"),
        _role_baselines_cte("hb_baselines", "hb_roles"),
        event_features_cte(events="hb_after", baselines="hb_baselines", roles="hb_roles",
                           first_pool="standardised_events", name="event_features"),
    )) + "\n"


HISTORICAL_BASELINE_SCORING_SQL = scored_ctes(_historical_prefix()) + "\nSELECT * FROM scored_events"
