"""Ingest: standardise the raw access log and the user directory.

Events are deduplicated on ``event_id`` (a re-delivered record is an exact
copy), category text is cleaned, risk levels are encoded and calendar parts
and flags derived -- all narrow projections after one shuffle on the
uniformly distributed event id. The directory is split into accepted rows
(one per account) and conflicting versions set aside for review, with one
window over ``user_id`` serving both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.functions import clean_category, flag, lookup, rnd
from accessrisk.functions.exprs import STRIP_PATTERN
from accessrisk.sources.tables import require_columns

STANDARDISED_EVENT_COLUMNS = (
    "event_id", "timestamp", "user_id", "username", "action", "resource",
    "resource_sensitivity", "status", "source_ip", "time_classification",
    "sensitivity_score", "time_risk_score", "action_risk_score", "hour", "dow",
    "month", "year_month", "is_weekend", "is_offhours", "is_export", "is_failure",
)

PROFILE_OUTPUT_COLUMNS = config.PROFILE_COLUMNS + ("stale_account", "tenure_months")


def with_event_ids(log: DataFrame) -> DataFrame:
    """Give a log without ``event_id`` a stable key: a hash of the nine fields
    plus an occurrence number that separates exact repeats."""
    if "event_id" in log.columns:
        return log
    fields = [F.col(c) for c in config.REQUIRED_LOG_COLUMNS]
    h = F.xxhash64(*fields)
    w = Window.partitionBy(h).orderBy(*fields)
    return log.withColumn("event_id", F.xxhash64(h, F.row_number().over(w)))


def first_copies(log: DataFrame, order: tuple[str, ...] = ("received_at",), within: tuple[str, ...] = ()) -> DataFrame:
    """One row per event_id: the first by ``order``; copies from one log are identical anyway.

    ``within`` names columns in which copies agree; a log already dealt out by them stays in place.

    One shuffle on the uniformly spread event id and a sort inside each
    partition; cheaper than a generic dropDuplicates, whose string-valued
    buffers force a sort-based aggregation on both sides of the shuffle.
    """
    known = [F.col(c).asc_nulls_last() for c in order if c in log.columns]
    w = Window.partitionBy(*within, "event_id").orderBy(*(known or [F.col("timestamp")]))
    return log.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def calendar_columns(ts: str = "timestamp") -> dict:
    """Calendar parts of the event time; Monday is day 0."""
    return {
        "hour": F.hour(ts),
        "dow": F.weekday(ts),
        "month": F.month(ts),
        "year_month": F.date_format(ts, "yyyy-MM"),
        "is_weekend": flag(F.weekday(ts) >= 5),
    }


def standardise_events(log: DataFrame) -> DataFrame:
    """One row per distinct event with cleaned categories, encodings, calendar parts and flags."""
    require_columns(log, config.REQUIRED_LOG_COLUMNS, "access log")
    return clean_events(first_copies(with_event_ids(log)))


def clean_events(log: DataFrame, *extra: str) -> DataFrame:
    """The standardised columns of a log without copies, then its columns ``extra`` unchanged."""
    cleaned = log.select(
        "event_id",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "user_id", "username",
        clean_category("action").alias("action"),
        "resource",
        clean_category("resource_sensitivity").alias("resource_sensitivity"),
        clean_category("status").alias("status"),
        "source_ip",
        clean_category("time_classification").alias("time_classification"),
        *extra,
    )
    derived = {
        "sensitivity_score": lookup("resource_sensitivity", config.SENSITIVITY_SCORES,
                                    config.SENSITIVITY_DEFAULT),
        "time_risk_score": lookup("time_classification", config.TIME_RISK_SCORES,
                                  config.TIME_RISK_DEFAULT),
        "action_risk_score": lookup("action", config.ACTION_RISK_SCORES,
                                    config.ACTION_RISK_DEFAULT),
        **calendar_columns(),
        "is_offhours": flag(F.col("time_classification").isin(*config.OFFHOURS_CLASSES)),
        "is_export": flag(F.col("action") == "export_data"),
        "is_failure": flag(F.col("status") == "failure"),
    }
    return cleaned.withColumns(derived).select(*STANDARDISED_EVENT_COLUMNS, *extra)


def _with_versions(profiles: DataFrame) -> DataFrame:
    require_columns(profiles, config.REQUIRED_PROFILE_COLUMNS, "user profile")
    if "email" not in profiles.columns:
        profiles = profiles.withColumn("email", F.lit(None).cast("string"))
    return profiles.select(*config.PROFILE_COLUMNS).withColumn(
        "n_versions", F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    )


def standardise_profiles(profiles: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Accepted directory rows (account id occurring once) with staleness and tenure."""
    return accepted_profiles(_with_versions(profiles), as_of)


def accepted_profiles(versioned: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Derive the profile columns from rows already counted per ``user_id``."""
    accepted = versioned.where(F.col("n_versions") == 1).drop("n_versions")
    return accepted.withColumns({
        "is_active": F.coalesce(F.col("is_active"), F.lit(True)),
        "stale_account": flag(F.col("days_inactive") > config.STALE_AFTER_DAYS),
        "tenure_months": rnd(F.datediff(F.lit(as_of), F.col("hire_date")) / F.lit(30.0), 1),
    }).select(*PROFILE_OUTPUT_COLUMNS)


def duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Directory rows whose account id occurs more than once, with the version count."""
    return rejected_profiles(_with_versions(profiles))


def rejected_profiles(versioned: DataFrame) -> DataFrame:
    return versioned.where(F.col("n_versions") > 1).withColumn(
        "n_versions", F.col("n_versions").cast("bigint"))


def split_profiles(profiles: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counted rows, accepted profiles and the quarantine, from one window pass."""
    versioned = _with_versions(profiles)
    return versioned, accepted_profiles(versioned, as_of), rejected_profiles(versioned)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the standardised tables, used by the tests.

_DUCK_STRIP = STRIP_PATTERN


def _duck_clean(col: str) -> str:
    return f"lower(regexp_replace({col}, '{_DUCK_STRIP}', '', 'g'))"


def _duck_case(col: str, mapping: dict, default: int) -> str:
    arms = " ".join(f"WHEN {col} = '{k}' THEN {v}" for k, v in mapping.items())
    return f"CAST(CASE {arms} ELSE {default} END AS INTEGER)"


STANDARDISED_EVENTS_CTE = f"""
std_dedup AS (
  SELECT * FROM access_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
std_clean AS (
  SELECT event_id, CAST("timestamp" AS TIMESTAMP) AS "timestamp", user_id, username,
         {_duck_clean('action')} AS action, resource,
         {_duck_clean('resource_sensitivity')} AS resource_sensitivity,
         {_duck_clean('status')} AS status, source_ip,
         {_duck_clean('time_classification')} AS time_classification
  FROM std_dedup
),
standardised_events AS (
  SELECT *,
    {_duck_case('resource_sensitivity', config.SENSITIVITY_SCORES, config.SENSITIVITY_DEFAULT)} AS sensitivity_score,
    {_duck_case('time_classification', config.TIME_RISK_SCORES, config.TIME_RISK_DEFAULT)} AS time_risk_score,
    {_duck_case('action', config.ACTION_RISK_SCORES, config.ACTION_RISK_DEFAULT)} AS action_risk_score,
    CAST(hour("timestamp") AS INTEGER) AS hour,
    CAST(isodow("timestamp") - 1 AS INTEGER) AS dow,
    CAST(month("timestamp") AS INTEGER) AS month,
    strftime("timestamp", '%Y-%m') AS year_month,
    CAST(CASE WHEN isodow("timestamp") >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    CAST(CASE WHEN time_classification IN ('night', 'unusual_hours') THEN 1 ELSE 0 END AS INTEGER) AS is_offhours,
    CAST(CASE WHEN action = 'export_data' THEN 1 ELSE 0 END AS INTEGER) AS is_export,
    CAST(CASE WHEN status = 'failure' THEN 1 ELSE 0 END AS INTEGER) AS is_failure
  FROM std_clean
)"""

STANDARDISED_EVENTS_SQL = f"WITH {STANDARDISED_EVENTS_CTE}\nSELECT * FROM standardised_events"

STANDARDISED_PROFILES_CTE = f"""
prof_versions AS (
  SELECT user_id, username, email, department, job_title, privilege_level, systems_access,
         last_login, days_inactive, is_active, hire_date,
         count(*) OVER (PARTITION BY user_id) AS n_versions
  FROM user_profile
),
standardised_profiles AS (
  SELECT user_id, username, email, department, job_title, privilege_level, systems_access,
         last_login, days_inactive, coalesce(is_active, TRUE) AS is_active, hire_date,
         CAST(CASE WHEN days_inactive > {config.STALE_AFTER_DAYS} THEN 1 ELSE 0 END AS INTEGER) AS stale_account,
         round_even(date_diff('day', hire_date, DATE '{config.DEFAULT_AS_OF.isoformat()}') / 30.0 * 10, 0) / 10
           AS tenure_months
  FROM prof_versions WHERE n_versions = 1
)"""

STANDARDISED_PROFILES_SQL = f"WITH {STANDARDISED_PROFILES_CTE}\nSELECT * FROM standardised_profiles"

DUPLICATE_PROFILES_SQL = f"""WITH {STANDARDISED_PROFILES_CTE}
SELECT user_id, username, email, department, job_title, privilege_level, systems_access,
       last_login, days_inactive, is_active, hire_date, CAST(n_versions AS BIGINT) AS n_versions
FROM prof_versions WHERE n_versions > 1"""
