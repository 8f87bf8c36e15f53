"""Behavioural baselines per user and per privilege level.

The event table is aggregated exactly once, at (user, resource) grain. Every
user figure -- counts, flag rates, sensitivity, first/last time, distinct
resources, the most used resource and the resource set -- is a sum, min or
max of those pair rows, so a second, much smaller aggregation rolls pairs up
to users. Both aggregations combine map-side, so a service account holding a
third of all events still reaches the shuffle as one partial row per task.
The pair table also yields each pair's first event, which defines the
first-time-access feature without a window over (skewed) user partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessrisk.functions import rnd

USER_BASELINE_COLUMNS = (
    "user_id", "total_events", "n_unique_resources", "pct_offhours", "pct_weekend",
    "pct_export", "pct_failure", "mean_sensitivity", "max_sensitivity", "first_seen",
    "last_seen", "active_days", "avg_daily_events", "top_resource", "department",
    "job_title", "privilege_level", "days_inactive", "stale_account", "is_active",
    "tenure_months",
)

BASELINE_PROFILE_COLUMNS = (
    "department", "job_title", "privilege_level", "days_inactive", "stale_account",
    "is_active", "tenure_months",
)

ROLE_COLUMNS = ("role_pct_offhours", "role_pct_export", "role_mean_sens", "role_pct_failure")


_DEC = "decimal(38,0)"
_ID_SPAN = 1 << 64
_ID_SHIFT = 1 << 63


def _dec(value: int) -> F.Column:
    return F.lit(str(value)).cast(_DEC)


def elapsed_seconds(start: str, end: str) -> F.Column:
    """Seconds between two wall times, untouched by the session's daylight saving."""
    return F.expr(f"cast(cast({end} - {start} as interval second) as decimal(18,6))")


def first_event_key(ts: str = "timestamp", event_id: str = "event_id") -> F.Column:
    """(timestamp, event_id) as one order-preserving fixed-width number.

    micros since the epoch x 2^64 + (event_id + 2^63) fits in decimal(38,0)
    and orders exactly like the pair, so ``min`` of it stays a hash
    aggregation (``min`` of a struct would force a sort on both sides of the
    shuffle).
    """
    seconds = elapsed_seconds("TIMESTAMP_NTZ'1970-01-01 00:00:00'", ts)
    return (seconds * 1_000_000).cast(_DEC) * _dec(_ID_SPAN) + (F.col(event_id).cast(_DEC) + _dec(_ID_SHIFT))


def event_id_of_key(key: F.Column) -> F.Column:
    return (F.pmod(key, _dec(_ID_SPAN)) - _dec(_ID_SHIFT)).cast("bigint")


def pair_activity(events: DataFrame, keys: tuple[str, ...] = ("event_id",),
                  by: tuple[str, ...] = ("user_id", "resource")) -> DataFrame:
    """Per (user_id, resource) -- NULL resource being one value -- counts, sums and the first event.

    ``keys`` are the columns that identify an event row (``event_id``, plus
    ``tile_copy`` for an amplified log); the first event is the earliest,
    ties going to the smallest event id.
    """
    first = first_event_key()
    extra = [F.min_by(F.col(k), first).alias(f"first_{k}") for k in keys if k != "event_id"]
    return events.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("is_offhours").alias("n_offhours"),
        F.sum("is_weekend").alias("n_weekend"),
        F.sum("is_export").alias("n_export"),
        F.sum("is_failure").alias("n_failure"),
        F.sum("sensitivity_score").alias("sum_sensitivity"),
        F.max("sensitivity_score").alias("max_sensitivity"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min(first).alias("_first_key"),
        *extra,
    ).withColumn("first_event_id", event_id_of_key(F.col("_first_key"))).drop("_first_key")


def habit_columns(offhours: str, weekend: str, export: str, failure: str, sensitivity: str) -> list[F.Column]:
    """A user's baseline figures from ``total_events`` and the named sums over their events."""
    total = F.col("total_events")
    active_days = F.floor(elapsed_seconds("first_seen", "last_seen") / 86400).cast("bigint") + F.lit(1)
    rates = zip((offhours, weekend, export, failure, sensitivity),
                ("pct_offhours", "pct_weekend", "pct_export", "pct_failure", "mean_sensitivity"))
    return ["total_events", "n_unique_resources", *((F.col(c) / total).alias(name) for c, name in rates),
            "max_sensitivity", "first_seen", "last_seen", active_days.alias("active_days"),
            rnd(total / active_days, 2).alias("avg_daily_events"), "top_resource"]


def user_activity(pairs: DataFrame) -> DataFrame:
    """Roll pair rows up to one activity row per user."""
    known = F.col("resource").isNotNull()
    rolled = pairs.groupBy("user_id").agg(
        F.sum("n_events").alias("total_events"),
        F.count("resource").alias("n_unique_resources"),
        F.sum("n_offhours").alias("_off"),
        F.sum("n_weekend").alias("_wkd"),
        F.sum("n_export").alias("_exp"),
        F.sum("n_failure").alias("_fail"),
        F.sum("sum_sensitivity").alias("_sens"),
        F.max("max_sensitivity").alias("max_sensitivity"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    # most used resource: most events first, then the smallest name in binary order. A top-1
    # window (pruned per task before its shuffle) keeps the sums above a hash aggregation.
    best = Window.partitionBy("user_id").orderBy(F.col("n_events").desc(), F.col("resource").asc())
    top = (pairs.where(known).select("user_id", "resource", "n_events")
           .withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
           .select("user_id", F.col("resource").alias("top_resource")))
    rolled = rolled.join(top, "user_id", "left")
    return rolled.select("user_id", *habit_columns("_off", "_wkd", "_exp", "_fail", "_sens"))


def user_baselines_from_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """User activity joined to the accepted profile (users without events are absent)."""
    prof = profiles.select("user_id", *BASELINE_PROFILE_COLUMNS)
    return user_activity(pairs).join(prof, "user_id", "left").select(*USER_BASELINE_COLUMNS)


def user_baselines(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each user's behavioural profile over the whole log, with directory attributes."""
    return user_baselines_from_pairs(pair_activity(events), profiles)


def role_baselines(baselines: DataFrame) -> DataFrame:
    """Unweighted mean of user habits per non-NULL privilege level (a handful of rows)."""
    return (baselines.where(F.col("privilege_level").isNotNull())
            .groupBy("privilege_level")
            .agg(F.avg("pct_offhours").alias("role_pct_offhours"),
                 F.avg("pct_export").alias("role_pct_export"),
                 F.avg("mean_sensitivity").alias("role_mean_sens"),
                 F.avg("pct_failure").alias("role_pct_failure")))


def user_resource_sets(pairs: DataFrame) -> DataFrame:
    """Sorted set of non-NULL resources per user, from the pair table."""
    return (pairs.groupBy("user_id")
            .agg(F.array_sort(F.collect_list("resource")).alias("resource_set"))
            .withColumn("n_resources", F.size("resource_set")))


def first_access_events(pairs: DataFrame) -> DataFrame:
    """Per (user, resource): the earliest event (ties to the smallest id) and the pair's count."""
    extra = [c for c in pairs.columns if c.startswith("first_") and c != "first_event_id"
             and c != "first_seen"]
    return pairs.select("user_id", "resource", "first_event_id", "first_seen", "n_events", *extra)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), composed from the standardisation CTEs.

def _user_baselines_cte(events: str = "standardised_events", name: str = "user_baselines") -> str:
    return f"""
{name}_stats AS (
  SELECT user_id, count(*) AS total_events, count(DISTINCT resource) AS n_unique_resources,
         avg(is_offhours) AS pct_offhours, avg(is_weekend) AS pct_weekend,
         avg(is_export) AS pct_export, avg(is_failure) AS pct_failure,
         avg(sensitivity_score) AS mean_sensitivity, max(sensitivity_score) AS max_sensitivity,
         min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM {events} GROUP BY user_id
),
{name}_top AS (
  SELECT user_id, resource AS top_resource FROM (
    SELECT user_id, resource, count(*) AS n FROM {events}
    WHERE resource IS NOT NULL GROUP BY user_id, resource)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, resource ASC) = 1
),
{name} AS (
  SELECT s.user_id, s.total_events, s.n_unique_resources, s.pct_offhours, s.pct_weekend,
         s.pct_export, s.pct_failure, s.mean_sensitivity, s.max_sensitivity, s.first_seen,
         s.last_seen,
         (epoch_us(s.last_seen) - epoch_us(s.first_seen)) // 86400000000 + 1 AS active_days,
         round_even(s.total_events / ((epoch_us(s.last_seen) - epoch_us(s.first_seen)) // 86400000000 + 1) * 100, 0) / 100
           AS avg_daily_events,
         t.top_resource, p.department, p.job_title, p.privilege_level, p.days_inactive,
         p.stale_account, p.is_active, p.tenure_months
  FROM {name}_stats s LEFT JOIN {name}_top t USING (user_id)
  LEFT JOIN standardised_profiles p USING (user_id)
)"""


def _role_baselines_cte(baselines: str = "user_baselines", name: str = "role_baselines") -> str:
    return f"""
{name} AS (
  SELECT privilege_level, avg(pct_offhours) AS role_pct_offhours, avg(pct_export) AS role_pct_export,
         avg(mean_sensitivity) AS role_mean_sens, avg(pct_failure) AS role_pct_failure
  FROM {baselines} WHERE privilege_level IS NOT NULL GROUP BY privilege_level
)"""


USER_BASELINES_CTE = _user_baselines_cte()
ROLE_BASELINES_CTE = _role_baselines_cte()


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _base_ctes() -> tuple[str, ...]:
    from accessrisk.operators.standardise import STANDARDISED_EVENTS_CTE, STANDARDISED_PROFILES_CTE
    return (STANDARDISED_EVENTS_CTE, STANDARDISED_PROFILES_CTE, USER_BASELINES_CTE)


USER_BASELINES_SQL = _with(*_base_ctes()) + "SELECT * FROM user_baselines"
ROLE_BASELINES_SQL = _with(*_base_ctes(), ROLE_BASELINES_CTE) + "SELECT * FROM role_baselines"

USER_RESOURCE_SETS_SQL = _with(*_base_ctes()[:1]) + """
SELECT user_id,
       coalesce(list_sort(list(DISTINCT resource) FILTER (WHERE resource IS NOT NULL)), []) AS resource_set,
       CAST(count(DISTINCT resource) AS INTEGER) AS n_resources
FROM standardised_events GROUP BY user_id"""

FIRST_ACCESS_EVENTS_SQL = _with(*_base_ctes()[:1]) + """
SELECT user_id, resource, arg_min(event_id, ("timestamp", event_id)) AS first_event_id,
       min("timestamp") AS first_seen, count(*) AS n_events
FROM standardised_events GROUP BY user_id, resource"""
