"""Rolling 24-hour activity of each user on the feed.

A window starts at every full hour, so each event counts in 24 of them. The stream only adds up
hours, per user and resource; sums of hours can be added at any time, which keeps the windows exact
when events arrive days late. Windows are put together when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accessrisk import config
from accessrisk.functions import flag
from accessrisk.operators.baselines import elapsed_seconds
from accessrisk.operators.standardise import STANDARDISED_EVENTS_CTE, clean_events
from accessrisk.session import stage_path
from accessrisk.sources.feed import JSON_FEED_EVENTS_SQL
from accessrisk.sources.tables import table_path
from accessrisk.streaming.feed_ingest import read_batches, start_feed, write_batch

WINDOW_HOURS = 24
COUNTS = ("n_events", "n_exports", "n_failures", "n_offhours", "n_sensitive")
HOUR_SCHEMA = "user_id string, resource string, hour bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def hourly_activity(events: DataFrame) -> DataFrame:
    """Counts per user, resource and hour of the wall clock, numbered from 1970."""
    hour = F.floor(elapsed_seconds(EPOCH, "timestamp") / 3600).alias("hour")
    flags = (F.lit(1), F.col("is_export"), F.col("is_failure"), F.col("is_offhours"),
             flag(F.col("sensitivity_score") >= config.SENSITIVE_SCORE))
    return events.groupBy("user_id", "resource", hour).agg(*(F.sum(f).cast("bigint").alias(c) for f, c in zip(flags, COUNTS)))


def rolling_activity(hours: DataFrame) -> DataFrame:
    """One row per user and window with an event, from rows of ``hourly_activity`` in any number of parts."""
    def added() -> list:
        return [F.sum(c).alias(c) for c in COUNTS]

    whole = hours.groupBy("user_id", "resource", "hour").agg(*added())
    starts = F.explode(F.sequence(F.col("hour") - (WINDOW_HOURS - 1), F.col("hour"))).alias("start")
    windows = whole.select("user_id", "resource", starts, *COUNTS).groupBy("user_id", "resource", "start").agg(*added())
    at = f"{EPOCH} + make_dt_interval(0, cast(start as int))"
    return windows.groupBy("user_id", "start").agg(*added(), F.count("resource").alias("n_resources")).select(
        "user_id", F.expr(at).alias("window_start"), F.expr(f"{at} + make_dt_interval(0, {WINDOW_HOURS})").alias("window_end"),
        *COUNTS, "n_resources")


def start_activity(spark: SparkSession, source: str, folder: str, **opts) -> StreamingQuery:
    """Add the feed's events to the hour table under ``folder``, each once, across restarts."""
    def add(new: DataFrame, batch_id: int) -> None:
        write_batch(hourly_activity(clean_events(new)), f"{folder}/hours", batch_id)

    return start_feed(spark, source, add, f"{folder}/quarantine", f"{folder}/checkpoint", **opts)


def read_activity(spark: SparkSession, folder: str) -> DataFrame:
    """All windows of the events so far."""
    return rolling_activity(read_batches(spark, f"{folder}/hours", HOUR_SCHEMA))


def rolling_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The windows of a whole feed, taken in as a stream."""
    folder = stage_path(spark, "activity")
    start_activity(spark, table_path(base_dir, "log_feed"), folder).awaitTermination()
    return read_activity(spark, folder)


# Reference SQL (DuckDB): every event listed once for each of its windows.
ROLLING_USER_ACTIVITY_SQL = f"""WITH feed_events AS ({JSON_FEED_EVENTS_SQL}),
{STANDARDISED_EVENTS_CTE.replace("FROM access_log", "FROM feed_events")},
placed AS (
  SELECT *, date_trunc('hour', "timestamp") - to_hours(unnest(range(24))) AS window_start FROM standardised_events)
SELECT user_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_events,
       count(*) FILTER (WHERE is_export = 1) AS n_exports, count(*) FILTER (WHERE is_failure = 1) AS n_failures,
       count(*) FILTER (WHERE is_offhours = 1) AS n_offhours, count(*) FILTER (WHERE sensitivity_score >= 3) AS n_sensitive,
       count(DISTINCT resource) AS n_resources
FROM placed GROUP BY user_id, window_start"""
