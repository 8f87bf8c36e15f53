"""Starting an audit from delivered files: CSV exports and the collection API's messages.

Both sources go through one shuffle on the event id, which drops re-delivered copies and settles
which source an event is taken from. Everything the next jobs need is left in stage tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.operators import standardise as S
from accessrisk.session import materialise
from accessrisk.sources import csv_stage
from accessrisk.sources.feed import JSON_FEED_EVENTS_SQL, QUARANTINE_COLUMNS, first_received, parse_feed
from accessrisk.sources.tables import LOG_TYPES, PROFILE_TYPES, cast_by_name, read_path, require_columns


def read_exported(spark: SparkSession, path: str, types: dict[str, str], required: tuple[str, ...],
                  strict: tuple[str, ...] = ()) -> DataFrame:
    """A headed CSV export with typed columns; values no type fits become NULL, or fail if ``strict``."""
    texts = csv_stage.read_csv(spark, path, ", ".join(f"{c} string" for c in required))
    return cast_by_name(texts, types, strict)


def merge_sources(exported: DataFrame, messages: DataFrame) -> DataFrame:
    """One standardised log with ``source``: 'csv' for exported events, 'api' for the others.

    ``messages`` are valid ones as ``parse_feed`` gives them; of replays the first counts.
    """
    columns = ("event_id",) + config.REQUIRED_LOG_COLUMNS
    both = exported.select(*columns, F.lit("csv").alias("source"), F.lit(0).alias("place"), F.lit(0).cast("long").alias("feed_offset")) \
        .unionByName(messages.select(*columns, F.lit("api").alias("source"), F.lit(1).alias("place"), "feed_offset"))
    return S.clean_events(S.first_copies(both, order=("place", "feed_offset")), "source")


def store_feed(feed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the feed's events (``log_events``) and its invalid messages (``feed_quarantine``).

    The event table is an access log that ``standardise_events`` reads.
    """
    parsed = materialise(parse_feed(feed), "parsed_feed")
    return (materialise(first_received(parsed.where("reason is null")), "log_events", f"{folder}/log_events"),
            materialise(parsed.where("reason is not null").select(*QUARANTINE_COLUMNS), "feed_quarantine",
                        f"{folder}/feed_quarantine"))


def ingest_files(spark: SparkSession, log_csv: str, feed_path: str, profile_csv: str, folder: str,
                 as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Bring an exported log, the API's messages and the exported directory into one audit.

    Writes ``standardised_events`` (returned), ``standardised_profiles``, ``duplicate_profiles`` and
    ``feed_quarantine`` under ``folder``. A missing path or required column fails before anything is
    written, and the error names it.
    """
    log = read_exported(spark, log_csv, LOG_TYPES, ("event_id",) + config.REQUIRED_LOG_COLUMNS, ("event_id", "timestamp"))
    directory = read_exported(spark, profile_csv, PROFILE_TYPES, config.REQUIRED_PROFILE_COLUMNS)
    feed = read_path(spark, feed_path, "parquet")
    require_columns(feed, ("feed_offset", "received_at", "collector", "payload"), "feed")

    parsed = materialise(parse_feed(feed), "parsed_feed")
    invalid = parsed.where("reason is not null").select(*QUARANTINE_COLUMNS)
    _, accepted, rejected = S.split_profiles(directory, as_of)
    for table, name in ((invalid, "feed_quarantine"), (accepted, "standardised_profiles"), (rejected, "duplicate_profiles")):
        materialise(table, name, f"{folder}/{name}")
    return materialise(merge_sources(log, parsed.where("reason is null")), "standardised_events", f"{folder}/standardised_events")


# Reference SQL (DuckDB): the log and the feed's other events, standardised together.
MERGED_LOG_SQL = f"""WITH feed_events AS ({JSON_FEED_EVENTS_SQL}),
merged AS (
  SELECT * FROM access_log
  UNION ALL BY NAME
  SELECT * EXCLUDE (feed_offset) FROM feed_events WHERE event_id NOT IN (SELECT event_id FROM access_log)),
{S.STANDARDISED_EVENTS_CTE.replace("FROM access_log", "FROM merged")}
SELECT *, CASE WHEN event_id IN (SELECT event_id FROM access_log) THEN 'csv' ELSE 'api' END AS source
FROM standardised_events"""
