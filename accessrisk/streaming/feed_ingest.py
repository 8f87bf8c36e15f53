"""Streaming ingest of the JSON feed: every event once, restartable.

Each micro-batch parses its messages, sets the invalid ones aside and keeps the first copy of each
event id that no earlier batch has had. Ids already seen lie in a table cut into ranges of
ids; a batch reads only the ranges its own ids fall into, so that the look-up does not grow with
the history as long as new events have new ids. Replays are dropped however late they come,
and late events never are.

All output is written per batch id. A batch that is repeated after a failure replaces its own
files, which gives exactly-once results for any handler that does the same.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from accessrisk.session import materialise
from accessrisk.sources.feed import QUARANTINE_COLUMNS, first_received, parse_feed

FEED_SCHEMA = "feed_offset bigint, received_at timestamp_ntz, collector string, payload string"
EVENT_SCHEMA = ("event_id bigint, timestamp timestamp_ntz, user_id string, username string, "
                "action string, resource string, resource_sensitivity string, status string, "
                "source_ip string, time_classification string, feed_offset bigint, "
                "received_at timestamp_ntz")
#: Event ids in one range of the table of seen ids, and the most ranges that a batch picks out.
ID_RANGE = 1 << 24
PICKED_RANGES = 1000


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if os.path.isfile(source):
        # a single file: as a one-alternative glob the source lists just that file
        parent, name = os.path.split(source)
        source = f"{parent}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def write_batch(table: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows to its own partition of ``folder``, replacing an earlier attempt."""
    table.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all batches in ``folder``, or of those ``before`` a batch; none if nothing is there."""
    try:
        rows = spark.read.schema(f"{schema}, batch_id int").parquet(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


def unseen(events: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The events whose id is in no batch before ``batch_id``."""
    ranges = events.select(F.floor(F.col("event_id") / ID_RANGE).alias("id_range")).distinct()
    touched = [r[0] for r in ranges.limit(PICKED_RANGES + 1).collect()]
    known = read_batches(events.sparkSession, seen, "event_id bigint, id_range bigint", batch_id)
    if len(touched) <= PICKED_RANGES:
        known = known.where(F.col("id_range").isin(touched))
    return events.join(known.select("event_id"), "event_id", "left_anti")


def start_feed(spark: SparkSession, source: str, handle: Callable[[DataFrame, int], None], quarantine_out: str,
               checkpoint: str, *, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the feed; ``handle`` gets each micro-batch's new events and its batch id.

    A batch may be handled again after a failure, with the same events and id.
    """
    seen = f"{checkpoint.rstrip('/')}_seen"

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = materialise(parse_feed(batch), "feed_batch")
        write_batch(parsed.where("reason is not null").select(*QUARANTINE_COLUMNS), quarantine_out, batch_id)
        new = materialise(unseen(first_received(parsed.where("reason is null")), seen, batch_id), "new_events")
        handle(new, batch_id)
        (new.select("event_id", F.floor(F.col("event_id") / ID_RANGE).alias("id_range")).write.mode("overwrite")
         .partitionBy("id_range").parquet(f"{seen}/batch_id={batch_id}"))

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (read_feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_feed_ingest(spark: SparkSession, source: str, events_out: str, quarantine_out: str,
                      checkpoint: str, **opts) -> StreamingQuery:
    """Append the feed's events to the log table ``events_out``; ``opts``: see ``start_feed``."""
    return start_feed(spark, source, lambda new, batch_id: write_batch(new, events_out, batch_id),
                      quarantine_out, checkpoint, **opts)


def run_feed_ingest(spark: SparkSession, source: str, folder: str, **opts) -> DataFrame:
    """Run the ingest until the source is drained and return the log table it wrote."""
    start_feed_ingest(spark, source, f"{folder}/events", f"{folder}/quarantine", f"{folder}/checkpoint",
                      **opts).awaitTermination()
    return read_batches(spark, f"{folder}/events", EVENT_SCHEMA)
