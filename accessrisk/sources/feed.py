"""The collection API's JSON feed: parse, validate, quarantine and deduplicate messages.

A message is valid when its payload is one JSON object holding an integer
``event_id``, an ISO-8601 local date-time ``timestamp`` (fractional seconds
optional), a ``user_id`` and all nine log keys; any other key may be NULL in
JSON and gives NULL. Replays of an event keep the copy with the smallest ``feed_offset``,
chosen with a map-side combined ``min_by`` rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessrisk import config

FEED_KEYS = ("event_id",) + config.REQUIRED_LOG_COLUMNS
TEXT_FIELDS = config.REQUIRED_LOG_COLUMNS[1:]
PAYLOAD_SCHEMA = "event_id long, timestamp string, " + ", ".join(f"{c} string" for c in TEXT_FIELDS)
# ISO-8601 local date-time: date, 'T', time, optional fraction, cut to microseconds
ISO_LOCAL = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)(?:(\.\d{1,6})\d*)?$"


def iso_local_timestamp(text: Column) -> Column:
    """Parse ISO local date-time text to timestamp_ntz without any time zone (NULL if invalid).

    Parsing to an instant and casting back would pass through the session
    time zone and move wall times that fall in a daylight-saving gap.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_LOCAL, i)

    return F.when(text.rlike(ISO_LOCAL), F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), part(4).cast("int"),
        part(5).cast("int"), F.concat(part(6), part(7)).cast("decimal(8,6)")))

FEED_EVENT_COLUMNS = ("event_id", "timestamp") + TEXT_FIELDS + ("feed_offset", "received_at")
QUARANTINE_COLUMNS = ("feed_offset", "received_at", "collector", "payload", "reason")


def _reason(keys: Column, parsed: Column, ts: Column) -> Column:
    missing = F.array_except(F.array(*[F.lit(k) for k in FEED_KEYS]), F.coalesce(keys, F.array()))
    return (F.when(F.col("payload").isNull(), F.lit("null payload"))
            .when(keys.isNull(), F.lit("not a JSON object"))
            .when(F.size(missing) > 0, F.concat(F.lit("missing keys: "), F.array_join(missing, ", ")))
            .when(parsed["event_id"].isNull(), F.lit("event_id is not an integer"))
            .when(parsed["user_id"].isNull(), F.lit("user_id is null"))
            .when(ts.isNull(), F.lit("timestamp is not ISO-8601 local date-time text")))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every message with its parsed fields and ``reason`` (NULL when valid)."""
    # the parser ignores text after the object: count the values, and look for a field behind them
    alone = (F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1) & (
        F.get_json_object(F.concat(F.lit('{"p":'), F.col("payload"), F.lit(',"end":1}')), "$.end") == "1")
    keys = F.when(alone, F.json_object_keys("payload"))
    parsed = F.from_json("payload", PAYLOAD_SCHEMA)
    with_parts = feed.select("feed_offset", "received_at", "collector", "payload",
                             keys.alias("_keys"), parsed.alias("_p"))
    ts = iso_local_timestamp(F.col("_p.timestamp"))
    return with_parts.select(
        "feed_offset", "received_at", "collector", "payload",
        F.col("_p.event_id").alias("event_id"), ts.alias("timestamp"),
        *[F.col(f"_p.{c}").alias(c) for c in TEXT_FIELDS],
        _reason(F.col("_keys"), F.col("_p"), ts).alias("reason"),
    )


def first_received(valid: DataFrame) -> DataFrame:
    """One row per event_id: the valid message with the smallest feed_offset.

    A per-id row_number that Spark turns into a partial top-1 before the
    shuffle (the offset is unique, so the choice is exact).
    """
    w = Window.partitionBy("event_id").orderBy(F.col("feed_offset"))
    return (valid.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select(*FEED_EVENT_COLUMNS))


def feed_events(feed: DataFrame) -> DataFrame:
    """Valid messages as access-log records, replays dropped."""
    parsed = parse_feed(feed)
    return first_received(parsed.where(F.col("reason").isNull()))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Invalid messages with their feed_offset and the reason."""
    return parse_feed(feed).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


# Reference SQL (DuckDB): valid feed messages, first-received copy per event id.
JSON_FEED_EVENTS_SQL = """
WITH parsed AS (
  SELECT feed_offset, received_at, payload,
         json_valid(payload) AND json_type(payload) = 'OBJECT' AS is_object,
         json_keys(payload) AS keys
  FROM log_feed WHERE payload IS NOT NULL
),
fields AS (
  SELECT feed_offset, received_at,
    TRY_CAST(json_extract(payload, '$.event_id') AS BIGINT) AS event_id,
    json_type(payload, '$.event_id') AS id_type,
    json_extract_string(payload, '$.timestamp') AS ts_text,
    json_type(payload, '$.timestamp') AS ts_type,
    json_extract_string(payload, '$.user_id') AS user_id,
    json_extract_string(payload, '$.username') AS username,
    json_extract_string(payload, '$.action') AS action,
    json_extract_string(payload, '$.resource') AS resource,
    json_extract_string(payload, '$.resource_sensitivity') AS resource_sensitivity,
    json_extract_string(payload, '$.status') AS status,
    json_extract_string(payload, '$.source_ip') AS source_ip,
    json_extract_string(payload, '$.time_classification') AS time_classification,
    keys
  FROM parsed WHERE is_object
),
valid AS (
  SELECT *, CAST(COALESCE(try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%f'),
                          try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S')) AS TIMESTAMP) AS "timestamp"
  FROM fields
  WHERE id_type IN ('UBIGINT', 'BIGINT') AND ts_type = 'VARCHAR'
    AND list_has_all(keys, ['event_id', 'timestamp', 'user_id', 'username', 'action', 'resource',
                            'resource_sensitivity', 'status', 'source_ip', 'time_classification'])
)
SELECT event_id, "timestamp", user_id, username, action, resource, resource_sensitivity, status,
       source_ip, time_classification, feed_offset, received_at
FROM valid WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY feed_offset) = 1"""


# Reference SQL (DuckDB): invalid messages with the first reason that applies.
FEED_QUARANTINE_SQL = """
WITH parts AS (
  SELECT feed_offset, received_at, collector, payload,
         CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN FALSE
              ELSE json_type(payload) = 'OBJECT' END AS is_object
  FROM log_feed
),
fields AS (
  SELECT *,
    CASE WHEN is_object THEN json_keys(payload) END AS keys,
    CASE WHEN is_object THEN TRY_CAST(json_extract(payload, '$.event_id') AS BIGINT) END AS event_id,
    CASE WHEN is_object THEN json_type(payload, '$.event_id') END AS id_type,
    CASE WHEN is_object THEN json_type(payload, '$.timestamp') END AS ts_type,
    CASE WHEN is_object THEN json_extract_string(payload, '$.timestamp') END AS ts_text,
    CASE WHEN is_object THEN json_extract_string(payload, '$.user_id') END AS user_id
  FROM parts
),
checked AS (
  SELECT *,
    list_filter(['event_id', 'timestamp', 'user_id', 'username', 'action', 'resource',
                 'resource_sensitivity', 'status', 'source_ip', 'time_classification'],
                lambda k: NOT list_contains(coalesce(keys, []), k)) AS missing,
    CASE WHEN ts_type = 'VARCHAR' THEN COALESCE(try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%f'),
                                                try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S')) END AS ts
  FROM fields
)
SELECT feed_offset, received_at, collector, payload,
  CASE WHEN payload IS NULL THEN 'null payload'
       WHEN NOT is_object THEN 'not a JSON object'
       WHEN len(missing) > 0 THEN 'missing keys: ' || array_to_string(missing, ', ')
       WHEN id_type NOT IN ('UBIGINT', 'BIGINT') OR event_id IS NULL THEN 'event_id is not an integer'
       WHEN user_id IS NULL THEN 'user_id is null'
       WHEN ts IS NULL THEN 'timestamp is not ISO-8601 local date-time text' END AS reason
FROM checked
WHERE payload IS NULL OR NOT is_object OR len(missing) > 0
   OR id_type NOT IN ('UBIGINT', 'BIGINT') OR event_id IS NULL OR user_id IS NULL OR ts IS NULL"""
