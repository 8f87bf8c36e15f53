"""Amplify a log by shifted copies, for load tests at any target size.

Copies are made with ``explode`` on each row (no join), and the cut at
``target_n`` rows needs only the m-th smallest event id of the last, partial
copy -- found with the distributed rank (``ranking.value_ranks``), never by
sorting the log in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessrisk.operators.ranking import value_ranks
from accessrisk.operators.standardise import STANDARDISED_EVENT_COLUMNS, calendar_columns


def tile_events(events: DataFrame, target_n: int = 1_000_000) -> DataFrame:
    """Copies 0..target_n div n; copy i shifted 30 x i days with user ids C{i mod 10:02}USR..."""
    n = events.count()
    if n == 0 or target_n <= 0:
        return events.select(*STANDARDISED_EVENT_COLUMNS).withColumn("tile_copy", F.lit(0)).limit(0)
    full, rest = divmod(int(target_n), n)
    last_kept = None
    if rest:
        ranks = value_ranks(events.select("event_id"), "event_id")
        last_kept = ranks.where(F.col("below") < rest).agg(F.max("event_id")).first()[0]
    if full and last_kept is not None:
        copies = F.when(F.col("event_id") <= F.lit(last_kept), F.sequence(F.lit(0), F.lit(full))) \
                  .otherwise(F.sequence(F.lit(0), F.lit(full - 1)))
        src = events
    elif full:
        copies = F.sequence(F.lit(0), F.lit(full - 1))
        src = events
    else:
        copies = F.array(F.lit(0))
        src = events.where(F.col("event_id") <= F.lit(last_kept))
    tiled = src.withColumn("tile_copy", F.explode(copies))
    tiled = tiled.withColumn("tile_copy", F.col("tile_copy").cast("int"))
    prefix = F.concat(F.lit("C"), F.lpad(F.pmod(F.col("tile_copy"), F.lit(10)).cast("string"), 2, "0"),
                      F.lit("USR"))
    shifted = tiled.withColumns({
        "timestamp": F.col("timestamp") + F.make_dt_interval(days=F.col("tile_copy") * F.lit(30)),
        "user_id": F.replace(F.col("user_id"), F.lit("USR"), prefix),
    })
    return shifted.withColumns(calendar_columns()).select(*STANDARDISED_EVENT_COLUMNS, "tile_copy")


# Reference SQL (DuckDB): the default million-row amplification of the standardised log.
def _tile_sql(target_n: int = 1_000_000) -> str:
    from accessrisk.operators.standardise import STANDARDISED_EVENTS_CTE
    cols = ", ".join(c for c in STANDARDISED_EVENT_COLUMNS
                     if c not in ("timestamp", "user_id", "hour", "dow", "month", "year_month", "is_weekend"))
    return f"""WITH {STANDARDISED_EVENTS_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY event_id) AS pos, count(*) OVER () AS n FROM standardised_events),
copies AS (
  SELECT e.*, CAST(c.i AS INTEGER) AS tile_copy,
         e."timestamp" + to_days(CAST(30 * c.i AS INTEGER)) AS shifted
  FROM numbered e, (SELECT unnest(range(0, {target_n} + 1)) AS i) c
  WHERE c.i <= {target_n} // e.n AND c.i * e.n + e.pos <= {target_n})
SELECT event_id, shifted AS "timestamp",
       replace(user_id, 'USR', 'C' || lpad(CAST(tile_copy % 10 AS VARCHAR), 2, '0') || 'USR') AS user_id,
       username, action, resource, resource_sensitivity, status, source_ip, time_classification,
       sensitivity_score, time_risk_score, action_risk_score,
       CAST(hour(shifted) AS INTEGER) AS hour, CAST(isodow(shifted) - 1 AS INTEGER) AS dow,
       CAST(month(shifted) AS INTEGER) AS month, strftime(shifted, '%Y-%m') AS year_month,
       CAST(CASE WHEN isodow(shifted) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       is_offhours, is_export, is_failure, tile_copy
FROM copies"""


TILE_EVENTS_SQL = _tile_sql()
